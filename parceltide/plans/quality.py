"""Data quality and profiling jobs for the event tables and stored results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.functions.times import DAY, elapsed
from parceltide.operators import profiling, quality
from parceltide.operators.dedup import current_sla_rows
from parceltide.operators.events import stack_tables
from parceltide.schemas import SLA_WRITE_TABLES
from parceltide.sources.datasets import read_tables_by_name, read_table, read_tables

WATCHED_KEYS = (
    (ORDERS_TOPIC, "seller_id"),
    (ACTIVITY_TOPIC, "seller_id"),
    (SCANS_TOPIC, "order_id"),
    (SCANS_TOPIC, "delivery_zone"),
)


def _check(
    spark: SparkSession,
    data_dir: str,
    rules: Callable[[str], quality.Rules],
    topics: Sequence[str],
) -> DataFrame:
    tables = read_tables_by_name(spark, data_dir, topics)
    return stack_tables(
        {
            topic: quality.count_violations(events, rules(topic))
            for topic, events in tables.items()
        }
    )


def check_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with missing or invalid envelope fields in each topic."""
    return _check(spark, data_dir, quality.envelope_rules, TOPICS)


def check_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with unknown codes, invalid amounts or a deadline that does not match their category's SLA."""
    return _check(spark, data_dir, quality.value_rules, [ORDERS_TOPIC])


def check_shipping_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments and scans with unknown codes, malformed zones or inconsistent fields."""
    return _check(spark, data_dir, quality.value_rules, [SHIPMENTS_TOPIC, SCANS_TOPIC])


def check_activity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seller activity events with an unknown type or a missing, unexpected or out-of-range review score."""
    return _check(spark, data_dir, quality.value_rules, [ACTIVITY_TOPIC])


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments and scans that violate referential integrity: a missing parent or a mismatched denormalized ID."""
    orders, shipments, scans = read_tables(
        spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC, SCANS_TOPIC
    )
    return stack_tables(
        {
            SHIPMENTS_TOPIC: quality.find_broken_references(
                shipments, orders, "order", "seller"
            ),
            SCANS_TOPIC: quality.find_broken_references(
                scans, shipments, "shipment", "order"
            ),
        }
    )


def check_sla_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current rows in the stored SLA tables that violate an invariant, such as having more outcomes than orders."""
    tables = read_tables_by_name(spark, data_dir, SLA_WRITE_TABLES)
    rules = quality.sla_table_rules()
    violation_counts = {
        name: quality.count_violations(current_sla_rows(writes), rules)
        for name, writes in tables.items()
    }
    return stack_tables(violation_counts, "table_name")


def log_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-normal distributions to payment values and promised delivery times for drift detection."""
    orders, shipments = read_tables(spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC)
    moments = {
        "payment_cents": profiling.compute_log_moments(
            orders, "100 * payment_value_brl"
        ),
        "promised_days": profiling.compute_log_moments(
            shipments, elapsed("actual_pickup_at", "estimated_delivery_at", DAY)
        ),
    }
    return stack_tables(moments, "measure")


def top_seller_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders received by the top 10% of sellers by order count."""
    return profiling.compute_top_seller_share(read_table(spark, data_dir, ORDERS_TOPIC))


def hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find hot seller, order and zone keys per topic, which skew views and may indicate stuck producers."""
    hot_keys_by_column = {
        f"{topic}.{column}": profiling.find_hot_keys(
            read_table(spark, data_dir, topic), column, share
        )
        for topic, column in WATCHED_KEYS
    }
    return stack_tables(hot_keys_by_column, "key_column")


def event_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per topic and day to check whether two copies of a dataset contain the same events."""
    tables = read_tables_by_name(spark, data_dir)
    return stack_tables(
        {
            topic: profiling.compute_daily_fingerprints(events)
            for topic, events in tables.items()
        }
    )
