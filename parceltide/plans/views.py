"""Batch jobs for the five views over full tables, and reports derived directly from the SLA view."""

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import ACTIVITY_TOPIC, ORDERS_TOPIC, SCANS_TOPIC, SHIPMENTS_TOPIC
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import utc_day
from parceltide.operators import views
from parceltide.operators.catalog import FULFILLMENT_SLA, get_required_columns
from parceltide.operators.dedup import dedup_events
from parceltide.operators.deliveries import SkewedKeys, find_skewed_delivery_keys
from parceltide.sources.datasets import read_columns, read_table, read_tables


def fulfillment_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, delivered, on-time and breached orders per 5-minute window, seller, category and state."""
    return views.fulfillment_sla(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    )


def seller_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's activity counts, mean review score and response rate per hour and state."""
    return views.seller_health(read_table(spark, data_dir, ACTIVITY_TOPIC))


def seller_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers whose mean review score was low for two consecutive hours."""
    return views.seller_alerts(seller_health(spark, data_dir))


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no shipment or waited over 48 hours for pickup, in sliding one-hour windows."""
    return views.late_shipments(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC)
    )


def zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final delivery statuses per zone and 5-minute window of carrier scan time."""
    return views.zone_status(read_table(spark, data_dir, SCANS_TOPIC))


def _daily_sla(
    orders: DataFrame,
    scans: DataFrame,
    *dimensions: str,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    orders_with_day = views.filter_eligible_orders(orders).withColumn(
        "day", utc_day("event_time")
    )
    return views.aggregate_sla_totals(
        orders_with_day, scans, ["day", *dimensions], crowded
    )


def sla_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance by day, category and state, with subtotals and a grand total, for dashboards.

    The subtotals are rolled up from the finest grain, so the orders are aggregated only once.
    """
    dimensions = ("day", "product_category", "state_code")
    level_expr = "CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'category' WHEN 3 THEN 'day' ELSE 'total' END"
    totals = (
        _daily_sla(
            *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC), *dimensions[1:]
        )
        .rollup(*dimensions)
        .agg(
            *aliased_columns(
                level=level_expr,
                **{column: f"sum({column})" for column in views.SLA_COUNT_COLUMNS},
            )
        )
    )
    return views.with_compliance(
        totals.selectExpr("level", *dimensions, *views.SLA_COUNT_COLUMNS)
    )


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily SLA counts before and after deduplication, to show how much duplicates inflate the view."""
    raw_events = read_columns(
        spark,
        data_dir,
        get_required_columns([FULFILLMENT_SLA]),
        "record_id",
        "event_id",
        "fault_type",
    )
    skewed_keys = find_skewed_delivery_keys(*raw_events.values())

    def compute_daily_counts(
        prefix: str, orders: DataFrame, scans: DataFrame
    ) -> DataFrame:
        daily_totals = _daily_sla(orders, scans, crowded=skewed_keys)
        return daily_totals.selectExpr(
            "day",
            f"orders_placed_count AS {prefix}_placed",
            f"within_sla_count AS {prefix}_within",
        )

    dedup_counts = compute_daily_counts(
        "dedup", *map(dedup_events, raw_events.values())
    )
    return (
        compute_daily_counts("raw", *raw_events.values())
        .join(dedup_counts, "day", "full")
        .fillna(0)
    )
