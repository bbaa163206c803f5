"""Reports on orders, sellers, carriers and zones that go beyond the live views."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.functions.times import utc
from parceltide.operators import carriers, forecasts, orders, outcome_odds, sellers
from parceltide.sources.datasets import read_table, read_tables

REPORT_TIME = utc(2025, 3, 24)
TRAINING_CUT = utc(2025, 3, 17)


def unshipped_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return orders that had been waiting at least two hours for a shipment at ``as_of``."""
    return orders.unshipped_orders(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC), as_of
    )


def overdue_open_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report on open orders past their deadline, which the SLA view does not count as breaches."""
    return orders.overdue_open_orders(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC), as_of
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its shipping milestones and SLA outcome."""
    return orders.order_lifecycle(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC, SCANS_TOPIC)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of open orders per seller."""
    return orders.open_order_backlog(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    )


def delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of order-to-delivery hours per category and state, for comparison with the SLA."""
    return orders.delivery_time_quantiles(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly scorecard per seller from all four topics."""
    return sellers.build_seller_scorecard(*read_tables(spark, data_dir, *TOPICS))


def seller_degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run of consecutive hours with low review scores, instead of one per hour."""
    return sellers.find_degradation_episodes(
        read_table(spark, data_dir, ACTIVITY_TOPIC)
    )


def sla_by_seller_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SLA outcomes by whether the seller's review score was low when the order was placed."""
    return sellers.sla_by_seller_health(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC, ACTIVITY_TOPIC)
    )


def customers_hit_by_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's distinct customers and how many of them received a late delivery."""
    return sellers.count_customers_with_breaches(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    )


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly deliveries, transit time and the rate of missed delivery estimates per carrier."""
    return carriers.carrier_performance(
        *read_tables(spark, data_dir, SHIPMENTS_TOPIC, SCANS_TOPIC)
    )


def worst_zones(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` zones per day, ranked by failed attempts and returns."""
    return carriers.worst_zones(read_table(spark, data_dir, SCANS_TOPIC), top)


def dark_zones(
    spark: SparkSession, data_dir: str, silence: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps of at least ``silence`` in each zone's scan feed and count the scans queued during each gap."""
    return carriers.find_zone_feed_gaps(
        read_table(spark, data_dir, SCANS_TOPIC), silence
    )


def delivery_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a parcel is eventually delivered or returned, per zone and open status."""
    return outcome_odds.compute_absorption_probabilities(
        outcome_odds.status_transitions(read_table(spark, data_dir, SCANS_TOPIC))
    )


def sla_breach_risk(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Predict each new order's probability of missing its deadline, training on orders before ``cut``."""
    return forecasts.sla_breach_risk(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC), cut
    )


def transit_time_model(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Predict each new shipment's pickup-to-delivery hours, training on shipments before ``cut``."""
    return forecasts.transit_times(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC, SCANS_TOPIC), cut
    )
