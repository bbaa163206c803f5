"""Order-level analytics, with order events deduplicated to one row per order.

Shipments and scans are aggregated to one row per order before they are joined, so every join here
is one-to-one on ``order_id`` and reuses the partitioning of those aggregations.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.domain import SHIPPING_LIMIT
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.measures import QUANTILE_ACCURACY
from parceltide.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    elapsed_whole,
    floor_to,
    timestamp_literal,
)
from parceltide.operators.dedup import distinct_orders
from parceltide.operators.deliveries import IS_DELIVERY, first_deliveries


def _first_final_scans(scans: DataFrame) -> DataFrame:
    return (
        scans.filter("is_final")
        .groupBy("order_id")
        .agg(*aliased_columns(finished_at="min(scanned_at)"))
    )


def unshipped_orders(
    orders: DataFrame,
    shipments: DataFrame,
    as_of: datetime,
    min_age: timedelta = SHIPPING_LIMIT,
) -> DataFrame:
    """Return the orders that were at least ``min_age`` old and had no shipment at ``as_of``."""
    shipped = (
        shipments.filter(F.col("event_time") <= timestamp_literal(as_of))
        .select("order_id")
        .distinct()
    )
    return (
        distinct_orders(orders, "seller_id", "product_category", "state_code")
        .filter(F.col("event_time") <= timestamp_literal(as_of - min_age))
        .join(shipped, "order_id", "left_anti")
        .withColumn("as_of", timestamp_literal(as_of))
        .select(
            "order_id",
            "seller_id",
            "product_category",
            "state_code",
            *aliased_columns(
                order_placed_at="event_time",
                waiting_minutes=elapsed_whole("event_time", "as_of", MINUTE),
            ),
        )
    )


def overdue_open_orders(
    orders: DataFrame, scans: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarise open orders (no final scan at ``as_of``) and those past their deadline, per seller and category."""
    as_of_time = timestamp_literal(as_of)
    finished = _first_final_scans(scans).filter(F.col("finished_at") <= as_of_time)
    return (
        distinct_orders(
            orders,
            "seller_id",
            "product_category",
            "sla_deadline_at",
            "payment_value_brl",
        )
        .filter(F.col("event_time") <= as_of_time)
        .join(finished, "order_id", "left_anti")
        .withColumn("overdue", F.col("sla_deadline_at") < as_of_time)
        .groupBy("seller_id", "product_category")
        .agg(
            *aliased_columns(
                open_orders="count(*)",
                overdue_orders="count_if(overdue)",
                overdue_value_brl="coalesce(sum(IF(overdue, payment_value_brl, NULL)), 0)",
                oldest_deadline_at="min(IF(overdue, sla_deadline_at, NULL))",
            )
        )
    )


def order_lifecycle(
    orders: DataFrame, shipments: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return one row per order with its shipping milestones and current outcome."""
    shipment_summary = shipments.groupBy("order_id").agg(
        *aliased_columns(
            shipment_count="count(DISTINCT shipment_id)",
            first_shipped_at="min(event_time)",
            first_pickup_at="min(actual_pickup_at)",
        )
    )
    scan_summary = (
        scans.filter("is_final OR status = 'failed_attempt'")
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                failed_attempts="count(DISTINCT IF(status = 'failed_attempt', update_id, NULL))",
                delivered_at=f"min(IF({IS_DELIVERY}, scanned_at, NULL))",
                returned_at="min(IF(is_final AND status = 'returned', scanned_at, NULL))",
            )
        )
    )
    outcome_sql = """CASE WHEN delivered_at <= sla_deadline_at THEN 'within_sla'
                      WHEN delivered_at > sla_deadline_at THEN 'breached'
                      WHEN delivered_at IS NOT NULL THEN 'delivered'
                      WHEN returned_at IS NOT NULL THEN 'returned'
                      WHEN shipment_count > 0 THEN 'shipped' ELSE 'unshipped' END"""
    return (
        distinct_orders(orders, "seller_id", "sla_deadline_at")
        .join(shipment_summary, "order_id", "left")
        .join(scan_summary, "order_id", "left")
        .selectExpr(
            "order_id",
            "seller_id",
            "event_time AS placed_at",
            "coalesce(shipment_count, 0) AS shipment_count",
            "first_shipped_at",
            "first_pickup_at",
            "coalesce(failed_attempts, 0) AS failed_attempts",
            "delivered_at",
            "returned_at",
            f"{outcome_sql} AS outcome",
        )
    )


def open_order_backlog(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Count the orders opened and closed per seller and hour, with the backlog at the end of each hour.

    The running total is over hourly aggregates, so even the busiest seller has at most one row per hour.
    """
    closed_at = "IF(finished_at < event_time, event_time, finished_at)"
    return (
        distinct_orders(orders, "seller_id")
        .join(_first_final_scans(scans), "order_id", "left")
        .selectExpr(
            "seller_id",
            f"stack(2, true, event_time, false, {closed_at}) AS (opens, changed_at)",
        )
        .filter(all_not_null_sql("changed_at"))
        .groupBy("seller_id", floor_to("changed_at", HOUR).alias("hour_start"))
        .agg(*aliased_columns(opened="count_if(opens)", closed="count_if(NOT opens)"))
        .selectExpr(
            "*",
            "sum(opened - closed) OVER (PARTITION BY seller_id ORDER BY hour_start) AS backlog",
        )
    )


def delivery_time_quantiles(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from order to delivery, per category and state."""
    quantiles = f"percentile_approx(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        distinct_orders(orders, "product_category", "state_code")
        .join(first_deliveries(scans, "order_id"), "order_id")
        .withColumn("hours", elapsed("event_time", "delivered_at", HOUR))
        .filter("hours >= 0")
        .groupBy("product_category", "state_code")
        .agg(*aliased_columns(order_count="count(*)", quantiles=quantiles))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_hours",
            "quantiles[1] AS p90_hours",
            "quantiles[2] AS p99_hours",
        )
    )
