"""Seller analytics: scorecards, review score degradation episodes and customer impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.domain import LOW_SCORE_THRESHOLD, PICKUP_LIMIT
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.measures import is_low_score
from parceltide.functions.times import DAY, HOUR, floor_to, shift, utc_week
from parceltide.operators.dedup import distinct_orders
from parceltide.operators.deliveries import IS_DELIVERY, first_deliveries
from parceltide.operators.events import union_all
from parceltide.operators.joins import lookup
from parceltide.operators.running import as_of_join

_SLA_OUTCOME_AGGS = {
    "within_sla_orders": "count_if(delivered_at <= sla_deadline_at)",
    "breached_orders": "count_if(delivered_at > sla_deadline_at)",
}


def compute_hourly_scores(activity: DataFrame) -> DataFrame:
    """Compute each seller's mean ``score`` and number of ``reviews`` for every hour with reviews, across all states."""
    return (
        activity.filter(all_not_null_sql("seller_id", "event_time", "review_score"))
        .groupBy("seller_id", floor_to("event_time", HOUR).alias("hour_start"))
        .agg(*aliased_columns(score="avg(review_score)", reviews="count(*)"))
    )


def build_seller_scorecard(
    orders: DataFrame, shipments: DataFrame, scans: DataFrame, activity: DataFrame
) -> DataFrame:
    """Aggregate orders, shipping failures, SLA results, activity and mean review score per seller and week."""
    shipment_summary = shipments.groupBy("order_id").agg(
        *aliased_columns(bookings="count(*)", last_pickup_at="max(actual_pickup_at)")
    )
    enriched_orders = (
        distinct_orders(orders, "seller_id", "sla_deadline_at")
        .join(shipment_summary, "order_id", "left")
        .join(first_deliveries(scans, "order_id"), "order_id", "left")
        .withColumn("pickup_due_at", shift("event_time", PICKUP_LIMIT))
    )
    return (
        union_all(
            [
                enriched_orders,
                activity.selectExpr("seller_id", "event_time", "review_score"),
            ]
        )
        .filter(all_not_null_sql("seller_id", "event_time"))
        .groupBy("seller_id", utc_week("event_time").alias("week_start"))
        .agg(
            *aliased_columns(
                order_count="count(order_id)",
                unshipped_orders="count(order_id) - count(bookings)",
                late_pickup_orders="count_if(last_pickup_at > pickup_due_at)",
                **_SLA_OUTCOME_AGGS,
                activity_count="count(*) - count(order_id)",
                avg_review_score="avg(review_score)",
            )
        )
    )


def find_degradation_episodes(
    activity: DataFrame, threshold: float = LOW_SCORE_THRESHOLD, min_hours: int = 2
) -> DataFrame:
    """Return one row per run of at least ``min_hours`` consecutive low-score hours for a seller.

    Uses gaps and islands: the hour minus its row number is constant within a run and identifies it.
    """
    row_number = "row_number() OVER (PARTITION BY seller_id ORDER BY hour_start)"
    return (
        compute_hourly_scores(activity)
        .filter(is_low_score("score", threshold))
        .withColumn("run", shift("hour_start", -HOUR, row_number))
        .groupBy("seller_id", "run")
        .agg(
            *aliased_columns(
                started_at="min(hour_start)",
                ended_at=shift("max(hour_start)", HOUR),
                low_hours="count(*)",
                review_count="sum(reviews)",
                worst_score="min(score)",
            )
        )
        .filter(f"low_hours >= {min_hours}")
        .drop("run")
    )


def sla_by_seller_health(
    orders: DataFrame,
    scans: DataFrame,
    activity: DataFrame,
    threshold: float = LOW_SCORE_THRESHOLD,
) -> DataFrame:
    """Aggregate SLA results by category and seller health, using the latest hourly score known at order time.

    Scores only change on the hour, so orders are pre-aggregated by hour before the as-of join.
    """
    count_columns = ("order_count", *_SLA_OUTCOME_AGGS)
    hourly_orders = (
        distinct_orders(orders, "seller_id", "product_category", "sla_deadline_at")
        .join(first_deliveries(scans, "order_id"), "order_id", "left")
        .groupBy(
            "seller_id",
            "product_category",
            floor_to("event_time", HOUR).alias("hour_start"),
        )
        .agg(*aliased_columns(order_count="count(*)", **_SLA_OUTCOME_AGGS))
    )
    health = F.when(is_low_score("score", threshold), "low").otherwise("good")
    health_history = compute_hourly_scores(activity).select(
        "seller_id", *aliased_columns(known_at=shift("hour_start", HOUR), health=health)
    )
    return (
        as_of_join(
            hourly_orders, health_history, ["seller_id"], "hour_start", "known_at", DAY
        )
        .groupBy(
            "product_category", *aliased_columns(health="coalesce(health, 'unknown')")
        )
        .agg(*aliased_columns(**{name: f"sum({name})" for name in count_columns}))
    )


def count_customers_with_breaches(orders: DataFrame, scans: DataFrame) -> DataFrame:
    """Count each seller's distinct customers, and those who received a delivery after its deadline.

    The counts are exact. Grouping by seller and customer first spreads a skewed seller across all tasks.
    """
    latest_deliveries = (
        scans.filter(IS_DELIVERY)
        .groupBy("order_id")
        .agg(*aliased_columns(last_at="max(scanned_at)"))
    )
    customer_orders = (
        orders.filter(all_not_null_sql("seller_id", "customer_id"))
        .groupBy("seller_id", "customer_id", "order_id")
        .agg(*aliased_columns(order_rows="count(*)", deadline="min(sla_deadline_at)"))
    )
    return (
        lookup(customer_orders, latest_deliveries, ["order_id"])
        .groupBy("seller_id", "customer_id")
        .agg(
            *aliased_columns(
                order_rows="sum(order_rows)", breached="bool_or(last_at > deadline)"
            )
        )
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                order_rows="sum(order_rows)",
                customers="count(*)",
                customers_breached="count_if(breached)",
            )
        )
    )
