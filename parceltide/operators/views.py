"""The five analytic views, implemented as transformations of the event tables.

Input events are not deduplicated: an order delivered twice counts twice. Apply
:func:`parceltide.operators.dedup.dedup_events` first if deduplication is needed.

Aggregated views are computed in two steps. ``*_totals`` returns sums that are additive across
batches, and ``*_from_totals`` derives the ratios. The live tables use the same two steps.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import (
    ALERT_SLIDE,
    ALERT_WINDOW,
    HEALTH_WINDOW,
    LOW_SCORE_THRESHOLD,
    PICKUP_LIMIT,
    SLA_KEY,
    SLA_WINDOW,
    ZONE_WINDOW,
)
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.measures import is_low_score, percent
from parceltide.functions.times import floor_to, format_interval, shift, to_micros
from parceltide.operators.crowding import SkewedKeys, find_skewed_keys, join_less_than
from parceltide.operators.dedup import collapse_duplicates, expand_duplicates
from parceltide.operators.deliveries import match_deliveries
from parceltide.operators.events import union_all
from parceltide.operators.joins import lookup
from parceltide.session import durable

HEALTH_KEY = ("window_start", "seller_id", "state_code")
ZONE_KEY = ("window_start", "delivery_zone")

# Predicate for orders that had no field nulled by fault injection.
IS_INTACT = "NOT is_injected_fault OR fault_type IS DISTINCT FROM 'null_field'"

# Maps each SLA count to the ``match_deliveries`` column it sums.
SLA_COUNT_COLUMNS = {
    "orders_placed_count": "pairs",
    "delivered_count": "timed",
    "within_sla_count": "on_time",
    "breached_sla_count": "overdue",
}

# Intermediate aggregates used for the health ratios but not exposed in the view.
HEALTH_HELPER_AGGS = {
    "listing_count": "count_if(activity_type IN ('listing_created', 'listing_updated'))",
    "score_count": "count(review_score)",
    "score_sum": "sum(review_score)",
}
HEALTH_AGGS = {
    "activity_event_count": "count(*)",
    "listings_created_count": "count_if(activity_type = 'listing_created')",
    "responses_sent_count": "count_if(activity_type = 'response_sent')",
    "reviews_replied_count": "count_if(activity_type = 'review_replied')",
    **HEALTH_HELPER_AGGS,
}

ZONE_AGGS = {
    "deliveries_finalized_count": "count_if(is_final)",
    "delivered_count": "count_if(is_final AND status = 'delivered')",
    "failed_attempt_count": "count_if(is_final AND status = 'failed_attempt')",
    "returned_count": "count_if(is_final AND status = 'returned')",
}

# The order columns and shipment columns needed to compute a shipment alert.
ALERT_INPUT_COLUMNS = (
    ("order_id", "seller_id", "state_code", "product_category", "event_time"),
    ("order_id", "shipment_id", "actual_pickup_at"),
)
_ALERT_ORDER_COLUMNS = (
    "order_id",
    "seller_id",
    "state_code",
    "product_category",
    "event_time AS order_placed_at",
)


def with_window_end(df: DataFrame, window: timedelta) -> DataFrame:
    """Derive ``window_end`` from ``window_start`` and move both columns to the front."""
    other_columns = (
        name for name in df.columns if name not in ("window_start", "window_end")
    )
    windowed = df.withColumn("window_end", shift("window_start", window))
    return windowed.selectExpr("window_start", "window_end", *other_columns)


def filter_eligible_orders(
    orders: DataFrame, window: timedelta = SLA_WINDOW
) -> DataFrame:
    """Filter to the orders that count towards the SLA and add ``window_start``.

    An eligible order has a non-null event time and no field nulled by fault injection.
    """
    eligible = orders.filter(f"event_time IS NOT NULL AND ({IS_INTACT})")
    return eligible.withColumn("window_start", floor_to("event_time", window))


def sla_agg_exprs(weight: str = "1") -> list[Column]:
    """Build the expressions that aggregate ``match_deliveries`` output into :data:`SLA_COUNT_COLUMNS`."""
    return aliased_columns(
        **{
            alias: f"sum({weight} * {column})"
            for alias, column in SLA_COUNT_COLUMNS.items()
        }
    )


def aggregate_sla_totals(
    eligible_orders: DataFrame,
    scans: DataFrame,
    by: Sequence[str] = SLA_KEY,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Count order-delivery pairs, grouped by the given order columns. An undelivered order counts as one pair."""
    matched = match_deliveries(
        eligible_orders.selectExpr("order_id", "sla_deadline_at", *by), scans, crowded
    )
    return matched.groupBy(*by).agg(*sla_agg_exprs())


def with_compliance(totals: DataFrame) -> DataFrame:
    """Add the percentage of deliveries that met their deadline, or null if nothing was delivered."""
    return totals.withColumn(
        "sla_compliance_pct", percent("within_sla_count", "delivered_count")
    )


def sla_from_totals(totals: DataFrame, window: timedelta = SLA_WINDOW) -> DataFrame:
    """Build the SLA view from the output of :func:`aggregate_sla_totals`."""
    return with_compliance(with_window_end(totals, window))


def fulfillment_sla(
    orders: DataFrame,
    scans: DataFrame,
    window: timedelta = SLA_WINDOW,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Compute SLA compliance per order event-time window, seller, category and state.

    A delivery exactly at the deadline is on time. An undelivered order never counts as a breach.
    """
    return sla_from_totals(
        aggregate_sla_totals(
            filter_eligible_orders(orders, window), scans, crowded=crowded
        ),
        window,
    )


def health_totals(activity: DataFrame, window: timedelta = HEALTH_WINDOW) -> DataFrame:
    """Aggregate seller activity per window, seller and state."""
    return (
        activity.filter(all_not_null_sql("event_time"))
        .withColumn("window_start", floor_to("event_time", window))
        .groupBy(*HEALTH_KEY)
        .agg(*aliased_columns(**HEALTH_AGGS))
    )


def health_from_totals(
    totals: DataFrame, window: timedelta = HEALTH_WINDOW
) -> DataFrame:
    """Build the health view from the output of :func:`health_totals`, keeping the intermediate aggregates."""
    return with_window_end(totals, window).selectExpr(
        "*",
        "try_divide(score_sum, score_count) AS avg_review_score",
        "try_divide(responses_sent_count, listing_count) AS response_rate",
    )


def seller_health(activity: DataFrame, window: timedelta = HEALTH_WINDOW) -> DataFrame:
    """Compute activity counts, mean review score and responses per listing event, by window, seller and state."""
    return health_from_totals(health_totals(activity, window), window).drop(
        *HEALTH_HELPER_AGGS
    )


def seller_alerts(
    health: DataFrame, threshold: float = LOW_SCORE_THRESHOLD
) -> DataFrame:
    """Return alerts for sellers with a low mean review score in two consecutive windows.

    Health is aggregated per state, but state is not part of the join key: each of a seller's low-scoring
    states is paired with each of their low-scoring states in the previous window.
    """
    low_scores = health.filter(is_low_score("avg_review_score", threshold))
    previous_scores = low_scores.selectExpr(
        "seller_id",
        "window_end AS window_start",
        "state_code AS previous_state_code",
        "avg_review_score AS previous_score",
    )
    return lookup(
        low_scores, previous_scores, ["seller_id", "window_start"], "inner"
    ).selectExpr(
        "window_end AS alert_window_end",
        "seller_id",
        "state_code",
        "previous_state_code",
        "avg_review_score AS current_score",
        "previous_score",
    )


def shipment_alert(placed_at_col: str, limit: timedelta = PICKUP_LIMIT) -> Column:
    """Return the alert status for a missing shipment or late pickup, or null if neither applies."""
    is_late = F.col("pickup_at") > shift(placed_at_col, limit)
    return F.when(F.expr("shipment_id IS NULL"), "no_shipment_created").when(
        is_late, "late_pickup"
    )


def build_missing_shipment_alerts(orders: DataFrame, *kept: str) -> DataFrame:
    """Build a missing-shipment alert for each order row with an event time, passing through the ``kept`` columns."""
    return orders.filter(all_not_null_sql("event_time")).selectExpr(
        *_ALERT_ORDER_COLUMNS,
        "CAST(NULL AS TIMESTAMP_LTZ) AS pickup_at",
        "string(NULL) AS shipment_id",
        "'no_shipment_created' AS alert_status",
        *kept,
    )


def _build_order_shipment_alerts(
    orders: DataFrame,
    shipments: DataFrame,
    limit: timedelta,
    kept: Sequence[str],
    crowded: SkewedKeys | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return per-pair alerts for non-skewed keys, and distinct alerts with ``_copies`` for skewed keys (or None)."""
    order_df, shipment_df = (
        df.selectExpr(*columns, *(name for name in kept if name in df.columns))
        for df, columns in zip(
            (orders.filter(all_not_null_sql("event_time")), shipments),
            ALERT_INPUT_COLUMNS,
        )
    )
    shipment_df = shipment_df.withColumnRenamed("actual_pickup_at", "pickup_at")

    def build_alerts(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
        flagged = pairs.withColumn(
            "alert_status", shipment_alert("event_time", limit)
        ).filter(all_not_null_sql("alert_status"))
        return flagged.selectExpr(
            *_ALERT_ORDER_COLUMNS,
            "pickup_at",
            "shipment_id",
            "alert_status",
            *kept,
            *extra_exprs,
        )

    crowded = crowded or find_skewed_keys(order_df, shipment_df)
    non_skewed_orders, non_skewed_shipments = crowded.others(order_df, shipment_df)
    non_skewed_alerts = build_alerts(
        non_skewed_orders.join(non_skewed_shipments, "order_id", "left")
    )
    if crowded.hashes is None:
        return non_skewed_alerts, None
    order_df, shipment_df = crowded.among(order_df, shipment_df)
    order_df = durable(collapse_duplicates(order_df))
    shipment_df = durable(collapse_duplicates(shipment_df, "_bookings"))
    # Treat a shipment with a null ID as never picked up, so it raises an alert for every matching order row.
    pickup_micros = f"IF(shipment_id IS NULL, {2**63 - 1}L, unix_micros(pickup_at))"
    late_pairs = join_less_than(
        order_df,
        f"unix_micros(event_time) + {to_micros(limit)}L",
        shipment_df,
        pickup_micros,
    )
    unshipped = lookup(
        order_df, shipment_df.select("order_id").distinct(), ["order_id"], "left_anti"
    )
    return non_skewed_alerts, build_alerts(
        union_all([late_pairs, unshipped]),
        "_copies * coalesce(_bookings, 1) AS _copies",
    )


def shipment_alerts(
    orders: DataFrame,
    shipments: DataFrame,
    limit: timedelta = PICKUP_LIMIT,
    kept: Sequence[str] = (),
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Return the distinct alerts for missing or late shipments, before window assignment.

    ``kept`` lists additional columns to pass through from either input.
    """
    non_skewed, skewed = _build_order_shipment_alerts(
        orders, shipments, limit, kept, crowded
    )
    return (
        non_skewed.distinct()
        if skewed is None
        else non_skewed.distinct().union(skewed.drop("_copies"))
    )


def explode_alert_windows(
    alerts: DataFrame, window: timedelta = ALERT_WINDOW, slide: timedelta = ALERT_SLIDE
) -> DataFrame:
    """Explode each alert into one row per sliding window that contains its ``order_placed_at``."""
    window_col = F.window(
        "order_placed_at", format_interval(window), format_interval(slide)
    )
    windowed = alerts.withColumn("_span", window_col)
    return windowed.selectExpr(
        "_span.start AS window_start", "_span.end AS window_end", *alerts.columns
    )


def late_shipments(
    orders: DataFrame,
    shipments: DataFrame,
    window: timedelta = ALERT_WINDOW,
    slide: timedelta = ALERT_SLIDE,
    limit: timedelta = PICKUP_LIMIT,
) -> DataFrame:
    """Return orders with no shipment, or picked up more than ``limit`` after placement, per sliding window.

    Duplicate rows produce duplicate alerts. Duplicates and windows are expanded last to avoid shuffling the extra rows.
    """
    non_skewed, skewed = _build_order_shipment_alerts(
        orders, shipments, limit, (), None
    )
    return explode_alert_windows(
        non_skewed if skewed is None else non_skewed.union(expand_duplicates(skewed)),
        window,
        slide,
    )


def distinct_late_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the deduplicated rows of :func:`late_shipments`, as stored in a keyed table."""
    return explode_alert_windows(shipment_alerts(orders, shipments))


def zone_totals(scans: DataFrame, window: timedelta = ZONE_WINDOW) -> DataFrame:
    """Count final scans per ``scanned_at`` window and delivery zone."""
    return (
        scans.filter("is_final AND scanned_at IS NOT NULL")
        .withColumn("window_start", floor_to("scanned_at", window))
        .groupBy(*ZONE_KEY)
        .agg(*aliased_columns(**ZONE_AGGS))
    )


def zone_from_totals(totals: DataFrame, window: timedelta = ZONE_WINDOW) -> DataFrame:
    """Build the zone view from the output of :func:`zone_totals`."""
    success_pct = percent("delivered_count", "deliveries_finalized_count")
    return with_window_end(totals, window).withColumn(
        "delivery_success_pct", success_pct
    )


def zone_status(scans: DataFrame, window: timedelta = ZONE_WINDOW) -> DataFrame:
    """Compute final delivery outcome counts and the success rate per window and delivery zone."""
    return zone_from_totals(zone_totals(scans, window), window)
