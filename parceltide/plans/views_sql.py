"""DuckDB SQL equivalents of the jobs in :mod:`parceltide.plans.views`."""

from parceltide.plans.common_sql import (
    time_bucket,
    day,
    deduplicated,
    deliveries,
    eligible_orders,
    percent,
)

SLA_COUNT_AGGS = """
    count(*) AS orders_placed_count,
    count(scanned_at) AS delivered_count,
    count(*) FILTER (scanned_at <= sla_deadline_at) AS within_sla_count,
    count(*) FILTER (scanned_at > sla_deadline_at) AS breached_sla_count"""


def order_delivery_pairs(
    orders: str = "order_placed",
    scans: str = "delivery_update",
    join_condition: str = "true",
) -> str:
    """Build a subquery that left joins eligible orders to their deliveries."""
    return f"""(
        SELECT o.*, d.scanned_at, {day("o.event_time")} AS day
        FROM {eligible_orders(orders)} o LEFT JOIN {deliveries(scans)} d ON o.order_id = d.order_id AND {join_condition})"""


def fulfillment_sla(
    orders: str = "order_placed", scans: str = "delivery_update"
) -> str:
    """Build the fulfillment SLA query over the given order and scan relations."""
    return f"""
        SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, seller_id, product_category, state_code,
               {SLA_COUNT_AGGS}, {percent("within_sla_count", "delivered_count")} AS sla_compliance_pct
        FROM {order_delivery_pairs(orders, scans)} GROUP BY window_start, seller_id, product_category, state_code"""


def seller_health(activity: str = "seller_activity") -> str:
    """Build the seller health query over the given activity relation."""
    return f"""
        SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, seller_id, state_code,
               count(*) AS activity_event_count,
               count(*) FILTER (activity_type = 'listing_created') AS listings_created_count,
               count(*) FILTER (activity_type = 'response_sent') AS responses_sent_count,
               count(*) FILTER (activity_type = 'review_replied') AS reviews_replied_count,
               avg(review_score) AS avg_review_score,
               responses_sent_count
                   / nullif(count(*) FILTER (activity_type IN ('listing_created', 'listing_updated')), 0)
                   AS response_rate
        FROM (SELECT *, {time_bucket("event_time")} AS window_start FROM {activity} WHERE event_time IS NOT NULL)
        GROUP BY window_start, seller_id, state_code"""


def seller_alerts(health_query: str) -> str:
    """Build the seller alerts query on top of a seller health query."""
    return f"""
        WITH low AS (SELECT * FROM ({health_query}) WHERE avg_review_score < 3.5 - 1e-9)
        SELECT later.window_end AS alert_window_end, later.seller_id, later.state_code,
               earlier.state_code AS previous_state_code,
               later.avg_review_score AS current_score, earlier.avg_review_score AS previous_score
        FROM low later
        JOIN low earlier ON later.seller_id = earlier.seller_id AND later.window_start = earlier.window_end"""


def late_shipments(
    orders: str = "order_placed", shipments: str = "shipment_created"
) -> str:
    """Build the late shipments query over the given order and shipment relations."""
    return f"""
        SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, * EXCLUDE (window_start)
        FROM (SELECT {time_bucket("o.event_time", "15 MINUTE")} - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
                     o.order_id, o.seller_id, o.state_code, o.product_category, o.event_time AS order_placed_at,
                     s.actual_pickup_at AS pickup_at, s.shipment_id,
                     CASE WHEN s.shipment_id IS NULL THEN 'no_shipment_created'
                          WHEN s.actual_pickup_at > o.event_time + INTERVAL 48 HOUR THEN 'late_pickup'
                     END AS alert_status
              FROM {orders} o LEFT JOIN {shipments} s ON o.order_id = s.order_id)
        WHERE order_placed_at IS NOT NULL AND alert_status IS NOT NULL"""


def zone_status(scans: str = "delivery_update") -> str:
    """Build the zone status query over the given scan relation."""
    return f"""
        SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, delivery_zone,
               count(*) AS deliveries_finalized_count,
               count(*) FILTER (status = 'delivered') AS delivered_count,
               count(*) FILTER (status = 'failed_attempt') AS failed_attempt_count,
               count(*) FILTER (status = 'returned') AS returned_count,
               {percent("delivered_count", "deliveries_finalized_count")} AS delivery_success_pct
        FROM (SELECT *, {time_bucket("scanned_at", "5 MINUTE")} AS window_start FROM {scans})
        WHERE is_final AND window_start IS NOT NULL GROUP BY window_start, delivery_zone"""


FULFILLMENT_SLA = fulfillment_sla()
SELLER_HEALTH = seller_health()
SELLER_ALERTS = seller_alerts(SELLER_HEALTH)
LATE_SHIPMENTS = late_shipments()
ZONE_STATUS = zone_status()

SLA_ROLLUP = f"""
    WITH p AS {order_delivery_pairs()}
    SELECT *, {percent("within_sla_count", "delivered_count")} AS sla_compliance_pct FROM (
        SELECT 'state' AS level, day, product_category, state_code, {SLA_COUNT_AGGS} FROM p GROUP BY ALL
        UNION ALL SELECT 'category', day, product_category, NULL, {SLA_COUNT_AGGS} FROM p GROUP BY day, product_category
        UNION ALL SELECT 'day', day, NULL, NULL, {SLA_COUNT_AGGS} FROM p GROUP BY day
        UNION ALL SELECT 'total', NULL, NULL, NULL, {SLA_COUNT_AGGS} FROM p HAVING count(*) > 0)"""

DUPLICATE_INFLATION = f"""
    SELECT day,
           count(*) FILTER (is_raw) AS raw_placed,
           count(*) FILTER (is_raw AND on_time) AS raw_within,
           count(*) FILTER (NOT is_raw) AS dedup_placed,
           count(*) FILTER (NOT is_raw AND on_time) AS dedup_within
    FROM (SELECT day, true AS is_raw, scanned_at <= sla_deadline_at AS on_time FROM {order_delivery_pairs()}
          UNION ALL
          SELECT day, false, scanned_at <= sla_deadline_at
          FROM {order_delivery_pairs(deduplicated("order_placed"), deduplicated("delivery_update"))})
    GROUP BY day"""
