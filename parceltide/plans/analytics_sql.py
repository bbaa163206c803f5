"""DuckDB SQL reference queries for :mod:`parceltide.plans.analytics`."""

from parceltide.plans.common_sql import (
    DISTINCT_ORDERS,
    DISTINCT_SHIPMENTS,
    time_bucket,
    day,
    deliveries,
    first_deliveries,
    week,
)

_AS_OF = "TIMESTAMPTZ '2025-03-24 00:00:00+00'"
_DELIVERED_ORDERS = f"(SELECT * FROM {DISTINCT_ORDERS} LEFT JOIN {first_deliveries('order_id')} USING (order_id))"
_SLA_OUTCOME_AGGS = """count(*) FILTER (delivered_at <= sla_deadline_at) AS within_sla_orders,
                   count(*) FILTER (delivered_at > sla_deadline_at) AS breached_orders"""
_HOURLY_SCORES = f"""(
    SELECT seller_id, {time_bucket("event_time")} AS hour_start, avg(review_score) AS score, count(*) AS reviews
    FROM seller_activity WHERE seller_id IS NOT NULL AND event_time IS NOT NULL AND review_score IS NOT NULL
    GROUP BY ALL)"""

UNSHIPPED_ORDERS = f"""
    SELECT order_id, seller_id, product_category, state_code, event_time AS order_placed_at,
           (epoch_us({_AS_OF}) - epoch_us(event_time)) // 60000000 AS waiting_minutes
    FROM {DISTINCT_ORDERS} o
    WHERE event_time <= {_AS_OF} - INTERVAL 2 HOUR
      AND NOT EXISTS (FROM shipment_created s WHERE s.order_id = o.order_id AND s.event_time <= {_AS_OF})"""

OVERDUE_OPEN_ORDERS = f"""
    SELECT seller_id, product_category, count(*) AS open_orders,
           count(*) FILTER (sla_deadline_at < {_AS_OF}) AS overdue_orders,
           coalesce(sum(payment_value_brl) FILTER (sla_deadline_at < {_AS_OF}), 0)::DECIMAL(28, 2) AS overdue_value_brl,
           min(sla_deadline_at) FILTER (sla_deadline_at < {_AS_OF}) AS oldest_deadline_at
    FROM {DISTINCT_ORDERS} o
    WHERE event_time <= {_AS_OF}
      AND NOT EXISTS (FROM delivery_update d WHERE d.order_id = o.order_id AND is_final AND scanned_at <= {_AS_OF})
    GROUP BY seller_id, product_category"""

ORDER_LIFECYCLE = f"""
    SELECT * EXCLUDE (sla_deadline_at),
           CASE WHEN delivered_at <= sla_deadline_at THEN 'within_sla'
                WHEN delivered_at > sla_deadline_at THEN 'breached'
                WHEN delivered_at IS NOT NULL THEN 'delivered'
                WHEN returned_at IS NOT NULL THEN 'returned'
                WHEN shipment_count > 0 THEN 'shipped' ELSE 'unshipped' END AS outcome
    FROM (SELECT o.order_id, o.seller_id, o.event_time AS placed_at, sla_deadline_at,
                 count(DISTINCT s.shipment_id) AS shipment_count, min(s.event_time) AS first_shipped_at,
                 min(actual_pickup_at) AS first_pickup_at,
                 count(DISTINCT update_id) FILTER (status = 'failed_attempt') AS failed_attempts,
                 min(scanned_at) FILTER (is_final AND status = 'delivered') AS delivered_at,
                 min(scanned_at) FILTER (is_final AND status = 'returned') AS returned_at
          FROM {DISTINCT_ORDERS} o
          LEFT JOIN shipment_created s ON s.order_id = o.order_id
          LEFT JOIN delivery_update d ON d.order_id = o.order_id
          GROUP BY ALL)"""

OPEN_ORDER_BACKLOG = f"""
    WITH changes AS (
        SELECT seller_id, event_time AS changed_at, 1 AS step FROM {DISTINCT_ORDERS}
        UNION ALL
        SELECT seller_id, greatest(o.event_time, min(scanned_at)), -1
        FROM {DISTINCT_ORDERS} o JOIN delivery_update USING (order_id)
        WHERE is_final AND scanned_at IS NOT NULL GROUP BY order_id, seller_id, o.event_time)
    SELECT *, (sum(opened - closed) OVER (PARTITION BY seller_id ORDER BY hour_start))::BIGINT AS backlog
    FROM (SELECT seller_id, {time_bucket("changed_at")} AS hour_start,
                 count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed
          FROM changes GROUP BY ALL)"""

SELLER_SCORECARD = f"""
    WITH placed AS (
        SELECT seller_id, {week("event_time")} AS week_start, count(*) AS order_count,
               count(*) FILTER (NOT shipped) AS unshipped_orders, count(*) FILTER (late) AS late_pickup_orders,
               {_SLA_OUTCOME_AGGS}
        FROM (SELECT *, EXISTS (FROM shipment_created s WHERE s.order_id = o.order_id) AS shipped,
                     EXISTS (FROM shipment_created s WHERE s.order_id = o.order_id
                             AND actual_pickup_at > o.event_time + INTERVAL 48 HOUR) AS late
              FROM {_DELIVERED_ORDERS} o WHERE seller_id IS NOT NULL)
        GROUP BY ALL),
    active AS (
        SELECT seller_id, {week("event_time")} AS week_start, count(*) AS activity_count,
               avg(review_score) AS avg_review_score
        FROM seller_activity WHERE seller_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
    SELECT seller_id, week_start, coalesce(order_count, 0) AS order_count,
           coalesce(unshipped_orders, 0) AS unshipped_orders, coalesce(late_pickup_orders, 0) AS late_pickup_orders,
           coalesce(within_sla_orders, 0) AS within_sla_orders, coalesce(breached_orders, 0) AS breached_orders,
           coalesce(activity_count, 0) AS activity_count, avg_review_score
    FROM placed FULL JOIN active USING (seller_id, week_start)"""

SELLER_DEGRADATION_EPISODES = f"""
    WITH low AS (
        SELECT *, lag(hour_start) OVER (PARTITION BY seller_id ORDER BY hour_start)
                  IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS begins
        FROM {_HOURLY_SCORES} WHERE score < 3.5 - 1e-9)
    SELECT seller_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
           count(*) AS low_hours, sum(reviews)::BIGINT AS review_count, min(score) AS worst_score
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY seller_id ORDER BY hour_start) AS episode FROM low)
    GROUP BY seller_id, episode HAVING count(*) >= 2"""

SLA_BY_SELLER_HEALTH = f"""
    SELECT product_category,
           CASE WHEN score IS NULL THEN 'unknown' WHEN score < 3.5 - 1e-9 THEN 'low' ELSE 'good' END AS health,
           count(*) AS order_count, {_SLA_OUTCOME_AGGS}
    FROM (SELECT *, (SELECT arg_max(score, hour_start) FROM {_HOURLY_SCORES} h
                     WHERE h.seller_id = o.seller_id AND hour_start + INTERVAL 1 HOUR <= o.event_time) AS score
          FROM {_DELIVERED_ORDERS} o)
    GROUP BY ALL"""

CUSTOMERS_HIT_BY_BREACHES = f"""
    SELECT seller_id, count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (breached) AS customers_breached
    FROM (SELECT *, EXISTS (FROM {deliveries()} d
                            WHERE d.order_id = o.order_id AND scanned_at > sla_deadline_at) AS breached
          FROM order_placed o WHERE seller_id IS NOT NULL AND customer_id IS NOT NULL)
    GROUP BY seller_id"""

# Actual transit hours per shipment. Also used as ground truth when evaluating forecasts.
SHIPMENT_TRANSITS = f"""
    SELECT *, (epoch_us(delivered_at) - epoch_us(actual_pickup_at)) / 3600e6 AS transit_hours
    FROM {DISTINCT_SHIPMENTS} LEFT JOIN {first_deliveries("shipment_id")} USING (shipment_id)"""

# Each order's actual order-to-delivery hours and whether it missed its deadline.
ORDER_OUTCOMES = f"""
    SELECT *, (epoch_us(delivered_at) - epoch_us(event_time)) / 3600e6 AS door_hours,
           (delivered_at <= sla_deadline_at) IS NOT TRUE AS missed
    FROM {_DELIVERED_ORDERS}"""

CARRIER_PERFORMANCE = f"""
    SELECT carrier_code, week_start, count(*) AS shipment_count, count(delivered_at) AS delivered_count,
           count(*) FILTER (delivered_at > estimated_delivery_at) AS late_count,
           avg((delivered_at > estimated_delivery_at)::INT) AS late_rate,
           avg(transit_hours) FILTER (transit_hours >= 0) AS avg_transit_hours
    FROM (SELECT *, {week("actual_pickup_at")} AS week_start FROM ({SHIPMENT_TRANSITS})) GROUP BY ALL"""

WORST_ZONES = f"""
    SELECT day,
           (row_number() OVER (PARTITION BY day ORDER BY failure_count DESC, delivered_count, delivery_zone))::INT
               AS position,
           delivery_zone, failure_count, delivered_count,
           failure_count / (failure_count + delivered_count) AS failure_share
    FROM (SELECT {day("scanned_at")} AS day, delivery_zone,
                 count(*) FILTER (status IN ('failed_attempt', 'returned')) AS failure_count,
                 count(*) FILTER (status = 'delivered') AS delivered_count
          FROM delivery_update WHERE scanned_at IS NOT NULL AND delivery_zone <> '000' GROUP BY ALL)
    WHERE failure_count > 0 QUALIFY position <= 10"""

DARK_ZONES = """
    WITH gaps AS (
        SELECT delivery_zone, produced_at AS silent_from,
               lead(produced_at) OVER (PARTITION BY delivery_zone ORDER BY produced_at) AS silent_until
        FROM (SELECT DISTINCT delivery_zone, produced_at FROM delivery_update
              WHERE produced_at IS NOT NULL AND delivery_zone <> '000'))
    SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
           (SELECT count(DISTINCT record_id) FROM delivery_update d
            WHERE d.delivery_zone = gaps.delivery_zone AND scanned_at > silent_from AND scanned_at < silent_until
              AND produced_at >= silent_until) AS queued_scans
    FROM gaps WHERE silent_until >= silent_from + INTERVAL 7200 SECOND"""
