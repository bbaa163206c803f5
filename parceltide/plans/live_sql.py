"""DuckDB SQL for the expected contents of the :mod:`parceltide.plans.live` tables at the end of the replay."""

from collections.abc import Mapping

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.operators.catalog import ALL_VIEWS
from parceltide.plans import views_sql
from parceltide.plans.common_sql import (
    SLA_KEY_COLUMNS,
    day,
    with_drop_reason,
    admitted_events,
    null_safe_equals,
    union_by_name,
    event_time_column,
)
from parceltide.plans.faults_sql import SCHEDULED_FAULT_EVENTS, inject_zone_blackouts
from parceltide.plans.transport_sql import accepted_messages
from parceltide.schemas import DOUBLE, TABLE_SCHEMAS, TIMESTAMP

VIEW_TOTALS = {
    "fulfillment_sla": "sum(within_sla_count)",
    "seller_health": "sum(activity_event_count)",
    "seller_alerts": "count(DISTINCT seller_id)",
    "late_shipments": "count(*) FILTER (alert_status = 'late_pickup')",
    "zone_status": "sum(delivered_count)",
}


def all_views(relations: Mapping[str, str]) -> dict[str, str]:
    """Build queries for the five views as stored in keyed tables, from one relation per topic. All include ``window_end``."""
    health_query = views_sql.seller_health(relations[ACTIVITY_TOPIC])
    return {
        "fulfillment_sla": views_sql.fulfillment_sla(
            relations[ORDERS_TOPIC], relations[SCANS_TOPIC]
        ),
        "seller_health": health_query,
        "seller_alerts": f"SELECT *, alert_window_end AS window_end FROM ({views_sql.seller_alerts(health_query)})",
        "late_shipments": f"SELECT DISTINCT * FROM ({views_sql.late_shipments(relations[ORDERS_TOPIC], relations[SHIPMENTS_TOPIC])})",
        "zone_status": views_sql.zone_status(relations[SCANS_TOPIC]),
    }


def daily_totals(relations: Mapping[str, str]) -> str:
    """Build a query for each view's row count and total per day."""
    return union_by_name(
        f"""SELECT '{name}' AS view_name, {day("window_end")} AS day, count(*) AS row_count,
                   ({VIEW_TOTALS[name]})::BIGINT AS total
            FROM ({query}) GROUP BY ALL"""
        for name, query in all_views(relations).items()
    )


def _drop_late_messages(messages: str, topic: str, lag: str = "5 MINUTE") -> str:
    return f"(FROM {with_drop_reason(messages, event_time_column(topic), lag, 'appended_at')} WHERE reason IS NULL)"


def _admitted_messages(topic: str) -> str:
    return _drop_late_messages(f"({accepted_messages(topic, 'appended_at')})", topic)


LIVE_FULFILLMENT_SLA = views_sql.fulfillment_sla(
    admitted_events(ORDERS_TOPIC), admitted_events(SCANS_TOPIC)
)
LIVE_SELLER_HEALTH = views_sql.seller_health(admitted_events(ACTIVITY_TOPIC))
LIVE_SELLER_ALERTS = views_sql.seller_alerts(LIVE_SELLER_HEALTH)
LIVE_LATE_SHIPMENTS = f"SELECT DISTINCT * FROM ({views_sql.late_shipments(admitted_events(ORDERS_TOPIC), admitted_events(SHIPMENTS_TOPIC))})"
LIVE_ZONE_STATUS = views_sql.zone_status(admitted_events(SCANS_TOPIC))

DAILY_TOTALS_FROM_LOG = f"SELECT * FROM {daily_totals({topic: _admitted_messages(topic) for topic in TOPICS})}"

DAILY_TOTALS_BY_MODE = "SELECT * FROM " + union_by_name(
    f"SELECT '{mode}' AS mode, * FROM {daily_totals({topic: admitted_events(topic, lag) for topic in TOPICS})}"
    for mode, lag in (("standard", "5 MINUTE"), ("fault", "6 HOUR"))
)

SHIPMENT_STATUS = """
    SELECT shipment_id, order_id, status, location_state, delivery_zone, is_final,
           min(scanned_at) OVER (PARTITION BY shipment_id) AS first_scanned_at, scanned_at AS last_scanned_at
    FROM delivery_update WHERE shipment_id IS NOT NULL AND scanned_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id ORDER BY scanned_at DESC, coalesce(is_final, false) DESC, record_id DESC) = 1"""

ARRIVAL_BLACKOUT = f"""
    SELECT record_id, event_id, produced_at, delivery_zone, masked FROM {inject_zone_blackouts("produced_at", "record_id")}"""

UNSHIPPED_ALERTS = """
    WITH placed AS (FROM order_placed WHERE order_id IS NOT NULL AND event_time IS NOT NULL),
    shipped AS (FROM shipment_created WHERE order_id IS NOT NULL AND event_time IS NOT NULL)
    SELECT order_id, order_placed_at, order_placed_at + INTERVAL 2 HOUR AS due_at, shipped_at,
           CASE WHEN shipped_at IS NULL THEN 'open' ELSE 'shipped_late' END AS alert_status
    FROM (SELECT order_id, min(event_time) AS order_placed_at FROM placed GROUP BY ALL)
    LEFT JOIN (SELECT order_id, min(event_time) AS shipped_at FROM shipped GROUP BY ALL) USING (order_id)
    WHERE coalesce(shipped_at > order_placed_at + INTERVAL 2 HOUR, true)
      AND order_placed_at + INTERVAL 2 HOUR
          <= (SELECT max(event_time) FROM (SELECT event_time FROM placed UNION ALL SELECT event_time FROM shipped))"""

_WITHIN_HORIZON = (
    "d.scanned_at BETWEEN o.event_time AND o.event_time + INTERVAL 336 HOUR"
)

CLOSED_SLA_WINDOWS = f"""
    WITH placed AS {admitted_events(ORDERS_TOPIC)}, scans AS {admitted_events(SCANS_TOPIC)}
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, seller_id, product_category, state_code,
           {views_sql.SLA_COUNT_AGGS}
    FROM {views_sql.order_delivery_pairs("placed", "scans", _WITHIN_HORIZON)}
    WHERE window_start + INTERVAL '336 hours 10 minutes' <= (SELECT max(event_time) FROM placed)
      AND window_start + INTERVAL '336 hours 10 minutes' <= (SELECT max(scanned_at) FROM scans)
    GROUP BY {SLA_KEY_COLUMNS}"""


def _backfill_changes_query() -> str:
    views_before = all_views({topic: admitted_events(topic) for topic in TOPICS})
    views_after = all_views(
        {
            t: f"(FROM {t} WHERE produced_at IS NOT NULL AND {event_time_column(t)} IS NOT NULL)"
            for t in TOPICS
        }
    )
    float_columns_by_view = {
        "seller_health": ["avg_review_score"],
        "seller_alerts": ["current_score", "previous_score"],
    }
    queries = []
    for view in ALL_VIEWS:
        float_columns = float_columns_by_view.get(view.name, [])
        row_hash = (
            f"hash(*COLUMNS(* EXCLUDE ({', '.join([*float_columns, 'window_end'])})))"
        )
        change_conditions = ["a.content <> b.content"] + [
            f"(a.{name} IS DISTINCT FROM b.{name} AND (abs(a.{name} - b.{name}) <= 1e-9) IS NOT TRUE)"
            for name in float_columns
        ]
        queries.append(f"""
            SELECT '{view.name}' AS view_name, {day("ends")} AS day, count(*) FILTER (was IS NULL) AS rows_added,
                   count(*) FILTER (was IS NOT NULL AND content IS NOT NULL AND differs) AS rows_revised,
                   count(*) FILTER (content IS NULL) AS rows_removed, count(content) AS row_count,
                   coalesce({VIEW_TOTALS[view.name]}, 0)::BIGINT AS total
            FROM (SELECT a.*, b.content AS was, coalesce(a.window_end, b.window_end) AS ends,
                         {" OR ".join(change_conditions)} AS differs
                  FROM (SELECT *, {row_hash} AS content FROM ({views_after[view.name]})) a
                  FULL JOIN (SELECT *, {row_hash} AS content FROM ({views_before[view.name]})) b
                  ON {null_safe_equals("a", "b", ", ".join(view.keys))})
            GROUP BY ALL""")
    return f"SELECT * FROM {union_by_name(queries)}"


BACKFILL_CHANGES = _backfill_changes_query()


def _published_events(topic: str) -> str:
    """Build a query for a topic's fault-injected events after a message serialization round trip."""
    round_trip_exprs = {
        TIMESTAMP: "time_bucket(INTERVAL 1 SECOND, {0}) AS {0}",
        DOUBLE: "IF(isfinite({0}), {0}, NULL) AS {0}",
    }
    fields = (
        round_trip_exprs.get(field.dataType, "{0}").format(field.name)
        for field in TABLE_SCHEMAS[topic]
    )
    return f"""(SELECT appended_at, {", ".join(fields)} FROM damaged
                WHERE topic = '{topic}' AND {event_time_column(topic)} IS NOT NULL AND appended_at IS NOT NULL)"""


DRILLED_DAILY_TOTALS = f"""
    WITH damaged AS MATERIALIZED {SCHEDULED_FAULT_EVENTS}
    SELECT *, row_count <> batch_row_count OR total <> batch_total AS diverged
    FROM (SELECT view_name, day, coalesce(s.row_count, 0) AS row_count, coalesce(s.total, 0) AS total,
                 coalesce(b.row_count, 0) AS batch_row_count, coalesce(b.total, 0) AS batch_total
          FROM {daily_totals({topic: _drop_late_messages(_published_events(topic), topic) for topic in TOPICS})} s
          FULL JOIN {daily_totals({topic: _published_events(topic) for topic in TOPICS})} b USING (view_name, day))"""


def _lag_switch_check_query(
    check_number: int, check_date: str, mode: str, lag: str, whole_log: bool = False
) -> str:
    checked_at = f"TIMESTAMPTZ '{check_date} 00:00:00+00'"
    orders, scans = (
        f"(FROM {relation} WHERE appended_at < {checked_at} OR {whole_log})"
        for relation in ("placed", "scans")
    )
    streaming_sla = views_sql.fulfillment_sla(
        _drop_late_messages(orders, ORDERS_TOPIC, lag),
        _drop_late_messages(scans, SCANS_TOPIC, lag),
    )
    return f"""
        SELECT {check_number} AS number, {checked_at} AS checked_at, '{mode}' AS mode, {SLA_KEY_COLUMNS},
               max(IF(is_live, within_sla_count, 0)) AS streaming_value,
               max(IF(is_live, 0, within_sla_count)) AS batch_value, abs(streaming_value - batch_value) AS abs_delta
        FROM (SELECT *, true AS is_live FROM ({streaming_sla})
              UNION ALL SELECT *, false FROM ({views_sql.fulfillment_sla(orders, scans)}))
        GROUP BY {SLA_KEY_COLUMNS}"""


AUDIT_ACROSS_LAGS = f"""
    WITH placed AS MATERIALIZED ({accepted_messages(ORDERS_TOPIC, "appended_at")}),
    scans AS MATERIALIZED ({accepted_messages(SCANS_TOPIC, "appended_at")}),
    checks AS MATERIALIZED (
        {_lag_switch_check_query(1, "2025-03-17", "standard", "5 MINUTE")}
        UNION ALL {_lag_switch_check_query(2, "2025-03-24", "fault", "6 HOUR")}
        UNION ALL {_lag_switch_check_query(3, "2025-03-31", "standard", "5 MINUTE", whole_log=True)})
    SELECT * EXCLUDE (number),
           CASE WHEN abs_delta > 0 THEN 'diverged'
                WHEN EXISTS (FROM checks e WHERE e.number = c.number - 1 AND e.abs_delta > 0 AND {null_safe_equals("e", "c")})
                THEN 'converged' ELSE 'within_tolerance' END AS status
    FROM checks c"""
