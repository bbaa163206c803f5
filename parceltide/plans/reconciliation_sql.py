"""DuckDB SQL equivalents of the jobs in :mod:`parceltide.plans.reconciliation`."""

from parceltide.domain import ACTIVITY_TOPIC, ORDERS_TOPIC, SCANS_TOPIC, SHIPMENTS_TOPIC
from parceltide.plans import views_sql
from parceltide.plans.common_sql import (
    SLA_KEY_COLUMNS,
    latest_sla_rows,
    deliveries,
    eligible_orders,
    fault_condition,
    with_drop_reason,
    admitted_events,
    percent,
    null_safe_equals,
)
from parceltide.plans.faults_sql import inject_late_arrivals

_STATUS_EXPR = (
    "CASE WHEN abs_delta > 0 THEN 'diverged' ELSE 'within_tolerance' END AS status"
)


def _deltas(
    streaming_query: str,
    batch_query: str,
    join: str = "FULL",
    key: str = SLA_KEY_COLUMNS,
    metric: str = "within_sla_count",
    width: str = "5 MINUTE",
) -> str:
    start_expr, *dimension_exprs = (
        f"coalesce(s.{name}, b.{name})" for name in key.split(", ")
    )
    dimensions = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(dimension_exprs, key.split(", ")[1:])
    )
    return f"""(
        SELECT {start_expr} AS window_start, {start_expr} + INTERVAL {width} AS window_end, {dimensions},
               coalesce(s.{metric}, 0) AS streaming_value, coalesce(b.{metric}, 0) AS batch_value,
               abs(streaming_value - batch_value) AS abs_delta
        FROM ({streaming_query}) s {join} JOIN ({batch_query}) b ON {null_safe_equals("s", "b", key)})"""


_STORED_SLA_TABLES = (
    latest_sla_rows("sla_stream_writes"),
    latest_sla_rows("sla_batch_writes"),
)

RECOMPUTED_SLA = f"""
    SELECT * EXCLUDE (delivered_count, sla_compliance_pct),
           coalesce({percent("within_sla_count", "within_sla_count + breached_sla_count")}, 0) AS sla_compliance_pct
    FROM ({views_sql.FULFILLMENT_SLA})"""

PREVIOUS_DIVERGENCE = f"""
    SELECT DISTINCT {SLA_KEY_COLUMNS}, checked_at, abs_delta FROM reconciliation_audit
    WHERE status = 'diverged' AND checked_at = (SELECT max(checked_at) FROM reconciliation_audit)"""

STORED_TABLE_VERDICTS = f"""
    SELECT TIMESTAMPTZ '2025-03-04 12:05:00+00' AS checked_at, *, []::VARCHAR[] AS late_event_ids,
           CASE WHEN abs_delta > 0 THEN 'diverged'
                WHEN EXISTS (FROM ({PREVIOUS_DIVERGENCE}) earlier WHERE {null_safe_equals("earlier", "deltas")}) THEN 'converged'
                ELSE 'within_tolerance' END AS status
    FROM {_deltas(*_STORED_SLA_TABLES)} deltas"""

SHARED_KEY_VERDICTS = (
    f"SELECT *, {_STATUS_EXPR} FROM {_deltas(*_STORED_SLA_TABLES, join='INNER')}"
)

GATE = f"""
    SELECT count(*) FILTER (abs_delta > 0) = 0 AS passed, 'ERROR' AS severity, count(*) AS windows_checked,
           count(*) FILTER (abs_delta > 0) AS diverged_windows, coalesce(max(abs_delta), 0) AS max_abs_delta,
           0::BIGINT AS tolerance
    FROM {_deltas(*_STORED_SLA_TABLES)}"""

VERDICTS_FROM_EVENTS = f"""
    SELECT TIMESTAMPTZ '2025-03-31 00:00:00+00' AS checked_at, *, {_STATUS_EXPR}
    FROM {_deltas(views_sql.fulfillment_sla(admitted_events(ORDERS_TOPIC), admitted_events(SCANS_TOPIC)), views_sql.FULFILLMENT_SLA)}"""


def _drill_check(cte_name: str, lag_seconds: int, earlier: str | None = None) -> str:
    streaming_query = views_sql.fulfillment_sla(
        f"(FROM {cte_name}_orders WHERE reason IS NULL)"
    )
    previously_diverged = (
        f"EXISTS (FROM {earlier}_keys e WHERE e.abs_delta > 0 AND {null_safe_equals('e', 'k')})"
        if earlier
        else "false"
    )
    return f"""
        {cte_name}_orders AS {with_drop_reason("drilled", "event_time", f"{lag_seconds} SECOND")},
        {cte_name}_keys AS {_deltas(streaming_query, views_sql.fulfillment_sla("drilled"))},
        {cte_name} AS (
            SELECT {lag_seconds} AS lag_seconds,
                   (SELECT count(event_time) FROM order_placed WHERE {fault_condition("late_arrival", 0.10)}) AS orders_delayed,
                   (SELECT count(reason) FROM {cte_name}_orders) AS orders_dropped,
                   count(*) AS keys_checked, count(*) FILTER (abs_delta > 0) AS keys_diverged,
                   count(*) FILTER (abs_delta = 0 AND differed) AS keys_converged,
                   coalesce(max(abs_delta), 0) AS max_abs_delta
            FROM (SELECT *, {previously_diverged} AS differed FROM {cte_name}_keys k))"""


FAULT_DRILL = f"""
    WITH drilled AS {inject_late_arrivals("order_placed", 0.10, 18000)},
    {_drill_check("narrow", 300)}, {_drill_check("wide", 21600, earlier="narrow")}
    SELECT * FROM narrow UNION ALL SELECT * FROM wide"""

LATE_EVENT_ATTRIBUTION = f"""
    SELECT {SLA_KEY_COLUMNS}, count(*) AS abs_delta,
           list_sort(list_distinct(flatten(list([CASE WHEN o.reason IS NOT NULL THEN o.event_id END,
                                                 CASE WHEN d.reason IS NOT NULL THEN d.event_id END]))))
               AS late_event_ids
    FROM {eligible_orders(with_drop_reason(ORDERS_TOPIC, "event_time"))} o JOIN {deliveries(with_drop_reason(SCANS_TOPIC, "scanned_at"))} d USING (order_id)
    WHERE scanned_at <= sla_deadline_at AND (o.reason IS NOT NULL OR d.reason IS NOT NULL)
    GROUP BY {SLA_KEY_COLUMNS}"""

_ZONE_DELTAS = _deltas(
    views_sql.zone_status(admitted_events(SCANS_TOPIC)),
    views_sql.ZONE_STATUS,
    key="window_start, delivery_zone",
    metric="delivered_count",
)
ZONE_VERDICTS = f"""
    SELECT *, {_STATUS_EXPR} FROM {_ZONE_DELTAS}
    WHERE window_end <= (SELECT max(scanned_at) - INTERVAL 5 MINUTE FROM delivery_update)"""

_HEALTH_DELTAS = _deltas(
    views_sql.seller_health(admitted_events(ACTIVITY_TOPIC)),
    views_sql.SELLER_HEALTH,
    key="window_start, seller_id, state_code",
    metric="activity_event_count",
    width="1 HOUR",
)
HEALTH_VERDICTS = f"""
    SELECT *, {_STATUS_EXPR} FROM {_HEALTH_DELTAS}
    WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM seller_activity)"""

WRONG_SHIPMENT_ALERTS = f"""
    WITH streamed AS (
        SELECT * EXCLUDE (window_start, window_end) FROM ({views_sql.late_shipments(admitted_events(ORDERS_TOPIC), admitted_events(SHIPMENTS_TOPIC))})),
    whole AS (SELECT * EXCLUDE (window_start, window_end) FROM ({views_sql.LATE_SHIPMENTS}))
    SELECT *, 'false_alert' AS verdict FROM (FROM streamed EXCEPT FROM whole)
    UNION ALL SELECT *, 'missed_alert' FROM (FROM whole EXCEPT FROM streamed)"""

DAILY_CHECKS = f"""
    WITH checks AS (SELECT TIMESTAMPTZ '2025-03-04 00:00:00+00' + to_hours(24 * range) AS checked_at FROM range(28)),
    deltas AS (
        SELECT checked_at, {SLA_KEY_COLUMNS},
               count(*) FILTER (scanned_at <= checked_at AND scanned_at <= sla_deadline_at)
               - count(*) FILTER (scanned_at <= checked_at AND scanned_at <= sla_deadline_at
                                  AND o.produced_at <= checked_at AND d.produced_at <= checked_at) AS delta
        FROM {eligible_orders()} o LEFT JOIN {deliveries()} d USING (order_id) JOIN checks ON o.event_time <= checked_at
        GROUP BY ALL),
    fed AS (SELECT *, lag(delta, 1, 0) OVER (PARTITION BY {SLA_KEY_COLUMNS} ORDER BY checked_at) AS earlier FROM deltas)
    SELECT checked_at, count(delta) AS keys_checked, count(*) FILTER (delta > 0) AS keys_diverged,
           count(*) FILTER (delta = 0 AND earlier > 0) AS keys_converged,
           count(*) FILTER (delta = 0 AND earlier = 0) AS keys_within_tolerance,
           coalesce(max(delta), 0) AS max_abs_delta
    FROM checks LEFT JOIN fed USING (checked_at) GROUP BY checked_at"""

VERDICT_SUMMARY = """
    WITH scoped AS (
        SELECT 'all' AS scope, * FROM reconciliation_audit
        UNION ALL
        SELECT 'latest', * FROM reconciliation_audit
        WHERE checked_at = (SELECT max(checked_at) FROM reconciliation_audit))
    SELECT scope, status, count(*) AS verdict_count, max(scope_total) AS scope_total, max(abs_delta) AS max_abs_delta
    FROM (SELECT *, count(*) OVER (PARTITION BY scope) AS scope_total FROM scoped) GROUP BY scope, status"""

DIVERGENCE_EPISODES = f"""
    WITH checks AS (
        SELECT *, count(*) FILTER (status <> 'diverged') OVER history AS episode,
               lead(checked_at) OVER history AS next_check
        FROM (SELECT DISTINCT * FROM reconciliation_audit) WINDOW history AS (PARTITION BY {SLA_KEY_COLUMNS} ORDER BY checked_at))
    SELECT {SLA_KEY_COLUMNS}, min(checked_at) AS diverged_at, count(*) AS checks_diverged, max(abs_delta) AS peak_abs_delta,
           last(next_check ORDER BY checked_at) AS recovered_at,
           (epoch_us(recovered_at) - epoch_us(diverged_at)) // 1000000 AS recovery_seconds
    FROM checks WHERE status = 'diverged' GROUP BY {SLA_KEY_COLUMNS}, episode"""
