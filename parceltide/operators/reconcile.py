"""Key-level reconciliation of a streaming result against its batch recompute."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import (
    HEALTH_WINDOW,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_KEY,
    SLA_WINDOW,
    ZONE_WINDOW,
)
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import (
    TimestampLike,
    timestamp_literal,
    shift,
    to_micros,
)
from parceltide.operators.crowding import find_skewed_keys, join_less_than
from parceltide.operators.deliveries import (
    IS_DELIVERY,
    find_skewed_delivery_keys,
    match_deliveries,
)
from parceltide.operators.events import filter_by_topic, union_all
from parceltide.operators.joins import join_null_safe
from parceltide.operators.lateness import filter_admitted
from parceltide.operators.views import (
    HEALTH_KEY,
    ZONE_KEY,
    filter_eligible_orders,
    shipment_alerts,
    with_window_end,
)
from parceltide.schemas import AUDIT_SCHEMA
from parceltide.session import durable

WITHIN_TOLERANCE = "within_tolerance"
DIVERGED = "diverged"
CONVERGED = "converged"


@dataclass(frozen=True)
class Check:
    """Reconciliation settings: the count metric to compare per windowed key and the allowed difference."""

    keys: Sequence[str] = SLA_KEY
    metric: str = "within_sla_count"
    window: timedelta = SLA_WINDOW
    tolerance: int = 0


SLA_CHECK = Check()
HEALTH_CHECK = Check(HEALTH_KEY, "activity_event_count", HEALTH_WINDOW)
ZONE_CHECK = Check(ZONE_KEY, "delivered_count", ZONE_WINDOW)


class GateFailed(Exception):
    """Raised when the streamed and recomputed tables differ by more than the tolerance."""


def reconcile(
    streamed: DataFrame,
    recomputed: DataFrame,
    check: Check = SLA_CHECK,
    previously_diverged: DataFrame | None = None,
    shared_only: bool = False,
    closed_by: Column | None = None,
) -> DataFrame:
    """Return one reconciliation result per key in either input. Each input must have one row per key.

    A key missing from one side counts as 0 there, unless ``shared_only`` excludes such keys. A key
    within tolerance is ``converged`` if it is in ``previously_diverged``. If ``closed_by`` is set,
    only windows that have ended by then are included.
    """
    inputs = [
        streamed.selectExpr(*check.keys, f"{check.metric} AS streaming_value"),
        recomputed.selectExpr(
            *check.keys, f"{check.metric} AS batch_value", "false AS _was_diverged"
        ),
    ]
    if previously_diverged is not None:
        inputs.append(
            previously_diverged.selectExpr(*check.keys, "true AS _was_diverged")
        )
    comparison_aggs = aliased_columns(
        streaming_value="coalesce(max(streaming_value), 0)",
        batch_value="coalesce(max(batch_value), 0)",
        _sides="count(streaming_value) + count(batch_value)",
        _was_diverged="bool_or(_was_diverged)",
    )
    status = f"""CASE WHEN abs_delta > {check.tolerance} THEN '{DIVERGED}'
                      WHEN _was_diverged THEN '{CONVERGED}' ELSE '{WITHIN_TOLERANCE}' END"""
    results = with_window_end(
        union_all(inputs)
        .groupBy(*check.keys)
        .agg(*comparison_aggs)
        .filter(f"_sides >= {2 if shared_only else 1}")
        .selectExpr("*", "abs(streaming_value - batch_value) AS abs_delta")
        .selectExpr("* EXCEPT (_sides, _was_diverged)", f"{status} AS status"),
        check.window,
    )
    return (
        results
        if closed_by is None
        else results.filter(F.col("window_end") <= closed_by)
    )


def to_audit_rows(
    results: DataFrame, checked_at: TimestampLike, attribution: DataFrame | None = None
) -> DataFrame:
    """Build audit rows from SLA results, adding the check time and event ids from :func:`attribute_late_events`."""
    empty_array = "CAST(array() AS ARRAY<STRING>)"
    if attribution is not None:
        results = join_null_safe(
            results, attribution.selectExpr(*SLA_KEY, "late_event_ids"), SLA_KEY, "left"
        )
    event_ids = (
        empty_array
        if attribution is None
        else f"coalesce(late_event_ids, {empty_array})"
    )
    audit_rows = results.withColumns(
        {
            "checked_at": timestamp_literal(checked_at),
            "late_event_ids": F.expr(event_ids),
        }
    )
    return audit_rows.selectExpr(*AUDIT_SCHEMA.names)


def get_diverged_keys(results: DataFrame, check: Check = SLA_CHECK) -> DataFrame:
    """Return the diverged keys, to pass as ``previously_diverged`` to the next reconciliation."""
    return results.filter(f"status = '{DIVERGED}'").selectExpr(*check.keys)


def gate(results: DataFrame, tolerance: int = 0) -> DataFrame:
    """Return a one-row quality gate that passes if no delta exceeds the tolerance, ignoring stored statuses."""
    diverged_count = f"count_if(abs_delta > {tolerance})"
    return results.selectExpr(
        f"{diverged_count} = 0 AS passed",
        "'ERROR' AS severity",
        "count(*) AS windows_checked",
        f"{diverged_count} AS diverged_windows",
        "coalesce(max(abs_delta), 0) AS max_abs_delta",
        f"{tolerance}L AS tolerance",
    )


def enforce_gate(gate_df: DataFrame) -> None:
    """Raise :class:`GateFailed` unless the row from :func:`gate` passed."""
    result = gate_df.first()
    if not result.passed:
        raise GateFailed(
            f"{result.diverged_windows} of {result.windows_checked} windows differ by more than "
            f"{result.tolerance}; the largest difference is {result.max_abs_delta}."
        )


def attribute_late_events(marked_log: DataFrame) -> DataFrame:
    """Count on-time order-delivery pairs lost to dropped rows and list the events responsible, per affected SLA key.

    ``marked_log`` contains orders and scans as returned by ``mark_late``.
    """
    orders = filter_eligible_orders(
        filter_by_topic(marked_log, ORDERS_TOPIC)
    ).selectExpr(
        *SLA_KEY,
        "order_id",
        "sla_deadline_at",
        "drop_reason IS NOT NULL AS order_dropped",
        "IF(drop_reason IS NOT NULL, event_id, NULL) AS event_id",
    )
    scans = filter_by_topic(marked_log, SCANS_TOPIC).selectExpr(
        "*", "drop_reason IS NOT NULL AS scan_dropped"
    )
    skewed_keys = find_skewed_delivery_keys(orders, scans)
    dropped_matches = (
        match_deliveries(orders, scans, skewed_keys, cohort=["scan_dropped"])
        .filter("on_time > 0 AND (order_dropped OR scan_dropped)")
        .selectExpr(*SLA_KEY, "event_id", "on_time")
    )
    latest_deadlines = orders.groupBy("order_id", *SLA_KEY).agg(
        *aliased_columns(deadline="max(sla_deadline_at)")
    )
    dropped_deliveries = (
        scans.filter(
            f"scan_dropped AND {IS_DELIVERY} AND {all_not_null_sql('event_id')}"
        )
        .groupBy("order_id", "event_id")
        .agg(*aliased_columns(scanned_at="min(scanned_at)"))
    )
    unskewed_deliveries, unskewed_deadlines = skewed_keys.others(
        dropped_deliveries, latest_deadlines
    )
    dropped_on_time = unskewed_deliveries.join(unskewed_deadlines, "order_id").filter(
        "scanned_at <= deadline"
    )
    if skewed_keys.hashes is not None:
        skewed_deliveries, skewed_deadlines = map(
            durable, skewed_keys.among(dropped_deliveries, latest_deadlines)
        )
        dropped_on_time = dropped_on_time.unionByName(
            join_less_than(
                skewed_deliveries,
                "unix_micros(scanned_at)",
                skewed_deadlines,
                "unix_micros(deadline) + 1",
            )
        )
    return (
        union_all([dropped_matches, dropped_on_time.selectExpr(*SLA_KEY, "event_id")])
        .groupBy(*SLA_KEY)
        .agg(
            *aliased_columns(
                abs_delta="sum(on_time)",
                late_event_ids="sort_array(collect_set(event_id))",
            )
        )
    )


def find_shipment_alert_mismatches(marked_log: DataFrame) -> DataFrame:
    """Find alerts raised only by the stream (``false_alert``) or only from the full log (``missed_alert``).

    ``marked_log`` contains orders and shipments as returned by ``mark_late``.
    """
    skewed_keys = find_skewed_keys(
        filter_by_topic(marked_log, ORDERS_TOPIC),
        filter_by_topic(marked_log, SHIPMENTS_TOPIC),
    )

    def build_alerts(log: DataFrame, verdict: str) -> DataFrame:
        alerts = shipment_alerts(
            filter_by_topic(log, ORDERS_TOPIC),
            filter_by_topic(log, SHIPMENTS_TOPIC),
            crowded=skewed_keys,
        )
        return alerts.selectExpr("*", f"'{verdict}' AS verdict")

    all_alerts = build_alerts(filter_admitted(marked_log), "false_alert").union(
        build_alerts(marked_log, "missed_alert")
    )
    alert_columns = all_alerts.drop("verdict").columns
    return (
        all_alerts.groupBy(*alert_columns)
        .agg(*aliased_columns(verdict="IF(count(*) = 1, max(verdict), NULL)"))
        .filter(all_not_null_sql("verdict"))
    )


def replay_checks(
    orders: DataFrame,
    scans: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta,
) -> DataFrame:
    """Simulate periodic reconciliation checks while the stream catches up with events.

    At each check, the batch side sees every event that has occurred, and the stream only those that
    have also been produced. An on-time pair therefore causes a difference over one contiguous range
    of checks, so orders and deliveries only need to be matched once for all checks.
    """
    num_checks = (end - start) // interval + 1

    def first_check_index_sql(time_column: str) -> str:
        index = f"(unix_micros({time_column}) - ({to_micros(start)}L) + {to_micros(interval) - 1}L) DIV {to_micros(interval)}L"
        return f"int(least(greatest(coalesce({index}, {num_checks}), 0), {num_checks}))"

    def build_visibility_exprs(time_column: str, prefix: str) -> list[str]:
        event_index = first_check_index_sql(time_column)
        produced_index = first_check_index_sql("produced_at")
        return [
            f"{event_index} AS {prefix}_known",
            f"greatest({event_index}, {produced_index}) AS {prefix}_streamed",
        ]

    indexed_orders = filter_eligible_orders(orders).selectExpr(
        *SLA_KEY,
        "order_id",
        "sla_deadline_at",
        *build_visibility_exprs("event_time", "order"),
    )
    indexed_scans = scans.selectExpr("*", *build_visibility_exprs("scanned_at", "scan"))
    deltas = (
        match_deliveries(
            indexed_orders, indexed_scans, cohort=["scan_known", "scan_streamed"]
        )
        .selectExpr(
            *SLA_KEY,
            "on_time",
            "greatest(order_known, scan_known) AS known",
            "greatest(order_streamed, scan_streamed) AS streamed",
        )
        .filter("on_time > 0 AND known < streamed")
        .selectExpr(
            "*",
            f"explode(sequence(known, least(streamed, {num_checks - 1}))) AS check_no",
        )
        .groupBy("check_no", *SLA_KEY)
        .agg(*aliased_columns(delta="sum(IF(check_no < streamed, on_time, 0))"))
        .selectExpr("check_no", "delta")
    )
    key_counts = (
        indexed_orders.filter(f"order_known < {num_checks}")
        .groupBy(*SLA_KEY)
        .agg(*aliased_columns(known="min(order_known)"))
        .groupBy("known")
        .agg(*aliased_columns(new_keys="count(*)"))
        .selectExpr(
            "new_keys", f"explode(sequence(known, {num_checks - 1})) AS check_no"
        )
    )
    all_checks = orders.sparkSession.range(num_checks, numPartitions=1).selectExpr(
        "int(id) AS check_no"
    )
    summary_aggs = aliased_columns(
        keys_checked="coalesce(sum(new_keys), 0)",
        keys_diverged="count_if(delta > 0)",
        keys_converged="count_if(delta = 0)",
        keys_within_tolerance="coalesce(sum(new_keys), 0) - count(delta)",
        max_abs_delta="coalesce(max(delta), 0)",
    )
    checked_at = shift(
        f"timestamp_micros({to_micros(start)}L)", interval, "check_no"
    ).alias("checked_at")
    return (
        union_all([deltas, key_counts, all_checks])
        .groupBy(checked_at)
        .agg(*summary_aggs)
    )
