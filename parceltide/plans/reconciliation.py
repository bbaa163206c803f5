"""Jobs that reconcile streaming results: batch recomputes, comparisons, audits, quality gates and fault drills."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ACTIVITY_TOPIC,
    WATERMARK_LAGS,
    ORDERS_TOPIC,
    RECONCILE_INTERVAL,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    STANDARD_WATERMARK_LAG,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import DAY, SECOND, shift, to_micros, utc
from parceltide.operators import audit, faults, reconcile, views
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.dedup import current_sla_rows
from parceltide.operators.deliveries import find_skewed_delivery_keys
from parceltide.operators.events import (
    filter_by_topic,
    stack_tables,
    time_column,
    union_all,
)
from parceltide.operators.lateness import filter_admitted, mark_late
from parceltide.operators.reconcile import (
    CONVERGED,
    DIVERGED,
    HEALTH_CHECK,
    SLA_CHECK,
    ZONE_CHECK,
    Check,
)
from parceltide.result_store import AuditLog, ResultStore, log_check_result
from parceltide.schemas import SLA_WRITE_TABLES
from parceltide.session import run_concurrently, resolve_work_dir
from parceltide.sources.datasets import read_log, read_table, read_tables

logger = logging.getLogger(__name__)

STORE_CHECKED_AT = utc(2025, 3, 4, 12, 5)
FIRST_DAILY_CHECK = utc(2025, 3, 4)
END_OF_LOG = utc(2025, 3, 31)


def _read_current_sla_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        current_sla_rows(writes, SLA_CHECK.metric)
        for writes in read_tables(spark, data_dir, *SLA_WRITE_TABLES)
    ]


def batch_recompute_sla(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the SLA metric from raw events, independently of the view, and write it to a keyed table."""
    store = ResultStore(spark, resolve_work_dir(spark, "batch_recompute_sla", out_dir))
    store.recompute(*read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC))
    return store.recomputed.read()


def reconcile_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checked_at: datetime = STORE_CHECKED_AT,
    tolerance: int = 0,
) -> DataFrame:
    """Compare the two stored SLA tables, mark converged keys, and append the verdicts to the audit log.

    The audit log under ``out_dir`` continues from the one in ``data_dir``, which is read but never modified.
    """
    audit_log = AuditLog(
        spark,
        f"{resolve_work_dir(spark, 'reconcile_stored_tables', out_dir)}/reconciliation_audit",
    )
    diverged_keys = audit_log.last_diverged(checked_at) or previous_divergence(
        spark, data_dir
    )
    verdicts = reconcile.reconcile(
        *_read_current_sla_tables(spark, data_dir),
        Check(tolerance=tolerance),
        diverged_keys,
    )
    audit_records = audit_log.record(verdicts, checked_at)
    log_check_result(audit_records, tolerance)
    return audit_records


def reconcile_shared_keys(
    spark: SparkSession, data_dir: str, tolerance: int = 0
) -> DataFrame:
    """Compare only keys present in both stored tables, to distinguish value mismatches from missing windows."""
    return reconcile.reconcile(
        *_read_current_sla_tables(spark, data_dir),
        Check(tolerance=tolerance),
        shared_only=True,
    )


def reconciliation_gate(
    spark: SparkSession, data_dir: str, tolerance: int = 0, enforce: bool = False
) -> DataFrame:
    """Return a single row indicating whether the stored tables currently match.

    A failure is logged as an error, and also raises an exception if ``enforce`` is set.
    """
    verdicts = reconcile.reconcile(*_read_current_sla_tables(spark, data_dir))
    gate_result = literal_rows(
        spark, [log_check_result(verdicts, tolerance)], reconcile.gate(verdicts).schema
    )
    if enforce:
        reconcile.enforce_gate(gate_result)
    return gate_result


def reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checked_at: datetime = END_OF_LOG,
    lag: timedelta = STANDARD_WATERMARK_LAG,
    tolerance: int = 0,
    explain: bool = False,
) -> DataFrame:
    """Sync the streaming view, recompute in batch, compare the stored results, append to the audit log and run the gate.

    All writes use the check time as their write ID, so a rerun performs only the missing steps and
    raises if its input or options produce different rows. A later check fully overwrites both tables.
    A failed gate is logged as an error, but the verdicts are still returned. With ``explain``,
    the audit log also lists the dropped events that caused each divergence.
    """
    store = ResultStore(
        spark,
        resolve_work_dir(spark, "reconciliation_run", out_dir),
        Check(tolerance=tolerance),
    )
    run_id = to_micros(checked_at)
    orders, scans = read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    marked_events = mark_late(
        stack_tables({ORDERS_TOPIC: orders, SCANS_TOPIC: scans}), lag
    )

    def sync() -> int:
        admitted = filter_admitted(marked_events)
        return store.sync(
            views.fulfillment_sla(
                filter_by_topic(admitted, ORDERS_TOPIC),
                filter_by_topic(admitted, SCANS_TOPIC),
            ),
            run_id,
            replace=True,
        )

    def recompute() -> int:
        return store.recompute(orders, scans, run_id, replace=True)

    run_concurrently(spark, lambda step: step(), [sync, recompute])
    attribution = reconcile.attribute_late_events(marked_events) if explain else None
    return store.reconcile(checked_at, run_id, attribution).drop("late_event_ids")


def fault_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate: float = 0.10,
    max_delay: timedelta = timedelta(hours=5),
    seed: int = faults.DEFAULT_SEED,
    started_at: datetime = END_OF_LOG,
) -> DataFrame:
    """Inject late orders and measure the view's divergence at the standard watermark lag and convergence at the longer one.

    Return one row per check. Both checks are written to the audit log, and the second uses the first's diverged keys.
    """
    store = ResultStore(spark, resolve_work_dir(spark, "fault_drill", out_dir))
    orders, scans = read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC)
    orders_with_delays = faults.inject_late(
        orders.selectExpr("*", "event_time AS true_time"), rate, max_delay, seed
    )
    skewed_keys = find_skewed_delivery_keys(orders, scans)
    store.recompute(orders_with_delays, scans, to_micros(started_at), replace=True)

    order_aggs = aliased_columns(
        orders_delayed="count_if(event_time < true_time)",
        orders_dropped="count(drop_reason)",
    )
    key_aggs = aliased_columns(
        keys_checked="count(status)",
        keys_diverged=f"count_if(status = '{DIVERGED}')",
        keys_converged=f"count_if(status = '{CONVERGED}')",
        max_abs_delta="coalesce(max(abs_delta), 0)",
    )
    check_summaries = []
    for check_index, lag in enumerate(WATERMARK_LAGS.values()):
        marked_orders = mark_late(stack_tables({ORDERS_TOPIC: orders_with_delays}), lag)
        streaming_sla = views.fulfillment_sla(
            filter_admitted(marked_orders), scans, crowded=skewed_keys
        )
        checked_at = started_at + check_index * RECONCILE_INTERVAL
        diverged_keys = store.audit.last_diverged(checked_at)
        verdicts = reconcile.reconcile(
            streaming_sla, store.recomputed.read(), SLA_CHECK, diverged_keys
        )
        audit_records = store.audit.record(verdicts, checked_at)
        orders_and_verdicts = union_all(
            [
                marked_orders.select("event_time", "true_time", "drop_reason"),
                audit_records,
            ]
        )
        check_summaries.append(
            orders_and_verdicts.agg(
                *aliased_columns(lag_seconds=f"{lag // SECOND}"), *order_aggs, *key_aggs
            )
        )
    logger.info(
        "The drill ended %s.",
        (
            "clean"
            if log_check_result(audit_records).passed
            else "with keys still diverged"
        ),
    )
    return union_all(check_summaries)


def attribute_late_events(
    spark: SparkSession, data_dir: str, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Attribute each SLA window's divergence to the dropped orders and deliveries that caused it."""
    return reconcile.attribute_late_events(
        mark_late(read_log(spark, data_dir, [ORDERS_TOPIC, SCANS_TOPIC]), lag)
    )


def _reconcile_closed_windows(
    log: DataFrame,
    topic: str,
    compute_totals: Callable[[DataFrame], DataFrame],
    check: Check,
    lag: timedelta,
) -> DataFrame:
    watermark = log.select(shift(f"max({time_column(topic)})", -lag)).scalar()
    return reconcile.reconcile(
        compute_totals(filter_admitted(mark_late(log, lag))),
        compute_totals(log),
        check,
        closed_by=watermark,
    )


def reconcile_zone_status(
    spark: SparkSession, data_dir: str, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Reconcile the zone view's closed windows against all scans to find where queued scans were dropped."""
    return _reconcile_closed_windows(
        read_log(spark, data_dir, [SCANS_TOPIC]),
        SCANS_TOPIC,
        views.zone_totals,
        ZONE_CHECK,
        lag,
    )


def reconcile_seller_health(
    spark: SparkSession, data_dir: str, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Reconcile the health view's closed hourly windows against all activity to find sellers scored on incomplete data."""
    activity = read_log(spark, data_dir, [ACTIVITY_TOPIC])
    return _reconcile_closed_windows(
        activity, ACTIVITY_TOPIC, views.health_totals, HEALTH_CHECK, lag
    )


def reconcile_shipment_alerts(
    spark: SparkSession, data_dir: str, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Find false or missed shipment alerts caused by the stream dropping an order or a shipment."""
    return reconcile.find_shipment_alert_mismatches(
        mark_late(read_log(spark, data_dir, [ORDERS_TOPIC, SHIPMENTS_TOPIC]), lag)
    )


def reconcile_catch_up(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_DAILY_CHECK,
    last: datetime = END_OF_LOG,
    every: timedelta = DAY,
) -> DataFrame:
    """Simulate periodic checks (daily by default) to show keys diverging and converging as a lagging stream catches up."""
    return reconcile.replay_checks(
        *read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC), first, last, every
    )


def previous_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diverged keys from the latest stored check, which are the baseline for the next check."""
    return audit.get_last_diverged_keys(
        read_table(spark, data_dir, "reconciliation_audit")
    )


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audit verdicts by status, across all checks and for the latest check."""
    return audit.verdict_summary(read_table(spark, data_dir, "reconciliation_audit"))


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each key diverged, by how much, and how long it took to converge."""
    return audit.divergence_episodes(
        read_table(spark, data_dir, "reconciliation_audit")
    )
