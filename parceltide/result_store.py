"""The result store: views materialized as keyed tables, the batch recompute, and the reconciliation audit log."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import SLA_KEY
from parceltide.functions.times import (
    TimestampLike,
    timestamp_literal,
    shift_micros,
    to_micros,
)
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.catalog import View
from parceltide.operators.events import time_column
from parceltide.operators.recompute import recompute_sla
from parceltide.operators.reconcile import (
    SLA_CHECK,
    Check,
    to_audit_rows,
    get_diverged_keys,
    gate,
    reconcile,
)
from parceltide.operators.views import HEALTH_HELPER_AGGS
from parceltide.schemas import STORED_SLA_SCHEMA
from parceltide.session import cached
from parceltide.sources.datasets import require_same_rows
from parceltide.sources.tables import AppendTable, Commit, KeyedTable

logger = logging.getLogger(__name__)

# Grace period after a window ends before it is considered finished.
SYNC_GRACE = timedelta(seconds=60)


def view_table(spark: SparkSession, folder: str, view: View) -> KeyedTable:
    """Return the keyed table for a view under ``folder``."""
    return KeyedTable(spark, f"{folder}/{view.name}", view.keys, time=view.keys[0])


def read_view(table: KeyedTable) -> DataFrame:
    """Read the current rows of a view's table, dropping helper columns."""
    return table.read().drop(*HEALTH_HELPER_AGGS)


def _written(table: KeyedTable, write_id: int) -> DataFrame:
    """Return the rows stored by a single write, excluding tombstones."""
    return table.changes(write_id, write_id).filter("NOT _deleted").drop("_deleted")


def sync_view(
    view_df: DataFrame,
    table: KeyedTable,
    write_id: int | None = None,
    replace: bool = False,
) -> int:
    """Upsert all rows of a view and return the row count. An empty view writes nothing unless ``replace`` is set.

    With ``replace``, stored keys that are no longer in the view are deleted. Reusing a committed
    ``write_id`` with different rows raises :class:`StaleOutput`.
    """
    if write_id is not None and table.committed(write_id):
        committed_df = _written(table, write_id)
        require_same_rows(
            committed_df, view_df, f"Write {write_id} of {table.folder.path}"
        )
        return committed_df.count()
    with cached(view_df):
        row_count = view_df.count()
        if row_count or (replace and table.latest()):
            table.upsert(table.replacing(view_df) if replace else view_df, write_id)
    logger.info("Wrote %d rows to %s.", row_count, table.folder.path)
    return row_count


def sync_finished_windows(
    view: View,
    events: Mapping[str, DataFrame],
    table: KeyedTable,
    polled_at: datetime,
    grace: timedelta = SYNC_GRACE,
) -> Commit:
    """Upsert the view's windows that finished after the table's cursor, as of ``polled_at``.

    The cursor is committed with the rows, and the poll timestamp is the write ID, so polls are
    idempotent. Only the events that can fall into those windows are read.
    """
    existing_commit = table.committed(to_micros(polled_at))
    if existing_commit:
        return existing_commit
    cursor = table.marks().get("cursor")
    cutoff = timestamp_literal(polled_at - grace)
    primary_input, *other_inputs = (
        events[topic].filter(F.col("produced_at") <= timestamp_literal(polled_at))
        for topic in view.reads
    )
    event_time = F.col(time_column(next(iter(view.reads))))
    window_end = F.col(view.end)
    in_time_range = event_time < cutoff
    is_newly_finished = window_end <= cutoff
    if cursor is not None:
        in_time_range &= event_time >= timestamp_literal(
            shift_micros(cursor, -view.span)
        )
        is_newly_finished &= window_end > timestamp_literal(cursor)
    finished_windows = view.compute(
        primary_input.filter(in_time_range), *other_inputs
    ).filter(is_newly_finished)
    return table.upsert(finished_windows, to_micros(polled_at), {"cursor": view.end})


def to_stored_sla(view: DataFrame) -> DataFrame:
    """Convert SLA rows to the stored schema: drop ``delivered_count`` and fill null percentages with 0."""
    return view.selectExpr(*STORED_SLA_SCHEMA.names).fillna({"sla_compliance_pct": 0.0})


class AuditLog:
    """Append-only log of reconciliation checks, with one write per check."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, time="checked_at")

    def last_diverged(self, before: TimestampLike | None = None) -> DataFrame | None:
        """Return the diverged keys of the latest check, optionally ``before`` a write; ``None`` if there is no such check."""
        latest_commit = self.table.latest(
            None if before is None else to_micros(before) - 1
        )
        return latest_commit and get_diverged_keys(
            self._verdicts(latest_commit.write_id)
        )

    def record(
        self,
        verdicts: DataFrame,
        checked_at: TimestampLike,
        write_id: int | None = None,
        attribution: DataFrame | None = None,
    ) -> DataFrame:
        """Append a check's verdicts in key order and return the stored rows. If already committed, the rows must match."""
        write_id = to_micros(checked_at) if write_id is None else write_id
        audit_rows = to_audit_rows(verdicts, checked_at, attribution)
        if self.table.committed(write_id):
            require_same_rows(
                self._verdicts(write_id),
                audit_rows,
                f"Check {write_id} of {self.table.folder.path}",
            )
        self.table.append(audit_rows.orderBy(*SLA_KEY), write_id)
        return self._verdicts(write_id)

    def _verdicts(self, write_id: int) -> DataFrame:
        return self.table.history(write_id, write_id).drop("write_id")


def log_check_result(verdicts: DataFrame, tolerance: int = 0) -> Row:
    """Log and return the reconciliation gate's result row. Failures are logged at ERROR level."""
    gate_result = gate(verdicts, tolerance).first()
    logger.log(
        logging.INFO if gate_result.passed else logging.ERROR,
        "Reconciliation gate %s: audit_rows=%d diverged_windows=%d max_abs_delta=%d",
        "passed" if gate_result.passed else "failed",
        gate_result.windows_checked,
        gate_result.diverged_windows,
        gate_result.max_abs_delta,
    )
    return gate_result


def sla_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed SLA table at ``path``, versioned by ``window_end``."""
    return KeyedTable(
        spark,
        path,
        SLA_KEY,
        version="window_end",
        time="window_start",
        schema=STORED_SLA_SCHEMA,
    )


class ResultStore:
    """The streaming SLA table, the batch recompute table and their audit log, stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str, check: Check = SLA_CHECK):
        self.streamed = sla_table(spark, f"{folder}/fulfillment_sla")
        self.recomputed = sla_table(spark, f"{folder}/batch_recompute_fulfillment_sla")
        self.audit = AuditLog(spark, f"{folder}/reconciliation_audit")
        self.check = check

    def sync(
        self, view: DataFrame, write_id: int | None = None, replace: bool = False
    ) -> int:
        """Upsert rows of the SLA view into the streaming table using :func:`sync_view`."""
        return sync_view(to_stored_sla(view), self.streamed, write_id, replace)

    def recompute(
        self,
        orders: DataFrame,
        scans: DataFrame,
        write_id: int | None = None,
        replace: bool = False,
    ) -> int:
        """Recompute SLA rows from raw events and upsert them into the batch table using :func:`sync_view`."""
        return sync_view(
            recompute_sla(orders, scans), self.recomputed, write_id, replace
        )

    def reconcile(
        self,
        checked_at: TimestampLike,
        write_id: int | None = None,
        attribution: DataFrame | None = None,
        keys: DataFrame | None = None,
        replaced: bool = False,
    ) -> DataFrame:
        """Compare the tables as of ``write_id``, optionally limited to ``keys``; record, log and return the verdicts.

        If that write fully ``replaced`` both tables, a check of all keys skips reading earlier writes.
        """
        min_window_start = (
            None if keys is None else collect_min_timestamp(keys, "window_start")
        )
        streaming_df, batch_df = (
            (
                _written(table, write_id)
                if replaced and keys is None
                else table.read(write_id, min_window_start, keys)
            )
            for table in (self.streamed, self.recomputed)
        )
        previously_diverged = self.audit.last_diverged(
            checked_at if write_id is None else write_id
        )
        verdicts = reconcile(streaming_df, batch_df, self.check, previously_diverged)
        audit_rows = self.audit.record(verdicts, checked_at, write_id, attribution)
        log_check_result(audit_rows, self.check.tolerance)
        return audit_rows

    def gate(self, tolerance: int = 0) -> DataFrame:
        """Evaluate the reconciliation gate on the current state of both tables, ignoring the audit log."""
        return gate(
            reconcile(self.streamed.read(), self.recomputed.read(), self.check),
            tolerance,
        )
