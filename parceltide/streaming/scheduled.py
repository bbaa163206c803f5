"""Scheduled sync and reconciliation jobs that run alongside the live views.

Both jobs are streaming queries over the commits of their source table, so Spark's triggers handle
scheduling, its checkpoints track progress, and nothing runs unless there are new commits.

A result store write id is derived from the live views' generation and latest batch id. The first
sync and reconciliation of a generation process all data; later runs are incremental.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parceltide.domain import (
    ORDERS_TOPIC,
    RECONCILE_INTERVAL,
    SCANS_TOPIC,
    SLA_KEY,
    SYNC_INTERVAL,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.catalog import FULFILLMENT_SLA
from parceltide.operators.events import filter_by_topic, union_all
from parceltide.operators.recompute import (
    RECOMPUTED_COUNTS,
    RECOMPUTED_KEY,
    recompute_sla,
    with_evaluated_compliance,
)
from parceltide.result_store import ResultStore, to_stored_sla
from parceltide.session import cached
from parceltide.sources.tables import AppendTable
from parceltide.streaming.event_log import build_order_id_filter
from parceltide.streaming.job import StreamingJob
from parceltide.streaming.live_views import LiveViews

_WRITES_PER_GENERATION = 2**40


class _ResultStoreJob(StreamingJob):
    """Runs one :meth:`step` per trigger that finds new commits. Each step reads its progress from the tables."""

    def __init__(
        self, folder: str, live_views: LiveViews, store: ResultStore, generation: int
    ):
        super().__init__(live_views.spark, f"{folder}-{generation}")
        self.live = live_views
        self.store = store
        self.first_id = generation * _WRITES_PER_GENERATION
        self.busy = Lock()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.run_now()

    def run_now(self) -> None:
        """Run one step, waiting for any step in progress to finish first."""
        with self.busy:
            self.step()

    def step(self) -> None:
        """Bring the job's tables up to date."""
        raise NotImplementedError

    def last_write(self, table: AppendTable) -> int | None:
        """Return the id of this generation's latest write to a result store table, if any."""
        latest = table.latest()
        return latest.write_id if latest and latest.write_id >= self.first_id else None


class SlaSync(_ResultStoreJob):
    """Upserts the SLA rows that changed since the last sync into the result store."""

    def step(self) -> None:
        source = self.live.tables[FULFILLMENT_SLA]
        target = self.store.streamed
        synced_id = self.last_write(target)
        latest_commit = source.latest()
        if not latest_commit:
            return
        if synced_id is None:
            updates = target.replacing(
                to_stored_sla(source.read(latest_commit.write_id))
            )
        else:
            updates = to_stored_sla(
                source.changes(synced_id - self.first_id + 1, latest_commit.write_id)
            )
        target.upsert(updates, self.first_id + latest_commit.write_id)
        target.merge_recent()


class SlaCheck(_ResultStoreJob):
    """Reconciles the synced table with a recompute of the raw events up to the same live batch.

    Both sides have read the same events, so a divergence means data loss rather than lag. A check
    covers the keys that either side has written since the previous check, plus those still diverged.
    Its timestamp is the arrival time of the last event it covers.
    """

    def step(self) -> None:
        store = self.store
        synced_id = self.last_write(store.streamed)
        checked_id = self.last_write(store.audit.table)
        if synced_id in (None, checked_id):
            return
        if not store.recomputed.committed(synced_id):
            self._recompute(synced_id)
        checked_at = self.live.log.table.marks(synced_id - self.first_id).get("time", 0)
        if checked_id is None:
            store.reconcile(checked_at, synced_id)
        else:
            tables = (store.streamed, store.recomputed)
            changed_keys = (
                table.history(checked_id + 1, synced_id).select(*SLA_KEY)
                for table in tables
            )
            with cached(
                union_all([*changed_keys, store.audit.last_diverged()]).distinct()
            ) as keys:
                store.reconcile(checked_at, synced_id, keys=keys)
        store.recomputed.merge_recent()

    def _recompute(self, write_id: int) -> None:
        """Recompute the orders affected by new events, with and without those events, and apply the delta."""

        def compute_sla(events: DataFrame) -> DataFrame:
            return recompute_sla(
                filter_by_topic(events, ORDERS_TOPIC),
                filter_by_topic(events, SCANS_TOPIC),
            )

        log = self.live.log
        table = self.store.recomputed
        last_batch_id = write_id - self.first_id
        if (previous_id := self.last_write(table)) is None:
            table.upsert(
                table.replacing(compute_sla(log.events(last=last_batch_id))), write_id
            )
            return
        new_events = log.events(previous_id - self.first_id + 1, last_batch_id)
        old_events = build_order_id_filter([new_events], new_events.count())(
            log.events(last=previous_id - self.first_id)
        )
        with cached(old_events):
            negated = compute_sla(old_events).selectExpr(
                *RECOMPUTED_KEY, *(f"-{name} AS {name}" for name in RECOMPUTED_COUNTS)
            )
            with cached(
                union_all([compute_sla(old_events.unionByName(new_events)), negated])
            ) as deltas:
                stored = table.read(
                    since=collect_min_timestamp(deltas, "window_start"), matching=deltas
                )
                sums = aliased_columns(
                    **{name: f"sum({name})" for name in RECOMPUTED_COUNTS}
                )
                totals = union_all([deltas, stored]).groupBy(*RECOMPUTED_KEY).agg(*sums)
                table.upsert(with_evaluated_compliance(totals), write_id)


class ScheduledReconciliation:
    """Populates a result store under ``folder`` from live views maintained by another query or process."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        live_views: LiveViews,
        generation: int = 0,
    ):
        self.store = ResultStore(spark, folder)
        self._live_sla = live_views.tables[FULFILLMENT_SLA]
        self._sync = SlaSync(f"{folder}/sync", live_views, self.store, generation)
        self._check = SlaCheck(f"{folder}/check", live_views, self.store, generation)

    def start(
        self,
        sync_every: timedelta = SYNC_INTERVAL,
        reconcile_every: timedelta = RECONCILE_INTERVAL,
    ) -> list[StreamingQuery]:
        """Start the sync and reconciliation queries, which run until stopped."""
        return [
            self._sync.start(self._live_sla.commit_stream(), sync_every),
            self._check.start(self.store.streamed.commit_stream(), reconcile_every),
        ]

    @contextmanager
    def running(
        self, sync_every: timedelta, reconcile_every: timedelta
    ) -> Iterator[None]:
        """Run both queries for the duration of a ``with`` block, then run a final sync and reconciliation."""
        queries = self.start(sync_every, reconcile_every)
        try:
            yield
            for query in queries:
                if error := query.exception():
                    raise error
        finally:
            for job, query in zip((self._sync, self._check), queries):
                # Wait for any step in progress, so that it is not cancelled and rerun.
                with job.busy:
                    pass
                query.stop()
        self.run_now()

    def run_now(self) -> None:
        """Sync and then reconcile immediately, outside the schedule."""
        self._sync.run_now()
        self._check.run_now()
