"""Streaming jobs that incrementally maintain the view tables from incoming events."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ACTIVITY_TOPIC,
    HEALTH_WINDOW,
    STANDARD_WATERMARK_LAG,
    TOPICS,
)
from parceltide.operators.catalog import (
    ALL_VIEWS,
    FULFILLMENT_SLA,
    LATE_SHIPMENTS,
    SELLER_ALERTS,
    SELLER_HEALTH,
    ZONE_STATUS,
    View,
)
from parceltide.operators.changes import effective_changes
from parceltide.operators.events import filter_by_topic
from parceltide.result_store import read_view, view_table
from parceltide.schemas import TABLE_SCHEMAS
from parceltide.session import cached, run_concurrently
from parceltide.sources.tables import KeyedTable
from parceltide.streaming import revisions
from parceltide.streaming.event_log import EventLog
from parceltide.streaming.ingest import (
    get_accepted_events,
    decode_stream,
    message_table,
    get_rejected_messages,
    deduplicate_new_messages,
)
from parceltide.streaming.job import StreamingJob

_VIEW_UPDATERS = {
    FULFILLMENT_SLA: revisions.revise_sla,
    SELLER_HEALTH: revisions.revise_health,
    LATE_SHIPMENTS: revisions.revise_late_shipments,
    ZONE_STATUS: revisions.revise_zones,
}


class LiveViews(StreamingJob):
    """Maintains one keyed table per view from a stream of typed events.

    Every event, including late ones, is first written to :attr:`log`, which the views then read.
    """

    arrival = "produced_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Sequence[View] = ALL_VIEWS,
        lag: timedelta = STANDARD_WATERMARK_LAG,
    ):
        super().__init__(spark, folder)
        self.log = EventLog(spark, f"{folder}/events", lag, self.arrival)
        required_views = [*views, SELLER_HEALTH] if SELLER_ALERTS in views else views
        self.tables = {
            view: self.writes(view_table(spark, folder, view))
            for view in required_views
        }
        self.writes(self.log.table)
        self.settings = {"lag": lag, "views": sorted(view.name for view in self.tables)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_id = batch_id + len(self.log.readmissions())
        self.store_events(batch, write_id)
        self._revise_all(write_id)

    def backfill(self) -> int:
        """Backfill events dropped as late into their original windows, and return the write id.

        Call this while the stream is stopped; it can be resumed afterwards. Only changed rows are
        written. The backfill is idempotent: repeating or interrupting it never adds an event twice.
        """
        self._revise_all(self.log.table.latest().write_id)
        write_id = self.log.readmit_late()
        self._revise_all(write_id)
        return write_id

    def store_events(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch to the event log."""
        self.log.append(batch, batch_id)

    def _revise_all(self, write_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda view: self._revise(view, write_id),
            _VIEW_UPDATERS.keys() & self.tables.keys(),
        )

    def _revise(self, view: View, write_id: int) -> None:
        table = self.tables[view]
        alerts_table = self.tables.get(SELLER_ALERTS)
        if not table.committed(write_id):
            _VIEW_UPDATERS[view](
                self.log, table, write_id, partial(self._write, table, write_id)
            )
        if (
            view is SELLER_HEALTH
            and alerts_table
            and not alerts_table.committed(write_id)
        ):
            changed_from = revisions.first_open_window(
                self.log, ACTIVITY_TOPIC, write_id, HEALTH_WINDOW
            )
            revisions.recompute_alerts(
                table,
                alerts_table,
                changed_from,
                partial(self._write, alerts_table, write_id),
            )

    def _write(self, table: KeyedTable, write_id: int, changes: DataFrame) -> None:
        if write_id in self.log.readmissions():
            changes = effective_changes(changes, table.read(), table.keys).drop(
                "change"
            )
        table.upsert(changes, write_id)

    def read(self, view: View) -> DataFrame:
        """Return the current snapshot of a view."""
        return read_view(self.tables[view])

    def read_all(self) -> dict[View, DataFrame]:
        """Return the current snapshot of every view."""
        return {view: self.read(view) for view in self.tables}


class LiveViewsFromMessages(LiveViews):
    """:class:`LiveViews` that consumes raw broker messages, using the broker append time as the arrival time."""

    arrival = "appended_at"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Sequence[View] = ALL_VIEWS,
        lag: timedelta = STANDARD_WATERMARK_LAG,
    ):
        super().__init__(spark, folder, views, lag)
        self.quarantine = self.writes(message_table(spark, f"{folder}/quarantine"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_stream(stream)

    def store_events(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.append(
                deduplicate_new_messages(get_rejected_messages(batch), self.quarantine),
                batch_id,
            )
            self.log.append(
                deduplicate_new_messages(get_accepted_events(batch), self.log.table),
                batch_id,
            )

    def event_tables(self) -> dict[str, DataFrame]:
        """Return the accepted messages as one event table per topic, including events dropped from the views."""
        events = self.log.events().withColumnRenamed("message_id", "record_id")
        return {
            topic: filter_by_topic(events, topic).selectExpr(
                *TABLE_SCHEMAS[topic].names
            )
            for topic in TOPICS
        }
