"""A live system with a switchable watermark lag: successive generations of views share one result store."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC, STANDARD_WATERMARK_LAG
from parceltide.functions.times import MICROSECOND, to_micros
from parceltide.operators.catalog import FULFILLMENT_SLA
from parceltide.operators.events import filter_by_topic
from parceltide.result_store import ResultStore
from parceltide.sources.files import Folder
from parceltide.streaming.live_views import LiveViewsFromMessages
from parceltide.streaming.scheduled import ScheduledReconciliation


class LiveSystem:
    """Creates a new generation of live views whenever the watermark lag changes.

    Events dropped under one lag stay dropped, so a new lag requires rebuilding the views from the
    first message. Each change is recorded in one small file, ``lags/<generation>``. Earlier
    generations are unchanged and remain readable while the new one catches up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._store_path = f"{self.folder.path}/store"
        self.store = ResultStore(spark, self._store_path)

    def views(self, lag: timedelta | None = None) -> LiveViewsFromMessages:
        """Return the current views, or a new generation if ``lag`` differs from the current lag."""
        generation_id = self._current()
        if generation_id < 0:
            return self.generation(0, STANDARD_WATERMARK_LAG if lag is None else lag)
        current_lag = int(self.folder.read_text(f"lags/{generation_id}")) * MICROSECOND
        return (
            self.generation(generation_id, current_lag)
            if lag in (None, current_lag)
            else self.generation(generation_id + 1, lag)
        )

    def generation(self, generation_id: int, lag: timedelta) -> LiveViewsFromMessages:
        """Return a generation's views, registering it if it is new. Generation 0 is stored in the root folder."""
        if not self.folder.has(f"lags/{generation_id}"):
            self.folder.create("lags")
            self.folder.publish_text(f"lags/{generation_id}", str(to_micros(lag)))
        path = (
            f"{self.folder.path}/generation-{generation_id}"
            if generation_id
            else self.folder.path
        )
        return LiveViewsFromMessages(self.spark, path, lag=lag)

    def schedule(self, live_views: LiveViewsFromMessages) -> ScheduledReconciliation:
        """Return the scheduled sync and reconciliation job for the current views."""
        return ScheduledReconciliation(
            self.spark, self._store_path, live_views, self._current()
        )

    def check(self, live_views: LiveViewsFromMessages, checked_at: datetime) -> None:
        """Reconcile every key, unless this check is already in the audit table.

        The views must be stopped. Use either this method or :meth:`schedule`.
        """
        check_id = to_micros(checked_at)
        events = live_views.log.events()
        if not self.store.audit.table.committed(check_id):
            self.store.sync(live_views.read(FULFILLMENT_SLA), check_id, replace=True)
            self.store.recompute(
                filter_by_topic(events, ORDERS_TOPIC),
                filter_by_topic(events, SCANS_TOPIC),
                check_id,
                replace=True,
            )
            self.store.reconcile(checked_at, check_id, replaced=True)

    def _current(self) -> int:
        return max(map(int, self.folder.names("lags")), default=-1)
