"""Finalized SLA windows, each written once when no further delivery can change it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SLA_KEY,
    SLA_WINDOW,
    STANDARD_WATERMARK_LAG,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import (
    MICROSECOND,
    timestamp_literal,
    shift_micros,
    shift,
)
from parceltide.operators.deliveries import match_deliveries
from parceltide.operators.events import filter_by_topic
from parceltide.operators.lateness import filter_admitted
from parceltide.operators.views import (
    filter_eligible_orders,
    sla_agg_exprs,
    with_window_end,
)
from parceltide.sources.tables import AppendTable
from parceltide.streaming.event_log import EventLog
from parceltide.streaming.job import StreamingJob

# Well above the longest SLA, so that breaches are still detected.
DELIVERY_HORIZON = timedelta(days=14)


def sla_within_horizon(
    eligible_orders_df: DataFrame, scans_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Compute SLA counts, matching only deliveries between an order's event time and ``horizon`` after it.

    Cumulative delivery counts are taken at three cutoffs per order: just before its event time, at its deadline
    and at its horizon. Their differences give the interval counts, so skewed order ids need no special handling.
    """
    order_columns = ["order_id", *SLA_KEY, "event_time", "deadline"]
    cutoffs_sql = (
        "array(_before, greatest(least(deadline, _horizon), _before), _horizon)"
    )
    cutoffs_df = (
        eligible_orders_df.withColumnRenamed("sla_deadline_at", "deadline")
        .groupBy(*order_columns)
        .agg(*aliased_columns(copies="count(*)"))
        .withColumns(
            {
                "_before": shift("event_time", -MICROSECOND),
                "_horizon": shift("event_time", horizon),
            }
        )
        .selectExpr(
            *order_columns,
            "copies",
            f"posexplode({cutoffs_sql}) AS (cut_off, sla_deadline_at)",
        )
    )
    interval_count_sql = (
        "sum(CASE cut_off WHEN 0 THEN -on_time WHEN {} THEN on_time END)"
    )
    totals_df = (
        match_deliveries(cutoffs_df, scans_df)
        .groupBy(*order_columns, "copies")
        .agg(
            *aliased_columns(
                until_deadline=interval_count_sql.format(1),
                timed=interval_count_sql.format(2),
            )
        )
        .selectExpr(
            "*",
            "greatest(timed, 1) AS pairs",
            "IF(deadline IS NULL, 0, until_deadline) AS on_time",
            "IF(deadline IS NULL, 0, timed - until_deadline) AS overdue",
        )
        .groupBy(*SLA_KEY)
        .agg(*sla_agg_exprs("copies"))
    )
    return with_window_end(totals_df, SLA_WINDOW)


class ClosedSlaWindows(StreamingJob):
    """Appends each SLA window when both topics' watermarks have passed its end plus the horizon.

    Orders and scans older than the last closed window are never read again, so the work per batch
    is bounded by the horizon rather than the full history.

    The watermark advances only when an arrival hour is complete. If every batch is known to end on an
    hour boundary, as in a replay, ``whole_hours`` closes windows without waiting for the next hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        horizon: timedelta = DELIVERY_HORIZON,
        lag: timedelta = STANDARD_WATERMARK_LAG,
        whole_hours: bool = False,
    ):
        super().__init__(spark, work_dir)
        self.horizon = horizon
        self.whole_hours = whole_hours
        self.settings = {"horizon": horizon, "lag": lag}
        # A dropped row may have a far-future timestamp, which must not prevent its write from expiring.
        admitted_time_sql = f"IF(drop_reason IS NULL, IF(topic = '{SCANS_TOPIC}', scanned_at, event_time), NULL)"
        self.pending = EventLog(
            spark, f"{work_dir}/pending", lag, time=admitted_time_sql
        )
        self.windows = self.writes(
            AppendTable(spark, f"{work_dir}/closed_sla_windows", time="window_end")
        )
        self.writes(self.pending.table, merged=False)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pending.append(batch_df, batch_id)
        closed_until = self.windows.marks(batch_id - 1).get("time")
        watermark = self._watermark(batch_id)
        if watermark != self._watermark(batch_id - 1) or not self.windows.latest():
            pending_df = filter_admitted(self.pending.table.read(since=closed_until))
            is_closed = shift(
                "window_start", SLA_WINDOW + self.horizon
            ) <= timestamp_literal(watermark)
            orders_to_finalize_df = filter_eligible_orders(
                filter_by_topic(pending_df, ORDERS_TOPIC)
            ).filter(is_closed)
            self.windows.append(
                sla_within_horizon(
                    orders_to_finalize_df,
                    filter_by_topic(pending_df, SCANS_TOPIC),
                    self.horizon,
                ),
                batch_id,
            )
        self.pending.table.merge_recent(since=closed_until)

    def _watermark(self, batch_id: int) -> int | None:
        """Return the minimum of the order and scan watermarks in effect after ``batch_id``."""
        log = self.pending
        topics = (ORDERS_TOPIC, SCANS_TOPIC)
        if self.whole_hours:
            max_times = [log.greatest_time(topic, batch_id) for topic in topics]
            watermarks = [shift_micros(max_time, -log.lag) for max_time in max_times]
        else:
            watermarks = [log.watermark(topic, batch_id) for topic in topics]
        return None if None in watermarks else min(watermarks)

    def read(self) -> DataFrame:
        """Read all closed windows."""
        return self.windows.read()

    def forgotten_folders(self) -> list[str]:
        """List the order and scan directories the job no longer reads, which a retention job can expire."""
        return self.pending.table.unused_folders(self.windows.marks().get("time"))
