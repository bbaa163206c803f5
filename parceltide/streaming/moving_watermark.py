"""Single-topic views that use Spark's native watermark for the lowest latency.

These jobs keep no event log. The watermark advances with every micro-batch, a row is counted if
its window is still open, and closed windows are evicted from the state store. The trade-off is
that which rows are dropped depends on batch boundaries, and only their count is available: see
:func:`reconcile_event_counts`. Spark's watermark starts at the epoch, so rows with an event time
before 1970 are never counted.

Rows without ``produced_at`` have no position in the stream order and are filtered out before they
can advance the watermark. Otherwise, one with a far-future event time would make on-time rows late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import HEALTH_WINDOW, STANDARD_WATERMARK_LAG, ZONE_WINDOW
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import floor_to, format_interval, shift, utc_day
from parceltide.operators import views
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.catalog import SELLER_ALERTS, SELLER_HEALTH, ZONE_STATUS, View
from parceltide.operators.events import time_column, union_all
from parceltide.result_store import view_table
from parceltide.streaming.job import StreamingJob
from parceltide.streaming.revisions import recompute_alerts

# Maps each view to its event count column and the predicate for the events it counts.
_EVENT_COUNT_SPECS = {
    SELLER_HEALTH: ("activity_event_count", "true"),
    ZONE_STATUS: ("deliveries_finalized_count", "is_final"),
}


def _windowed_totals(
    stream: DataFrame,
    time_col: str,
    lag: timedelta,
    window: timedelta,
    keys: tuple[str, ...],
    agg_exprs: dict[str, str],
) -> DataFrame:
    return (
        stream.filter(all_not_null_sql(time_col, "produced_at"))
        .withWatermark(time_col, format_interval(lag))
        .groupBy(F.window(time_col, format_interval(window)), *keys[1:])
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("window.start AS window_start", *keys[1:], *agg_exprs)
    )


class WatermarkedSellerViews(StreamingJob):
    """Maintains seller health from the activity stream, and the low-score alerts derived from it."""

    output_mode = "update"
    keeps_state = True

    def __init__(
        self, spark: SparkSession, folder: str, lag: timedelta = STANDARD_WATERMARK_LAG
    ):
        super().__init__(spark, folder)
        self.lag = lag
        self.settings = {"lag": lag}
        self.tables = {
            view: self.writes(view_table(spark, folder, view))
            for view in (SELLER_HEALTH, SELLER_ALERTS)
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        totals = _windowed_totals(
            stream,
            "event_time",
            self.lag,
            HEALTH_WINDOW,
            views.HEALTH_KEY,
            views.HEALTH_AGGS,
        )
        return views.health_from_totals(totals)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        health_table, alerts_table = self.tables.values()
        if (
            self.store_stateful(batch, batch_id, health_table).row_count
            or not alerts_table.latest()
        ):
            changed_from = collect_min_timestamp(
                health_table.history(batch_id, batch_id), "window_start"
            )
            recompute_alerts(
                health_table,
                alerts_table,
                changed_from,
                lambda df: alerts_table.upsert(df, batch_id),
            )


class WatermarkedZoneView(StreamingJob):
    """Maintains zone status from the scan stream."""

    output_mode = "update"
    keeps_state = True

    def __init__(
        self, spark: SparkSession, folder: str, lag: timedelta = STANDARD_WATERMARK_LAG
    ):
        super().__init__(spark, folder)
        self.lag = lag
        self.settings = {"lag": lag}
        self.tables = {ZONE_STATUS: self.writes(view_table(spark, folder, ZONE_STATUS))}

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Non-final scans must also advance the watermark, so they cannot be filtered out first.
        # Setting their zone to null collapses them into one state row per window.
        scans = stream.withColumn(
            "delivery_zone", F.expr("IF(is_final, delivery_zone, NULL)")
        )
        totals = _windowed_totals(
            scans, "scanned_at", self.lag, ZONE_WINDOW, views.ZONE_KEY, views.ZONE_AGGS
        )
        return views.zone_from_totals(totals.filter("deliveries_finalized_count > 0"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store_stateful(batch, batch_id, self.tables[ZONE_STATUS])


def reconcile_event_counts(
    view: View, view_df: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile the health or zone view's counts against ``events``, grouped by the UTC day of the window end.

    Each eligible event is reported as ``events_counted`` (included in ``view_df``),
    ``events_untimed`` (excluded for a missing timestamp) or ``events_late``.
    """
    count_col, predicate = _EVENT_COUNT_SPECS[view]
    time_col = time_column(*view.reads)
    eligible = events.filter(predicate).withColumn(
        "window_start", floor_to(time_col, view.span)
    )
    eligible = eligible.select(
        *aliased_columns(
            window_end=shift("window_start", view.span),
            timed=all_not_null_sql(time_col, "produced_at"),
        )
    )
    agg_exprs = aliased_columns(
        events_counted=f"coalesce(sum({count_col}), 0)",
        events_late=f"count_if(timed) - coalesce(sum({count_col}), 0)",
        events_untimed="count_if(NOT timed)",
    )
    return (
        union_all([eligible, view_df.select("window_end", count_col)])
        .groupBy(utc_day("window_end").alias("day"))
        .agg(*agg_exprs)
    )
