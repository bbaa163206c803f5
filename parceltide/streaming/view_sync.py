"""Serving tables for the closed windows of three views, synced by arrival time.

A sync at time T publishes the windows that ended at least a grace period before T, using the events
that arrived before T. Each event therefore takes effect at one deterministic sync: the first after
its arrival at which its window is closed. This allows a backlog of syncs to be processed in one
pass while still being recorded separately in the history.
"""

from datetime import timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import ORDERS_TOPIC, SHIPMENTS_TOPIC, SYNC_INTERVAL
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import (
    DAY,
    floor_micros,
    floor_to,
    shift_micros,
    to_micros,
)
from parceltide.operators import views
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.catalog import (
    LATE_SHIPMENTS,
    SELLER_HEALTH,
    ZONE_STATUS,
    View,
)
from parceltide.operators.changes import CHANGE_COUNTS
from parceltide.operators.dedup import last_per_key
from parceltide.operators.events import (
    filter_by_topic,
    stack_tables,
    time_column,
    union_all,
)
from parceltide.operators.joins import lookup
from parceltide.operators.lateness import filter_admitted
from parceltide.operators.running import running
from parceltide.result_store import SYNC_GRACE, view_table
from parceltide.session import cached, run_concurrently
from parceltide.sources.tables import AppendTable
from parceltide.streaming.event_log import EventLog, build_order_id_filter
from parceltide.streaming.job import StreamingJob

SERVED_VIEWS = (SELLER_HEALTH, LATE_SHIPMENTS, ZONE_STATUS)

# Per aggregated view: (aggregate expressions, total column, event filter, function that finalizes the rows).
_AGGREGATES = {
    SELLER_HEALTH: (
        views.HEALTH_AGGS,
        "activity_event_count",
        "true",
        views.health_from_totals,
    ),
    ZONE_STATUS: (
        views.ZONE_AGGS,
        "delivered_count",
        "is_final",
        views.zone_from_totals,
    ),
}
_BEGINNING, _END = -(2**62), 2**62

# Alert state transitions, in order, and the row changes they produce. Two in the same sync cancel out.
_ALERT_TRANSITIONS = ("raised", "withdrawn", "renewed")
_TRANSITION_CHANGES_SQL = """stack(3,
    nullif(raised, withdrawn), 'added',
    IF(withdrawn IN (raised, renewed), NULL, withdrawn), 'removed',
    IF(raised < withdrawn AND withdrawn = renewed, NULL, renewed), 'added') AS (sync, change)"""


class ViewSync(StreamingJob):
    """Syncs views from an event log's commits. A write id is the time of the write's last sync, so it tracks progress."""

    def __init__(
        self,
        folder: str,
        log: EventLog,
        every: timedelta = SYNC_INTERVAL,
        grace: timedelta = SYNC_GRACE,
    ):
        super().__init__(log.table.spark, folder)
        self.log = log
        self.every = every
        self.grace = grace
        self.settings = {"every": every, "grace": grace}
        self.tables = {
            view: self.writes(view_table(self.spark, folder, view))
            for view in SERVED_VIEWS
        }
        self._syncs = {
            view: self.writes(AppendTable(self.spark, f"{folder}/syncs/{view.name}"))
            for view in SERVED_VIEWS
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if (latest_arrival := self.log.table.marks().get("time")) is not None:
            self._sync_until(floor_micros(latest_arrival, self.every))

    def finish(self) -> None:
        """Run all remaining syncs. Call this only when the log will receive no more events."""
        self._sync_until(_END)

    def history(self) -> DataFrame:
        """Return one row per view and sync that changed its table, with the resulting row count and total."""
        syncs = stack_tables(
            {view.name: table.read() for view, table in self._syncs.items()},
            "view_name",
        )
        for name, delta_sql in (
            ("row_count", "rows_added - rows_removed"),
            ("total", "growth"),
        ):
            syncs = running(
                syncs, ["view_name"], "synced_at", "sum", delta_sql, name, DAY
            )
        return syncs.drop("growth")

    def _sync_until(self, until: int) -> None:
        def sync_view(view: View) -> None:
            # If the job stopped between a view's two writes, complete that step with its original bounds first.
            history_commit = self._syncs[view].latest()
            for end in (
                history_commit.write_id if history_commit else _BEGINNING,
                until,
            ):
                view_commit = self.tables[view].latest()
                if end > (start := view_commit.write_id if view_commit else _BEGINNING):
                    (self._sync_totals if view in _AGGREGATES else self._sync_alerts)(
                        view, start, end
                    )

        run_concurrently(self.spark, sync_view, SERVED_VIEWS)

    def _horizon(self, view: View, start: int) -> int:
        """Return a cutoff time: events that both occurred and arrived by then affect no sync after ``start``."""
        return shift_micros(start, -(view.span + self.grace + self.every))

    def _recent(self, view: View, start: int) -> tuple[DataFrame, int]:
        """Return the admitted events that may affect syncs after ``start``, and an upper bound on their count."""
        cutoff = self._horizon(view, start)
        mark_names = [
            f"{topic}_{mark}" for topic in view.reads for mark in ("arrival", "time")
        ]
        commits = (
            commit for commit in self.log.table.commits() if commit.merged_from is None
        )
        recent = list(
            takewhile(
                lambda commit: any(
                    commit.marks.get(name, cutoff) > cutoff for name in mark_names
                ),
                commits,
            )
        )
        first_id, last_id = (
            (recent[-1].write_id, recent[0].write_id) if recent else (1, 0)
        )
        return filter_admitted(self.log.table.history(first_id, last_id)), sum(
            commit.row_count for commit in recent
        )

    def _takes_effect(self, arrival_col: str) -> Column:
        """Return the time of the first sync after ``arrival_col`` at which the window ending at ``window_end`` is closed."""
        earliest_sync = f"greatest(unix_micros({arrival_col}) + 1, unix_micros(window_end) + {to_micros(self.grace)}L)"
        return F.expr(
            f"{earliest_sync} + pmod(-{earliest_sync}, {to_micros(self.every)}L)"
        ).alias("sync")

    def _record(
        self, view: View, changes: DataFrame, growth_sql: str, end: int
    ) -> None:
        by_sync = changes.groupBy(F.timestamp_micros("sync").alias("synced_at"))
        self._syncs[view].append(
            by_sync.agg(*aliased_columns(**CHANGE_COUNTS, growth=f"sum({growth_sql})")),
            end,
        )

    def _sync_totals(self, view: View, start: int, end: int) -> None:
        aggs, total_col, event_filter, finalize = _AGGREGATES[view]
        table = self.tables[view]
        time_col = time_column(*view.reads)
        events = filter_by_topic(self._recent(view, start)[0], *view.reads).filter(
            event_filter
        )
        increments = (
            views.with_window_end(
                events.withColumn("window_start", floor_to(time_col, view.span)),
                view.span,
            )
            .groupBy(*view.keys, self._takes_effect(self.log.arrival))
            .agg(*aliased_columns(**aggs))
            .filter(f"sync > {start} AND sync <= {end}")
        )
        with cached(increments):
            partial_totals = increments
            if table.latest():
                stored = table.read(
                    since=collect_min_timestamp(increments, "window_start"),
                    matching=increments,
                )
                partial_totals = union_all(
                    [
                        increments,
                        stored.selectExpr(*view.keys, f"{start}L AS sync", *aggs),
                    ]
                )
            change_sql = f"IF(sync = min(sync) OVER (PARTITION BY {', '.join(view.keys)}), 'added', 'revised') AS change"
            self._record(
                view,
                partial_totals.selectExpr("*", change_sql).filter(f"sync > {start}"),
                total_col,
                end,
            )
            totals = partial_totals.groupBy(*view.keys).agg(
                *aliased_columns(**{name: f"sum({name})" for name in aggs})
            )
            table.upsert(finalize(totals), end)

    def _alert_inputs(self, view: View, start: int) -> DataFrame:
        """Return the distinct orders and shipments whose alerts may change after ``start``.

        The ``arrived`` column holds each one's earliest arrival time.
        """
        recent, max_rows = self._recent(view, start)
        is_pending = f"unix_micros(greatest({self.log.arrival}, event_time)) > {self._horizon(view, start)}L"
        order_id_filter = build_order_id_filter(
            [recent.filter(F.col("topic").isin(*view.reads)).filter(is_pending)],
            max_rows,
        )
        null_key_orders = filter_by_topic(recent, ORDERS_TOPIC).filter(
            "order_hash IS NULL"
        )
        events = union_all(
            [order_id_filter(filter_admitted(self.log.table.read())), null_key_orders]
        )
        return stack_tables(
            {
                topic: filter_by_topic(events, topic)
                .groupBy(*columns)
                .agg(F.min(self.log.arrival).alias("arrived"))
                for topic, columns in zip(
                    (ORDERS_TOPIC, SHIPMENTS_TOPIC), views.ALERT_INPUT_COLUMNS
                )
            }
        )

    def _sync_alerts(self, view: View, start: int, end: int) -> None:
        with cached(self._alert_inputs(view, start)) as alert_inputs:
            sync_times = {
                name: F.when(F.col(name).isNotNull(), self._takes_effect(name))
                for name in _ALERT_TRANSITIONS
            }
            changes = (
                views.explode_alert_windows(_get_alert_transitions(alert_inputs))
                .withColumns(sync_times)
                .selectExpr("*", _TRANSITION_CHANGES_SQL)
                .filter(f"sync > {start} AND sync <= {end}")
                .drop(*_ALERT_TRANSITIONS)
            )
            with cached(changes):
                self._record(
                    view, changes, "IF(alert_status = 'late_pickup', 1L, 0L)", end
                )
                latest = last_per_key(changes, view.keys, ["sync"]).withColumn(
                    "_deleted", F.expr("change = 'removed'")
                )
                self.tables[view].upsert(latest.drop("sync", "change"), end)


def _get_alert_transitions(alert_inputs: DataFrame) -> DataFrame:
    """Return one row per alert, with the arrival times at which it was ``raised``, ``withdrawn`` and ``renewed``.

    Transitions that have not occurred are null. An order has a missing-shipment alert until its first
    shipment arrives. An alert on an order-shipment pair is permanent once both have arrived. The two
    are the same alert only for a blank shipment (null id and pickup time), which therefore renews it.
    """

    def transition_time_sql(arrival_col: str) -> str:
        return f"IF({arrival_col} IS NULL, NULL, greatest(ordered, {arrival_col}))"

    orders, shipments = (
        filter_by_topic(alert_inputs, topic).selectExpr(*columns, f"arrived AS {name}")
        for topic, columns, name in zip(
            (ORDERS_TOPIC, SHIPMENTS_TOPIC),
            views.ALERT_INPUT_COLUMNS,
            ("ordered", "shipped"),
        )
    )
    first_shipments = shipments.groupBy("order_id").agg(
        *aliased_columns(
            shipped="min(shipped)",
            blank="min(IF(shipment_id IS NULL AND actual_pickup_at IS NULL, shipped, NULL))",
        )
    )
    arrival_cols = ("ordered", "shipped", "blank")
    unshipped_alerts = views.build_missing_shipment_alerts(
        lookup(orders, first_shipments, ["order_id"]), *arrival_cols
    ).selectExpr(
        "*",
        "ordered AS raised",
        f"{transition_time_sql('shipped')} AS withdrawn",
        f"{transition_time_sql('blank')} AS renewed",
    )
    shipment_alerts = (
        views.shipment_alerts(orders, shipments, kept=["ordered", "shipped"])
        .filter("shipment_id IS NOT NULL OR pickup_at IS NOT NULL")
        .selectExpr("*", f"{transition_time_sql('shipped')} AS raised")
    )
    return union_all([unshipped_alerts, shipment_alerts]).drop(*arrival_cols)
