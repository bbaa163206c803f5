"""Append-only log of every event a stream has read, along with its lateness status."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import TOPICS
from parceltide.functions.expressions import all_not_null_sql
from parceltide.functions.times import (
    HOUR,
    floor_micros,
    timestamp_literal,
    shift_micros,
)
from parceltide.operators.broadcast import (
    MAX_PUSHDOWN_VALUES,
    equals_any_sql,
    collect_min_timestamp,
    literal_rows,
)
from parceltide.operators.events import (
    filter_by_topic,
    row_time_sql,
    time_column,
    union_all,
)
from parceltide.operators.joins import lookup
from parceltide.operators.lateness import filter_admitted, dropped, mark_late
from parceltide.schemas import STRING, TIMESTAMP, struct
from parceltide.sources.tables import AppendTable

_HOURLY_MAX_SCHEMA = struct(topic=STRING, arrival_hour=TIMESTAMP, max_time=TIMESTAMP)
# Use small pages without dictionary encoding so a single-order lookup reads only a few kilobytes per column.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 512,
    "parquet.enable.dictionary": "false",
}

# Maximum number of events whose order ids are broadcast (one 8-byte hash each).
MAX_BROADCAST_BATCH = 4_000_000


def build_order_id_filter(
    key_dfs: list[DataFrame], max_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters log rows to the order ids in ``key_dfs``.

    ``max_rows`` is an upper bound on the rows in ``key_dfs`` and selects the strategy. Small id sets
    are pushed down to the scan, which reads only the matching pages. Larger sets use a semi join,
    broadcast if small enough. Ids are compared by hash, so a collision may also return all rows of
    another order.
    """
    hashes = union_all(df.select("order_hash") for df in key_dfs).filter(
        all_not_null_sql("order_hash")
    )
    if max_rows <= MAX_PUSHDOWN_VALUES:
        predicate = equals_any_sql(
            "order_hash",
            [f"{value}L" for value in sorted(set(hashes.toArrow()[0].to_pylist()))],
        )
        return lambda df: df.filter(predicate)
    if max_rows <= MAX_BROADCAST_BATCH:
        return lambda df: df.join(
            F.broadcast(hashes), "order_hash", "left_semi"
        ).select(*df.columns)
    return lambda df: lookup(df, hashes.distinct(), ["order_hash"], "left_semi")


class EventLog:
    """Applies the lateness rule to each batch and stores every row with its lateness status.

    The only state carried between batches is three high-water marks per topic, committed with the
    rows: the latest arrival time, the maximum event time and the watermark. ``time`` is the expression
    that ``since`` filters on and defaults to the arrival time. Files are sorted by ``order_hash``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lag: timedelta,
        arrival: str = "produced_at",
        time: str | None = None,
    ):
        # Partition by is_final because the views read only final scans, a small fraction of the largest topic.
        self.table = AppendTable(
            spark,
            path,
            time or arrival,
            ["topic", "is_final"],
            write_options=_SMALL_PAGE_OPTIONS,
            cluster_by="order_hash",
        )
        self.lag = lag
        self.arrival = arrival

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Flag late events based on all previous batches and append the batch, unless already committed."""
        if self.table.committed(batch_id):
            return
        tracked_exprs = {
            "arrival": self.arrival,
            "time": row_time_sql(events),
            "watermark": "watermark_at",
        }
        marks = {
            f"{topic}_{name}": f"IF(topic = '{topic}' AND {self.arrival} IS NOT NULL, {expr}, NULL)"
            for topic in TOPICS
            for name, expr in tracked_exprs.items()
        }
        flagged_events = mark_late(
            events, self.lag, self.arrival, self._hours_read()
        ).selectExpr("*", "false AS readmitted")
        if "order_id" in events.columns:
            flagged_events = flagged_events.selectExpr(
                "*", "IF(order_id IS NULL, NULL, xxhash64(order_id)) AS order_hash"
            )
        self.table.append(flagged_events, batch_id, marks, self.table.state())

    def readmit_late(self) -> int:
        """Append admitted copies of the rows dropped as late since the last readmission, and return the write id."""
        latest_id = self.table.latest().write_id
        readmission_ids = self.readmissions()
        if latest_id not in readmission_ids:
            late_events = self.table.history(
                first=readmission_ids[-1] if readmission_ids else None
            ).filter("drop_reason = 'late'")
            arrival_time = timestamp_literal(self.table.marks().get("time"))
            overrides = {
                self.arrival: arrival_time,
                "drop_reason": F.expr("string(NULL)"),
                "readmitted": F.lit(True),
            }
            readmitted = late_events.withColumns(overrides)
            self.table.append(
                readmitted.drop("write_id"),
                latest_id + 1,
                state={"readmissions": [*readmission_ids, latest_id + 1]},
            )
        return self.readmissions()[-1]

    def readmissions(self) -> list[int]:
        """Return the write ids used by :meth:`readmit_late`. They share an id sequence with the micro-batches."""
        return self.table.state().get("readmissions", [])

    def _hours_read(self) -> DataFrame | None:
        """Summarize previous batches as two maximum event times per topic: the latest hour and all earlier hours."""
        marks, hourly_maxima = self.table.marks(), []
        for topic in TOPICS:
            if f"{topic}_watermark" in marks:
                hourly_maxima.append(
                    (topic, None, shift_micros(marks[f"{topic}_watermark"], self.lag))
                )
            if f"{topic}_time" in marks:
                hourly_maxima.append(
                    (
                        topic,
                        floor_micros(marks[f"{topic}_arrival"], HOUR),
                        marks[f"{topic}_time"],
                    )
                )
        return (
            literal_rows(self.table.spark, hourly_maxima, _HOURLY_MAX_SCHEMA)
            if hourly_maxima
            else None
        )

    def watermark(self, topic: str, last: int | None = None) -> int | None:
        """Return the topic's watermark, optionally as of batch ``last``. Older rows are no longer admitted."""
        return self.table.marks(last).get(f"{topic}_watermark")

    def greatest_time(self, topic: str, last: int | None = None) -> int | None:
        """Return the topic's maximum event time, optionally as of batch ``last``."""
        return self.table.marks(last).get(f"{topic}_time")

    def admitted_from(self, topic: str, batch_id: int) -> int | None:
        """Return a lower bound on the event time of the topic's admitted rows in the batch, if known."""
        if batch_id in self.readmissions():
            return collect_min_timestamp(
                self.admitted_in(topic, batch_id), time_column(topic)
            )
        return self.watermark(topic, batch_id - 1)

    def events(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Return the events of batches ``first`` to ``last``, including late events but not readmitted copies."""
        return (
            self.table.history(first, last)
            .filter("readmitted IS NOT TRUE")
            .drop("write_id")
        )

    def admitted_in(self, topic: str, batch_id: int) -> DataFrame:
        """Return the topic's admitted rows from the given batch."""
        return filter_admitted(
            filter_by_topic(self.table.history(batch_id, batch_id), topic)
        )

    def admitted_before(self, topic: str, batch_id: int) -> DataFrame:
        """Return the topic's admitted rows from all batches before ``batch_id``."""
        return filter_admitted(
            filter_by_topic(self.table.history(last=batch_id - 1), topic)
        )

    def dropped(self) -> DataFrame:
        """Return the rows dropped before reaching the views, with ``drop_reason`` and ``watermark_at``."""
        return dropped(self.table.read())
