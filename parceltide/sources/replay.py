"""Replay stored tables as a stream, in arrival order."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.functions.expressions import content_digest_sql, aliased_columns, quoted
from parceltide.functions.times import MINUTE, floor_to, to_micros, utc
from parceltide.operators.events import stack_tables
from parceltide.sources.datasets import StaleOutput
from parceltide.sources.files import Folder
from parceltide.sources.streams import default_batch_bytes, read_file_stream
from parceltide.sources.tables import AppendTable

RELEASE_SPAN = timedelta(weeks=1)

# A release may consist of only a few files. Small row groups let many tasks read them in parallel.
_STAGING_OPTIONS = {"parquet.block.size": 4 * 2**20}
# Span boundaries are aligned to a Monday.
_SPAN_ORIGIN_MICROS = to_micros(utc(1970, 1, 5))
# Rows with a null arrival time are hashed across this many synthetic ticks, which sort before all real ones.
_UNTIMED_TICKS, _FIRST_TICK = 4096, -(2**62)
# Spark launches a parallel listing job when a directory has more subdirectories than this.
_DIRECTORY_FANOUT = 32


@dataclass(frozen=True)
class Slicing:
    """Controls how a replay is split into releases.

    A release ends at each ``span`` boundary of arrival time, at each timestamp in ``cuts``, and on reaching
    ``max_bytes`` (by default the cluster's micro-batch size). A ``tick``, the smallest time bucket, is never split.
    """

    span: timedelta = RELEASE_SPAN
    max_bytes: int | None = None
    tick: timedelta = MINUTE
    cuts: tuple[datetime, ...] = ()


class Release(NamedTuple):
    """A batch of rows arriving from ``first_tick`` (epoch microseconds) to the next release. ``size`` is in bytes."""

    first_tick: int
    size: int


class Replay:
    """Replays tables through a file stream, one release at a time.

    Source files are unordered, so rows are first partitioned by release in a single pass with no
    shuffle. Rows with a null arrival time come first. Each release is published atomically by moving
    its directory into the inbox. An interrupted replay resumes where it stopped, and raises
    :class:`StaleOutput` if the source tables have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        tables: Mapping[str, DataFrame],
        arrival: str = "produced_at",
        slicing: Slicing = Slicing(),
    ):
        self.spark = spark
        self.folder = Folder(spark, work_dir)
        self.columns = {name: df.columns for name, df in tables.items()}
        self.max_bytes = slicing.max_bytes or default_batch_bytes(spark)
        staging = AppendTable(
            spark,
            f"{work_dir}/staged",
            partition_by=["release"],
            write_options=_STAGING_OPTIONS,
        )
        log_df = stack_tables(tables, "feed")
        synthetic_tick = (
            F.pmod(F.xxhash64(*log_df.columns), _UNTIMED_TICKS) + _FIRST_TICK
        )
        self._tick = F.unix_micros(floor_to(arrival, slicing.tick))
        with_tick_df = log_df.withColumn(
            "_tick", F.coalesce(self._tick, synthetic_tick)
        )
        tick_stats_df = with_tick_df.groupBy("_tick").agg(
            *aliased_columns(
                size=f"sum({_row_size_sql(log_df)})",
                digest=content_digest_sql(log_df.columns),
            )
        )
        plan_df = _plan_releases(
            tick_stats_df,
            log_df.select(F.min(self._tick)).scalar(),
            slicing,
            self.max_bytes,
        )
        release_stats = sorted(
            plan_df.groupBy("release").sum("size", "digest").collect()
        )
        state = {
            "releases": [row[:2] for row in release_stats],
            "digest": sum(int(row[2]) for row in release_stats),
        }
        self.plan = [
            Release(*release) for release in (staging.state() or state)["releases"]
        ]
        commit = staging.committed(0) or staging.append(
            self._placed(with_tick_df), 0, state=state
        )
        if commit.state["digest"] != state["digest"]:
            raise StaleOutput(
                f"{self.folder.path} replays other rows than these. Use a new folder."
            )
        self._staged = f"staged/{commit.folder}"
        self._schema = StructType(
            [column for column in commit.schema if column.name != "release"]
        )
        self.folder.create("inbox")
        if not self.plan and not self.folder.names("inbox"):
            # An empty file still triggers one micro-batch, so the job can create its tables.
            log_df.write.parquet(f"{self.folder.path}/inbox/empty")

    def stream(self, name: str) -> DataFrame:
        """Return the named table as a streaming DataFrame."""
        return (
            self._inbox()
            .filter(f"feed = {quoted(name)}")
            .selectExpr(*self.columns[name])
        )

    def log(self) -> DataFrame:
        """Return all tables as one streaming event log. Every table must be an event topic."""
        return self._inbox().withColumnRenamed("feed", "topic")

    def releases(self) -> Iterator[Release]:
        """Publish and yield the next pending release on each iteration."""
        pending = set(self.folder.names(self._staged))
        for index, release in enumerate(self.plan):
            if (name := f"release={release.first_tick}") in pending:
                parent_dir = f"inbox/{index // _DIRECTORY_FANOUT**2}/{index // _DIRECTORY_FANOUT}"
                self.folder.create(parent_dir)
                self.folder.move(f"{self._staged}/{name}", f"{parent_dir}/{index}")
                yield release

    def with_release(self, df: DataFrame) -> DataFrame:
        """Add a ``release`` column holding the release's first tick, dropping rows with a null arrival time."""
        return self._placed(
            df.withColumn("_tick", self._tick).filter("_tick IS NOT NULL")
        )

    def _placed(self, with_tick_df: DataFrame) -> DataFrame:
        start_ticks = [release.first_tick for release in self.plan] or [_FIRST_TICK]
        return with_tick_df.selectExpr(
            "* EXCEPT (_tick)", f"{_release_start_sql(start_ticks)} AS release"
        )

    def _inbox(self) -> DataFrame:
        return read_file_stream(
            self.spark, f"{self.folder.path}/inbox", self._schema, max_bytes=None
        )


def _row_size_sql(df: DataFrame) -> str:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return " + ".join(
        [
            f"{8 * len(df.columns)}L",
            *(f"coalesce(octet_length({name}), 0)" for name in string_columns),
        ]
    )


def _release_start_sql(start_ticks: Sequence[int]) -> str:
    """Build SQL that binary-searches the sorted ``start_ticks`` for the last value at or before ``_tick``."""
    if len(start_ticks) == 1:
        return f"{start_ticks[0]}L"
    mid = len(start_ticks) // 2
    return f"IF(_tick < {start_ticks[mid]}L, {_release_start_sql(start_ticks[:mid])}, {_release_start_sql(start_ticks[mid:])})"


def _plan_releases(
    tick_stats_df: DataFrame, min_arrival_tick: Column, slicing: Slicing, max_bytes: int
) -> DataFrame:
    """Assign each tick to a ``release``, identified by that release's first tick."""
    span_start = f"_at - pmod(_at - {_SPAN_ORIGIN_MICROS}L, {to_micros(slicing.span)}L)"
    partition_clause = ", ".join(
        [
            f"PARTITION BY {span_start}",
            *(f"_at >= {to_micros(boundary)}L" for boundary in slicing.cuts),
        ]
    )
    return (
        tick_stats_df.withColumn("_at", F.greatest("_tick", min_arrival_tick))
        .selectExpr(
            "*",
            f"(sum(size) OVER ({partition_clause} ORDER BY _tick) - size) DIV {max_bytes}L AS part",
        )
        .selectExpr("*", f"min(_tick) OVER ({partition_clause}, part) AS release")
    )
