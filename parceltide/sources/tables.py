"""Result tables on plain Parquet with atomic, idempotent writes.

Every write has an id, such as a micro-batch id. Its rows go to a separate directory, and a
small commit file then makes them visible::

    <table>/data/write_id=7/attempt=<random>/part-*.parquet
    <table>/commits/7.json

Writes with an already committed id are skipped and failed attempts are never read, so nothing is
overwritten or deleted. A table supports one writer at a time, and ids must increase monotonically.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import lru_cache
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import (
    TimestampLike,
    from_micros,
    timestamp_literal,
    to_micros,
)
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.dedup import last_per_key
from parceltide.operators.joins import join_null_safe
from parceltide.schemas import BOOLEAN, LONG, STRING, struct
from parceltide.sources.files import Folder

# Compact recent writes once a table read has to open this many.
MAX_SCATTERED_WRITES = 64
_COMMIT_CACHE_SIZE = 1024


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write, or for a compaction that supersedes writes ``merged_from`` to ``write_id``.

    ``marks`` are high-water marks across this and all earlier writes. Jobs store offsets and timestamps
    there, and other metadata in ``state``, so that both are committed atomically with the data.
    """

    write_id: int
    folder: str
    row_count: int
    schema: StructType
    marks: Mapping[str, int]
    committed_at: datetime
    merged_from: int | None
    state: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        """Deserialize a commit from JSON."""
        record = json.loads(text)
        record["schema"] = StructType.fromJson(record["schema"])
        record["committed_at"] = from_micros(record["committed_at"])
        return cls(**record)

    def to_json(self) -> str:
        """Serialize the commit to JSON, with timestamps in epoch microseconds."""
        return json.dumps(
            {**vars(self), "schema": self.schema.jsonValue()}, default=to_micros
        )

    @property
    def first_write(self) -> int:
        """The id of the first write covered by this commit."""
        return self.write_id if self.merged_from is None else self.merged_from

    def reaches(self, timestamp: TimestampLike) -> bool:
        """Return whether this commit's ``time`` high-water mark is at or after ``timestamp``."""
        return "time" in self.marks and self.marks["time"] >= to_micros(timestamp)


class AppendTable:
    """An append-only table.

    ``time`` is a timestamp expression that lets time-filtered reads skip older writes.
    ``schema`` allows the table to be read as empty before its first write. Files are partitioned by
    the ``partition_by`` columns present in the data and sorted by ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time: str | None = None,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        write_options: Mapping[str, int | str] | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.time = time
        self.partition_by = list(partition_by)
        self.write_options = write_options or {}
        self._first_schema = schema
        self.cluster_by = cluster_by
        self._commit = lru_cache(_COMMIT_CACHE_SIZE)(self._read_commit)
        self._snapshot: list[str] | None = None

    @contextmanager
    def as_writer(self) -> Iterator[None]:
        """Cache the commit listing within a ``with`` block. Safe for the table's writer, since only it adds commits."""
        self._snapshot = self.folder.names("commits")
        try:
            yield
        finally:
            self._snapshot = None

    def commits(self, last: int | None = None) -> Iterator[Commit]:
        """Iterate over the existing commits up to write ``last``, newest first. Commit files are read lazily."""
        return (self._commit(name) for _, name in self._commit_files(last))

    def latest(self, last: int | None = None) -> Commit | None:
        """Return the latest commit, optionally as of write ``last``."""
        return next(self.commits(last), None)

    def committed(self, write_id: int) -> Commit | None:
        """Return the commit for ``write_id``, or ``None`` if it has not been committed."""
        name = f"{write_id}.json"
        snapshot = self._snapshot
        exists = (
            self.folder.has(f"commits/{name}") if snapshot is None else name in snapshot
        )
        return self._commit(name) if exists else None

    def marks(self, last: int | None = None) -> Mapping[str, int]:
        """Return the high-water marks, optionally as of write ``last``."""
        latest = self.latest(last)
        return latest.marks if latest else {}

    def state(self, last: int | None = None) -> Mapping[str, object]:
        """Return the state stored with the latest commit, optionally as of write ``last``."""
        latest = self.latest(last)
        return latest.state if latest else {}

    def append(
        self,
        df: DataFrame,
        write_id: int | None = None,
        marks: Mapping[str, str] | None = None,
        state: Mapping[str, object] | None = None,
    ) -> Commit:
        """Append ``df`` as ``write_id`` (by default the next id), unless that write is already committed.

        ``marks`` maps names to timestamp expressions or long columns whose maximum is tracked as a high-water mark.
        """
        latest = self.latest()
        if write_id is None:
            write_id = latest.write_id + 1 if latest else 0
        if latest is None or write_id > latest.write_id:
            return self._write(df, write_id, marks or {}, state or {}, latest)
        existing_commit = self.committed(write_id)
        if existing_commit is None:
            raise ValueError(
                f"Write {write_id} is older than the last write to {self.folder.path}."
            )
        return existing_commit

    def history(
        self,
        first: int | None = None,
        last: int | None = None,
        since: TimestampLike | None = None,
    ) -> DataFrame:
        """Return the rows of writes ``first`` to ``last``, including the ``write_id`` column.

        Writes whose ``time`` high-water mark has not reached ``since`` are skipped.
        """
        return self._scan(self._folders(self._covering(first, last, since)))

    def read(
        self, last: int | None = None, since: TimestampLike | None = None
    ) -> DataFrame:
        """Read the table, optionally as of write ``last`` and filtered to ``time >= since``."""
        return self._timed_from(
            self.history(last=last, since=since).drop("write_id"), since
        )

    def compact(self) -> None:
        """Compact all writes into one."""
        self._merge(list(self._covering()), is_whole=True)

    def merge_recent(self, since: TimestampLike | None = None) -> None:
        """Compact recent writes to limit read amplification. Streaming jobs call this after every batch.

        The newer half is compacted, and an older write is included only once the newer ones total at least
        as many rows. Each row is therefore rewritten a logarithmic number of times, and old data stays
        separate from new. Writes before ``since`` are excluded.
        """
        active_commits = list(self._covering(since=since))
        if len(active_commits) >= MAX_SCATTERED_WRITES:
            cumulative_rows = list(
                accumulate(commit.row_count for commit in active_commits)
            )
            merge_count = len(active_commits) // 2 + 1
            while (
                merge_count < len(active_commits)
                and active_commits[merge_count].row_count
                <= cumulative_rows[merge_count - 1]
            ):
                merge_count += 1
            self._merge(
                active_commits[:merge_count],
                is_whole=merge_count == len(active_commits),
            )

    def unused_folders(self, since: TimestampLike | None = None) -> list[str]:
        """List the data directories that ``read(since=since)`` no longer scans.

        A retention job may expire them after a grace period for lagging readers and downstream consumers.
        """
        committed_dirs = {
            f"{self.folder.path}/{commit.folder}" for commit in self.commits()
        }
        return sorted(committed_dirs - set(self._folders(self._covering(since=since))))

    def unused_commit_files(self, since: TimestampLike | None = None) -> list[str]:
        """List the commit files that can be expired with :meth:`unused_folders` to keep the commit log short."""
        files = self._commit_files(None)
        active_dirs = {commit.folder for commit in self._covering(since=since)}
        return [
            f"{self.folder.path}/commits/{name}"
            for write_id, name in files
            if write_id < files[0][0] and self._commit(name).folder not in active_dirs
        ]

    def commit_stream(self) -> DataFrame:
        """Stream the ``write_id`` of each new commit, for downstream jobs that consume this table."""
        self.folder.create("commits")
        return self.spark.readStream.schema(struct(write_id=LONG)).json(
            f"{self.folder.path}/commits"
        )

    def _commit_files(self, last: int | None) -> list[tuple[int, str]]:
        snapshot = self._snapshot
        names = self.folder.names("commits") if snapshot is None else snapshot
        entries = ((int(name.partition(".")[0]), name) for name in names)
        return sorted(
            (entry for entry in entries if last is None or entry[0] <= last),
            reverse=True,
        )

    def _read_commit(self, name: str) -> Commit:
        return Commit.from_json(self.folder.read_text(f"commits/{name}"))

    def _covering(
        self,
        first: int | None = None,
        last: int | None = None,
        since: TimestampLike | None = None,
    ) -> Iterator[Commit]:
        """Yield the commits covering a write range, newest first. Compactions are used only if ``first`` is unset."""
        covered_from = None
        for write_id, name in self._commit_files(last):
            if covered_from is not None and write_id >= covered_from:
                continue
            commit = self._commit(name)
            if (first is not None and write_id < first) or (
                since is not None and not commit.reaches(since)
            ):
                return
            if first is None or commit.merged_from is None:
                yield commit
                covered_from = commit.first_write

    def _folders(self, commits: Iterable[Commit]) -> list[str]:
        return [
            f"{self.folder.path}/{commit.folder}"
            for commit in commits
            if commit.row_count
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        latest = self.latest()
        if not latest and not self._first_schema:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}.")
        schema = struct(latest.schema if latest else self._first_schema, write_id=LONG)
        if not paths:
            return literal_rows(self.spark, [], schema)
        reader = self.spark.read.schema(struct(schema, attempt=STRING)).option(
            "basePath", f"{self.folder.path}/data"
        )
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _merge(self, commits: Sequence[Commit], is_whole: bool) -> None:
        if len(commits) > 1:
            newest, oldest = commits[0], commits[-1]
            compacted_df = self._merged_rows(self._folders(commits), is_whole)
            self._write(
                compacted_df,
                newest.write_id,
                {},
                newest.state,
                newest,
                merged_from=oldest.first_write,
            )

    def _merged_rows(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        df = self._scan(paths).drop("write_id")
        if self.cluster_by in df.columns:
            return df.repartitionByRange(*self._partitions_of(df), self.cluster_by)
        return df.hint("rebalance", *self._partitions_of(df))

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [name for name in self.partition_by if name in df.columns]

    def _timed_from(self, df: DataFrame, since: TimestampLike | None) -> DataFrame:
        return (
            df
            if since is None
            else df.filter(F.expr(self.time) >= timestamp_literal(since))
        )

    def _write(
        self,
        df: DataFrame,
        write_id: int,
        marks: Mapping[str, str],
        state: Mapping[str, object],
        previous_commit: Commit | None,
        merged_from: int | None = None,
    ) -> Commit:
        mark_exprs = {**marks, "time": self.time} if self.time else marks
        long_columns = {column.name for column in df.schema if column.dataType == LONG}
        max_exprs = {
            name: (
                f"max({expr})" if expr in long_columns else f"unix_micros(max({expr}))"
            )
            for name, expr in mark_exprs.items()
        }
        attempt_dir = f"data/write_id={write_id}/attempt={uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(
            observation, *aliased_columns(row_count="count(*)", **max_exprs)
        )
        if self.cluster_by in df.columns:
            observed_df = observed_df.sortWithinPartitions(
                *self._partitions_of(df), self.cluster_by
            )
        writer = observed_df.write.options(**self.write_options).partitionBy(
            *self._partitions_of(df)
        )
        writer.parquet(f"{self.folder.path}/{attempt_dir}")

        metrics = observation.get
        updated_marks = dict(previous_commit.marks) if previous_commit else {}
        for name in max_exprs:
            if metrics[name] is not None:
                updated_marks[name] = max(
                    metrics[name], updated_marks.get(name, metrics[name])
                )
        schema = struct(**{column.name: column.dataType for column in df.schema})
        now = datetime.now(timezone.utc)
        commit = Commit(
            write_id,
            attempt_dir,
            metrics["row_count"],
            schema,
            updated_marks,
            now,
            merged_from,
            state,
        )
        name = (
            f"{write_id}.json"
            if merged_from is None
            else f"{write_id}.merged-{to_micros(now)}.json"
        )
        self.folder.create("commits")
        self.folder.publish_text(f"commits/{name}", commit.to_json())
        if self._snapshot is not None:
            self._snapshot = [*self._snapshot, name]
        return commit


class KeyedTable(AppendTable):
    """A merge-on-read table that returns the latest row per key, ordered by ``version`` and then write id.

    Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: str | None = None,
        time: str | None = None,
        schema: StructType | None = None,
    ):
        super().__init__(
            spark, path, time, schema=schema and struct(schema, _deleted=BOOLEAN)
        )
        self.keys = list(keys)
        self.version = version

    def upsert(
        self,
        df: DataFrame,
        write_id: int | None = None,
        marks: Mapping[str, str] | None = None,
    ) -> Commit:
        """Upsert ``df``, which must have at most one row per key. Rows where ``_deleted`` is true are tombstones."""
        if "_deleted" not in df.columns:
            df = df.selectExpr("*", "false AS _deleted")
        return self.append(df.sortWithinPartitions(*self.keys), write_id, marks)

    def replacing(self, df: DataFrame) -> DataFrame:
        """Return ``df`` plus tombstones for stored keys missing from it, so an upsert replaces the whole table."""
        if not self.latest():
            return df
        deleted_df = join_null_safe(
            self.read(), df.selectExpr(*self.keys), self.keys, "left_anti"
        )
        return df.selectExpr("*", "false AS _deleted").unionByName(
            deleted_df.selectExpr("*", "true AS _deleted")
        )

    def changes(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Return the net changes of writes ``first`` to ``last``, as input for another table's :meth:`upsert`."""
        return self._resolve(self._folders(self._covering(first, last)))

    def read(
        self,
        last: int | None = None,
        since: TimestampLike | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current row for each key, optionally as of write ``last``.

        ``since`` filters to ``time >= since``, and ``matching`` filters to the keys in that DataFrame.
        Filters on key columns need neither, because Spark pushes them down to the file scan.
        """
        current_df = self._resolve(
            self._folders(self._covering(None, last, since)), matching
        )
        return self._timed_from(
            current_df.filter("NOT _deleted").drop("_deleted"), since
        )

    def _resolve(
        self, paths: Sequence[str], matching: DataFrame | None = None
    ) -> DataFrame:
        versions_df = self._scan(paths)
        if matching is not None:
            versions_df = join_null_safe(
                versions_df, matching.selectExpr(*self.keys), self.keys, "left_semi"
            )
        if len(paths) < 2:
            # Keys are unique within a single write, so skip deduplication to avoid a shuffle.
            return versions_df.drop("write_id")
        order_by = [self.version, "write_id"] if self.version else ["write_id"]
        return last_per_key(versions_df, self.keys, order_by).drop("write_id")

    def _merged_rows(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        # Tombstones must be retained while an older write may still contain their keys.
        df = self._resolve(paths)
        return (df.filter("NOT _deleted") if is_whole else df).orderBy(*self.keys)
