"""Base class and shared helpers for streaming jobs."""

import json
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parceltide.functions.times import format_interval
from parceltide.sources.files import Folder
from parceltide.sources.replay import Replay
from parceltide.sources.tables import AppendTable, Commit, KeyedTable

Table = TypeVar("Table", bound=AppendTable)

# Spark's default state store keeps every key on the heap; RocksDB spills to disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """A streaming query that keeps its checkpoint and its tables in one folder.

    Subclasses transform the stream in :meth:`prepare` and write each micro-batch in :meth:`process`
    under its batch id. After a failure, Spark retries the last batch with the same id and rows.
    The tables skip writes that are already committed, which gives exactly-once semantics.

    ``settings`` holds the options that the stored results depend on. Starting a job in a folder
    built with different settings raises ``ValueError``.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.settings: dict[str, object] = {}
        self._written: dict[AppendTable, bool] = {}

    def writes(self, table: Table, merged: bool = True) -> Table:
        """Register an output table. Its commits are listed once per batch; small writes are compacted if ``merged``."""
        self._written[table] = merged
        return table

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in Spark's streaming plan."""
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""
        raise NotImplementedError

    @staticmethod
    def store_stateful(
        batch: DataFrame,
        batch_id: int,
        table: AppendTable,
        marks: Mapping[str, str] | None = None,
    ) -> Commit:
        """Write the output of a stateful plan. An already committed batch is still executed so its state is saved."""
        if table.committed(batch_id):
            batch.write.format("noop").mode("append").save()
        write = table.upsert if isinstance(table, KeyedTable) else table.append
        return write(batch, batch_id, marks)

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If omitted, process the available input and stop."""
        self._check_settings()
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_interval(every)}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with (
            _default_state_store_conf(self.spark) if self.keeps_state else nullcontext()
        ):
            return writer.start()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            for table in self._written:
                stack.enter_context(table.as_writer())
            self.process(batch, batch_id)
            for table, should_compact in self._written.items():
                if should_compact:
                    table.merge_recent()

    def _check_settings(self) -> None:
        folder = Folder(self.spark, self.folder)
        settings_json = json.dumps(self.settings, default=str, sort_keys=True)
        if not folder.has("settings.json"):
            folder.publish_text("settings.json", settings_json)
        elif (stored_json := folder.read_text("settings.json")) != settings_json:
            raise ValueError(
                f"{self.folder} was built with {stored_json}, not {settings_json}. Rebuild in a new folder."
            )


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until each query, in order, has processed all available input."""
    for query in queries:
        # The first call may return after a trigger that polled just before the latest input arrived.
        query.processAllAvailable()
        query.processAllAvailable()


@contextmanager
def kept_running(
    streams: Mapping[StreamingJob, DataFrame],
) -> Iterator[list[StreamingQuery]]:
    """Run each job on its stream with no trigger delay inside the context, then drain and stop the queries."""
    with ExitStack() as stack:
        queries = []
        for job, stream in streams.items():
            queries.append(job.start(stream, every=timedelta(0)))
            stack.callback(queries[-1].stop)
        yield queries
        process_all_available(*queries)


def run_replay(replay: Replay, streams: Mapping[StreamingJob, DataFrame]) -> None:
    """Run jobs over a replay, one batch per release. List upstream jobs before the jobs that read their output."""
    with kept_running(streams) as queries:
        for _ in replay.releases():
            # Wait in reverse order so downstream jobs process the previous release while upstream jobs process this one.
            process_all_available(*reversed(queries))


@contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a starting query copies the session config."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
