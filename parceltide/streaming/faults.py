"""Fault injection for running streams."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import TOPICS
from parceltide.fault_profile import load_profile
from parceltide.functions.expressions import all_not_null_sql
from parceltide.operators.blackout import Blackout
from parceltide.operators.events import filter_by_topic, union_all
from parceltide.operators.fault_schedule import FaultSchedule
from parceltide.operators.faults import DEFAULT_SEED, apply_faults, blackout_of
from parceltide.operators.messages import encode
from parceltide.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from parceltide.session import cached
from parceltide.sources.files import Folder
from parceltide.sources.tables import AppendTable
from parceltide.streaming.job import StreamingJob


def _apply_blackout(
    blackout: Blackout, scans: DataFrame, table: AppendTable
) -> tuple[DataFrame, dict]:
    """Apply the blackout in arrival order. Return the masked scans and the timer state to commit with them."""
    result = replace(blackout, time="produced_at", ties=("record_id",)).resume(
        scans, table.state().get("dark_since")
    )
    return result.scans, {"dark_since": result.running_since}


class MessageFeed:
    """A folder of broker messages for the live views. Each batch is published atomically and exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.path = f"{folder}/topic_messages"
        self.outbox = AppendTable(spark, f"{folder}/outbox")
        self._folder = Folder(spark, folder)
        self._folder.create("topic_messages")

    def stage(
        self,
        tables: Mapping[str, DataFrame],
        batch_id: int,
        state: Mapping[str, object] | None = None,
    ) -> None:
        """Write one message per row to the outbox, unless already staged. Rows need an ``_appended_at`` timestamp."""
        message_id = F.monotonically_increasing_id() + (
            self.outbox.marks().get("message_id", -1) + 1
        )
        messages = union_all(
            _to_messages(events, topic) for topic, events in tables.items()
        )
        messages = messages.withColumns(
            {"message_id": message_id, "partition_no": F.lit(0)}
        )
        self.outbox.append(
            messages.select(*MESSAGE_SCHEMA.names),
            batch_id,
            {"message_id": "message_id"},
            state,
        )

    def publish(self, batch_id: int) -> None:
        """Move a staged batch into the feed folder, unless already published."""
        if not self._folder.has(target := f"topic_messages/{batch_id}"):
            self._folder.move(
                f"outbox/{self.outbox.committed(batch_id).folder}", target
            )


def _to_messages(events: DataFrame, topic: str) -> DataFrame:
    """Encode events as messages. NaN and infinite values become null because JSON cannot represent them."""
    fields = (
        (
            f"IF(abs({name}) < double('Infinity'), {name}, NULL) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in events.select(*TABLE_SCHEMAS[topic].names).dtypes
    )
    return encode(
        events.selectExpr(*fields, "_appended_at AS appended_at"),
        topic,
        ("record_id", "appended_at"),
    )


class _FaultJob(StreamingJob):
    """Base class for jobs that append each faulted batch once. The blackout timer is committed with the rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self.writes(AppendTable(spark, f"{folder}/faulted_events"))

    def read(self) -> DataFrame:
        """Return the events emitted so far."""
        return self.events.read()


class StreamingBlackout(_FaultJob):
    """Emits every scan, setting ``masked`` and replacing the zone while that zone is in a blackout."""

    def __init__(
        self, spark: SparkSession, folder: str, blackout: Blackout | None = None
    ):
        super().__init__(spark, folder)
        self.blackout = blackout or Blackout()
        self.settings = {"blackout": self.blackout}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.events.committed(batch_id):
            scans, timer_state = _apply_blackout(self.blackout, batch, self.events)
            self.events.append(scans, batch_id, state=timer_state)


class ControlledFaultInjector(_FaultJob):
    """Injects the faults configured in a control file into one topic.

    The file is reloaded for every batch, so edits take effect without a restart. A batch without a
    blackout resets the blackout timer. If ``topic`` is given, the job also publishes to :attr:`feed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        control_file: str,
        seed: int = DEFAULT_SEED,
        topic: str | None = None,
    ):
        super().__init__(spark, folder)
        self.control_file = str(control_file)
        self.seed = seed
        self.topic = topic
        self.feed = MessageFeed(spark, self.folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.events.committed(batch_id):
            profile = load_profile(self.spark, self.control_file)
            timer_state = {}
            blackout = blackout_of(profile)
            if blackout and "delivery_zone" in batch.columns:
                batch, timer_state = _apply_blackout(blackout, batch, self.events)
            other_faults = replace(profile, zone_blackout_prefix=None)
            self.events.append(
                apply_faults(batch.drop("masked"), other_faults, self.seed),
                batch_id,
                state=timer_state,
            )
        if self.topic:
            faulted_events = self.events.history(batch_id, batch_id).filter(
                all_not_null_sql("produced_at")
            )
            self.feed.stage(
                {
                    self.topic: faulted_events.withColumn(
                        "_appended_at", F.col("produced_at")
                    )
                },
                batch_id,
            )
            self.feed.publish(batch_id)


class ScheduledFaultInjector(StreamingJob):
    """Applies a fault schedule to a log of all topics and publishes the result to :attr:`feed`.

    Events with a null ``produced_at`` are written to :attr:`set_aside`.
    """

    def __init__(self, spark: SparkSession, folder: str, schedule: FaultSchedule):
        super().__init__(spark, folder)
        self.schedule = schedule
        self.settings = {"schedule": schedule.digest, "seed": schedule.seed}
        self.set_aside = self.writes(AppendTable(spark, f"{folder}/set_aside"))
        self.feed = MessageFeed(spark, self.folder)
        self.writes(self.feed.outbox, merged=False)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Spark does not push filters or projections into a micro-batch, so cache it to avoid a full rescan per use.
        with cached(batch):
            self.set_aside.append(batch.filter("produced_at IS NULL"), batch_id)
            if not self.feed.outbox.committed(batch_id):
                self._stage_damaged(batch, batch_id)
        self.feed.publish(batch_id)

    def _stage_damaged(self, batch: DataFrame, batch_id: int) -> None:
        events = batch.filter(all_not_null_sql("produced_at")).withColumn(
            "_appended_at", F.col("produced_at")
        )
        tables = {
            topic: filter_by_topic(events, topic).select(
                *TABLE_SCHEMAS[topic].names, "_appended_at"
            )
            for topic in TOPICS
        }
        faulted_tables, blackout_start = self.schedule.apply(
            tables, self.feed.outbox.state().get("dark_since")
        )
        self.feed.stage(faulted_tables, batch_id, {"dark_since": blackout_start})
