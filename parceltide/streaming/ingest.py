"""Ingestion of raw broker messages into typed tables, storing each message exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import TOPICS
from parceltide.operators.broadcast import collect_min_timestamp
from parceltide.operators.events import filter_by_topic
from parceltide.operators.messages import decode
from parceltide.operators.transport import DEAD_LETTER_COLUMNS
from parceltide.schemas import EVENT_SCHEMAS
from parceltide.session import cached
from parceltide.sources.tables import AppendTable
from parceltide.streaming.job import StreamingJob


def message_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table with ``appended_at`` as its time column, as :func:`deduplicate_new_messages` requires."""
    return AppendTable(spark, path, time="appended_at")


def deduplicate_new_messages(messages: DataFrame, table: AppendTable) -> DataFrame:
    """Return the distinct messages that are not already in the table.

    A redelivered message keeps its ``appended_at``, so only writes that overlap this batch's time
    range are scanned: usually none, or just the latest. Unlike watermark-based deduplication,
    this loses no data when a broker partition lags.
    """
    distinct_messages = messages.distinct()
    max_stored_time = table.marks().get("time")
    min_batch_time = (
        None
        if max_stored_time is None
        else collect_min_timestamp(messages, "appended_at")
    )
    if min_batch_time is None or min_batch_time > max_stored_time:
        return distinct_messages
    stored_ids = table.read(since=min_batch_time).select("message_id")
    return distinct_messages.join(stored_ids, "message_id", "left_anti").selectExpr(
        *messages.columns
    )


def decode_stream(messages: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Decode messages, keeping the raw payload only for invalid ones so that batches are cheap to cache."""
    return decode(messages, topics).withColumn(
        "payload", F.expr("IF(reason IS NULL, NULL, payload)")
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages in raw form, with the rejection reason."""
    return decoded.filter("reason IS NOT NULL").selectExpr(
        *DEAD_LETTER_COLUMNS, "appended_at"
    )


def get_accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the valid messages as a log of typed events, with ``message_id`` and ``appended_at``."""
    return decoded.filter("reason IS NULL").drop(
        "partition_no", "message_key", "payload", "reason"
    )


class TopicIngest(StreamingJob):
    """Appends one topic's valid messages to a typed table and quarantines those that fail to decode."""

    def __init__(self, spark: SparkSession, folder: str, topic: str):
        super().__init__(spark, folder)
        self.topic = topic
        self.settings = {"topic": topic}
        self.events = self.writes(message_table(spark, f"{folder}/{topic}"))
        self.quarantine = self.writes(message_table(spark, f"{folder}/quarantine"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_stream(filter_by_topic(stream, self.topic), [self.topic])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.quarantine.append(
                deduplicate_new_messages(get_rejected_messages(batch), self.quarantine),
                batch_id,
            )
            self.events.append(
                deduplicate_new_messages(
                    get_accepted_events(batch).drop("topic"), self.events
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the events accepted so far."""
        return self.events.read().selectExpr(
            "message_id", *EVENT_SCHEMAS[self.topic].names
        )
