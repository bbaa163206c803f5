"""Stateful streaming jobs on carrier scans, keyed by event or by shipment."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parceltide.functions.expressions import all_not_null_sql
from parceltide.operators.dedup import EVENT_IDENTITY, last_per_key, with_event_identity
from parceltide.sources.tables import AppendTable, KeyedTable
from parceltide.streaming.job import StreamingJob


class EventDeduplication(StreamingJob):
    """Deduplicates a topic's events into an append table, however far apart the duplicates arrive.

    There is no watermark, so late events are never dropped and the state retains every event id.
    """

    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self.writes(AppendTable(spark, f"{folder}/unique_events"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Streaming deduplication has no map-side step, so a heavily duplicated event would skew one task.
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dedup_keys = batch.select(EVENT_IDENTITY).to_pandas(
                    integer_object_nulls=True
                )
                yield batch.filter(pa.array(~dedup_keys.duplicated()))

        keyed_events = with_event_identity(stream)
        pre_deduplicated = keyed_events.mapInArrow(
            deduplicate_batches, keyed_events.schema
        )
        return pre_deduplicated.dropDuplicates(list(EVENT_IDENTITY)).selectExpr(
            *stream.columns
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store_stateful(batch, batch_id, self.events)

    def read(self) -> DataFrame:
        """Return the deduplicated events written so far."""
        return self.events.read()


class ShipmentTracking(StreamingJob):
    """Upserts each shipment's latest scan into a keyed table, regardless of arrival order."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.shipments = self.writes(
            KeyedTable(spark, f"{folder}/shipment_status", ["shipment_id"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (
            "shipment_id",
            "order_id",
            "status",
            "location_state",
            "delivery_zone",
            "is_final",
        )
        scans = stream.where(all_not_null_sql("shipment_id", "scanned_at")).selectExpr(
            *columns, "scanned_at", "record_id"
        )
        order_by = ["scanned_at", "is_final IS TRUE", "record_id"]
        latest = last_per_key(
            scans, ["shipment_id"], order_by, first_scanned_at="min(scanned_at)"
        )
        return latest.selectExpr(
            *columns, "first_scanned_at", "scanned_at AS last_scanned_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store_stateful(batch, batch_id, self.shipments)

    def read(self) -> DataFrame:
        """Return the latest status of each shipment."""
        return self.shipments.read()
