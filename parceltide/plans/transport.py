"""Jobs that move data between the broker's JSON messages and the typed event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_HOURS,
)
from parceltide.functions.expressions import quoted
from parceltide.functions.times import to_utc_instant
from parceltide.operators import dedup, transport
from parceltide.operators.events import (
    sla_deadline,
    stack_tables,
    union_all,
    with_envelope,
)
from parceltide.operators.messages import encode
from parceltide.session import resolve_work_dir
from parceltide.sources.datasets import (
    read_tables_by_name,
    read_table,
    read_tables,
    write_tables,
)
from parceltide.sources.streams import send_to_kafka, read_stored_table_stream
from parceltide.sources.tables import AppendTable
from parceltide.streaming.ingest import TopicIngest


def _ingest_topic(
    spark: SparkSession, data_dir: str, topic: str, out_dir: str | None = None
) -> DataFrame:
    """Stream one topic of the broker log into a typed table, quarantining invalid messages.

    A rerun with the same ``out_dir`` reads only the log files that have not been fully processed.
    """
    job = TopicIngest(spark, resolve_work_dir(spark, f"ingest_{topic}", out_dir), topic)
    job.start(
        read_stored_table_stream(spark, data_dir, "topic_messages")
    ).awaitTermination()
    return job.read()


def ingest_order_placed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream order messages into a typed table, quarantining invalid ones."""
    return _ingest_topic(spark, data_dir, ORDERS_TOPIC, out_dir)


def ingest_shipment_created(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream shipment messages into a typed table, quarantining invalid ones."""
    return _ingest_topic(spark, data_dir, SHIPMENTS_TOPIC, out_dir)


def ingest_delivery_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream carrier scan messages into a typed table, quarantining invalid ones."""
    return _ingest_topic(spark, data_dir, SCANS_TOPIC, out_dir)


def ingest_seller_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream seller activity messages into a typed table, quarantining invalid ones."""
    return _ingest_topic(spark, data_dir, ACTIVITY_TOPIC, out_dir)


def dead_letter_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append invalid messages to a dead-letter table, skipping those it already contains."""
    table = AppendTable(
        spark,
        f"{resolve_work_dir(spark, 'dead_letter_messages', out_dir)}/dead_letters",
    )
    dead_letters = transport.find_dead_letters(
        read_table(spark, data_dir, "topic_messages")
    )
    if table.latest():
        dead_letters = dead_letters.join(
            table.read().select("message_id"), "message_id", "left_anti"
        )
    table.append(dead_letters)
    return table.read()


def publish_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    broker: str | None = None,
) -> DataFrame:
    """Write all events as keyed JSON messages, one table per topic, and send them to Kafka if ``broker`` is set."""
    messages = {
        topic: encode(events, topic)
        for topic, events in read_tables_by_name(spark, data_dir).items()
    }
    written_messages = union_all(
        write_tables(
            spark, resolve_work_dir(spark, "publish_events", out_dir), messages
        ).values()
    )
    if broker:
        send_to_kafka(written_messages, broker)
    return written_messages


def dedup_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and write each topic, and return the retained rows with their occurrence counts."""
    deduplicated = {
        topic: dedup.dedup_events(events)
        for topic, events in read_tables_by_name(spark, data_dir).items()
    }
    written_tables = write_tables(
        spark, resolve_work_dir(spark, "dedup_events", out_dir), deduplicated
    )
    return stack_tables(written_tables).selectExpr(
        "topic", "record_id", "event_id", "fault_type", "copies"
    )


def merge_new_scans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new scans from the broker log to a copy of the scan table, and return the rows this run inserted.

    The copy is created on the first run. New rows get IDs above the current maximum ``record_id``.
    """
    messages, scans = read_tables(spark, data_dir, "topic_messages", SCANS_TOPIC)
    target_table = AppendTable(
        spark, f"{resolve_work_dir(spark, 'merge_new_scans', out_dir)}/{SCANS_TOPIC}"
    )
    target_table.append(scans.selectExpr("*", "bigint(NULL) AS message_id"), 0)
    existing_scans = target_table.read()
    next_record_id = existing_scans.selectExpr(
        "coalesce(max(record_id), 0) + 1"
    ).scalar()
    new_scans = transport.find_new_events(
        messages, SCANS_TOPIC, existing_scans
    ).withColumn("record_id", next_record_id + F.monotonically_increasing_id())
    write_id = target_table.append(
        new_scans.selectExpr(*existing_scans.columns)
    ).write_id
    return target_table.history(write_id).selectExpr(
        "event_id",
        "message_id",
        "scanned_at",
        "shipment_id",
        "order_id",
        "status",
        "delivery_zone",
        "is_final",
    )


def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that producers sent but that have no parseable message in the broker log."""
    return transport.find_missing_events(
        *read_tables(spark, data_dir, "sent_events", "topic_messages")
    )


def misrouted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parseable messages whose topic or key does not match their payload, which breaks per-key ordering."""
    return transport.find_misrouted_messages(
        read_table(spark, data_dir, "topic_messages")
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts, redeliveries, bytes and peak rate per topic, partition and hour."""
    return transport.compute_topic_throughput(
        read_table(spark, data_dir, "topic_messages")
    )


def backfill_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order events from the ``orders`` table, mapping each priority digit to a product category."""
    orders = read_table(spark, data_dir, "orders")
    category_cases = " ".join(
        f"WHEN '{digit}' THEN {quoted(category)}"
        for digit, category in enumerate(SLA_HOURS, 1)
    )
    order_fields = orders.selectExpr(
        "concat('o-', string(o_orderkey)) AS order_id",
        "concat('c-', string(o_custkey)) AS customer_id",
        f"CASE left(o_orderpriority, 1) {category_cases} END AS product_category",
        "o_orderdate",
    )
    placed_at = to_utc_instant("o_orderdate", dict(orders.dtypes)["o_orderdate"])
    events = with_envelope(order_fields, ORDERS_TOPIC, "order_id", placed_at).drop(
        "o_orderdate"
    )
    return events.withColumn(
        "sla_deadline_at", sla_deadline("product_category", "event_time")
    )
