"""Broker log analysis: throughput, missing events, misrouted messages, dead letters and new events."""

from pyspark.sql import DataFrame

from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import HOUR, SECOND, floor_to
from parceltide.operators.dedup import first_per_key
from parceltide.operators.events import filter_by_topic, union_all
from parceltide.operators.messages import MESSAGE_KEYS, decode, extract_event_ids
from parceltide.schemas import EVENT_SCHEMAS

DEAD_LETTER_COLUMNS = ("message_id", "topic", "message_key", "payload", "reason")


def compute_topic_throughput(messages: DataFrame) -> DataFrame:
    """Compute message count, redeliveries, bytes and peak per-second rate by topic, partition and hour."""
    partition_keys = ("topic", "partition_no")
    payload_size = "coalesce(octet_length(payload), 0)"
    return (
        messages.groupBy(
            *partition_keys,
            "message_id",
            floor_to("appended_at", SECOND).alias("second"),
        )
        .agg(*aliased_columns(repeats="count(*) - 1", bytes=f"max({payload_size})"))
        .groupBy(*partition_keys, "second")
        .agg(
            *aliased_columns(
                messages="count(*)", repeats="sum(repeats)", bytes="sum(bytes)"
            )
        )
        .groupBy(*partition_keys, floor_to("second", HOUR).alias("hour_start"))
        .agg(
            *aliased_columns(
                message_count="sum(messages)",
                redelivered_count="sum(repeats)",
                payload_bytes="sum(bytes)",
                peak_per_second="max(messages)",
            )
        )
    )


def find_missing_events(sent_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Find sent events whose id appears in no parseable message, along with their first send time."""
    received_ids = extract_event_ids(messages).selectExpr("event_id", "true AS arrived")
    return (
        union_all([sent_events, received_ids])
        .groupBy("event_id")
        .agg(
            *aliased_columns(
                topic="min(topic)",
                first_sent_at="min(sent_at)",
                send_count="count(*)",
                arrivals="count(arrived)",
            )
        )
        .filter("arrivals = 0")
        .drop("arrivals")
    )


def find_misrouted_messages(messages: DataFrame) -> DataFrame:
    """Find distinct valid messages published to the wrong topic or with a wrong or missing key.

    Readers accept these messages, but per-order and per-seller event ordering depends on the correct key.
    """
    key_fields = [
        "event_id",
        "event_type",
        "order_id",
        "shipment_id",
        "sequence_number",
        "seller_id",
    ]
    expected_key_cases = " ".join(
        f"WHEN '{topic}' THEN {key}" for topic, key in MESSAGE_KEYS.items()
    )
    problem = """CASE WHEN event_type <> topic THEN 'wrong_topic'
                      WHEN message_key IS NULL THEN 'missing_key'
                      WHEN message_key <> expected_key THEN 'wrong_key' END"""
    return (
        decode(messages, fields=key_fields)
        .filter("reason IS NULL")
        .selectExpr(
            "message_id",
            "topic",
            "event_type",
            "message_key",
            f"CASE topic {expected_key_cases} END AS expected_key",
        )
        .selectExpr("*", f"{problem} AS problem")
        .filter(all_not_null_sql("problem"))
        .distinct()
    )


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Find distinct messages that no topic reader can decode, along with the rejection reason."""
    return (
        decode(messages, fields=[])
        .filter("reason IS NOT NULL")
        .selectExpr(*DEAD_LETTER_COLUMNS)
        .distinct()
    )


def find_new_events(
    messages: DataFrame, topic: str, existing_events: DataFrame
) -> DataFrame:
    """Find the topic's events that are not in ``existing_events``, keeping the first valid message per event id."""
    candidates = (
        decode(filter_by_topic(messages, topic), [topic])
        .filter("reason IS NULL AND event_id IS NOT NULL")
        .selectExpr("message_id", *EVENT_SCHEMAS[topic].names)
    )
    deduplicated = first_per_key(candidates, ["event_id"], ["message_id"])
    return deduplicated.join(
        existing_events.select("event_id").distinct(), "event_id", "left_anti"
    )
