"""Encode and decode typed events as keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.functions.expressions import aliased_columns, is_in_sql, quoted
from parceltide.functions.json_fields import is_quoted, typed_field, with_json_object
from parceltide.functions.times import WIRE_FORMAT
from parceltide.operators.events import row_time_sql, time_column
from parceltide.schemas import EVENT_SCHEMAS, STRING

# Message key expressions that route related events to the same partition.
MESSAGE_KEYS = {
    ORDERS_TOPIC: "coalesce(order_id, event_id)",
    SHIPMENTS_TOPIC: "coalesce(shipment_id, event_id)",
    SCANS_TOPIC: "concat(coalesce(shipment_id, ''), '_', string(coalesce(sequence_number, 0)))",
    ACTIVITY_TOPIC: "coalesce(seller_id, event_id)",
}

_WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": WIRE_FORMAT,
}


def decode(
    messages: DataFrame,
    topics: Sequence[str] = TOPICS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each message's ``payload`` into typed columns and add a rejection ``reason`` if it is invalid.

    The reason is ``unknown_topic``, ``not_json_object`` or ``no_time``, checked in that order.
    Other missing or malformed fields become null. ``fields`` limits which fields are decoded;
    the event time is always included. Supports both streaming and batch DataFrames.
    """
    time_columns = {time_column(topic) for topic in topics}
    field_types = {
        field.name: field.dataType
        for topic in topics
        for field in EVENT_SCHEMAS[topic]
        if fields is None or field.name in fields or field.name in time_columns
    }

    def decode_field(name: str) -> Column:
        field_topics = [topic for topic in topics if name in EVENT_SCHEMAS[topic].names]
        field = typed_field(
            f"_object.{name}", field_types[name], is_quoted("payload", name)
        )
        return (
            field
            if len(field_topics) == len(topics)
            else F.when(F.expr(is_in_sql("topic", field_topics)), field)
        )

    decoded = with_json_object(messages, "payload", field_types, "_object").withColumns(
        {name: decode_field(name) for name in field_types}
    )
    reason_sql = f"""CASE WHEN NOT {is_in_sql("topic", topics)} THEN 'unknown_topic'
                      WHEN _object IS NULL THEN 'not_json_object'
                      WHEN {row_time_sql(decoded)} IS NULL THEN 'no_time' END"""
    return decoded.withColumn("reason", F.expr(reason_sql)).drop("_object")


def extract_event_ids(messages: DataFrame) -> DataFrame:
    """Extract ``event_id`` from every JSON object payload, regardless of its topic or other fields."""
    parsed = with_json_object(messages, "payload", {"event_id": STRING}, "_object")
    return parsed.select(
        *aliased_columns(
            event_id=typed_field(
                "_object.event_id", STRING, is_quoted("payload", "event_id")
            )
        )
    )


def encode(
    events: DataFrame, topic: str, passthrough_columns: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Encode events as ``topic``, ``passthrough_columns``, ``message_key`` and a JSON ``payload`` of the other columns.

    Null fields are included, and timestamps are truncated to whole seconds in UTC. Unknown topics
    are keyed by ``event_id``.
    """
    fields = ", ".join(
        name for name in events.columns if name not in passthrough_columns
    )
    payload = F.to_json(F.expr(f"struct({fields})"), _WIRE_JSON_OPTIONS)
    return events.select(
        *aliased_columns(topic=quoted(topic)),
        *(name for name in passthrough_columns if name in events.columns),
        *aliased_columns(
            message_key=MESSAGE_KEYS.get(topic, "event_id"), payload=payload
        ),
    )
