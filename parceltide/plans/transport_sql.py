"""DuckDB SQL equivalents of the jobs in :mod:`parceltide.plans.transport`."""

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.plans.common_sql import (
    time_bucket,
    deduplicated,
    union_by_name,
    event_time_column,
)
from parceltide.schemas import EVENT_SCHEMAS

# Deduplicated messages. ``body`` is the payload if it is a JSON object, otherwise NULL.
_PARSED_MESSAGES = """(
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM (SELECT DISTINCT * FROM topic_messages))"""


def _extract_json_field(name: str, data_type: str) -> str:
    raw_value = f"json_extract_string(body, '$.{name}')"
    json_type = f"json_type(body, '$.{name}')"
    if data_type == "timestamp":
        datetime_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
        return rf"""try_cast(CASE WHEN regexp_full_match({raw_value}, '{datetime_pattern}') THEN {raw_value} || 'Z'
                                  WHEN regexp_full_match({raw_value}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {raw_value}
                             END AS TIMESTAMPTZ)"""
    allowed_json_types = {"string": "'VARCHAR'", "boolean": "'BOOLEAN'"}.get(
        data_type, "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return f"CASE WHEN {json_type} IN ({allowed_json_types}) THEN try_cast({raw_value} AS {data_type}) END"


def accepted_messages(topic: str, *extra_columns: str) -> str:
    """Build a query that parses a topic's valid messages into typed rows, passing through any ``extra_columns``."""
    fields = (
        f"{_extract_json_field(field.name, field.dataType.simpleString())} AS {field.name}"
        for field in EVENT_SCHEMAS[topic]
    )
    return f"""
        SELECT * FROM (SELECT {", ".join(["message_id", *extra_columns, *fields])} FROM {_PARSED_MESSAGES} WHERE topic = '{topic}')
        WHERE {event_time_column(topic)} IS NOT NULL"""


INGESTED_ORDERS = accepted_messages(ORDERS_TOPIC)
INGESTED_SHIPMENTS = accepted_messages(SHIPMENTS_TOPIC)
INGESTED_SCANS = accepted_messages(SCANS_TOPIC)
INGESTED_ACTIVITY = accepted_messages(ACTIVITY_TOPIC)

DEAD_LETTER_MESSAGES = f"""
    SELECT message_id, topic, message_key, payload,
           CASE WHEN topic NOT IN {TOPICS} THEN 'unknown_topic'
                WHEN body IS NULL THEN 'not_json_object'
                WHEN CASE WHEN topic = 'delivery_update' THEN {_extract_json_field("scanned_at", "timestamp")}
                          ELSE {_extract_json_field("event_time", "timestamp")} END IS NULL THEN 'no_time'
           END AS reason
    FROM {_PARSED_MESSAGES} WHERE reason IS NOT NULL"""

DEDUPLICATED_EVENTS = (
    "SELECT topic, record_id, event_id, fault_type, copies FROM "
    + union_by_name(
        f"SELECT '{topic}' AS topic, * FROM {deduplicated(topic)}" for topic in TOPICS
    )
)

NEW_SCANS = f"""
    SELECT event_id, message_id, scanned_at, shipment_id, order_id, status, delivery_zone, is_final
    FROM ({INGESTED_SCANS}) candidate
    WHERE event_id IS NOT NULL AND NOT EXISTS (FROM delivery_update known WHERE known.event_id = candidate.event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id) = 1"""

MISSING_EVENTS = f"""
    SELECT event_id, min(topic) AS topic, min(sent_at) AS first_sent_at, count(*) AS send_count
    FROM sent_events ANTI JOIN (SELECT {_extract_json_field("event_id", "string")} AS event_id FROM {_PARSED_MESSAGES}) USING (event_id)
    GROUP BY event_id"""

_EXPECTED_KEYS = {
    ORDERS_TOPIC: "coalesce(order_id, event_id)",
    SHIPMENTS_TOPIC: "coalesce(shipment_id, event_id)",
    SCANS_TOPIC: "concat(shipment_id, '_', coalesce(sequence_number, 0))",
    ACTIVITY_TOPIC: "coalesce(seller_id, event_id)",
}

# Covers only the keys of the published messages. Payloads are verified by a round-trip decode.
PUBLISHED_KEYS = "SELECT * FROM " + union_by_name(
    f"SELECT '{topic}' AS topic, record_id, {key} AS message_key FROM {topic}"
    for topic, key in _EXPECTED_KEYS.items()
)

MISROUTED_MESSAGES = "SELECT * FROM " + union_by_name(
    f"""SELECT message_id, topic, event_type, message_key, {key} AS expected_key,
               CASE WHEN event_type <> topic THEN 'wrong_topic' WHEN message_key IS NULL THEN 'missing_key'
                    WHEN message_key <> expected_key THEN 'wrong_key' END AS problem
        FROM ({accepted_messages(topic, "topic", "message_key")}) WHERE problem IS NOT NULL"""
    for topic, key in _EXPECTED_KEYS.items()
)

TOPIC_THROUGHPUT = f"""
    SELECT topic, partition_no, {time_bucket("appended_at")} AS hour_start,
           count(*) AS message_count,
           sum(copies - 1)::BIGINT AS redelivered_count,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
           max(in_second) AS peak_per_second
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, partition_no, {time_bucket("appended_at", "1 SECOND")}) AS in_second
          FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL))
    GROUP BY ALL"""

BACKFILLED_ORDER_EVENTS = """
    SELECT 'o-' || o_orderkey AS event_id, 'order_placed' AS event_type, '1.0' AS event_version,
           o_orderdate AT TIME ZONE 'UTC' AS produced_at, produced_at AS event_time,
           false AS is_injected_fault, NULL::VARCHAR AS fault_type,
           event_id AS order_id, 'c-' || o_custkey AS customer_id, product_category,
           event_time + to_hours(sla_hours) AS sla_deadline_at
    FROM orders
    LEFT JOIN (VALUES ('1', 'bed_bath_table', 168), ('2', 'health_beauty', 120), ('3', 'sports_leisure', 144),
                      ('4', 'computers_accessories', 96), ('5', 'furniture_decor', 192))
              categories(digit, product_category, sla_hours) ON digit = left(o_orderpriority, 1)"""
