"""Explicit schemas for the event topics and stored tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from parceltide.domain import ACTIVITY_TOPIC, ORDERS_TOPIC, SCANS_TOPIC, SHIPMENTS_TOPIC

STRING = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


ENVELOPE_SCHEMA = struct(
    event_id=STRING,
    event_type=STRING,
    event_version=STRING,
    produced_at=TIMESTAMP,
    event_time=TIMESTAMP,
    is_injected_fault=BOOLEAN,
    fault_type=STRING,
)

# JSON payload schema for each topic.
EVENT_SCHEMAS = {
    ORDERS_TOPIC: struct(
        ENVELOPE_SCHEMA,
        order_id=STRING,
        customer_id=STRING,
        seller_id=STRING,
        product_category=STRING,
        payment_type=STRING,
        order_item_count=INT,
        freight_value_brl=MONEY,
        payment_value_brl=MONEY,
        sla_deadline_at=TIMESTAMP,
        state_code=STRING,
        city=STRING,
    ),
    SHIPMENTS_TOPIC: struct(
        ENVELOPE_SCHEMA,
        shipment_id=STRING,
        order_id=STRING,
        seller_id=STRING,
        carrier_code=STRING,
        estimated_delivery_at=TIMESTAMP,
        actual_pickup_at=TIMESTAMP,
        days_to_pickup=INT,
    ),
    SCANS_TOPIC: struct(
        ENVELOPE_SCHEMA,
        scanned_at=TIMESTAMP,
        update_id=STRING,
        shipment_id=STRING,
        order_id=STRING,
        status=STRING,
        location_state=STRING,
        delivery_zone=STRING,
        sequence_number=INT,
        is_final=BOOLEAN,
    ),
    ACTIVITY_TOPIC: struct(
        ENVELOPE_SCHEMA,
        activity_id=STRING,
        seller_id=STRING,
        activity_type=STRING,
        review_score=DOUBLE,
        product_category=STRING,
        state_code=STRING,
    ),
}

MESSAGE_SCHEMA = struct(
    message_id=LONG,
    topic=STRING,
    partition_no=INT,
    appended_at=TIMESTAMP,
    message_key=STRING,
    payload=STRING,
)

_SLA_WINDOW_SCHEMA = struct(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    seller_id=STRING,
    product_category=STRING,
    state_code=STRING,
)

STORED_SLA_SCHEMA = struct(
    _SLA_WINDOW_SCHEMA,
    orders_placed_count=LONG,
    within_sla_count=LONG,
    breached_sla_count=LONG,
    sla_compliance_pct=DOUBLE,
)

# Raw inserts into the streaming and batch SLA tables, before deduplication.
SLA_WRITE_TABLES = ("sla_stream_writes", "sla_batch_writes")

AUDIT_SCHEMA = struct(
    struct(checked_at=TIMESTAMP),
    _SLA_WINDOW_SCHEMA,
    streaming_value=LONG,
    batch_value=LONG,
    abs_delta=LONG,
    late_event_ids=ArrayType(STRING),
    status=STRING,
)

TABLE_SCHEMAS = {
    **{
        topic: struct(struct(record_id=LONG), schema)
        for topic, schema in EVENT_SCHEMAS.items()
    },
    "topic_messages": MESSAGE_SCHEMA,
    "sent_events": struct(event_id=STRING, topic=STRING, sent_at=TIMESTAMP),
    **dict.fromkeys(
        ("fault_settings", "drill_settings"),
        struct(setting_id=LONG, loaded_at=TIMESTAMP, settings_json=STRING),
    ),
    **dict.fromkeys(
        SLA_WRITE_TABLES,
        struct(struct(insert_id=LONG, written_at=TIMESTAMP), STORED_SLA_SCHEMA),
    ),
    "reconciliation_audit": AUDIT_SCHEMA,
}
