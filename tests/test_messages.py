"""Tests for decoding and encoding JSON messages. The malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest

from parceltide.domain import ACTIVITY_TOPIC, ORDERS_TOPIC, SCANS_TOPIC, TOPICS
from parceltide.functions.times import SECOND, floor_to, utc
from parceltide.operators.events import conform_to_schema, filter_by_topic
from parceltide.operators.messages import decode, encode
from parceltide.plans import transport, transport_sql
from parceltide.schemas import EVENT_SCHEMAS, MESSAGE_SCHEMA, TIMESTAMP
from parceltide.sources.datasets import read_table
from parceltide.sources.streams import from_kafka_records, to_kafka_records
from tests.builders import time_at, make_dataframe, message, order, values
from tests.comparison import assert_same_rows, query

EVENT_TIME_FIELD = '"event_time": "2025-03-05T14:07:09Z"'


def decode_column(spark, topic, payloads, column):
    messages_df = make_dataframe(
        spark, "topic_messages", [message(topic, payload) for payload in payloads]
    )
    return [
        value
        for _, value in values(
            decode(messages_df, fields=[column]), "message_id", column
        )
    ]


def test_payload_must_be_single_json_object_with_timestamp(spark):
    valid = f"{{{EVENT_TIME_FIELD}}}"
    expected_reasons = {
        valid: None,
        f"\n  {valid}\t": None,
        f'{{"event_time": 1, {EVENT_TIME_FIELD}, "_seal": "x", "extra": [{{}}]}}': None,
        "{}": "no_time",
        f'{{"inner": {valid}}}': "no_time",
        '{"Event_Time": "2025-03-05T14:07:09Z"}': "no_time",
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "null",
                "42",
                '"text"',
                f"[{valid}]",
                valid[:-1],
                valid + valid,
                f"{valid},{valid}",
            ]
            + [
                f"{valid} x",
                f"{valid}]",
                f'{valid},{{"_seal":1}}]',
                valid.replace('"', "'"),
                f"{{{EVENT_TIME_FIELD},}}",
            ]
            + [
                f'{{"order_id": NaN, {EVENT_TIME_FIELD}}}',
                f'{{"order_id": "\\q", {EVENT_TIME_FIELD}}}',
                f'{{"order_id": [1,,2], {EVENT_TIME_FIELD}}}',
            ],
            "not_json_object",
        ),
    }
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        [message(ORDERS_TOPIC, payload) for payload in expected_reasons],
    )
    assert (
        dict(values(decode(messages_df, [ORDERS_TOPIC]), "payload", "reason"))
        == expected_reasons
    )
    assert (
        dict(values(decode(messages_df, fields=[]), "payload", "reason"))
        == expected_reasons
    )
    assert (
        decode_column(spark, "Order_Placed", [valid, None], "reason")
        == ["unknown_topic"] * 2
    )
    assert decode_column(spark, SCANS_TOPIC, [valid], "reason") == ["no_time"]


FIELD_CASES = {
    (ORDERS_TOPIC, "produced_at"): {
        '"2025-03-09T02:30:00"': utc(2025, 3, 9, 2, 30),
        '"2025-03-05T11:07:09-03:00"': utc(2025, 3, 5, 14, 7, 9),
        '"2025-03-05T14:07:09.250Z"': utc(2025, 3, 5, 14, 7, 9, 250_000),
        '"2025-03-05T14:07:09,5"': utc(2025, 3, 5, 14, 7, 9, 500_000),
        '"2025-03-05T14:07+01"': utc(2025, 3, 5, 13, 7),
        '"20250305T140709Z"': utc(2025, 3, 5, 14, 7, 9),
        **dict.fromkeys(
            [
                '"2025-02-30T00:00:00Z"',
                '"2025-03-05"',
                '"2025"',
                '"now"',
                "1741183629",
                '""',
                "true",
            ]
        ),
        **dict.fromkeys(
            [
                '"2025-03-05T14:07:09Z\\n"',
                '"2025-0305T14:0709Z"',
                '"2025-03-05T14:0709Z"',
            ]
        ),
    },
    (ORDERS_TOPIC, "payment_value_brl"): {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e2": Decimal("100"),
        '"7.5"': Decimal("7.5"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(["1e30", '"n/a"', '"NaN"', "true", "[1]"]),
    },
    (ORDERS_TOPIC, "order_item_count"): {
        "3": 3,
        "3.0": 3,
        **dict.fromkeys(["2.5", "3000000000", '"three"', "true", "null"]),
    },
    (ORDERS_TOPIC, "city"): {
        '"S\\u00e3o \\"P\\"\\n\\ud83d\\ude00"': 'São "P"\n😀',
        '"{\\"a\\": 1}"': '{"a": 1}',
        '"true"': "true",
        '" 007 "': " 007 ",
        **dict.fromkeys(['{"a": 1}', "[]", "true"]),
    },
    (ORDERS_TOPIC, "is_injected_fault"): {
        "true": True,
        "false": False,
        **dict.fromkeys(["1", '"yes"', '"maybe"']),
    },
    (ACTIVITY_TOPIC, "review_score"): {
        "4": 4.0,
        "3.3": 3.3,
        **dict.fromkeys(['"good"', '"1d"', "false"]),
    },
}


@pytest.mark.parametrize(("topic", "field"), FIELD_CASES)
def test_field_is_parsed_or_null_without_affecting_other_fields(spark, topic, field):
    cases = FIELD_CASES[topic, field]
    payloads = [
        f'{{"{field}": {raw_value}, {EVENT_TIME_FIELD}}}' for raw_value in cases
    ]
    assert dict(zip(cases, decode_column(spark, topic, payloads, field))) == cases
    assert set(decode_column(spark, topic, payloads, "event_time")) == {
        utc(2025, 3, 5, 14, 7, 9)
    }


def test_published_events_round_trip(spark, awkward_dir):
    published_df = transport.publish_events(spark, awkward_dir)
    assert_same_rows(
        published_df.drop("payload"), query(awkward_dir, transport_sql.PUBLISHED_KEYS)
    )
    for topic in TOPICS:
        events_df = read_table(spark, awkward_dir, topic)
        truncated_timestamps = {
            field.name: floor_to(field.name, SECOND)
            for field in events_df.schema
            if field.dataType == TIMESTAMP
        }
        decoded_df = decode(filter_by_topic(published_df, topic), [topic]).select(
            *events_df.columns
        )
        assert_same_rows(decoded_df, events_df.withColumns(truncated_timestamps))


def test_encoded_payload_includes_all_fields_with_nulls_and_unquoted_numbers(spark):
    row = order(time=time_at(microseconds=999_999), payment_value_brl=Decimal("12.50"))
    [(key, payload)] = values(
        encode(make_dataframe(spark, ORDERS_TOPIC, [row]), ORDERS_TOPIC),
        "message_key",
        "payload",
    )
    fields = json.loads(payload)
    assert key == "o1"
    assert list(fields) == EVENT_SCHEMAS[ORDERS_TOPIC].names
    assert (fields["event_time"], fields["payment_value_brl"], fields["city"]) == (
        "2024-01-08T09:00:00Z",
        12.5,
        None,
    )


def test_unknown_topic_is_keyed_by_event_id(spark):
    assert values(
        encode(make_dataframe(spark, ORDERS_TOPIC, [order(event_id="e")]), "refund"),
        "message_key",
    ) == ["e"]


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = spark.sql(
        f"VALUES ('{ORDERS_TOPIC}', 'clé', '😀'), ('{SCANS_TOPIC}', NULL, NULL) AS t(topic, message_key, payload)"
    )
    partition_offsets_expr = "inline(array(struct(0, 1L), struct(1, 0L), struct(1, 1L))) AS (`partition`, `offset`)"
    received_df = from_kafka_records(
        to_kafka_records(sent_df).selectExpr(
            "*", "current_timestamp() AS `timestamp`", partition_offsets_expr
        )
    )
    assert received_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE_SCHEMA
    ]
    assert len(set(values(received_df, "message_id"))) == 6
    assert_same_rows(received_df.select(*sent_df.columns).distinct(), sent_df)


def test_conform_parses_string_timestamps_and_adds_missing_columns(spark):
    raw_df = spark.sql(
        "SELECT 'o1' AS order_id, '2024-01-08T09:00:00' AS event_time, '2' AS order_item_count"
    )
    columns = ("order_id", "event_time", "order_item_count", "is_injected_fault")
    assert values(conform_to_schema(raw_df, ORDERS_TOPIC), *columns) == [
        ("o1", time_at(), 2, None)
    ]


def test_conform_rejects_numeric_timestamps(spark):
    with pytest.raises(TypeError, match="event_time"):
        conform_to_schema(spark.sql("SELECT 12345 AS event_time"), ORDERS_TOPIC)
