"""Builders for test events, with sensible defaults for the fields a test does not set."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parceltide.domain import (
    ACTIVITY_TOPIC,
    FINAL_STATUSES,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
)
from parceltide.functions.times import utc
from parceltide.schemas import TABLE_SCHEMAS

START_TIME = utc(2024, 1, 8, 9)

_id_counter = count(1)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from :data:`START_TIME`."""
    return START_TIME + timedelta(**offset)


def _make_event(topic: str, time: datetime | None, fields: dict) -> dict:
    record_id = next(_id_counter)
    envelope = {
        "record_id": record_id,
        "event_id": f"e{record_id}",
        "event_type": topic,
        "event_version": "1.0",
    }
    return {
        **envelope,
        "produced_at": time,
        "event_time": time,
        "is_injected_fault": False,
        **fields,
    }


def order(
    order_id: str | None = "o1", time: datetime | None = START_TIME, **fields
) -> dict:
    """Build an order event with an SLA deadline 96 hours after it was placed."""
    defaults = {
        "seller_id": "s1",
        "product_category": "computers_accessories",
        "state_code": "SP",
    }
    deadline = time and time + timedelta(hours=96)
    return _make_event(
        ORDERS_TOPIC,
        time,
        {"order_id": order_id, "sla_deadline_at": deadline, **defaults, **fields},
    )


def make_shipment(
    order_id: str | None = "o1", time: datetime | None = START_TIME, **fields
) -> dict:
    """Build a shipment event whose pickup time equals its event time."""
    return _make_event(
        SHIPMENTS_TOPIC,
        time,
        {"order_id": order_id, "shipment_id": "p1", "actual_pickup_at": time, **fields},
    )


def scan(
    order_id: str | None = "o1",
    time: datetime | None = START_TIME,
    status: str = "delivered",
    **fields,
) -> dict:
    """Build a carrier scan event."""
    defaults = {
        "shipment_id": "p1",
        "delivery_zone": "450",
        "is_final": status in FINAL_STATUSES,
    }
    return _make_event(
        SCANS_TOPIC,
        time,
        {
            "order_id": order_id,
            "scanned_at": time,
            "status": status,
            **defaults,
            **fields,
        },
    )


def make_activity(
    time: datetime | None = START_TIME, score: float | None = None, **fields
) -> dict:
    """Build a seller activity event; ``activity_type`` defaults to a review reply."""
    defaults = {
        "seller_id": "s1",
        "state_code": "SP",
        "activity_type": "review_replied",
    }
    return _make_event(
        ACTIVITY_TOPIC, time, {"review_score": score, **defaults, **fields}
    )


def message(
    topic: str, payload: dict | str | None, appended_at: datetime = START_TIME
) -> dict:
    """Build a broker message whose payload is a JSON-serialized event or raw text."""
    if isinstance(payload, dict):
        payload = json.dumps(
            payload,
            default=lambda v: v.isoformat() if isinstance(v, datetime) else float(v),
        )
    metadata = {"message_id": next(_id_counter), "topic": topic, "partition_no": 0}
    return {**metadata, "appended_at": appended_at, "payload": payload}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, using the named table's schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows, using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def feed(input_dir: Path, **tables: list[dict]) -> None:
    """Write one new Parquet file per table to a stream's input directory."""
    for name, rows in tables.items():
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        temp_path = input_dir / name / "_incomplete"
        pq.write_table(make_arrow_table(name, rows), temp_path)
        temp_path.rename(input_dir / name / f"{next(_id_counter)}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples of several, with timestamps in UTC and nulls first."""
    table = df.select(*columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
