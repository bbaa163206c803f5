"""Small generated test tables with a high density of edge cases.

Ids have low cardinality and timestamps come from a coarse grid, so keys collide, rows tie, and
timestamps fall exactly on window boundaries, deadlines and watermarks, or one microsecond either
side. Nullable columns often contain nulls. All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parceltide.domain import (
    ACTIVITY_TOPIC,
    ACTIVITY_TYPES,
    CARRIERS,
    FAULT_TYPES,
    FINAL_STATUSES,
    ORDERS_TOPIC,
    SCAN_STATUSES,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    TOPICS,
)
from parceltide.functions.times import DAY, HOUR, MICROSECOND, MINUTE, utc
from parceltide.plans.store import BUSIEST_SELLER
from tests.builders import make_arrow_table

_DAYS = [utc(2025, 3, day) for day in (4, 9, 10, 17, 18, 24, 30)]
_SELLERS = (BUSIEST_SELLER, "s2", "S2", "")
_CATEGORIES = ("computers_accessories", "health_beauty", "health_beauty ")
_STATES = ("SP", "SP", "RJ", "É😀")
_TPCH_ORDERS_SCHEMA = pa.schema(
    {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": pa.string(),
    }
)
_FAULT_CONFIGS = (
    '{"active": true}',
    '{"active": true, "duplicate_rate": 0.1, "requeue_rate": "0.2", "null_field_rate": null, "other": 1}',
    '{"active": "true"}',
    '{"active": true, "late_arrival_rate": 1, "duplicate_rate": true}',
    '{"active": true, "late_arr',
    '[{"active": true}]',
    '{"active": false, "duplicate_rate": 0.1}',
    None,
)
_BLACKOUT_CONFIGS = (
    '{"active": true, "zone_blackout_prefix": "450", "zone_blackout_duration_event_seconds": 600}',
    '{"active": true, "zone_blackout_prefix": "4", "zone_blackout_duration_event_seconds": 200000}',
    '{"active": true, "zone_blackout_prefix": "", "late_arrival_rate": 0.5, "late_arrival_max_delay_seconds": 0}',
    '{"active": true, "zone_blackout_prefix": "1", "late_arrival_rate": 0.3, "late_arrival_max_delay_seconds": 9000}',
    '{"active": true, "null_field_rate": 0.4, "null_field_targets": ["state_code", "nothing", "event_time", "status"]}',
    '{"active": false, "zone_blackout_prefix": "450"}',
)


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def time(self) -> datetime:
        if self.random() < 0.02:
            return utc(1970, 1, 1) + self.pick(-1, 0, 1) * timedelta(seconds=1.5)
        jitter = self.pick(0, 0, 0, 0, 1, -1) * MICROSECOND
        return (
            self.choice(_DAYS)
            + self.randint(-2, 2) * HOUR
            + self.pick(0, 0, -5, -10, 15) * MINUTE
            + jitter
        )

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 0.1 else self.randrange(cardinality)}"

    def event(self, topic: str, record_id: int) -> dict:
        time = self.time()
        status = self.pick(*SCAN_STATUSES, "delivered", "delivered", "lost")
        row = {
            "event_id": self.key("e", 900),
            "event_type": self.pick(*[topic] * 9, ORDERS_TOPIC),
            "event_version": self.pick("1.0", "1.0", "1.0 "),
            "produced_at": time
            + self.pick(*[0] * 9, 5, 10, 60, 360, 1500, 9000, -5) * MINUTE,
            "event_time": time,
            "is_injected_fault": self.random() < 0.3,
            "fault_type": self.pick(*[None] * 8, *FAULT_TYPES, "Duplicate"),
            "order_id": self.key("o", 120),
            "customer_id": self.key("c", 40),
            "seller_id": self.choice(_SELLERS),
            "product_category": self.choice(_CATEGORIES),
            "payment_type": self.pick("boleto", "voucher", "cash"),
            "order_item_count": self.pick(1, 2, 0),
            "freight_value_brl": Decimal(self.pick("19.99", "0", "-0.05", "40")),
            "payment_value_brl": Decimal(
                self.pick("0.01", "120.50", "0", "-3", "99999999999.99")
            ),
            "sla_deadline_at": time + self.pick(96, 120, 24, 0, -24, 400) * HOUR,
            "state_code": self.choice(_STATES),
            "city": self.pick("São Paulo", 'a "b"\n\\c', "{not an object}", "true", ""),
            "shipment_id": self.key("p", 90),
            "carrier_code": self.pick(*CARRIERS[:2], "correios"),
            "estimated_delivery_at": time + self.pick(48, 120, 144) * HOUR,
            "actual_pickup_at": time + self.pick(0, 24, 48, 49) * HOUR,
            "days_to_pickup": self.pick(0, 2, -1),
            "scanned_at": time + self.pick(0, 0, 5) * MINUTE,
            "update_id": self.key("u", 200),
            "status": status,
            "location_state": self.choice(_STATES),
            "delivery_zone": self.pick(
                "450", "450", "450\n", " 450", "000", "012", "123"
            ),
            "sequence_number": self.randint(1, 9),
            "is_final": (status in FINAL_STATUSES) != (self.random() < 0.1),
            "activity_id": self.key("a", 200),
            "activity_type": self.pick(*ACTIVITY_TYPES, "review_replied", "other"),
            "review_score": self.pick(
                None, *[1.0, 3.4, 3.5, 3.6, 2.0, 5.0, 0.0, 10.0] * 5, float("nan"), 2e9
            ),
        }
        columns = make_arrow_table(topic, []).column_names[1:]
        return {
            "record_id": record_id,
            **{name: None if self.random() < 0.04 else row[name] for name in columns},
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(with_duplicates, len(with_duplicates))

    def wire_value(self, value):
        if isinstance(value, datetime):
            local_iso = value.astimezone(timezone(-3 * HOUR)).isoformat()
            naive_iso = value.replace(tzinfo=None).isoformat()
            return self.pick(
                *[f"{naive_iso}Z"] * 20,
                local_iso,
                naive_iso,
                "2025-02-30T00:00:00Z",
                "2025-03-05",
                1741183629,
            )
        if isinstance(value, (Decimal, float)):
            return None if value != value else float(value)
        return self.pick(*[value] * 40, {"event_id": "e1"}, [value])

    def message(self, message_id: int) -> dict:
        topic = self.choice(TOPICS)
        event = self.event(topic, message_id)
        text = json.dumps(
            {name: self.wire_value(value) for name, value in event.items()}
        )
        malformed = (
            None,
            " ",
            "null",
            text[:-9],
            f"[{text}]",
            text + text,
            f"{text} x",
            f"{text}]",
            f"{text},{text}",
        )
        return {
            "message_id": message_id,
            "topic": self.pick(*[topic] * 30, topic.upper()),
            "partition_no": self.randrange(2),
            "appended_at": event["produced_at"] or self.time(),
            "message_key": self.pick(
                event.get("order_id"), event.get("seller_id"), None
            ),
            "payload": self.pick(*[text] * 60, f"\n {text} ", *malformed),
        }

    def sla_key(self) -> dict:
        start = utc(2025, 2, 26) + self.randint(-2, 2) * 5 * MINUTE
        return {
            "window_start": start,
            "window_end": start + self.pick(5, 5, 5, 6) * MINUTE,
            "seller_id": self.choice(_SELLERS[:3]),
            "product_category": "toys",
            "state_code": self.choice(_STATES),
        }

    def sla_write(self, insert_id: int) -> dict:
        counts = {
            f"{name}_count": self.randrange(3)
            for name in ("orders_placed", "within_sla", "breached_sla")
        }
        compliance_pct = self.pick(0.0, 100.0, 100.5, -1.0, float("nan"))
        metadata = {"insert_id": insert_id, "written_at": self.choice(_DAYS)}
        return {
            **metadata,
            **self.sla_key(),
            **counts,
            "sla_compliance_pct": compliance_pct,
        }

    def audit(self) -> list[dict]:
        rows = {}
        for _ in range(150):
            key, delta = self.sla_key(), self.randrange(4)
            checked_at = _DAYS[0] + self.randrange(6) * (DAY - MICROSECOND)
            status = (
                "diverged"
                if delta
                else self.pick("within_tolerance", "converged", "Diverged")
            )
            comparison = {
                "streaming_value": 0,
                "batch_value": delta,
                "abs_delta": delta,
                "late_event_ids": [],
            }
            dedup_key = (
                checked_at,
                key["window_start"],
                key["seller_id"],
                key["state_code"],
            )
            rows[dedup_key] = {
                "checked_at": checked_at,
                **key,
                **comparison,
                "status": status,
            }
        return list(rows.values())

    def plain_order(self, order_key: int) -> dict:
        return {
            "o_orderkey": order_key,
            "o_custkey": self.pick(7, None),
            "o_orderdate": self.pick(
                datetime(2025, 3, 9, 2, 30),
                datetime(1969, 12, 31),
                datetime(2025, 3, 5),
                None,
            ),
            "o_orderpriority": self.pick(
                "1-URGENT", "2", "3-", "4-", "5-LOW", "6-", " 1", "", None
            ),
        }


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every job input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    row_counts = {
        ORDERS_TOPIC: 200,
        SHIPMENTS_TOPIC: 150,
        SCANS_TOPIC: 600,
        ACTIVITY_TOPIC: 300,
    }
    rows_by_table = {
        topic: [gen.event(topic, i) for i in range(count)]
        for topic, count in row_counts.items()
    }
    rows_by_table["topic_messages"] = [gen.message(i) for i in range(600)]
    rows_by_table["sent_events"] = [
        {
            "event_id": gen.key("e", 900),
            "topic": gen.choice(TOPICS),
            "sent_at": gen.time(),
        }
        for _ in range(300)
    ]
    rows_by_table["sla_stream_writes"] = [gen.sla_write(i) for i in range(50)]
    rows_by_table["sla_batch_writes"] = [gen.sla_write(i) for i in range(40)]
    rows_by_table["reconciliation_audit"] = gen.audit()
    load_times = [gen.time() for _ in range(12)]
    return {
        **{name: gen.with_repeats(rows) for name, rows in rows_by_table.items()},
        "fault_settings": [
            {
                "setting_id": i,
                "loaded_at": gen.choice(load_times),
                "settings_json": config,
            }
            for i, config in enumerate(_FAULT_CONFIGS * 2)
        ],
        "orders": [gen.plain_order(i) for i in range(60)],
        "drill_settings": [
            {
                "setting_id": i,
                "loaded_at": gen.pick(gen.time(), gen.time(), load_times[0]),
                "settings_json": config,
            }
            for i, config in enumerate(_FAULT_CONFIGS + _BLACKOUT_CONFIGS * 5)
        ],
    }


def save(rows_by_table: dict[str, list[dict]], folder: Path) -> str:
    """Write the tables to ``folder`` as Parquet and return its path for use as a ``data_dir``."""
    for name, rows in rows_by_table.items():
        table = (
            pa.Table.from_pylist(rows, _TPCH_ORDERS_SCHEMA)
            if name == "orders"
            else make_arrow_table(name, rows)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
