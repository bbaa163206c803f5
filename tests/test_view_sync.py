"""Tests for shipment alert syncs: when alerts are added or removed, and how much data each sync processes."""

import pytest

from parceltide.domain import ORDERS_TOPIC, SHIPMENTS_TOPIC, TOPICS
from parceltide.functions.times import DAY, HOUR
from parceltide.operators import views
from parceltide.operators.catalog import LATE_SHIPMENTS
from parceltide.operators.events import stack_tables
from parceltide.streaming.event_log import EventLog
from parceltide.streaming.view_sync import ViewSync
from tests.builders import time_at, make_dataframe, order, make_shipment, values


@pytest.fixture
def sync(spark, tmp_path):
    """Return a ViewSync that runs 3, 9, 15, ... hours after the start, so an order's four windows sync together."""
    return ViewSync(
        f"{tmp_path}/serving",
        EventLog(spark, f"{tmp_path}/events", 30 * DAY),
        every=6 * HOUR,
    )


def append_batch(sync, batch_id, orders, shipments):
    rows_by_topic = {ORDERS_TOPIC: orders, SHIPMENTS_TOPIC: shipments}
    events_df = stack_tables(
        {
            topic: make_dataframe(sync.spark, topic, rows_by_topic.get(topic, []))
            for topic in TOPICS
        }
    )
    sync.log.append(events_df, batch_id)


def test_alert_transitions_with_blank_shipments_duplicates_and_null_ids(
    sync, monkeypatch
):
    def make_blank_shipment(order_id, hours):
        return make_shipment(
            order_id, time_at(hours=hours), shipment_id=None, actual_pickup_at=None
        )

    order_ids = (
        "at once",
        "early",
        "gap",
        "late",
        "no gap",
        "no id",
        "prompt",
        "prompt then blank",
        None,
    )
    orders = [
        order(order_id, produced_at=time_at(hours=hours))
        for order_id in order_ids
        for hours in (0, 0, 20)
    ]
    shipments = [
        make_blank_shipment("at once", 1),
        make_shipment("early", time_at(hours=-10)),
        *(
            make_shipment("gap", time_at(hours=4)),
            make_blank_shipment("gap", 10),
            make_blank_shipment("gap", 16),
        ),
        *[make_shipment("late", time_at(hours=49))] * 2,
        make_blank_shipment("no gap", 4),
        make_shipment("no id", time_at(hours=4), shipment_id=None),
        make_shipment("prompt", time_at(hours=1)),
        *(
            make_shipment("prompt then blank", time_at(hours=1)),
            make_blank_shipment("prompt then blank", 10),
        ),
        make_shipment(None, time_at(hours=4)),
        make_blank_shipment("never ordered", 4),
    ]
    transitions = []
    plans = []
    original_record = sync._record

    def spy_on_record(view, changes_df, *args):
        if view is LATE_SHIPMENTS:
            counts_df = (
                changes_df.selectExpr("*", "timestamp_micros(sync) AS at")
                .groupBy("order_id", "at", "change")
                .count()
            )
            transitions.extend(values(counts_df, *counts_df.columns))
            plans.append(changes_df._jdf.queryExecution().analyzed().toString())
        original_record(view, changes_df, *args)

    monkeypatch.setattr(sync, "_record", spy_on_record)
    append_batch(sync, 0, orders, shipments)
    sync.finish()
    expected = {
        None: [(3, "added")],
        "at once": [(3, "added")],
        "gap": [(3, "added"), (9, "removed"), (15, "added")],
        "late": [(3, "added"), (51, "added"), (51, "removed")],
        "no gap": [(3, "added")],
        "no id": [(3, "added"), (9, "added"), (9, "removed")],
        "prompt then blank": [(15, "added")],
    }
    assert transitions == [
        (order_id, time_at(hours=hours), change, 4)
        for order_id, changes in expected.items()
        for hours, change in changes
    ]
    assert values(sync.tables[LATE_SHIPMENTS].read(), "order_id") == [
        order_id for order_id in expected for _ in range(4)
    ]
    plan_above_expand = plans[0][: plans[0].index("Expand")]
    assert "Aggregate" not in plan_above_expand and "Window" not in plan_above_expand


def test_sync_does_not_reprocess_unaffected_orders(sync, monkeypatch):
    future_order = order("ahead", time_at(hours=12), produced_at=time_at())
    append_batch(
        sync,
        0,
        [
            order("settled"),
            order("shipped"),
            order("open", time_at(hours=8, minutes=30)),
            future_order,
        ],
        [],
    )
    append_batch(sync, 1, [], [make_shipment("other", time_at(hours=9))])
    sync.process(None, 0)
    evaluated_order_ids = []
    original_shipment_alerts = views.shipment_alerts

    def spy_on_shipment_alerts(orders_df, *args, **kwargs):
        evaluated_order_ids.extend(values(orders_df, "order_id"))
        return original_shipment_alerts(orders_df, *args, **kwargs)

    monkeypatch.setattr(views, "shipment_alerts", spy_on_shipment_alerts)
    append_batch(sync, 2, [], [make_shipment("shipped", time_at(hours=10))])
    sync.finish()
    assert values(sync.tables[LATE_SHIPMENTS].read(), "order_id") == sorted(
        ["ahead", "open", "settled"] * 4
    )
    assert evaluated_order_ids == ["ahead", "open", "shipped"]


def test_empty_log_produces_empty_serving_tables(sync):
    append_batch(sync, 0, [], [])
    sync.finish()
    assert sync.history().count() == sync.tables[LATE_SHIPMENTS].read().count() == 0
