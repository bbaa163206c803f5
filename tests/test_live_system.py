"""Tests for reconciliation across live view generations: audit statuses and which write partitions are read."""

import re
from types import SimpleNamespace

from parceltide import result_store
from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC
from parceltide.functions.times import to_micros
from parceltide.operators import views
from parceltide.operators.events import stack_tables
from parceltide.streaming.live_system import LiveSystem
from tests.builders import time_at, make_dataframe, order, scan, values


def make_stub_views(spark, orders, scans, late_orders=()):
    """Return stub live views where ``late_orders`` appear in the event log but are dropped from the SLA view."""
    sla_df = views.fulfillment_sla(
        make_dataframe(spark, ORDERS_TOPIC, orders),
        make_dataframe(spark, SCANS_TOPIC, scans),
    )
    events_df = stack_tables(
        {
            ORDERS_TOPIC: make_dataframe(spark, ORDERS_TOPIC, [*orders, *late_orders]),
            SCANS_TOPIC: make_dataframe(spark, SCANS_TOPIC, scans),
        }
    )
    return SimpleNamespace(
        read=lambda view: sla_df, log=SimpleNamespace(events=lambda: events_df)
    )


def test_check_reconciles_null_duplicate_and_removed_keys_reading_only_its_own_writes(
    spark, tmp_path, monkeypatch
):
    scanned_write_ids = []
    original_reconcile = result_store.reconcile

    def reconcile_spy(streamed_df, recomputed_df, *args):
        files = streamed_df.inputFiles() + recomputed_df.inputFiles()
        scanned_write_ids.append(
            {int(re.search(r"write_id=(\d+)", path)[1]) for path in files}
        )
        return original_reconcile(streamed_df, recomputed_df, *args)

    monkeypatch.setattr(result_store, "reconcile", reconcile_spy)
    system = LiveSystem(spark, str(tmp_path))
    duplicate_orders = [order("a", seller_id=None)] * 2
    late_orders = [order("b", seller_id="late")]
    scans = [scan("a"), scan("b"), scan(None)]
    narrow_lag_views = make_stub_views(spark, duplicate_orders, scans, late_orders)
    wide_lag_views = make_stub_views(spark, duplicate_orders + late_orders, scans)
    for day, live_views in enumerate(
        [
            make_stub_views(spark, [], []),
            narrow_lag_views,
            wide_lag_views,
            narrow_lag_views,
        ]
    ):
        system.check(live_views, time_at(days=day))

    audit_df = system.store.audit.table.read()
    assert values(
        audit_df, "seller_id", "checked_at", "streaming_value", "batch_value", "status"
    ) == [
        *((None, time_at(days=day), 2, 2, "within_tolerance") for day in (1, 2, 3)),
        ("late", time_at(days=1), 0, 1, "diverged"),
        ("late", time_at(days=2), 1, 1, "converged"),
        ("late", time_at(days=3), 0, 1, "diverged"),
    ]
    assert values(system.store.streamed.read(), "seller_id") == [None]
    assert scanned_write_ids == [
        set(),
        *({to_micros(time_at(days=day))} for day in (1, 2, 3)),
    ]
