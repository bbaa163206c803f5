"""Tests for the business rules of the five views, using a minimal input for each rule."""

import pytest

from parceltide.domain import ACTIVITY_TOPIC, ORDERS_TOPIC, SCANS_TOPIC, SHIPMENTS_TOPIC
from parceltide.functions.measures import percent
from parceltide.functions.times import HOUR
from parceltide.operators import views
from parceltide.operators.deliveries import find_skewed_delivery_keys
from parceltide.operators.recompute import recompute_sla
from tests.builders import (
    make_activity,
    time_at,
    make_dataframe,
    order,
    scan,
    make_shipment,
    values,
)

# Case name -> (order overrides, overrides per scan, expected placed/delivered/within-SLA/breached counts).
SLA_CASES = {
    "on time": ({}, [{"time": time_at(hours=48)}], (1, 1, 1, 0)),
    "exactly at the deadline": ({}, [{"time": time_at(hours=96)}], (1, 1, 1, 0)),
    "a microsecond over": (
        {},
        [{"time": time_at(hours=96, microseconds=1)}],
        (1, 1, 0, 1),
    ),
    "never delivered": ({}, [], (1, 0, 0, 0)),
    "delivered twice": (
        {},
        [{"time": time_at(hours=1)}, {"time": time_at(hours=2)}],
        (2, 2, 2, 0),
    ),
    "once in time and once not": (
        {},
        [{"time": time_at(hours=1)}, {"time": time_at(hours=99)}],
        (2, 2, 1, 1),
    ),
    "delivered before it was placed": ({}, [{"time": time_at(hours=-1)}], (1, 1, 1, 0)),
    "returned": ({}, [{"status": "returned"}], (1, 0, 0, 0)),
    "delivered but not final": ({}, [{"is_final": False}], (1, 0, 0, 0)),
    "untimed deliveries": ({}, [{"time": None}, {"time": None}], (2, 0, 0, 0)),
    "no deadline": ({"sla_deadline_at": None}, [{}], (1, 1, 0, 0)),
    "tagged but not injected": ({"fault_type": "null_field"}, [{}], (1, 1, 1, 0)),
    "another fault": (
        {"fault_type": "duplicate", "is_injected_fault": True},
        [{}],
        (1, 1, 1, 0),
    ),
    "nulled by a drill": (
        {"fault_type": "null_field", "is_injected_fault": True},
        [{}],
        None,
    ),
    "nulled with an unknown flag": (
        {"fault_type": "null_field", "is_injected_fault": None},
        [{}],
        None,
    ),
    "no time": ({"time": None}, [{}], None),
}


@pytest.fixture(scope="module")
def sla_inputs(spark):
    orders = [
        order(case, seller_id=case, **overrides)
        for case, (overrides, _, _) in SLA_CASES.items()
    ]
    scans = [
        scan(case, **overrides)
        for case, (_, scan_overrides, _) in SLA_CASES.items()
        for overrides in scan_overrides
    ]
    return make_dataframe(spark, ORDERS_TOPIC, orders), make_dataframe(
        spark, SCANS_TOPIC, scans
    )


@pytest.mark.parametrize("max_pairs", [100, 1, 0], ids=["joined", "mixed", "counted"])
def test_sla_counts(sla_inputs, max_pairs):
    sla_df = views.fulfillment_sla(
        *sla_inputs, crowded=find_skewed_delivery_keys(*sla_inputs, max_pairs)
    )
    expected = sorted(
        (case, *counts) for case, (_, _, counts) in SLA_CASES.items() if counts
    )
    assert values(sla_df, "seller_id", *views.SLA_COUNT_COLUMNS) == expected


def test_compliance_pct_without_deliveries_is_null_in_view_and_zero_in_recompute(
    sla_inputs,
):
    view_pct = dict(
        values(views.fulfillment_sla(*sla_inputs), "seller_id", "sla_compliance_pct")
    )
    recomputed_pct = dict(
        values(recompute_sla(*sla_inputs), "seller_id", "sla_compliance_pct")
    )
    assert (view_pct["never delivered"], recomputed_pct["never delivered"]) == (
        None,
        0.0,
    )
    assert (
        view_pct["once in time and once not"]
        == recomputed_pct["once in time and once not"]
        == 50.0
    )
    assert view_pct.keys() == recomputed_pct.keys()


def test_null_order_ids_do_not_join(spark):
    sla_df = views.fulfillment_sla(
        make_dataframe(spark, ORDERS_TOPIC, [order(None)]),
        make_dataframe(spark, SCANS_TOPIC, [scan(None)]),
    )
    assert values(sla_df, "orders_placed_count", "delivered_count") == [(1, 0)]


def test_window_end_is_exclusive_and_duration_is_configurable(spark):
    orders_df = make_dataframe(
        spark,
        ORDERS_TOPIC,
        [order(time=time_at(seconds=seconds)) for seconds in (0, 299, 300)],
    )
    scans_df = make_dataframe(spark, SCANS_TOPIC, [])
    columns = ("window_start", "window_end", "orders_placed_count")
    assert values(views.fulfillment_sla(orders_df, scans_df), *columns) == [
        (time_at(), time_at(minutes=5), 2),
        (time_at(minutes=5), time_at(minutes=10), 1),
    ]
    assert values(views.fulfillment_sla(orders_df, scans_df, HOUR), *columns) == [
        (time_at(), time_at(hours=1), 3)
    ]


def test_percent_rounds_half_up_exactly(spark):
    counts_df = spark.sql(
        f"VALUES (1, 32), (23, 160), (0, 0), (2, 3), ({3 * 10**18}, {9 * 10**18}) AS t(part, whole)"
    )
    assert values(counts_df.withColumn("pct", percent("part", "whole")), "pct") == [
        None,
        3.13,
        14.38,
        33.33,
        66.67,
    ]


def test_health_ratios(spark):
    rows = [
        make_activity(seller_id="busy", activity_type="listing_updated"),
        make_activity(seller_id="busy", activity_type="response_sent", score=9.0),
        make_activity(seller_id="busy", activity_type="response_sent"),
        make_activity(seller_id="busy", score=1.0),
        make_activity(seller_id="quiet", activity_type="response_sent"),
    ]
    health_df = views.seller_health(make_dataframe(spark, ACTIVITY_TOPIC, rows))
    ratios = values(health_df, "seller_id", "avg_review_score", "response_rate")
    assert ratios == [("busy", 5.0, 2.0), ("quiet", None, None)]


def test_seller_alerts_require_two_consecutive_low_score_hours(spark):
    reviews_by_seller = {
        "three bad hours": [(0, 1.0, "SP"), (1, 1.0, "SP"), (2, 1.0, "SP")],
        "two states": [(hour, 2.0, state) for hour in (0, 1) for state in ("SP", None)],
        "skipped hour": [(0, 1.0, "SP"), (2, 1.0, "SP")],
        "on the threshold": [
            (0, 1.0, "SP"),
            (1, 3.3, "SP"),
            (1, 3.6, "SP"),
            (1, 3.6, "SP"),
        ],
        None: [(0, 1.0, "SP"), (1, 1.0, "SP")],
    }
    rows = [
        make_activity(time_at(hours=hour), score, seller_id=seller, state_code=state)
        for seller, reviews in reviews_by_seller.items()
        for hour, score, state in reviews
    ]
    alerts_df = views.seller_alerts(
        views.seller_health(make_dataframe(spark, ACTIVITY_TOPIC, rows))
    )
    assert (
        values(alerts_df, "seller_id") == ["three bad hours"] * 2 + ["two states"] * 4
    )


def test_each_shipment_alert_appears_in_four_sliding_windows(spark):
    shipments = [
        make_shipment("at the limit", actual_pickup_at=time_at(hours=48)),
        make_shipment("over the limit", actual_pickup_at=time_at(hours=48, seconds=1)),
        make_shipment(
            "over the limit", actual_pickup_at=time_at(hours=72), shipment_id="p2"
        ),
        make_shipment("not picked up", actual_pickup_at=None),
        make_shipment("nameless parcel", shipment_id=None),
    ]
    orders = [
        order(order_id)
        for order_id in {"unshipped", *(row["order_id"] for row in shipments)}
    ]
    alerts_df = views.late_shipments(
        make_dataframe(spark, ORDERS_TOPIC, orders),
        make_dataframe(spark, SHIPMENTS_TOPIC, shipments),
    )
    assert values(
        alerts_df.groupBy("order_id", "alert_status").count(),
        "order_id",
        "alert_status",
        "count",
    ) == [
        ("nameless parcel", "no_shipment_created", 4),
        ("over the limit", "late_pickup", 8),
        ("unshipped", "no_shipment_created", 4),
    ]
    assert set(values(alerts_df, "window_start")) == {
        time_at(minutes=-minutes) for minutes in (0, 15, 30, 45)
    }


def test_zone_status_counts_final_scans_by_carrier_scan_time(spark):
    rows = [
        scan(event_time=time_at(hours=-3)),
        scan(status="returned"),
        scan(status="failed_attempt", is_final=True),
        scan(status="failed_attempt"),
    ]
    zones_df = views.zone_status(make_dataframe(spark, SCANS_TOPIC, rows))
    assert values(
        zones_df, "window_start", *views.ZONE_AGGS, "delivery_success_pct"
    ) == [(time_at(), 3, 1, 1, 1, 33.33)]
