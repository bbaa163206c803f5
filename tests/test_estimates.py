"""Tests that validate approximations and models against exact results or held-out outcomes."""

import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from parceltide.domain import (
    FINAL_STATUSES,
    ORDERS_TOPIC,
    SCAN_STATUSES,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
)
from parceltide.functions.times import timestamp_literal, utc
from parceltide.operators import forecasts, profiling
from parceltide.operators.outcome_odds import (
    compute_absorption_probabilities,
    status_transitions,
)
from parceltide.plans import analytics, analytics_sql, lateness, lateness_sql, quality
from parceltide.sources.datasets import read_tables
from tests.builders import time_at, make_dataframe, order, scan, make_shipment, values
from tests.comparison import assert_same_rows, query


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["awkward_dir", "large_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, sql):
    """Run a query and return the last column's values grouped by the other columns."""
    groups = defaultdict(list)
    for row in query(data_dir, sql).to_pylist():
        *key, value = row.values()
        groups[tuple(key)].append(value)
    return groups


def assert_quantile(estimate, exact_values, probability, rank_error):
    assert estimate in exact_values
    assert (
        sum(value < estimate for value in exact_values)
        <= (probability + rank_error) * len(exact_values) + 1
    )
    assert (
        sum(value <= estimate for value in exact_values)
        >= (probability - rank_error) * len(exact_values) - 1
    )


def test_arrival_delay_quantiles_are_within_rank_error(spark, any_dir):
    exact_delays = query_grouped_values(any_dir, lateness_sql.ARRIVAL_DELAYS)
    estimates = lateness.arrival_delay_quantiles(spark, any_dir).collect()
    assert len(estimates) == 4 * len(exact_delays)
    for row in estimates:
        assert row.row_count == len(exact_delays[row.topic, row.day])
        assert_quantile(
            row.delay_seconds,
            exact_delays[row.topic, row.day],
            row.percentile / 100,
            0.002,
        )


def test_delivery_time_quantiles_are_within_rank_error(spark, any_dir):
    hours_sql = f"SELECT product_category, state_code, door_hours FROM ({analytics_sql.ORDER_OUTCOMES})"
    exact_hours = query_grouped_values(any_dir, f"{hours_sql} WHERE door_hours >= 0")
    estimates = analytics.delivery_time_quantiles(spark, any_dir).collect()
    assert len(estimates) == len(exact_hours)
    for category, state, order_count, *quantiles in estimates:
        assert order_count == len(exact_hours[category, state])
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_quantile(estimate, exact_hours[category, state], probability, 0.005)


def test_hot_keys_includes_all_heavy_hitters_and_no_rare_values(spark, any_dir):
    hot_key_rows = quality.hot_keys(spark, any_dir).collect()
    for topic, column in quality.WATCHED_KEYS:
        exact_counts = Counter(
            query_grouped_values(
                any_dir, f"SELECT {column} FROM {topic} WHERE {column} IS NOT NULL"
            )[()]
        )
        total = exact_counts.total()
        reported = [
            row for row in hot_key_rows if row.key_column == f"{topic}.{column}"
        ]
        assert {row.key_value for row in reported} >= {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        }
        for row in reported:
            assert row.total_rows == total
            assert (
                abs(row.estimated_rows - exact_counts[row.key_value])
                <= 0.005 * total
                <= exact_counts[row.key_value]
            )


@pytest.mark.parametrize("size", [0, 300_000])
def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, size):
    df = spark.range(0, size, numPartitions=6).selectExpr(
        "IF(id % 100 = 0, 'hot', string(id)) AS key"
    )
    hot_key_rows = profiling.find_hot_keys(df, "key").collect()
    assert hot_key_rows == (
        [("hot", pytest.approx(size / 100, abs=size / 200), size)] if size else []
    )


def compute_markov_probabilities(scans):
    """Compute reference absorption probabilities: count each shipment's transitions, then run each zone's chain for 2**20 steps."""
    scans_by_shipment = defaultdict(list)
    transition_counts = defaultdict(lambda: np.zeros((5, 5)))
    for row in scans:
        if (
            row["shipment_id"] is not None
            and row["scanned_at"]
            and row["status"] in SCAN_STATUSES
        ):
            scans_by_shipment[row["shipment_id"]].append(row)
    for rows in scans_by_shipment.values():
        zone = max(
            (row["delivery_zone"] for row in rows if row["delivery_zone"] is not None),
            default=None,
        )
        status_sequence = sorted(
            {(row["scanned_at"], SCAN_STATUSES.index(row["status"])) for row in rows}
        )
        for (_, source), (_, target) in pairwise(status_sequence):
            if SCAN_STATUSES[source] in FINAL_STATUSES:
                break
            transition_counts[zone][source, target] += 1
    probabilities = {}
    for zone, counts in transition_counts.items():
        outgoing_counts = counts.sum(axis=1, keepdims=True)
        n_step_matrix = np.linalg.matrix_power(
            np.where(
                outgoing_counts > 0, counts / np.maximum(outgoing_counts, 1), np.eye(5)
            ),
            2**20,
        )
        probabilities |= {
            (zone, SCAN_STATUSES[s]): (outgoing_counts[s, 0], *n_step_matrix[s, 3:])
            for s in range(5)
            if outgoing_counts[s, 0]
        }
    return probabilities


def test_absorption_probabilities_match_matrix_power_reference(spark, awkward_tables):
    statuses_by_zone = {
        "endless loop": ["in_transit", "out_for_delivery", "in_transit"],
        "dead end": ["in_transit", "failed_attempt"],
        None: ["out_for_delivery", "delivered", "returned"],
    }
    scans = awkward_tables[SCANS_TOPIC] + [
        scan(
            time=time_at(minutes=40 * step),
            status=status,
            shipment_id=f"parcel {zone}",
            delivery_zone=zone,
        )
        for zone, statuses in statuses_by_zone.items()
        for step, status in enumerate(statuses)
    ]
    result_df = compute_absorption_probabilities(
        status_transitions(make_dataframe(spark, SCANS_TOPIC, scans))
    )
    actual = {(zone, status): metrics for zone, status, *metrics in result_df.collect()}
    expected = compute_markov_probabilities(scans)
    assert actual == {
        key: pytest.approx(expected_metrics, abs=1e-8)
        for key, expected_metrics in expected.items()
    }
    assert actual["endless loop", "in_transit"] == [1, 0.0, 0.0]


def test_breach_risk_beats_constant_baseline_on_holdout_orders(spark, large_dir):
    risks = dict(analytics.sla_breach_risk(spark, large_dir).collect())
    orders = query(large_dir, analytics_sql.ORDER_OUTCOMES).to_pylist()
    holdout_orders = [
        row for row in orders if row["event_time"] >= analytics.TRAINING_CUT
    ]
    assert risks.keys() == {row["order_id"] for row in holdout_orders}
    assert all(0 <= risk <= 1 for risk in risks.values())
    due_orders = [
        row
        for row in holdout_orders
        if row["sla_deadline_at"] and row["sla_deadline_at"] < utc(2025, 3, 31)
    ]
    brier_score = statistics.fmean(
        (risks[row["order_id"]] - row["missed"]) ** 2 for row in due_orders
    )
    assert len(due_orders) >= 2000
    assert brier_score <= 0.93 * statistics.pvariance(
        [float(row["missed"]) for row in due_orders]
    )


def test_transit_times_beat_constant_baseline_on_holdout_shipments(spark, large_dir):
    predicted_hours = dict(analytics.transit_time_model(spark, large_dir).collect())
    shipments = query(large_dir, analytics_sql.SHIPMENT_TRANSITS).to_pylist()
    holdout_shipments = [
        row
        for row in shipments
        if row["event_time"] and row["event_time"] >= analytics.TRAINING_CUT
    ]
    assert predicted_hours.keys() == {row["shipment_id"] for row in holdout_shipments}
    assert all(0 < prediction < float("inf") for prediction in predicted_hours.values())
    actual_hours = {
        row["shipment_id"]: row["transit_hours"]
        for row in holdout_shipments
        if (row["transit_hours"] or 0) > 0
    }
    median = statistics.median(actual_hours.values())
    mae = statistics.fmean(
        abs(predicted_hours[shipment_id] - transit_hours)
        for shipment_id, transit_hours in actual_hours.items()
    )
    assert len(actual_hours) >= 2000
    assert mae <= 0.85 * statistics.fmean(
        abs(median - transit_hours) for transit_hours in actual_hours.values()
    )


def test_forecasts_ignore_scans_after_training_cutoff(spark, awkward_dir):
    cutoff = analytics.TRAINING_CUT
    orders_df, shipments_df, scans_df = read_tables(
        spark, awkward_dir, ORDERS_TOPIC, SHIPMENTS_TOPIC, SCANS_TOPIC
    )
    pre_cutoff_df = scans_df.filter(scans_df.produced_at < timestamp_literal(cutoff))
    assert_same_rows(
        forecasts.sla_breach_risk(orders_df, scans_df, cutoff),
        forecasts.sla_breach_risk(orders_df, pre_cutoff_df, cutoff),
    )
    assert_same_rows(
        *(
            forecasts.transit_times(orders_df, shipments_df, df, cutoff)
            for df in (scans_df, pre_cutoff_df)
        )
    )


def test_forecasts_fall_back_to_constant_without_training_data(spark, awkward_dir):
    cutoff = utc(1960, 1, 1)
    assert set(
        values(
            analytics.sla_breach_risk(spark, awkward_dir, cutoff), "miss_probability"
        )
    ) == {0.5}
    assert set(
        values(
            analytics.transit_time_model(spark, awkward_dir, cutoff), "predicted_hours"
        )
    ) == {72.0}


def test_transit_time_model_fits_small_sample_and_is_robust_to_outlier(spark):
    hours_by_carrier = {"slow": [200] * 6, "fast": [*[20] * 6, 10**6]}
    training_rows = [
        (f"{carrier} {index}", carrier, transit_hours)
        for carrier in hours_by_carrier
        for index, transit_hours in enumerate(hours_by_carrier[carrier])
    ]
    shipments = [
        make_shipment(shipment_id=shipment_id, carrier_code=carrier)
        for shipment_id, carrier, _ in training_rows
    ]
    shipments += [
        make_shipment(time=time_at(days=2), shipment_id=carrier, carrier_code=carrier)
        for carrier in hours_by_carrier
    ]
    scans = [
        scan(
            time=time_at(hours=transit_hours),
            shipment_id=shipment_id,
            produced_at=time_at(),
        )
        for shipment_id, _, transit_hours in training_rows
    ]
    tables = (
        make_dataframe(spark, ORDERS_TOPIC, [order()]),
        make_dataframe(spark, SHIPMENTS_TOPIC, shipments),
        make_dataframe(spark, SCANS_TOPIC, scans),
    )
    predicted_hours = dict(forecasts.transit_times(*tables, time_at(days=1)).collect())
    assert 20 < predicted_hours["fast"] < 72 < predicted_hours["slow"] < 200
