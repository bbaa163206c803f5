"""Tests for reconciliation statuses, the quality gate, and the jobs that maintain the result store."""

import logging

import pyarrow.parquet as pq
import pytest

from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC, SLA_KEY
from parceltide.functions.times import DAY, from_micros
from parceltide.operators import deliveries, views
from parceltide.operators.catalog import ZONE_STATUS
from parceltide.operators.reconcile import (
    Check,
    GateFailed,
    enforce_gate,
    gate,
    reconcile,
)
from parceltide.plans import reconciliation, reconciliation_sql, store, transport
from parceltide.result_store import ResultStore, sync_finished_windows, view_table
from parceltide.sources.datasets import StaleOutput
from tests.builders import time_at, make_dataframe, order, scan, values
from tests.comparison import assert_same_rows, query


def make_sla_table(spark, **counts_by_category):
    """Build an SLA table with one row per keyword argument, mapping product category to ``within_sla_count``."""
    base_key = {
        "window_start": time_at(),
        "window_end": time_at(minutes=5),
        "seller_id": "s1",
    }
    rows = [
        {**base_key, "product_category": category, "within_sla_count": count}
        for category, count in counts_by_category.items()
    ]
    return make_dataframe(spark, "sla_stream_writes", rows)


def test_reconcile_assigns_status_per_key(spark):
    streamed_df = make_sla_table(
        spark, equal=5, behind=5, recovered=5, still_wrong=1, extra=2
    )
    recomputed_df = make_sla_table(
        spark, equal=5, behind=8, recovered=5, still_wrong=2, missing=4, missing_zero=0
    )
    audit_df = reconcile(
        streamed_df,
        recomputed_df,
        previously_diverged=make_sla_table(spark, recovered=0, still_wrong=0, gone=0),
    )
    assert values(
        audit_df, "product_category", "streaming_value", "abs_delta", "status"
    ) == [
        ("behind", 5, 3, "diverged"),
        ("equal", 5, 0, "within_tolerance"),
        ("extra", 2, 2, "diverged"),
        ("missing", 0, 4, "diverged"),
        ("missing_zero", 0, 0, "within_tolerance"),
        ("recovered", 5, 0, "converged"),
        ("still_wrong", 1, 1, "diverged"),
    ]


def test_gate_passes_only_within_tolerance(spark):
    audit_df = reconcile(
        make_sla_table(spark, a=5), make_sla_table(spark, a=6), Check(tolerance=1)
    )
    assert values(audit_df, "status") == ["within_tolerance"]
    enforce_gate(gate(audit_df, tolerance=1))
    with pytest.raises(GateFailed, match="1 of 1 windows"):
        enforce_gate(gate(audit_df))


def test_key_transitions_from_within_tolerance_to_diverged_to_converged(
    spark, tmp_path, caplog
):
    orders_df = make_dataframe(spark, ORDERS_TOPIC, [order()])
    empty_scans_df = make_dataframe(spark, SCANS_TOPIC, [])
    delivered_scans_df = make_dataframe(spark, SCANS_TOPIC, [scan()])
    ResultStore(spark, tmp_path).recompute(orders_df, empty_scans_df)
    ResultStore(spark, tmp_path).reconcile(time_at(hours=1))
    ResultStore(spark, tmp_path).recompute(orders_df, delivered_scans_df)
    ResultStore(spark, tmp_path).reconcile(time_at(hours=2))
    assert (
        ResultStore(spark, tmp_path).sync(
            views.fulfillment_sla(orders_df, delivered_scans_df)
        )
        == 1
    )
    ResultStore(spark, tmp_path).reconcile(time_at(hours=3))

    audit_df = ResultStore(spark, tmp_path).audit.table.read()
    statuses = [status for _, status in values(audit_df, "checked_at", "status")]
    assert statuses == ["within_tolerance", "diverged", "converged"]
    assert [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.ERROR
    ] == ["Reconciliation gate failed: audit_rows=1 diverged_windows=1 max_abs_delta=1"]


def test_empty_view_writes_nothing(spark, tmp_path):
    assert (
        ResultStore(spark, tmp_path).recompute(
            make_dataframe(spark, ORDERS_TOPIC, []),
            make_dataframe(spark, SCANS_TOPIC, []),
        )
        == 0
    )
    assert list(tmp_path.iterdir()) == []


def test_audit_lists_dropped_event_ids_when_explain_is_enabled(
    spark, awkward_dir, tmp_path
):
    reconciliation.reconciliation_run(spark, awkward_dir, str(tmp_path), explain=True)
    audit_df = ResultStore(spark, tmp_path).audit.table.read()
    attribution_df = audit_df.filter("status = 'diverged' OR size(late_event_ids) > 0")
    expected = query(awkward_dir, reconciliation_sql.LATE_EVENT_ATTRIBUTION)
    assert_same_rows(attribution_df.select(*expected.column_names), expected)


def test_poll_resumes_from_cursor_without_updating_synced_windows(spark, tmp_path):
    rows = [scan(), scan(produced_at=time_at(minutes=8)), scan(time=time_at(minutes=5))]
    events = {SCANS_TOPIC: make_dataframe(spark, SCANS_TOPIC, rows)}

    def poll(**time_offset):
        commit = sync_finished_windows(
            ZONE_STATUS,
            events,
            view_table(spark, tmp_path, ZONE_STATUS),
            time_at(**time_offset),
        )
        return commit.row_count, (
            from_micros(commit.marks["cursor"]) if "cursor" in commit.marks else None
        )

    assert poll(minutes=5, seconds=59) == (0, None)
    assert poll(minutes=6) == poll(minutes=6) == (1, time_at(minutes=5))
    assert poll(minutes=30) == (1, time_at(minutes=10))
    assert poll(minutes=40) == (0, time_at(minutes=10))
    assert values(
        view_table(spark, tmp_path, ZONE_STATUS).history(), "delivered_count"
    ) == [1, 1]


@pytest.mark.parametrize(
    "job",
    [
        transport.dead_letter_messages,
        store.sync_fulfillment_sla,
        reconciliation.reconcile_stored_tables,
        reconciliation.reconciliation_run,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)


def test_merging_the_same_log_again_inserts_nothing(
    spark, awkward_dir, awkward_tables, tmp_path
):
    inserted_count = transport.merge_new_scans(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert inserted_count > 0
    assert transport.merge_new_scans(spark, awkward_dir, str(tmp_path)).count() == 0
    record_ids = values(
        spark.read.parquet(f"{tmp_path}/{SCANS_TOPIC}/data"), "record_id"
    )
    original_ids = [row["record_id"] for row in awkward_tables[SCANS_TOPIC]]
    assert (len(record_ids), len(set(record_ids))) == (
        len(original_ids) + inserted_count,
        len(set(original_ids)) + inserted_count,
    )


def test_deduplication_and_compaction_are_idempotent(spark, awkward_dir, tmp_path):
    transport.dedup_events(spark, awkward_dir, str(tmp_path))
    store.compact_sla_table(spark, awkward_dir, str(tmp_path))
    assert set(values(transport.dedup_events(spark, str(tmp_path)), "copies")) == {1}
    assert (
        store.compact_sla_table(spark, str(tmp_path))
        .filter("rows_before <> rows_after")
        .count()
        == 0
    )


def test_reusing_a_store_does_not_mask_divergence(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    next_check_time = reconciliation.END_OF_LOG + DAY
    reconciliation.reconciliation_run(spark, data_dir, str(tmp_path), lag=30 * DAY)
    with pytest.raises(StaleOutput):
        reconciliation.reconciliation_run(spark, data_dir, str(tmp_path))
    diverged_df = reconciliation.reconciliation_run(
        spark, data_dir, str(tmp_path), next_check_time
    ).filter("status = 'diverged'")
    expected_sql = f"SELECT * EXCLUDE (checked_at) FROM ({reconciliation_sql.VERDICTS_FROM_EVENTS}) WHERE abs_delta > 0"
    assert_same_rows(diverged_df.drop("checked_at"), query(data_dir, expected_sql))


def test_gate_fails_when_view_delivery_filter_is_incorrect(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "IS_DELIVERY", "is_final")
    orders_df = make_dataframe(spark, ORDERS_TOPIC, [order()])
    scans_df = make_dataframe(spark, SCANS_TOPIC, [scan(status="returned")])
    result_store = ResultStore(spark, tmp_path)
    result_store.sync(views.fulfillment_sla(orders_df, scans_df))
    result_store.recompute(orders_df, scans_df)
    assert values(result_store.gate(), "passed") == [False]


def test_gate_failure_is_logged_as_error(spark, awkward_dir, caplog):
    assert values(reconciliation.reconciliation_gate(spark, awkward_dir), "passed") == [
        False
    ]
    assert [record.levelno for record in caplog.records if "gate" in record.msg] == [
        logging.ERROR
    ]


def test_audit_is_sorted_by_key_across_files(spark, data_root, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    audit_df = reconciliation.reconcile_stored_tables(
        spark, f"{data_root}/sf0.001", str(tmp_path)
    )
    files = sorted(tmp_path.rglob("part-*.parquet"))
    stored_keys = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read(list(SLA_KEY)).to_pylist()
    ]
    assert len(files) > 1 and stored_keys == values(audit_df, *SLA_KEY)
