"""Batch-by-batch tests of the streaming jobs. Each step creates a new job instance to simulate a restart."""

import json
import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from parceltide.domain import (
    ACTIVITY_TOPIC,
    WATERMARK_LAGS,
    ORDERS_TOPIC,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_KEY,
    TOPICS,
)
from parceltide.functions.times import DAY, HOUR, SECOND
from parceltide.operators.catalog import (
    ALL_VIEWS,
    FULFILLMENT_SLA,
    LATE_SHIPMENTS,
    SELLER_ALERTS,
    SELLER_HEALTH,
    ZONE_STATUS,
)
from parceltide.operators.dedup import last_per_key
from parceltide.operators.events import time_column
from parceltide.plans import common_sql, live, live_sql, reconciliation_sql
from parceltide.result_store import ResultStore, read_view
from parceltide.schemas import TABLE_SCHEMAS
from parceltide.sources import tables as result_tables
from parceltide.sources.datasets import StaleOutput
from parceltide.sources.replay import Replay, Slicing
from parceltide.sources.streams import (
    read_log_stream,
    read_message_stream,
    read_table_stream,
)
from parceltide.streaming.closed_windows import ClosedSlaWindows
from parceltide.streaming.event_log import EventLog, build_order_id_filter
from parceltide.streaming.faults import ControlledFaultInjector
from parceltide.streaming.ingest import TopicIngest
from parceltide.streaming.live_views import LiveViews, LiveViewsFromMessages
from parceltide.streaming.moving_watermark import (
    WatermarkedSellerViews,
    WatermarkedZoneView,
)
from parceltide.streaming.scans import EventDeduplication, ShipmentTracking
from parceltide.streaming.scheduled import ScheduledReconciliation
from parceltide.streaming.unshipped import UnshippedAlerts
from tests import awkward
from tests.builders import (
    make_activity,
    time_at,
    feed,
    make_dataframe,
    message,
    order,
    scan,
    make_shipment,
    values,
)
from tests.comparison import assert_same_rows, connect, query

pytestmark = pytest.mark.streaming


@pytest.fixture
def stepper(spark, tmp_path):
    """Return a factory for step functions that feed a job one batch, run it until caught up, and return it."""

    def make_step(job_type, *tables, as_log=False, **options):
        input_dir = tmp_path / "inbox"

        def step(*batches, crash=False):
            job = job_type(spark, str(tmp_path / "job"), **options)
            feed(input_dir, **dict(zip(tables, batches)))
            if as_log:
                stream = read_log_stream(
                    spark,
                    input_dir,
                    {name: TABLE_SCHEMAS[name].names for name in tables},
                )
            else:
                stream = read_table_stream(spark, input_dir / tables[0], tables[0])
            if crash:
                # Fail after the rows are written but before Spark commits the batch to the checkpoint.
                original_process = job.process
                job.process = lambda batch_df, batch_id: (
                    original_process(batch_df, batch_id),
                    1 / 0,
                )
                with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                    job.start(stream).awaitTermination()
            else:
                job.start(stream).awaitTermination()
            return job

        return step

    return make_step


def test_ingest_stores_each_message_once_across_a_crash_and_redeliveries(stepper):
    step = stepper(TopicIngest, "topic_messages", topic=ORDERS_TOPIC)
    first = message(ORDERS_TOPIC, order("a"))
    second = message(ORDERS_TOPIC, order("b"), time_at(days=9))
    # Synthetic truncated payload.
    malformed = message(ORDERS_TOPIC, '{"order_id": "c', time_at(hours=1))
    step([first, first, malformed, second, message(SCANS_TOPIC, scan())], crash=True)
    job = step(
        [first, malformed, message(ORDERS_TOPIC, order("straggler"), time_at(days=-9))]
    )
    assert values(job.read(), "order_id") == ["a", "b", "straggler"]
    assert values(job.quarantine.read(), "payload", "reason") == [
        (malformed["payload"], "not_json_object")
    ]


def test_non_final_scans_advance_watermark(stepper):
    step = stepper(
        LiveViews,
        SCANS_TOPIC,
        as_log=True,
        views=[ZONE_STATUS],
        lag=WATERMARK_LAGS["fault"],
    )
    step(
        [
            scan(delivery_zone="first"),
            scan(time=time_at(hours=6, seconds=1), status="in_transit"),
        ]
    )
    overrides = {"produced_at": time_at(hours=7)}
    job = step(
        [
            scan(time=time_at(seconds=1), delivery_zone="at the mark", **overrides),
            scan(delivery_zone="behind", **overrides),
        ]
    )
    assert values(job.read(ZONE_STATUS), "delivery_zone") == ["at the mark", "first"]
    dropped = values(job.log.dropped(), "delivery_zone", "drop_reason", "watermark_at")
    assert dropped == [("behind", "late", time_at(seconds=1))]


def test_mid_hour_batch_boundary_does_not_change_dropped_rows(stepper):
    step = stepper(LiveViews, SCANS_TOPIC, as_log=True, views=[ZONE_STATUS])
    step([scan(time=time_at(minutes=30)), scan(time=time_at(minutes=110))])
    same_hour = {"produced_at": time_at(minutes=115)}
    job = step(
        [
            scan(time=time_at(minutes=31), **same_hour),
            scan(time=time_at(minutes=24), **same_hour),
        ]
    )
    zones = values(job.read(ZONE_STATUS), "window_start", "delivered_count")
    assert zones == [(time_at(minutes=30), 2), (time_at(minutes=110), 1)]


def test_out_of_range_timestamp_does_not_fail_stream(stepper):
    step = stepper(LiveViewsFromMessages, "topic_messages", views=[ZONE_STATUS])
    # Synthetic timestamp that exceeds Python's datetime.max in UTC.
    step(
        [
            message(
                SCANS_TOPIC,
                scan(scanned_at="9999-12-31T23:59:59-03:00", status="in_transit"),
            )
        ]
    )
    job = step([message(SCANS_TOPIC, scan(), time_at(hours=1))])
    assert values(job.log.dropped(), "drop_reason") == ["late"]


def test_resuming_with_different_watermark_lag_raises(stepper):
    stepper(LiveViews, SCANS_TOPIC, as_log=True, views=[ZONE_STATUS])([scan()])
    with pytest.raises(ValueError, match="new folder"):
        stepper(
            LiveViews,
            SCANS_TOPIC,
            as_log=True,
            views=[ZONE_STATUS],
            lag=WATERMARK_LAGS["fault"],
        )([scan()])


def test_sla_windows_update_regardless_of_arrival_order(stepper, monkeypatch):
    monkeypatch.setattr(result_tables, "MAX_SCATTERED_WRITES", 2)
    step = stepper(
        LiveViews, ORDERS_TOPIC, SCANS_TOPIC, as_log=True, views=[FULFILLMENT_SLA]
    )
    columns = (
        "seller_id",
        "orders_placed_count",
        "within_sla_count",
        "breached_sla_count",
    )
    job = step(
        [order("a", seller_id="a"), order("quiet", seller_id="quiet")], [scan("b")]
    )
    assert values(job.read(FULFILLMENT_SLA), *columns) == [
        ("a", 1, 0, 0),
        ("quiet", 1, 0, 0),
    ]
    step(
        [order("b", time_at(days=1), seller_id="b")],
        [scan("a", time_at(days=2))],
        crash=True,
    )
    job = step([], [scan("a", time_at(days=90))])
    assert values(job.read(FULFILLMENT_SLA), *columns) == [
        ("a", 2, 1, 1),
        ("b", 1, 1, 0),
        ("quiet", 1, 0, 0),
    ]
    assert values(job.tables[FULFILLMENT_SLA].changes(first=2), "seller_id") == ["a"]
    assert job.log.table.unused_folders()


def test_shipment_retracts_or_replaces_alert(stepper):
    step = stepper(
        LiveViews, ORDERS_TOPIC, SHIPMENTS_TOPIC, as_log=True, views=[LATE_SHIPMENTS]
    )
    assert (
        step([order("prompt"), order("slow"), order("never")], [])
        .read(LATE_SHIPMENTS)
        .count()
        == 12
    )
    job = step(
        [],
        [
            make_shipment("prompt", time_at(hours=1)),
            make_shipment("slow", time_at(hours=60)),
        ],
    )
    alerts = values(job.read(LATE_SHIPMENTS), "order_id", "alert_status")
    assert (
        alerts == [("never", "no_shipment_created")] * 4 + [("slow", "late_pickup")] * 4
    )


@pytest.mark.parametrize(
    ("job_type", "options"),
    [
        (LiveViews, {"as_log": True, "views": [SELLER_ALERTS]}),
        (WatermarkedSellerViews, {}),
    ],
    ids=["hourly watermark", "moving watermark"],
)
def test_high_review_score_clears_seller_alert(stepper, job_type, options):
    step = stepper(job_type, ACTIVITY_TOPIC, **options)
    job = step(
        [
            make_activity(time_at(minutes=10), 2.0),
            make_activity(time_at(minutes=70), 3.0),
        ]
    )
    assert values(
        read_view(job.tables[SELLER_ALERTS]), "current_score", "previous_score"
    ) == [(3.0, 2.0)]
    job = step([make_activity(time_at(minutes=80), 5.0)])
    assert read_view(job.tables[SELLER_ALERTS]).count() == 0
    assert values(read_view(job.tables[SELLER_HEALTH]), "avg_review_score") == [
        2.0,
        4.0,
    ]


def test_non_final_scan_advances_moving_watermark_and_closes_windows(stepper):
    step = stepper(WatermarkedZoneView, SCANS_TOPIC)
    step([scan(), scan(time=time_at(minutes=22), status="in_transit")])
    job = step([scan(), scan(time=time_at(minutes=16))])
    zones_df = read_view(job.tables[ZONE_STATUS])
    assert values(zones_df, "window_start", "delivered_count") == [
        (time_at(), 1),
        (time_at(minutes=15), 1),
    ]


def test_window_is_emitted_once_after_both_watermarks_pass_horizon(stepper):
    step = stepper(
        ClosedSlaWindows, ORDERS_TOPIC, SCANS_TOPIC, as_log=True, horizon=2 * HOUR
    )

    def make_heartbeats(make_event, *hours):
        return [make_event("tick", time_at(hours=hour)) for hour in hours]

    scans = [
        scan(time=time_at(seconds=-1)),
        scan(time=time_at(hours=2)),
        scan(time=time_at(hours=2, seconds=1)),
    ]
    order_without_produced_at = order("far ahead", time_at(days=900), produced_at=None)
    assert (
        step([order(), order_without_produced_at, *make_heartbeats(order, 3, 4)], scans)
        .read()
        .count()
        == 0
    )
    assert values(
        step([], make_heartbeats(scan, 9, 10)).read(), "window_start", "delivered_count"
    ) == [(time_at(), 1)]
    job = step(make_heartbeats(order, 9, 10), [])
    assert values(job.read(), "window_start") == [
        time_at(),
        time_at(hours=3),
        time_at(hours=4),
    ]
    assert any("write_id=0" in path for path in job.forgotten_folders())


def test_unshipped_alert_opens_on_timeout_and_resolves_on_shipment(stepper):
    step = stepper(UnshippedAlerts, ORDERS_TOPIC, SHIPMENTS_TOPIC, as_log=True)
    assert (
        step(
            [order("a"), order("b"), order("c")],
            [make_shipment("other", time_at(minutes=119))],
        )
        .read()
        .count()
        == 0
    )
    job = step([], [make_shipment("other", time_at(hours=2))], crash=True)
    assert values(job.read(), "alert_status") == ["open"] * 3
    job = step(
        [], [make_shipment("a", time_at(hours=2)), make_shipment("b", time_at(hours=3))]
    )
    assert values(job.read(), "order_id", "alert_status") == [
        ("b", "shipped_late"),
        ("c", "open"),
    ]


def test_older_scan_does_not_overwrite_newer_scan(stepper):
    step = stepper(ShipmentTracking, SCANS_TOPIC)
    step([scan(time=time_at(hours=5))])
    job = step(
        [
            scan(time=time_at(hours=1), status="in_transit"),
            scan(time=time_at(hours=5), status="out_for_delivery"),
        ]
    )
    tracking_rows = values(job.read(), "status", "first_scanned_at", "last_scanned_at")
    assert tracking_rows == [("delivered", time_at(hours=1), time_at(hours=5))]


def test_deduplication_state_survives_crash(stepper):
    step = stepper(EventDeduplication, SCANS_TOPIC)
    null_id_scan = scan(event_id=None)
    step([scan(event_id="a"), null_id_scan], crash=True)
    job = step(
        [
            scan(time=time_at(days=400), event_id="a"),
            null_id_scan,
            scan(event_id=None),
            scan(time=None, event_id="b"),
        ]
    )
    assert values(job.read(), "event_id") == [None, None, "a", "b"]


def test_stream_deduplication_keeps_one_intact_row_per_event(
    spark, awkward_dir, awkward_tables
):
    deduplicated = live.stream_dedup_events(spark, awkward_dir).toArrow()
    scans = [
        {name: row[name] for name in deduplicated.column_names}
        for row in awkward_tables[SCANS_TOPIC]
    ]

    def get_dedup_key(row):
        return row["event_id"] or f"record {row['record_id']}"

    assert all(row in scans for row in deduplicated.to_pylist())
    assert sorted(map(get_dedup_key, deduplicated.to_pylist())) == sorted(
        set(map(get_dedup_key, scans))
    )


def test_control_file_change_applies_to_next_batch(spark, tmp_path):
    control_file = tmp_path / "faults.json"
    job = ControlledFaultInjector(spark, str(tmp_path / "job"), control_file)
    feed(tmp_path, **{SCANS_TOPIC: [scan("before")]})
    streaming_query = job.start(
        read_table_stream(spark, tmp_path / SCANS_TOPIC, SCANS_TOPIC),
        every=timedelta(0),
    )
    try:
        streaming_query.processAllAvailable()
        rates = {"duplicate_rate": 1, "late_arrival_rate": 0, "requeue_rate": 0}
        control_file.write_text(
            json.dumps({"active": True, "zone_blackout_prefix": "4", **rates})
        )
        feed(tmp_path, **{SCANS_TOPIC: [scan("during")]})
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert values(job.read(), "order_id", "delivery_zone", "fault_type") == [
        ("before", "450", None),
        ("during", "000", None),
        ("during", "000", "duplicate"),
    ]


def test_disabling_faults_resets_blackout_timer(stepper, tmp_path):
    control_file = tmp_path / "faults.json"
    step = stepper(ControlledFaultInjector, SCANS_TOPIC, control_file=control_file)
    for hour, active in ((0, True), (1, False), (5, True)):
        control_file.write_text(
            json.dumps({"active": active, "zone_blackout_prefix": "450"})
        )
        job = step([scan(time=time_at(hours=hour), event_id=None)])
    assert [zone for _, zone in values(job.read(), "produced_at", "delivery_zone")] == [
        "000",
        "450",
        "000",
    ]


@pytest.mark.parametrize(
    ("slicing", "sizes"),
    [
        (Slicing(HOUR), [3, 5, 7]),
        (Slicing(max_bytes=1), range(1, 8)),
        (Slicing(cuts=(time_at(minutes=70),)), [4, 7]),
    ],
    ids=["by time", "by bytes", "at a cut"],
)
def test_replay_releases_slices_in_order_and_is_resumable(
    spark, tmp_path, slicing, sizes
):
    minutes = [170, 0, 70, 10, 130, 60]
    tables = {
        SCANS_TOPIC: make_dataframe(
            spark,
            SCANS_TOPIC,
            [scan(time=None), *(scan(time=time_at(minutes=m)) for m in minutes)],
        )
    }
    sorted_timestamps = [None, *(time_at(minutes=m) for m in sorted(minutes))]

    def read_released():
        return values(
            spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/inbox"),
            "produced_at",
        )

    next(Replay(spark, str(tmp_path), tables, slicing=slicing).releases())
    snapshots = [
        read_released(),
        *(
            read_released()
            for _ in Replay(spark, str(tmp_path), tables, slicing=slicing).releases()
        ),
    ]
    assert snapshots == [sorted_timestamps[:size] for size in sizes]
    with pytest.raises(StaleOutput):
        Replay(
            spark,
            str(tmp_path),
            {SCANS_TOPIC: tables[SCANS_TOPIC].filter("produced_at IS NOT NULL")},
            slicing=slicing,
        )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for order_id in "abc":
        feed(tmp_path, topic_messages=[message(ORDERS_TOPIC, order(order_id))])
    job = TopicIngest(spark, f"{tmp_path}/job", ORDERS_TOPIC)
    job.start(
        read_message_stream(spark, f"{tmp_path}/topic_messages", max_bytes=1)
    ).awaitTermination()
    assert [commit.row_count for commit in job.events.commits()] == [1, 1, 1]


def test_small_batch_lookup_scans_bounded_rows_as_history_grows(spark, tmp_path):
    def count_scanned_rows(history_size):
        log = EventLog(spark, f"{tmp_path}/{history_size}", HOUR)
        select_exprs = (
            f"'{ORDERS_TOPIC}' AS topic",
            "string(id) AS order_id",
            "now() AS event_time",
            "now() AS produced_at",
        )
        for batch_id, size in enumerate((history_size, 3)):
            log.append(
                spark.range(size, numPartitions=2).selectExpr(*select_exprs), batch_id
            )
        matched_df = build_order_id_filter([log.admitted_in(ORDERS_TOPIC, 1)], 3)(
            log.admitted_before(ORDERS_TOPIC, 1)
        )
        assert sorted(row.order_id for row in matched_df.collect()) == ["0", "1", "2"]
        file_scan = (
            matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return file_scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(500_000) < 1.5 * count_scanned_rows(50_000) < 10_000


def test_sync_and_reconciliation_run_on_separate_triggers(spark, stepper, tmp_path):
    step = stepper(
        LiveViews, ORDERS_TOPIC, SCANS_TOPIC, as_log=True, views=[FULFILLMENT_SLA]
    )
    job = step(
        [order()], [scan("other", time_at(hours=3)), scan(produced_at=time_at(hours=4))]
    )
    scheduler = ScheduledReconciliation(spark, str(tmp_path / "store"), job)
    streaming_queries = scheduler.start(sync_every=SECOND, reconcile_every=2 * SECOND)
    try:
        deadline = time.monotonic() + 120
        while not scheduler.store.audit.table.latest() and time.monotonic() < deadline:
            time.sleep(0.2)
        for streaming_query in streaming_queries:
            streaming_query.processAllAvailable()
    finally:
        for streaming_query in streaming_queries:
            streaming_query.stop()
    assert values(scheduler.store.audit.table.read(), "checked_at", "status") == [
        (time_at(hours=4), "diverged")
    ]


def test_reconciliation_resumes_after_crash_and_checks_only_updated_or_diverged_keys(
    spark, stepper, tmp_path
):
    step = stepper(
        LiveViews, ORDERS_TOPIC, SCANS_TOPIC, as_log=True, views=[FULFILLMENT_SLA]
    )

    def make_scheduler(job):
        return ScheduledReconciliation(spark, str(tmp_path / "store"), job)

    orders = [
        order(name, seller_id=name) for name in ("quiet", "lost", "touched", "later")
    ]
    make_scheduler(
        step(
            orders,
            [
                scan("other", time_at(hours=3)),
                scan("lost", produced_at=time_at(hours=4)),
            ],
        )
    ).run_now()
    failing_scheduler = make_scheduler(step([], [scan("touched", time_at(hours=5))]))
    failing_scheduler.store.audit.record = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        failing_scheduler.run_now()
    resumed_scheduler = make_scheduler(
        step([], [scan("later", time_at(hours=6)), scan("later", time_at(hours=6))])
    )
    resumed_scheduler.run_now()
    resumed_scheduler.run_now()
    assert values(
        resumed_scheduler.store.audit.table.history(first=1),
        "seller_id",
        "batch_value",
        "status",
    ) == [
        ("later", 2, "within_tolerance"),
        ("lost", 1, "diverged"),
        ("touched", 1, "within_tolerance"),
    ]


def test_incremental_reconciliation_matches_full_reconciliation(
    spark, awkward_dir, tmp_path
):
    assert (
        live.scheduled_reconciliation(
            spark, awkward_dir, str(tmp_path), SECOND / 5, SECOND / 2
        ).count()
        > 1
    )
    store = ResultStore(spark, f"{tmp_path}/store")
    expected = query(awkward_dir, reconciliation_sql.VERDICTS_FROM_EVENTS).drop_columns(
        ["checked_at", "status"]
    )
    latest_results_df = last_per_key(store.audit.table.history(), SLA_KEY, ["write_id"])
    assert_same_rows(latest_results_df.select(*expected.column_names), expected)
    assert_same_rows(
        store.recomputed.read(), query(awkward_dir, reconciliation_sql.RECOMPUTED_SLA)
    )


def test_moving_watermark_with_large_lag_drops_only_null_and_pre_epoch_timestamps(
    spark, awkward_dir
):
    totals_df = live.stream_views_moving_watermark(
        spark, awkward_dir, lag=timedelta(days=30)
    ).filter("row_count > 0")
    valid_events_template = "(FROM {} WHERE epoch({}) >= 0 AND produced_at IS NOT NULL)"
    totals_sql = live_sql.daily_totals(
        {
            topic: valid_events_template.format(topic, time_column(topic))
            for topic in TOPICS
        }
    )
    expected = query(
        awkward_dir,
        f"FROM {totals_sql} WHERE view_name IN ('seller_health', 'seller_alerts', 'zone_status')",
    )
    assert_same_rows(totals_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "slicing", [Slicing(), Slicing(40 * DAY, 3_000_000)], ids=["by time", "by bytes"]
)
def test_moving_watermark_keeps_on_time_events_and_accounts_for_all_events(
    spark, data_root, slicing
):
    data_dir = f"{data_root}/sf0.1"
    daily_totals = live.stream_views_moving_watermark(
        spark, data_dir, slicing=slicing
    ).collect()
    for view, topic, predicate in (
        (SELLER_HEALTH, ACTIVITY_TOPIC, "true"),
        (ZONE_STATUS, SCANS_TOPIC, "is_final"),
    ):
        time_col = time_column(topic)
        max_event_time = f"max({time_col}) FILTER (produced_at IS NOT NULL) OVER (ORDER BY produced_at NULLS FIRST)"
        window_end = common_sql.time_bucket(
            f"{time_col} + INTERVAL {view.span.seconds} SECOND",
            f"{view.span.seconds} SECOND",
        )
        sql = f"""SELECT {common_sql.day(window_end)} AS day, count(*) AS events, count(*) FILTER (punctual) AS punctual
                  FROM (SELECT *, {time_col} >= {max_event_time} - INTERVAL 5 MINUTE AS punctual FROM {topic})
                  WHERE {predicate} GROUP BY ALL"""
        totals_by_day = {
            row.day: row for row in daily_totals if row.view_name == view.name
        }
        for expected in query(data_dir, sql).to_pylist():
            actual = totals_by_day.pop(expected["day"])
            assert (
                actual.events_counted >= expected["punctual"]
                and actual.events_late >= 0
            )
            assert (
                actual.events_counted + actual.events_late + actual.events_untimed
                == expected["events"]
            )
        assert not totals_by_day


def test_backfill_is_idempotent_and_stream_resumes(stepper):
    step = stepper(
        LiveViews, ORDERS_TOPIC, SCANS_TOPIC, as_log=True, views=[FULFILLMENT_SLA]
    )
    orders = [order(name, seller_id=name) for name in ("late", "prompt")]
    job = step(
        orders,
        [scan("prompt", time_at(hours=3)), scan("late", produced_at=time_at(hours=4))],
        crash=True,
    )
    assert job.backfill() == job.backfill() == 1
    assert values(
        job.tables[FULFILLMENT_SLA].changes(1, 1), "seller_id", "within_sla_count"
    ) == [("late", 1)]
    job = step(
        [],
        [scan("prompt", time_at(hours=5)), scan("late", produced_at=time_at(hours=6))],
    )
    job.backfill()
    assert values(job.read(FULFILLMENT_SLA), "within_sla_count") == [2, 2]
    assert job.log.events().count() == 6


def test_empty_topic_produces_empty_view(spark, tmp_path):
    data_dir = awkward.save(
        {ACTIVITY_TOPIC: [make_activity()], SCANS_TOPIC: []}, tmp_path
    )
    assert values(live.stream_views_moving_watermark(spark, data_dir), "view_name") == [
        "seller_health"
    ]


def test_latency_report_covers_every_event_that_reaches_a_view(spark, awkward_dir):
    admitted_sql = {topic: common_sql.admitted_events(topic) for topic in TOPICS}
    inputs_by_view = {
        FULFILLMENT_SLA: [
            common_sql.eligible_orders(admitted_sql[ORDERS_TOPIC]),
            common_sql.deliveries(admitted_sql[SCANS_TOPIC]),
        ],
        SELLER_HEALTH: [admitted_sql[ACTIVITY_TOPIC]],
        SELLER_ALERTS: [
            f"{admitted_sql[ACTIVITY_TOPIC]} WHERE review_score IS NOT NULL"
        ],
        LATE_SHIPMENTS: [admitted_sql[ORDERS_TOPIC], admitted_sql[SHIPMENTS_TOPIC]],
        ZONE_STATUS: [f"{admitted_sql[SCANS_TOPIC]} WHERE is_final"],
    }
    report = {
        row.view_name: row
        for row in live.event_to_view_latency(spark, awkward_dir).collect()
    }
    for view in ALL_VIEWS:
        row = report[view.name]
        assert row.event_count == sum(
            query(awkward_dir, f"FROM {events}").num_rows
            for events in inputs_by_view[view]
        )
        assert (
            0
            < row.p50_latency_seconds
            <= row.p95_latency_seconds
            <= row.max_latency_seconds
            <= row.elapsed_seconds
        )
        assert row.events_per_second == pytest.approx(
            row.event_count / row.elapsed_seconds
        )
