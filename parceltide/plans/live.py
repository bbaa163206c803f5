"""Streaming jobs that run over stored tables.

Jobs that depend on arrival order replay the tables in batches (releases), which ``slicing`` limits by arrival
time and size in bytes. To run a job on a live feed, pass a stream to its class in :mod:`parceltide.streaming`.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import (
    ACTIVITY_TOPIC,
    WATERMARK_LAGS,
    ORDERS_TOPIC,
    RECONCILE_INTERVAL,
    SCANS_TOPIC,
    SHIPMENTS_TOPIC,
    SLA_KEY,
    STANDARD_WATERMARK_LAG,
    SYNC_INTERVAL,
    TOPICS,
)
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import HOUR, to_micros, utc
from parceltide.operators import catalog
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.catalog import (
    ALL_VIEWS,
    View,
    get_required_columns,
    daily_totals,
)
from parceltide.operators.changes import (
    compare_totals,
    daily_changes,
    effective_changes,
)
from parceltide.operators.events import filter_by_topic, stack_tables
from parceltide.operators.fault_schedule import FaultSchedule
from parceltide.operators.messages import decode
from parceltide.operators.reconcile import CONVERGED, DIVERGED
from parceltide.result_store import SYNC_GRACE, read_view
from parceltide.schemas import MESSAGE_SCHEMA, STRING, TIMESTAMP, struct
from parceltide.session import durable, resolve_work_dir
from parceltide.sources.datasets import read_tables_by_name, read_columns, read_table
from parceltide.sources.files import Folder
from parceltide.sources.replay import Replay, Slicing
from parceltide.sources.streams import read_file_stream, read_stored_table_stream
from parceltide.streaming.closed_windows import ClosedSlaWindows
from parceltide.streaming.faults import ScheduledFaultInjector, StreamingBlackout
from parceltide.streaming.job import run_replay
from parceltide.streaming.latency import replay_at_interval, compute_view_latency
from parceltide.streaming.live_system import LiveSystem
from parceltide.streaming.live_views import LiveViews, LiveViewsFromMessages
from parceltide.streaming.moving_watermark import (
    WatermarkedSellerViews,
    WatermarkedZoneView,
    reconcile_event_counts,
)
from parceltide.streaming.scans import EventDeduplication, ShipmentTracking
from parceltide.streaming.scheduled import ScheduledReconciliation
from parceltide.streaming.unshipped import UnshippedAlerts
from parceltide.streaming.view_sync import SERVED_VIEWS, ViewSync

logger = logging.getLogger(__name__)

SWITCH_MODES = ("standard", "fault", "standard")
SWITCH_CHECKS = tuple(utc(2025, 3, day) for day in (17, 24, 31))
# Rebuilds do not need weekly results, so the span is long enough that only the byte limit splits releases.
_REBUILD_SPAN = timedelta(days=36_500)


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    columns: Mapping[str, Sequence[str]],
    slicing: Slicing,
) -> Replay:
    """Build a replay of the given event table columns, including ``record_id`` to look up the full row."""
    tables = read_columns(spark, data_dir, columns, "record_id", "produced_at")
    return Replay(spark, f"{folder}/replay", tables, slicing=slicing)


def _stream_view(
    spark: SparkSession,
    data_dir: str,
    view: View,
    out_dir: str | None,
    slicing: Slicing,
) -> DataFrame:
    folder = resolve_work_dir(spark, f"stream_{view.name}", out_dir)
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns([view]), slicing
    )
    live_views = LiveViews(spark, folder, [view])
    run_replay(replay, {live_views: replay.log()})
    return live_views.read(view)


def stream_fulfillment_sla(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Maintain the live SLA table, updating a window whenever one of its orders is delivered, even days later."""
    return _stream_view(spark, data_dir, catalog.FULFILLMENT_SLA, out_dir, slicing)


def stream_seller_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Maintain the hourly seller health table from the activity stream."""
    return _stream_view(spark, data_dir, catalog.SELLER_HEALTH, out_dir, slicing)


def stream_seller_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Maintain live low-score alerts, retracting an alert if later reviews raise either hour's score enough."""
    return _stream_view(spark, data_dir, catalog.SELLER_ALERTS, out_dir, slicing)


def stream_late_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Maintain live late-shipment alerts, retracting a no-shipment alert when the shipment event arrives."""
    return _stream_view(spark, data_dir, catalog.LATE_SHIPMENTS, out_dir, slicing)


def stream_zone_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Maintain the live delivery zone table, using the carrier's scan time to determine lateness."""
    return _stream_view(spark, data_dir, catalog.ZONE_STATUS, out_dir, slicing)


def live_views_from_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lag: timedelta = STANDARD_WATERMARK_LAG,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Run the full streaming pipeline on the raw broker log and return daily totals for its five views."""
    folder = resolve_work_dir(spark, "live_views_from_log", out_dir)
    messages = {"topic_messages": read_table(spark, data_dir, "topic_messages")}
    replay = Replay(spark, f"{folder}/replay", messages, "appended_at", slicing)
    live_views = LiveViewsFromMessages(spark, folder, lag=lag)
    run_replay(replay, {live_views: replay.stream("topic_messages")})
    return daily_totals(live_views.read_all())


def replay_with_wide_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    modes: Sequence[str] = tuple(WATERMARK_LAGS),
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Rebuild all views from the first event with each mode's watermark lag and return daily totals.

    The lag cannot be changed on a running stream because dropped events would not be recovered. Each call
    therefore creates a new ``generation-<n>`` folder, with no checkpoint and empty tables for each mode.
    Earlier generations are not modified and can be read until the new one is ready.
    """
    lags = {mode: WATERMARK_LAGS[mode] for mode in modes}
    root = Folder(spark, resolve_work_dir(spark, "replay_with_wide_lag", out_dir))
    existing_generations = [
        int(name.removeprefix("generation-"))
        for name in root.names()
        if name.startswith("generation-")
    ]
    folder = f"{root.path}/generation-{max(existing_generations, default=0) + 1}"
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns(ALL_VIEWS), slicing
    )
    views_by_mode = {
        mode: LiveViews(spark, f"{folder}/{mode}", lag=lag)
        for mode, lag in lags.items()
    }
    run_replay(replay, dict.fromkeys(views_by_mode.values(), replay.log()))
    return stack_tables(
        {
            mode: daily_totals(live_views.read_all())
            for mode, live_views in views_by_mode.items()
        },
        "mode",
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the carrier scan stream, including requeued copies, so that each scan is emitted once."""
    job = EventDeduplication(
        spark, resolve_work_dir(spark, "stream_dedup_events", out_dir)
    )
    job.start(read_stored_table_stream(spark, data_dir, SCANS_TOPIC)).awaitTermination()
    return job.read().select(
        "event_id",
        "record_id",
        "scanned_at",
        "shipment_id",
        "order_id",
        "status",
        "fault_type",
    )


def stream_shipment_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a live tracking table with the latest scan for each shipment."""
    job = ShipmentTracking(
        spark, resolve_work_dir(spark, "stream_shipment_status", out_dir)
    )
    job.start(read_stored_table_stream(spark, data_dir, SCANS_TOPIC)).awaitTermination()
    return job.read()


def stream_zone_blackout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Inject a zone blackout into the scan stream, using a timer that persists across restarts."""
    job = StreamingBlackout(
        spark, resolve_work_dir(spark, "stream_zone_blackout", out_dir)
    )
    replay = Replay(
        spark,
        f"{job.folder}/replay",
        {SCANS_TOPIC: read_table(spark, data_dir, SCANS_TOPIC)},
        slicing=slicing,
    )
    run_replay(replay, {job: replay.stream(SCANS_TOPIC)})
    return job.read().selectExpr(
        "record_id", "event_id", "produced_at", "delivery_zone", "masked"
    )


def stream_unshipped_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Emit an alert as soon as an order has had no shipment for two hours of stream time."""
    folder = resolve_work_dir(spark, "stream_unshipped_alerts", out_dir)
    columns = dict.fromkeys((ORDERS_TOPIC, SHIPMENTS_TOPIC), ("order_id", "event_time"))
    replay = _replay_events(spark, data_dir, folder, columns, slicing)
    job = UnshippedAlerts(spark, folder)
    run_replay(replay, {job: replay.log()})
    return job.read()


def stream_sla_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Write each SLA window's final result once, 14 days after it ends, then evict its orders from state."""
    folder = resolve_work_dir(spark, "stream_sla_closed_windows", out_dir)
    hour_aligned_slicing = replace(slicing, tick=HOUR)
    replay = _replay_events(
        spark,
        data_dir,
        folder,
        get_required_columns([catalog.FULFILLMENT_SLA]),
        hour_aligned_slicing,
    )
    job = ClosedSlaWindows(spark, folder, whole_hours=True)
    run_replay(replay, {job: replay.log()})
    return job.read()


def stream_views_moving_watermark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lag: timedelta = STANDARD_WATERMARK_LAG,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Stream the health, alert and zone views with Spark's native watermark and state store, and return daily totals.

    Which late rows are counted depends on the replay's batch boundaries. For the health and zone views, the
    result therefore reports how many events were counted, dropped as late, or missing a timestamp.
    """
    folder = resolve_work_dir(spark, "stream_views_moving_watermark", out_dir)
    jobs = {
        ACTIVITY_TOPIC: WatermarkedSellerViews(spark, f"{folder}/sellers", lag),
        SCANS_TOPIC: WatermarkedZoneView(spark, f"{folder}/zones", lag),
    }
    tables = {
        view: table for job in jobs.values() for view, table in job.tables.items()
    }
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns(tables), slicing
    )
    run_replay(replay, {job: replay.stream(topic) for topic, job in jobs.items()})
    view_dfs = {view: read_view(table) for view, table in tables.items()}
    event_counts = {
        view.name: reconcile_event_counts(
            view, view_dfs[view], read_table(spark, data_dir, *view.reads)
        )
        for view in (catalog.SELLER_HEALTH, catalog.ZONE_STATUS)
    }
    daily_summary = daily_totals(view_dfs).join(
        stack_tables(event_counts, "view_name"), ["view_name", "day"], "full"
    )
    return daily_summary.fillna(0, ["row_count", "total"])


def scheduled_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sync_every: timedelta = SYNC_INTERVAL,
    reconcile_every: timedelta = RECONCILE_INTERVAL,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Sync and reconcile periodically alongside the live SLA stream, and return one row per check.

    The intervals use wall-clock time while the tables are replayed, and a final sync and check run
    after the replay ends. Each check after the first covers only updated or diverged keys.
    """
    folder = resolve_work_dir(spark, "scheduled_reconciliation", out_dir)
    replay = _replay_events(
        spark,
        data_dir,
        folder,
        get_required_columns([catalog.FULFILLMENT_SLA]),
        slicing,
    )
    live_views = LiveViews(spark, f"{folder}/live", [catalog.FULFILLMENT_SLA])
    scheduler = ScheduledReconciliation(spark, f"{folder}/store", live_views)
    with scheduler.running(sync_every, reconcile_every):
        run_replay(replay, {live_views: replay.log()})
    summary_aggs = aliased_columns(
        keys_checked="count(*)",
        keys_diverged=f"count_if(status = '{DIVERGED}')",
        keys_converged=f"count_if(status = '{CONVERGED}')",
        max_abs_delta="max(abs_delta)",
    )
    return (
        scheduler.store.audit.table.history()
        .groupBy("write_id", "checked_at")
        .agg(*summary_aggs)
        .drop("write_id")
    )


def scheduled_view_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: timedelta = SYNC_INTERVAL,
    grace: timedelta = SYNC_GRACE,
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Sync closed health, shipment alert and zone windows to the serving tables, and report each sync's changes."""
    folder = resolve_work_dir(spark, "scheduled_view_sync", out_dir)
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns(SERVED_VIEWS), slicing
    )
    live_views = LiveViews(spark, f"{folder}/live", views=())
    sync = ViewSync(f"{folder}/serving", live_views.log, every, grace)
    run_replay(
        replay, {live_views: replay.log(), sync: live_views.log.table.commit_stream()}
    )
    sync.finish()
    return sync.history()


def backfill_late_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the five live tables with events that the stream dropped as late, and report the changes by day.

    The tables are first brought up to date from the replay, unless ``out_dir`` already contains them.
    """
    folder = resolve_work_dir(spark, "backfill_late_events", out_dir)
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns(ALL_VIEWS), Slicing(_REBUILD_SPAN)
    )
    live_views = LiveViews(spark, folder)
    run_replay(replay, {live_views: replay.log()})
    backfill_id = live_views.backfill()
    changes = {
        view: effective_changes(
            table.changes(backfill_id, backfill_id),
            table.read(backfill_id - 1),
            table.keys,
        )
        for view, table in live_views.tables.items()
    }
    return (
        daily_changes(changes)
        .join(daily_totals(live_views.read_all()), ["view_name", "day"], "full")
        .fillna(0)
    )


def live_fault_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings_table: str = "drill_settings",
    slicing: Slicing = Slicing(),
) -> DataFrame:
    """Inject the configured faults into the stream, publish the events, and compare live views with a batch recompute."""
    folder = resolve_work_dir(spark, "live_fault_drill", out_dir)
    replay = Replay(
        spark, f"{folder}/replay", read_tables_by_name(spark, data_dir), slicing=slicing
    )
    producer = ScheduledFaultInjector(
        spark,
        f"{folder}/producer",
        FaultSchedule(read_table(spark, data_dir, settings_table)),
    )
    live_views = LiveViewsFromMessages(spark, f"{folder}/live")
    run_replay(
        replay,
        {
            producer: replay.log(),
            live_views: read_file_stream(
                spark, producer.feed.path, MESSAGE_SCHEMA, max_bytes=None
            ),
        },
    )

    messages = (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(producer.feed.path)
    )
    fields = sorted(
        {name for topic in TOPICS for name in get_required_columns(ALL_VIEWS)[topic]}
    )
    events = durable(
        decode(messages, fields=fields)
        .filter("reason IS NULL")
        .select("topic", *fields)
    )
    batch_views = {
        view: view.compute(*(filter_by_topic(events, topic) for topic in view.reads))
        for view in ALL_VIEWS
    }
    comparison = durable(
        compare_totals(daily_totals(live_views.read_all()), daily_totals(batch_views))
    )
    if diverged_count := comparison.filter("diverged").count():
        logger.error("The drill ended with %d days of views diverged.", diverged_count)
    else:
        logger.info("The drill ended clean.")
    return comparison


def live_lag_switch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    modes: Sequence[str] = SWITCH_MODES,
    checks: Sequence[datetime] = SWITCH_CHECKS,
) -> DataFrame:
    """Run the live system with a sequence of watermark lags, reconcile after each, and return the combined audit log.

    Each stage rebuilds the views from the start of the broker log up to its check time. The last
    stage processes the entire log. Keys that recover with a longer lag are marked as converged.
    """
    system = LiveSystem(spark, resolve_work_dir(spark, "live_lag_switch", out_dir))
    messages = read_table(spark, data_dir, "topic_messages")
    stages = list(zip(checks, modes, strict=True))
    for generation, (checked_at, mode) in enumerate(stages):
        live_views = system.generation(generation, WATERMARK_LAGS[mode])
        stage_messages = (
            messages
            if checked_at == checks[-1]
            else messages.filter(f"unix_micros(appended_at) < {to_micros(checked_at)}")
        )
        slicing = Slicing(_REBUILD_SPAN, cuts=tuple(checks[:generation][-1:]))
        replay = Replay(
            spark,
            f"{live_views.folder}/replay",
            {"topic_messages": stage_messages},
            "appended_at",
            slicing,
        )
        run_replay(replay, {live_views: replay.stream("topic_messages")})
        system.check(live_views, checked_at)
    check_modes = literal_rows(spark, stages, struct(checked_at=TIMESTAMP, mode=STRING))
    audit = system.store.audit.table.read().join(check_modes, "checked_at")
    return audit.select(
        "checked_at",
        "mode",
        *SLA_KEY,
        "streaming_value",
        "batch_value",
        "abs_delta",
        "status",
    )


def event_to_view_latency(
    spark: SparkSession,
    data_dir: str,
    slicing: Slicing = Slicing(6 * HOUR),
    every: timedelta = timedelta(seconds=0.2),
) -> DataFrame:
    """Measure each live view's throughput in events per second and its latency from event arrival to output row.

    All events are replayed at a fixed rate of one release per ``every``, even if the stream falls behind.
    A view's latency covers only the events that reach it.
    """
    folder = resolve_work_dir(spark, "event_to_view_latency")
    replay = _replay_events(
        spark, data_dir, folder, get_required_columns(ALL_VIEWS), slicing
    )
    live_views = LiveViews(spark, folder)
    arrivals = replay_at_interval(live_views, replay, every)
    return compute_view_latency(
        live_views,
        replay.with_release(live_views.log.table.history(first=0)).join(
            arrivals, "release"
        ),
    )
