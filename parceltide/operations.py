"""Operational commands for the live system: streaming, ad hoc queries, reconciliation gates and fault injection."""

import logging
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import WATERMARK_LAGS, SYNC_INTERVAL
from parceltide.operators.catalog import register_views
from parceltide.operators.reconcile import enforce_gate
from parceltide.plans.reconciliation import reconciliation_gate
from parceltide.result_store import ResultStore
from parceltide.sources.datasets import read_tables_by_name, write_tables
from parceltide.sources.streams import read_message_stream, read_table_stream
from parceltide.streaming.faults import ControlledFaultInjector
from parceltide.streaming.live_system import LiveSystem
from parceltide.streaming.view_sync import ViewSync

logger = logging.getLogger(__name__)


def live(
    spark: SparkSession,
    source: str,
    out_dir: str,
    mode: Literal["standard", "fault", "unchanged"] = "unchanged",
    lag: timedelta | None = None,
    every: timedelta | None = None,
    max_bytes: int | None = None,
    reconcile: bool = False,
    serve: bool = False,
) -> None:
    """Maintain all five streaming views from a message directory or from kafka://host:port.

    A new system defaults to the standard watermark lag. Changing --mode or --lag rebuilds the views from
    the first message and preserves the audit log. With --every the job runs until stopped; otherwise it
    processes the available data and exits. --max-bytes limits the micro-batch size. --reconcile also
    syncs the SLA view every 30 seconds and reconciles it every 5 minutes. --serve syncs the finalized
    windows of the health, shipment alert and zone views.
    """
    system = LiveSystem(spark, out_dir)
    job = system.views(WATERMARK_LAGS.get(mode) if lag is None else lag)
    query = job.start(read_message_stream(spark, source, max_bytes), every)
    serving_sync = ViewSync(f"{job.folder}/serving", job.log)
    if every is None:
        query.awaitTermination()
        if serve:
            serving_sync.start(job.log.table.commit_stream()).awaitTermination()
        if reconcile:
            system.schedule(job).run_now()
        return
    if serve:
        serving_sync.start(job.log.table.commit_stream(), SYNC_INTERVAL)
    if reconcile:
        system.schedule(job).start()
    spark.streams.awaitAnyTermination()


def live_backfill(spark: SparkSession, live_dir: str) -> None:
    """Backfill dropped late events into a stopped live system's tables. The system can be restarted afterwards."""
    LiveSystem(spark, live_dir).views().backfill()


def live_sql(spark: SparkSession, live_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over a live system's five tables, plus dropped_events and quarantine."""
    job = LiveSystem(spark, live_dir).views()
    tables = {view.name: df for view, df in job.read_all().items()}
    for name, df in {
        **tables,
        "dropped_events": job.log.dropped(),
        "quarantine": job.quarantine.read(),
    }.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over the four event tables in a data directory and the five views derived from them."""
    register_views(read_tables_by_name(spark, data_dir))
    return spark.sql(statement)


def export_events(spark: SparkSession, live_dir: str, data_dir: str) -> None:
    """Export all events ingested by a live system, including late ones, to a new data directory for other jobs."""
    write_tables(spark, data_dir, LiveSystem(spark, live_dir).views().event_tables())


def gate(spark: SparkSession, folder: str, tolerance: int = 0) -> None:
    """Exit with status 1 if the streamed and recomputed SLA tables diverge.

    The folder is either a result store written by a reconciliation run or a data directory.
    """
    store = ResultStore(spark, folder)
    if store.streamed.latest() or store.recomputed.latest():
        enforce_gate(store.gate(tolerance))
    else:
        enforce_gate(reconciliation_gate(spark, folder, tolerance))
    logger.info("The gate passed.")


def live_faults(
    spark: SparkSession,
    source: str,
    topic: str,
    control_file: str,
    out_dir: str,
    every: timedelta | None = None,
) -> None:
    """Copy one topic's events from a directory as they arrive, injecting the faults currently set in the control file.

    The events are also published to topic_messages under out_dir, which can be the source for the live command.
    """
    job = ControlledFaultInjector(spark, out_dir, control_file, topic=topic)
    job.start(read_table_stream(spark, source, topic), every).awaitTermination()
