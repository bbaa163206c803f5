"""Jobs that populate, query and compact the keyed result tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parceltide.domain import ORDERS_TOPIC, SCANS_TOPIC, SLA_KEY
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import timestamp_literal, utc, utc_day
from parceltide.operators import audit, views
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.catalog import PRIMARY_VIEWS, View
from parceltide.operators.dedup import current_sla_rows
from parceltide.operators.events import stack_tables
from parceltide.result_store import ResultStore, sync_finished_windows, view_table
from parceltide.schemas import (
    LONG,
    SLA_WRITE_TABLES,
    STORED_SLA_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
)
from parceltide.session import run_concurrently, resolve_work_dir
from parceltide.sources.datasets import (
    read_tables_by_name,
    read_table,
    read_tables,
    write_tables,
)

WEEKLY_POLLS = tuple(utc(2025, 3, day) for day in (10, 17, 24, 31))
BUSIEST_SELLER = "5e11e400-7c1d-4b6a-9f30-2a8d6c41e7b5"
RECENT = utc(2025, 2, 26)


def read_current_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the streaming SLA table, keeping only the latest version of each key."""
    return current_sla_rows(
        read_table(spark, data_dir, "sla_stream_writes")
    ).selectExpr(*STORED_SLA_SCHEMA.names)


def lookup_seller_sla(
    spark: SparkSession,
    data_dir: str,
    seller_id: str = BUSIEST_SELLER,
    after: datetime = RECENT,
) -> DataFrame:
    """Return a seller's current SLA rows for windows that start after the given time.

    Both filters are on key columns, so they are pushed down to the scan, ahead of deduplication.
    """
    predicate = (F.col("seller_id") == seller_id) & (
        F.col("window_start") > timestamp_literal(after)
    )
    return read_current_sla(spark, data_dir).filter(predicate)


def earliest_sla_windows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` current SLA rows in key order, with row numbers."""
    earliest_rows = read_current_sla(spark, data_dir).orderBy(*SLA_KEY).limit(count)
    return earliest_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(SLA_KEY)}) AS position", "*"
    )


def sla_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in each SLA table after every write run, to show whether data is still arriving."""
    return audit.table_growth(
        stack_tables(
            read_tables_by_name(spark, data_dir, SLA_WRITE_TABLES), "table_name"
        )
    )


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the result store in one row: table sizes, verdict counts and the status of the latest check."""
    return audit.store_report(
        *read_tables(spark, data_dir, *SLA_WRITE_TABLES, "reconciliation_audit")
    )


def compact_sla_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the SLA table with only its current rows, sorted by key, and report daily counts before and after."""
    table_name = "sla_stream_writes"
    writes = read_table(spark, data_dir, table_name)
    work_dir = resolve_work_dir(spark, "compact_sla_table", out_dir)
    compacted = write_tables(
        spark, work_dir, {table_name: current_sla_rows(writes).orderBy(*SLA_KEY)}
    )[table_name]
    day = utc_day("window_start").alias("day")
    count_columns = ("orders_placed_count", "within_sla_count", "breached_sla_count")
    counts_before = writes.groupBy(day).agg(*aliased_columns(rows_before="count(*)"))
    counts_after = compacted.groupBy(day).agg(
        *aliased_columns(
            rows_after="count(*)",
            **{column: f"sum({column})" for column in count_columns},
        )
    )
    return counts_before.join(counts_after, "day")


def sync_fulfillment_sla(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the full SLA view into a keyed table seeded with the stored rows, and return the table's contents."""
    store = ResultStore(spark, resolve_work_dir(spark, "sync_fulfillment_sla", out_dir))
    store.streamed.upsert(read_current_sla(spark, data_dir), 0)
    store.sync(
        views.fulfillment_sla(*read_tables(spark, data_dir, ORDERS_TOPIC, SCANS_TOPIC))
    )
    return store.streamed.read()


def sync_since_cursor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    polls: Sequence[datetime] = WEEKLY_POLLS,
) -> DataFrame:
    """Incrementally sync the finished windows of the four primary views, and report what each poll copied."""
    work_dir = resolve_work_dir(spark, "sync_since_cursor", out_dir)
    events = read_tables_by_name(spark, data_dir)
    tables = {view: view_table(spark, work_dir, view) for view in PRIMARY_VIEWS}

    def poll_in_order(view: View) -> list[tuple]:
        commits = {
            polled_at: sync_finished_windows(view, events, tables[view], polled_at)
            for polled_at in sorted(polls)
        }
        return [
            (
                view.name,
                commit.write_id,
                polled_at,
                commit.row_count,
                commit.marks.get("cursor"),
            )
            for polled_at, commit in commits.items()
        ]

    poll_results = literal_rows(
        spark,
        [
            result
            for view_results in run_concurrently(spark, poll_in_order, tables)
            for result in view_results
        ],
        struct(
            view_name=STRING,
            write_id=LONG,
            polled_at=TIMESTAMP,
            rows_copied=LONG,
            cursor_at=TIMESTAMP,
        ),
    )
    totals = {
        view.name: table.history()
        .groupBy("write_id")
        .agg(*aliased_columns(total=view.total))
        for view, table in tables.items()
    }
    return poll_results.join(
        stack_tables(totals, "view_name"), ["view_name", "write_id"], "left"
    ).selectExpr(
        "view_name",
        "polled_at",
        "rows_copied",
        "coalesce(total, 0) AS total",
        "cursor_at",
    )
