"""Latency and throughput metrics for the live views, derived from table commit timestamps."""

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from parceltide.domain import ORDERS_TOPIC
from parceltide.functions.expressions import aliased_columns
from parceltide.functions.measures import QUANTILE_ACCURACY
from parceltide.functions.times import SECOND, elapsed
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.catalog import FULFILLMENT_SLA, SELLER_ALERTS, ZONE_STATUS
from parceltide.operators.deliveries import IS_DELIVERY
from parceltide.operators.lateness import filter_admitted
from parceltide.operators.views import IS_INTACT
from parceltide.schemas import LONG, STRING, TIMESTAMP, struct
from parceltide.sources.replay import Replay
from parceltide.streaming.job import process_all_available, kept_running
from parceltide.streaming.live_views import LiveViews

# Selects the admitted events in a view's input topics that can affect its rows.
_VIEW_INPUT_CONDITION = f"""CASE view_name WHEN '{FULFILLMENT_SLA.name}' THEN IF(topic = '{ORDERS_TOPIC}', {IS_INTACT}, {IS_DELIVERY})
                                   WHEN '{SELLER_ALERTS.name}' THEN review_score IS NOT NULL
                                   WHEN '{ZONE_STATUS.name}' THEN is_final ELSE true END"""


def replay_at_interval(
    live_views: LiveViews, replay: Replay, interval: timedelta
) -> DataFrame:
    """Replay one release per interval into the running views, and return each ``release`` with its ``arrived_at``.

    The replay waits for the stream only after releasing the maximum number of bytes for one batch.
    """
    arrivals, pending_bytes = [], 0
    with kept_running({live_views: replay.log()}) as queries:
        for release in replay.releases():
            arrivals.append((release.first_tick, datetime.now(timezone.utc)))
            time.sleep(interval.total_seconds())
            pending_bytes += release.size
            if pending_bytes >= replay.max_bytes:
                process_all_available(*queries)
                pending_bytes = 0
    return literal_rows(
        live_views.spark, arrivals, struct(release=LONG, arrived_at=TIMESTAMP)
    )


def compute_view_latency(live_views: LiveViews, events: DataFrame) -> DataFrame:
    """Return each view's event count, throughput and arrival-to-commit latency in seconds.

    ``events`` are event log rows with their ``write_id`` and the ``arrived_at`` that latency is measured from.
    """
    commits = [
        (view.name, topic, commit.write_id, commit.committed_at)
        for view, table in live_views.tables.items()
        for topic in view.reads
        for commit in table.commits()
        if commit.merged_from is None
    ]
    commits_df = literal_rows(
        live_views.spark,
        commits,
        struct(view_name=STRING, topic=STRING, write_id=LONG, visible_at=TIMESTAMP),
    )
    agg_exprs = aliased_columns(
        event_count="count(*)",
        batch_count="count(DISTINCT write_id)",
        elapsed_seconds=elapsed("min(arrived_at)", "max(visible_at)", SECOND),
        waits=f"percentile_approx(wait, array(0.5, 0.95), {QUANTILE_ACCURACY})",
        max_latency_seconds="max(wait)",
    )
    return (
        filter_admitted(events)
        .join(commits_df, ["topic", "write_id"])
        .filter(_VIEW_INPUT_CONDITION)
        .withColumn("wait", elapsed("arrived_at", "visible_at", SECOND))
        .groupBy("view_name")
        .agg(*agg_exprs)
        .selectExpr(
            "view_name",
            "event_count",
            "batch_count",
            "elapsed_seconds",
            "try_divide(event_count, elapsed_seconds) AS events_per_second",
            "waits[0] AS p50_latency_seconds",
            "waits[1] AS p95_latency_seconds",
            "max_latency_seconds",
        )
    )
