"""DuckDB SQL reference queries for :mod:`parceltide.plans.lateness`."""

from parceltide.domain import TOPICS
from parceltide.plans.common_sql import (
    ALL_EVENTS,
    time_bucket,
    day,
    with_drop_reason,
    union_by_name,
    event_time_column,
)

_EVENTS_WITH_DROP_REASON = union_by_name(
    f"SELECT '{topic}' AS topic, {event_time_column(topic)} AS row_time, * FROM {with_drop_reason(topic, event_time_column(topic))}"
    for topic in TOPICS
)

DROPPED_EVENTS = f"""
    SELECT topic, record_id, event_id, row_time, watermark_at, reason FROM {_EVENTS_WITH_DROP_REASON} WHERE reason IS NOT NULL"""

WATERMARK_PROGRESS = f"""
    SELECT topic, {time_bucket("produced_at")} AS arrival_hour, count(*) AS rows_arrived, max(row_time) AS max_time,
           watermark_at, count(reason) AS rows_dropped
    FROM {_EVENTS_WITH_DROP_REASON} WHERE reason IS DISTINCT FROM 'no_time' GROUP BY ALL"""

LAG_TRADEOFF = (
    "SELECT *, rows_dropped / nullif(rows_total, 0) AS dropped_share FROM "
    + union_by_name(
        f"""SELECT '{topic}' AS topic, {seconds} AS lag_seconds, count(*) AS rows_total, count(reason) AS rows_dropped
        FROM {with_drop_reason(topic, event_time_column(topic), f"{seconds} SECOND")} WHERE reason IS DISTINCT FROM 'no_time'"""
        for topic in TOPICS
        for seconds in (0, 60, 300, 1800, 3600, 21600, 86400)
    )
)

# Per-event arrival delays, used to check the rank error of approximate quantiles.
ARRIVAL_DELAYS = f"""
    SELECT topic, {day("produced_at")} AS day, (epoch_us(produced_at) - epoch_us(row_time)) / 1000000 AS delay
    FROM {ALL_EVENTS} WHERE delay IS NOT NULL"""
