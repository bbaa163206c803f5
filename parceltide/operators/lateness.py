"""Watermarking and late event detection for the views.

Events are bucketed by arrival hour. Each hour's watermark is the topic's maximum event time in
earlier hours minus the lag, and rows older than the watermark are dropped. Unlike Spark's built-in
watermark, this rule is independent of micro-batch boundaries, so replays, live streams and batch
jobs all drop the same rows and can report which ones.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.domain import STANDARD_WATERMARK_LAG
from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.measures import QUANTILE_ACCURACY
from parceltide.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    floor_to,
    shift,
    to_micros,
    utc_day,
)
from parceltide.operators.broadcast import broadcast_if_small, literal_rows
from parceltide.operators.events import row_time_sql
from parceltide.schemas import STRING, struct

_PRECEDING_HOURS_WINDOW = """PARTITION BY topic ORDER BY unix_seconds(arrival_hour)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""


def mark_late(
    log: DataFrame,
    lag: timedelta = STANDARD_WATERMARK_LAG,
    arrival_time: str = "produced_at",
    previous_hourly_max: DataFrame | None = None,
) -> DataFrame:
    """Add ``watermark_at`` and ``drop_reason`` (``no_time``, ``late``, or null for admitted rows).

    ``previous_hourly_max`` (``topic``, ``arrival_hour``, ``max_time``) holds the state from a stream's
    earlier batches. Only one row per topic and hour is shuffled; the log itself is not.
    """
    event_time = row_time_sql(log)
    bucketed = log.withColumn("arrival_hour", floor_to(arrival_time, HOUR))
    hourly_max = (
        bucketed.filter(all_not_null_sql(arrival_time))
        .groupBy("topic", "arrival_hour")
        .agg(*aliased_columns(max_time=f"max({event_time})"))
    )
    hourly_max = hourly_max.selectExpr("*", "true AS is_new")
    if previous_hourly_max is not None:
        hourly_max = hourly_max.unionByName(
            previous_hourly_max, allowMissingColumns=True
        )
    watermarks = (
        hourly_max.withColumn(
            "watermark_at",
            shift(f"max(max_time) OVER ({_PRECEDING_HOURS_WINDOW})", -lag),
        )
        .filter("is_new")
        .drop("max_time", "is_new")
    )
    reason_sql = f"CASE WHEN NOT ({all_not_null_sql(event_time, arrival_time)}) THEN 'no_time' WHEN {event_time} < watermark_at THEN 'late' END"
    joined = bucketed.join(
        broadcast_if_small(watermarks), ["topic", "arrival_hour"], "left"
    )
    return joined.selectExpr(
        *log.columns, "watermark_at", f"{reason_sql} AS drop_reason"
    )


def filter_admitted(marked: DataFrame) -> DataFrame:
    """Return the rows admitted by :func:`mark_late`, without the columns it added."""
    return marked.filter("drop_reason IS NULL").drop("watermark_at", "drop_reason")


def dropped(marked: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_late` flagged for exclusion from the views."""
    return marked.filter(all_not_null_sql("drop_reason"))


def _drop_null_timestamps(log: DataFrame) -> DataFrame:
    return log.filter(all_not_null_sql(row_time_sql(log), "produced_at"))


def watermark_progress(
    log: DataFrame, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Return the watermark and the arrived and dropped row counts per topic and arrival hour."""
    aggregates = aliased_columns(
        rows_arrived="count(*)",
        max_time=f"max({row_time_sql(log)})",
        watermark_at="max(watermark_at)",
        rows_dropped="count(drop_reason)",
    )
    arrival_hour = floor_to("produced_at", HOUR).alias("arrival_hour")
    return (
        mark_late(_drop_null_timestamps(log), lag)
        .groupBy("topic", arrival_hour)
        .agg(*aggregates)
    )


def lag_tradeoff(
    log: DataFrame, topics: Sequence[str], lags: Sequence[timedelta]
) -> DataFrame:
    """Count the rows each topic would drop under each watermark lag, evaluating all lags in one pass."""
    lateness_micros = f"unix_micros(watermark_at) - unix_micros({row_time_sql(log)})"
    drop_counts_sql = ", ".join(
        f"count_if({lateness_micros} > {to_micros(lag)}L)" for lag in lags
    )
    drop_counts = (
        mark_late(_drop_null_timestamps(log), timedelta(0))
        .groupBy("topic")
        .agg(*aliased_columns(rows_total="count(*)", lost=f"array({drop_counts_sql})"))
    )
    all_topics = literal_rows(
        log.sparkSession, [(topic,) for topic in topics], struct(topic=STRING)
    )
    return (
        all_topics.join(drop_counts, "topic", "left")
        .select(
            "*",
            F.posexplode(F.lit([lag // SECOND for lag in lags])).alias(
                "choice", "lag_seconds"
            ),
        )
        .selectExpr(
            "topic",
            "lag_seconds",
            "coalesce(rows_total, 0) AS rows_total",
            "coalesce(lost[choice], 0) AS rows_dropped",
            "lost[choice] / rows_total AS dropped_share",
        )
    )


def arrival_delay_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of seconds from event time to ``produced_at`` per topic and day, using mergeable sketches."""
    delay = elapsed(row_time_sql(log), "produced_at", SECOND)
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        _drop_null_timestamps(log)
        .groupBy("topic", utc_day("produced_at").alias("day"))
        .agg(*aliased_columns(row_count="count(*)", delays=quantiles))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("choice", "percentile")
        )
        .selectExpr(
            "topic", "day", "percentile", "row_count", "delays[choice] AS delay_seconds"
        )
    )
