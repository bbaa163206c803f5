"""Jobs that measure event lateness and the data dropped at a given watermark lag."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import STANDARD_WATERMARK_LAG, TOPICS
from parceltide.functions.times import SECOND
from parceltide.operators import lateness
from parceltide.operators.events import filter_by_topic, row_time_sql, stack_tables
from parceltide.schemas import TABLE_SCHEMAS
from parceltide.session import resolve_work_dir
from parceltide.sources.datasets import read_log, write_tables

CANDIDATE_LAGS = tuple(
    seconds * SECOND for seconds in (0, 60, 300, 1800, 3600, 21600, 86400)
)


def split_late_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lag: timedelta = STANDARD_WATERMARK_LAG,
) -> DataFrame:
    """Write each topic's ``admitted`` and ``dropped`` rows separately, and return the dropped rows for auditing."""
    work_dir = resolve_work_dir(spark, "split_late_events", out_dir)
    flagged_events = lateness.mark_late(read_log(spark, data_dir), lag)

    def write_split(
        subdir: str, df: DataFrame, *extra_exprs: str
    ) -> dict[str, DataFrame]:
        tables = {
            topic: filter_by_topic(df, topic).selectExpr(
                *TABLE_SCHEMAS[topic].names, *extra_exprs
            )
            for topic in TOPICS
        }
        return write_tables(spark, f"{work_dir}/{subdir}", tables)

    write_split("admitted", lateness.filter_admitted(flagged_events))
    dropped = stack_tables(
        write_split(
            "dropped",
            lateness.dropped(flagged_events),
            "watermark_at",
            "drop_reason AS reason",
        )
    )
    return dropped.selectExpr(
        "topic",
        "record_id",
        "event_id",
        f"{row_time_sql(dropped)} AS row_time",
        "watermark_at",
        "reason",
    )


def watermark_progress(
    spark: SparkSession, data_dir: str, lag: timedelta = STANDARD_WATERMARK_LAG
) -> DataFrame:
    """Report the watermark and the counts of arrived and dropped events per topic and arrival hour."""
    return lateness.watermark_progress(read_log(spark, data_dir), lag)


def lag_tradeoff(
    spark: SparkSession, data_dir: str, lags: Sequence[timedelta] = CANDIDATE_LAGS
) -> DataFrame:
    """Count the events each topic would drop at each candidate lag, to help tune the watermark."""
    return lateness.lag_tradeoff(read_log(spark, data_dir), TOPICS, lags)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the delay between event time and ``produced_at``, per topic and day."""
    return lateness.arrival_delay_quantiles(read_log(spark, data_dir))
