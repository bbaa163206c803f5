"""Skew-resistant running aggregates over time.

A window partitioned by key alone sorts all of a hot key's rows in a single task. Instead, each key
is split into time buckets: one window runs within each bucket, and a second, over one row per
bucket, carries the totals across buckets. Pre-aggregate equivalent rows before calling.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.functions.expressions import aliased_columns
from parceltide.functions.times import HOUR, floor_to
from parceltide.operators.events import union_all
from parceltide.operators.joins import join_null_safe

# Per aggregate, the SQL that combines the in-bucket result with the carry-over from preceding buckets.
_COMBINE_EXPRS = {
    "sum": "coalesce(_inside, 0) + coalesce(_carried, 0)",
    "max": "greatest(_inside, _carried)",
    "min": "least(_inside, _carried)",
}


def running(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    aggregate: str,
    value: str,
    output_column: str,
    bucket_size: timedelta = HOUR,
    backwards: bool = False,
) -> DataFrame:
    """Add ``output_column`` with the running ``sum``, ``max`` or ``min`` of ``value`` per key.

    The window is ordered by ``time_column`` and includes ties. ``backwards`` reverses the order.
    """
    direction = "DESC" if backwards else "ASC"
    bucket_keys = [*keys, "_bucket"]
    key_partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{key_partition} ORDER BY _bucket {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_window = (
        f"PARTITION BY {', '.join(bucket_keys)} ORDER BY {time_column} {direction}"
    )

    bucketed = df.withColumn("_bucket", floor_to(time_column, bucket_size))
    preceding_totals = (
        bucketed.groupBy(*bucket_keys)
        .agg(*aliased_columns(_total=f"{aggregate}({value})"))
        .selectExpr(
            *bucket_keys, f"{aggregate}(_total) OVER ({preceding_window}) AS _carried"
        )
        .filter("_carried IS NOT NULL")
    )
    partial_totals = bucketed.selectExpr(
        "*", f"{aggregate}({value}) OVER ({bucket_window}) AS _inside"
    )
    return (
        join_null_safe(partial_totals, preceding_totals, bucket_keys, "left")
        .withColumn(output_column, F.expr(_COMBINE_EXPRS[aggregate]))
        .drop("_bucket", "_inside", "_carried")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_time_column: str,
    bucket_size: timedelta = HOUR,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to its key's latest version at or before ``time_column``.

    ``forward`` selects the earliest version at or after that time instead. Ties are broken by the
    remaining version columns: a backward join takes the maximum and a forward join the minimum.
    """
    value_columns = [
        name for name in versions.columns if name not in (*keys, version_time_column)
    ]
    changes = versions.filter(f"{version_time_column} IS NOT NULL").selectExpr(
        *keys,
        f"{version_time_column} AS {time_column}",
        f"struct({', '.join([version_time_column, *value_columns])}) AS _version",
    )
    timeline = running(
        union_all([df, changes]),
        keys,
        time_column,
        "min" if forward else "max",
        "_version",
        "_found",
        bucket_size,
        forward,
    )
    return timeline.filter("_version IS NULL").selectExpr(*df.columns, "_found.*")
