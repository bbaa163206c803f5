"""Data profiling: distributions, concentration, hot keys and digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DecimalType, DoubleType, StructField, TimestampType

from parceltide.functions.expressions import all_not_null_sql, aliased_columns
from parceltide.functions.times import utc_day

# Sketches are merged in this many groups first, so that no task has to merge one from every file.
_MERGE_GROUPS = 256


def compute_log_moments(df: DataFrame, value: Column | str) -> DataFrame:
    """Return one row with the mean and population standard deviation of the log of the positive values."""
    return (
        df.select(*aliased_columns(value=value))
        .selectExpr("IF(value > 0, ln(value), NULL) AS logarithm")
        .selectExpr(
            "count(logarithm) AS rows_used",
            "count(*) - count(logarithm) AS rows_skipped",
            "avg(logarithm) AS log_mean",
            "stddev_pop(logarithm) AS log_stddev",
        )
    )


def compute_top_seller_share(orders: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Return one row with the order share of the top ``1 / num_quantiles`` of sellers (at least one seller).

    Only the distinct order counts are ranked, rather than every seller. For n orders there are
    at most sqrt(2n) distinct counts.
    """
    histogram = (
        orders.filter(all_not_null_sql("seller_id"))
        .groupBy("seller_id")
        .agg(*aliased_columns(orders="count(*)"))
        .groupBy("orders")
        .agg(*aliased_columns(sellers="count(*)"))
    )
    top_n = f"greatest(sum(sellers) OVER () DIV {num_quantiles}, 1)"
    higher_ranked_count = "(sum(sellers) OVER (ORDER BY orders DESC) - sellers)"
    return histogram.selectExpr(
        "*",
        f"least(greatest({top_n} - {higher_ranked_count}, 0), sellers) AS top_sellers",
    ).selectExpr(
        "coalesce(sum(sellers), 0) AS seller_count",
        "coalesce(sum(top_sellers), 0) AS top_seller_count",
        "coalesce(sum(top_sellers * orders), 0) AS top_orders",
        "coalesce(sum(sellers * orders), 0) AS total_orders",
        "sum(top_sellers * orders) / sum(sellers * orders) AS top_share",
    )


def find_hot_keys(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Find all values in at least ``min_share`` of non-null rows, and possibly some down to 75% of that share.

    Each task builds a fixed-size sketch, so the column's values are never shuffled. A value
    missing from a group's top-k list is undercounted by at most a tenth of ``min_share``.
    """
    top_k = int(10 / min_share)
    return (
        df.filter(all_not_null_sql(column))
        .selectExpr(
            column, f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *aliased_columns(
                top=f"approx_top_k({column}, {top_k}, {5 * top_k})",
                row_count="count(*)",
            )
        )
        .selectExpr("flatten(collect_list(top)) AS top", "sum(row_count) AS total_rows")
        .selectExpr("inline(top) AS (key_value, row_count)", "total_rows")
        .groupBy("key_value")
        .agg(
            *aliased_columns(
                estimated_rows="sum(row_count)", total_rows="max(total_rows)"
            )
        )
        .filter(f"estimated_rows >= {0.75 * min_share!r}D * total_rows")
    )


def _canonical_string_sql(field: StructField) -> str:
    name, data_type = field.name, field.dataType
    if isinstance(data_type, TimestampType):
        return f"string(unix_micros({name}))"
    if isinstance(data_type, DecimalType):
        return f"string(CAST({name} * {10**data_type.scale} AS DECIMAL(38, 0)))"
    if isinstance(data_type, DoubleType):
        return f"string(IF(abs({name}) <= 1e9, floor(10 * {name} + 0.5D), NULL))"
    return f"string({name})"


def compute_daily_fingerprints(events: DataFrame) -> DataFrame:
    """Compute a row count and an order-independent digest per UTC day of ``produced_at``.

    The digest is the sum of 60 bits of each row's SHA-256. The hash input is the row's values joined by
    ASCII unit separators: timestamps in microseconds, money in cents, scores in tenths, and null as NUL.
    """
    field_exprs = (
        f"coalesce({_canonical_string_sql(field)}, char(0))"
        for field in events.schema
        if field.name != "record_id"
    )
    row_hash = f"bigint(conv(left(sha2(concat_ws(char(31), {', '.join(field_exprs)}), 256), 15), 16, 10))"
    return events.groupBy(utc_day("produced_at").alias("day")).agg(
        *aliased_columns(
            row_count="count(*)", digest=f"sum(CAST({row_hash} AS DECIMAL(28, 0)))"
        )
    )
