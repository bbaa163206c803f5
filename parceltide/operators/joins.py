"""Null-safe and skew-tolerant join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.functions.expressions import all_not_null_sql


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    if how == "full":
        joined = joined.withColumns(
            {
                key: F.expr(f"coalesce({key}, {alias})")
                for key, alias in right_aliases.items()
            }
        )
    return joined.drop(*right_aliases.values())


def lookup(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a per-key summary. Null keys never match.

    A regular join would run in the same stage as the summary's final aggregation, where adaptive
    query execution cannot split skewed partitions. The null-safe condition forces the join into
    its own stage, so a hot key or a large number of null keys can be spread across tasks.
    """
    return join_null_safe(df, summary.filter(all_not_null_sql(*keys)), keys, how)
