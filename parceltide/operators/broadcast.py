"""Helpers for collecting and broadcasting small DataFrames, guarded by a row count limit."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of rows to broadcast; a few megabytes for a narrow DataFrame.
BROADCAST_ROWS = 100_000
# Maximum number of individual values to push down to a file scan.
MAX_PUSHDOWN_VALUES = 256


def collect_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> pa.Table | None:
    """Collect a narrow DataFrame as an Arrow table, or return ``None`` if it exceeds ``max_rows`` rows."""
    collected = df.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def broadcast_collected(df: DataFrame, collected: pa.Table | None) -> DataFrame:
    """Mark the :func:`collect_if_small` result for broadcast, or return ``df`` unchanged if it is ``None``."""
    return (
        df
        if collected is None
        else F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and mark it for broadcast, unless it exceeds ``max_rows``.

    Spark only knows an aggregate's size after it has started to shuffle the other side of the
    join. Checking first avoids that shuffle. Larger DataFrames are returned unchanged.
    """
    return broadcast_collected(df, collect_if_small(df, max_rows))


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, with known size statistics and no need for a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_min_timestamp(df: DataFrame, timestamp_col: str) -> int | None:
    """Eagerly compute a timestamp column's minimum in epoch microseconds, or ``None`` if it has no values."""
    return df.selectExpr(f"unix_micros(min({timestamp_col}))").first()[0]


def equals_any_sql(column: str, literals: Sequence[str]) -> str:
    """Build a SQL predicate matching any of ``literals``, as a balanced ``OR`` tree of equalities.

    Parquet skips pages using each equality, but uses only the minimum and maximum of an ``IN`` list.
    """
    if len(literals) < 2:
        return f"{column} = {literals[0]}" if literals else "false"
    mid = len(literals) // 2
    return f"({equals_any_sql(column, literals[:mid])} OR {equals_any_sql(column, literals[mid:])})"
