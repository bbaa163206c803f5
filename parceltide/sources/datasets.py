"""Batch reads and writes for a directory containing one ``<name>.parquet`` per table."""

from collections.abc import Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parceltide.domain import TOPICS
from parceltide.functions.expressions import content_digest_sql
from parceltide.operators.events import stack_tables
from parceltide.schemas import TABLE_SCHEMAS
from parceltide.session import run_concurrently
from parceltide.sources.files import Folder


class StaleOutput(ValueError):
    """Existing output was produced from different input or options and will not be reused or overwritten."""


def require_same_rows(stored_df: DataFrame, expected_df: DataFrame, path: str) -> None:
    """Raise :class:`StaleOutput` if the stored and expected rows have different content digests."""
    if (
        len(
            {
                df.selectExpr(content_digest_sql(df.columns)).first()[0]
                for df in (stored_df, expected_df)
            }
        )
        > 1
    ):
        raise StaleOutput(
            f"{path} was written from other input or options. Use a new folder."
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TOPICS
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to the four event tables."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_log(
    spark: SparkSession, data_dir: str, topics: Iterable[str] = TOPICS
) -> DataFrame:
    """Union the event tables into one log, with a ``topic`` column identifying each row's source."""
    return stack_tables(read_tables_by_name(spark, data_dir, topics))


def read_columns(
    spark: SparkSession,
    data_dir: str,
    columns_by_table: Mapping[str, Sequence[str]],
    *common_columns: str,
) -> dict[str, DataFrame]:
    """Read each table, selecting ``common_columns`` plus its entry in ``columns_by_table``."""
    return {
        name: read_table(spark, data_dir, name).selectExpr(
            *dict.fromkeys([*common_columns, *table_columns])
        )
        for name, table_columns in columns_by_table.items()
    }


def write_tables(
    spark: SparkSession, out_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write tables concurrently to ``out_dir`` in the ``data_dir`` layout and read them back.

    Existing tables are never overwritten. A table completed by an earlier run is reused if its rows
    match; otherwise :class:`StaleOutput` is raised.
    """
    target = Folder(spark, out_dir)

    def write_table(name: str) -> DataFrame:
        path = f"{target.path}/{name}.parquet"
        if target.has(f"{name}.parquet"):
            require_same_rows(spark.read.parquet(path), tables[name], path)
        else:
            temp_name = f"_draft-{uuid4().hex}"
            tables[name].write.parquet(f"{target.path}/{temp_name}")
            target.move(temp_name, f"{name}.parquet")
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))
