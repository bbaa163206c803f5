"""Helpers for Spark sessions, working directories, caching and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder() -> SparkSession.Builder:
    """Return a builder with the project defaults. Master, memory and parallelism are left to the caller."""
    return (
        SparkSession.builder.appName("parceltide")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Legacy INT96 timestamps have no statistics, which prevents row group skipping on time filters.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Micro-batches repeat the same plans: cache generated code across query restarts and cut planning overhead.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def resolve_work_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if set, otherwise a unique directory path on shared cluster storage."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{_get_shared_root(spark).rstrip('/')}/parceltide/{job_name}-{uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parceltide-"))
    return sc.getCheckpointDir()


def durable(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint on shared storage, which survives executor loss."""
    sc = rows.sparkSession.sparkContext
    root = _get_shared_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order.

    The threads inherit the caller's job group, so stopping a query cancels their jobs too.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
