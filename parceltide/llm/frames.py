"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.operators.broadcast import literal_rows
from parceltide.session import durable

# Maximum number of document ids to broadcast (8 MB).
BROADCAST_IDS = 1_000_000
# Broadcast ids are packed into this many arrays. With one row per id, Spark's hash table is several times their size.
_ID_BUCKETS = 4096

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1_900_000
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string.

    Also caps the session's Arrow batches at about 2 MB unless a limit is already set. A batch of ten
    thousand documents takes tens of megabytes, and the executor holds several copies of it off-heap.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, clean up its shuffle files immediately, and drop its size estimate."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting when it is created.
        df = df.select("*")
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)
    return _drop_size_estimate(durable(df))


def _drop_size_estimate(checkpoint: DataFrame) -> DataFrame:
    """Return the same rows without a size estimate. Adaptive execution still plans joins from runtime statistics.

    A checkpoint inherits its plan's estimate, which for a join is the arbitrary-precision product of both sides.
    In a loop, the number of digits multiplies with each iteration until the estimate exhausts the driver's heap.
    """
    spark = checkpoint.sparkSession
    jdf = checkpoint._jdf
    # Equivalent to createDataFrame(checkpoint.rdd, checkpoint.schema), without serializing rows through Python.
    new_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(new_jdf, spark)


def _id_bucket(doc_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(_ID_BUCKETS))


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = settled(ids.select(F.col("doc_id").cast("long").alias("listed_id")))
    doc_id = docs["doc_id"].cast("long")
    if ids.count() > BROADCAST_IDS:
        return docs.join(ids, doc_id == ids["listed_id"], how)
    buckets = ids.groupBy(_id_bucket("listed_id").alias("bucket")).agg(
        F.collect_set("listed_id").alias("listed_ids")
    )
    join_condition = (_id_bucket(doc_id) == buckets["bucket"]) & F.array_contains(
        buckets["listed_ids"], doc_id
    )
    return docs.join(F.broadcast(buckets), join_condition, how)


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Shuffles ``docs`` only if ``ids`` is too large to broadcast."""
    return _filter_by_ids(docs, ids, "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``ids``, the complement of :func:`only`."""
    return _filter_by_ids(docs, ids, "left_anti")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply ``decisions`` (``doc_id``, ``kept``, ``n_rows``): drop ids that are not kept and deduplicate the rest.

    Only rows with duplicate ids are shuffled for deduplication.
    """
    affected = settled(decisions.filter("NOT kept OR n_rows > 1"))
    unchanged = without(docs, affected)
    duplicates = affected.filter("kept")
    return (
        unchanged
        if duplicates.isEmpty()
        else unchanged.union(only(docs, duplicates).dropDuplicates(["doc_id"]))
    )


def number_rows(
    df: DataFrame, key: str, counts: Mapping[int, int], order_cols: list[str], name: str
) -> DataFrame:
    """Add column ``name`` with consecutive zero-based row numbers within each integer ``key``.

    ``counts`` holds the number of rows per key. A key with n rows is split into about sqrt(n) buckets
    by the hash of ``order_cols``, so neither the sort within a bucket nor the running total across buckets
    handles more than about sqrt(n) rows. The numbering depends only on the data, not on its partitioning.
    """
    sizes = literal_rows(
        df.sparkSession,
        list(counts.items()),
        StructType().add(key, "long").add("_rows", "long"),
    )
    bucket = F.pmod(F.xxhash64(*order_cols), F.ceil(F.sqrt("_rows")))
    bucketed = df.join(F.broadcast(sizes), key).withColumn("_cell", bucket)
    cumsum = F.sum("count").over(Window.partitionBy(key).orderBy("_cell"))
    offsets = (
        bucketed.groupBy(key, "_cell")
        .count()
        .select(key, "_cell", (cumsum - F.col("count")).alias("_earlier"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key, "_cell").orderBy(*order_cols)) - 1
    )
    numbered = bucketed.join(offsets, [key, "_cell"]).withColumn(
        name, F.col("_earlier") + index_in_bucket
    )
    return numbered.select(*df.columns, name)
