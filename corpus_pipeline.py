"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last only filter rows and preserve every input column, regardless of its name.
Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from parceltide.llm.decontamination import drop_contaminated
from parceltide.llm.exact_dedup import drop_exact_duplicates
from parceltide.llm.jaccard_join import drop_near_duplicates
from parceltide.llm.queries import QUALITY_THRESHOLD, packed_layout, quality_score
from parceltide.session import resolve_work_dir
from parceltide.sources.datasets import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labels table. Scores depend only on the text."""
    return docs.filter(
        quality_score(docs, read_table(spark, sf_dir, "labels")) >= QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates by text, keeping the row with the largest id. Rows with a null id are retained."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Texts are linked at 80% Jaccard similarity of their five-word shingles. Rows with a null id are retained.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document that contains a benchmark item. Rows with a null id are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document segment."""
    return packed_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table. Each stage writes a new Parquet directory that the next one reads."""
    work_dir = resolve_work_dir(spark, "corpus", out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
