"""Jobs that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.llm.decontamination import flag_contamination
from parceltide.llm.exact_dedup import find_exact_duplicates
from parceltide.llm.html_extraction import extract_main_text
from parceltide.llm.jaccard_join import jaccard_groups
from parceltide.llm.license_scan import scan_licenses
from parceltide.llm.license_templates import BASE_PHRASES
from parceltide.llm.packing import Vocabulary, assemble_sequences, pack_documents
from parceltide.llm.quality_classifier import fit_quality_model
from parceltide.llm.sharding import SlotMapStore, assign_shards
from parceltide.llm.substring_dedup import remove_repeated_spans
from parceltide.llm.url_filter import apply_url_rules
from parceltide.operators.broadcast import literal_rows
from parceltide.session import resolve_work_dir
from parceltide.sources.datasets import read_table, read_tables

QUALITY_THRESHOLD = 0.7
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Selects the 25% of documents whose labels are held out of training.
_HOLDOUT_PREDICATE = (
    "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2, false)"
)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing template content and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and highest match score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(base) AS long) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.score), 0) AS score",
    )


def _vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=1, by_words=True)


def packed_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each chunk of ``docs`` in 2,048-token sequences, with a checksum instead of token ids."""
    return pack_documents(
        docs, _vocabulary(tokenizer_dir), carry={"ids_crc32": F.crc32("ids")}
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build padded sequences of token ids, ready for training."""
    return assemble_sequences(
        pack_documents(
            read_table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir)
        )
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences with little padding and return the layout."""
    return packed_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by at least 85% Jaccard similarity on four-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), words=4, percent=85
    ).drop("n_rows")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with an exact or fuzzy match to a benchmark item, reporting the item and its position."""
    return flag_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans within and across documents, keeping the first occurrence."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("has_repeats", F.col("words_removed") > 0)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule to each page's URL. Unmatched URLs are allowed."""
    rules = literal_rows(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def sharding(
    spark: SparkSession, data_dir: str, shards: int = 40, out_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size, updating the slot map in ``out_dir`` if one exists."""
    store = SlotMapStore(spark, resolve_work_dir(spark, "slot-map", out_dir))
    return assign_shards(
        read_table(spark, data_dir, "documents"), store, shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "cast(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id and the size of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model on ``docs``, excluding held-out labels, and return a column that scores ``text``."""
    return fit_quality_model(docs, labels.filter(f"NOT {_HOLDOUT_PREDICATE}")).score(
        F.col("text")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = docs.select(
        "doc_id",
        F.expr(_HOLDOUT_PREDICATE).alias("held_out"),
        quality_score(docs, labels).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
