"""Helpers for building small test corpora. All texts, ids and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be bo da di fu ga ke li lo ma mi nu pa re ro sa ti to vu ña é".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size digest score kept count key host spans words length ids rule first block listed_id _cell".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "ONE",
    "İstanbul É ß K",
    "a\x00b \u00a0c\u2003d\x1ce",
    "😀 " * 9,
    "x" * 70_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 6))) for _ in range(count)]


def generate_text(
    rng: random.Random, num_sentences: int, sentence_length: int = 9
) -> str:
    """Generate random sentences of ``sentence_length`` words each."""
    return " ".join(
        " ".join(words(rng, sentence_length)).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of at most three partitions. The schema supports long, int and string columns."""
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = {
        name: arrow_types[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with the conflicting columns added."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or tuples of several, into a dict keyed by the first column of ``df``, which must be unique."""
    rows = records(df)
    values_by_id = {
        row[df.columns[0]]: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return (
        values_by_id
        if len(columns) > 1
        else {key: value for key, (value,) in values_by_id.items()}
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").encode().lower().decode()
