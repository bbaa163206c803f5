"""Detect license text in documents using n-gram matching and diagonal voting.

Document word n-grams are joined to template n-grams by hash. An exact copy of a template has all its
matches on one diagonal (document position minus template position); an inserted or deleted word
shifts later matches to an adjacent one. Matches are grouped by diagonal, nearby diagonals are merged
into bands, and each band is verified by its in-order coverage of the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.llm.frames import ascii_lower, select_id_and_text
from parceltide.llm.license_templates import TEMPLATES, Template
from parceltide.operators.broadcast import literal_rows
from parceltide.operators.joins import join_null_safe
from parceltide.session import durable

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_MAX_DRIFT = 8
_MAX_TEMPLATE_GRAMS = 500_000


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(f"[^{_SEPARATORS}]+", template.text.encode().lower().decode())


def _template_grams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = _tokenize_template(template)
        size = min(ngram_size, len(words))
        rows += [
            (template_id, pos, " ".join(words[pos : pos + size]))
            for pos in range(len(words) - size + 1)
        ]
    ngrams = literal_rows(
        spark, rows, StructType.fromDDL("template int, place int, wording string")
    )
    ngrams = ngrams.withColumn("wanted", F.xxhash64(F.split("wording", " ")))
    return F.broadcast(ngrams) if len(rows) <= _MAX_TEMPLATE_GRAMS else ngrams


def _template_metadata(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        length = len(_tokenize_template(template))
        drift = 0 if template.min_score >= 1 else min(_MAX_DRIFT, length // 4)
        rows.append(
            (
                template_id,
                template.label,
                length,
                min(ngram_size, length),
                drift,
                float(template.min_score),
            )
        )
    schema = StructType.fromDDL(
        "template int, label string, length int, width int, drift int, min_score double"
    )
    return literal_rows(spark, rows, schema)


def _find_ngram_matches(
    docs: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return n-gram matches with their positions in the document (``word``) and the ``template`` (``place``).

    Position 0 is always included, so documents without matches are retained.
    """
    sizes = sorted(
        {min(ngram_size, len(_tokenize_template(template))) for template in templates}
    )
    words = F.array_remove(F.split(ascii_lower("text"), f"[{_SEPARATORS}]+"), "")
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(sizes[-1])
    ]
    word_cols = [f"run.w{offset}" for offset in range(sizes[-1])]
    ngrams = (
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .select(
            *_DOCUMENT_KEY,
            F.size("words").alias("n_words"),
            F.arrays_zip(*shifted).alias("runs"),
        )
        .select(
            *_DOCUMENT_KEY, "n_words", F.posexplode_outer("runs").alias("word", "run")
        )
        .select(
            "*",
            F.posexplode(
                F.array(*(F.xxhash64(*word_cols[:size]) for size in sizes))
            ).alias("kind", "hash"),
        )
    )
    ngram_text = F.array(*(F.concat_ws(" ", *word_cols[:size]) for size in sizes))[
        F.col("kind")
    ]
    # Join on the hash and compare the text to rule out collisions. A range predicate keeps it out of the join key.
    join_condition = (F.col("hash") == F.col("wanted")) & ngram_text.between(
        F.col("wording"), F.col("wording")
    )
    return (
        ngrams.join(
            _template_grams(docs.sparkSession, templates, ngram_size),
            join_condition,
            "left",
        )
        .filter("template IS NOT NULL OR coalesce(word, 0) = 0")
        .select(*_DOCUMENT_KEY, "n_words", "word", "template", "place")
    )


def _covered_words_sql(positions: str) -> str:
    """Build SQL that counts the template words covered by the n-grams at ``positions``, skipping out-of-order ones."""
    merge_expr = (
        "if(place + width > seen.reach, "
        "named_struct('reach', place + width, 'words', seen.words + least(width, place + width - seen.reach)), seen)"
    )
    return f"aggregate({positions}, named_struct('reach', 0, 'words', 0), (seen, place) -> {merge_expr}).words"


def _verified_spans(matches: DataFrame, template_metadata: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift"), F.lit(True)
    )
    diagonals = (
        matches.groupBy(*_DOCUMENT_KEY, "template", F.expr("word - place AS diagonal"))
        .agg(F.sort_array(F.collect_set("place")).alias("votes"))
        .join(template_metadata, "template")
        .withColumn("band", F.count_if(is_band_start).over(window))
    )
    match_positions = F.expr(
        "transform(votes, place -> struct(diagonal + place AS word, place AS place))"
    )
    bands = diagonals.groupBy(*_DOCUMENT_KEY, "band", *template_metadata.columns).agg(
        F.sort_array(F.flatten(F.collect_list(match_positions))).alias("votes"),
        F.expr(f"max({_covered_words_sql('votes')}) AS best_diagonal"),
    )
    return bands.selectExpr(
        *_DOCUMENT_KEY,
        "cast(votes[0].word AS long) AS first_word",
        "cast(element_at(votes, -1).word + width - 1 AS long) AS last_word",
        "template",
        "label",
        f"greatest({_covered_words_sql('votes.place')}, best_diagonal) / length AS score",
        "min_score",
    ).filter("score >= min_score")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Scan for license text and return one row per document: ``doc_id``, ``n_words`` and sorted ``spans``.

    Each span has ``first_word``, ``last_word``, the ``template`` index, its ``label`` and a ``score``, the
    fraction of template words matched. Words are runs of ASCII alphanumerics and non-ASCII characters,
    indexed from 0, with A-Z lowercased. Spans from different templates may overlap.

    Null text is treated as empty. Duplicate rows produce one row, null ids are preserved, extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not templates or not all(map(_tokenize_template, templates)):
        raise ValueError("There must be a template, and each must have a word.")
    matches = durable(
        _find_ngram_matches(select_id_and_text(docs), templates, ngram_size)
    )
    span = F.struct("first_word", "last_word", "template", "label", "score")
    spans_by_doc = (
        _verified_spans(
            matches.filter("template IS NOT NULL"),
            _template_metadata(docs.sparkSession, templates, ngram_size),
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    word_counts = matches.select(*_DOCUMENT_KEY, "n_words").distinct()
    return join_null_safe(word_counts, spans_by_doc, _DOCUMENT_KEY, "left").selectExpr(
        "doc_id", "cast(n_words AS long)", "coalesce(spans, array()) AS spans"
    )
