"""Tests for the text, hashing, row numbering, ID filtering and connected components helpers."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parceltide.llm import frames, text
from parceltide.llm.components import connected_components
from tests.llm.corpus import collect_by_id, make_documents, records, table

_TEXTS_STRATEGY = st.lists(st.none() | st.text("aAb é\0\n\t.", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(_TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    word_spans = text.find_words(
        pa.array(["skipped", *texts], pa.string())[1:], text.NON_WHITESPACE
    )
    hashes, bounds = text.ngram_hashes(
        word_spans.hashes(), word_spans.bounds, ngram_size
    )
    tokenized = [(value or "").encode().lower().split() for value in texts]
    ngrams_by_doc = [
        [
            tuple(tokens[i : i + ngram_size])
            for i in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    all_ngrams = [ngram for ngrams in ngrams_by_doc for ngram in ngrams]
    assert (
        bounds.tolist()
        == text.to_bounds([len(ngrams) for ngrams in ngrams_by_doc]).tolist()
    )
    assert (
        len(set(all_ngrams))
        == len(set(hashes.tolist()))
        == len(set(zip(all_ngrams, hashes.tolist())))
    )


@settings(deadline=None, database=None)
@given(_TEXTS_STRATEGY)
def test_slice_ranges_cover_each_text_once(texts):
    assert [
        value
        for batch_slice in text.slice_ranges(pa.array(texts, pa.string()), 16)
        for value in texts[batch_slice]
    ] == texts


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 400), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (-3, 4),
        (4, -3),
    ]
    expected = {
        node: min(component)
        for component in (chain, [999, *range(500, 900)], [-3, 4])
        for node in sorted(component)[1:]
    }
    assert (
        collect_by_id(
            connected_components(table(spark, "a long, b long", edges)), "root"
        )
        == expected
    )


def test_connected_components_plan_size_estimate_stays_bounded(spark):
    components_df = connected_components(
        table(spark, "a long, b long", [(node, node + 1) for node in range(12)])
    )
    assert collect_by_id(components_df, "root") == dict.fromkeys(range(1, 13), 0)
    estimate_bits = (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
        .bit_length()
    )
    assert estimate_bits <= 64


def test_row_numbers_are_contiguous_with_duplicate_rows(spark):
    rows = [(1, i % 300) for i in range(900)] + [(2, None), (2, None), (3, 5)]
    counts = Counter(key for key, _ in rows)
    numbered_rows = records(
        frames.number_rows(
            table(spark, "key long, id long", rows), "key", counts, ["id"], "number"
        )
    )
    assert sorted((row["key"], row["number"]) for row in numbered_rows) == [
        (k, n) for k in counts for n in range(counts[k])
    ]


def test_anti_join_skips_broadcast_above_id_threshold(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_IDS", 1)
    docs_df = make_documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    remaining_df = frames.without(docs_df, docs_df.filter("doc_id < 3"))
    assert collect_by_id(remaining_df, "text") == {3: "c", None: "d"}
    assert (
        "Broadcast" not in remaining_df._jdf.queryExecution().executedPlan().toString()
    )


def test_id_broadcast_has_low_size_overhead(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.codegen.wholeStage": "false"}
    )
    docs_df = spark.range(frames.BROADCAST_IDS + 3).selectExpr(
        "xxhash64(id) AS doc_id", "id"
    )
    remaining_df = frames.without(docs_df, docs_df.filter("id >= 3"))
    assert sorted(row["id"] for row in remaining_df.collect()) == [0, 1, 2]
    broadcast_bytes = (
        remaining_df._jdf.queryExecution()
        .executedPlan()
        .right()
        .metrics()
        .apply("dataSize")
        .value()
    )
    assert 0 < broadcast_bytes < 10 * frames.BROADCAST_IDS


@pytest.mark.parametrize(
    ("most", "kind"), [(1, "long"), (100, "long"), (100, "int"), (100, "string")]
)
def test_semi_and_anti_joins_handle_duplicate_and_null_ids(
    spark, monkeypatch, most, kind
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", most)
    docs_df = make_documents(
        spark, [(-1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "d"), (None, "e")]
    )
    docs_df = docs_df.withColumn("doc_id", docs_df["doc_id"].cast(kind))
    ids_df = table(spark, "doc_id long", [(-1,), (2,), (2,), (None,), (9,)])
    for filter_fn, expected_texts in ((frames.only, "abc"), (frames.without, "dde")):
        filtered_df = filter_fn(docs_df, ids_df)
        assert filtered_df.schema == docs_df.schema and sorted(
            row["text"] for row in records(filtered_df)
        ) == list(expected_texts)
