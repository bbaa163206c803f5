"""Tests for seeded alignment, checked against a brute-force alignment of every document and benchmark item."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parceltide.llm.alignment import GAP, MATCH, MISMATCH, align
from parceltide.llm.decontamination import (
    LeakRule,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    records,
    table,
    words,
)

_RNG = random.Random(5)
_BENCHMARK_ITEMS = [
    *(generate_text(_RNG, 4) for _ in range(6)),
    generate_text(_RNG, 20),
    "Yes",
    "",
    None,
]


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def benchmark(spark):
    return table(
        spark,
        "item_id long, text string",
        [*enumerate(_BENCHMARK_ITEMS), (0, _BENCHMARK_ITEMS[0])],
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(1, 3), min_size=1, max_size=12)] * 2)
def test_align_returns_optimal_score_and_matching_span(item, passage):
    (score,), (start,), (end,) = align(np.array(item), np.array([passage]))
    assert (
        score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500], ids=["one block", "several"])
def test_edited_copy_scores_match_full_alignment(spark, block_bytes):
    rng, rule = random.Random(6), LeakRule()
    tokens = _BENCHMARK_ITEMS[3].split()
    variants = [
        _BENCHMARK_ITEMS[0],
        _BENCHMARK_ITEMS[1].replace("a", "A").replace(" ", ",\n"),
        *(
            replace_random_words(rng, _BENCHMARK_ITEMS[2], num_edits)
            for num_edits in (2, 5, 8, 10, 25)
        ),
        " ".join([*tokens[:9], *words(rng, 4), *tokens[9:20], *tokens[23:]]),
        " ".join(_BENCHMARK_ITEMS[6].split()[50:80]),
        " ".join(_BENCHMARK_ITEMS[4].split()[:6]),
        " ".join(rng.sample(_BENCHMARK_ITEMS[5].split(), 36)),
    ]
    texts = [
        *(
            f"{generate_text(rng, 6)} {variant} {generate_text(rng, 6)}"
            for variant in variants
        ),
        *EDGE_CASE_TEXTS,
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(_BENCHMARK_ITEMS[:7]):
            item_words, doc_words = (
                re.findall(r"\w+", ascii_lower(value)) for value in (item, text)
            )
            score = smith_waterman(item_words, doc_words) / MATCH
            if score >= min(rule.min_score * len(item_words), rule.enough_words):
                expected[doc_id] = (item_id, score / len(item_words))
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)), benchmark(spark), rule, block_bytes
    )
    assert collect_by_id(leaks_df, "item_id", "score") == expected
    assert sorted(expected) == [0, 1, 2, 3, 4, 5, 7, 8]


def test_flags_item_at_end_of_long_text_and_item_in_most_documents(spark):
    rng = random.Random(7)
    frequent_text = replace_random_words(rng, _BENCHMARK_ITEMS[1], 6)
    texts = [
        f"{generate_text(rng, 5000)} {_BENCHMARK_ITEMS[0]}",
        "Yes, and more.",
        *[frequent_text] * 300,
    ]
    report_df = flag_contamination(
        make_documents(spark, enumerate(texts)), benchmark(spark)
    )
    actual = collect_by_id(report_df, "item_id", "first_word", "last_word")
    assert (actual.pop(0), actual.pop(1)) == ((0, 45_000, 45_035), (None, None, None))
    assert [item_id for item_id, _, _ in actual.values()] == [1] * 300


def test_short_item_requires_full_match(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "So: what is the capital of Peru?"),
            (2, "Tell me what is the capital of that firm."),
        ],
    )
    items_df = table(
        spark, "item_id long, text string", [(9, "What is the capital of Peru")]
    )
    assert collect_by_id(find_leaks(docs_df, items_df), "item_id") == {1: 9}


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = make_documents(
        spark,
        [
            (1, _BENCHMARK_ITEMS[0]),
            (1, _BENCHMARK_ITEMS[0]),
            (2, "Clean."),
            (3, None),
            (None, "No id."),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns and collect_by_id(clean_df, "text") == {
        2: "Clean.",
        3: None,
        None: "No id.",
    }
    assert drop_contaminated(docs_df, benchmark(spark).filter("false")).count() == 5


def test_broadcast_and_join_strategies_find_same_leaks(spark):
    rng = random.Random(11)
    questions = [generate_text(rng, 3) for _ in range(300)]
    items_df = table(
        spark,
        "item_id long, text string",
        [*enumerate([*questions, *EDGE_CASE_TEXTS]), (None, questions[1])],
    )
    texts = [
        f"{generate_text(rng, 5)} {replace_random_words(rng, questions[0], num_edits)} {generate_text(rng, 5)}"
        for num_edits in range(20)
    ]
    rows = [
        *enumerate(
            [" ".join(questions), generate_text(rng, 50), *texts, *EDGE_CASE_TEXTS]
        ),
        (None, texts[0]),
        (2, texts[0]),
    ]
    docs_df = make_documents(spark, rows)
    broadcast_leaks, join_leaks = (
        records(find_leaks(docs_df, items_df, broadcast_bytes=threshold))
        for threshold in (10**9, 0)
    )
    assert sorted(join_leaks, key=str) == sorted(broadcast_leaks, key=str)
    assert {leak["item_id"] for leak in join_leaks if leak["doc_id"] == 0} == {
        None,
        *range(300),
    }
    assert 1 not in {leak["doc_id"] for leak in join_leaks}
    assert find_leaks(make_documents(spark, []), items_df, broadcast_bytes=0).isEmpty()
