"""Tests for substring deduplication, checked against a sequential sentence-by-sentence scan of the corpus."""

import random
import re
from itertools import accumulate, pairwise

from parceltide.llm.substring_dedup import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    records,
    words,
)


def brute_force_dedup(texts, rule):
    def is_eligible_span(window):
        num_words = sum(map(len, window))
        return num_words >= rule.enough_words or (
            len(window) >= rule.sentences and num_words >= rule.min_words
        )

    first_occurrences = {}
    results = {}
    edge_words = rule.edge_words
    for doc_id, text in enumerate(texts):
        sentences = [
            part.split() for part in re.split(r"\n|(?<=[.!?]) ", text) if part.split()
        ]
        bounds, tokens = [0, *accumulate(map(len, sentences))], text.split()
        spans = [
            (end - edge_words, end)
            for start, end in pairwise(bounds)
            if end - start > edge_words
        ]
        for first, start in enumerate(bounds):
            stops = [
                stop
                for stop in range(first + 1, len(bounds))
                if is_eligible_span(sentences[first:stop])
            ]
            minimal_stops = [
                stop
                for stop in stops
                if stop == stops[0] or not is_eligible_span(sentences[first + 1 : stop])
            ]
            spans += [(start, bounds[stop]) for stop in minimal_stops]
            if start + edge_words < (bounds[stops[0]] if stops else len(tokens) + 1):
                spans.append((start, start + edge_words))
        duplicate_positions = set()
        for start, end in sorted(spans):
            if first_occurrences.setdefault(
                tuple(tokens[start:end]), (doc_id, start)
            ) != (doc_id, start):
                duplicate_positions.update(range(start, end))
        for sentence_range in map(range, bounds, bounds[1:]):
            if len(duplicate_positions.intersection(sentence_range)) < min(
                len(sentence_range), edge_words // 2
            ):
                duplicate_positions.difference_update(sentence_range)
        remaining_words = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
        results[doc_id] = (remaining_words, len(sentences), len(duplicate_positions))
    return results


def test_span_removal_matches_brute_force(spark):
    rng = random.Random(6)
    sentences = [generate_text(rng, 1, length) for length in (1, 2, 5, 9, 14, 25, 45)]
    fragments = [
        sentence + separator
        for sentence in sentences
        for separator in ("  ", " ", "\n")
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(80)]
    actual = collect_by_id(
        remove_repeated_spans(make_documents(spark, enumerate(texts))),
        "text",
        "n_sentences",
        "words_removed",
    )
    assert {
        doc_id: (text.split(), *counts) for doc_id, (text, *counts) in actual.items()
    } == brute_force_dedup(texts, SpanRule())


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 2, 30)
    prefixes = [generate_text(rng, 4) for _ in range(30)]
    suffixes = [generate_text(rng, 900) for _ in range(30)]
    texts = [
        f"{prefix}\n{passage}\n{suffix}" for prefix, suffix in zip(prefixes, suffixes)
    ]
    expected = dict(
        enumerate(f"{prefix}\n{suffix}" for prefix, suffix in zip(prefixes, suffixes))
    ) | {0: texts[0]}
    assert (
        collect_by_id(
            remove_repeated_spans(make_documents(spark, enumerate(texts))), "text"
        )
        == expected
    )


def test_detects_fifty_word_duplicate_at_any_sentence_offset_and_keeps_unique_words(
    spark,
):
    rng, texts = random.Random(9), []
    for first_sentence_length in range(1, 50):
        passage = f"{generate_text(rng, 1, first_sentence_length)} {generate_text(rng, 1, 50 - first_sentence_length)[:-1]}"
        texts += [
            f"own{len(texts) + i} {passage} own{len(texts) + i}." for i in range(2)
        ]
    actual = collect_by_id(
        remove_repeated_spans(make_documents(spark, enumerate(texts))),
        "text",
        "words_removed",
    )
    assert all(
        text.count("own") == 2 and (words_removed >= 25) == doc_id % 2
        for doc_id, (text, words_removed) in actual.items()
    )


def test_detects_duplicate_passage_in_unpunctuated_text(spark):
    rng, texts = random.Random(10), []
    for length in [50] * 40 + [51, 80, 3000]:
        passage = words(rng, length)
        for _ in range(2):
            prefix, suffix = (
                [f"own{len(texts)}{side}{n}" for n in range(rng.randint(1, 90))]
                for side in "ab"
            )
            texts.append(" ".join([*prefix, *passage, *suffix]))
    actual = collect_by_id(
        remove_repeated_spans(make_documents(spark, enumerate(texts))),
        "text",
        "words_removed",
    )
    for doc_id, (text, words_removed) in actual.items():
        assert text.count("own") == texts[doc_id].count("own")
        if doc_id % 2:
            assert words_removed >= 25 and len(text.split()) - text.count("own") <= 50
        else:
            assert text == texts[doc_id]


def test_deduplicates_long_run_of_single_word(spark):
    actual = collect_by_id(
        remove_repeated_spans(
            make_documents(spark, [(1, "Start " + "again " * 5000 + "end")])
        ),
        "text",
    )
    assert (
        actual[1].startswith("Start again")
        and actual[1].endswith("end")
        and len(actual[1].split()) < 50
    )


def test_splits_sentences_at_quoted_and_full_width_punctuation(spark):
    shared_text = '他来了。她走了！"Who knows?" '
    docs_df = make_documents(
        spark, [(1, f"第一。{shared_text}x"), (2, f"第二。{shared_text}y")]
    )
    assert (
        collect_by_id(remove_repeated_spans(docs_df, SpanRule(min_words=1)), "text")[2]
        == "第二。 y"
    )


def test_edge_case_texts_are_unchanged(spark):
    texts = [*EDGE_CASE_TEXTS, " Yes.  No.\r\nMaybe. ", " Yes.  No.\r\nMaybe. "]
    cleaned_df = remove_repeated_spans(make_documents(spark, enumerate(texts)))
    assert collect_by_id(cleaned_df, "text", "words_removed") == {
        doc_id: (text or "", 0) for doc_id, text in enumerate(texts)
    }


def test_cleans_duplicate_rows_identically_and_skips_null_ids(spark):
    text = generate_text(random.Random(8), 5)
    rows = records(
        remove_repeated_spans(
            make_documents(
                spark, [(1, text), (1, text), (2, text), (2, text), (None, text)]
            )
        )
    )
    actual = sorted(((row["doc_id"], row["text"]) for row in rows), key=str)
    assert actual == [(1, text), (1, text), (2, ""), (2, ""), (None, text)]
