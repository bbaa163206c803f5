"""Tests for license matching by diagonal voting, checked against a brute-force scan of every position."""

import random
import re
from operator import itemgetter

from parceltide.llm.license_scan import scan_licenses
from parceltide.llm.license_templates import LICENSE_NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    generate_text,
)

_MIT_TEMPLATE = next(
    template for template in LICENSE_NOTICES if template.label == "mit"
)


def test_finds_all_exact_phrase_matches_including_overlaps(spark):
    rng = random.Random(2)
    phrases = ["cc", "cc by", "cc by cc", "by cc by cc by", "cc cc cc cc"]
    texts = [
        "".join(rng.choices(["CC ", "cc-", "By\n", "by, ", "ccé ", "_"], k=60))
        for _ in range(40)
    ] + EDGE_CASE_TEXTS
    expected = {}
    for index, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (i, p)
            for i in range(len(words))
            for p in phrases
            if words[i : i + len(p.split())] == p.split()
        ]
        expected[index] = (len(words), matches)
    scanned_df = scan_licenses(
        make_documents(spark, enumerate(texts)),
        [Template(phrase, phrase) for phrase in phrases],
    )
    actual = collect_by_id(scanned_df, "n_words", "spans")
    assert {
        doc_id: (n, [(s["first_word"], s["label"]) for s in spans])
        for doc_id, (n, spans) in actual.items()
    } == expected


def test_merges_adjacent_diagonals_into_one_span_for_edited_notice(spark):
    rng = random.Random(3)
    tokens = _MIT_TEMPLATE.text.split()
    notices = [
        tokens,
        [*tokens[:9], "and", "gladly", *tokens[9:18], *tokens[19:]],
        [*tokens[:14], generate_text(rng, 9), *tokens[14:]],
        [*tokens[20:], *tokens[10:20], *tokens[:10]],
    ]
    texts = [f"{generate_text(rng, 3000)} {' '.join(notice)}" for notice in notices]
    spans_by_id = collect_by_id(
        scan_licenses(make_documents(spark, enumerate(texts))), "spans"
    )
    get_fields = itemgetter("label", "first_word", "last_word", "score")
    actual = {
        doc_id: list(map(get_fields, spans)) for doc_id, spans in spans_by_id.items()
    }
    num_words = len(tokens)
    exact_span = ("mit", 27_000, 26_999 + num_words, 1.0)
    edited_span = ("mit", 27_000, 27_000 + num_words, (num_words - 1) / num_words)
    assert actual == {0: [exact_span], 1: [edited_span], 2: [], 3: []}


def test_deduplicates_rows_and_keeps_null_id(spark):
    docs_df = make_documents(
        spark,
        [(1, "CC BY-SA 4.0"), (1, "CC BY-SA 4.0"), (None, "All rights reserved.")],
    )
    labels = {
        doc_id: [span["label"] for span in spans]
        for doc_id, spans in collect_by_id(scan_licenses(docs_df), "spans").items()
    }
    assert labels == {1: ["cc-by", "cc-by-sa"], None: ["reserved"]}
