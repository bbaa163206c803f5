"""Tests that sequence packing round-trips losslessly and that the linear program reaches known optima."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parceltide.llm.cutting_stock import length_classes, plan_patterns, solve_relaxation
from parceltide.llm.packing import Vocabulary, assemble_sequences, pack_documents
from parceltide.llm.tokenizing import ID_TYPE, TextEncoder, WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    records,
)

_TEXT_FRAGMENTS = [
    *"aZ.,' \n\t7sÉéßí×àΣİ\u0301\u00a0\u0085\x1c\x00😀中",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text(max_size=9)
        | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_word_encoding_matches_full_text_encoding(word_encoder, texts):
    text_array = pa.array(texts, pa.string())
    for actual, expected in zip(
        word_encoder.encode(text_array), TextEncoder.encode(word_encoder, text_array)
    ):
        assert actual.tolist() == expected.tolist()


def test_plain_words_use_fast_path(word_encoder):
    assert word_encoder._encode_plain != word_encoder._encode_any


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    patterns, counts = solve_relaxation(sizes, 1000 * demands, 100)
    assert counts.sum() == pytest.approx(
        452_250, rel=5e-4
    ) and counts @ patterns == pytest.approx(1000 * demands)
    assert sum(count for _, count in plan_patterns(sizes, demands, 100)) in (453, 454)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_rounded_patterns_fit_capacity_and_meet_demand_exactly(length_counts):
    sizes, demands = length_classes(
        np.array([length_counts.get(length, 0) for length in range(41)]), 8
    )
    plan = plan_patterns(sizes, demands, 40)
    assert demands.sum() == sum(length_counts.values()) and all(
        pattern @ sizes <= 40 for pattern, _ in plan
    )
    assert np.all(sum(count * pattern for pattern, count in plan) == demands)


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_words):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 900),
        *(generate_text(rng, rng.randint(1, 12)) for _ in range(400)),
    ]
    segments_df = pack_documents(
        make_documents(spark, enumerate(texts)),
        Vocabulary(get_tokenizer_path(name), 1, by_words),
        256,
    )
    sequences = collect_by_id(
        assemble_sequences(segments_df, 256, pad_id=7), "ids", "n_tokens"
    )
    reconstructed = defaultdict(list)
    sequence_lengths = defaultdict(int)
    segments = records(segments_df)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        assert segment["start"] == len(reconstructed[segment["doc_id"]])
        token_ids = np.frombuffer(sequences[segment["sequence_id"]][0], ID_TYPE)
        reconstructed[segment["doc_id"]] += token_ids[segment["offset"] :][
            : segment["length"]
        ].tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert reconstructed == dict(enumerate(expected))
    assert all(
        segment["doc_tokens"] == len(expected[segment["doc_id"]])
        for segment in segments
    )
    assert sorted(sequences) == list(range(len(sequences))) and sum(
        sequence_lengths.values()
    ) > 0.985 * 256 * len(sequences)
    for token_ids, num_tokens in sequences.values():
        assert np.frombuffer(token_ids, ID_TYPE)[num_tokens:].tolist() == (
            [] if num_tokens.bit_count() == 1 else [7] * (256 - num_tokens)
        )


def test_splits_documents_just_over_half_sequence_length_to_avoid_padding(spark):
    rows = [(i % 200 or None, "the " * 140) for i in range(300)]
    segments = records(
        pack_documents(
            make_documents(spark, rows),
            Vocabulary(get_tokenizer_path("word_bpe_49k.json"), 1),
            256,
        )
    )
    assert sum(segment["length"] for segment in segments) == 300 * 141
    assert (
        len({segment["sequence_id"] for segment in segments}) <= 300 * 141 / 256 / 0.98
    )
