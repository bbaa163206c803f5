"""Tests for exact deduplication, checked against grouping directly by normalized text."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from parceltide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_chunks,
    find_collision_free_hash_bytes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    generate_text,
    records,
)

_RNG = random.Random(9)
_LONG_TEXT = generate_text(_RNG, 3000)
_TEXTS = [
    *EDGE_CASE_TEXTS,
    "é",
    "É",
    _LONG_TEXT,
    _LONG_TEXT.replace("a", "A"),
    _LONG_TEXT + " ",
    _LONG_TEXT[:-1],
    *[generate_text(_RNG, 20)] * 40,
]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_bytes": 32, "name_bytes": 1}],
    ids=["usual", "names that collide"],
)
def test_groups_duplicates_under_max_doc_id(spark, sizes):
    normalized_texts = [ascii_lower(text) for text in _TEXTS]
    expected = {}
    for doc_id, text in enumerate(normalized_texts):
        duplicate_ids = [
            other_id
            for other_id, other_text in enumerate(normalized_texts)
            if other_text == text
        ]
        expected[doc_id] = (
            duplicate_ids[-1],
            len(duplicate_ids),
            doc_id == duplicate_ids[-1],
            sha256(text.encode()).hexdigest(),
        )
    result_df = find_exact_duplicates(make_documents(spark, enumerate(_TEXTS)), **sizes)
    assert (
        collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_hash_width_grows_until_collision_free(spark):
    assert (
        find_collision_free_hash_bytes(make_documents(spark, [(1, _LONG_TEXT)]), 32, 1)
        == 4
    )


def test_insertion_changes_only_nearby_chunks():
    original_chunks, edited_chunks, uniform_chunks = split_chunks(
        pa.array([_LONG_TEXT, f"{_LONG_TEXT[:5000]}!{_LONG_TEXT[5000:]}", "x" * 9000]),
        256,
    )
    assert b"".join(original_chunks) == ascii_lower(_LONG_TEXT).encode()
    assert (
        len(original_chunks) > 100
        and len(set(edited_chunks) - set(original_chunks)) <= 3
    )
    assert (
        b"".join(uniform_chunks) == b"x" * 9000
        and max(map(len, uniform_chunks)) <= 1024
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (None, "a"), (3, "b")]
    )
    keep_flags = [
        (row["doc_id"], row["kept"])
        for row in records(find_exact_duplicates(docs_df))
        if row["group_size"] == 4
    ]
    assert sorted(keep_flags, key=str) == [
        (1, False),
        (2, True),
        (2, True),
        (None, False),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_by_id(
        deduped_df, "text"
    ) == {2: "A", 3: "b", None: "a"}
