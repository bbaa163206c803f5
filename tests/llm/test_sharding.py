"""Tests for shard balance, assignment stability and slot map versioning."""

import random
import zlib
from collections import Counter

import pytest

from parceltide.llm.sharding import SlotMapStore, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    records,
)


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, tmp_path / "maps")


@pytest.fixture
def docs(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, rng.randint(1, 9)) for _ in range(2000)]
    return make_documents(
        spark, enumerate([*texts, *texts[:50], *[generate_text(rng, 5)] * 1000])
    )


def assert_balanced(rows, num_shards):
    shard_bytes = Counter()
    row_counts = Counter(row["shard"] for row in rows)
    for row in rows:
        shard_bytes[row["shard"]] += row["size"]
    assert sorted(shard_bytes) == list(range(num_shards)) and max(
        shard_bytes.values()
    ) < 1.02 * min(shard_bytes.values())
    expected_positions = [
        (shard, position)
        for shard in range(num_shards)
        for position in range(row_counts[shard])
    ]
    assert sorted((row["shard"], row["position"]) for row in rows) == expected_positions


def test_shards_are_balanced_despite_data_skew(docs, store):
    rows = records(assign_shards(docs, store, 10))
    assert_balanced(rows, 10)
    shard_by_id = {row["doc_id"]: row["shard"] for row in rows}
    assert len(shard_by_id) == 3050 and all(
        shard_by_id[doc_id] == shard_by_id[2000 + doc_id] for doc_id in range(50)
    )


def test_rebalancing_updates_slot_map_with_minimal_data_movement(docs, store):
    initial_assignments = collect_by_id(
        assign_shards(docs, store, 10), "shard", "position"
    )
    assert (
        collect_by_id(
            assign_shards(docs.repartition(5), store, 10), "shard", "position"
        )
        == initial_assignments
    )
    assert store.versions() == [1]
    rebalanced_rows = records(assign_shards(docs, store, 11))
    assert_balanced(rebalanced_rows, 11)
    moved_bytes = sum(
        row["size"]
        for row in rebalanced_rows
        if row["shard"] != initial_assignments[row["doc_id"]][0]
    )
    assert moved_bytes < 1.2 * sum(row["size"] for row in rebalanced_rows) / 11
    assert_balanced(records(assign_shards(docs, store, 4)), 4)
    assert [store.load(version).shards for version in store.versions()] == [10, 11, 4]


def test_written_shards_match_stored_slot_map(spark, docs, store, tmp_path):
    shard_by_id = collect_by_id(assign_shards(docs, store, 5), "shard")
    write_shards(docs, store.load(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_id(written_df, "shard") == shard_by_id and collect_by_id(
        written_df, "text"
    ) == collect_by_id(docs, "text")


def test_assigns_all_edge_case_and_duplicate_rows(spark, store):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "No id")]
    assigned_rows = records(assign_shards(make_documents(spark, rows), store, 3))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(content) + 16, zlib.crc32(content))
        for doc_id, content in encoded_rows
    )
    assert (
        Counter(
            (row["doc_id"], row["size"], row["text_crc32"]) for row in assigned_rows
        )
        == expected
    )
    assert len({(row["shard"], row["position"]) for row in assigned_rows}) == len(rows)
