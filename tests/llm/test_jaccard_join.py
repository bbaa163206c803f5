"""Tests for the metric-space similarity join, checked against a brute-force all-pairs comparison."""

import random

import pytest

from parceltide.llm import jaccard_join
from parceltide.llm.frames import select_id_and_text
from parceltide.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from parceltide.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_random_words,
    generate_text,
    records,
    words,
)


def build_similarity_graph(texts, shingle_size, threshold_pct):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    return shingles, [
        [
            j
            for j, b in enumerate(shingles)
            if j != i and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(shingles)
    ]


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingles, adjacency = build_similarity_graph(texts, shingle_size, threshold_pct)
    roots = list(range(len(texts)))
    while roots != (
        next_roots := [
            min(roots[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        roots = next_roots
    return {
        i: (len(shingles[i]), roots[i], len(adjacency[i])) for i in range(len(texts))
    }


def generate_sliding_window_texts(rng, num_texts):
    """Return sliding windows over one text. Adjacent windows are near-duplicates; the first and last do not overlap."""
    tokens = words(rng, 60 + 3 * num_texts)
    return [" ".join(tokens[3 * step : 3 * step + 60]) for step in range(num_texts)]


def generate_varied_texts():
    rng = random.Random(4)
    base_text = generate_text(rng, 12)
    banner = generate_text(rng, 2)
    long_text = generate_text(rng, 2500)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_sliding_window_texts(rng, 70),
        *(replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(90)),
        *(f"{banner}\n{generate_text(rng, 1, rng.randint(1, 12))}" for _ in range(40)),
        *(
            long_text,
            replace_random_words(rng, long_text, 100),
            replace_random_words(rng, long_text, 2000),
        ),
        *(generate_text(rng, 5) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "region_sets"),
    [(4, 85, 256), (5, 80, 9), (2, 50, 30), (4, 100, 12)],
)
def test_clusters_and_link_counts_match_brute_force(spark, size, percent, region_sets):
    texts = generate_varied_texts()
    clusters_df = jaccard_groups(
        make_documents(spark, enumerate(texts)), size, percent, region_sets=region_sets
    )
    assert collect_by_id(
        clusters_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_clusters(texts, size, percent)


def test_clusters_are_unchanged_without_link_counting(spark):
    texts = generate_varied_texts()
    clusters_df = jaccard_groups(
        make_documents(spark, enumerate(texts)), count_links=False
    )
    expected = {
        doc_id: row[:2] for doc_id, row in brute_force_clusters(texts, 5, 80).items()
    }
    assert collect_by_id(clusters_df, "n_shingles", "component_id") == expected


def test_large_near_duplicate_cluster_is_resolved_without_splitting(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_split", None)
    rng = random.Random(8)
    text = generate_text(rng, 15)
    clusters_df = jaccard_groups(
        make_documents(
            spark,
            enumerate(
                [text, *(replace_random_words(rng, text, 1) for _ in range(5000))]
            ),
        )
    )
    assert set(collect_by_id(clusters_df, "component_id", "n_links").values()) == {
        (0, 5000)
    }


def test_split_prunes_distant_pairs_and_yields_each_similar_pair_once(spark):
    texts = generate_sliding_window_texts(random.Random(5), 120)
    shingles_df = shingle_sets(
        select_id_and_text(make_documents(spark, enumerate(texts))), 4
    )
    region_df = shingles_df.selectExpr(
        "'all' AS region", "0 AS side", "doc_id", "size", "1L AS copies"
    )
    rows = records(
        jaccard_join._split(
            jaccard_join._with_region_stats(region_df), shingles_df, 0.15, 10
        )
    )
    candidate_pairs = [
        (a["doc_id"], b["doc_id"])
        for a in rows
        for b in rows
        if a["region"] == b["region"]
        and a["doc_id"] != b["doc_id"]
        and (a["side"] == 0 or a["side"] != b["side"])
    ]
    assert len(candidate_pairs) == len(set(candidate_pairs)) < len(texts) ** 2 / 3
    assert {
        (i, j)
        for i, neighbours in enumerate(build_similarity_graph(texts, 4, 85)[1])
        for j in neighbours
    } <= set(candidate_pairs)


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(random.Random(6), 23)
    texts = [" ".join(tokens), " ".join(tokens[:20]), " ".join(tokens[4:])]
    assert collect_by_id(
        jaccard_groups(make_documents(spark, enumerate(texts)), 4, 85), "component_id"
    ) == {0: 0, 1: 0, 2: 2}


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rng = random.Random(7)
    text = generate_text(rng, 20)
    near_duplicate = replace_random_words(rng, text, 1)
    docs_df = make_documents(
        spark,
        [
            (5, text),
            (5, text),
            (6, near_duplicate),
            (6, near_duplicate),
            (7, ""),
            (8, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_by_id(
        deduped_df, "text"
    ) == {5: text, 7: "", 8: None, None: text}
