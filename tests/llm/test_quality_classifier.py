"""Tests for the quality classifier on held-out texts. Low-quality examples are synthetic, corrupted prose."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parceltide.llm import queries
from parceltide.llm.network import fit_temperature
from parceltide.llm.quality_classifier import fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    words,
)

_LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(num_texts):
    rng = random.Random(10)

    def generate_low_quality_text():
        tokens = words(rng, rng.randint(30, 150))
        return rng.choice(
            [" | ".join(tokens), "?! ".join(tokens), " ".join(tokens[:2] * len(tokens))]
        )

    return [
        (
            (generate_text(rng, rng.randint(3, 20)), 1)
            if rng.random() < 0.7
            else (generate_low_quality_text(), 0)
        )
        for _ in range(num_texts)
    ]


def collect_scores(docs_df, score_col):
    return collect_by_id(docs_df.select("doc_id", score_col.alias("score")), "score")


def test_model_trained_on_bounded_sample_classifies_unseen_texts(spark):
    texts, labels = zip(*generate_labelled_texts(900))
    docs_df = make_documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[0])]
    )
    labels_df = table(
        spark,
        _LABELS_SCHEMA,
        [*enumerate(labels[:600]), (0, labels[0]), (None, 0), (601, None), (602, 7)],
    )
    scores = collect_scores(
        docs_df,
        fit_quality_model(docs_df.union(docs_df), labels_df, max_examples=400).score(
            F.col("text")
        ),
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == labels[doc_id] for doc_id in range(600, 900)]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[900] == scores[901] and scores[None] == scores[0]


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    texts, labels = zip(*generate_labelled_texts(200))
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = table(spark, _LABELS_SCHEMA, enumerate(labels))
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    baseline_score = queries.quality_score(docs_df, labels_df)
    perturbed_score = queries.quality_score(docs_df.repartition(7), flipped_labels_df)
    assert collect_scores(docs_df, baseline_score) == collect_scores(
        docs_df, perturbed_score
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (9, 0)], 1.0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    docs_df = make_documents(spark, [(1, "One."), (2, None)])
    model = fit_quality_model(docs_df, table(spark, _LABELS_SCHEMA, known))
    assert collect_scores(docs_df, model.score(F.col("text"))) == {1: score, 2: score}


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)
