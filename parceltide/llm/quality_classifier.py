"""A document quality classifier based on random-indexing word vectors.

Every word has a fixed sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours over the whole corpus, so words used in similar contexts get similar
vectors. Word vectors are mean-pooled per document, and a small network maps the result to a probability.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.llm.frames import select_id_and_text
from parceltide.llm.network import Network, fit_network
from parceltide.llm.text import (
    LETTERS_OR_SYMBOLS,
    find_words,
    list_array,
    parent_indices,
    slice_ranges,
    slice_batches,
)

# Words are hashed to rows of a fixed-size embedding table: 16 MB in total for context and index vectors.
_ROWS, _DIMENSIONS = 1 << 15, 64
_SIGNS = (1, -1, 1, -1)
# Downweight the many weak embedding features relative to the three strong text statistics that follow them.
_FEATURE_SCALES = np.array([0.15] * (2 * _DIMENSIONS) + [1.0] * 3)


def _index_vector_dimensions() -> np.ndarray:
    """Return the dimension assigned to each entry of ``_SIGNS`` in each row's index vector."""
    return np.random.default_rng(0).integers(
        _DIMENSIONS, size=(len(_SIGNS), _ROWS), dtype=np.uint8
    )


def _hash_words_to_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, LETTERS_OR_SYMBOLS)
    return (words.hashes() % _ROWS).view(np.int64), words.bounds


def _context_sums(
    batches: Iterator[pa.RecordBatch], index_dims: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_ROWS * _DIMENSIONS, np.int64)
    for batch in slice_batches(batches):
        rows, bounds = _hash_words_to_rows(batch["text"])
        is_same_doc = np.diff(parent_indices(bounds)) == 0
        left = rows[:-1][is_same_doc]
        right = rows[1:][is_same_doc]
        for word, neighbour in ((left, right), (right, left)):
            for sign, dimensions in zip(_SIGNS, index_dims):
                np.add.at(sums, word * _DIMENSIONS + dimensions[neighbour], sign)
    sums = sums.reshape(_ROWS, _DIMENSIONS)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows}
        | {f"d{dim}": column for dim, column in enumerate(sums[nonzero_rows].T)}
    )


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build the embedding table, concatenating each row's normalised context and index vectors.

    Sums use integer arithmetic, so the result is independent of partitioning.
    """
    index_dims = _index_vector_dimensions()
    dim_columns = [f"d{dim}" for dim in range(_DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["row", *dim_columns])
    partial_sums = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(lambda batches: _context_sums(batches, index_dims), schema)
    )
    sums = (
        partial_sums.groupBy("row")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_columns))
        .toArrow()
    )
    vectors = np.zeros((_ROWS, 2, _DIMENSIONS), np.float32)
    for dim, name in enumerate(dim_columns):
        vectors[sums["row"].to_numpy(), 0, dim] = sums[name].to_numpy()
    for sign, dimensions in zip(_SIGNS, index_dims):
        vectors[np.arange(_ROWS), 1, dimensions] += sign
    vectors /= np.sqrt(np.maximum(np.einsum("rkd,rkd->rk", vectors, vectors), 1))[
        :, :, None
    ]
    return vectors.reshape(_ROWS, -1)


def extract_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector plus statistics lost in pooling: length, lexical diversity and repetition.

    The mean of a very short text is mostly noise, so it is shrunk towards zero.
    """
    features = np.zeros((len(texts), len(_FEATURE_SCALES)), np.float32)
    for batch_slice in slice_ranges(texts):
        rows, bounds = _hash_words_to_rows(texts[batch_slice])
        for doc_features, (start, end) in zip(
            features[batch_slice], pairwise(bounds.tolist())
        ):
            unique_rows, counts = np.unique(rows[start:end], return_counts=True)
            length = end - start
            repetition = ((counts @ counts - length) / (length + 4) ** 2) ** 0.5
            doc_features[:-3] = (
                counts.astype(np.float32) @ vectors[unique_rows] / (length + 4)
            )
            doc_features[-3:] = (
                np.log1p(length),
                (len(unique_rows) + 1) / (length + 1),
                repetition,
            )
    return features


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network trained on them. Every score is ``constant`` if ``network`` is ``None``."""

    vectors: Broadcast
    network: Network | None
    constant: float

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, computed over the full text. Null is scored as an empty string."""
        vectors, network = self.vectors, self.network
        if network is None:
            return F.lit(self.constant)

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(
                    extract_pooled_features(texts, vectors.value)
                ).round(9)
            )

        return predict_quality(text.cast("string"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> QualityModel:
    """Build word vectors from all of ``docs`` and train the network on up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. The sample consists of the documents with the smallest id
    hashes, and features come from the text only. Null ids and labels other than 0 and 1 are dropped.
    Labels are deduplicated by id, keeping the lowest. If the sample has only one class, the model
    always predicts it; if the sample is empty, every score is 1. Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    vectors = docs.sparkSession.sparkContext.broadcast(build_word_vectors(docs))
    sampled_labels = (
        labels.selectExpr("doc_id", "cast(quality AS int)")
        .filter("quality IN (0, 1)")
        .join(docs, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return list_array(
            extract_pooled_features(texts, vectors.value).ravel(),
            np.arange(len(texts) + 1) * len(_FEATURE_SCALES),
        )

    examples = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id").alias("draw"),
            "quality",
            extract_features("text").alias("features"),
        )
        .groupBy("draw", "quality")
        .agg(F.min("features").alias("features"))
    )
    model_rows = (
        examples.groupBy()
        .applyInArrow(_fit, "network binary, constant double")
        .collect()
    )
    if not model_rows:
        return QualityModel(vectors, None, 1.0)
    pickled_network, constant = model_rows[0]
    return QualityModel(
        vectors, pickled_network and Network(*pickle.loads(pickled_network)), constant
    )


def _fit(examples: pa.Table) -> pa.Table:
    """Train on the bounded sample in a single task, so only the model parameters are collected to the driver."""
    examples = examples.sort_by("draw")
    labels = examples["quality"].to_numpy()
    pickled_network = None
    if labels.min() < labels.max():
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(labels), -1)
        )
        pickled_network = pickle.dumps(
            tuple(fit_network(features, labels, _FEATURE_SCALES))
        )
    return pa.table(
        {
            "network": pa.array([pickled_network], pa.binary()),
            "constant": [labels.mean()],
        }
    )
