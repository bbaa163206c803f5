"""Build shingle sets and group them into candidate components such that no Jaccard match spans two components."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parceltide.llm.components import connected_components
from parceltide.llm.frames import settled
from parceltide.llm.text import (
    NON_WHITESPACE,
    find_words,
    ngram_hashes,
    list_array,
    slice_batches,
    to_bounds,
)
from parceltide.operators.joins import lookup

# Singleton pruning samples this multiple of the fraction of a set's shingles that must be unique to rule out a match.
_SINGLETON_MARGIN = 1.6


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, NON_WHITESPACE)
    ngrams, bounds = ngram_hashes(words.hashes(), words.bounds, shingle_size)
    for start, end in pairwise(bounds.tolist()):
        ngrams[start:end].sort()
    is_first = np.ones(len(ngrams) + 1, bool)
    is_first[1:-1] = ngrams[1:] != ngrams[:-1]
    is_first[bounds] = True
    return ngrams[is_first[:-1]].view(np.int64), to_bounds(is_first)[bounds]


def shingle_sets(docs: DataFrame, shingle_size: int, share: float = 1.0) -> DataFrame:
    """Return each document's shingle set: ``doc_id``, ``size``, a 128-bit ``digest`` and 64-bit hashed ``shingles``.

    ``shingles`` is sampled from a fixed fraction (``share``) of the hash space;
    ``size`` and ``digest`` always describe the full set.
    """

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = _distinct_shingles(batch["text"], shingle_size)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds.tolist())
            ]
            sampled_indices = np.flatnonzero(
                (shingles & 0xFFFF) < round(share * 0x10000)
            )
            sampled_shingles = list_array(
                shingles[sampled_indices], np.searchsorted(sampled_indices, bounds)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(bounds),
                    "digest": digests,
                    "shingles": sampled_shingles,
                }
            )

    return docs.mapInArrow(
        shingle_partition, "doc_id long, size long, digest binary, shingles array<long>"
    )


def _min_overlap(threshold_pct: int) -> Column:
    """Return the minimum number of shingles a set must share with another to reach the Jaccard threshold."""
    return F.expr(f"(size * {threshold_pct} + 99) div 100")


def prune_singletons(
    sets: DataFrame, docs: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Drop rows of ``sets`` (``doc_id``, ``size``) that cannot match any other document.

    A set is pruned when too many of its shingles occur in no other document. The check samples the
    same slice of the hash space in all documents, and keeps any set for which the sample is inconclusive.
    """
    sample_fraction = min(1.0, _SINGLETON_MARGIN * (100 - threshold_pct) / 100)
    postings = shingle_sets(docs, shingle_size, sample_fraction).select(
        "doc_id", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return (
        sets.join(unique_counts, "doc_id", "left")
        .filter(max_overlap >= _min_overlap(threshold_pct))
        .drop("private")
    )


def find_candidate_components(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``doc_id``, ``island`` (the component id) and ``centrality`` for sets that may have a match.

    Uses prefix filtering. With shingles globally ordered by ascending document frequency, the first
    shingle that two matching sets share precedes the rest of their overlap, so it falls in a short
    prefix of each. Components are groups of sets connected through their prefixes, so matching sets
    always share a component. Common phrases sort last and add no edges outside the prefix.
    A set's centrality increases with the number of other sets that contain its shingles.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    sorted_sets = (
        lookup(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .join(sets.select("doc_id", "size"), "doc_id")
    )
    prefix_length = F.greatest(
        F.size("shared") - _min_overlap(threshold_pct) + 1, F.lit(0)
    ).cast("int")
    centrality = F.expr(
        "aggregate(shared, 0D, (total, one) -> total + 1 - 1 / one.count) / size AS centrality"
    )
    prefixes = settled(
        sorted_sets.select(
            "doc_id",
            centrality,
            F.slice("shared.shingle", 1, prefix_length).alias("head"),
        )
    )
    prefix_postings = prefixes.select("doc_id", F.explode("head").alias("shingle"))
    min_doc_ids = prefix_postings.groupBy("shingle").agg(
        F.min("doc_id").alias("first_holder")
    )
    components = connected_components(
        lookup(prefix_postings, min_doc_ids, ["shingle"], "inner").select(
            "doc_id", "first_holder"
        )
    )
    memberships = components.union(components.select("root", "root").distinct()).toDF(
        "doc_id", "island"
    )
    return memberships.join(prefixes.drop("head"), "doc_id")
