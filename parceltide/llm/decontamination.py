"""Detect benchmark items in training documents, including edited copies.

Rare word n-grams from the items serve as seeds. Every document n-gram is matched against the seeds,
and the passage around each hit is aligned with its item. Benchmarks within the size threshold are
broadcast to avoid shuffling the documents. Larger benchmarks use a shuffle join on the seed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parceltide.llm.alignment import MATCH, align
from parceltide.llm.frames import select_id_and_text, without
from parceltide.llm.text import (
    LETTERS_AND_DIGITS,
    SLICE_BYTES,
    find_words,
    ngram_hashes,
    parent_indices,
    positions_in_lists,
    slice_batches,
)
from parceltide.operators.joins import lookup

# Number of hash buckets for word counts, independent of vocabulary size.
_FREQUENCY_BUCKETS = 1 << 16
_FILTER_BITS = 22
_MAX_ALIGNMENT_CELLS = 1 << 18
# A document's candidate items are aligned in groups of at most this size.
_ITEMS_PER_GROUP = 256
_ITEM_BYTES_SQL = "coalesce(sum(octet_length(text) + 8), 0)"
_MATCH_SCHEMA = (
    "doc_id long, item_id long, score double, first_word long, last_word long"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of ``seed_words`` words whose probability of occurring by chance at a given
    position, estimated from corpus word frequencies, is at most ``max_chance``. The rarest two thirds
    of an item's n-grams are always seeds. An alignment scores 1 for a full copy, and 0.5 for half a
    copy or a copy with a third of the words replaced. It is a leak if it reaches ``min_score`` or is
    equivalent to ``enough_words`` matching words, which catches excerpts of long items. Matches of
    fewer than ``min_words`` words count only if they cover the whole item.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_score: float = 0.45
    min_words: int = 6
    enough_words: int = 25

    def words_needed(self, item_length: int) -> float:
        """Return the leak threshold, in equivalent matching words, for an item of ``item_length`` words."""
        return min(
            max(self.min_score * item_length, self.min_words),
            item_length,
            self.enough_words,
        )


class _SeedIndex(NamedTuple):
    """Inverted index over a block of benchmark items, with seeds sorted by hash."""

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray


def _compute_word_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the relative frequency of each word hash bucket in the corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            hashes = find_words(batch["text"], LETTERS_AND_DIGITS).hashes()
            counts += np.bincount(
                (hashes % _FREQUENCY_BUCKETS).view(np.int64),
                minlength=_FREQUENCY_BUCKETS,
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_words, "counter long, words long")
        .groupBy("counter")
        .sum("words")
        .toArrow()
    )
    counts = np.ones(_FREQUENCY_BUCKETS)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return counts / counts.sum()


def _build_seed_index(
    items: pa.Table, word_freqs: np.ndarray, rule: LeakRule
) -> _SeedIndex:
    tokens = find_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    words = tokens.hashes()
    ngrams, bounds = ngram_hashes(words, tokens.bounds, rule.seed_words)
    item_idx = parent_indices(bounds)
    positions = positions_in_lists(np.diff(bounds))
    starts = tokens.bounds[item_idx] + positions
    probs = np.ones(len(ngrams))
    for offset in range(rule.seed_words):
        probs *= word_freqs[
            words[np.minimum(starts + offset, tokens.bounds[item_idx + 1] - 1)]
            % _FREQUENCY_BUCKETS
        ]
    rank = np.empty_like(positions)
    rank[np.lexsort((probs, item_idx))] = positions
    seed_idx = np.flatnonzero(
        (probs <= rule.max_chance) | (3 * rank < 2 * np.diff(bounds)[item_idx])
    )
    seed_idx = seed_idx[np.argsort(ngrams[seed_idx], kind="stable")]
    # Deduplicate seeds within each item: the passage around a hit is wide enough for any seed position.
    is_duplicate = np.zeros(len(seed_idx), bool)
    is_duplicate[1:] = (np.diff(ngrams[seed_idx]) == 0) & (
        np.diff(item_idx[seed_idx]) == 0
    )
    seed_idx = seed_idx[~is_duplicate]
    return _SeedIndex(
        items["item_id"].combine_chunks(),
        words,
        tokens.bounds,
        ngrams[seed_idx],
        item_idx[seed_idx],
    )


def _find_candidate_passages(
    words: np.ndarray,
    bounds: np.ndarray,
    index: _SeedIndex,
    seed_filter: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Return (item index, document index, start, end) rows for the word spans around seed hits, merging overlaps."""
    ngrams, ngram_bounds = ngram_hashes(words, bounds, ngram_size)
    candidates = np.flatnonzero(seed_filter[ngrams & (len(seed_filter) - 1)])
    low, high = (
        np.searchsorted(index.seeds, ngrams[candidates], side)
        for side in ("left", "right")
    )
    ngram_idx = np.repeat(candidates, high - low)
    item_idx = index.seed_items[
        np.repeat(low, high - low) + positions_in_lists(high - low)
    ]
    order = np.lexsort((ngram_idx, item_idx))
    ngram_idx = ngram_idx[order]
    item_idx = item_idx[order]
    doc_idx = np.searchsorted(ngram_bounds, ngram_idx, "right") - 1
    hits = bounds[doc_idx] + ngram_idx - ngram_bounds[doc_idx]
    radius = 2 * (index.bounds[item_idx + 1] - index.bounds[item_idx])
    starts = np.maximum(hits - radius, bounds[doc_idx])
    ends = np.minimum(hits + radius, bounds[doc_idx + 1])
    is_new_span = np.ones(len(hits), bool)
    is_new_span[1:] = (np.diff(item_idx) != 0) | (starts[1:] >= ends[:-1])
    return np.column_stack(
        [
            item_idx[is_new_span],
            doc_idx[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        ]
    )


def _batch_passages(passages: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of passages grouped by item and length bucket."""
    lengths = passages[:, 3] - passages[:, 2]
    group_keys = passages[:, 0] * 64 + np.log2(np.maximum(lengths, 256)).astype(
        np.int64
    )
    order = np.argsort(group_keys, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(group_keys[order])) + 1):
        batch_size = max(1, _MAX_ALIGNMENT_CELLS // lengths[rows].max(initial=1))
        for start in range(0, len(rows), batch_size):
            yield passages[rows[start : start + batch_size]]


def _find_leaks_in_batches(
    batches: Iterator[pa.RecordBatch], index: _SeedIndex, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    seed_filter = np.zeros(
        1 << min(len(index.seeds).bit_length() + 8, _FILTER_BITS), bool
    )
    seed_filter[index.seeds & (len(seed_filter) - 1)] = True
    for batch in slice_batches(batches, size=2 * SLICE_BYTES):
        tokens = find_words(batch["text"], LETTERS_AND_DIGITS)
        words = tokens.hashes()
        for passages in _batch_passages(
            _find_candidate_passages(
                words, tokens.bounds, index, seed_filter, rule.seed_words
            )
        ):
            item_idx, doc_idx, starts, ends = passages.T
            query = index.words[
                index.bounds[item_idx[0]] : index.bounds[item_idx[0] + 1]
            ]
            word_idx = starts[:, None] + np.arange((ends - starts).max())
            scores, match_starts, match_ends = align(
                query,
                np.where(
                    word_idx < ends[:, None], words.take(word_idx, mode="clip"), 0
                ),
            )
            is_leak = scores >= MATCH * rule.words_needed(len(query))
            if is_leak.any():
                columns = {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "item_id": index.item_ids.take(item_idx),
                    "score": scores / (MATCH * len(query)),
                    "first_word": starts + match_starts - tokens.bounds[doc_idx],
                    "last_word": starts + match_ends - 1 - tokens.bounds[doc_idx],
                }
                yield pa.record_batch(columns).filter(is_leak)


def _iter_item_blocks(
    items: DataFrame, block_bytes: int, salt: int = 0
) -> Iterator[pa.Table]:
    """Yield the items as Arrow tables of at most ``block_bytes``. An oversized item gets its own block."""
    num_items, total_bytes = items.selectExpr("count(*)", _ITEM_BYTES_SQL).first()
    if num_items > 1 and total_bytes > block_bytes:
        num_buckets = math.ceil(1.25 * total_bytes / block_bytes)
        for bucket in range(num_buckets):
            bucket_items = items.filter(
                f"pmod(xxhash64({salt}, item_id, text), {num_buckets}) = {bucket}"
            )
            yield from _iter_item_blocks(bucket_items, block_bytes, salt + 1)
    elif num_items:
        yield items.toArrow()


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, word_freqs: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Return the distinct (``doc``, ``item``) key pairs that share a seed. Only hashes are shuffled."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            index = _build_seed_index(pa.table(batch), word_freqs, rule)
            yield pa.record_batch(
                {
                    "item": batch["item"].take(index.seed_items),
                    "seed": index.seeds.view(np.int64),
                }
            )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = find_words(batch["text"], LETTERS_AND_DIGITS)
            ngrams, bounds = ngram_hashes(
                tokens.hashes(), tokens.bounds, rule.seed_words
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(parent_indices(bounds)),
                    "seed": ngrams.view(np.int64),
                }
            )

    seeds = items.mapInArrow(extract_seeds, "item long, seed long").hint(
        "shuffle_merge"
    )
    return (
        docs.mapInArrow(extract_ngrams, "doc long, seed long")
        .join(seeds, "seed")
        .select("doc", "item")
        .distinct()
    )


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, word_freqs: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Find leaks by joining each document to only its candidate items. Supports benchmarks of any size."""
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    group_id = F.floor(
        F.row_number().over(Window.partitionBy("doc").orderBy("item"))
        / _ITEMS_PER_GROUP
    )
    candidate_groups = (
        lookup(
            _find_candidate_pairs(docs, items, word_freqs, rule).withColumn(
                "lot", group_id
            ),
            items,
            ["item"],
            "inner",
        )
        .groupBy("doc", "lot")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )

    def align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, candidates in enumerate(batch["items"]):
                index = _build_seed_index(
                    pa.Table.from_struct_array(candidates.values), word_freqs, rule
                )
                yield from _find_leaks_in_batches(
                    iter([batch.slice(row_idx, 1)]), index, rule
                )

    return lookup(docs, candidate_groups, ["doc"], "inner").mapInArrow(
        align_candidates, _MATCH_SCHEMA
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 1 << 24,
    broadcast_bytes: int = 1 << 26,
) -> DataFrame:
    """Return one row per leaked passage: ``doc_id``, ``item_id``, ``score``, ``first_word`` and ``last_word``.

    ``items`` must have ``item_id`` and ``text`` columns. Benchmarks up to ``broadcast_bytes`` are
    broadcast in blocks of ``block_bytes``, with one scan of the documents per block. Larger benchmarks
    stay on the executors and use a shuffle join, which gives the same result.

    Words are sequences of letters and digits, indexed from 0, with A-Z lower-cased. For matches close
    to each other, only the highest-scoring one is returned, with ties going to the earliest. An item
    shorter than a seed matches only a document that consists solely of that item. Null and empty texts
    never match, null ids are preserved, duplicate rows count once, other columns are ignored, and empty
    input produces empty output.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    items = (
        items.selectExpr("cast(item_id AS long)", "cast(text AS string)")
        .filter("text <> ''")
        .distinct()
    )
    word_freqs = _compute_word_frequencies(docs)
    if items.selectExpr(_ITEM_BYTES_SQL).first()[0] > broadcast_bytes:
        return _find_leaks_by_join(docs, items, word_freqs, rule).distinct()

    def find_block_leaks(block: pa.Table) -> DataFrame:
        index = spark.sparkContext.broadcast(
            tuple(_build_seed_index(block, word_freqs, rule))
        )
        return docs.mapInArrow(
            lambda batches: _find_leaks_in_batches(
                batches, _SeedIndex(*index.value), rule
            ),
            _MATCH_SCHEMA,
        )

    block_leaks = [
        find_block_leaks(block) for block in _iter_item_blocks(items, block_bytes)
    ]
    return reduce(
        DataFrame.union, block_leaks or [spark.createDataFrame([], _MATCH_SCHEMA)]
    ).distinct()


def flag_contamination(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_leaks`` and the best :func:`find_leaks` match for each input row.

    Uncontaminated documents have a score of 0 and a null ``item_id``. Rows with a null id are excluded.
    """
    leaks = (
        find_leaks(docs, items, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("leaks"),
            F.expr(
                "min(struct(-score AS loss, item_id, first_word, last_word)) AS best"
            ),
        )
    )
    return lookup(
        select_id_and_text(docs).select("doc_id").dropna(), leaks, ["doc_id"]
    ).selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, 0) AS n_leaks",
        "coalesce(-best.loss, 0) AS score",
        "best.item_id",
        "best.first_word",
        "best.last_word",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a leak. All columns are preserved, and rows with a null id are retained."""
    return without(docs, find_leaks(docs, items, rule))
