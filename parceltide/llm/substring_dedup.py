"""Substring deduplication using sliding windows of sentences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.llm.frames import select_id_and_text, settled
from parceltide.llm.text import (
    NON_WHITESPACE,
    Words,
    build_byte_class_table,
    find_words,
    ngram_hashes,
    parent_indices,
    positions_in_lists,
    range_hashes,
    slice_batches,
    to_bounds,
)
from parceltide.operators.joins import lookup

_STOP, _CLOSER = 1, 2
_PUNCTUATION_CLASSES = np.frombuffer(
    build_byte_class_table(rb"[.!?]", rb"[\"')\]]"), np.uint8
)
# CJK sentence terminators, which are not followed by a space. Each is three bytes in UTF-8.
_FULLWIDTH_TERMINATORS = [terminator.encode() for terminator in "。！？"]
# An n-gram's position is packed into the low bits of its hash, so the minimum hash also gives its position.
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SpanRule:
    """Span settings: ``sentences`` consecutive sentences, extended to at least ``min_words`` words.

    The minimum prevents chance matches between a few short sentences. A sequence with ``enough_words``
    words is a span even if it has fewer sentences, so passages of long sentences are also detected.

    A passage pasted into the middle of a sentence may contain no complete span. The first
    ``edge_words`` words from each sentence start therefore also form a span, as do the last of a longer
    sentence. Run-on sentences get additional spans of that length at content-defined positions.
    Every passage of ``2 * edge_words`` words thus contains a span, with or without a sentence boundary.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    edge_words: int = 25


def _split_sentences(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, the sentence bounds as word indices, and the text bounds as sentence indices."""
    data, text_starts, starts, ends, _ = find_words(texts, NON_WHITESPACE, lower=False)
    lead_idx = np.flatnonzero(data[:-3] >= 0xE3)
    fullwidth_ends = np.concatenate(
        [
            lead_idx[
                (data[lead_idx] == a)
                & (data[lead_idx + 1] == b)
                & (data[lead_idx + 2] == c)
            ]
            + 3
            for a, b, c in _FULLWIDTH_TERMINATORS
        ]
    )
    if len(fullwidth_ends):
        word_splits = np.setdiff1d(fullwidth_ends, ends)
        starts = np.sort(np.concatenate([starts, word_splits]))
        ends = np.sort(np.concatenate([ends, word_splits]))
    last_class = _PUNCTUATION_CLASSES[data[ends - 1]]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:] = (last_class == _STOP) | (
        (last_class == _CLOSER) & (_PUNCTUATION_CLASSES[data[ends - 2]] == _STOP)
    )
    is_boundary[
        np.searchsorted(
            starts, np.concatenate([np.flatnonzero(data == ord("\n")), fullwidth_ends])
        )
    ] = True
    words = Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))
    sentence_bounds = np.flatnonzero(is_boundary)
    return words, sentence_bounds, np.searchsorted(sentence_bounds, words.bounds)


def _span_bounds(
    sentence_bounds: np.ndarray, text_bounds: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges for the shortest spans starting and ending at each sentence, plus the edge spans."""
    sentence_idx = np.arange(len(sentence_bounds) - 1)
    text_idx = parent_indices(text_bounds)

    def seek_forward(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds[:-1] + n_words)

    def seek_backward(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_bounds, sentence_bounds[1:] - n_words, "right") - 1
        )

    stop = np.minimum(
        np.maximum(sentence_idx + rule.sentences, seek_forward(rule.min_words)),
        seek_forward(rule.enough_words),
    )
    first = np.maximum(
        np.minimum(sentence_idx + 1 - rule.sentences, seek_backward(rule.min_words)),
        seek_backward(rule.enough_words),
    )
    forward_mask = stop <= text_bounds[text_idx + 1]
    backward_mask = (first >= text_bounds[text_idx]) & (
        stop[np.maximum(first, 0)] != sentence_idx + 1
    )
    starts = sentence_bounds[:-1]
    ends = sentence_bounds[1:]
    text_end = sentence_bounds[text_bounds[text_idx + 1]]
    span_end = np.where(
        forward_mask, sentence_bounds.take(stop, mode="clip"), text_end + 1
    )
    prefix_starts = starts[starts + rule.edge_words < span_end]
    suffix_ends = ends[ends - starts > rule.edge_words]
    first = np.concatenate(
        [
            starts[forward_mask],
            starts[first[backward_mask]],
            prefix_starts,
            suffix_ends - rule.edge_words,
        ]
    )
    stop = np.concatenate(
        [
            span_end[forward_mask],
            ends[backward_mask],
            prefix_starts + rule.edge_words,
            suffix_ends,
        ]
    )
    return first, stop


def _winnow_span_starts(
    word_hashes: np.ndarray, sentence_bounds: np.ndarray, edge_words: int
) -> np.ndarray:
    """Select span start positions inside long sentences by winnowing (Schleimer et al., 2003).

    Each window of ``2 * edge_words`` words in a sentence selects its n-gram of ``edge_words`` words with
    the minimum hash. The selection depends only on the window, so identical windows select the same n-gram.
    """
    lengths = np.diff(sentence_bounds)
    is_long = lengths >= 2 * edge_words
    ngrams, bounds = ngram_hashes(
        word_hashes[np.repeat(is_long, lengths)],
        to_bounds(lengths[is_long]),
        edge_words,
    )
    positions = positions_in_lists(np.diff(bounds))
    ngram_starts = sentence_bounds[:-1][is_long][parent_indices(bounds)] + positions
    min_hashes = (ngrams & ~_POSITION_MASK) | ngram_starts.view(np.uint64)
    for _ in range(edge_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    return np.unique(
        min_hashes[positions[edge_words:] >= edge_words] & _POSITION_MASK
    ).view(np.int64)


def sentence_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each span's 96-bit hash, word range ``[first, stop)``, and whether it occurs earlier in its text."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, sentence_bounds, text_bounds = _split_sentences(batch["text"])
            word_hashes = words.hashes()
            inner_starts = _winnow_span_starts(
                word_hashes, sentence_bounds, rule.edge_words
            )
            ranges = np.hstack(
                [
                    _span_bounds(sentence_bounds, text_bounds, rule),
                    (inner_starts, inner_starts + rule.edge_words),
                ]
            )
            first, stop = ranges[:, np.argsort(ranges[0], kind="stable")]
            text_idx = np.searchsorted(words.bounds, first, "right") - 1
            hash_high, hash_low = (
                range_hashes(word_hashes, first, stop, seed) for seed in (1, 2)
            )
            _, earliest_idx, group_idx = np.unique(
                hash_high + text_idx.view(np.uint64),
                return_index=True,
                return_inverse=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "high": hash_high.view(np.int64),
                    "low": hash_low.astype(np.int32),
                    "first": (first - words.bounds[text_idx]).astype(np.int32),
                    "stop": (stop - words.bounds[text_idx]).astype(np.int32),
                    "again": first > first[earliest_idx][group_idx],
                }
            )

    return docs.mapInArrow(
        extract_spans,
        "doc_id long, high long, low int, first int, stop int, again boolean",
    )


def _mark_removed_words(
    spans: pa.Array, words: Words, sentence_bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return a mask of the words covered by each text's ``spans``, ignoring short partial overlaps with a sentence."""
    text_idx = spans.value_parent_indices().to_numpy()
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]
    start_counts, stop_counts = (
        np.bincount(
            np.minimum(text_start + spans.flatten().field(field).to_numpy(), text_end),
            minlength=len(words.starts) + 1,
        )
        for field in ("first", "stop")
    )
    is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
    lengths = np.diff(sentence_bounds)
    has_min_overlap = np.diff(to_bounds(is_covered)[sentence_bounds]) >= np.minimum(
        lengths, rule.edge_words // 2
    )
    return is_covered & np.repeat(has_min_overlap, lengths)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, sentence_bounds, text_bounds = _split_sentences(batch["text"])
        is_removed = _mark_removed_words(batch["spans"], words, sentence_bounds, rule)
        removed_counts = np.diff(to_bounds(is_removed)[words.bounds])
        content = words.data.tobytes()
        texts = [
            content[start : end - 1]
            for start, end in pairwise(words.text_starts.tolist())
        ]
        for row in np.flatnonzero(removed_counts):
            word_slice = slice(words.bounds[row], words.bounds[row + 1])
            texts[row] = _join_retained_words(
                content,
                words.starts[word_slice],
                words.ends[word_slice],
                is_removed[word_slice],
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_sentences": np.diff(text_bounds),
                "words_removed": removed_counts,
            }
        )


def _join_retained_words(
    content: bytes, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> bytes:
    """Join the retained word ranges with a newline if the removed gap contained one, otherwise with a space."""
    retained_ranges = np.flatnonzero(
        np.diff(is_removed, prepend=True, append=True)
    ).reshape(-1, 2)
    offsets = (
        np.column_stack(
            [starts[retained_ranges[:, 0]], ends[retained_ranges[:, 1] - 1]]
        )
        .ravel()
        .tolist()
    )
    parts = [content[start:end] for start, end in pairwise(offsets)]
    parts[1::2] = [b"\n" if b"\n" in gap else b" " for gap in parts[1::2]]
    return b"".join(parts)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans, returning ``doc_id``, ``text``, ``n_sentences`` and ``words_removed`` per input row.

    A sentence ends at a line break or after a word ending in a sentence terminator. Spans match when
    they have the same words, ignoring whitespace. The first occurrence of a span, ordered by ID and
    then position, is kept. Sentences covered by a later occurrence are removed, as is the covered part
    of a sentence if it has at least ``edge_words // 2`` words. Words outside duplicate spans are never removed.

    Texts with no removals are returned byte for byte; null becomes an empty string. Rows sharing an ID
    are treated as one document and get the same removals. Rows with a null ID are neither compared nor
    modified. Other columns are ignored, and empty input produces empty output.
    """
    docs = select_id_and_text(docs)
    spans = sentence_spans(docs.filter("doc_id IS NOT NULL"), rule)
    span_stats = spans.groupBy("high", "low").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("times")
    )
    duplicates = lookup(
        spans, span_stats.filter("times > 1").drop("times"), ["high", "low"]
    ).filter("again OR doc_id > owner")
    spans_to_remove = duplicates.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "stop")).alias("spans")
    )
    schema = "doc_id long, text string, n_sentences long, words_removed long"
    return lookup(docs, settled(spans_to_remove), ["doc_id"]).mapInArrow(
        lambda batches: _remove_spans_from_batches(batches, rule), schema
    )
