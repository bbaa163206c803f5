"""Executor-side word splitting and hashing for batches of texts, using flat NumPy arrays.

Nested lists are stored as a flat array plus ``bounds`` offsets: list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size to limit per-task memory usage.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 if none match."""
    return bytes(
        next(
            (
                byte_class
                for byte_class, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_WHITESPACE = build_byte_class_table(rb"\S")
LETTERS_AND_DIGITS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
LETTERS_OR_SYMBOLS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"\S")


class Words(NamedTuple):
    """Word offsets into ``data``, a buffer of concatenated, newline-terminated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        head_chunks = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = head_chunks + lengths.view(np.uint64) * _HASH_MULTIPLIER
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * (positions_in_lists(tail_counts) + 1)
        tail_chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_hashes = mix64(tail_chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_idx] = mix64(hashes[long_idx]) * _HASH_MULTIPLIER + np.add.reduceat(
            tail_hashes, to_bounds(tail_counts)[:-1]
        )
        return mix64(hashes)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and bounds of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_ranges(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each holding at most ``size`` bytes excluding its first text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths, dtype=np.int64) // size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
        if end > start
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones using :func:`slice_ranges`."""
    for batch in batches:
        for row_slice in slice_ranges(batch[column], size):
            yield batch[row_slice]
    # Workers are reused, so memory retained by Arrow's pool would add to the next task's peak usage.
    pa.default_memory_pool().release_unused()


def find_words(texts: pa.Array, class_table: bytes, lower: bool = True) -> Words:
    """Find maximal runs of the same nonzero byte class, optionally lowercasing A-Z. Nulls are treated as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    data, text_starts = buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts) if lower else texts, "", "\n")
    )
    byte_classes = np.frombuffer(
        b"\0" + data.tobytes().translate(class_table), np.uint8
    )
    transitions = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    start_idx = (
        slice(None, None, 2)
        if max(class_table) == 1
        else np.flatnonzero(byte_classes[1:][transitions] > 0)
    )
    starts = transitions[start_idx].copy()
    ends = transitions[1:][start_idx].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, given the lengths of consecutive lists."""
    bounds = to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def range_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each half-open range of word hashes, using prefix sums."""
    base = int(mix64(np.array([seed], np.uint64))[0]) | 3
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def ngram_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's n-grams of ``size`` words, in order, and their bounds.

    A text with fewer words yields a single n-gram of all its words; a text with no words yields none.
    """
    word_counts = np.diff(bounds)
    ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    padded = np.insert(word_hashes, np.repeat(bounds[1:], size - 1), 0)
    ngrams = padded[: len(padded) - size + 1]
    for offset in range(1, size):
        ngrams = ngrams * _HASH_MULTIPLIER + padded[offset : offset + len(ngrams)]
    starts = np.repeat(
        bounds[:-1] + (size - 1) * np.arange(len(word_counts)), ngram_counts
    ) + positions_in_lists(ngram_counts)
    return mix64(ngrams[starts]), to_bounds(ngram_counts)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array of each list's raw bytes from flat values and their bounds."""
    arrow_buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, arrow_buffers
    ).cast(pa.binary())
