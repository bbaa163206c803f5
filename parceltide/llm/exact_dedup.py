"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a manifest: the ordered list of its
chunk hashes, about 1% of the text's size. Distinct chunks are shuffled once to check for hash
collisions. All other steps shuffle only manifests.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.llm.frames import select_id_and_text, apply_dedup_decisions
from parceltide.llm.text import buffers, slice_batches
from parceltide.operators.joins import lookup
from parceltide.session import durable

_HASH_WINDOW_BYTES = 8
_DIGEST_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def split_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Yield the content-defined chunks of each text, with A-Z lower-cased.

    A chunk ends where the hash of its last eight bytes falls below a threshold, roughly once every
    ``chunk_bytes`` bytes. Every chunk except the last is between 0.25 and 4 times that size.
    """
    data, bounds = buffers(pc.ascii_lower(texts))
    content = data.tobytes()
    windows = np.ndarray(
        max(len(content) - _HASH_WINDOW_BYTES + 1, 0), "<u8", content, strides=(1,)
    )
    ends = (
        np.flatnonzero(windows * _HASH_MULTIPLIER <= (2**64 - 1) // chunk_bytes)
        + _HASH_WINDOW_BYTES
    )
    min_size = max(chunk_bytes // 4, _HASH_WINDOW_BYTES)
    max_size = 4 * chunk_bytes
    for (start, stop), candidates in zip(
        pairwise(bounds.tolist()), np.split(ends, np.searchsorted(ends, bounds[1:]))
    ):
        cut_points = [start]
        for end in [*candidates.tolist(), stop]:
            cut_points.extend(range(cut_points[-1] + max_size, end, max_size))
            if end - cut_points[-1] >= (1 if end == stop else min_size):
                cut_points.append(end)
        yield [
            content[chunk_start:chunk_end]
            for chunk_start, chunk_end in pairwise(cut_points)
        ]


def build_chunk_store(docs: DataFrame, chunk_bytes: int, name_bytes: int) -> DataFrame:
    """Return each distinct ``chunk`` with its ``name``, a SHA-256 hash truncated to ``name_bytes``."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = list(
                dict.fromkeys(
                    chunk
                    for text in split_chunks(batch["text"], chunk_bytes)
                    for chunk in text
                )
            )
            hashes = [sha256(chunk).digest()[:name_bytes] for chunk in chunks]
            yield pa.record_batch(
                {
                    "name": pa.array(hashes, pa.binary()),
                    "chunk": pa.array(chunks, pa.binary()),
                }
            )

    return (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(extract_chunks, "name binary, chunk binary")
        .distinct()
    )


def build_chunk_manifests(
    docs: DataFrame, chunk_bytes: int, name_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``recipe`` (the manifest of concatenated chunk hashes) and ``text_sha256`` for each row."""

    def build_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunked_texts = list(split_chunks(batch["text"], chunk_bytes))
            manifests = [
                b"".join(sha256(chunk).digest()[:name_bytes] for chunk in chunks)
                for chunks in chunked_texts
            ]
            digests = [sha256(b"".join(chunks)).hexdigest() for chunks in chunked_texts]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "recipe": manifests, "text_sha256": digests}
            )

    return select_id_and_text(docs).mapInArrow(
        build_manifests, "doc_id long, recipe binary, text_sha256 string"
    )


def find_collision_free_hash_bytes(
    docs: DataFrame, chunk_bytes: int, name_bytes: int
) -> int:
    """Double the hash length until no two bytewise-distinct chunks share a hash, and return that length."""
    while (
        build_chunk_store(docs, chunk_bytes, name_bytes)
        .groupBy("name")
        .count()
        .filter("count > 1")
        .count()
    ):
        if name_bytes >= _DIGEST_BYTES:
            raise RuntimeError("Two different chunks have the same SHA-256 digest.")
        name_bytes *= 2
    return name_bytes


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, name_bytes: int = 12
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. The
    largest id in each group is kept; null ids sort lowest. Repeated rows each count towards ``group_size``
    and get the same decision. Other columns are ignored, and empty input produces empty output.
    Neither ``chunk_bytes`` nor ``name_bytes`` affects the result.
    """
    manifests = durable(
        build_chunk_manifests(
            docs,
            chunk_bytes,
            find_collision_free_hash_bytes(docs, chunk_bytes, name_bytes),
        )
    )
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup(manifests, groups, ["recipe"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text. All columns are preserved, and rows with a null id are retained."""
    decisions = (
        find_exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
    )
    return apply_dedup_decisions(docs, decisions)
