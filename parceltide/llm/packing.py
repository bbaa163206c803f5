"""Pack tokenized documents into fixed-length sequences by solving a cutting-stock problem.

The solver (:mod:`parceltide.llm.cutting_stock`) runs on the driver and needs only a histogram of chunk lengths.
Chunks are then ranked within their length class, and each chunk's rank determines its sequence.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.llm.cutting_stock import length_classes, plan_patterns
from parceltide.llm.frames import select_id_and_text, number_rows
from parceltide.llm.text import (
    SLICE_BYTES,
    binary_array,
    parent_indices,
    positions_in_lists,
    slice_batches,
    to_bounds,
)
from parceltide.llm.tokenizing import ID_TYPE, TextEncoder, WordEncoder
from parceltide.operators.broadcast import literal_rows
from parceltide.session import durable

_MAX_CLASSES = 192


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file, needed only on the driver, and the end-of-document token id.

    Set ``by_words`` if the tokenizer is compatible with :class:`~parceltide.llm.tokenizing.WordEncoder`.
    """

    path: str
    end_id: int
    by_words: bool = False


class _PackingPlan(NamedTuple):
    sizes: np.ndarray
    demands: np.ndarray
    patterns: list[tuple[np.ndarray, int]]

    @property
    def sequences(self) -> int:
        return sum(repeats for _, repeats in self.patterns)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, granularity: int
) -> DataFrame:
    """Tokenize each document and split its ``ids`` into chunks of ``capacity`` tokens.

    The remainder is split again at its last multiple of ``granularity``.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, size=2 * SLICE_BYTES):
            encoder = encoder or (WordEncoder if vocabulary.by_words else TextEncoder)(
                tokenizer_json.value
            )
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], vocabulary.end_id)
            doc_tokens = np.diff(bounds) + 1
            n_full_chunks, remainder = np.divmod(doc_tokens, capacity)
            n_chunks = (
                n_full_chunks
                + (remainder >= granularity)
                + (remainder % granularity > 0)
            )
            doc_indices = parent_indices(to_bounds(n_chunks))
            starts = np.minimum(
                positions_in_lists(n_chunks) * capacity,
                (doc_tokens - remainder % granularity)[doc_indices],
            )
            chunk_bounds = np.append(
                to_bounds(doc_tokens)[doc_indices] + starts, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_bounds),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(ids, chunk_bounds),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _build_packing_plan(histogram: np.ndarray, granularity: int) -> _PackingPlan:
    """Build a plan from a length histogram, splitting partial chunks at their last multiple of ``granularity``."""
    capacity = len(histogram) - 1
    lengths = np.arange(capacity)
    split_histogram = np.zeros_like(histogram)
    np.add.at(split_histogram, lengths % granularity, histogram[:-1])
    np.add.at(split_histogram, lengths - lengths % granularity, histogram[:-1])
    split_histogram[0], split_histogram[capacity] = 0, histogram[capacity]
    sizes, demands = length_classes(split_histogram, _MAX_CLASSES)
    return _PackingPlan(sizes, demands, plan_patterns(sizes, demands, capacity))


def _find_coarsest_plan(
    histogram: np.ndarray, max_padding: float
) -> tuple[int, _PackingPlan]:
    """Halve the granularity until padding is within ``max_padding``, and return it with its plan.

    If no granularity meets the limit, fall back to the one that needs the fewest sequences.
    """
    capacity = len(histogram) - 1
    max_sequences = np.ceil(
        histogram @ np.arange(capacity + 1) / capacity / (1 - max_padding)
    )
    candidates = []
    for shift in range(capacity.bit_length() - 1 or 1):
        candidates.append(
            (capacity >> shift, _build_packing_plan(histogram, capacity >> shift))
        )
        if candidates[-1][1].sequences <= max_sequences:
            break
    return min(candidates, key=lambda candidate: candidate[1].sequences)


def _assign_sequences(chunks: DataFrame, plan: _PackingPlan) -> DataFrame:
    """Add ``sequence_id`` by assigning each pattern the next range of ranks in each of its length classes."""
    rank_ranges = []
    next_rank = [0] * len(plan.sizes)
    next_sequence = 0
    for pattern, repeats in plan.patterns:
        for class_id in np.flatnonzero(pattern).tolist():
            n_chunks = int(pattern[class_id])
            rank_ranges.append(
                (
                    class_id,
                    next_rank[class_id],
                    next_rank[class_id] + n_chunks * repeats,
                    n_chunks,
                    next_sequence,
                )
            )
            next_rank[class_id] += n_chunks * repeats
        next_sequence += repeats

    def broadcast_lookup(rows: list[tuple], *column_names: str) -> DataFrame:
        schema = StructType.fromDDL(", ".join(f"{name} long" for name in column_names))
        return F.broadcast(literal_rows(chunks.sparkSession, rows, schema))

    class_by_length = np.searchsorted(
        plan.sizes, np.arange(plan.sizes.max(initial=0) + 1)
    ).tolist()
    classified = chunks.join(
        broadcast_lookup(list(enumerate(class_by_length)), "length", "_class"), "length"
    )
    demands = dict(enumerate(plan.demands.tolist()))
    ranked = number_rows(classified, "_class", demands, chunks.columns, "_rank")
    return (
        ranked.join(
            broadcast_lookup(
                rank_ranges, "_class", "_first", "_end", "_each", "_sequence"
            ),
            "_class",
        )
        .filter("_rank >= _first AND _rank < _end")
        .selectExpr(
            *chunks.columns, "_sequence + (_rank - _first) div _each AS sequence_id"
        )
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_padding: float = 0.01,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per chunk.

    Output columns: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``carry`` replaces it with columns derived
    from it, which avoids shuffling token ids when only the layout is needed. A document that fits in
    one sequence is not split, unless the padding fraction would then exceed ``max_padding``; in that
    case the last chunk of each document may be split once more.

    Null or empty text yields only the end-of-document token. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    payload_columns = [
        column.alias(name)
        for name, column in ({"ids": F.col("ids")} if carry is None else carry).items()
    ]

    def build_chunks(granularity: int) -> DataFrame:
        chunks = tokenize_and_split(docs, vocabulary, capacity, granularity)
        return durable(
            chunks.select("doc_id", "start", "length", *payload_columns, "doc_tokens")
        )

    chunks = build_chunks(capacity)
    lengths, counts = chunks.groupBy("length").count().toArrow().columns
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[lengths.to_numpy()] = counts.to_numpy()
    granularity, plan = _find_coarsest_plan(histogram, max_padding)
    sequence_window = Window.partitionBy("sequence_id").orderBy(*chunks.columns)
    end_offset = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _assign_sequences(
        chunks if granularity == capacity else build_chunks(granularity), plan
    ).withColumn("offset", end_offset - F.col("length"))


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    byte_length_sql = f"cast(if(bit_count(n_tokens) = 1, n_tokens, {capacity}) * {ID_TYPE.itemsize} AS int)"
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    ids_sql = f"rpad(aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)), {byte_length_sql}, X'{pad_hex}') AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS offsets", ids_sql
    )
