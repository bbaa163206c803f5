"""Hash-based sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small versioned map assigns each slot to a
shard. Rebalancing uses only the byte size of each slot and reassigns whole slots in the map, so a
record changes shard only when its slot does.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parceltide.llm.frames import select_id_and_text, number_rows
from parceltide.operators.broadcast import literal_rows
from parceltide.session import durable
from parceltide.sources.files import Folder

RECORD_OVERHEAD = 16
# Rebalance until the largest and smallest shards differ by at most this fraction of the mean shard size.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed by text, which co-locates duplicates. ``spread`` lists the skewed text hashes
    whose duplicates would exceed half a shard; those are salted with the document id.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]


class SlotMapStore:
    """Stores each slot map version as a small JSON file under any Hadoop-compatible path."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return [int(name.removesuffix(".json")) for name in self._folder.names()]

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version. By default, return the latest, or ``None`` if the store is empty."""
        version = version or max(self.versions(), default=0)
        return (
            SlotMap(**json.loads(self._folder.read_text(f"{version:08}.json")))
            if version
            else None
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Existing versions are never overwritten."""
        self._folder.publish_text(
            f"{slot_map.version:08}.json", json.dumps(asdict(slot_map))
        )


def _virtual_slot(
    doc_id: Column, text_hash: Column, slots: int, salted_hashes: list[int]
) -> Column:
    return F.pmod(
        F.when(text_hash.isin(salted_hashes), F.xxhash64(text_hash, doc_id)).otherwise(
            text_hash
        ),
        slots,
    )


def rebalance(
    shard_of_slot: np.ndarray, slot_bytes: np.ndarray, shards: int
) -> np.ndarray:
    """Return a slot-to-shard assignment that approximately balances shard sizes while moving few slots.

    Slots without a valid shard go to the least loaded shard, largest slot first. The least loaded shard
    then repeatedly receives the slot that comes closest to equalising its load with a larger shard.
    """
    assignment = shard_of_slot.copy()
    is_assigned = (assignment >= 0) & (assignment < shards)
    loads = np.zeros(shards, np.int64)
    np.add.at(loads, assignment[is_assigned], slot_bytes[is_assigned])
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        assignment[slot] = loads.argmin() if slot_bytes[slot] else slot % shards
        loads[assignment[slot]] += slot_bytes[slot]
    while np.ptp(loads) > _TOLERANCE * loads.mean():
        least_loaded = loads.argmin()
        gains = slot_bytes * (
            loads[assignment] - loads[least_loaded] - slot_bytes
        ).astype(float)
        candidates = np.flatnonzero(gains > 0)
        if not len(candidates):
            break
        slot = candidates[
            np.lexsort((gains[candidates], loads[assignment[candidates]]))[-1]
        ]
        loads[[assignment[slot], least_loaded]] += -slot_bytes[slot], slot_bytes[slot]
        assignment[slot] = least_loaded
    return assignment


def assign_shards(
    docs: DataFrame, store: SlotMapStore, shards: int, slots: int = 8192
) -> DataFrame:
    """Assign each input row to a shard without shuffling its text.

    Output columns: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``position``, ``map_version``.

    The store's latest map is rebalanced for these documents and this shard count, and saved as a new
    version if it changed. ``slots`` applies only when creating the first map. ``size`` is the text's UTF-8
    byte length plus a fixed overhead, and ``position`` is the zero-based row number within the shard.

    Null text is treated as an empty string. Every row is assigned, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    previous_map = store.load() or SlotMap(0, shards, [-1] * slots, [])
    slots = len(previous_map.shard_of_slot)
    if not 0 < shards <= slots:
        raise ValueError(
            f"The number of shards must be from 1 to that of the slots, {slots}."
        )
    records = durable(
        select_id_and_text(docs).selectExpr(
            "doc_id",
            f"octet_length(text) + {RECORD_OVERHEAD}L AS size",
            "crc32(cast(text AS binary)) AS text_crc32",
            "xxhash64(text) AS text_hash",
        )
    )
    total_bytes = records.selectExpr("coalesce(sum(size), 0)").first()[0]
    hash_stats = records.groupBy("text_hash").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("copies")
    )
    # Safe to collect: fewer than 2 * shards hashes can exceed this threshold.
    skewed_hashes = (
        hash_stats.filter(f"copies > 1 AND bytes > {total_bytes // (2 * shards)}")
        .toArrow()["text_hash"]
        .to_pylist()
    )
    salted_hashes = sorted({*previous_map.spread, *skewed_hashes})
    with_slots = records.withColumn(
        "virtual_slot",
        _virtual_slot(F.col("doc_id"), F.col("text_hash"), slots, salted_hashes),
    )

    used_slots, *stat_columns = (
        with_slots.groupBy("virtual_slot")
        .agg(F.sum("size"), F.count("*"))
        .toArrow()
        .columns
    )
    slot_bytes, slot_rows = slot_stats = np.zeros((2, slots), np.int64)
    slot_stats[:, used_slots.to_numpy()] = [
        column.to_numpy() for column in stat_columns
    ]
    assignment = rebalance(np.array(previous_map.shard_of_slot), slot_bytes, shards)
    current_map = SlotMap(
        previous_map.version, shards, assignment.tolist(), salted_hashes
    )
    if current_map != previous_map:
        current_map = SlotMap(
            previous_map.version + 1, shards, assignment.tolist(), salted_hashes
        )
        store.save(current_map)

    schema = StructType().add("virtual_slot", "long").add("shard", "integer")
    shard_lookup = literal_rows(
        docs.sparkSession, list(enumerate(current_map.shard_of_slot)), schema
    )
    with_shards = with_slots.join(F.broadcast(shard_lookup), "virtual_slot").select(
        "doc_id", "size", "text_crc32", *schema.names
    )
    rows_per_shard = dict(
        enumerate(np.bincount(assignment, slot_rows, shards).astype(np.int64).tolist())
    )
    with_positions = number_rows(
        with_shards, "shard", rows_per_shard, ["doc_id", "text_crc32"], "position"
    )
    return with_positions.withColumn("map_version", F.lit(current_map.version))


def shard_of(slot_map: SlotMap) -> Column:
    """Compute a row's shard from ``doc_id`` and ``text``, even if the row was not used to build the map."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    slot = _virtual_slot(
        F.col("doc_id").cast("long"),
        text_hash,
        len(slot_map.shard_of_slot),
        slot_map.spread,
    )
    return F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")[
        slot.cast("int")
    ]


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``docs`` as Parquet, partitioned by ``shard``. ``path`` must not already exist.

    Any existing ``shard`` column is replaced. Large shards are written by multiple tasks.
    """
    docs.withColumn("shard", shard_of(slot_map)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)
