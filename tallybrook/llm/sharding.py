"""Partition records into shards of nearly equal byte size using a fixed number of virtual slots.

Each record is hashed to a stable slot by its content. A small, versioned map assigns slots to
shards, so rebalancing or adding a shard updates the map and moves only the reassigned slots.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybrook.llm.corpus import collection_literal, hash_bucket, text_or_empty
from tallybrook.sources.storage import StoragePath

SLOTS = 4096
# Per-record overhead for the id, added to the text size.
HEADER_BYTES = 8
# Salt values per shard. Each is numbered independently, so no task processes a whole shard.
_LANES = 1024


@dataclasses.dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners`` holds the shard of each slot.

    Identical texts share a slot, and therefore a shard. The exception is a skewed text whose
    duplicates would overfill a shard: its hash is in ``scattered_texts`` and is salted by doc id.
    """

    version: int
    n_shards: int
    owners: list[int]
    scattered_texts: list[int]

    def shard(self, doc_id: Column, text_hash: Column) -> Column:
        """Return a column expression for the record's shard."""
        slot = _assign_slot(doc_id, text_hash, len(self.owners), self.scattered_texts)
        return collection_literal(self.owners, "ARRAY<INT>")[slot.cast("int")]


class SlotMapStore:
    """A directory of all slot map versions. If two writers save the same version, one fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)

    def save(self, slot_map: SlotMap) -> None:
        payload = json.dumps(dataclasses.asdict(slot_map))
        self._folder.add_text(self._name(slot_map.version), payload)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version, or by default the latest (``None`` if the store is empty)."""
        filenames = self._folder.names() if version is None else [self._name(version)]
        return (
            SlotMap(**json.loads((self._folder / filenames[-1]).read_text()))
            if filenames
            else None
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"


def describe_records(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, text_hash)`` per row, treating null text as empty."""
    text = text_or_empty()
    return docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def balance_shards(
    records: DataFrame, store: SlotMapStore, n_shards: int, n_slots: int = SLOTS
) -> SlotMap:
    """Save and return the next slot map version, balancing the records' bytes across shards.

    The first version fixes the number of slots. Later versions reassign a slot only if its shard
    was removed or the move improves the balance.
    """
    previous_map = store.load() or SlotMap(0, 0, [-1] * n_slots, [])
    n_slots = len(previous_map.owners)
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"there can be 1 to {n_slots} shards")
    sizes = _slot_bytes(records, n_slots, [])
    skewed_hashes = sorted(
        {
            *previous_map.scattered_texts,
            *_find_skewed_text_hashes(records, sizes, n_shards),
        }
    )
    if skewed_hashes:
        sizes = _slot_bytes(records, n_slots, skewed_hashes)
    slot_map = SlotMap(
        previous_map.version + 1,
        n_shards,
        _rebalance_slots(previous_map.owners, sizes, n_shards),
        skewed_hashes,
    )
    store.save(slot_map)
    return slot_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``shard`` and its zero-based, contiguous ``position`` within that shard.

    The order within a shard is pseudo-random but deterministic. Duplicate rows and rows with a
    null id get distinct positions. ``records`` is read twice, so it should be materialized.
    """
    sharded = records.withColumns(
        {
            "shard": slot_map.shard(F.col("doc_id"), F.col("text_hash")),
            "lane": hash_bucket(_LANES, "text_hash", "doc_id"),
        }
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    salt_offsets = (
        sharded.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("before"))
    )
    window_spec = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash")
    position = F.col("before") + F.row_number().over(window_spec) - 1
    return sharded.join(salt_offsets, ["shard", "lane"]).select(
        *records.columns, "shard", position.alias("position")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard, replacing any existing ``shard`` column."""
    shard = slot_map.shard(F.col("doc_id"), F.xxhash64(text_or_empty()))
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(output_dir)


def _assign_slot(
    doc_id: Column, text_hash: Column, n_slots: int, skewed_hashes: Sequence[int]
) -> Column:
    default_slot = F.pmod(text_hash, F.lit(n_slots))
    salted_slot = hash_bucket(n_slots, doc_id.cast("long"), text_hash)
    return F.when(text_hash.isin(list(skewed_hashes)), salted_slot).otherwise(
        default_slot
    )


def _slot_bytes(
    records: DataFrame, n_slots: int, skewed_hashes: Sequence[int]
) -> list[int]:
    slot = _assign_slot(F.col("doc_id"), F.col("text_hash"), n_slots, skewed_hashes)
    sizes = dict(records.groupBy(slot.alias("slot")).agg(F.sum("size")).collect())
    return [sizes.get(slot, 0) for slot in range(n_slots)]


def _find_skewed_text_hashes(
    records: DataFrame, sizes: Sequence[int], n_shards: int
) -> Iterator[int]:
    """Yield text hashes to salt, largest total size first, until each slot fits in a shard."""
    n_slots = len(sizes)
    target_shard_bytes = sum(sizes) / n_shards
    excess_bytes = {
        slot: size - target_shard_bytes
        for slot, size in enumerate(sizes)
        if size > target_shard_bytes
    }
    if not excess_bytes:
        return
    skewed_slot_records = records.filter(
        F.pmod("text_hash", F.lit(n_slots)).isin(list(excess_bytes))
    )
    text_sizes = skewed_slot_records.groupBy("text_hash").agg(
        F.sum("size").alias("size")
    )
    # The collect is bounded: fewer than n_slots texts can each exceed the average slot size.
    heavy_hitters = text_sizes.filter(F.col("size") > sum(sizes) / n_slots).select(
        "size", "text_hash"
    )
    for size, text_hash in sorted(heavy_hitters.collect(), reverse=True):
        if excess_bytes[text_hash % n_slots] > 0:
            excess_bytes[text_hash % n_slots] -= size
            yield text_hash


def _rebalance_slots(
    owners: Sequence[int], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Place unassigned slots, largest first, on the least-loaded shard, then rebalance greedily."""
    owners, loads = list(owners), [0] * n_shards
    slots_by_shard = [set() for _ in range(n_shards)]

    def assign_to_shard(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += sizes[slot]
        slots_by_shard[shard].add(slot)

    unassigned_slots = []
    for slot, shard in enumerate(owners):
        if 0 <= shard < n_shards:
            assign_to_shard(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        # Assign empty slots round-robin so that future records are also evenly distributed.
        assign_to_shard(
            slot, loads.index(min(loads)) if sizes[slot] else slot % n_shards
        )

    while True:
        least_loaded_shard = loads.index(min(loads))
        for shard in sorted(range(n_shards), key=lambda shard: -loads[shard]):
            imbalance = loads[shard] - loads[least_loaded_shard]
            if movable_slots := [
                slot
                for slot in sorted(slots_by_shard[shard])
                if 0 < sizes[slot] < imbalance
            ]:
                break
        else:
            return owners
        slot = min(movable_slots, key=lambda slot: abs(2 * sizes[slot] - imbalance))
        slots_by_shard[shard].remove(slot)
        loads[shard] -= sizes[slot]
        assign_to_shard(slot, least_loaded_shard)
