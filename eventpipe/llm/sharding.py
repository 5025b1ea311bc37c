"""Hash sharding over a fixed set of virtual slots.

Each record hashes to one of a few thousand virtual slots, and a small map assigns slots to shards.
When the corpus grows or the shard count changes, the map is rebalanced and stored as a new
version. Only records in the changed slots move, and earlier layouts remain available.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from eventpipe.llm.corpus import text_or_empty, with_row_struct
from eventpipe.llm.prefix_sums import with_row_id, with_prefix_sum
from eventpipe.scratch import Workspace
from eventpipe.sources.files import Location

SLOT_COUNT = 4096

_UNASSIGNED = -1
# Slots are moved off a shard only if it exceeds the target size by more than this fraction.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard.

    Identical texts share a slot. A slot larger than the target shard size cannot be balanced, so
    records in these hot slots (``crowded``) are salted with their ids and rehashed over all slots.
    """

    shard_count: int
    shards: tuple[int, ...]
    crowded: frozenset[int] = frozenset()

    def slot_of(self, text_hash: Column, doc_id: Column) -> Column:
        slot_count = lit(len(self.shards))
        base_slot = pmod(text_hash, slot_count)
        salted_slot = pmod(xxhash64(text_hash, doc_id), slot_count)
        return (
            when(base_slot.isin(sorted(self.crowded)), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard_of(self, slot: Column) -> Column:
        return from_json(lit(json.dumps(self.shards)), "array<int>")[slot]

    def slots_to_revisit(self, other: SlotMap) -> list[int]:
        """Return the slots that may contain records that ``other`` assigns to a different shard.

        If a slot is no longer hot, its salted records could be anywhere, so all slots are returned.
        """
        if len(other.shards) != len(self.shards) or self.crowded - other.crowded:
            return list(range(len(self.shards)))
        reassigned = {
            slot
            for slot, shard in enumerate(self.shards)
            if other.shards[slot] != shard
        }
        return sorted(reassigned | (other.crowded - self.crowded))

    def rebalanced(self, slot_bytes: Mapping[int, int], shard_count: int) -> SlotMap:
        """Return a map with excess slots moved, largest first, to the least loaded shards."""
        sizes = [slot_bytes.get(slot, 0) for slot in range(len(self.shards))]
        largest_first = sorted(range(len(sizes)), key=lambda slot: -sizes[slot])
        target_bytes = sum(sizes) / shard_count
        shards = [
            shard if shard < shard_count else _UNASSIGNED for shard in self.shards
        ]

        excess = {
            shard: load - target_bytes
            for load, shard in _shard_loads(shards, sizes, shard_count)
            if load > target_bytes * (1 + _TOLERANCE) or shard_count != self.shard_count
        }
        for slot in largest_first:
            if 0 < sizes[slot] <= excess.get(shards[slot], 0):
                excess[shards[slot]] -= sizes[slot]
                shards[slot] = _UNASSIGNED

        load_heap = sorted(_shard_loads(shards, sizes, shard_count))
        for slot in largest_first:
            if shards[slot] != _UNASSIGNED:
                continue
            if sizes[slot]:
                load, shards[slot] = load_heap[0]
                heapq.heapreplace(load_heap, (load + sizes[slot], shards[slot]))
            else:
                shards[slot] = slot % shard_count
        return replace(self, shard_count=shard_count, shards=tuple(shards))


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned slot maps, stored as ``version=N`` tables in a folder. Assumes a single writer."""

    folder: Location

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return [
            version
            for version in self._begun()
            if self._table(version).holds_finished_write()
        ]

    def read(self, version: int) -> SlotMap:
        rows = sorted(
            self.folder.spark.read.parquet(self._table(version).path).collect()
        )
        hot_slots = frozenset(row.slot for row in rows if row.crowded)
        return SlotMap(rows[0].shard_count, tuple(row.shard for row in rows), hot_slots)

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, slot_map: SlotMap) -> None:
        slot = col("id").cast("int")
        slots_df = self.folder.spark.range(
            0, len(slot_map.shards), numPartitions=1
        ).select(
            slot.alias("slot"),
            slot_map.shard_of(slot).alias("shard"),
            slot.isin(sorted(slot_map.crowded)).alias("crowded"),
            lit(slot_map.shard_count).alias("shard_count"),
        )
        self._table(max(self._begun(), default=0) + 1).write_once(slots_df)

    def _begun(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return sorted(
            int(version) for key, _, version in name_parts if key == "version"
        )

    def _table(self, version: int) -> Location:
        return self.folder / f"version={version}"


def rebalance_slot_map(
    docs: DataFrame, store: SlotMapStore, shard_count: int, slot_count: int = SLOT_COUNT
) -> SlotMap:
    """Rebalance the stored map so that the documents' shards are roughly equal in bytes.

    A new version is stored only if the map changes. ``slot_count`` applies only to the first
    version and should be much larger than any future ``shard_count``.
    """
    with Workspace(docs.sparkSession, "sharding") as workspace:
        return _rebalance(
            workspace.store(_to_shard_records(docs), "records"),
            store,
            shard_count,
            slot_count,
        )


def assign_shards(
    docs: DataFrame, store: SlotMapStore, shard_count: int, slot_count: int = SLOT_COUNT
) -> DataFrame:
    """Rebalance the stored map as in `rebalance_slot_map` and assign each row to a shard.

    Returns ``doc_id``, ``size`` (text bytes, 0 if null, plus one separator byte), the
    ``text_crc32`` checksum, ``virtual_slot``, ``shard`` and the zero-based ``position`` within the
    shard. Duplicate rows get distinct positions in the same shard.
    """
    with Workspace(docs.sparkSession, "sharding") as workspace:
        records = workspace.store(with_row_id(_to_shard_records(docs)), "records")
        slot_map = _rebalance(records, store, shard_count, slot_count)
        assignments = records.withColumn("virtual_slot", _slot(slot_map)).drop(
            "text_hash"
        )
        assignments = assignments.withColumn(
            "shard", slot_map.shard_of(col("virtual_slot"))
        )
        order_by = ["virtual_slot", "doc_id", "text_crc32"]
        assignments = with_prefix_sum(assignments, "shard", order_by, lit(1))
    return assignments.withColumnRenamed("before", "position").drop("row_no")


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write each document as a ``row`` struct to a new Parquet table partitioned by ``shard``.

    Files are sorted by ``virtual_slot`` so that `moved_rows` can skip unchanged slots.
    """
    records = with_row_struct(
        docs, virtual_slot=slot_map.slot_of(_text_hash(), col("doc_id"))
    )
    records = records.withColumn("shard", slot_map.shard_of(col("virtual_slot")))
    sorted_records = records.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_records.write.partitionBy("shard").parquet(path)


def moved_rows(sharded_df: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Find the rows of a `write_shards` table that ``new_map`` assigns to a different shard.

    Returns each ``row`` with its ``old_shard`` and its new ``virtual_slot`` and ``shard``. There is
    no shuffle, and the slot filter is pushed down to the scan. Identical maps yield no rows.
    """
    new_slot = new_map.slot_of(_text_hash(), col("row.doc_id"))
    return (
        sharded_df.filter(col("virtual_slot").isin(old_map.slots_to_revisit(new_map)))
        .withColumn("text", col("row.text"))
        .select("row", col("shard").alias("old_shard"), new_slot.alias("virtual_slot"))
        .withColumn("shard", new_map.shard_of(col("virtual_slot")))
        .filter("shard <> old_shard")
    )


def _to_shard_records(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        _text_hash().alias("text_hash"),
    )


def _rebalance(
    records: DataFrame, store: SlotMapStore, shard_count: int, slot_count: int
) -> SlotMap:
    old_map = store.latest() or SlotMap(0, (_UNASSIGNED,) * slot_count)
    if not 0 < shard_count <= len(old_map.shards):
        raise ValueError(f"There can be from 1 to {len(old_map.shards)} shards.")
    slot_bytes = _slot_bytes(records, replace(old_map, crowded=frozenset()))
    target_bytes = sum(slot_bytes.values()) / shard_count
    hot_slots = old_map.crowded | {
        slot for slot, size in slot_bytes.items() if size > target_bytes
    }
    new_map = replace(old_map, crowded=hot_slots)
    new_map = new_map.rebalanced(
        _slot_bytes(records, new_map) if hot_slots else slot_bytes, shard_count
    )
    if new_map != old_map:
        store.add(new_map)
    return new_map


def _slot_bytes(records: DataFrame, slot_map: SlotMap) -> dict[int, int]:
    """Collect total bytes per slot. The result is bounded by the slot count, not the row count."""
    return dict(records.groupBy(_slot(slot_map).alias("slot")).sum("size").collect())


def _shard_loads(
    shards: Sequence[int], sizes: Sequence[int], shard_count: int
) -> list[tuple[int, int]]:
    """Return a ``(total_bytes, shard)`` pair for each shard."""
    loads = Counter()
    for shard, size in zip(shards, sizes):
        loads[shard] += size
    return [(loads[shard], shard) for shard in range(shard_count)]


def _slot(slot_map: SlotMap) -> Column:
    return slot_map.slot_of(col("text_hash"), col("doc_id"))


def _text_hash() -> Column:
    return xxhash64(text_or_empty())
