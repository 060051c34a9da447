"""Size-balanced sharding over a fixed set of virtual slots, using only DataFrame functions.

Each document hashes to one of several thousand slots, and a small versioned map assigns each slot to a shard. Only
per-slot byte totals are collected to the driver. When the corpus or the shard count changes, the map is updated
incrementally: a few whole slots are reassigned, and all other documents stay in their shards.

The hash key is the text, so duplicates share a shard. If a slot exceeds the target shard size, the map records its
large duplicate groups by digest. A group that exceeds the target on its own is salted by id across all slots. Of the
remaining groups, the largest stays and each of the others moves to a lightly loaded slot. Small groups never change
slot.

A document's weight is its UTF-8 byte length plus one. Null text is treated as empty, null ids are hashed like any
other, and duplicate rows each get their own position. Documents are never split, so one larger than the target shard
size leaves the shards skewed. Other columns are ignored, and an empty table gets a round-robin slot assignment.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import asdict, dataclass, field, replace
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    try_element_at,
    when,
    xxhash64,
)

from heliotrip.errors import SettingsError, StoreError
from heliotrip.llm.frames import nested_literal, select_document_columns
from heliotrip.sources.files import Location
from heliotrip.sources.scratch import materialise

N_SLOTS = 4096
MAX_SLOTS = 1 << 20
# Rebalancing stops once shard sizes differ by no more than this fraction of their mean.
BALANCE_TOLERANCE = 0.01
# Sentinel slot for a duplicate group that is too large for one shard.
SPLIT_GROUP = -1

# Each shard's rows are numbered in this many independent salt buckets.
_N_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with the slot weights used to balance it.

    `large_groups` overrides the slot for some texts, mapping their SHA-256 digest to another slot or `SPLIT_GROUP`.
    All of these texts hash to one of `heavy_slots`.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    heavy_slots: list[int] = field(default_factory=list)
    large_groups: dict[str, int] = field(default_factory=dict)

    def virtual_slot(self) -> Column:
        """Return the virtual slot for a row with `doc_id` and `text`."""

        def hash_to_slot(*columns: Column) -> Column:
            return pmod(xxhash64(*columns), lit(len(self.shard_of_slot))).cast("int")

        default_slot = hash_to_slot(_text_or_empty())
        if not self.large_groups:
            return default_slot
        override = try_element_at(
            nested_literal(self.large_groups, "map<string, int>"),
            sha2(_text_or_empty(), 256),
        )
        slot = when(
            override == SPLIT_GROUP,
            hash_to_slot(_text_or_empty(), col("doc_id").cast("long")),
        ).otherwise(override)
        return coalesce(when(default_slot.isin(self.heavy_slots), slot), default_slot)

    def shard(self) -> Column:
        """Return the shard for a row with `doc_id` and `text`. The map is inlined as a literal to avoid a join."""
        return nested_literal(self.shard_of_slot, "array<int>")[self.virtual_slot()]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version to a folder of slot maps. Existing versions are never overwritten."""
        try:
            Location(spark, folder).publish(
                f"{self.version:08d}.json", json.dumps(asdict(self)).encode()
            )
        except FileExistsError as error:
            raise StoreError(
                f"{folder} already has version {self.version}; rebalance from its latest"
            ) from error

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, defaulting to the latest."""
        map_file = Location(spark, folder).last_matching(
            "[0-9]*.json" if version is None else f"{version:08d}.json"
        )
        if map_file is None:
            raise StoreError(f"{folder} has no such slot map")
        return cls(**json.loads(map_file.read_text()))


def plan_shards(docs_df: DataFrame, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
    """Build version 1 of a slot map. `n_slots` cannot change later, so set it far above any expected shard count."""
    if n_slots > MAX_SLOTS:
        raise SettingsError(f"a map has at most {MAX_SLOTS} slots")
    return rebalance(docs_df, SlotMap(0, 0, [-1] * n_slots, [0] * n_slots), n_shards)


def rebalance(
    docs_df: DataFrame, current_map: SlotMap, n_shards: int | None = None
) -> SlotMap:
    """Return the next version of a slot map, rebalanced for these documents and optionally a new shard count."""
    n_slots = len(current_map.shard_of_slot)
    n_shards = current_map.n_shards if n_shards is None else n_shards
    if not 0 < n_shards <= n_slots:
        raise SettingsError(
            f"{n_slots} slots can fill 1 to {n_slots} shards, not {n_shards}"
        )
    weighted_map = _reassign_large_groups(
        docs_df,
        _compute_slot_weights(
            docs_df,
            replace(current_map, version=current_map.version + 1, n_shards=n_shards),
        ),
    )
    return replace(
        weighted_map,
        shard_of_slot=_edit(
            current_map.shard_of_slot, weighted_map.slot_bytes, n_shards
        ),
    )


def assign_shards(docs_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `virtual_slot`, `shard` and `position` for each input row.

    Positions are contiguous from 0 within each shard, in a pseudo-random order that depends only on the row contents.
    """
    assigned_df = select_document_columns(docs_df).select(
        "doc_id",
        _size().alias("size"),
        crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        slot_map.virtual_slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
        _salt_bucket().alias("lane"),
    )
    assigned_df = materialise(assigned_df, "placements")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        assigned_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("earlier"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size")
        )
        - 1
    )
    positions_df = assigned_df.join(offsets_df, ["shard", "lane"]).withColumn(
        "position", col("earlier") + index_in_bucket
    )
    return positions_df.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "position"
    )


def write_shards(docs_df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents as Parquet, partitioned into `shard=N` folders. An existing `shard` column is replaced."""
    docs_df.withColumn("shard", slot_map.shard()).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def find_moved_documents(
    docs_df: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return `doc_id`, `old_shard` and `new_shard` for documents whose shard differs between the two maps."""
    shards_df = docs_df.select(
        "doc_id", old_map.shard().alias("old_shard"), new_map.shard().alias("new_shard")
    )
    return shards_df.where("old_shard != new_shard")


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _size() -> Column:
    return octet_length(_text_or_empty()).cast("long") + 1


def _salt_bucket() -> Column:
    return pmod(xxhash64("doc_id", _text_or_empty()), lit(_N_SALT_BUCKETS))


def _compute_slot_weights(docs_df: DataFrame, slot_map: SlotMap) -> SlotMap:
    bytes_by_slot = dict(
        docs_df.groupBy(slot_map.virtual_slot()).agg(F.sum(_size())).collect()
    )
    return replace(
        slot_map,
        slot_bytes=[
            bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.slot_bytes))
        ],
    )


def _reassign_large_groups(docs_df: DataFrame, slot_map: SlotMap) -> SlotMap:
    """Add overrides for large duplicate groups in skewed slots (fewer than 1 / `BALANCE_TOLERANCE` per shard)."""
    weights = slot_map.slot_bytes
    target_shard_bytes = sum(weights) / slot_map.n_shards
    heavy_slots = [
        slot for slot, weight in enumerate(weights) if weight > target_shard_bytes
    ]
    if not heavy_slots:
        return slot_map
    skewed_df = (
        select_document_columns(docs_df)
        .withColumn("slot", slot_map.virtual_slot())
        .where(col("slot").isin(heavy_slots))
    )
    groups_df = skewed_df.groupBy("slot", sha2(_text_or_empty(), 256)).agg(
        F.sum(_size()).alias("bytes"), count("*")
    )
    large_groups = groups_df.where(
        col("bytes") > BALANCE_TOLERANCE * target_shard_bytes
    ).collect()

    overrides, occupied_slots = {}, set()
    least_loaded_slots = cycle(sorted(range(len(weights)), key=weights.__getitem__))
    for slot, digest, group_bytes, n_docs in sorted(
        large_groups, key=lambda group: (-group.bytes, *group)
    ):
        if group_bytes > target_shard_bytes and n_docs > 1:
            overrides[digest] = SPLIT_GROUP
        elif slot in occupied_slots:
            overrides[digest] = next(least_loaded_slots)
        else:
            occupied_slots.add(slot)
    existing_splits = {
        digest: slot
        for digest, slot in slot_map.large_groups.items()
        if slot == SPLIT_GROUP
    }
    overrides = slot_map.large_groups | overrides | existing_splits
    if overrides == slot_map.large_groups:
        return slot_map
    return _compute_slot_weights(
        docs_df,
        replace(
            slot_map,
            heavy_slots=sorted({*slot_map.heavy_slots, *heavy_slots}),
            large_groups=overrides,
        ),
    )


def _edit(shard_of_slot: list[int], weights: list[int], n_shards: int) -> list[int]:
    """Greedily allocate unassigned slots, largest first, then move slots until the shards are balanced."""
    slots_by_shard: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < n_shards:
            slots_by_shard[shard].add(slot)
        else:
            unassigned_slots.append(slot)
    loads = [sum(weights[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -weights[slot]):
        # Assign empty slots round-robin, since they will fill evenly as the corpus grows.
        shard = load_heap[0][1] if weights[slot] else slot % n_shards
        slots_by_shard[shard].add(slot)
        loads[shard] += weights[slot]
        heapq.heapreplace(load_heap, (loads[load_heap[0][1]], load_heap[0][1]))

    while move := _find_next_move(slots_by_shard, loads, weights):
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= weights[slot]
        loads[target] += weights[slot]
    return [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for slot in slots
        )
    ]


def _find_next_move(
    slots_by_shard: list[set[int]], loads: list[int], weights: list[int]
) -> tuple[int, int, int] | None:
    """Return the next rebalancing move as (slot, source shard, target shard), or None if there is none.

    Picks the slot that brings a heavily loaded shard, or the least loaded one, closest to the mean load. Every move
    narrows the gap between the two shards.
    """
    mean_load = sum(loads) / len(loads)
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        if gap <= BALANCE_TOLERANCE * mean_load:
            break
        ideal_weight = min(loads[source] - mean_load, mean_load - loads[target])
        candidates = [
            (abs(weights[slot] - ideal_weight), slot)
            for slot in slots_by_shard[source]
            if 0 < weights[slot] < gap
        ]
        if candidates:
            return min(candidates)[1], source, target
    return None
