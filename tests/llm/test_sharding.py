"""Tests for slot maps: shard balance, stability under rebalancing, and versioning."""

import zlib
from collections import Counter, defaultdict
from itertools import count

import pytest
from xxhash import xxh64_intdigest

from heliotrip.errors import SettingsError, StoreError
from heliotrip.llm import sharding
from heliotrip.llm.sharding import SlotMap
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

ROWS = [(n, generate_text(n % 2900, 5 + n % 2900 % 60)) for n in range(3000)]


def measure_shard_balance(assignments):
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return len(sizes), max(sizes.values()) / min(sizes.values())


def test_assigns_contiguous_positions_and_colocates_duplicates(spark):
    rows = [*ROWS, *make_edge_case_rows()]
    docs = add_conflicting_columns(make_docs_df(spark, rows))
    slot_map = sharding.plan_shards(docs, 3)
    assignments = sharding.assign_shards(docs, slot_map).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    positions_by_shard = defaultdict(list)
    for row in assignments:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    assert measure_shard_balance(assignments) == (3, pytest.approx(1, abs=0.01))
    assert to_multiset(
        sharding.assign_shards(make_docs_df(spark, rows[::-1], partitions=5), slot_map)
    ) == to_multiset(assignments)


def test_heavily_duplicated_text_is_split_across_shards(spark):
    docs = make_docs_df(
        spark, [*ROWS, *((10_000 + n, generate_text(1, 35)) for n in range(1500))]
    )
    slot_map = sharding.plan_shards(docs, 16)
    assert list(slot_map.large_groups.values()) == [sharding.SPLIT_GROUP]
    assert measure_shard_balance(sharding.assign_shards(docs, slot_map).collect()) == (
        16,
        pytest.approx(1, abs=0.02),
    )


def test_splits_only_groups_exceeding_shard_size_and_matches_reference(spark):
    def hash_text(text):
        return xxh64_intdigest(text.encode(), seed=42)

    colliding_texts = (
        text
        for n in count()
        if hash_text(text := f"text {n:015d}") % sharding.N_SLOTS == 7
    )
    oversized, large, relocated, small = (next(colliding_texts) for _ in range(4))
    duplicates = [oversized] * 9000 + [large] * 1500 + [relocated] * 1400 + [small] * 4
    rows = dict([*ROWS, *enumerate(duplicates, 10_000)])
    docs = make_docs_df(spark, list(rows.items()))
    slot_map = sharding.plan_shards(docs, 16)
    (relocated_slot,) = set(slot_map.large_groups.values()) - {sharding.SPLIT_GROUP}

    def compute_expected_assignment(doc_id, text):
        salted_hash = xxh64_intdigest(
            doc_id.to_bytes(8, "little"), seed=hash_text(text)
        )
        slot = {oversized: salted_hash, relocated: relocated_slot}.get(
            text, hash_text(text)
        ) % sharding.N_SLOTS
        return doc_id, slot, slot_map.shard_of_slot[slot]

    assignments = sharding.assign_shards(docs, slot_map).collect()
    assert to_multiset(
        (row.doc_id, row.virtual_slot, row.shard) for row in assignments
    ) == to_multiset(compute_expected_assignment(*row) for row in rows.items())
    assert {
        row.virtual_slot for row in assignments if rows[row.doc_id] in (large, small)
    } == {7}
    assert measure_shard_balance(assignments) == (16, pytest.approx(1, abs=0.02))
    assert sharding.find_moved_documents(
        docs, slot_map, sharding.rebalance(docs, slot_map)
    ).isEmpty()


def test_rebalancing_minimises_data_movement(spark):
    docs = make_docs_df(spark, ROWS)
    initial_map = sharding.plan_shards(docs, 8)
    assert (
        sharding.rebalance(docs, initial_map).shard_of_slot == initial_map.shard_of_slot
    )

    scaled_up_map = sharding.rebalance(docs, initial_map, 9)
    moves = sharding.find_moved_documents(docs, initial_map, scaled_up_map).collect()
    assert {move.new_shard for move in moves} == {8} and len(moves) < len(ROWS) / 8
    assert measure_shard_balance(
        sharding.assign_shards(docs, scaled_up_map).collect()
    ) == (9, pytest.approx(1, abs=0.011))

    scaled_down_map = sharding.rebalance(docs, initial_map, 7)
    assert {
        move.old_shard
        for move in sharding.find_moved_documents(
            docs, initial_map, scaled_down_map
        ).collect()
    } == {7}


def test_versions_are_retained_and_never_overwritten(spark, tmp_path):
    docs = make_docs_df(spark, ROWS[:50])
    folder = str(tmp_path)
    map_v1 = sharding.plan_shards(docs, 2, n_slots=64)
    map_v2 = sharding.rebalance(docs, map_v1, 3)
    map_v1.save(spark, folder)
    map_v2.save(spark, folder)
    assert (SlotMap.load(spark, folder), SlotMap.load(spark, folder, 1)) == (
        map_v2,
        map_v1,
    )
    with pytest.raises(StoreError):
        map_v2.save(spark, folder)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    docs = make_docs_df(spark, ROWS[:200])
    slot_map = sharding.plan_shards(docs, 4)
    sharding.write_shards(
        add_conflicting_columns(docs), slot_map, str(tmp_path / "out")
    )
    assignments_df = sharding.assign_shards(docs, slot_map).select("doc_id", "shard")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "shard")
    ) == to_multiset(assignments_df)


def test_slots_are_evenly_distributed_for_empty_table(spark):
    docs = make_docs_df(spark, [])
    slot_map = sharding.plan_shards(docs, 4)
    assert set(Counter(slot_map.shard_of_slot).values()) == {sharding.N_SLOTS // 4}
    assert sharding.assign_shards(docs, slot_map).collect() == []
    with pytest.raises(SettingsError):
        sharding.plan_shards(docs, 0)
