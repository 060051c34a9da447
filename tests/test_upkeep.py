"""Tests that compaction bounds folder count and write amplification in a continuously updated store."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from heliotrip.operators import readings
from heliotrip.sources import snapshots
from heliotrip.sources.snapshots import (
    MAX_CHANGE_FOLDERS,
    PartitionSpec,
    Snapshot,
    commit,
    count_tiers_to_keep,
)
from tests.rows import rows_of, session_options, table


@pytest.mark.parametrize("least_bytes", [snapshots.LEAST_BYTES_TO_REWRITE, 0])
def test_compaction_bounds_folder_count_and_preserves_rows(
    spark, tmp_path, monkeypatch, least_bytes
):
    monkeypatch.setattr(snapshots, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(snapshots, "LEAST_BYTES_TO_REWRITE", least_bytes)
    rng = random.Random(0)
    expected = {}
    partition_spec = PartitionSpec("parity", coalesce(col("k") % 2, lit(0)))

    def apply_changes(changes: dict[int | None, float | None]) -> Snapshot:
        old_rows = [(key, expected.pop(key)) for key in changes if key in expected]
        expected.update(
            new_rows := [
                (key, value) for key, value in changes.items() if value is not None
            ]
        )
        with commit(spark, tmp_path) as draft:
            draft.revise(
                "t",
                table("k int, v double", old_rows),
                table("k int, v double", new_rows),
                ["k"],
                partition_spec,
            )
        return draft

    initial_snapshot = apply_changes(
        {None: 0.0, 0: 0.0, 1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0}
    )
    bulk_snapshot = apply_changes(
        {4: None} | {key: rng.random() for key in range(5, 4000)}
    )
    for i in range(10):
        latest_snapshot = apply_changes(
            {key: rng.choice([None, rng.random()]) for key in (None, 0, 1, 2, 5)}
            | {10 + i: None}
        )
        assert all(
            len(latest_snapshot.folders("t", [partition])) <= 1 + 3
            for partition in (0, 1)
        )
    assert dict(
        rows_of(latest_snapshot.read("t"))
    ) == expected and latest_snapshot.read("t").count() == len(expected)
    assert initial_snapshot.read("t").count() == 6
    assert (
        set(bulk_snapshot.folders("t")) < set(latest_snapshot.folders("t"))
    ) == bool(least_bytes)


def test_write_amplification_is_bounded_over_a_month_of_batches():
    tier_sizes = []
    total_rewritten = 0
    num_batches = 30 * 24 * 60
    for _ in range(num_batches):
        tier_sizes.append(1)
        if len(tier_sizes) > MAX_CHANGE_FOLDERS:
            num_retained = count_tiers_to_keep(tier_sizes)
            tier_sizes[num_retained:] = [sum(tier_sizes[num_retained:])]
            total_rewritten += tier_sizes[-1]
        assert len(tier_sizes) <= MAX_CHANGE_FOLDERS
    assert total_rewritten < 12 * num_batches


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned after row group pruning, with column index filtering disabled."""
    with session_options({"parquet.filter.columnindex.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
