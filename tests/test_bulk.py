"""Tests that bulk operations on readings use as few shuffles as possible."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heliotrip.functions.times import SECONDS_PER_HOUR
from heliotrip.jobs import late_files
from heliotrip.operators import readings
from heliotrip.plans import store
from heliotrip.plans.store import READINGS, StoredReadings
from heliotrip.queries import streams
from heliotrip.queries.folders import load_delivery
from heliotrip.sources.snapshots import Draft, Snapshot, commit
from tests.rows import make_input_df, rows_of, session_options, table, write_inputs

# Readings on both sides of period boundaries, including duplicate keys, a null timestamp and a null circuit ID.
DELIVERED_READINGS = [
    *(
        (hour * SECONDS_PER_HOUR + second, c_id, 0, 1.0)
        for hour in range(4)
        for second in (-7, -2, 3, 9)
        for c_id in (1, 2, 3)
    ),
    (3, 1, None, None),
    (3, 1, 4, 2.0),
    (3, 1, 60, 3.0),
    (3, 1, 60, 6e6),
    (5 * SECONDS_PER_HOUR + 2, 2, 0, 1.0),
    (None, 1, 5, 1.0),
    (3, None, 5, 1.0),
]
CORRECTIONS = [
    (3, 1, 60, 6.0),
    (SECONDS_PER_HOUR + 4, 1, 0, None),
    (5 * SECONDS_PER_HOUR - 3, 2, 5, 1.0),
    (9 * SECONDS_PER_HOUR, 4, 30, 1.0),
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@contextmanager
def written() -> Iterator[dict[str, DataFrame]]:
    """Capture the last DataFrame written to each table. The yielded dict is only populated on exit."""
    tables = {}
    with patch.object(
        Draft, "_write_files", autospec=True, side_effect=Draft._write_files
    ) as write_spy:
        yield tables
    tables.update(call.args[1:3] for call in write_spy.call_args_list)


def disable_broadcast():
    return patch.object(store, "fits_broadcast", return_value=False)


def create_store(spark, path, *, repaired: bool = True) -> Snapshot:
    with commit(spark, path) as draft:
        stored_readings = StoredReadings(draft, SECONDS_PER_HOUR)
        if repaired:
            stored_readings.repair()
        stored_readings.add(make_input_df("readings", DELIVERED_READINGS))
    return draft


def merge_late_lines(path, late_rows: list[tuple]) -> Snapshot:
    late_df = table(
        "ts timestamp, c_id bigint, d_key int, e double, v double, f double", late_rows
    )
    return late_files.merge_files(
        path, late_df.withColumns({"file_id": lit(1), "line_no": lit(2)})
    )


@pytest.mark.parametrize("repaired", [True, False])
def test_delivery_is_written_with_one_shuffle(spark, tmp_path, repaired):
    with written() as tables:
        stored_df = create_store(spark, tmp_path, repaired=repaired).read(READINGS)
    deduped_df = readings.dedupe_readings(make_input_df("readings", DELIVERED_READINGS))
    expected_df = (
        readings.repair_durations(deduped_df)
        if repaired
        else deduped_df.withColumn("d", col("d_key"))
    )
    assert rows_of(stored_df) == rows_of(expected_df, *stored_df.columns)
    assert count_shuffles(tables[READINGS]) == 1


def test_bulk_merge_matches_broadcast_merge_and_needs_no_join_on_read(spark, tmp_path):
    for name in ("few", "many"):
        create_store(spark, tmp_path / name)
    for late_rows in (CORRECTIONS, [(3, 1, 60, 5.0)]):
        broadcast_snapshot = merge_late_lines(tmp_path / "few", late_rows)
        with disable_broadcast():
            bulk_snapshot = merge_late_lines(tmp_path / "many", late_rows)
        assert rows_of(late_files.get_readings_with_origin(bulk_snapshot)) == rows_of(
            late_files.get_readings_with_origin(broadcast_snapshot)
        )
    assert "Join" not in get_physical_plan(bulk_snapshot.read(READINGS))


def test_origin_join_only_includes_merged_circuits(spark, tmp_path):
    create_store(spark, tmp_path)
    snapshot = merge_late_lines(tmp_path, CORRECTIONS)
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "join", autospec=True, side_effect=dataframe_cls.join
    ) as join_spy:
        origins_df = late_files.get_readings_with_origin(snapshot)
    (left_df,) = (
        call.args[0]
        for call in join_spy.call_args_list
        if "origin" in call.args[1].columns
    )
    assert rows_of(left_df.select("c_id").distinct()) == [(1,), (2,), (4,)]
    assert rows_of(origins_df.groupBy("origin").count()) == [
        ("inserted", 3),
        ("kept", 50),
        ("updated", 1),
    ]


def test_bulk_merge_lowers_stored_max_power_without_appending(spark, tmp_path):
    create_store(spark, tmp_path)
    with commit(spark, tmp_path) as draft:
        stored_readings = StoredReadings(draft)
        stored_readings.ranges.write(
            readings.power_ranges(
                stored_readings.read(), stored_readings.table.period().alias("period")
            )
        )
    assert rows_of(stored_readings.ranges.read().where("c_id = 1"), "highest_kw") == [
        (100.0,)
    ]
    with disable_broadcast():
        snapshot = merge_late_lines(tmp_path, CORRECTIONS)
    ranges_df = StoredReadings(snapshot).ranges.read()
    assert rows_of(ranges_df) == rows_of(readings.power_ranges(snapshot.read(READINGS)))
    assert ranges_df.where("c_id = 1").first().highest_kw < 1
    assert len(snapshot.folders(READINGS)) == len(snapshot.parts(READINGS))


def test_bulk_repair_is_written_with_one_shuffle(spark, tmp_path):
    create_store(spark, tmp_path, repaired=False)
    with disable_broadcast(), written() as tables, commit(spark, tmp_path) as draft:
        StoredReadings(draft).repair()
    stored_df = draft.read(READINGS)
    expected_df = readings.repair_durations(
        readings.dedupe_readings(make_input_df("readings", DELIVERED_READINGS))
    )
    assert rows_of(stored_df) == rows_of(expected_df, *stored_df.columns)
    with session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles(tables[READINGS]) == 1


def test_stream_backlog_is_written_with_one_shuffle(spark, tmp_path):
    with written() as tables:
        stored_df = streams.stream_ingest_readings(
            spark, write_inputs(tmp_path, {"readings": DELIVERED_READINGS})
        )
    assert rows_of(stored_df) == rows_of(
        readings.dedupe_readings(make_input_df("readings", DELIVERED_READINGS))
    )
    assert count_shuffles(tables[READINGS]) == 1


def test_delivery_readings_are_deduplicated_and_repaired_in_one_shuffle(
    spark, tmp_path
):
    repaired = load_delivery(
        spark,
        write_inputs(tmp_path, {"readings": DELIVERED_READINGS}),
        energy_only=False,
    ).readings()
    expected_df = readings.repair_durations(
        readings.dedupe_readings(make_input_df("readings", DELIVERED_READINGS))
    )
    assert count_shuffles(repaired) == 1
    assert rows_of(repaired) == rows_of(expected_df.drop("src_order"))
