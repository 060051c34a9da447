"""Tests for query plan properties that only matter on large or skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, spark_partition_id

from heliotrip.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, TimeRange
from heliotrip.operators import keyed, readings
from heliotrip.queries import cleaning, ingest, quality
from heliotrip.queries.folders import load_delivery, build_event
from heliotrip.sources.snapshots import commit
from heliotrip.sources.time_tables import TimePartitionedTable
from tests.rows import T0, session_options, table, write_inputs
from tests.sql_check import assert_same_table

# Simulate large tables: disable automatic broadcast joins and treat any key with over 500 rows as hot.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    keyed.ROWS_PER_SALT_CONF: "500",
}
MANY_TASKS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = table(
        "key bigint, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    with session_options(LARGE_SCALE_CONF):
        assert_same_table(
            keyed.join_lookup(skewed_df, lookup_df, "key", how, spread_by="id"),
            skewed_df.join(lookup_df, "key", how),
        )


def test_salted_join_distributes_hot_and_null_keys(spark):
    with session_options(LARGE_SCALE_CONF | MANY_TASKS_CONF):
        lookup_df = table("key bigint, name string", [(7, "a"), (7, "b")])
        assert (
            max_partition_share(
                keyed.join_lookup(
                    make_skewed_df(spark), lookup_df, "key", "left", spread_by="id"
                )
            )
            < 0.12
        )


def test_hot_keys_beyond_broadcast_limit_are_salted(spark, monkeypatch):
    monkeypatch.setattr(keyed, "LISTED_KEYS", 1)
    skewed_df = make_skewed_df(spark)
    lookup_df = table("key bigint, name string", [(7, "a"), (8, "b")])
    with session_options(LARGE_SCALE_CONF | MANY_TASKS_CONF):
        joined_df = keyed.join_lookup(
            skewed_df, lookup_df, "key", "left", spread_by="id"
        )
        assert max_partition_share(joined_df) < 0.12
        assert_same_table(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_hot_circuit_keys_are_counted_once_from_raw_scan(
    spark, sample, monkeypatch, plan_of
):
    materialised_dfs = []
    original_materialise = keyed.materialise
    monkeypatch.setattr(
        keyed,
        "materialise",
        lambda df, label: materialised_dfs.append(df)
        or original_materialise(df, label),
    )
    with session_options(LARGE_SCALE_CONF):
        cleaning.interval_power(spark, sample)
    (plan,) = map(plan_of, materialised_dfs)
    assert "max_by" not in plan and "Window" not in plan


def test_readings_between_many_disjoint_runs_are_filtered_before_circuit_shuffle(
    spark, tmp_path
):
    rows = [(second, 1, 60, 1.0) for second in range(0, 40 * SECONDS_PER_DAY, 600)]
    time_ranges = [
        TimeRange(start, start + 600)
        for start in range(
            int(T0.timestamp()),
            int(T0.timestamp()) + 40 * SECONDS_PER_DAY,
            SECONDS_PER_DAY,
        )
    ]
    assert (
        load_delivery(spark, write_inputs(tmp_path, {"readings": rows}))
        .readings(time_ranges)
        .count()
        == 2 * 40
    )


@pytest.mark.parametrize(
    "repair", [readings.repair_durations, readings.repair_in_time_ranges]
)
def test_repair_distributes_single_circuit_across_partitions(spark, repair):
    single_circuit_df = spark.range(60_000).selectExpr(
        "1L AS c_id", "timestamp_seconds(id * 900) AS ts", "0 AS d_key"
    )
    with session_options(MANY_TASKS_CONF):
        assert max_partition_share(repair(single_circuit_df).where("d = 0")) < 0.12


def test_repair_in_time_ranges_shuffles_once_and_handles_range_boundaries(
    spark, plan_of
):
    readings_df = spark.range(3000).selectExpr(
        "id % 5 AS c_id", "timestamp_seconds(id) AS ts"
    )
    repaired_df = readings.repair_in_time_ranges(
        readings_df.withColumn("d_key", explode(lit([0, 60])))
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(repaired_df), re.MULTILINE)) == 1
    )
    with session_options(MANY_TASKS_CONF):
        assert dict(repaired_df.groupBy("d").count().collect()) == {
            0: 5,
            5: 2995,
            60: 3000,
        }


def test_write_task_count_scales_with_time_partition_size(spark, tmp_path):
    seconds_expr = "1 + if(id % 2 = 0, id % 3600, id % 72000)"
    skewed_df = spark.range(144_000, numPartitions=8).selectExpr(
        "id", f"timestamp_seconds({seconds_expr}) AS ts"
    )
    with session_options(MANY_TASKS_CONF), commit(spark, tmp_path) as draft:
        hourly_table = TimePartitionedTable(draft, "rows", SECONDS_PER_HOUR)
        hourly_table.write(skewed_df.repartition(8), hourly_table.periods_of(skewed_df))
    hot_file_count, *other_file_counts = (
        len(draft.read("rows", [period]).inputFiles()) for period in range(20)
    )
    assert hourly_table.read().count() == 144_000
    assert hot_file_count >= 6 and max(other_file_counts) <= 2


def test_run_time_range_is_pushed_down_to_scan(spark, sample, plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,",
        plan_of(ingest.scan_event_window(spark, sample)),
    )


def test_verdict_study_prunes_voltage_and_frequency_columns(spark, sample, plan_of):
    plan = plan_of(build_event(spark, sample).select_readings())
    assert (
        "ReadSchema: struct<src_order:bigint,ts:timestamp,c_id:bigint,d:int,e:double>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.dedupe_readings, 1),
        (ingest.scan_event_window, 2),
        (quality.sampled_seconds, 2),
    ],
)
def test_query_steps_share_shuffles_and_deduplicate_map_side(
    spark, sample, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert re.search(r"Exchange \(\d+\)\n[ :]+\+- HashAggregate", plan)
