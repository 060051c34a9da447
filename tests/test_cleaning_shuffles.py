"""Tests that cleaning does not shuffle partial aggregates in proportion to the readings, whatever the task count."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from heliotrip.functions.times import SECONDS_PER_HOUR
from heliotrip.operators import site_cleaning
from heliotrip.operators.keyed import ROWS_PER_SALT_CONF, SALT_COLUMN
from heliotrip.plans.cleaning import CleaningPlan
from heliotrip.queries import folders
from heliotrip.session import TASK_BYTES_KEY
from tests.rows import rows_of, session_options, write_inputs
from tests.test_large_fleet import (
    CIRCUITS,
    NO_BROADCAST_CONF,
    NUM_READINGS,
    intermediate_shuffles,
    row,
    collect_large_shuffle_stats,
)

HOURS = range(NUM_READINGS // len(CIRCUITS))
MANY_TASKS_CONF = {
    TASK_BYTES_KEY: "4096",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def power_kw(c_id: int, hour: int) -> int:
    return c_id * hour % 7


def write_hourly_fleet(path, circuits_per_site: int) -> str:
    site_defaults = {
        "s_state": "SA",
        "s_postcode": 5000,
        "ac": 5.0,
        "dc": 5000.0,
        "pv_installation_year_month": "2018-03",
    }
    tables = {
        "readings": [
            (hour * SECONDS_PER_HOUR, c_id, 60, 6e4 * power_kw(c_id, hour))
            for hour in HOURS
            for c_id in CIRCUITS
        ],
        "circuits": [
            (c_id, c_id // circuits_per_site, "pv_site", 1) for c_id in CIRCUITS
        ],
        "sites": [
            row("sites", site_id=site_id, **site_defaults) for site_id in CIRCUITS
        ],
        "postcodes": [row("postcodes", postcode=5000, lat=-34.9, lon=138.6)],
    }
    return write_inputs(path, tables)


def test_readings_spanning_many_tasks_are_shuffled_once_despite_broadcastable_circuits(
    spark, tmp_path
):
    delivery = folders.load_delivery(
        spark, write_hourly_fleet(tmp_path, circuits_per_site=1)
    )
    expected = delivery.cleaned
    with session_options(MANY_TASKS_CONF), intermediate_shuffles() as shuffle_stats:
        cleaned = CleaningPlan(delivery).tables()
    assert [row_count for row_count, _ in shuffle_stats] == [NUM_READINGS]
    assert list(map(rows_of, cleaned)) == list(map(rows_of, expected))


@pytest.mark.parametrize("options", [{}, NO_BROADCAST_CONF, {ROWS_PER_SALT_CONF: "40"}])
def test_multi_circuit_site_totals_are_reduced_to_peaks_within_partitions(
    spark, tmp_path, options
):
    delivery = folders.load_delivery(
        spark, write_hourly_fleet(tmp_path, circuits_per_site=2)
    )
    delivery.prepare("clean")
    with session_options(MANY_TASKS_CONF | options):
        peaks_df = CleaningPlan(delivery).peaks()
        shuffle_row_counts = [
            row_count for row_count, _ in collect_large_shuffle_stats(peaks_df)
        ]
    circuits_by_site = {
        site_id: [c_id for c_id in CIRCUITS if c_id // 2 == site_id]
        for site_id in range(101)
    }
    expected_peaks = {
        site_id: max(sum(power_kw(c_id, hour) for c_id in c_ids) for hour in HOURS)
        for site_id, c_ids in circuits_by_site.items()
    }
    assert dict(peaks_df.collect()) == expected_peaks
    assert len(shuffle_row_counts) == 2 and min(shuffle_row_counts) > 0.9 * NUM_READINGS


def test_single_day_of_skewed_site_is_aggregated_across_many_partitions(spark):
    reading_exprs = (
        "id % 800 AS c_id",
        "timestamp_seconds(60 * (1 + id div 800)) AS ts",
        "60 AS d",
        "60 AS d_key",
    )
    power_df = spark.range(80_000).selectExpr(
        *reading_exprs,
        "1d power_kw",
        "1L site_id",
        "800L site_circuits",
        f"0L {SALT_COLUMN}",
    )
    with session_options(MANY_TASKS_CONF):
        totals = (
            site_cleaning._sum_power_from_slices(power_df)
            .select("power_kw", spark_partition_id())
            .collect()
        )
    assert [total for total, _ in totals] == [800.0] * 100
    assert len({partition_id for _, partition_id in totals}) > 20


def test_hot_keys_are_detected_without_shuffling_counts_for_all_circuits(
    spark, tmp_path
):
    cold_key_rows = [(0, c_id, 60, 1.0) for c_id in range(3, 3 * NUM_READINGS)]
    hot_key_rows = [
        (second, c_id, 1, 1.0)
        for c_id, count in [(0, 100), (1, 101), (2, 250)]
        for second in range(count)
    ]
    delivery = folders.load_delivery(
        spark, write_inputs(tmp_path, {"readings": cold_key_rows + hot_key_rows})
    )
    with session_options(
        {ROWS_PER_SALT_CONF: "100"}
    ), intermediate_shuffles() as shuffle_stats:
        hot_keys_df, default_salt_count = delivery.busy_circuits.slicing
    assert (
        rows_of(hot_keys_df.select("_hot_key.c_id", SALT_COLUMN)) == [(1, 2), (2, 3)]
        and default_salt_count == 1
    )
    assert sum(row_count for row_count, _ in shuffle_stats) < len(cold_key_rows) / 4
