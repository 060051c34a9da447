"""Tests that shuffle count and task size stay bounded when the fleet is too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from heliotrip.operators.readings import filter_readings_by_circuits
from heliotrip.plans.cleaning import CleaningPlan
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.study import Study
from heliotrip.queries import cohorts, events, folders
from heliotrip.sources import scratch
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMN
from tests.rows import T0, rows_of, session_options, write_inputs

CIRCUITS = range(1, 201)
SECONDS = range(-120, 180, 5)
NUM_READINGS = len(CIRCUITS) * len(SECONDS)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
COARSE_PARTITIONING_CONF = {
    "spark.heliotrip.taskBytes": "4096",
    "spark.sql.shuffle.partitions": "1",
}


def row(table_name: str, **values) -> tuple:
    return tuple(
        values.get(column)
        for column in INPUT_SCHEMAS[table_name]
        if column != ORDER_COLUMN
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write inputs for one run of 5 s meters. The first ten circuits share a site; the rest have one site each."""
    site = {
        "s_state": "SA",
        "s_postcode": 5000,
        "ac": 5.0,
        "dc": 5000.0,
        "pv_installation_year_month": "2018-03",
    }
    run = {
        "run_id": 1,
        "region": "SA",
        "duration": 5,
        "load_start": -120,
        "load_end": 175,
        "t0": 0,
    }
    tables = {
        "readings": [
            (second, c_id, 5, 1e4 + c_id * second % 997)
            for c_id in CIRCUITS
            for second in SECONDS
        ],
        "circuits": [(c_id, max(c_id, 10), "pv_site", 1) for c_id in CIRCUITS],
        "sites": [row("sites", site_id=site_id, **site) for site_id in CIRCUITS],
        "postcodes": [row("postcodes", postcode=5000, lat=-34.9, lon=138.6)],
        "event_runs": [
            row(
                "event_runs",
                event_name="storm",
                event_lat=-34.0,
                event_lon=138.0,
                **run,
            )
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("large-fleet"), tables)


@pytest.fixture
def repaired(spark, folder) -> Delivery:
    delivery = folders.load_delivery(spark, folder)
    delivery.prepare("clean")
    return delivery


def collect_large_shuffle_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Execute `df` and return (records written, partition count) for each shuffle of over 25% of the readings."""

    def iter_shuffle_stats(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_stats(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_stats(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(i))

    df.collect()
    return [
        (n_records, n_partitions)
        for n_records, n_partitions in iter_shuffle_stats(
            df._jdf.queryExecution().executedPlan()
        )
        if n_records > NUM_READINGS / 4
    ]


def max_shuffle_partition_share(df: DataFrame) -> float:
    """Return the highest mean partition size among the large shuffles, as a fraction of all readings."""
    return (
        max(
            n_records / n_partitions
            for n_records, n_partitions in collect_large_shuffle_stats(df)
        )
        / NUM_READINGS
    )


@contextmanager
def intermediate_shuffles() -> Iterator[list[tuple[int, int]]]:
    """Yield a list that is filled on exit with the large-shuffle stats of each intermediate table written."""
    shuffle_stats = []
    with patch.object(
        scratch, "_write_table", side_effect=scratch._write_table
    ) as write_spy:
        yield shuffle_stats
    shuffle_stats += [
        shuffle
        for call in write_spy.call_args_list
        for shuffle in collect_large_shuffle_stats(call.args[2])
    ]


@pytest.mark.parametrize("rows_per_slice", [40, 1000])
def test_cleaning_shuffles_readings_by_circuit_once(
    spark, folder, repaired, rows_per_slice
):
    expected = CleaningPlan(folders.load_delivery(spark, folder)).tables()
    with session_options(
        NO_BROADCAST_CONF | {"spark.heliotrip.join.rowsPerSlice": str(rows_per_slice)}
    ):
        with intermediate_shuffles() as shuffle_stats:
            cleaned = CleaningPlan(repaired).tables()
        assert len(shuffle_stats) == len(
            collect_large_shuffle_stats(CleaningPlan(repaired).peaks())
        )
    assert list(map(rows_of, cleaned)) == list(map(rows_of, expected))


def test_load_event_joins_metadata_in_small_partitions(spark, folder):
    with session_options(NO_BROADCAST_CONF | COARSE_PARTITIONING_CONF):
        event_df = events.load_event(spark, folder)
        assert max_shuffle_partition_share(event_df) < 0.25
    assert event_df.count() == 2 * NUM_READINGS


@pytest.mark.parametrize("rows_per_slice", [40, 1000])
def test_peaks_avoid_second_shuffle_for_sites_with_one_solar_circuit(
    repaired, rows_per_slice
):
    with session_options(
        NO_BROADCAST_CONF | {"spark.heliotrip.join.rowsPerSlice": str(rows_per_slice)}
    ):
        assert len(collect_large_shuffle_stats(CleaningPlan(repaired).peaks())) == 1


@pytest.mark.parametrize(
    "options",
    [
        {},
        NO_BROADCAST_CONF,
        NO_BROADCAST_CONF | {"spark.heliotrip.join.rowsPerSlice": "1"},
    ],
)
def test_peaks_use_shortest_reading_per_circuit_for_any_join_strategy(
    spark, tmp_path, options
):
    single_solar_rows = [
        (0, 1, 30, 3e4),
        (0, 1, 60, 54e4),
        (60, 1, 30, None),
        (60, 1, 60, 12e4),
        (0, 2, 60, 6e6),
    ]
    multi_solar_rows = [
        (0, 3, 30, 3e4),
        (0, 3, 60, 54e4),
        (0, 4, 60, -18e4),
        (60, 3, 60, 18e4),
        (61, 4, 60, -18e4),
    ]
    edge_case_rows = [(0, 5, 60, 0.0), (60, 5, 60, 6e4), (0, 6, 60, 6e4)]
    solar_circuits = [
        (1, 1, "pv_site", 1),
        (3, 2, "pv_site", 1),
        (4, 2, "pv_site", -1),
        (5, 3, "pv_site", -1),
    ]
    tables = {
        "readings": single_solar_rows + multi_solar_rows + edge_case_rows,
        "circuits": [*solar_circuits, (2, 1, "load", 1), (6, None, "pv_site", 1)],
    }
    with session_options(options):
        peaks = rows_of(
            CleaningPlan(
                folders.load_delivery(spark, write_inputs(tmp_path, tables))
            ).peaks()
        )
    assert repr(peaks) == "[(1, 2.0), (2, 4.0), (3, 0.0)]"


def test_build_cleaned_store_shuffles_readings_once(spark, folder):
    with session_options(NO_BROADCAST_CONF), intermediate_shuffles() as shuffle_stats:
        store = folders.build_cleaned_store(Inputs(spark, folder))
    assert [n_records for n_records, _ in shuffle_stats] == [NUM_READINGS]
    assert store.cleaned.circuits.count() == len(CIRCUITS)


def test_filter_by_small_subset_of_large_circuit_table_does_not_shuffle_readings(
    spark, repaired
):
    fleet_df = scratch.materialise(
        spark.range(100_000).selectExpr("id AS c_id", "id < 50 AS changed"), "fleet"
    )
    with session_options({"spark.sql.autoBroadcastJoinThreshold": "4096"}):
        filtered_df = filter_readings_by_circuits(
            repaired.readings(), fleet_df.where("changed")
        )
        assert collect_large_shuffle_stats(filtered_df) == []
    assert rows_of(filtered_df) == rows_of(
        repaired.readings().where("c_id < 50"), *filtered_df.columns
    )


def test_power_ranges_of_repaired_delivery_do_not_shuffle_readings(
    spark, folder, repaired
):
    circuits_df = spark.range(5, 2000).toDF("c_id")
    with session_options(NO_BROADCAST_CONF), intermediate_shuffles() as shuffle_stats:
        ranges_df = repaired.power_ranges(circuits_df)
    assert shuffle_stats == []
    assert rows_of(ranges_df) == rows_of(
        folders.load_delivery(spark, folder).power_ranges(circuits_df)
    )


def test_response_bands_normalise_readings_in_small_partitions(spark, folder):
    with session_options(COARSE_PARTITIONING_CONF):
        bands_df = cohorts.approx_response_bands(spark, folder)
        n_records, n_partitions = max(collect_large_shuffle_stats(bands_df))
    assert n_records == NUM_READINGS and n_partitions > 4
    assert rows_of(bands_df, "ts", "circuits") == [
        (second, len(CIRCUITS)) for second in SECONDS
    ]


def test_t0_normalisation_shuffles_once_into_small_partitions(spark, folder):
    study = folders.build_raw_study(spark, folder)
    expected_df = Study(study.event, "raw").normalised
    with session_options(NO_BROADCAST_CONF | COARSE_PARTITIONING_CONF):
        ((n_records, n_partitions),) = collect_large_shuffle_stats(study.normalised)
    assert n_records == NUM_READINGS and n_partitions > 4
    assert rows_of(study.normalised, *expected_df.columns) == rows_of(expected_df)


def test_daily_norm_power_uses_small_partitions(spark, folder):
    with session_options(COARSE_PARTITIONING_CONF):
        normalised_df = events.daily_norm_power(spark, folder)
        assert max_shuffle_partition_share(normalised_df) < 0.25
    assert normalised_df.count() == NUM_READINGS
    assert rows_of(normalised_df.groupBy("c_id").max("c_id_daily_norm_power")) == [
        (c_id, 1.0) for c_id in CIRCUITS
    ]


def test_site_performance_aggregates_and_normalises_in_small_partitions(spark, folder):
    with session_options(COARSE_PARTITIONING_CONF):
        sites_df = events.site_performance(spark, folder)
        assert max_shuffle_partition_share(sites_df) < 0.25
    assert sites_df.count() == len(CIRCUITS[9:]) * len(SECONDS)
    t0_rows = rows_of(
        sites_df.where(sites_df.ts == T0),
        "site_id",
        "site_performance_factor",
        "site_norm_power",
    )
    assert t0_rows == [
        (10, 4.0, 1.0),
        *((site_id, 0.4, 1.0) for site_id in CIRCUITS[10:]),
    ]
