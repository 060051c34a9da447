"""Tests for data quality checks, profiling and comparisons, using hand-computed values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from heliotrip.labels import DroopVerdict, Response, Standard, Variant
from heliotrip.operators import (
    checks,
    cohorts,
    comparisons,
    normalise,
    profiling,
    recovery,
    registry,
)
from heliotrip.operators.readings import dedupe_readings
from heliotrip.operators.selection import count_circuits_by_offset
from heliotrip.operators.site_cleaning import rescale_dc
from heliotrip.operators.supply import compute_voltage_dip_response
from heliotrip.plans.event import Event
from heliotrip.plans.study import Study
from heliotrip.queries import compliance, events, fleet, ingest, quality
from heliotrip.queries.folders import build_event
from heliotrip.settings import CohortFilter, Settings
from tests import small_fleet
from tests.rows import make_input_df, rows_of, table, format_timestamp, write_inputs

RIDE = Response.RIDE_THROUGH
CURTAIL = Response.CURTAIL
TRIP = Response.DISCONNECT


def responses(*rows):
    return table("run_id bigint, c_id bigint, response_category string", rows)


def write_small_fleet(folder, **tables):
    return write_inputs(folder, {**small_fleet.tables(), **tables})


def test_check_sites_counts_violating_rows_or_values_per_rule():
    sites = [
        (1, 5000, "SA", 5.0),
        (1, 5000, "SA", 5.0),
        (2, 800, "NT", math.nan),
        (2, None, "sa", None),
    ]
    sites += [
        (3, 1, "ACT", 1.0),
        (3, 2, "ACT", 1.0),
        (3, 3, None, 1.0),
        (None, None, None, None),
    ]
    assert rows_of(checks.check_sites(make_input_df("sites", sites))) == [
        (2, "missing ac", 2),
        (2, "several postcodes", 2),
        (2, "several states", 2),
        (2, "unknown state", 2),
        (3, "several postcodes", 3),
        (3, "several states", 2),
        (3, "unknown state", 1),
    ]


def test_check_lookups_counts_violations_for_all_rules():
    registry_rows = [
        ("2015-10-01", "NT", "<30 kW", 1, 1.0),
        ("2015-02-30", "nt", "30-100kW", 1, math.inf),
        (None, None, "big"),
    ]
    postcodes = [(1, 1.0, 1.0), (None, math.nan, 1.0), (2, None, 1.0)]
    violations_df = checks.check_lookups(
        make_input_df("registry_by_size", registry_rows),
        make_input_df("postcodes", postcodes),
    )
    expected = {
        "date": 2,
        "state": 2,
        "sizegroup": 1,
        "capacity": 2,
        "history": 1,
        "postcode": 1,
        "lon": 2,
        "lat": 0,
    }
    assert rows_of(violations_df, "rule", "violations", "passed") == sorted(
        (rule, n, n == 0) for rule, n in expected.items()
    )


def test_profile_counts_raw_values_and_picks_earliest_peak_timestamp():
    readings = [
        (0, 1, 5),
        (10, 1, 5),
        (10, 1, 60),
        (20, 1, 5),
        (20, 2, 5),
        (30, 1, 5),
        (30, 1, 5),
        (40, None, 5),
    ]
    sites = [(1, 5000, "SA", 1.0, 1.0, "SMA", ""), (1, 5000, "SA", 1.0, 1.0, "sma")]
    sites += [(None, 5001, None, 1.0, 1.0, "SMA ")]
    tables = (
        make_input_df("circuits", [(1,), (1,), (7,), (None,)]),
        make_input_df("sites", sites),
    )
    profile_df = profiling.profile_dataset(
        dedupe_readings(make_input_df("readings", readings)), *tables
    )
    assert rows_of(profile_df) == [(6, 0, 30, 10, 2, 3, 1, 1, 2)]


def test_approx_circuit_count_is_independent_of_duplicates_and_partitioning(spark):
    days_df = spark.range(36_000).selectExpr("id", "id div 6000 AS day")
    readings_df = days_df.selectExpr(
        "id % 6000 + day * 500 AS c_id", "timestamp_seconds(day * 86400) AS ts"
    )
    input_dfs = (
        readings_df,
        readings_df.union(readings_df),
        readings_df.repartition(13),
    )
    baseline, *others = (
        rows_of(profiling.count_reporting_circuits(df), "period", "circuits")
        for df in input_dfs
    )
    assert others == [baseline, baseline]
    assert [n_circuits for _, n_circuits in baseline] == pytest.approx(
        [8500, *[6000] * 6, 8500], rel=0.05
    )


def test_scan_circuits_returns_deduplicated_repaired_readings_for_edited_circuits(
    spark, tmp_path
):
    readings = [
        (0, 1, 5, 1.0),
        (5, 1, None, 2.0),
        (5, 1, 0, 3.0),
        (5, 2, 5, 4.0),
        (5, None, 5, 5.0),
    ]
    edits = [
        (1, "x", None, 1),
        (2, "y", None, 1),
        (3, "x", None, None),
        (4, "x", None, 9),
    ]
    scanned_df = ingest.scan_circuits(
        spark, write_inputs(tmp_path, {"readings": readings, "analyst_edits": edits})
    )
    assert rows_of(scanned_df, "c_id", "ts", "d_key", "d", "e") == [
        (1, 0, 5, 5, 1.0),
        (1, 5, 0, 5, 3.0),
    ]


def test_build_dataset_reconciles_row_counts(spark, tmp_path):
    base_tables = small_fleet.tables()
    extra_rows = {
        "readings": [
            (None, 1, 60),
            (0, None, 60),
            (0, 1, 60),
            (3605, 1, 0),
            (0, 1, 30),
        ],
        "circuits": [(None, 101), (1, 101)],
        "sites": [(None,), base_tables["sites"][0]],
        "postcodes": [(5000, 1.0, 1.0)],
        "manufacturer_map": [("Odd", "Odd"), (None, "Odd")],
    }
    folder = write_small_fleet(
        tmp_path, **{name: base_tables[name] + extra_rows[name] for name in extra_rows}
    )
    assert rows_of(ingest.build_dataset(spark, folder)) == [
        ("circuits", 14, 1, 1, 12),
        ("manufacturer_map", 4, 1, 0, 3),
        ("postcodes", 3, 0, 1, 2),
        ("readings", 255, 2, 2, 251),
        ("sites", 14, 1, 0, 13),
    ]


def test_zone_shares_group_null_zones_and_categories_separately():
    labels = [
        ("1 Zone", TRIP),
        ("1 Zone", TRIP),
        ("1 Zone", TRIP),
        ("1 Zone", None),
        (None, RIDE),
    ]
    schema = "run_id bigint, variant string, zone string, response_category string"
    shares_df = cohorts.compute_zone_shares(
        table(schema, [(1, "raw", *label) for label in labels])
    )
    assert rows_of(
        shares_df, "zone", "response_category", "circuits", "zone_circuits", "share"
    ) == [
        (None, RIDE, 1, 1, 1.0),
        ("1 Zone", None, 1, 4, 0.25),
        ("1 Zone", TRIP, 3, 4, 0.75),
    ]


def test_postcode_disconnection_rate_counts_all_circuits_and_rounds_half_to_even():
    rows = [
        (5000, TRIP),
        *[(5000, None)] * 7,
        (None, Response.DROP_TO_ZERO),
        (None, Response.DROPOUT),
    ]
    schema = "run_id bigint, variant string, s_postcode int, response_category string, lat double, lon double"
    rates_df = cohorts.disconnection_rate_by_postcode(
        table(schema, [(1, "raw", *row) for row in rows])
    )
    columns = ("s_postcode", "num_disconnects", "system_count", "percentage_disconnect")
    assert rows_of(rates_df, *columns) == [(None, 1, 2, 0.5), (5000, 1, 8, 0.12)]


def test_cleaning_impact_distinguishes_missing_circuit_from_null_category():
    raw_df = responses((1, 1, RIDE), (1, 2, RIDE), (1, 3, None), (1, 4, TRIP))
    clean_df = responses((1, 1, TRIP), (1, 2, TRIP), (1, 4, None), (1, 5, RIDE))
    assert rows_of(comparisons.compare_raw_and_cleaned(raw_df, clean_df)) == [
        (1, RIDE, TRIP, 2),
        (1, TRIP, "NA", 1),
        (1, "Absent", RIDE, 1),
        (1, "NA", "Absent", 1),
    ]


def test_compare_durations_only_pairs_runs_with_same_event_and_t0():
    runs = [
        (1, "a", "SA", 60, 0),
        (2, "a", "SA", 5, 0),
        (3, "a", "SA", 30, 5),
        (4, "b", "SA", 30, 0),
    ]
    runs = table(
        "run_id bigint, event_name string, region string, duration int, t0 timestamp",
        runs,
    )
    first_circuit_rows = [(1, 1, CURTAIL), (2, 1, TRIP), (3, 1, TRIP), (4, 1, TRIP)]
    responses_df = responses(
        *first_circuit_rows, (1, 2, None), (2, 2, RIDE), (2, 3, RIDE)
    )
    assert rows_of(comparisons.compare_durations(responses_df, runs)) == [
        (2, 1, RIDE, "NA", 1),
        (2, 1, TRIP, CURTAIL, 1),
    ]


def test_multiple_runs_of_same_event_count_as_one_trip():
    run_rows = [(1, "a", 0), (2, "a", 5), (3, "b", 90), (4, "c", 99)]
    runs_df = table("run_id bigint, event_name string, t0 timestamp", run_rows)
    first_circuit_rows = [
        (1, 1, TRIP),
        (2, 1, TRIP),
        (3, 1, RIDE),
        (4, 1, Response.NOT_ENOUGH_DATA),
    ]
    responses_df = responses(
        *first_circuit_rows,
        (1, 2, Response.DROP_TO_ZERO),
        (3, 2, TRIP),
        (1, 3, Response.DROPOUT),
    )
    assert rows_of(comparisons.summarise_circuit_trips(responses_df, runs_df)) == [
        (1, 2, 1, False, 5),
        (2, 2, 2, True, 90),
    ]


def test_20_percent_reduction_is_non_compliant_from_50_percent_threshold(
    spark, tmp_path
):
    """At 51 Hz the ideal power reduction is 0.75 / 1.75, so a 20% reduction is 47% of the ideal."""
    readings = [
        (60 * minute, 1, 60, 240_000 * (1 if minute <= 0 else 0.8))
        for minute in range(-5, 16)
    ]
    sweep_df = compliance.droop_threshold_sweep(
        spark, write_small_fleet(tmp_path, readings=readings)
    )
    assert rows_of(sweep_df, "threshold_pct", "compliance_status", "circuits") == [
        (
            percent,
            DroopVerdict.COMPLIANT if percent <= 40 else DroopVerdict.NON_COMPLIANT,
            1,
        )
        for percent in range(10, 101, 10)
    ]


def test_capacity_uses_latest_entry_as_of_local_run_start_date():
    registry_rows = [
        (13, "SA", "new", 1.0),
        (14, "SA", "new", 2.0),
        (15, "SA", "new", 3.0),
    ]
    registry_rows += [(1, "SA", "old", 0.0), (1, "WA", "new", 9.0)]
    schema = "date date, s_state string, standard_version string, standard_capacity double, manufacturer string"
    capacities_df = table(
        schema, [(date(2022, 1, day), *rest, "A") for day, *rest in registry_rows]
    )
    runs_df = table(
        "run_id bigint, region string, load_start timestamp",
        [(1, "SA", -36_001), (2, "SA", -36_000)],
    )
    assert rows_of(
        registry.get_capacity_as_of(capacities_df, runs_df),
        "run_id",
        "standard_version",
        "registry_capacity",
    ) == [
        (1, "new", 2.0),
        (1, "old", 0.0),
        (2, "new", 3.0),
        (2, "old", 0.0),
    ]


def test_daily_norm_power_is_fraction_of_max_signed_power():
    rows = [(1, 0, -1, 2.0), (1, 60, -1, -1.0), (2, 60, 1, 1.0), (3, 0, 1, 0.0)]
    schema = "run_id bigint, t0 timestamp, c_id bigint, ts timestamp, polarity int, power_kw double"
    ranges_df = table(
        "c_id bigint, lowest_kw double, highest_kw double",
        [(1, -8.0, 9.0), (2, 0.0, 4.0), (3, -1.0, 0.0)],
    )
    normalised_df = normalise.with_daily_norm_power(
        table(schema, [(1, 0, *row) for row in rows]), ranges_df
    )
    assert rows_of(
        normalised_df, "c_id", "ts", "c_id_daily_norm_power", "pre_event_norm_power"
    ) == [
        (1, 0, 0.25, 0.25),
        (1, 60, -0.125, 0.25),
        (2, 60, 0.25, None),
        (3, 0, None, None),
    ]


def test_offset_counts_default_to_lowest_on_tie_and_count_first_readings_only():
    rows = [(55, True, True), (10, True, True), (33, True, False), (55, False, True)]
    schema = "run_id bigint, d int, ts timestamp, is_sized boolean, is_first boolean"
    counts_df = count_circuits_by_offset(table(schema, [(1, 30, *row) for row in rows]))
    assert rows_of(counts_df) == [(1, 3, 0, False), (1, 10, 1, True), (1, 25, 1, False)]


def test_multi_state_site_is_flagged_and_does_not_add_other_state_capacity(
    spark, tmp_path
):
    base_tables = small_fleet.tables()
    sites = [
        (101, 3000, "VIC", 5.0, 6000.0, "odd", "M1", "2018-03"),
        *base_tables["sites"],
    ]
    vic_registry_rows = [
        (day, "VIC", size, number, 1000 * kw)
        for day, _, size, number, kw in base_tables["registry_by_size"]
    ]
    folder = write_small_fleet(
        tmp_path,
        sites=sites,
        registry_by_size=base_tables["registry_by_size"] + vic_registry_rows,
    )
    # Eight of the nine other sites run at 0.8 of their capacity, and one has reversed polarity. SA has 2,000 kW.
    fleet_kw = dict(rows_of(fleet.upscaled_timeseries(spark, folder), "ts", "power_kw"))
    assert fleet_kw[0] == pytest.approx(2000 * 0.8 * 7 / 9)
    assert rows_of(quality.screen_run_sites(spark, folder)) == [
        (1, 101, False, True, True, "VIC", 3000, True, 1, 21)
    ]


def test_detects_small_fleet_disturbance_without_using_event_runs(spark, tmp_path):
    """One circuit stops reporting and one has reversed polarity. Four of the other ten drop, three in one postcode."""
    centroid = (
        pytest.approx((3 * -34.9 - 30) / 4),
        pytest.approx((3 * 138.6 + 135) / 4),
    )
    assert rows_of(events.detect_disturbances(spark, write_small_fleet(tmp_path))) == [
        ("SA", 60, 0, 1, 10, 4, *centroid)
    ]


def test_meter_frequency_error_uses_only_logged_seconds(spark, tmp_path):
    grid_log = [
        (format_timestamp(second, 10), None, None, None, hertz)
        for second, hertz in ((-3, 40.0), (-2, 49.0), (0, 51.0))
    ]
    readings = [
        (second, 1, 5, 1.0, 1.0, hertz)
        for second, hertz in ((2, 50.5), (4, 50.0), (5, 1.0), (0, None))
    ]
    errors_df = quality.meter_frequency_error(
        spark, write_small_fleet(tmp_path, grid_frequency=grid_log, readings=readings)
    )
    assert rows_of(errors_df) == [
        (1, 5, "SA", 2, 50.25, 50.5, pytest.approx(math.sqrt(0.625)), 1.0)
    ]


def test_recovery_timestamp_follows_last_low_power_sample_in_window():
    power_by_standard = {
        Standard.OF_2005: [100, 96, 104, 100, 100, 100, 10],
        Standard.OF_2015: [100, 40, 110, 95, 97, 80, 50, 99, 0],
        Standard.TRANSITION: [100, 70, 70],
        Standard.VDRT: [0, 5],
    }
    rows = [
        (1, standard, 60 * minute, float(kw))
        for standard, series in power_by_standard.items()
        for minute, kw in enumerate(series)
    ]
    series = table(
        "run_id bigint, standard_version string, ts timestamp, power_kw double", rows
    )
    recovery_df = recovery.measure_fleet_recovery(
        series, make_input_df("event_runs", [small_fleet.RUN])
    )
    assert rows_of(
        recovery_df, "standard_version", "drop_kw", "recovered_ts", "energy_lost_kwh"
    ) == [
        (Standard.OF_2015, 60, 420, pytest.approx(139 / 60)),
        (Standard.OF_2005, 4, 0, 0),
        (Standard.TRANSITION, 30, None, 1),
    ]


def test_voltage_dip_is_rounded_down_and_rise_counts_as_zero():
    voltages = {
        1: [(0, 240), (60, 0), (300, 226), (301, 100)],
        2: [(0, 200), (5, 190)],
        3: [(0, 230), (5, 250)],
    }
    voltages |= {4: [(0, 240)], 5: [(0, 240), (5, 120)]}
    rows = [
        (1, 0, "new", c_id, second, float(v))
        for c_id, series in voltages.items()
        for second, v in series
    ]
    aligned_df = table(
        "run_id bigint, t0 timestamp, standard_version string, c_id bigint, ts timestamp, v double",
        rows,
    )
    responses_df = responses(
        (1, 1, TRIP),
        (1, 2, RIDE),
        (1, 3, CURTAIL),
        (1, 4, TRIP),
        (1, 5, Response.DROPOUT),
    )
    assert rows_of(compute_voltage_dip_response(aligned_df, responses_df)) == [
        (1, "new", 0, 1, 0, 0.0, 230.0, 250.0),
        (1, "new", 5, 2, 1, 0.5, 220.0, 208.0),
    ]


def test_filter_options_cover_all_eligible_circuits(spark, tmp_path):
    sites = small_fleet.tables()["sites"]
    folder = write_small_fleet(tmp_path, sites=[*sites, sites[0]])
    filter_options = rows_of(quality.filter_choices(spark, folder))
    event = build_event(spark, folder)

    def get_option_counts(variant: str, filter_name: str) -> dict[str, int]:
        return {
            value: n_circuits
            for *key, value, n_circuits in filter_options
            if key == [variant, filter_name]
        }

    assert get_option_counts(Variant.RAW, "manufacturers") == {
        "even": 4,
        "odd": 5,
        "odd odd": 1,
    }
    assert get_option_counts(Variant.CLEAN, "manufacturers") == {"Even": 5, "Odd": 6}
    for variant in Variant.ALL:
        cohort_filter = CohortFilter(
            **{
                name: tuple(get_option_counts(variant, name))
                for name in ("manufacturers", "models")
            }
        )
        study = Study(
            Event(
                event.dataset, event.runs, event.lookups, Settings(cohort=cohort_filter)
            ),
            variant,
        )
        assert {str(c_id) for (c_id,) in rows_of(study.cohort, "c_id")} == set(
            get_option_counts(variant, "circuits")
        )


def test_rescale_dc_handles_power_spike_without_integer_overflow():
    sites_df = table("dc double, max_power_kw double", [(1000.0, 1e25), (1000.0, 2.5)])
    assert rows_of(rescale_dc(sites_df), "dc") == [(3000.0,), (1000 * 1e25,)]
