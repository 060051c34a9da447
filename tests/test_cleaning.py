"""Tests for site and circuit metadata cleaning rules, on both sides of each threshold, and for analyst edits."""

from __future__ import annotations

import math
from datetime import date

from heliotrip.operators import (
    circuit_cleaning,
    daylight,
    edits,
    metadata,
    site_cleaning,
)
from tests.rows import make_input_df, rows_of, table, collect_column


def test_raw_rollup_preserves_order_and_duplicates():
    inverters_df = make_input_df(
        "sites",
        [
            (1, 2000, "QLD", math.nan, 1.0, "gone", "gone", "2001-01"),
            (1, None, "NSW", 59.0, 1.0, "Z", None, "2017-01"),
            (1, 2000, "SA", 6.0, 1.0, "A", "m", "2018-01"),
            (1, 2000, "SA", 6.0, 1.0, "A", "m", "2018-01"),
            (2, 2000, "SA", None),
        ],
    )
    expected = (1, "NSW", None, "2017-01", 71.0, 59.0, "Z A A", "NA m m", "30-100kW")
    assert rows_of(metadata.rollup_sites(inverters_df)) == [expected]


def test_concat_preserves_delivery_order_across_row_blocks():
    rows = [(position * 40_000, 1, str(position)) for position in range(9, -10, -1)]
    concatenated_df = metadata.concat_in_delivery_order(
        table("src_order bigint, site_id bigint, model string", rows), "model"
    )
    assert rows_of(concatenated_df) == [(1, " ".join(map(str, range(-9, 10))))]


def test_ac_in_watts_is_converted():
    rows = [
        (1, 150, 1000),
        (2, 151, 1510),
        (3, 151, 1500),
        (4, 151, 0),
        (5, 151, None),
        (6, 5, None),
    ]
    fixed_df = site_cleaning.fix_ac_units(
        table("site_id bigint, ac double, dc double", rows)
    )
    assert collect_column(fixed_df, "ac", by="site_id") == [
        150,
        151,
        0.151,
        0.151,
        None,
        5,
    ]


def test_site_manufacturer_rolls_up_to_single_mixed_or_unknown():
    manufacturers = {1: ["a", "A"], 2: ["a", "b"], 3: ["a", "unmapped"], 4: [None]}
    inverters_df = make_input_df(
        "sites",
        [
            (site_id, 5000, "SA", 5, 6000, name)
            for site_id in manufacturers
            for name in manufacturers[site_id]
        ],
    )
    mapping_df = make_input_df(
        "manufacturer_map",
        [("a", "Old"), ("a", "One"), ("A", "One"), ("b", "Two"), (None, "X")],
    )
    sites_df = site_cleaning.rollup_corrected_sites(inverters_df, mapping_df)
    assert collect_column(sites_df, "manufacturer", by="site_id") == [
        "One",
        "Mixed",
        "NA",
        "NA",
    ]


def test_site_peak_sums_shortest_duration_reading_per_solar_circuit():
    power_df = table(
        "site_id bigint, c_id bigint, con_type string, ts timestamp, d int, d_key int, power_kw double",
        [
            (1, 1, "pv_site", 0, 60, 60, 50.0),
            (1, 1, "pv_site", 0, 5, 5, 20.0),
            (1, 1, "pv_site", 0, 5, -(2**31), 1.0),
            (1, 2, "pv_inverter", 0, 60, 60, 2.0),
            (1, 2, "pv_inverter", 1, 2**31 - 1, 2**31 - 1, 2.5),
            (1, 3, "load", 0, 60, 60, 9.0),
            (2, 4, "pv_site", 0, -(2**31), -(2**31), -1.0),
        ],
    )
    assert rows_of(site_cleaning.compute_site_peak_power(power_df)) == [
        (1, 3.0),
        (2, -1.0),
    ]


def test_dc_capacity_is_scaled_up_to_peak_power():
    rows = [
        (1, 90_000, 100),
        (2, 85_000, 100),
        (3, 85_000, 0),
        (4, 85_000, None),
        (5, 0, 100),
        (6, 40_000, -100),
    ]
    sites_df = site_cleaning.rescale_dc(
        table("site_id bigint, dc double, max_power_kw double", rows)
    )
    assert collect_column(sites_df, "dc", by="site_id") == [
        90_000,
        170_000,
        85_000,
        None,
        None,
        -80_000,
    ]
    assert collect_column(sites_df, "change_dc", by="site_id") == [
        0,
        1,
        0,
        None,
        None,
        1,
    ]


def test_ac_capacity_is_scaled_up_to_plausible_dc_with_peak_power_fallback():
    cases = [(60, 0), (55, 0), (55, 1), (55, None)]
    rows = [
        (site_id, ac, ac, 200_000, 100, change_dc)
        for site_id, (ac, change_dc) in enumerate(cases)
    ]
    sites_df = table(
        "site_id bigint, ac double, ac_old double, dc double, max_power_kw double, change_dc int",
        rows,
    )
    assert collect_column(site_cleaning.rescale_ac(sites_df), "ac", by="site_id") == [
        60,
        220,
        110,
        None,
    ]


def test_sunrise_and_sunset_across_australia_and_in_polar_night():
    locations = [
        (1, -12.462, 130.844),
        (2, -27.463, 152.942),
        (3, -31.907, 115.771),
        (4, 85.0, 0.0),
    ]
    locations_df = table(
        "n int, lat double, lon double, date date",
        [(*location, date(2018, 1, 2)) for location in locations],
    )
    assert rows_of(daylight.with_daylight(locations_df), "n", "sunrise", "sunset") == [
        (1, "05:56:20", "20:46:45"),
        (2, "03:58:04", "19:48:12"),
        (3, "06:16:17", "22:27:26"),
        (4, None, None),
    ]


def test_daytime_energy_excludes_dawn_and_dusk_boundaries():
    dawn_seconds = 36_000
    circuits_df = table(
        "c_id bigint, polarity int, dawn int, dusk int",
        [(1, -1, dawn_seconds, dawn_seconds + 9), (2, 1)],
    )
    rows = [
        (1, 0, 60, 3.6e6),
        (1, 1, 60, -3.6e6),
        (1, 2, 0, 9e9),
        (1, 9, 60, 21.6e6),
        (2, 1, 60, 6e4),
    ]
    readings_df = table("c_id bigint, ts timestamp, d int, e double, d_key int", rows)
    profiles_df = circuit_cleaning.build_energy_profiles(
        circuit_cleaning.compute_circuit_totals(readings_df, circuits_df), circuits_df
    )
    assert rows_of(
        profiles_df,
        "c_id",
        "energy_day",
        "energy_night",
        "frac_day",
        "min_power",
        "max_power",
    ) == [
        (1, 1.0, 7.0, 0.12, -360.0, 60.0),
        (2, 0.0, 0.0, None, 1.0, 1.0),
    ]


def test_solar_circuit_active_at_night_is_relabelled_as_load():
    profiles_df = table(
        "c_id bigint, con_type string, energy_day double, energy_night double, frac_day double, ac double",
        [
            (1, "pv_site", 5, 5, 0.5, 1),
            (2, "pv_site", 3, 1, 0.75, 1),
            (3, "pv_site", 1, 10, 0.09, 100),
            (4, "pv_inverter", 5, 5, 0.5, 1),
            (5, "pv_site", 5, 5, 0.5, None),
        ],
    )
    relabelled_df = circuit_cleaning.relabel_loads(profiles_df)
    assert collect_column(relabelled_df, "con_type") == [
        "load",
        "pv_site",
        "pv_site",
        "pv_inverter",
        None,
    ]


def test_reversed_solar_polarity_is_corrected():
    profiles_df = table(
        "c_id bigint, con_type string, energy_day double, min_power double, max_power double, ac double, polarity int",
        [
            (1, "pv_site", 0.13, -6, 5, 1, 1),
            (2, "pv_site", 0.12, -6, 5, 1, 1),
            (3, "load", 0.13, -6, 5, 1, 1),
            (4, "pv_site", 0.13, -5, 5, 1, 1),
        ],
    )
    assert collect_column(
        circuit_cleaning.fix_reversed_polarity(profiles_df), "polarity"
    ) == [-1, 1, 1, 1]


def test_bidirectional_power_above_threshold_is_flagged_as_mixed():
    rows = [
        (1, "load", -0.11, 0.11, 1),
        (2, "load", -0.1, 0.1, 1),
        (3, "load", 0, 9, None),
    ]
    profiles_df = table(
        "c_id bigint, con_type string, min_power double, max_power double, ac double",
        rows,
    )
    assert collect_column(
        circuit_cleaning.flag_mixed_polarity(profiles_df), "con_type"
    ) == ["mixed", "load", None]


def test_latest_valid_edit_is_applied_to_each_cell():
    circuits_df = metadata.get_latest_circuits(
        make_input_df("circuits", [(1, 9, "load", 1), (2, 9, "load", 1)])
    )
    changes = [
        ("circuits_raw", 1, "polarity", "-1"),
        ("circuits_raw", 1, "polarity", "flip"),
        ("circuits_raw", 1, "con_type", "pv_site"),
        ("circuits_raw", 1, "con_type", None),
        ("circuits_raw", 2, "site_id", "8"),
        ("circuits_raw", 3, "polarity", "-1"),
        ("circuits_cleaned", 2, "polarity", "-1"),
    ]
    rows = [
        (edit_id, target, None, c_id, None, *field_and_value)
        for edit_id, (target, c_id, *field_and_value) in enumerate(changes)
    ]
    edit_log_df = make_input_df("analyst_edits", rows)
    edited_df = edits.apply_edits(circuits_df, edit_log_df, edits.RAW_CIRCUITS)
    assert rows_of(edited_df, "c_id", "con_type", "polarity", "cells_edited") == [
        (1, None, -1, 2),
        (2, "load", 1, 0),
    ]
    assert rows_of(
        edits.apply_edits(edited_df, edit_log_df, edits.RAW_CIRCUITS)
    ) == rows_of(edited_df)
    invalid_df = edits.find_invalid_edits(circuits_df, edit_log_df, edits.RAW_CIRCUITS)
    assert rows_of(invalid_df, "edit_id", "reason") == [
        (1, "unfit value"),
        (4, "unknown field"),
        (5, "unknown id"),
    ]
