"""Tests for the capacity registry and for upscaling a sample to fleet capacity."""

from __future__ import annotations

from datetime import date

import pytest

from heliotrip.labels import DroopVerdict, Response, Standard
from heliotrip.operators import checks, fleet_loss, registry, upscaling
from heliotrip.settings import FleetRules
from tests.rows import make_input_df, rows_of, table, collect_column

ERA_DATES = [date(2015, 1, 1), date(2015, 9, 1), date(2015, 10, 2), date(2017, 1, 1)]


def make_capacity_totals(group_column: str, capacities: list[float]):
    rows = [(day, "SA", "x", 1, kw) for day, kw in zip(ERA_DATES, capacities)]
    return table(
        f"date date, state string, {group_column} string, number bigint, capacity double",
        rows,
    )


def make_matched_samples(*rows):
    return table(
        "run_id bigint, standard_version string, manufacturer string,"
        "sample_size bigint, disconnections bigint, registry_capacity double",
        [(1, *row) for row in rows],
    )


def test_daily_forward_fill_stops_at_null_total():
    registry_df = make_input_df(
        "registry_by_size",
        [
            ("2020-01-01", "NT", "<30 kW", 9, 9.0),
            ("2020-01-02", "SA", "<30 kW", 9, 9.0),
            ("2020-01-02", "SA", "<30 kW", 1, 5.0),
            ("2020-01-04", "SA", "<30 kW", 2, None),
            ("2020-1-9", "SA", "<30 kW", 9, 9.0),
        ],
    )
    daily = registry.forward_fill_daily(registry_df)
    assert daily.count() == 4 * 6 * 2
    assert collect_column(
        daily.where("state = 'SA' AND sizegroup = '<30 kW'"), "capacity", by="date"
    ) == [0, 5, 5, 0]
    assert rows_of(
        checks.find_invalid_registry_rows(registry_df), "src_order", "faults"
    ) == [(4, "capacity"), (5, "date")]


def test_monthly_forward_fill_uses_latest_total_before_month_start():
    rows = [
        ("2020-01-15", "SA", None, 1, 5.0),
        ("2020-02-02", "SA", None, 2, 6.0),
        ("2020-03-01", "NT", None, 9, 9.0),
    ]
    monthly = registry.forward_fill_monthly(
        make_input_df("registry_by_manufacturer", rows)
    ).where("state = 'SA'")
    assert rows_of(monthly, "date", "manufacturer", "capacity") == [
        (date(2020, 2, 1), "Other", 5.0),
        (date(2020, 3, 1), "Other", 6.0),
    ]


@pytest.mark.parametrize(
    ("capacities", "by_size", "by_manufacturer"),
    [
        ([90, 100, 150, 210], [90, 100, 50, 60], [90, 100, 50, 60]),
        ([200, 201, 201, 201], [200, 201, 1, 1], [200, 201, 0, 0]),
        ([50, 100, 40, 70], [50, 100, -10, 30], [50, 100, -60, -30]),
    ],
)
def test_capacity_is_split_by_standard_version(capacities, by_size, by_manufacturer):
    result = registry.capacity_by_standard(
        make_capacity_totals("sizegroup", capacities)
    )
    assert collect_column(result, "standard_capacity", by="date") == by_size
    result = registry.capacity_by_manufacturer(
        make_capacity_totals("manufacturer", capacities)
    )
    assert collect_column(result, "standard_capacity", by="date") == by_manufacturer


def test_fleet_power_is_mean_performance_times_previous_day_capacity():
    performance = table(
        "run_id bigint, ts timestamp, s_state string, standard_version string, site_performance_factor double",
        [(1, 0, "SA", "s", factor) for factor in (0.825, 0.8, None)],
    )
    capacities = table(
        "date date, s_state string, standard_version string, size_group string, standard_capacity double",
        [
            (date(2022, 1, day), "SA", "s", "<30 kW", kw)
            for day, kw in ((1, 1.0), (10, 1200.0), (15, 9e9))
        ],
    )
    assert collect_column(
        upscaling.upscale_power(performance, capacities), "power_kw", by="ts"
    ) == [pytest.approx(975)]


def test_registry_join_omits_excluded_manufacturer():
    responses = [
        Response.NOT_ENOUGH_DATA,
        Response.UNDEFINED,
        None,
        Response.DROPOUT,
        Response.DISCONNECT,
    ]
    sample = [
        *(("A", category) for category in responses),
        (None, Response.CURTAIL),
        ("X", Response.CURTAIL),
    ]
    key_schema = "run_id bigint, standard_version string, manufacturer string"
    circuits = table(
        f"{key_schema}, response_category string", [(1, "s", *row) for row in sample]
    )
    capacities = table(
        f"{key_schema}, registry_capacity double",
        [(1, "s", name, 0.0) for name in "ABX"],
    )
    result = fleet_loss.match_registry(
        circuits, capacities, FleetRules(excluded_manufacturer="X")
    )
    assert rows_of(result.drop("run_id", "standard_version")) == [
        (None, 1, 0, None, "sample"),
        ("A", 2, 1, 0.0, "both"),
        ("B", None, None, 0.0, "registry"),
    ]


def test_small_samples_are_pooled_before_scaling():
    small_samples = [
        ("s", "A", 4, 3, 10.0),
        ("s", "B", 2, 2, None),
        ("s", "C", None, None, 11.0),
    ]
    losses = fleet_loss.estimate_manufacturer_kw_loss(
        make_matched_samples(*small_samples, ("s", "D", 30, 0, None))
    )
    assert rows_of(
        losses,
        "manufacturer",
        "predicted_kw_loss",
        "lower_bound_kw_loss",
        "upper_bound_kw_loss",
    ) == [
        ("D", 0, 0, 0),
        ("Other", pytest.approx(17.5), pytest.approx(7.525), pytest.approx(20.923)),
    ]


def test_loss_for_standard_is_null_when_pooled_group_has_no_sample():
    samples_df = make_matched_samples(
        ("s", "A", 40, 10, 100.0),
        ("s", "B", None, None, 5.0),
        ("t", "Mixed", 40, 10, 100.0),
    )
    losses = fleet_loss.estimate_fleet_kw_loss(
        fleet_loss.estimate_manufacturer_kw_loss(samples_df)
    )
    assert rows_of(
        losses, "standard_version", "unscaled_rate", "predicted_kw_loss", "scaled_rate"
    ) == [
        ("s", 0.25, None, None),
        ("t", 0.25, 25.0, 0.25),
    ]


def test_site_classification():
    sites = {
        1: (Standard.OF_2015, [DroopVerdict.COMPLIANT, DroopVerdict.COMPLIANT]),
        2: (Standard.OF_2005, [DroopVerdict.COMPLIANT, DroopVerdict.NON_COMPLIANT]),
        3: (Standard.OF_2005, [DroopVerdict.NON_COMPLIANT]),
        4: (Standard.TRANSITION, [DroopVerdict.OFF_AT_T0]),
        5: (Standard.OF_2015, [DroopVerdict.COMPLIANT, None]),
        6: (Standard.TRANSITION, [DroopVerdict.DROPOUT]),
    }
    rows = [
        (1, site, standard, status)
        for site, (standard, statuses) in sites.items()
        for status in statuses
    ]
    circuits = table(
        "run_id bigint, site_id bigint, standard_version string, compliance_status string",
        rows,
    )
    classes = collect_column(
        upscaling.classify_sites(circuits), "site_class", by="site_id"
    )
    assert classes == ["Compliant", "Ambiguous", "Ride through/Curtail", "Transition"]


def test_only_sa_has_capacity_under_vdrt_standard():
    days = [date(2015, 10, 1), date(2016, 11, 1), date(2020, 10, 1), date(2022, 1, 15)]
    rows = [
        (state, day, 1000.0 * mw)
        for state in ("SA", "VIC")
        for day, mw in zip(days, (1, 3, 7, 15))
    ]
    runs = table(
        "run_id bigint, region string, t0 timestamp", [(1, "SA", -60), (2, "VIC", -60)]
    )
    installed_mw = upscaling.compute_installed_mw_by_standard(
        table("state string, date date, capacity double", rows), runs
    )
    expected = {1: (1, 2, 4, 8), 2: (1, 2, 12, 0)}
    assert rows_of(installed_mw) == sorted(
        (run, *pair) for run in expected for pair in zip(Standard.ALL, expected[run])
    )
