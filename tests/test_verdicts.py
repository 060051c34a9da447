"""Tests for response categories, droop compliance and reconnection compliance using synthetic power traces."""

from __future__ import annotations

from collections.abc import Sequence

import pytest
from pyspark.sql import DataFrame

from heliotrip.labels import (
    DroopVerdict,
    ReconnectionVerdict,
    Response,
    SiteDroopVerdict,
)
from heliotrip.operators import droop, normalise, reconnection, response
from heliotrip.settings import DroopRules, ReconnectionRules
from tests.rows import rows_of, table, collect_column

PowerLevels = Sequence[float | None]


def make_power_traces(*traces: PowerLevels, step: int = 60) -> DataFrame:
    """Build readings starting at t0, with one circuit per trace (numbered from 0), each at its own 1 kW site."""
    rows = [
        (1, c_id, c_id, step * index, 0, step, 1.0, level, level, levels[0])
        for c_id, levels in enumerate(traces)
        for index, level in enumerate(levels)
    ]
    return table(
        "run_id bigint, c_id bigint, site_id bigint, ts timestamp, t0 timestamp, d int, sum_ac double,"
        "power_kw double, c_id_daily_norm_power double, pre_event_norm_power double",
        rows[::-1],
    )


def make_response_categories(*categories: str | None) -> DataFrame:
    return table(
        "run_id bigint, c_id bigint, response_category string",
        [(1, *row) for row in enumerate(categories)],
    )


def compute_droop_targets(
    ideal: PowerLevels, rules: DroopRules = DroopRules()
) -> DataFrame:
    curve_df = table(
        "run_id bigint, ts timestamp, norm_power double",
        [(1, 60 * n, x) for n, x in enumerate(ideal)],
    )
    return droop.droop_targets(
        curve_df, curve_df.withColumnRenamed("ts", "time_group"), rules
    )


def test_consecutive_zeros_are_counted_over_adjacent_pairs():
    cases = {
        (0.001, 1, 1, 0, 0, 1): 0,
        (0.1, 0, 0, 0, 0, 0): 0,
        (1, 1, 1, 0, 0, 1): 2,
        (1, 0, 1, 1, 1, 1): 1,
        (1, 1, 0, 1, 0, 1): 1,
        (1, 1, 1, 1, 1, 0): 1,
        (1, 0, 0, 1, 0, 0): 3,
        (1, 0.05, 1, 1, 1, 1, 0, 0): 0,
        (1, 0, None, 1, 1, 1): None,
    }
    assert collect_column(
        response.compute_response_features(make_power_traces(*cases)), "num_con_zeros"
    ) == list(cases.values())


def test_response_categories():
    cases = {
        (1, 1): Response.DROPOUT,
        (1, 1, 0.96, 1, 1, 1): Response.RIDE_THROUGH,
        (1, 1, 0.95, 1, 1, 1): Response.CURTAIL,
        (1, 0, 1, 1, 1, 1): Response.DROP_TO_ZERO,
        (1, 0, 0, 1, 1, 1): Response.DISCONNECT,
        (0, 1, 1, 1, 1, 1): Response.OFF_AT_T0,
        (0.09, None, 1, 1, 1, 1): Response.OFF_AT_T0,
        (1, 1, 1, 1, 1): Response.NOT_ENOUGH_DATA,
        (None, 1, 1, 1, 1, 1): None,
        (): None,
    }
    circuits_df = make_response_categories(*cases.values()).drop("response_category")
    ufls_df = table(
        "run_id bigint, c_id bigint, ufls_status string", [(1, 0, "UFLS Dropout")]
    )
    result_df = response.with_response_category(
        circuits_df,
        response.compute_response_features(make_power_traces(*cases)),
        ufls_df,
    )
    assert collect_column(result_df, "response_category") == list(cases.values())


def test_power_normalisation_requires_valid_reading_at_t0():
    readings_df = make_power_traces((2, 3), (0, 3), (None, 3), (2, 3)).where(
        "c_id < 3 OR ts > t0"
    )
    assert collect_column(
        normalise.with_norm_power(readings_df).where("ts > t0"), "c_id_norm_power"
    ) == [1.5, None, None, None]


def test_site_performance_divides_total_circuit_power_by_site_capacity():
    rows = [
        (1, 7, 0, 15.0, ts, kw)
        for ts, kw in [(0, 12), (0, 50), (60, 31), (120, 1), (120, None)]
    ]
    readings_df = table(
        "run_id bigint, site_id bigint, t0 timestamp, sum_ac double, ts timestamp, power_kw double",
        rows,
    )
    assert rows_of(
        normalise.compute_site_performance(readings_df).drop("run_id", "site_id")
    ) == [
        (0, 62 / 15, 1.0),
        (60, 31 / 15, 0.5),
        (120, None, None),
    ]


def test_droop_compliance_status():
    cases = [
        ((1, 0.95, 0.95, 1), Response.CURTAIL, DroopVerdict.COMPLIANT),
        ((1, 0.97, 0.97, 0.97), Response.RIDE_THROUGH, DroopVerdict.NON_COMPLIANT),
        ((1, 0.8, 1, 1), None, DroopVerdict.RESPONDING),
        ((1, 1, 0.8, 1), Response.CURTAIL, DroopVerdict.NON_COMPLIANT),
        ((1, 0.8, None, 1), None, None),
        ((1,), None, None),
        ((1, 0, 0, 0), Response.DISCONNECT, DroopVerdict.DISCONNECTED),
        ((0, 0, 0, 0), Response.OFF_AT_T0, DroopVerdict.OFF_AT_T0),
        ((1,), Response.NOT_ENOUGH_DATA, DroopVerdict.NOT_ENOUGH_DATA),
        ((1,), Response.DROPOUT, DroopVerdict.DROPOUT),
    ]
    traces, categories, expected_statuses = zip(*cases)
    rules = DroopRules(threshold=0.8, responding_buffer=60)
    targets_df = compute_droop_targets((1, 0.95, 0.95, 0.95), rules)
    result_df = droop.with_droop_status(
        make_response_categories(*categories),
        make_power_traces(*traces),
        targets_df,
        rules,
    )
    assert collect_column(result_df, "compliance_status") == list(expected_statuses)


@pytest.mark.parametrize(
    ("ideal", "verdict"),
    [((1, 0, 0, 0), DroopVerdict.COMPLIANT), ((), DroopVerdict.UNDEFINED)],
)
def test_disconnection_is_not_flagged_when_droop_target_is_zero_or_missing(
    ideal, verdict
):
    result_df = droop.with_droop_status(
        make_response_categories(Response.DISCONNECT),
        make_power_traces((1, 0, 0, 0)),
        compute_droop_targets(ideal),
    )
    assert collect_column(result_df, "compliance_status") == [verdict]


def test_site_compliance_status():
    readings_df = make_power_traces(
        (1, 0.9, 0.9),
        (1, 1.045, 0.855),
        (1, 1.1, 1.2),
        (1, 0.975, 0.975),
        (1, 1, 1),
        (1, None, 1),
    )
    result_df = droop.site_compliance(
        normalise.compute_site_performance(readings_df),
        compute_droop_targets((1, 0.95, 0.95)),
    )
    expected_errors = [-0.035088, 0.066667, 0.140351, 0.017544, 0.035088, None]
    assert collect_column(result_df, "combined_error", by="site_id") == pytest.approx(
        expected_errors, abs=1e-6
    )
    assert collect_column(result_df, "compliance_status", by="site_id") == [
        SiteDroopVerdict.COMPLIANT,
        SiteDroopVerdict.AMBIGUOUS,
        SiteDroopVerdict.NON_COMPLIANT,
        SiteDroopVerdict.ABOVE_IDEAL,
        SiteDroopVerdict.ABOVE_IDEAL,
        None,
    ]


def test_ramp_rates_use_actual_elapsed_time():
    readings_df = make_power_traces((0, 0.04, 0.99, 5, 0.49, None, 1)).where(
        "power_kw IS DISTINCT FROM 5"
    )
    rates = collect_column(
        reconnection.compute_ramp_rates(readings_df), "ramp_rate", by="ts"
    )
    assert rates == pytest.approx([None, 0.04, 0.95, -0.25, None, None])


def test_reconnection_is_measured_from_last_trip():
    ramps_df = reconnection.compute_ramp_rates(
        make_power_traces(
            (0.5, 0.01, 0.476, 0.99),
            (1, 0.04, 0.6, 0.97),
            (1, 0, 1, 0, 0.5, 1),
            (1, 0, 0),
            (1, 0.05, 1),
        )
    )
    metrics_df = reconnection.measure_reconnections(ramps_df)
    assert rows_of(
        metrics_df, "c_id", "t_off", "t_on", "t_lim", "reconnection_time"
    ) == [
        (0, 60, 120, None, 1.0),
        (1, 60, 180, 180, 2.0),
        (2, 180, 300, None, 2.0),
        (3, 120, None, None, None),
        (4, None, None, None, None),
    ]


def test_ramp_is_evaluated_until_irradiance_limited_unless_reconnection_is_incomplete():
    ramps_df = reconnection.compute_ramp_rates(
        make_power_traces((1, 0, 0.4, 0.45, 1), (1, 0, 0.4, 0.45, 0.9))
    )
    metrics_df = reconnection.measure_reconnections(ramps_df)
    assert collect_column(metrics_df, "max_ramp_rate") == pytest.approx([0.4, 0.45])
    assert collect_column(metrics_df, "ramp_above_threshold") == pytest.approx(
        [0.4, 0.85]
    )


@pytest.mark.parametrize(
    ("levels", "step", "expected"),
    [
        ((0.4, 0.01, 0.28, 0.3, 0.32, 0.34, 0.36, 0.38, 0.4, 0.4), 5, (0.583333, 0.27)),
        ((0.4, 0.01, 0.28, 0.4, 0.4, 0.4), 5, (0.166667, 0.39)),
        ((0.9, 0.01, 0.28, 0.3, 0.32, 0.34, 0.36, 0.38, 0.9, 0.9), 60, (7, 0)),
    ],
)
def test_reconnection_time_and_ramp_above_threshold(levels, step, expected):
    ramps_df = reconnection.compute_ramp_rates(make_power_traces(levels, step=step))
    metrics_df = reconnection.measure_reconnections(
        ramps_df, ReconnectionRules(ramp_rate_limit=0.5)
    )
    assert rows_of(metrics_df, "reconnection_time", "ramp_above_threshold") == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_reconnection_status_is_set_only_for_disconnected_circuits_with_metrics():
    cases = {
        0.251: ReconnectionVerdict.NON_COMPLIANT,
        0.25: ReconnectionVerdict.UNSURE,
        0.125: ReconnectionVerdict.UNSURE,
        0.124: ReconnectionVerdict.COMPLIANT,
        None: ReconnectionVerdict.CANNOT_BE_SET,
    }
    rows = [
        (1, c_id, ramp_above_threshold)
        for c_id, ramp_above_threshold in enumerate([*cases, 0.9])
    ]
    metrics_df = table("run_id bigint, c_id bigint, ramp_above_threshold double", rows)
    circuits_df = make_response_categories(
        *[Response.DISCONNECT] * len(cases), Response.CURTAIL, Response.DISCONNECT
    )
    result_df = reconnection.with_reconnection_status(circuits_df, metrics_df)
    assert collect_column(result_df, "reconnection_compliance_status") == [
        *cases.values(),
        None,
        None,
    ]


def test_target_ramp_starts_one_minute_after_first_interval():
    targets_df = reconnection.with_target_ramp(
        make_power_traces([1] * 5), ramp_seconds=60
    )
    assert collect_column(targets_df, "target_norm_power", by="ts") == [
        None,
        None,
        0,
        1,
        None,
    ]
