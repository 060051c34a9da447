"""Tests for minute resampling, droop shortfall, the scorecard and verdict diffs, using hand-computed values."""

from __future__ import annotations

import pytest

from heliotrip.cli import main
from heliotrip.functions.times import SECONDS_PER_DAY
from heliotrip.labels import DroopVerdict, ReconnectionVerdict, Response
from heliotrip.operators import scorecard
from heliotrip.operators.comparisons import diff_verdicts
from heliotrip.operators.resampling import resample_to_minutes
from heliotrip.operators.shortfall import compute_droop_shortfall
from heliotrip.sources.snapshots import Snapshot
from tests.rows import make_input_df, rows_of, table

READINGS_SCHEMA = (
    "c_id bigint, ts timestamp, d_key int, d int, e double, v double, f double"
)
VERDICTS_SCHEMA = "response_category string, compliance_status string, reconnection_compliance_status string"


def collect_resampled_rows(rows: list[tuple]) -> list[tuple]:
    return rows_of(
        resample_to_minutes(
            table(READINGS_SCHEMA, rows), table("c_id bigint, polarity int", [(1, -1)])
        )
    )


def test_resample_splits_readings_across_minutes_and_prefers_shorter_on_overlap():
    rows = [(1, 15, 60, 60, 60_000.0, 240.0, 50.0), (1, 10, 5, 5, 20_000.0, 0.0, None)]
    rows += [
        (1, 10, 0, 5, 9e9),
        (1, 12, 1, 1, None),
        (1, 13, 0, 0, 9e9),
        (2, 60, 30, 30, 3.0),
        (2, 70, 30, 30, 30.0),
    ]
    assert collect_resampled_rows(rows) == [
        (1, 0, 45, 45_000.0, -1.0, 240.0, 50.0),
        (1, 60, 15, 30_000.0, -2.0, 160.0, 50.0),
        (2, 60, 30, 3.0, None, None, None),
        (2, 120, 10, 10.0, None, None, None),
    ]


def test_resample_preserves_energy_of_multi_day_reading():
    actual = collect_resampled_rows(
        [(1, 7, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY, 1000.0)]
    )
    assert [row[1] for row in actual] == list(range(60 - 3 * SECONDS_PER_DAY, 61, 60))
    assert sum(row[2] for row in actual) == 3 * SECONDS_PER_DAY and sum(
        row[3] for row in actual
    ) == pytest.approx(1000)


def test_droop_shortfall_uses_unclamped_reductions_from_observed_responses_only():
    responses = [
        (Response.RIDE_THROUGH, 1.25),
        (Response.CURTAIL, 0.5),
        (Response.CURTAIL, 0.75),
    ]
    responses += [
        (Response.DISCONNECT, 0.0),
        (Response.CURTAIL, None),
        (Response.OFF_AT_T0, 0.0),
        (None, 0.0),
    ]
    readings_df = table(
        "run_id bigint, standard_version string, ts timestamp, response_category string, c_id_norm_power double",
        [
            (1, standard, ts, *response)
            for standard in "AB"
            for ts in (0, 60)
            for response in responses
        ],
    )
    curves_df = table(
        "run_id bigint, time_group timestamp, norm_power double", [(1, 60, 0.75)]
    )
    fleet_df = table(
        "run_id bigint, standard_version string, pre_event_kw double", [(1, "A", 800.0)]
    )
    assert rows_of(compute_droop_shortfall(readings_df, curves_df, fleet_df)) == [
        (1, "A", 60, 4, 800.0, 200.0, 100.0, 200.0, -100.0)
    ]


def test_scorecard_benchmarks_against_equally_exposed_circuits_using_highest_resolution_run():
    runs_df = make_input_df(
        "event_runs", [(1, "storm", "SA", 60), (2, "storm", "SA", 5)]
    )
    summary_df = table(
        f"run_id bigint, c_id bigint, manufacturer string, standard_version string, zone string, {VERDICTS_SCHEMA}",
        [
            (1, 1, "A", "S", "near", Response.RIDE_THROUGH, DroopVerdict.COMPLIANT),
            (
                2,
                1,
                "A",
                "S",
                "near",
                Response.DISCONNECT,
                DroopVerdict.DISCONNECTED,
                ReconnectionVerdict.COMPLIANT,
            ),
            (2, 2, "A", "S", "near", Response.NOT_ENOUGH_DATA),
            (
                1,
                2,
                "A",
                "S",
                "near",
                Response.DROP_TO_ZERO,
                None,
                ReconnectionVerdict.UNSURE,
            ),
            (1, 3, "B", "S", "near", Response.CURTAIL, DroopVerdict.COMPLIANT),
            (1, 4, "B", "S", "near", Response.CURTAIL, DroopVerdict.RESPONDING),
            (1, 5, "C", "S", None, Response.RIDE_THROUGH, DroopVerdict.UNDEFINED),
        ],
    )
    assert rows_of(
        scorecard.build_manufacturer_scorecard(
            scorecard.select_observations(summary_df, runs_df)
        )
    ) == [
        ("A", "S", 1, 2, 2, 1.0, 2.0, None, 1.0),
        ("B", "S", 1, 2, 0, 1.0, 0.0, 0.5, None),
        ("C", "S", 1, 1, 0, 0.0, None, None, None),
    ]


def test_diff_verdicts_is_null_safe_and_ignores_power_only_changes():
    def make_summary_df(*rows: tuple):
        schema = (
            f"run_id int, variant string, c_id int, max_power double, {VERDICTS_SCHEMA}"
        )
        return table(schema, [(1, "raw", *row) for row in rows])

    changes_df = diff_verdicts(
        make_summary_df((1, 5.0), (2, 5.0), (3,)),
        make_summary_df((1, 4.0), (2, 5.0, None, None, "x"), (4,)),
    )
    assert rows_of(changes_df, "c_id", "change") == [
        (1, "same"),
        (2, "regraded"),
        (3, "removed"),
        (4, "added"),
    ]


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        (["history", "2", "7"], 29),
        (["resample"], 250),
        (["shortfall"], 6),
        (["scorecard"], 2),
    ],
)
def test_overview_command_writes_expected_row_count(
    spark, small, tmp_path, command, n_rows
):
    input_dir = small.location("sites").path.rpartition("/")[0]
    assert main([*command, "--inputs", input_dir, "--output", str(tmp_path)]) == 0
    snapshot = Snapshot(spark, tmp_path)
    assert [snapshot.read(name).count() for name in snapshot.tables()] == [n_rows]
