"""Tests for deduplication, duration repair, power and coverage."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest

from heliotrip.operators import coverage, readings
from heliotrip.settings import SheddingRules
from tests.rows import timestamp_at, make_input_df, rows_of, table, collect_column

READINGS_SCHEMA = "c_id bigint, ts timestamp, d int"


def test_dedupe_keeps_latest_record_without_merging_fields():
    raw_df = make_input_df(
        "readings",
        [
            (5, 1, 5, 1.0, 240.0, 50.0),
            (5, 1, 60, 2.0, 240.0, 50.0),
            (5, 1, 5, None, math.nan, math.inf),
            (9, 1, 0, 3.0, 240.0, 50.0),
            (9, 1, None, 4.0, 241.0, 50.0),
            (None, 1, 5, 5.0),
            (5, None, 5, 6.0),
        ],
    )
    assert rows_of(readings.dedupe_readings(raw_df)) == [
        (1, 5, 5, None, None, None, 3),
        (1, 5, 60, 2.0, 240.0, 50.0, 2),
        (1, 9, 0, 4.0, 241.0, 50.0, 5),
    ]


@pytest.mark.parametrize("repair", [readings.repair_durations, readings.repair_by_day])
def test_repairs_durations_from_timestamp_gaps(repair):
    rows = [
        # The duration is unchanged for a circuit's first reading and after any gap other than 5 s.
        (1, 10, 0, 0),
        (1, 15, 0, 5),
        (1, 25, 10, 10),
        # Readings with a reliable duration are not repaired and are ignored when computing gaps.
        (2, 10, 5, 5),
        (2, 12, 30, 30),
        (2, 15, 0, 5),
        (2, 15, 60, 60),
        (2, 20, 60, 60),
        (2, 25, 0, 0),
        # When two readings share a timestamp, only the first has a non-zero gap.
        (3, 10, 5, 5),
        (3, 15, 0, 5),
        (3, 15, 4, 4),
        # Repairs apply across day boundaries.
        (4, -2, 5, 5),
        (4, 3, 0, 5),
        (5, 0, 5, 5),
        (5, 5, 0, 5),
    ]
    readings_df = table("c_id bigint, ts timestamp, d_key int", rows)
    assert rows_of(repair(readings_df), "c_id", "ts", "d_key", "d") == rows


def test_power_is_signed_and_never_infinite():
    readings_df = table(
        "c_id bigint, e double, polarity int, d int",
        [(1, 300, 1, 5), (2, 80, -1, 5), (3, 1, 1, 0), (4, 1)],
    )
    assert collect_column(readings.with_power(readings_df), "power_kw") == [
        0.06,
        -0.016,
        None,
        None,
    ]


def test_max_power_respects_polarity():
    readings_df = table(
        "c_id bigint, e double, d int",
        [(1, 101, 5), (1, 10_000, 60), (1, 5, 0), (2, None, 5)],
    )
    circuits_df = table(
        "c_id bigint, polarity int", [(1, 1), (1, -1), (1, None), (2, 1), (3, 1)]
    )
    assert rows_of(
        readings.with_max_power(
            circuits_df,
            readings.power_ranges(readings_df.withColumn("d_key", readings_df.d)),
        )
    ) == [
        (1, None, None),
        (1, -1, -0.0202),
        (1, 1, pytest.approx(1 / 6)),
        (2, 1, None),
    ]


def test_daily_coverage_matches_brute_force_count():
    rng = Random(3)
    rows = [
        (n % 80, rng.randint(-150, 150), rng.choice([-5, 0, 1, 5, 30, 60, 200]))
        for n in range(900)
    ]
    covered_seconds = defaultdict(set)
    for c_id, end, duration in rows:
        start = max(end - duration, 0) if end > 0 else end - duration
        covered_seconds[c_id, timestamp_at(end - 1).date()].update(range(start, end))
    coverage_df = coverage.compute_daily_coverage(table(READINGS_SCHEMA, rows))
    assert rows_of(coverage_df, "c_id", "day", "sampled_seconds") == sorted(
        (*key, len(s)) for key, s in covered_seconds.items()
    )


def test_dropout_requires_stable_coverage_before_event_and_none_after():
    rows = [
        (1, 0, 241),
        (1, 100, 5),
        (2, 0, 241),
        (2, 100, 0),
        (3, 0, 240),
        (4, -290, 60),
        (4, 10, 60),
        (5, 301, 60),
    ]
    regions_df = table(
        "c_id bigint, region string", [(c_id, "SA") for c_id in range(1, 6)]
    )
    runs_df = table(
        "run_id bigint, region string, t0 timestamp", [(1, "SA", 0), (2, "VIC", 0)]
    )
    assert rows_of(
        coverage.detect_load_shedding(
            table(READINGS_SCHEMA, rows),
            regions_df,
            runs_df,
            SheddingRules(stability=0.8),
        )
    ) == [
        (1, 1, 241, 5, "No UFLS Dropout"),
        (1, 2, 241, 0, "UFLS Dropout"),
        (1, 3, 240, 0, "No UFLS Dropout"),
        (1, 4, 10, 10, "No UFLS Dropout"),
    ]
