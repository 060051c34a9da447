"""Tests that meter frequency is compared with the grid log by minute, without a per-second sliding window."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from heliotrip.operators.supply import compute_meter_frequency_errors
from tests.rows import rows_of, table


def test_mean_grid_frequency_covers_exact_reading_interval_when_log_has_gaps():
    rng = random.Random(0)
    grid_log = {
        second: 50 + rng.random()
        for second in (*range(-70, 61), *rng.sample(range(61, 200), 30), 420)
    }
    intervals = dict(
        enumerate((end, d) for end in range(-80, 490) for d in (5, 30, 60))
    )
    errors_df = compute_meter_frequency_errors(
        table(
            "c_id bigint, ts timestamp, d int, f double",
            [(c_id, *interval, 50.0) for c_id, interval in intervals.items()],
        ),
        table("c_id bigint, s_state string", [(c_id, "SA") for c_id in intervals]),
        table(
            "region string, ts timestamp, f double",
            [("NSW", 300, 1.0), *(("SA", *row) for row in grid_log.items())],
        ),
    )
    assert "Window" not in errors_df._jdf.queryExecution().executedPlan().toString()
    grid_samples = {
        c_id: [f for second, f in grid_log.items() if end - d < second <= end]
        for c_id, (end, d) in intervals.items()
    }
    expected = {c_id: fmean(values) for c_id, values in grid_samples.items() if values}
    assert dict(rows_of(errors_df, "c_id", "mean_grid_f")) == pytest.approx(
        expected, rel=1e-12
    )
