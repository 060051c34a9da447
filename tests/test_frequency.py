"""Tests for over-frequency episodes, compared with a reference inverter simulated one sample at a time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from random import Random

import pytest

from heliotrip.errors import InputError
from heliotrip.operators import frequency
from tests.rows import make_input_df, rows_of, table, format_timestamp, collect_column

SERIES_SCHEMA = "region string, ts timestamp, f double"


def iter_expected_episode_samples(
    samples: list[tuple[int, float]],
) -> Iterator[tuple[int, int, float, float, bool]]:
    """Yield (timestamp in seconds, episode, frequency, output, end-of-episode flag) for each sample in an episode."""
    episode, output = 0, None
    for index, (ts, freq_hz) in enumerate(samples):
        if output is None:
            if freq_hz >= 50.25:
                episode, output = episode + 1, 1.0
                yield ts, episode, freq_hz, output, False
            continue
        output = max(0.0, min(output, 1 - (freq_hz - 50.25) / 1.75))
        ends_episode = (
            max(f for sample_ts, f in samples[: index + 1] if sample_ts > ts - 60)
            <= 50.15
        )
        yield ts, episode, freq_hz, output, ends_episode
        if ends_episode:
            output = None


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, float]]]:
    """Generate sparse random series that cross many hour boundaries and include both exact threshold values."""
    rng, samples_by_region = Random(5), {}
    for region in range(60):
        ts, samples = -4000, []
        in_band_probability = rng.choice([0.3, 0.7, 0.9])
        for _ in range(120):
            ts += rng.choice([1, 1, 20, 59, 60, 61, 900, 4000, 3600 - ts % 3600])
            high_freq_hz = rng.choice(
                [50.2, 50.2, 50.25, 50.25 + rng.random(), 50.25 + 2 * rng.random()]
            )
            samples.append(
                (
                    ts,
                    (
                        rng.choice([50.0, 50.15])
                        if rng.random() < in_band_probability
                        else high_freq_hz
                    ),
                )
            )
        samples_by_region[f"{region:02d}"] = samples
    return samples_by_region


def series_to_df(series):
    return table(
        SERIES_SCHEMA,
        [(region, *sample) for region, samples in series.items() for sample in samples],
    )


def test_ideal_response_matches_reference_simulation(series):
    expected = [
        (region, *row[:-1])
        for region, samples in series.items()
        for row in iter_expected_episode_samples(samples)
    ]
    assert rows_of(frequency.compute_ideal_response(series_to_df(series))) == expected


def test_episode_summaries_match_reference_simulation(series):
    expected = []
    for region, samples in series.items():
        for _, rows in groupby(
            iter_expected_episode_samples(samples), key=lambda row: row[1]
        ):
            timestamps, _, frequencies, outputs, end_flags = zip(*rows)
            expected.append(
                (
                    region,
                    timestamps[0],
                    timestamps[-1],
                    end_flags[-1],
                    len(timestamps),
                    max(frequencies),
                    min(outputs),
                )
            )
    segments = frequency.summarise_segments(
        frequency.select_candidate_samples(series_to_df(series))
    )
    assert rows_of(frequency.summarise_episodes(segments)) == expected


def test_run_curves_use_only_samples_in_load_range(series):
    runs = table(
        "run_id bigint, region string, load_start timestamp, load_end timestamp",
        [(int(region), region, 0, 36_000) for region in series],
    )
    expected = [
        (int(region), ts, freq_hz, output)
        for region, samples in series.items()
        for ts, _, freq_hz, output, _ in iter_expected_episode_samples(
            [s for s in samples if 0 <= s[0] <= 36_000]
        )
    ]
    assert rows_of(frequency.compute_run_curves(series_to_df(series), runs)) == expected


def test_ideal_output_is_running_minimum():
    frequencies = [50, 50.18, 50.25, 50.3, 51.5, 50.5]
    ideal_df = frequency.compute_ideal_response(
        series_to_df({"SA": list(enumerate(frequencies))})
    )
    assert collect_column(ideal_df, "norm_power", by="ts") == pytest.approx(
        [1, 0.971429, 0.285714, 0.285714], abs=1e-6
    )


def test_downsampling_keeps_only_complete_intervals():
    complete_rows = [
        (1, -60, 9.0, 9.0),
        (1, -59, 52.0, 1.0),
        (1, -4, 51.0, 0.5),
        (1, 0, 50.0, 0.0),
        (1, 7, 9.0, 9.0),
    ]
    partial_rows = [(2, -5, 52.0, 1.0), (2, 0, 52.0, 1.0), (2, 1, 52.0, 1.0)]
    curves = table(
        "run_id bigint, ts timestamp, f double, norm_power double",
        complete_rows + partial_rows,
    )
    grids = table(
        "run_id bigint, duration int, grid_offset int", [(1, 60, 0), (2, 60, 0)]
    )
    assert rows_of(frequency.downsample_curves(curves, grids)) == [(1, 0, 50.0, 0.5)]


def test_duplicate_timestamp_replaces_entire_earlier_row():
    local_ts = format_timestamp(0, utc_offset_hours=10)
    frequency_log = make_input_df(
        "grid_frequency",
        [(local_ts, 49.0, 49.0), (local_ts, None, 50.5), ("ts", 1.0), (None, 1.0)],
    )
    assert rows_of(frequency.build_frequency_series(frequency_log)) == [
        ("NSW", 0, 50.5)
    ]


def test_rejects_frequency_log_with_schema_mismatch():
    frequency_log = make_input_df("grid_frequency", [])
    frequency.build_frequency_series(frequency_log.drop("wa"), ["SA"])
    with pytest.raises(InputError, match="lacks .'sa'"):
        frequency.build_frequency_series(frequency_log.drop("sa"), ["SA"])
    with pytest.raises(InputError, match="unknown columns .'nt'"):
        frequency.build_frequency_series(
            frequency_log.withColumnRenamed("wa", "nt"), ["SA"]
        )
