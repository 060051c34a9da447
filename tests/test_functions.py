"""Tests for column expressions and time range arithmetic."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bround, col

from heliotrip.functions import equipment, geo, nulls, parsing, times
from heliotrip.functions.times import TimeRange
from heliotrip.labels import Standard
from tests.rows import rows_of, table, collect_column


def evaluate_expression(data_type: str, values, expression) -> list:
    df = table(f"n int, x {data_type}", enumerate(values))
    return collect_column(df.withColumn("y", expression(col("x"))), "y", by="n")


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {" +7 ": 7, "-2147483648": -(2**31)},
            ["7.0", "2147483648", "7\n", "\t7"],
        ),
        (
            parsing.parse_decimal,
            {"1.2e5": 1.2e5, " .5": 0.5, "3.": 3.0},
            ["NaN", "inf", "1e999", "5d", "0x1p3"],
        ),
        (
            parsing.parse_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-2-3", "2021", "2021-02-03 "],
        ),
        (
            parsing.parse_time,
            {"2022-01-15 00:00:09": 9},
            ["2022-01-15 24:00:00", "2022-01-15 23:59:60"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(parse, good, bad):
    invalid_values = [*bad, "", None]
    assert evaluate_expression("string", [*good, *invalid_values], parse) == [
        *good.values(),
        *[None] * len(invalid_values),
    ]


def test_local_time_uses_fixed_ten_hour_utc_offset():
    assert evaluate_expression(
        "string", ["2022-01-15 10:00:00"], lambda text: parsing.parse_time(text, 10)
    ) == [0]
    assert evaluate_expression("timestamp", [50399, 50400], times.local_date) == [
        date(2022, 1, 15),
        date(2022, 1, 16),
    ]
    assert evaluate_expression("timestamp", [-1, 0], times.utc_date) == [
        date(2022, 1, 14),
        date(2022, 1, 15),
    ]


def test_time_offset_is_seconds_into_sampling_period():
    df = table("ts timestamp, d int", [(33, 30), (40, 5), (55, 60), (56, 0)])
    assert collect_column(
        df.withColumn("o", times.time_offset("ts", "d")), "o", by="ts"
    ) == [3, 0, 55, None]


def test_non_finite_values_become_null():
    assert evaluate_expression(
        "double", [-1.0, math.nan, math.inf, -math.inf, None], nulls.finite
    ) == [-1.0, *[None] * 4]


def test_null_safe_isin_never_returns_null():
    assert evaluate_expression(
        "int", [1, 2, None], lambda _: nulls.null_safe_isin("x", [1])
    ) == [True, False, False]
    assert evaluate_expression(
        "int", [1, 2, None], lambda _: nulls.null_safe_isin("x", [1, None])
    ) == [True, False, True]
    assert evaluate_expression(
        "int", [1, None], lambda _: nulls.null_safe_isin("x", [None])
    ) == [False, True]


def test_standard_version_is_derived_from_install_date_and_state():
    cases = [
        ("", "SA", Standard.TRANSITION),
        (None, None, Standard.TRANSITION),
        ("0/01/1900", "SA", Standard.TRANSITION),
        ("2015-09-30", None, Standard.OF_2005),
        ("2015-10-01", "SA", Standard.TRANSITION),
        ("2016-10", "SA", Standard.TRANSITION),
        ("2016-11-01", "SA", Standard.OF_2015),
        ("2016-11-01", None, None),
        ("2020-09", "SA", Standard.OF_2015),
        ("2020-10-01", "SA", Standard.VDRT),
        ("2020-10-01", "sa", Standard.OF_2015),
        ("2018-13", "SA", None),
    ]
    df = table(
        "n int, text string, state string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    standard = equipment.standard_version(
        equipment.parse_install_date("text"), col("state")
    )
    assert collect_column(df.withColumn("s", standard), "s", by="n") == [
        case[2] for case in cases
    ]


def test_great_circle_distance():
    coordinate_pairs = [
        (-33.060483, 135.975562, -33.132382, 150.98519),
        (10, 20, -10, -160),
        (1, 2, 1, 2),
        (None, 2, 1, 2),
    ]
    df = table(
        "n int, a double, b double, c double, d double",
        [(n, *p) for n, p in enumerate(coordinate_pairs)],
    )
    distances = collect_column(
        df.withColumn("km", geo.distance_km(*map(col, "abcd"))), "km", by="n"
    )
    assert distances == [
        pytest.approx(1397, rel=0.01),
        pytest.approx(math.pi * geo.EARTH_RADIUS_KM),
        0,
        None,
    ]


def compute_exact_bounds(
    x: int, n: int, tail_probability: Fraction
) -> tuple[float, float]:
    """Compute binomial confidence bounds by linear search in steps of 0.001, using exact rational arithmetic."""

    def binomial_probability(counts: range, p: Fraction) -> Fraction:
        success_weight = p.numerator
        failure_weight = p.denominator - p.numerator
        return Fraction(
            sum(
                math.comb(n, k) * success_weight**k * failure_weight ** (n - k)
                for k in counts
            ),
            p.denominator**n,
        )

    lower = upper = Fraction(x, n)
    while lower > 0 and binomial_probability(range(x, n + 1), lower) > tail_probability:
        lower -= Fraction(1, 1000)
    while upper < 1 and binomial_probability(range(x + 1), upper) >= tail_probability:
        upper += Fraction(1, 1000)
    return float(max(lower, 0)), float(min(upper, 1))


def test_ratios_round_half_to_even(spark):
    ties_df = spark.range(1, 20_000, 2).withColumn(
        "rounded", bround(col("id") / 20_000, 4)
    )
    assert rows_of(ties_df) == [
        (n, float(round(Fraction(n, 20_000), 4))) for n in range(1, 20_000, 2)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.builds(TimeRange, st.integers(0, 60), st.integers(0, 60)), max_size=8),
    st.integers(1, 8),
)
def test_coalesced_ranges_cover_input_and_expand_only_when_over_limit(
    time_ranges, max_ranges
):
    def covered_seconds(ranges: list[TimeRange]) -> set[int]:
        return {second for start, end in ranges for second in range(start, end + 1)}

    coalesced = times.coalesce_time_ranges(time_ranges, max_ranges)
    assert len(coalesced) <= max_ranges
    assert covered_seconds(coalesced) >= covered_seconds(time_ranges)
    assert (
        covered_seconds(coalesced) == covered_seconds(time_ranges)
        or len(time_ranges) > max_ranges
    )
