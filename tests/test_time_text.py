"""Tests for timestamp formatting and parsing, which run per CSV row and so must avoid patterns and time zone lookups."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, timestamp_seconds

from heliotrip.functions.parsing import parse_time
from heliotrip.functions.times import format_utc_timestamp
from tests.rows import table


def test_timestamps_round_trip_without_format_string_or_timestamp_cast(spark):
    timestamps_df = spark.range(-(10**10), 10**11, 99_999_989).select(
        timestamp_seconds("id").alias("ts")
    )
    mismatched_df = timestamps_df.where(
        ~parse_time(format_utc_timestamp("ts")).eqNullSafe(col("ts"))
    )
    plan = mismatched_df._jdf.queryExecution().analyzed().toString()
    assert mismatched_df.count() == 0
    assert "format_string" not in plan and "as timestamp" not in plan


def test_parse_time_matches_spark_cast():
    dates = (
        "0000-01-01",
        "1582-10-10",
        "2023-02-29",
        "2024-02-29",
        "2024-13-01",
        "2024-01-00",
        "9999-12-31",
    )
    times = ("00:00:00", "19:09:08", "23:59:59", "23:59:60", "23:60:00", "24:00:00")
    df = table("text string", [(f"{date} {time}",) for date in dates for time in times])
    expected = concat("text", lit("+10:00")).try_cast("timestamp")
    assert df.where(~parse_time(col("text"), 10).eqNullSafe(expected)).collect() == []
