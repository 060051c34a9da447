"""Measure the time coverage of meter readings and detect load shedding from sudden dropouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    unix_seconds,
    when,
)

from heliotrip.functions.times import SECONDS_PER_DAY, epoch_day_to_date
from heliotrip.labels import LoadSheddingStatus
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.readings import with_day
from heliotrip.operators.selection import TRACE_KEY, join_time_windows
from heliotrip.settings import SheddingRules

SHEDDING_COLUMNS = (
    "pre_event_sampled_seconds",
    "post_event_sampled_seconds",
    "ufls_status",
)


def with_cover(
    readings: DataFrame, key: Sequence[str], not_before: Column
) -> DataFrame:
    """Add `cover`: the seconds in (ts - d, ts], clipped at `not_before`, that do not overlap any later reading.

    Summing `cover` per key gives the length of the union of the intervals without exploding them into seconds.
    """
    end = unix_seconds("ts")
    start = col("cover_start")
    later_rows_window = (
        Window.partitionBy(*key)
        .orderBy(desc("ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped_end = least(end, F.min(start).over(later_rows_window))
    return (
        readings.withColumn("cover_start", greatest(end - col("d"), not_before))
        .withColumn("cover", greatest(clipped_end - start, lit(0)))
        .drop("cover_start")
    )


def compute_daily_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and covered seconds per circuit and UTC day, counting overlapping intervals once."""
    return (
        with_cover(
            with_day(readings), ["c_id", "day"], not_before=col("day") * SECONDS_PER_DAY
        )
        .groupBy("c_id", "day")
        .agg(count("*").alias("readings"), F.sum("cover").alias("sampled_seconds"))
        .withColumn("day", epoch_day_to_date(col("day")))
    )


def detect_load_shedding(
    readings: DataFrame,
    circuit_regions: DataFrame,
    runs: DataFrame,
    rules: SheddingRules = SheddingRules(),
) -> DataFrame:
    """Compute the seconds covered before and after t0 per run and circuit, and flag meter dropouts.

    Readings of all durations are included, so coverage is computed once for runs that share a region and t0.
    """
    t0 = unix_seconds("t0")
    window_start = col("first_second")
    windows = (
        runs.select("region", "t0")
        .distinct()
        .withColumns(
            {
                "first_second": t0 - rules.pre_seconds,
                "last_second": t0 + rules.post_seconds,
            }
        )
    )
    key = ["c_id", "region", "t0"]
    is_post_event = col("ts") > col("t0")
    pre_event_seconds = F.sum(when(is_post_event, 0).otherwise(col("cover")))
    post_event_seconds = F.sum(when(is_post_event, col("cover")).otherwise(0))
    is_dropout = (pre_event_seconds / rules.pre_seconds > rules.stability) & (
        post_event_seconds == 0
    )
    statuses = (
        join_time_windows(readings, circuit_regions, windows)
        .transform(
            with_cover, key, not_before=when(is_post_event, t0).otherwise(window_start)
        )
        .groupBy(*key)
        .agg(
            pre_event_seconds.alias("pre_event_sampled_seconds"),
            post_event_seconds.alias("post_event_sampled_seconds"),
            when(is_dropout, LoadSheddingStatus.DROPOUT)
            .otherwise(LoadSheddingStatus.NO_DROPOUT)
            .alias("ufls_status"),
        )
    )
    run_statuses = join_lookup(
        statuses,
        runs.select("run_id", "region", "t0"),
        ["region", "t0"],
        spread_by="c_id",
    )
    return run_statuses.select(*TRACE_KEY, *SHEDDING_COLUMNS)
