"""Deduplicate meter readings, repair their durations and derive power."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    unix_seconds,
    when,
)

from heliotrip.functions.equipment import power_kw
from heliotrip.functions.nulls import finite
from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    TimeRange,
    coalesce_time_ranges,
    in_time_ranges,
    period_number,
    explode_periods,
)
from heliotrip.operators.keyed import (
    HotKeys,
    fits_broadcast,
    join_lookup,
    get_latest_per_key,
)
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise

# A meter may report several durations at one timestamp, so the reported duration is part of the key.
READING_KEY = ("c_id", "ts", "d_key")
MEASURES = ("e", "v", "f")
READING_COLUMNS = (*READING_KEY, "d", *MEASURES)

# Meters report the slow sample durations reliably, but often misreport the fast one.
RELIABLE_DURATIONS = (30, 60)
FAST_DURATION = 5
SAMPLE_DURATIONS = (FAST_DURATION, *RELIABLE_DURATIONS)

# Maximum number of circuit ids to push down as a scan filter.
MAX_PUSHDOWN_CIRCUITS = 1000

# Much shorter than a run, so that file pruning is effective, but much longer than the few seconds of bucket overlap.
_TIME_BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE


def with_reading_key(raw_readings: DataFrame) -> DataFrame:
    """Derive `d_key` for raw readings, using 0 for a missing duration, and set non-finite measures to null."""
    d_key = coalesce("d", lit(0)).alias("d_key")
    return raw_readings.select(
        "c_id",
        "ts",
        d_key,
        *(finite(name).alias(name) for name in MEASURES),
        ORDER_COLUMN,
    )


def select_reading_versions(raw_readings: DataFrame) -> DataFrame:
    """Return every version of each reading that has a timestamp and a circuit id."""
    return with_reading_key(raw_readings).where("c_id IS NOT NULL AND ts IS NOT NULL")


def dedupe_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading that has a timestamp and a circuit id."""
    return get_latest_per_key(with_reading_key(raw_readings), READING_KEY)


def repair_durations(readings: DataFrame) -> DataFrame:
    """Add `d`: 5 where a reading follows its circuit's previous one by exactly 5 s, else `d_key`.

    Readings with a reliable duration are neither repaired nor counted as the previous reading, so they bypass
    the shuffle.
    """
    is_reliable = _has_reliable_duration()
    reliable_readings = readings.where(is_reliable).withColumn("d", col("d_key"))
    return reliable_readings.unionByName(
        repair_by_day(readings.where(~is_reliable)).drop("day")
    )


def repair_by_day(readings: DataFrame, latest_by: str | None = None) -> DataFrame:
    """Repair durations like `repair_durations`, but in one pass whose partitioning downstream steps can reuse.

    Rows are partitioned by circuit and `day`, which stays in the result, to spread a hot circuit over many
    tasks. If `latest_by` is set, the same pass deduplicates readings, keeping the version with its highest value.
    """
    return _repair_durations_by_period(
        readings.withColumn("day", _explode_affected_periods(SECONDS_PER_DAY)),
        "day",
        SECONDS_PER_DAY,
        latest_by,
    )


def repair_in_time_ranges(
    readings: DataFrame, latest_by: str | None = None
) -> DataFrame:
    """Repair durations like `repair_by_day`, but range-partition by time so that writing needs no further shuffle."""
    partitioned = readings.withColumn(
        "stretch", _explode_affected_periods(_TIME_BUCKET_SECONDS)
    ).repartitionByRange("stretch", "c_id")
    return _repair_durations_by_period(
        partitioned, "stretch", _TIME_BUCKET_SECONDS, latest_by
    ).drop("stretch")


def _has_reliable_duration() -> Column:
    return col("d_key").isin(*RELIABLE_DURATIONS)


def _explode_affected_periods(period_seconds: int) -> Column:
    """Explode a reading into its own period, plus the next period if a repair there may depend on it."""
    return explode_periods(
        unix_seconds("ts"),
        period_seconds,
        when(_has_reliable_duration(), 0).otherwise(FAST_DURATION),
    )


def _repair_durations_by_period(
    readings: DataFrame, period_column: str, period_seconds: int, latest_by: str | None
) -> DataFrame:
    epoch_seconds = unix_seconds("ts")
    is_reliable = col("is_reliable")
    latest_first = [desc(latest_by)] if latest_by else []
    window = Window.partitionBy("c_id", period_column).orderBy(
        is_reliable, "ts", "d_key", *latest_first
    )
    lag_columns = {
        f"previous_{name}": lag(name).over(window) for name in ("ts", "d_key")
    }
    is_fast = ~is_reliable & (
        epoch_seconds - unix_seconds("previous_ts") == FAST_DURATION
    )
    should_keep = col(period_column) == period_number(epoch_seconds, period_seconds)
    if latest_by:
        should_keep &= expr(
            "previous_ts IS DISTINCT FROM ts OR previous_d_key != d_key"
        )
    return (
        readings.withColumn("is_reliable", _has_reliable_duration())
        .withColumns(lag_columns)
        .where(should_keep)
        .withColumn("d", when(is_fast, FAST_DURATION).otherwise(col("d_key")))
        .drop("is_reliable", *lag_columns)
    )


def with_day(readings: DataFrame) -> DataFrame:
    """Add `day` if absent: the index of the UTC day (midnight, next midnight] that contains each reading."""
    if "day" in readings.columns:
        return readings
    return readings.withColumn(
        "day", period_number(unix_seconds("ts"), SECONDS_PER_DAY)
    )


def filter_readings_by_spans(
    readings: DataFrame, spans: Sequence[TimeRange]
) -> DataFrame:
    """Return only the readings within the given time spans.

    A pushdown filter holds only a few ranges. With more spans it also covers gaps between them, which an
    equi-join on the day then removes. The spans come from settings, so they are few enough to broadcast.
    """
    prefiltered = readings.where(in_time_ranges(spans))
    exact_spans = coalesce_time_ranges(spans, at_most=len(spans))
    if exact_spans == coalesce_time_ranges(spans):
        return prefiltered
    spans_df = readings.sparkSession.createDataFrame(
        pa.table(list(zip(*exact_spans)), names=["first", "last"])
    )
    epoch_seconds = unix_seconds("ts")
    span_start = col("first")
    span_end = col("last")
    span_days = spans_df.withColumn(
        "span_day",
        explode(
            sequence(
                period_number(span_start, SECONDS_PER_DAY),
                period_number(span_end, SECONDS_PER_DAY),
            )
        ),
    )
    join_condition = (
        period_number(epoch_seconds, SECONDS_PER_DAY) == col("span_day")
    ) & epoch_seconds.between(span_start, span_end)
    return prefiltered.join(broadcast(span_days), join_condition, "left_semi")


def filter_readings_by_circuits(
    readings: DataFrame, circuit_ids: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the readings whose `c_id` is in `circuit_ids`. Duplicate ids do not duplicate readings."""
    spread_by = ORDER_COLUMN if ORDER_COLUMN in readings.columns else "ts"
    distinct_ids = circuit_ids.select("c_id").distinct()
    if not fits_broadcast(distinct_ids):
        # The planner estimates a filtered table at its unfiltered size. Materialising it gives an accurate size.
        distinct_ids = materialise(distinct_ids, "circuit-ids")
    return join_lookup(
        readings, distinct_ids, "c_id", "left_semi", spread_by=spread_by, hot=hot_keys
    )


def filter_circuits_with_pushdown(
    readings: DataFrame, circuit_ids: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Filter a full-history scan by circuit, pushing down a short id list so that Parquet can skip row groups.

    More than `MAX_PUSHDOWN_CIRCUITS` ids would match nearly every row group, so longer lists use `filter_readings_by_circuits`.
    """
    ids = [
        c_id
        for (c_id,) in circuit_ids.select("c_id")
        .dropna()
        .take(MAX_PUSHDOWN_CIRCUITS + 1)
    ]
    if len(ids) > MAX_PUSHDOWN_CIRCUITS:
        return filter_readings_by_circuits(readings, circuit_ids, hot_keys)
    return readings.where(
        f"c_id IN ({', '.join(f'{c_id:d}L' for c_id in ids)})" if ids else "false"
    )


def with_power(readings: DataFrame) -> DataFrame:
    """Add `e_polarity` and `power_kw` to readings that already have their circuit's `polarity`."""
    joules = col("e") * col("polarity")
    return readings.withColumns(
        {"e_polarity": joules, "power_kw": power_kw(joules, col("d"))}
    )


def compute_interval_power(
    readings: DataFrame,
    circuits: DataFrame,
    hot_keys: HotKeys | None = None,
    *,
    keep_slices: bool = False,
) -> DataFrame:
    """Join repaired readings to their circuits and add signed average power. Unmatched readings are dropped."""
    return with_power(
        join_lookup(
            readings,
            circuits,
            "c_id",
            spread_by="ts",
            hot=hot_keys,
            keep_slices=keep_slices,
        )
    )


def power_range_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for `power_ranges`, keyed by output column name."""
    raw_kw = power_kw(col("e"), col("d"))
    return {
        "lowest_kw": F.min(raw_kw),
        "highest_kw": F.max(raw_kw),
        "readings": count("*"),
        "readings_repaired": count_if(col("d") != col("d_key")),
    }


def range_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial `power_range_aggregates` results."""
    merge_functions = {
        "lowest_kw": F.min,
        "highest_kw": F.max,
        "readings": F.sum,
        "readings_repaired": F.sum,
    }
    return [merge(name).alias(name) for name, merge in merge_functions.items()]


def power_ranges(readings: DataFrame, *group_columns: Column) -> DataFrame:
    """Compute each circuit's reading count and min and max raw power, which give its maximum under any polarity."""
    return readings.groupBy("c_id", *group_columns).agg(
        *(aggregate.alias(name) for name, aggregate in power_range_aggregates().items())
    )


def merge_power_ranges(partial_ranges: DataFrame) -> DataFrame:
    """Merge partial `power_ranges` results into one row per circuit."""
    return partial_ranges.groupBy("c_id").agg(*range_merge_aggregates())


def with_max_power(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `max_power`, the circuit's highest signed power from `power_ranges`, to rows with a `c_id` and `polarity`.

    Circuits that never reported are dropped.
    """
    polarity = col("polarity")
    max_power = greatest(col("lowest_kw") * polarity, col("highest_kw") * polarity)
    range_columns = ("lowest_kw", "highest_kw")
    return (
        df.join(ranges.select("c_id", *range_columns), "c_id")
        .withColumn("max_power", max_power)
        .drop(*range_columns)
    )
