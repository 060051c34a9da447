"""Resample readings of any duration and offset to a one-minute grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from heliotrip.functions.equipment import power_kw
from heliotrip.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, period_number
from heliotrip.operators.keyed import HotKeys, join_lookup

_MINUTES_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_MINUTE


def resample_to_minutes(
    readings: DataFrame, circuits: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute `covered_seconds`, energy, power, voltage and frequency for each circuit and minute covered by a reading.

    A reading's energy is prorated evenly over its seconds. Where readings overlap, priority goes to the shortest, then
    the earliest, then the unrepaired one. Gaps are not filled. Power is null if the polarity is missing.

    A reading's coverage of a minute is a 60-bit mask, so overlaps are resolved without a row per second. The only
    shuffle range-partitions by time, which spreads a hot circuit over tasks and matches the storage layout.
    """
    valid_readings = readings.where("e IS NOT NULL AND d > 0")
    readings_with_polarity = join_lookup(
        valid_readings,
        circuits.select("c_id", "polarity"),
        "c_id",
        "left",
        spread_by="ts",
        hot=hot_keys,
    )
    priority_window = Window.partitionBy("minute", "c_id").orderBy(
        "d", "ts", col("d") != col("d_key")
    )
    higher_priority_mask = bit_or("mask").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    minutes = (
        _explode_by_minute(readings_with_polarity)
        .repartitionByRange("minute", "c_id")
        .withColumn(
            "seconds",
            bit_count(
                col("mask").bitwiseAND(
                    bitwise_not(coalesce(higher_priority_mask, lit(0)))
                )
            ),
        )
        .groupBy("minute", "c_id", "polarity")
        .agg(
            F.sum("seconds").cast("int").alias("covered_seconds"),
            F.sum(col("e") * (col("seconds") / col("d"))).alias("e"),
            *(_time_weighted_mean(name).alias(name) for name in ("v", "f")),
        )
    )
    minute_end = timestamp_seconds((col("minute") + 1) * SECONDS_PER_MINUTE).alias(
        "minute_end"
    )
    power = power_kw(col("e") * col("polarity"), col("covered_seconds")).alias(
        "power_kw"
    )
    return minutes.select("c_id", minute_end, "covered_seconds", "e", power, "v", "f")


def _explode_by_minute(readings: DataFrame) -> DataFrame:
    """Explode each reading into one row per `minute` it overlaps, with a `mask` of the seconds it covers.

    Minutes are generated in one-day chunks, so that a duration of years does not create a huge array.
    """
    end_seconds = unix_seconds("ts")
    first_minute = period_number(end_seconds - col("d") + 1, SECONDS_PER_MINUTE)
    last_minute = period_number(end_seconds, SECONDS_PER_MINUTE)
    chunks = readings.withColumn(
        "from_minute",
        explode(sequence(first_minute, last_minute, lit(_MINUTES_PER_DAY))),
    )
    chunk_end = least(col("from_minute") + _MINUTES_PER_DAY - 1, last_minute)
    end_offset = end_seconds - col("minute") * SECONDS_PER_MINUTE

    def low_bits_mask(num_bits: Column) -> Column:
        return call_function("shiftleft", lit(1).cast("long"), num_bits.cast("int")) - 1

    mask = low_bits_mask(least(end_offset, lit(SECONDS_PER_MINUTE))) - low_bits_mask(
        greatest(end_offset - col("d"), lit(0))
    )
    minutes = chunks.withColumn("minute", explode(sequence("from_minute", chunk_end)))
    return minutes.withColumn("mask", mask).drop("from_minute")


def _time_weighted_mean(column: str) -> Column:
    return try_divide(
        F.sum(col(column) * col("seconds")),
        F.sum(when(isnotnull(column), col("seconds"))),
    )
