"""Supply quality metrics from meter readings: frequency error relative to the grid, and voltage dip depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    unix_seconds,
    when,
)

from heliotrip.functions.times import SECONDS_PER_MINUTE, period_number
from heliotrip.labels import Response
from heliotrip.operators.keyed import HotKeys, join_lookup
from heliotrip.operators.readings import SAMPLE_DURATIONS
from heliotrip.operators.response import is_disconnected
from heliotrip.operators.selection import TRACE_KEY, seconds_since_t0
from heliotrip.settings import ResponseRules

_RUNNING_AT_T0_RESPONSES = (
    Response.RIDE_THROUGH,
    Response.CURTAIL,
    Response.DROP_TO_ZERO,
    Response.DISCONNECT,
)


def compute_meter_frequency_errors(
    readings: DataFrame,
    described_circuits: DataFrame,
    grid_frequency: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute frequency error per circuit and duration against the regional mean over each reading's interval.

    A large error indicates a meter that is faulty, has clock skew or is assigned to the wrong region.
    `grid_frequency` must have at most one value per region and second.
    """
    valid_readings = readings.where(isnotnull("f") & col("d").isin(*SAMPLE_DURATIONS))
    regions = described_circuits.select("c_id", col("s_state").alias("region"))
    end = unix_seconds("ts")
    sample_count = col("samples_covered")
    grid_f = col("grid_f")
    interval_samples = F.slice("samples", col("samples_before") + 1, sample_count)
    error = col("f") - grid_f
    return (
        join_lookup(valid_readings, regions, "c_id", spread_by="ts", hot=hot_keys)
        .withColumn("minute", period_number(end, SECONDS_PER_MINUTE))
        .join(_group_samples_by_minute(grid_frequency), ["region", "minute"])
        .withColumn("samples_before", _count_samples_until(end - col("d")))
        .withColumn(
            "samples_covered", _count_samples_until(end) - col("samples_before")
        )
        .where(sample_count > 0)
        .withColumn(
            "grid_f",
            aggregate(interval_samples, lit(0.0), lambda acc, f: acc + f)
            / sample_count,
        )
        .groupBy("c_id", "d", "region")
        .agg(
            count("*").alias("readings"),
            avg("f").alias("mean_f"),
            avg(grid_f).alias("mean_grid_f"),
            sqrt(avg(error * error)).alias("rms_error"),
            F.max(F.abs(error)).alias("max_error"),
        )
    )


def _group_samples_by_minute(grid_frequency: DataFrame) -> DataFrame:
    """Collect the previous and current minute's `samples` per region and minute, which covers any sample duration.

    Samples are sorted by time. The `earlier_mask` and `own_mask` bitmasks mark the seconds that have a sample.
    """
    second = unix_seconds("ts")
    is_current_minute = col("minute") == col("logged_in")
    return (
        grid_frequency.where("f IS NOT NULL")
        .groupBy("region", period_number(second, SECONDS_PER_MINUTE).alias("logged_in"))
        .agg(
            sort_array(collect_list(struct("ts", "f")))["f"].alias("samples"),
            bit_or(_bit_mask(pmod(second - 1, lit(SECONDS_PER_MINUTE)))).alias("mask"),
        )
        .withColumn("minute", explode(array("logged_in", col("logged_in") + 1)))
        .groupBy("region", "minute")
        .agg(
            flatten(
                sort_array(collect_list(struct("logged_in", "samples")))["samples"]
            ).alias("samples"),
            bit_or(when(is_current_minute, 0).otherwise(col("mask"))).alias(
                "earlier_mask"
            ),
            bit_or(when(is_current_minute, col("mask")).otherwise(0)).alias("own_mask"),
        )
    )


def _count_samples_until(second: Column) -> Column:
    """Count the `samples` logged at or before `second`, which must fall in the current or previous minute."""
    offset = second - col("minute") * SECONDS_PER_MINUTE
    previous_bits = col("earlier_mask").bitwiseAND(
        _bit_mask(least(offset, lit(0)) + SECONDS_PER_MINUTE) - 1
    )
    current_bits = col("own_mask").bitwiseAND(_bit_mask(greatest(offset, lit(0))) - 1)
    return bit_count(previous_bits) + bit_count(current_bits)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def compute_voltage_dip_response(
    aligned: DataFrame, responses: DataFrame, rules: ResponseRules = ResponseRules()
) -> DataFrame:
    """Compute the disconnection rate per run, standard and whole-percent voltage dip in the response window.

    Only circuits that were running at t0 are included. A voltage of 0 indicates a meter fault and is excluded.
    """
    elapsed = seconds_since_t0()
    v0 = col("v0")
    v1 = col("v1")
    dip_pct = floor(greatest(100 * (v0 - v1) / v0, lit(0.0))).cast("int")
    return (
        aligned.where((col("v") > 0) & elapsed.between(0, rules.window_seconds))
        .groupBy(*TRACE_KEY, "standard_version")
        .agg(
            F.max(when(elapsed == 0, col("v"))).alias("v0"),
            F.min(when(elapsed > 0, col("v"))).alias("v1"),
        )
        .dropna(subset=["v0", "v1"])
        .join(
            responses.where(col("response_category").isin(*_RUNNING_AT_T0_RESPONSES)),
            TRACE_KEY,
        )
        .groupBy("run_id", "standard_version", dip_pct.alias("dip_pct"))
        .agg(
            count("*").alias("circuits"),
            count_if(is_disconnected()).alias("disconnections"),
            (count_if(is_disconnected()) / count("*")).alias("proportion"),
            avg(v0).alias("pre_event_voltage"),
            avg(v1).alias("lowest_voltage"),
        )
    )
