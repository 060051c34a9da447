"""Measure a region's solar generation drop, recovery time and energy loss after a disturbance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from heliotrip.functions.times import SECONDS_PER_HOUR
from heliotrip.operators.selection import seconds_since_t0
from heliotrip.operators.upscaling import filter_to_run_region
from heliotrip.settings import RecoveryRules

_SERIES_KEY = ["run_id", "standard_version"]


def build_fleet_series(upscaled: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum the `upscale_power` output to regional fleet kW per run, standard and timestamp, dropping rows with null power."""
    non_null_power = filter_to_run_region(upscaled, runs).where("power_kw IS NOT NULL")
    return non_null_power.groupBy(*_SERIES_KEY, "ts").agg(
        F.sum("power_kw").alias("power_kw")
    )


def measure_fleet_recovery(
    series: DataFrame, runs: DataFrame, rules: RecoveryRules = RecoveryRules()
) -> DataFrame:
    """Return one row of recovery metrics for each series from `build_fleet_series` that is positive at t0.

    Generation recovers at the first timestamp above the recovered level after the window's last low point, or at t0
    if the window has none. Energy loss accumulates until then, or to the end of the series if it never recovers.
    The length of a series is bounded by its run's time range.
    """
    series_window = Window.partitionBy(*_SERIES_KEY)
    ts = col("ts")
    power = col("power_kw")
    pre_event_kw = col("pre_event_kw")
    in_window = seconds_since_t0() <= rules.window_seconds
    is_low = power <= pre_event_kw * rules.recovered_level
    recovered_ts = F.min(
        when(~is_low & (isnull("last_low") | (ts > col("last_low"))), ts)
    )
    shortfall = when(
        ts <= coalesce("recovered_ts", ts), greatest(pre_event_kw - power, lit(0.0))
    )
    lowest_kw = F.min(when(in_window, power))
    return (
        series.join(runs.select("run_id", "t0", "duration"), "run_id")
        .where("ts >= t0")
        .withColumn(
            "pre_event_kw", F.max(when(ts == col("t0"), power)).over(series_window)
        )
        .where(pre_event_kw > 0)
        .withColumn("last_low", F.max(when(in_window & is_low, ts)).over(series_window))
        .withColumn("recovered_ts", recovered_ts.over(series_window))
        .groupBy(*_SERIES_KEY, "pre_event_kw")
        .agg(
            lowest_kw.alias("lowest_kw"),
            (pre_event_kw - lowest_kw).alias("drop_kw"),
            F.max("recovered_ts").alias("recovered_ts"),
            F.sum(shortfall * col("duration") / SECONDS_PER_HOUR).alias(
                "energy_lost_kwh"
            ),
        )
    )
