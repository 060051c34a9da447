"""Detect disturbances from meter readings: timestamps at which many solar circuits drop to near-zero output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from heliotrip.labels import PV_TYPES, REGIONS
from heliotrip.operators.keyed import HotKeys
from heliotrip.operators.readings import SAMPLE_DURATIONS, compute_interval_power
from heliotrip.settings import DetectionRules


def detect_disturbances(
    readings: DataFrame,
    located_circuits: DataFrame,
    rules: DetectionRules,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Sessionise widespread power drops per region and sample duration, returning one row per disturbance.

    Each row has an estimated t0 and location. t0 is the timestamp with the most drops; ties go to the earliest.
    `located_circuits` must include each site's state and coordinates.
    """
    pv_circuits = located_circuits.where(
        F.col("con_type").isin(*PV_TYPES) & F.col("s_state").isin(*REGIONS)
    )
    metadata = pv_circuits.select(
        "c_id", "polarity", "site_id", F.col("s_state").alias("region"), "lat", "lon"
    )
    power = compute_interval_power(
        readings.where(F.col("d").isin(*SAMPLE_DURATIONS)), metadata, hot_keys
    )

    time_window = Window.partitionBy("region", "duration").orderBy("second")
    event_cols = {
        "t0": timestamp_seconds("second"),
        **{name: name for name in ("circuits", "dropped", "lat", "lon")},
    }
    sort_key = struct(-F.col("dropped"), "second")
    return (
        _flag_drop_instants(_compute_power_steps(power), rules)
        .withColumn(
            "after_gap",
            F.col("second") - lag("second").over(time_window) > rules.chain_seconds,
        )
        .withColumn("chain", count_if("after_gap").over(time_window))
        .groupBy("region", "duration", "chain")
        .agg(
            count("*").alias("instants"),
            *(min_by(col, sort_key).alias(name) for name, col in event_cols.items()),
        )
        .select(
            "region", "duration", "t0", "instants", "circuits", "dropped", "lat", "lon"
        )
    )


def _compute_power_steps(power: DataFrame) -> DataFrame:
    """Pair each circuit's power at a timestamp (`before`) with its power one sample later (`after`).

    Each reading is exploded into both pairs it belongs to, so no task needs a hot circuit's full history.
    """
    is_later = F.col("is_later")
    is_repaired = F.col("d") != F.col("d_key")
    second = unix_seconds("ts") - when(is_later, F.col("d")).otherwise(0)
    return (
        power.withColumn("is_later", explode(lit([False, True])))
        .groupBy(
            "c_id",
            F.col("d").alias("duration"),
            second.alias("second"),
            "site_id",
            "region",
            "lat",
            "lon",
        )
        .agg(
            min_by("power_kw", when(~is_later, is_repaired)).alias("before"),
            min_by("power_kw", when(is_later, is_repaired)).alias("after"),
        )
    )


def _flag_drop_instants(steps: DataFrame, rules: DetectionRules) -> DataFrame:
    is_drop = F.col("after") / F.col("before") < rules.zero_level
    return (
        steps.where((F.col("before") > rules.off_below_kw) & isnotnull("after"))
        .groupBy("region", "duration", "second")
        .agg(
            count("*").alias("circuits"),
            count_if(is_drop).alias("dropped"),
            count_distinct(when(is_drop, F.col("site_id"))).alias("sites"),
            *(avg(when(is_drop, F.col(name))).alias(name) for name in ("lat", "lon")),
        )
        .where(
            (F.col("dropped") / F.col("circuits") >= rules.least_share)
            & (F.col("sites") >= rules.least_sites)
        )
    )
