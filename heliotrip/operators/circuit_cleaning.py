"""Correct circuit metadata based on the time of day and direction of each circuit's energy flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, isnotnull, try_divide, unix_seconds, when

from heliotrip.functions.nulls import change_flag, if_else, null_safe_isin
from heliotrip.functions.times import local_second_of_day
from heliotrip.operators.keyed import HotKeys, join_lookup
from heliotrip.operators.metadata import MANUAL_LABELS
from heliotrip.operators.readings import power_range_aggregates, with_power

# Solar connection types whose label and polarity are checked, and the labels that cleaning assigns.
_CHECKED_TYPES = ("pv_site_net", "pv_site", "pv_inverter_net")
_LOAD_TYPE = "load"
_MIXED_TYPE = "mixed"

_JOULES_PER_KWH = 3_600_000
_MIN_SOLAR_DAY_SHARE = 0.75
_MIN_CAPACITY_FACTOR = 0.01
_BIDIRECTIONAL_CAPACITY_SHARE = 0.1

CIRCUIT_REPORT_COLUMNS = (
    "c_id",
    "site_id",
    "con_type",
    "polarity",
    "sunrise",
    "sunset",
    "min_power",
    "max_power",
    "frac_day",
    "old_con_type",
    "con_type_changed",
    "polarity_changed",
)
CLEANED_CIRCUIT_COLUMNS = (*CIRCUIT_REPORT_COLUMNS, *MANUAL_LABELS)


def compute_circuit_totals(
    readings: DataFrame,
    circuits: DataFrame,
    *extra_keys: Column,
    busy: HotKeys | None = None,
    in_slices: bool = False,
) -> DataFrame:
    """Aggregate day and night energy in joules and `power_range_aggregates` per circuit, in a single pass.

    Every circuit with a reading is included, even if it is missing from `circuits`. Both energy totals are 0 unless
    `circuits` provides its `dawn` and `dusk`. `extra_keys` adds grouping columns. `in_slices` aggregates over the
    slices that `compute_interval_power` can preserve, so a plan using both shuffles the readings only once.
    """
    second_of_day = local_second_of_day(unix_seconds("ts"))
    has_power = isnotnull("power_kw")
    is_daytime = (second_of_day > col("dawn")) & (second_of_day < col("dusk"))
    day_joules = F.sum(when(has_power & is_daytime, F.abs("e")).otherwise(0.0))
    night_joules = F.sum(when(has_power & ~is_daytime, F.abs("e")).otherwise(0.0))
    lookup = circuits.select("c_id", "polarity", "dawn", "dusk")
    return (
        with_power(
            join_lookup(
                readings,
                lookup,
                "c_id",
                "left",
                spread_by="ts",
                hot=busy,
                keep_slices=in_slices,
            )
        )
        .groupBy("c_id", *extra_keys)
        .agg(
            day_joules.alias("day_joules"),
            night_joules.alias("night_joules"),
            F.min("power_kw").alias("min_power"),
            F.max("power_kw").alias("max_power"),
            *(
                aggregate.alias(name)
                for name, aggregate in power_range_aggregates().items()
            ),
        )
    )


def build_energy_profiles(totals: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add each circuit's day and night kWh, daytime fraction and power range from `compute_circuit_totals` output.

    Circuits with no non-null power reading are dropped.
    """
    day_joules = F.sum("day_joules")
    night_joules = F.sum("night_joules")
    profiles = totals.groupBy("c_id").agg(
        (day_joules / _JOULES_PER_KWH).alias("energy_day"),
        (night_joules / _JOULES_PER_KWH).alias("energy_night"),
        bround(try_divide(day_joules, day_joules + night_joules), 2).alias("frac_day"),
        F.min("min_power").alias("min_power"),
        F.max("max_power").alias("max_power"),
    )
    return profiles.where("min_power IS NOT NULL").join(circuits, "c_id")


def relabel_loads(profiles: DataFrame) -> DataFrame:
    """Relabel solar circuits as loads if they have significant energy flow and too much of it occurs at night."""
    is_load = (
        null_safe_isin("con_type", _CHECKED_TYPES)
        & (col("frac_day") < _MIN_SOLAR_DAY_SHARE)
        & _has_sufficient_energy(col("energy_day") + col("energy_night"))
    )
    return profiles.withColumn(
        "con_type", if_else(is_load, _LOAD_TYPE, col("con_type"))
    )


def fix_reversed_polarity(profiles: DataFrame) -> DataFrame:
    """Flip the polarity of solar circuits whose largest-magnitude power is negative, indicating reversed wiring."""
    is_reversed = (
        null_safe_isin("con_type", _CHECKED_TYPES)
        & (col("min_power") < 0)
        & (F.abs("min_power") > F.abs("max_power"))
        & _has_sufficient_energy(2 * col("energy_day"))
    )
    return profiles.withColumn(
        "polarity", if_else(is_reversed, -col("polarity"), col("polarity"))
    )


def flag_mixed_polarity(profiles: DataFrame) -> DataFrame:
    """Relabel circuits of any type as mixed if they have significant bidirectional flow, as batteries do."""
    threshold_kw = col("ac") * _BIDIRECTIONAL_CAPACITY_SHARE
    is_bidirectional = (col("max_power") > threshold_kw) & (
        -col("min_power") > threshold_kw
    )
    return profiles.withColumn(
        "con_type", if_else(is_bidirectional, _MIXED_TYPE, col("con_type"))
    )


def _has_sufficient_energy(kwh: Column) -> Column:
    return kwh > col("ac") * 24 * _MIN_CAPACITY_FACTOR


def clean_circuits(profiles: DataFrame, cleaned_sites: DataFrame) -> DataFrame:
    """Apply the circuit cleaning rules and add change flags. A rule whose condition is null produces null."""
    return (
        join_lookup(
            profiles, cleaned_sites.select("site_id", "ac"), "site_id", spread_by="c_id"
        )
        .withColumns({"old_con_type": col("con_type"), "old_polarity": col("polarity")})
        .transform(relabel_loads)
        .transform(fix_reversed_polarity)
        .transform(flag_mixed_polarity)
        .withColumn("con_type_changed", change_flag("con_type", "old_con_type"))
        .withColumn("polarity_changed", change_flag("polarity", "old_polarity"))
        .select(*CLEANED_CIRCUIT_COLUMNS)
    )
