"""Estimate the installed fleet's generation over time by upscaling the performance of monitored sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    when,
)

from heliotrip.functions.equipment import (
    STANDARD_2015_START_DATE,
    TRANSITION_START_DATE,
    VDRT_START_DATE,
    VDRT_STATE,
    date_literal,
)
from heliotrip.functions.nulls import null_safe_isin
from heliotrip.functions.times import local_date, utc_date
from heliotrip.labels import DroopVerdict, Standard
from heliotrip.operators.keyed import join_lookup
from heliotrip.sources.scratch import materialise

_AMBIGUOUS = "Ambiguous"
_UNGRADED_VERDICTS = (
    None,
    DroopVerdict.NOT_ENOUGH_DATA,
    DroopVerdict.UNDEFINED,
    DroopVerdict.DROPOUT,
)

# The 2005 standard requires no power reduction, so all classes except these collapse into the default class.
_STANDARD_2005_CLASSES = (_AMBIGUOUS, DroopVerdict.OFF_AT_T0, DroopVerdict.DISCONNECTED)
_STANDARD_2005_DEFAULT_CLASS = "Ride through/Curtail"

# Classes that share a legend entry across standards, and the legend labels for the 2015 standard.
_SHARED_LEGENDS = (Standard.TRANSITION, DroopVerdict.OFF_AT_T0, _AMBIGUOUS)
_STANDARD_2015_LEGENDS = {
    DroopVerdict.COMPLIANT: "Responding as specified",
    DroopVerdict.RESPONDING: "Partially responding",
    DroopVerdict.NON_COMPLIANT: "Not responding",
}


def upscale_power(performance: DataFrame, capacities: DataFrame) -> DataFrame:
    """Estimate fleet power per timestamp, state, standard and size as mean site performance times installed kW.

    Uses the latest `capacity_by_standard` values before the UTC date of each run's first reading. Both size
    groups get the same performance factor, whether or not they were sampled.
    """
    fleet_key = ["run_id", "s_state", "standard_version"]
    means = performance.groupBy(*fleet_key, "ts").agg(
        avg("site_performance_factor").alias("performance_factor")
    )
    run_date = utc_date(F.min("ts").over(Window.partitionBy("run_id")))
    factors = materialise(means.withColumn("run_date", run_date), "performance-factors")
    fleet_dates = factors.select(*fleet_key, "run_date").distinct()
    installed_capacity = (
        join_lookup(
            capacities, fleet_dates, ["s_state", "standard_version"], spread_by="date"
        )
        .where("date < run_date")
        .groupBy(*fleet_key, "size_group")
        .agg(max_by("standard_capacity", "date").alias("standard_capacity"))
    )
    return (
        factors.join(installed_capacity, fleet_key)
        .select(
            "run_id",
            "ts",
            *fleet_key[1:],
            "size_group",
            "performance_factor",
            "standard_capacity",
        )
        .withColumn("power_kw", col("performance_factor") * col("standard_capacity"))
    )


def filter_to_run_region(upscaled: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter the output of `upscale_power` to each run's region.

    A site with rows in two states can be selected by one and labelled with the other, which would otherwise pull in
    the other state's entire fleet.
    """
    regions = runs.select("run_id", col("region").alias("s_state"))
    return join_lookup(
        upscaled, regions, ["run_id", "s_state"], "left_semi", spread_by="ts"
    )


def upscaled_series(
    upscaled: DataFrame, series_by_standard: DataFrame, runs: DataFrame
) -> DataFrame:
    """Replace the sample power in a per-standard cohort series with regional fleet power from `upscale_power`."""
    join_key = ["run_id", "ts", "standard_version"]
    total_power = coalesce(F.sum("power_kw"), lit(0.0)).alias("power_kw")
    fleet_power = (
        filter_to_run_region(upscaled, runs).groupBy(*join_key).agg(total_power)
    )
    return (
        series_by_standard.drop("power_kw")
        .join(fleet_power, join_key)
        .select(*series_by_standard.columns)
    )


def classify_sites(circuits: DataFrame) -> DataFrame:
    """Classify each site per run from its circuits' droop verdicts, dropping sites with any ungraded circuit."""
    min_status = F.min("compliance_status")
    max_status = F.max("compliance_status")
    standard = col("standard_version")
    status = col("status")
    site_class = (
        when(standard == Standard.TRANSITION, Standard.TRANSITION)
        .when(
            (standard == Standard.OF_2005) & ~status.isin(*_STANDARD_2005_CLASSES),
            _STANDARD_2005_DEFAULT_CLASS,
        )
        .otherwise(status)
    )
    return (
        circuits.groupBy("run_id", "site_id", "standard_version")
        .agg(
            count("*").alias("circuits"),
            when(min_status == max_status, min_status)
            .otherwise(_AMBIGUOUS)
            .alias("status"),
            bool_or(null_safe_isin("compliance_status", _UNGRADED_VERDICTS)).alias(
                "is_ungraded"
            ),
        )
        .where("NOT is_ungraded")
        .select(
            "run_id",
            "site_id",
            "standard_version",
            "circuits",
            site_class.alias("site_class"),
        )
    )


def compute_installed_mw_by_standard(
    daily_registry: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the MW installed in each run's region while each standard was in effect."""
    event_date = local_date("t0")
    vdrt_date = least(
        event_date, when(col("region") == VDRT_STATE, date_literal(VDRT_START_DATE))
    )
    era_ends = array(
        date_literal(TRANSITION_START_DATE),
        date_literal(STANDARD_2015_START_DATE),
        vdrt_date,
        event_date,
    )
    end_dates = runs.select(
        "run_id",
        col("region").alias("state"),
        posexplode(era_ends).alias("era", "date"),
    )
    totals = daily_registry.groupBy("state", "date").agg(
        (F.sum("capacity") / 1000).alias("total_mw")
    )
    added_mw = col("total_mw") - lag("total_mw", 1, 0.0).over(
        Window.partitionBy("run_id").orderBy("era")
    )
    standard = get(lit(list(Standard.ALL)), "era")
    return (
        end_dates.join(totals, ["state", "date"], "left")
        .fillna({"total_mw": 0.0})
        .select(
            "run_id", standard.alias("standard_version"), added_mw.alias("standard_mw")
        )
    )


def upscale_by_class(
    readings: DataFrame, site_classes: DataFrame, installed_mw: DataFrame
) -> DataFrame:
    """Estimate regional generation in MW per timestamp and legend entry.

    Each class contributes its mean performance, times its share of the standard's circuits, times the standard's
    installed MW. `readings` must have one row per circuit and timestamp, with the site's performance factor.
    """
    standard_key = ["run_id", "standard_version"]
    class_key = [*standard_key, "site_class"]
    share = col("circuits") / F.sum("circuits").over(Window.partitionBy(*standard_key))
    class_mw = (
        site_classes.groupBy(*class_key)
        .agg(F.sum("circuits").alias("circuits"))
        .withColumn("share", share)
        .join(installed_mw, standard_key)
    )
    factors = readings.select(
        "run_id", "site_id", "c_id", "ts", "site_performance_factor"
    )
    return (
        join_lookup(factors, site_classes, ["run_id", "site_id"], spread_by="c_id")
        .groupBy(*class_key, "ts")
        .agg(avg("site_performance_factor").alias("factor"))
        .join(class_mw, class_key)
        .groupBy("run_id", "ts", _legend_label().alias("legend"))
        .agg(
            F.sum(col("factor") * col("share") * col("standard_mw")).alias(
                "upscaled_mw"
            )
        )
    )


def _legend_label() -> Column:
    standard = col("standard_version")
    site_class = col("site_class")
    legend = when(site_class.isin(*_SHARED_LEGENDS), site_class)
    for status, label in _STANDARD_2015_LEGENDS.items():
        condition = (standard == Standard.OF_2015) & (site_class == status)
        legend = legend.when(condition, f"{Standard.OF_2015} {label}")
    return legend.otherwise(concat_ws(" ", standard, site_class))
