"""Droop compliance: whether circuits and sites reduced output as the standard requires during over-frequency."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from heliotrip.functions.nulls import agg_propagating_nulls
from heliotrip.labels import DroopVerdict, Response, SiteDroopVerdict
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.normalise import with_norm_power
from heliotrip.operators.response import is_disconnected
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.settings import DroopRules

SWEEP_PERCENTAGES = tuple(range(10, 101, 10))

# A non-responding site's error equals `inert_error`; floating-point summation order must not break that tie.
_FLOAT_TOLERANCE = 1e-12


def droop_targets(
    curves: DataFrame, downsampled: DataFrame, rules: DroopRules = DroopRules()
) -> DataFrame:
    """Flag the downsampled timestamps in the assessment window (`assessed`) and in its initial part (`early`).

    All of a run's episodes are assessed as one time range. A run whose curve is too short to downsample keeps
    one row with a null timestamp, because over-frequency still occurred.
    """
    time_ranges = curves.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    epoch_second, start, end = (
        unix_seconds(name) for name in ("time_group", "first_ts", "last_ts")
    )
    is_assessed = epoch_second.between(
        start + rules.start_buffer, end - rules.end_buffer
    )
    return (
        time_ranges.join(downsampled, "run_id", "left")
        .withColumns(
            {
                "assessed": is_assessed,
                "early": is_assessed
                & (epoch_second <= start + rules.responding_buffer),
            }
        )
        .drop("first_ts", "last_ts")
    )


def with_droop_status(
    circuits: DataFrame,
    readings: DataFrame,
    targets: DataFrame,
    rules: DroopRules = DroopRules(),
) -> DataFrame:
    """Add `compliance_status` per run and circuit. `circuits` must include `response_category`.

    A circuit is compliant if it sustains the required reduction throughout, and responding if it reaches it early
    but does not sustain it. The status is null if the readings are inconclusive.
    """
    margins = _compute_margins(
        _select_assessed_readings(readings, targets), TRACE_KEY, rules.threshold
    )
    return _classify_compliance(
        circuits.join(margins, TRACE_KEY, "left"), targets, rules
    )


def sweep_droop_threshold(
    circuits: DataFrame,
    readings: DataFrame,
    targets: DataFrame,
    rules: DroopRules = DroopRules(),
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Compute the result of `with_droop_status` for each `threshold_pct`, in one pass over the readings."""
    key = [*TRACE_KEY, "threshold_pct"]
    threshold_pct = explode(lit(list(percentages)))
    assessed = _select_assessed_readings(readings, targets).withColumn(
        "threshold_pct", threshold_pct
    )
    margins = _compute_margins(assessed, key, col("threshold_pct") / 100)
    circuit_thresholds = circuits.withColumn("threshold_pct", threshold_pct)
    return _classify_compliance(
        circuit_thresholds.join(margins, key, "left"), targets, rules
    )


def _select_assessed_readings(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the normalised readings at assessed timestamps, with the ideal `norm_power` and the `early` flag."""
    assessed_targets = targets.where("assessed").selectExpr(
        "run_id", "time_group AS ts", "norm_power", "early"
    )
    joined = join_lookup(
        readings, assessed_targets, ["run_id", "ts"], "left", spread_by="c_id"
    )
    return with_norm_power(joined.where("early IS NOT NULL OR ts = t0")).where(
        "early IS NOT NULL"
    )


def _compute_margins(
    assessed: DataFrame, key: Sequence[str], threshold: Column | float
) -> DataFrame:
    """Aggregate margins per key. A margin is the actual power reduction minus `threshold` times the ideal one."""
    return (
        assessed.withColumn(
            "margin", (1 - col("c_id_norm_power")) - (1 - col("norm_power")) * threshold
        )
        .groupBy(*key)
        .agg(
            agg_propagating_nulls(F.min, "margin").alias("worst_margin"),
            F.max(when(col("early"), col("margin"))).alias("best_early_margin"),
        )
    )


def _classify_compliance(
    circuits: DataFrame, targets: DataFrame, rules: DroopRules
) -> DataFrame:
    # If the ideal output also falls to near zero, disconnecting is acceptable and is assessed like any reduction.
    is_zero = col("early") & (col("norm_power") <= rules.disconnected_level)
    requirements = targets.groupBy("run_id").agg(
        (count_if(is_zero) > 0).alias("demands_zero")
    )
    category = col("response_category")
    worst = col("worst_margin")
    best_early = col("best_early_margin")
    status = (
        when(isnull("demands_zero"), DroopVerdict.UNDEFINED)
        .when(category == Response.DROPOUT, DroopVerdict.DROPOUT)
        .when(category == Response.OFF_AT_T0, DroopVerdict.OFF_AT_T0)
        .when(category == Response.NOT_ENOUGH_DATA, DroopVerdict.NOT_ENOUGH_DATA)
        .when(is_disconnected() & ~col("demands_zero"), DroopVerdict.DISCONNECTED)
        .when(worst.isNull() | best_early.isNull(), None)
        .when(worst >= 0, DroopVerdict.COMPLIANT)
        .when(best_early >= 0, DroopVerdict.RESPONDING)
        .otherwise(DroopVerdict.NON_COMPLIANT)
    )
    joined = join_lookup(circuits, requirements, "run_id", "left", spread_by="c_id")
    return joined.withColumn("compliance_status", status).drop("demands_zero")


def compute_site_errors(performance: DataFrame, downsampled: DataFrame) -> DataFrame:
    """Compute relative error statistics against the ideal response per run and site; null if any error is null.

    `combined_error` is the mean error of a site that stayed on one side of the ideal, and the mean
    absolute error of one that crossed it. `inert_error` is the baseline error of a non-responding site.
    """
    ideal = col("norm_power")
    baseline_error = avg(coalesce(try_divide(1 - ideal, ideal), lit(math.inf)))
    targets = downsampled.select(
        "run_id",
        col("time_group").alias("ts"),
        ideal,
        baseline_error.over(Window.partitionBy("run_id")).alias("inert_error"),
    )
    one_sided = col("below_spec") + col("above_spec")
    return (
        join_lookup(performance, targets, ["run_id", "ts"], spread_by="site_id")
        .withColumn("diff", try_divide(col("site_norm_power") - ideal, ideal))
        .withColumn("abs_diff", F.abs("diff"))
        .groupBy("run_id", "site_id")
        .agg(
            agg_propagating_nulls(F.min, "diff").alias("min_diff"),
            agg_propagating_nulls(F.max, "diff").alias("max_diff"),
            agg_propagating_nulls(avg, "diff").alias("mean_diff"),
            agg_propagating_nulls(avg, "abs_diff").alias("mean_abs_diff"),
            F.max("inert_error").alias("inert_error"),
        )
        .withColumn("below_spec", (col("max_diff") <= 0).cast("int"))
        .withColumn("above_spec", (col("min_diff") >= 0).cast("int"))
        .withColumn("mixed_spec", 1 - one_sided)
        .withColumn(
            "combined_error",
            one_sided * col("mean_diff") + (1 - one_sided) * col("mean_abs_diff"),
        )
    )


def site_compliance(performance: DataFrame, downsampled: DataFrame) -> DataFrame:
    """Add `compliance_status` to the output of `compute_site_errors`.

    A site above the ideal is non-compliant if its error exceeds the no-response baseline.
    """
    is_above = col("above_spec") == 1
    exceeds_baseline = col("combined_error") > col("inert_error") * (
        1 + _FLOAT_TOLERANCE
    )
    status = (
        when(col("mixed_spec") == 1, SiteDroopVerdict.AMBIGUOUS)
        .when(is_above & exceeds_baseline, SiteDroopVerdict.NON_COMPLIANT)
        .when(is_above, SiteDroopVerdict.ABOVE_IDEAL)
        .when(col("below_spec") == 1, SiteDroopVerdict.COMPLIANT)
    )
    return (
        compute_site_errors(performance, downsampled)
        .withColumn("compliance_status", status)
        .drop("inert_error")
    )
