"""Queries that assess circuit and site compliance with the inverter standard, using raw metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from heliotrip.functions.nulls import or_missing
from heliotrip.operators import droop, frequency, reconnection, review
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.queries.folders import build_event, build_raw_study
from heliotrip.sources.inputs import Inputs


def ideal_response(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's over-frequency episodes with the expected output of a compliant inverter."""
    return frequency.compute_ideal_response(
        frequency.build_frequency_series(Inputs(spark, folder)["grid_frequency"])
    )


def downsample_response(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each run's ideal response to its meters' time grid by averaging."""
    return build_event(spark, folder).downsampled_curves


def droop_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Assess whether each circuit reduced its output as required during over-frequency."""
    return build_raw_study(spark, folder).circuits("compliance_status")


def droop_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count circuits by standard and droop compliance status at thresholds of 10% to 100% of the ideal reduction."""
    study = build_raw_study(spark, folder)
    circuits = study.circuits("standard_version", "response_category")
    status = or_missing("compliance_status").alias("compliance_status")
    return (
        droop.sweep_droop_threshold(circuits, study.aligned, study.event.droop_targets)
        .groupBy("run_id", "threshold_pct", "standard_version", status)
        .agg(count("*").alias("circuits"))
    )


def site_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's error against the ideal response and the resulting compliance status."""
    return build_raw_study(spark, folder).site_compliance


def ramp_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's ramp rate from t0 onwards, as a fraction of its maximum power per minute."""
    return build_raw_study(spark, folder).ramps.select(
        *TRACE_KEY, "ts", "c_id_daily_norm_power", "ramp_rate"
    )


def reconnection_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times at which each tripped circuit was last off, recovered and became irradiance-limited."""
    tripped_circuits = build_raw_study(spark, folder).reconnections.where(
        "t_off IS NOT NULL"
    )
    return tripped_circuits.select(
        *TRACE_KEY, "t_off", "t_on", "t_lim", "reconnection_time"
    )


def reconnection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Assess whether each disconnected circuit ramped back up as gradually as the standard requires."""
    measure_columns = (
        "pre_event_norm_power",
        "reconnection_time",
        "max_ramp_rate",
        "ramp_above_threshold",
    )
    reconnections = build_raw_study(spark, folder).graded_reconnections
    return reconnections.select(
        *TRACE_KEY, *measure_columns, "reconnection_compliance_status"
    )


def reference_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's actual output alongside the standard's six-minute reconnection ramp."""
    readings = reconnection.with_target_ramp(
        build_raw_study(spark, folder).daily_normalised
    )
    return readings.select(
        *TRACE_KEY, "ts", "c_id_daily_norm_power", "target_norm_power"
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each run's circuits a seeded random order so that analysts review an unbiased sample."""
    study = build_raw_study(spark, folder)
    return review.review_queue(study.circuits(), study.settings.review_seed)


def manual_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return confusion matrix counts of manual versus automatic compliance labels."""
    study = build_raw_study(spark, folder)
    circuits = study.circuits("compliance_status", "reconnection_compliance_status")
    return review.label_agreement(circuits, study.event.lookups["analyst_edits"])
