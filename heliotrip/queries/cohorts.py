"""Queries that aggregate responses by cohort and location, and compare variants, durations and disturbances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliotrip.labels import Variant
from heliotrip.operators import cohorts, comparisons, location, supply
from heliotrip.plans.study import Study
from heliotrip.queries.folders import build_clean_study, build_raw_study
from heliotrip.settings import DEFAULT_GROUPING


def agg_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Return time series of total power and mean normalised power, voltage and frequency, by standard and size."""
    return (
        build_raw_study(spark, folder, energy_only=False)
        .series(DEFAULT_GROUPING)
        .drop("variant")
    )


def approx_response_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the distribution of normalised power per timestamp, which the cohort mean does not show."""
    return cohorts.compute_response_bands(build_raw_study(spark, folder).normalised)


def sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count circuits by standard and size."""
    return cohorts.count_cohort_circuits(
        build_raw_study(spark, folder).circuits("variant", *DEFAULT_GROUPING)
    ).drop("variant")


def response_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each run's circuits that rode through, curtailed or disconnected, by standard and size."""
    circuits = build_raw_study(spark, folder).circuits(
        "variant", "response_category", *DEFAULT_GROUPING
    )
    return cohorts.compute_response_shares(circuits).drop("variant")


def zone_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each response category in each zone around a disturbance."""
    circuits = build_raw_study(spark, folder).circuits(
        "variant", "response_category", "zone"
    )
    return cohorts.compute_zone_shares(circuits).drop("variant")


def distance_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative disconnection rate by distance from a disturbance, per standard and size."""
    columns = (
        "variant",
        "response_category",
        "s_postcode",
        "distance",
        *DEFAULT_GROUPING,
    )
    return cohorts.disconnection_rate_by_distance(
        build_raw_study(spark, folder).circuits(*columns)
    ).drop("variant")


def postcode_disconnections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disconnection rate and coordinates of each postcode."""
    circuits = build_raw_study(spark, folder).circuits(
        "variant", "response_category", "s_postcode", "lat", "lon"
    )
    return cohorts.disconnection_rate_by_postcode(circuits).drop("variant")


def disconnection_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster postcodes with a disconnection rate of at least 25% into connected areas."""
    return location.cluster_disconnection_areas(postcode_disconnections(spark, folder))


def binomial_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the disconnection rate per inverter model, with 95% confidence bounds."""
    circuits = build_raw_study(spark, folder).circuits(
        "response_category", "manufacturer", "model"
    )
    counts = cohorts.count_disconnections(circuits, ["manufacturer", "model"])
    return cohorts.with_confidence_bounds(counts, "disconnections", "sample_size")


def category_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each droop compliance status by standard and size, with 95% confidence bounds."""
    circuits = build_raw_study(spark, folder).circuits(
        "variant", "compliance_status", *DEFAULT_GROUPING
    )
    return cohorts.compute_category_proportions(circuits, "compliance_status").drop(
        "variant"
    )


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cohort membership and response categories between raw and cleaned metadata."""
    clean_study = build_clean_study(spark, folder)
    raw_study = Study(clean_study.event, Variant.RAW)
    return comparisons.compare_raw_and_cleaned(
        raw_study.circuits("response_category"),
        clean_study.circuits("response_category"),
    )


def duration_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare response categories under fine and coarse sampling for circuits that report at two durations."""
    study = build_raw_study(spark, folder)
    return comparisons.compare_durations(study.responses, study.event.runs.table)


def repeat_disconnectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return circuits that have tripped, flagging those that tripped in more than one disturbance."""
    study = build_raw_study(spark, folder)
    trips = comparisons.summarise_circuit_trips(study.responses, study.event.runs.table)
    enriched_trips = study.dataset.with_names(
        trips.join(study.cohort, "c_id"), study.variant
    )
    return enriched_trips.select(
        "c_id", "site_id", "manufacturer", *trips.drop("c_id").columns
    )


def voltage_dip_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the disconnection rate by standard and by the voltage dip depth recorded at each circuit."""
    study = build_raw_study(spark, folder, energy_only=False)
    responses = study.circuits("response_category")
    return supply.compute_voltage_dip_response(
        study.aligned, responses, study.settings.response
    )
