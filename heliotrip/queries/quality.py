"""Data quality checks and profiling queries for delivered data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliotrip.jobs import analyse, validate
from heliotrip.labels import Variant
from heliotrip.operators import checks, coverage, profiling, supply
from heliotrip.operators.frequency import build_frequency_series
from heliotrip.operators.metadata import get_latest_circuits
from heliotrip.operators.readings import dedupe_readings, repair_by_day
from heliotrip.operators.selection import select_cohort
from heliotrip.plans.runs import Runs
from heliotrip.queries.folders import load_delivery, build_event
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.scratch import new_scratch_path


def audit_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each delivered CSV file loads and how many of its lines are dropped."""
    return ReadingFiles.from_table(Inputs(spark, folder)["reading_files"]).audit()


def check_id_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether readings, circuits and sites share enough IDs to belong to the same delivery."""
    inputs = Inputs(spark, folder)
    return checks.check_id_overlap(
        inputs["readings"], get_latest_circuits(inputs["circuits"]), inputs["sites"]
    )


def check_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The sites that have an unknown state, a missing capacity or rows that disagree."""
    return checks.check_sites(Inputs(spark, folder)["sites"])


def check_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation errors by type in the `registry_by_size` and `postcodes` lookup tables."""
    inputs = Inputs(spark, folder)
    return checks.check_lookups(inputs["registry_by_size"], inputs["postcodes"])


def check_event_window(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each run's time range and t0 against the available readings."""
    event = build_event(spark, folder)
    return checks.check_runs(event.runs.table, event.select_readings())


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the dataset's time range, busiest timestamp and metadata cardinality."""
    inputs = Inputs(spark, folder)
    return profiling.profile_dataset(
        dedupe_readings(inputs["readings"]), inputs["circuits"], inputs["sites"]
    )


def filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """List the postcodes, manufacturers, models, sites and circuits available as cohort filters in each variant."""
    delivery = load_delivery(spark, folder)
    raw_circuits, clean_circuits = (
        delivery.with_names(delivery.described_circuits(variant), variant)
        for variant in Variant.ALL
    )
    return profiling.list_filter_options(
        select_cohort(
            raw_circuits.unionByName(clean_circuits),
            delivery.inputs.get("off_grid_postcodes"),
        )
    )


def sampled_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's daily time coverage."""
    return coverage.compute_daily_coverage(
        repair_by_day(dedupe_readings(Inputs(spark, folder)["readings"]))
    )


def approx_reporting_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of reporting circuits per day, per month and overall."""
    return profiling.count_reporting_circuits(Inputs(spark, folder)["readings"])


def approx_voltage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate lower, median and upper supply voltage quantiles per postcode."""
    delivery = load_delivery(spark, folder)
    readings = dedupe_readings(delivery.inputs["readings"])
    return profiling.compute_voltage_quantiles(
        readings, delivery.described_circuits(Variant.RAW), delivery.busy_circuits
    )


def validate_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each input has its expected columns and count the invalid values in them."""
    results = validate.validate_delivery(
        Inputs(spark, folder), new_scratch_path(spark, "validation")
    )
    return results.read(validate.COLUMN_REPORT)


def screen_run_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Report each run's sites with an unknown or conflicting state or postcode, and their share of its sample."""
    delivery = load_delivery(spark, folder)
    output_path = new_scratch_path(spark, "screening")
    results = analyse.screen_runs(
        delivery, Runs(delivery.inputs["event_runs"]), output_path, delivery.inputs
    )
    return results.read(analyse.RUN_SITE_FAULTS)


def meter_frequency_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's frequency error against its region's frequency log."""
    delivery = load_delivery(spark, folder, energy_only=False)
    circuits = delivery.described_circuits(Variant.RAW)
    frequency_series = build_frequency_series(delivery.inputs["grid_frequency"])
    return supply.compute_meter_frequency_errors(
        delivery.readings(), circuits, frequency_series, delivery.busy_circuits
    )
