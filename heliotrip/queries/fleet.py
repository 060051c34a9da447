"""Queries for installed capacity and fleet-wide estimates extrapolated from the monitored sample."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliotrip.jobs import fleet as fleet_jobs
from heliotrip.jobs import registry as registry_jobs
from heliotrip.operators import fleet_loss, registry, upscaling
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.plans.runs import Runs
from heliotrip.plans.study import Study
from heliotrip.queries.folders import build_clean_study, load_delivery, build_raw_study
from heliotrip.session import run_in_parallel
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import materialise, new_scratch_path


def fill_registry_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill installed system counts and kW to every day, by state and size group."""
    registry_by_size = Inputs(spark, folder)["registry_by_size"]
    output_path = new_scratch_path(spark, "registry")
    return registry_jobs.write_daily_registry(registry_by_size, output_path).read(
        registry_jobs.DAILY_REGISTRY
    )


def fill_registry_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill installed system counts and kW to the first of every month, by state and manufacturer."""
    registry_by_manufacturer = Inputs(spark, folder)["registry_by_manufacturer"]
    output_path = new_scratch_path(spark, "registry")
    return registry_jobs.write_monthly_registry(
        registry_by_manufacturer, output_path
    ).read(registry_jobs.MONTHLY_REGISTRY)


def capacity_by_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Return installed kW per inverter standard, by day, state and size group."""
    registry_by_size = Inputs(spark, folder)["registry_by_size"]
    registry_jobs.report_invalid_registry_rows(
        registry_by_size, new_scratch_path(spark, "registry")
    )
    return registry.capacity_by_standard(registry.forward_fill_daily(registry_by_size))


def capacity_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Return installed kW per inverter standard, by month, state and manufacturer."""
    return registry.capacity_by_manufacturer(
        registry.forward_fill_monthly(Inputs(spark, folder)["registry_by_manufacturer"])
    )


def capacity_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return installed kW by manufacturer and standard for each run's region, as of its event date."""
    inputs = Inputs(spark, folder)
    return fleet_jobs.get_registered_capacity(
        inputs["registry_by_manufacturer"], inputs["event_runs"]
    )


def upscale_power(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the installed fleet's power over time from the performance of the monitored sites."""
    return build_raw_study(spark, folder).upscaled_power()


def upscaled_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a time series per standard with the estimated fleet power and the sample means."""
    return (
        build_raw_study(spark, folder, energy_only=False)
        .upscaled_series()
        .drop("variant")
    )


def match_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Join sample disconnection counts to registered capacity by standard and manufacturer."""
    return fleet_loss.match_registry(
        *_get_sample_and_capacities(build_clean_study(spark, folder))
    )


def manufacturer_kw_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fleet kW loss per manufacturer with confidence bounds, pooling small samples."""
    return fleet_loss.estimate_manufacturer_kw_loss(match_registry(spark, folder))


def estimate_fleet_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fleet kW loss per inverter standard with confidence bounds."""
    study = build_clean_study(spark, folder)
    output_path = new_scratch_path(spark, "fleet-loss")
    results = fleet_jobs.estimate_fleet_loss(
        *_get_sample_and_capacities(study), study.event.runs, output_path
    )
    return results.read(fleet_jobs.LOSS_BY_STANDARD)


def _get_sample_and_capacities(study: Study) -> tuple[DataFrame, DataFrame]:
    event = study.event

    def materialise_capacities() -> DataFrame:
        registered_capacity = fleet_jobs.get_registered_capacity(
            event.lookups["registry_by_manufacturer"], event.runs.table
        )
        return materialise(registered_capacity, "capacities")

    sample, capacities = run_in_parallel(
        study.dataset.spark,
        partial(
            study.circuits, "standard_version", "manufacturer", "response_category"
        ),
        materialise_capacities,
    )
    return sample, capacities.join(event.passing_runs, "run_id", "left_semi")


def site_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each site one compliance class based on the droop compliance statuses of its circuits."""
    circuits = build_clean_study(spark, folder).circuits(
        "site_id", "standard_version", "compliance_status"
    )
    return upscaling.classify_sites(circuits)


def upscale_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate regional solar generation in MW over time, by compliance class."""
    study = build_clean_study(spark, folder)
    output_path = new_scratch_path(spark, "generation")
    compliance_statuses = study.circuits("compliance_status")
    enriched_readings = study.with_performance(study.aligned).join(
        compliance_statuses, TRACE_KEY
    )
    registry_by_size = study.event.lookups["registry_by_size"]
    results = fleet_jobs.estimate_generation_by_class(
        enriched_readings, registry_by_size, study.event.runs, output_path
    )
    return results.read(fleet_jobs.GENERATION_BY_CLASS)


def report_fleet_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report the drop in regional solar generation, the recovery time and the energy lost, per standard."""
    delivery = load_delivery(spark, folder)
    output_path = new_scratch_path(spark, "recovery")
    results = fleet_jobs.report_recovery(
        delivery, Runs(delivery.inputs["event_runs"]), output_path, delivery.inputs
    )
    return results.read(fleet_jobs.FLEET_RECOVERY)


def estimate_droop_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fleet's required kW reduction during over-frequency, and the kW actually curtailed and tripped."""
    delivery = load_delivery(spark, folder)
    output_path = new_scratch_path(spark, "shortfall")
    runs = Runs(delivery.inputs["event_runs"])
    return fleet_jobs.estimate_droop_shortfall(
        delivery, runs, output_path, delivery.inputs
    ).read(fleet_jobs.DROOP_SHORTFALL)
