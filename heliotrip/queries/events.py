"""Queries that load and analyse disturbances and each circuit's response to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliotrip.jobs import analyse, refresh
from heliotrip.operators import comparisons, location, metadata, selection
from heliotrip.operators.response import is_disconnected, is_usable
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.runs import Runs
from heliotrip.queries.folders import (
    build_cleaned_store,
    load_delivery,
    build_event,
    build_raw_study,
)
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.schemas import CIRCUIT_SUMMARY
from heliotrip.sources.scratch import new_scratch_path


def load_event(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run's readings with computed power, for both the raw and cleaned metadata variants."""
    inputs = Inputs(spark, folder)
    circuit_columns = ("site_id", "con_type", "polarity")
    location_columns = ("s_state", "s_postcode")
    equipment_columns = (
        "install_date",
        "standard_version",
        "size_group",
        "sum_ac",
        "first_ac",
        "manufacturer",
        "model",
    )
    measure_columns = ("d", "e", "v", "f", "power_kw", "time_offset")
    loaded_runs = analyse.load_runs(
        build_cleaned_store(inputs), Runs(inputs["event_runs"])
    )
    return loaded_runs.readings.select(
        "run_id",
        "variant",
        "c_id",
        "ts",
        *circuit_columns,
        *location_columns,
        *equipment_columns,
        *measure_columns,
    )


def analyse_event(spark: SparkSession, folder: str) -> DataFrame:
    """Build, clean and analyse a store, and return the circuit summary for runs that pass validation."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "results")
    results = analyse.analyse_runs(
        build_cleaned_store(inputs), Runs(inputs["event_runs"]), output_path, inputs
    )
    return results.read(analyse.CIRCUIT_SUMMARY)


def reanalyse_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge analyst edits into the cleaned store and return the resulting circuit summary."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "results")
    store_path = build_cleaned_store(inputs).snapshot.root.path
    runs = Runs(inputs["event_runs"])
    results = analyse.reanalyse_after_edits(
        store_path, inputs["analyst_edits"], runs, output_path, inputs
    )
    return results.read(analyse.CIRCUIT_SUMMARY)


def refresh_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each circuit's saved classifications before and after merging late-arriving files."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "results")
    late_readings = ReadingFiles.from_table(inputs["reading_files"]).readings()
    runs = Runs(inputs["event_runs"])
    store = build_cleaned_store(inputs)
    old_results = analyse.analyse_runs(store, runs, output_path, inputs)
    new_results = refresh.refresh_analyses(
        store.snapshot.root.path, late_readings, runs, output_path, inputs
    )
    return comparisons.diff_verdicts(
        *(
            results.read(analyse.CIRCUIT_SUMMARY)
            for results in (old_results, new_results)
        )
    ).drop("variant")


def manufacturer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each manufacturer's compliance and its disconnections relative to circuits with the same exposure."""
    delivery = load_delivery(spark, folder)
    output_path = new_scratch_path(spark, "scorecard")
    results = analyse.write_scorecard(
        delivery, Runs(delivery.inputs["event_runs"]), output_path, delivery.inputs
    )
    return results.read(analyse.SCORECARD)


def export_event_results(spark: SparkSession, folder: str) -> DataFrame:
    """Export the analysed readings to CSV with all measures and labels, and read them back."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "export")
    results = analyse.export_runs(
        Delivery(inputs), Runs(inputs["event_runs"]), output_path, inputs
    )
    return results.read(analyse.UNDERLYING_DATA)


def detect_load_shedding(spark: SparkSession, folder: str) -> DataFrame:
    """Report time coverage before and after t0 per run and meter, flagging meters that stopped reporting."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "shedding")
    results = analyse.write_load_shedding(
        Delivery(inputs), Runs(inputs["event_runs"]), output_path
    )
    return results.read(analyse.LOAD_SHEDDING)


def detect_disturbances(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when and where many of a region's solar circuits dropped to zero output simultaneously."""
    results = analyse.write_disturbances(
        load_delivery(spark, folder), new_scratch_path(spark, "disturbances")
    )
    return results.read(analyse.DISTURBANCES)


def circuit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per run and circuit with its raw metadata and all its classifications."""
    return build_raw_study(spark, folder).circuits(*CIRCUIT_SUMMARY)


def offset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's circuits by reporting offset, in seconds into the sampling period."""
    return selection.count_circuits_by_offset(
        build_event(spark, folder).select_readings()
    )


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter readings to grid-connected solar circuits at sites of up to 100 kW."""
    columns = (
        "ts",
        "site_id",
        "standard_version",
        "size_group",
        "power_kw",
        "v",
        "f",
        "aligned",
    )
    return build_raw_study(spark, folder, energy_only=False).flagged.select(
        *TRACE_KEY, *columns
    )


def circuit_norm_power(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each circuit's power by its power just before the disturbance."""
    return build_raw_study(spark, folder).normalised.select(
        *TRACE_KEY, "ts", "power_kw", "event_power", "c_id_norm_power"
    )


def daily_norm_power(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise each circuit's power around a disturbance by its all-time maximum power."""
    readings = build_raw_study(spark, folder).daily_normalised
    return readings.select(
        *TRACE_KEY, "ts", "c_id_daily_norm_power", "pre_event_norm_power"
    )


def site_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's output relative to its capacity and to its pre-disturbance output."""
    sites = build_raw_study(spark, folder).performance
    return sites.select(
        "run_id", "site_id", "ts", "site_performance_factor", "site_norm_power"
    )


def response_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth and duration of each circuit's output drop in the five minutes after a disturbance."""
    return build_raw_study(spark, folder).features.drop("d")


def response_category(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each circuit's response as ride-through, curtailment, disconnection or dropout."""
    return build_raw_study(spark, folder).responses.withColumns(
        {"disconnected": is_disconnected(), "usable": is_usable()}
    )


def event_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's distance and zone for every disturbance in its region."""
    inputs = Inputs(spark, folder)
    inverters = inputs["sites"]
    runs = inputs["event_runs"]
    sites = location.join_sites_to_runs(
        metadata.aggregate_site_totals(inverters), inverters, runs
    )
    sites_with_distance = location.with_distance(
        sites, metadata.get_postcode_centres(inputs["postcodes"]), runs
    )
    return location.with_zone(sites_with_distance).select(
        "run_id", "site_id", "s_postcode", *location.LOCATION_COLUMNS
    )
