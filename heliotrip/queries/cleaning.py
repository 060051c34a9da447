"""Queries for automatic cleaning of readings and metadata, and the analyst corrections applied afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from heliotrip.jobs.clean import cleaning_summary
from heliotrip.jobs.edit import INVALID_EDITS, edit_store
from heliotrip.labels import Variant
from heliotrip.operators import daylight, metadata, readings, site_cleaning
from heliotrip.operators.circuit_cleaning import CIRCUIT_REPORT_COLUMNS
from heliotrip.plans.cleaning import CleaningPlan
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.store import CLEANED_CIRCUITS, CLEANED_SITES, RAW_CIRCUITS
from heliotrip.queries.folders import build_cleaned_store, load_delivery
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import new_scratch_path
from heliotrip.sources.snapshots import Snapshot, commit


def clean_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build and clean a store, then summarise the changes to each circuit, its site and its readings."""
    return cleaning_summary(
        build_cleaned_store(Inputs(spark, folder), repair_on_build=False)
    )


def repair_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading with its original and repaired duration."""
    return (
        load_delivery(spark, folder, energy_only=False)
        .readings()
        .select(*readings.READING_COLUMNS)
    )


def interval_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signed average power for every reading from a known circuit."""
    delivery = load_delivery(spark, folder)
    power = readings.compute_interval_power(
        delivery.readings(), delivery.circuits, delivery.busy_circuits
    )
    return power.select(
        *readings.READING_KEY, "site_id", "con_type", "d", "e_polarity", "power_kw"
    )


def circuit_max_power(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's maximum power over the whole dataset."""
    delivery = load_delivery(spark, folder)
    power_ranges = readings.power_ranges(delivery.readings())
    return readings.with_max_power(delivery.circuits, power_ranges).select(
        "c_id", "max_power"
    )


def rollup_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate raw inverter records to one row per site."""
    return metadata.rollup_sites(Inputs(spark, folder)["sites"])


def standard_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inverter standard in force on each site's installation date."""
    sites = metadata.aggregate_site_totals(Inputs(spark, folder)["sites"])
    return metadata.with_standard(sites).select(
        "site_id", "install_date", "standard_version"
    )


def rollup_sites_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate to one row per site, mapping manufacturer names and converting capacities given in watts."""
    inputs = Inputs(spark, folder)
    return site_cleaning.rollup_corrected_sites(
        inputs["sites"], inputs["manufacturer_map"]
    )


def site_peak_power(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's all-time peak solar power."""
    return CleaningPlan(load_delivery(spark, folder)).peaks()


def site_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's capacities before and after they are scaled up to its observed peak."""
    return CleaningPlan(load_delivery(spark, folder)).sites()


def daylight_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return sunrise and sunset, each padded by an hour, for every postcode and date with readings."""
    delivery = load_delivery(spark, folder)
    circuit_postcodes = daylight.join_circuit_postcodes(
        delivery.circuits, delivery.inverters
    )
    return daylight.compute_daylight_bounds(
        delivery.reading_times(), circuit_postcodes, delivery.centres
    )


def circuit_energy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's daytime energy, night-time energy and power range."""
    columns = (
        "c_id",
        "sunrise",
        "sunset",
        "energy_day",
        "energy_night",
        "frac_day",
        "min_power",
        "max_power",
    )
    return CleaningPlan(load_delivery(spark, folder)).profiles().select(*columns)


def circuit_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's cleaned connection type and polarity, along with the changes made."""
    return load_delivery(spark, folder).cleaned.circuits.select(*CIRCUIT_REPORT_COLUMNS)


def apply_site_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored cleaned sites after applying analyst corrections."""
    delivery = load_delivery(spark, folder)
    sites = _store_and_apply_edits(
        delivery, {CLEANED_SITES: CleaningPlan(delivery).sites()}
    ).read(CLEANED_SITES)
    editable_columns = (
        "s_postcode",
        "s_state",
        "ac",
        "dc",
        "manufacturer",
        "model",
        "pv_installation_year_month",
    )
    return sites.select("site_id", *editable_columns, "cells_edited")


def apply_circuit_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored raw and cleaned circuits after applying analyst corrections and manual compliance labels."""
    snapshot = _build_edited_metadata(load_delivery(spark, folder))
    raw, clean = (
        snapshot.read(table).select(
            lit(variant).alias("variant"), *metadata.CIRCUIT_COLUMNS, "cells_edited"
        )
        for variant, table in (
            (Variant.RAW, RAW_CIRCUITS),
            (Variant.CLEAN, CLEANED_CIRCUITS),
        )
    )
    return raw.unionByName(clean)


def invalid_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edits that were not applied, each with a reason, so that analysts can resubmit them."""
    return _build_edited_metadata(load_delivery(spark, folder)).read(INVALID_EDITS)


def _build_edited_metadata(delivery: Delivery) -> Snapshot:
    sites, circuits = delivery.cleaned
    tables = {
        CLEANED_SITES: sites,
        CLEANED_CIRCUITS: circuits,
        RAW_CIRCUITS: delivery.circuits,
    }
    return _store_and_apply_edits(delivery, tables)


def _store_and_apply_edits(
    delivery: Delivery, tables: dict[str, DataFrame]
) -> Snapshot:
    """Write the metadata tables to a scratch store and apply edits. Readings are omitted, as edits never change them."""
    path = new_scratch_path(delivery.spark, "store")
    with commit(delivery.spark, path) as draft:
        draft.write_all(tables)
    return edit_store(path, delivery.inputs["analyst_edits"])
