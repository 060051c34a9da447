"""Queries that ingest delivered data and retrieve readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heliotrip.jobs import build, extract, late_files, regions, split
from heliotrip.operators import frequency, metadata, readings
from heliotrip.operators.readings import MEASURES, READING_COLUMNS, READING_KEY
from heliotrip.plans.store import READINGS, Store, StoredReadings
from heliotrip.queries.folders import build_cleaned_store, load_delivery, build_event
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.scratch import new_scratch_path
from heliotrip.sources.snapshots import commit


def build_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a store and count the rows read, rejected, replaced and stored for each input."""
    inputs = Inputs(spark, folder)
    return build.build_report(
        inputs, build.build_store(inputs, new_scratch_path(spark, "store"))
    )


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings, keeping the most recently delivered version of each."""
    return readings.dedupe_readings(Inputs(spark, folder)["readings"])


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently delivered metadata record for each circuit."""
    return metadata.get_latest_circuits(Inputs(spark, folder)["circuits"])


def ingest_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid centre point per postcode."""
    return metadata.get_postcode_centres(Inputs(spark, folder)["postcodes"])


def ingest_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the frequency log to one time series per region with UTC timestamps."""
    return frequency.build_frequency_series(Inputs(spark, folder)["grid_frequency"])


def ingest_reading_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered CSV files into typed readings, each with its source file and line number."""
    reading_files = ReadingFiles.from_table(Inputs(spark, folder)["reading_files"])
    return late_files.ingest_files(
        reading_files, new_scratch_path(spark, "files")
    ).read(late_files.TYPED_READINGS)


def merge_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Store the readings, upsert the late-arriving files and return each resulting reading with its origin."""
    inputs = Inputs(spark, folder)
    store_path = new_scratch_path(spark, "store")
    inputs.check("readings", "reading_files")
    with commit(spark, store_path) as draft:
        stored_readings = StoredReadings(draft)
        stored_readings.repair()
        stored_readings.add(inputs["readings"])
    store = late_files.merge_files(
        store_path, ReadingFiles.from_table(inputs["reading_files"]).readings()
    )
    return late_files.get_readings_with_origin(store).select(*READING_COLUMNS, "origin")


def max_power_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each circuit's maximum power before and after merging late files, using stored per-period ranges."""

    def get_max_power(store: Store, column_name: str) -> DataFrame:
        max_powers = readings.with_max_power(
            store.circuits, store.power_ranges(store.circuits)
        )
        return max_powers.select("c_id", col("max_power").alias(column_name))

    inputs = Inputs(spark, folder)
    late_readings = ReadingFiles.from_table(inputs["reading_files"]).readings()
    old_store = build_cleaned_store(inputs)
    new_store = Store(
        late_files.merge_files(old_store.snapshot.root.path, late_readings)
    )
    return get_max_power(old_store, "old_max_power").join(
        get_max_power(new_store, "max_power"), "c_id", "right"
    )


def split_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the readings into one folder per state and reconcile the row counts."""
    return split.split_by_state(
        Inputs(spark, folder), new_scratch_path(spark, "states")
    ).read(split.ROW_COUNTS)


def build_region_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Split the readings into regional deliveries, build a store from each, and read their readings back."""
    inputs = Inputs(spark, folder)

    def select_with_region(region: str, df: DataFrame) -> DataFrame:
        return df.select(lit(region).alias("region"), *READING_KEY, *MEASURES)

    stores = regions.build_region_stores(inputs, new_scratch_path(spark, "regions"))
    regional_readings = (
        select_with_region(region, store.snapshot.read(READINGS))
        for region, store in stores.items()
    )
    return reduce(
        DataFrame.union,
        regional_readings,
        select_with_region("", readings.with_reading_key(inputs["readings"].limit(0))),
    )


def scan_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full repaired reading history of circuits that analysts have edited."""
    delivery = load_delivery(spark, folder, energy_only=False)
    return delivery.histories(delivery.inputs["analyst_edits"]).select(*READING_COLUMNS)


def corrected_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full stored history of circuits whose type or polarity changed during cleaning, for manual review."""
    store = build_cleaned_store(Inputs(spark, folder))
    corrected_circuits = store.cleaned.circuits.where(
        "con_type_changed = 1 OR polarity_changed = 1"
    )
    return extract.write_histories(
        store, corrected_circuits, new_scratch_path(spark, "histories")
    ).read(extract.CIRCUIT_HISTORIES)


def resample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each circuit's energy, power, voltage and frequency to a common one-minute grid."""
    delivery = load_delivery(spark, folder, energy_only=False)
    return extract.write_resampled(delivery, new_scratch_path(spark, "minutes")).read(
        extract.RESAMPLED_READINGS
    )


def scan_event_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's readings, filtered by region, sample duration and time range."""
    run_readings = build_event(spark, folder, energy_only=False).select_readings()
    return run_readings.select("run_id", "c_id", "ts", "d", *MEASURES)
