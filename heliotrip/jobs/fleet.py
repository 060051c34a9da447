"""Extrapolate an analysis to the installed fleet, either directly or from saved results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliotrip.errors import InputError
from heliotrip.jobs import analyse
from heliotrip.labels import Variant
from heliotrip.operators import fleet_loss, recovery, registry, shortfall, upscaling
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.plans.dataset import Dataset
from heliotrip.plans.event import Event
from heliotrip.plans.runs import Runs
from heliotrip.plans.study import Study
from heliotrip.settings import FleetRules, Settings
from heliotrip.sources import schemas
from heliotrip.sources.csv_files import read_result_csv
from heliotrip.sources.files import Location
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Snapshot, commit

LOSS_BY_MANUFACTURER = "loss_by_manufacturer"
LOSS_BY_STANDARD = "loss_by_standard"
MISSING_FROM_REGISTRY = "missing_from_registry"
MISSING_FROM_SAMPLE = "missing_from_sample"
GENERATION_BY_CLASS = "generation_by_class"
FLEET_RECOVERY = "fleet_recovery"
FLEET_SERIES = "fleet_series"
DROOP_SHORTFALL = "droop_shortfall"


def read_circuit_summary(
    spark: SparkSession, path: str, variant: str = Variant.CLEAN
) -> DataFrame:
    """Read one variant of a saved circuit summary from a job's output folder or plain CSV files."""
    return _read_saved_variant(
        spark, path, analyse.CIRCUIT_SUMMARY, schemas.CIRCUIT_SUMMARY, variant
    )


def read_underlying_data(
    spark: SparkSession, path: str, variant: str = Variant.CLEAN
) -> DataFrame:
    """Read one variant of exported underlying data from a job's output folder or plain CSV files."""
    return _read_saved_variant(
        spark, path, analyse.UNDERLYING_DATA, schemas.UNDERLYING_DATA, variant
    )


def _open_saved_results(spark: SparkSession, path: str, table_name: str) -> Snapshot:
    """Open the snapshot at `path`. A table folder also contains superseded versions, so use its parent's manifest."""
    parent, _, basename = Location(spark, path).path.rpartition("/")
    snapshot = Snapshot(spark, path)
    return (
        Snapshot(spark, parent or ".")
        if basename == table_name and not snapshot.number
        else snapshot
    )


def _read_plain_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    df = read_result_csv(spark, [path], schemas.to_ddl(schema))
    key_columns = [
        name for name in ("run_id", "variant", "c_id", "ts") if name in schema
    ]
    if not df.groupBy(*key_columns).count().where("count > 1").isEmpty():
        raise InputError(
            f"{path} repeats some {key_columns}; does it hold several versions of the results?"
        )
    return df


def _read_saved_variant(
    spark: SparkSession,
    path: str,
    table_name: str,
    schema: Mapping[str, str],
    variant: str,
) -> DataFrame:
    snapshot = _open_saved_results(spark, path, table_name)
    df = (
        snapshot.read(table_name)
        if snapshot.number
        else _read_plain_csv(spark, path, schema)
    )
    variant_df = df.where(col("variant") == variant)
    if variant_df.isEmpty() and not df.isEmpty():
        raise InputError(f"{path} holds no results of the {variant} variant")
    return variant_df


def get_analysed_runs(spark: SparkSession, path: str, runs: Runs) -> DataFrame:
    """Return the runs covered by saved results: those that passed validation or, for plain CSV, those with rows."""
    snapshot = _open_saved_results(spark, path, analyse.CIRCUIT_SUMMARY)
    if analyse.RUN_CHECKS in snapshot:
        analysed_df = snapshot.read(analyse.RUN_CHECKS).where("passed")
    else:
        analysed_df = read_result_csv(
            spark, [path], schemas.to_ddl(schemas.CIRCUIT_SUMMARY)
        )
    return runs.table.join(analysed_df, "run_id", "left_semi")


def get_registered_capacity(
    registry_by_manufacturer: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return installed kW per run, manufacturer and standard from the raw registry."""
    monthly_df = registry.forward_fill_monthly(registry_by_manufacturer)
    return registry.get_capacity_as_of(
        registry.capacity_by_manufacturer(monthly_df), runs_df
    )


def estimate_fleet_loss(
    summary_df: DataFrame,
    capacity_df: DataFrame,
    runs: Runs,
    output: str,
    rules: FleetRules = FleetRules(),
) -> Snapshot:
    """Write kW loss by manufacturer and by standard, plus manufacturers missing from the sample or registry, as CSV.

    `summary_df` is one variant of a circuit summary, and `capacity_df` is the result of `get_registered_capacity`
    for its runs.
    """
    spark = summary_df.sparkSession
    sample_df = summary_df.where(col("run_id").isin(runs.ids))
    matched_df = materialise(
        fleet_loss.match_registry(sample_df, capacity_df, rules),
        "matched-manufacturers",
    )
    losses_df = materialise(
        fleet_loss.estimate_manufacturer_kw_loss(matched_df, rules),
        "manufacturer-losses",
    )
    tables = {
        LOSS_BY_MANUFACTURER: losses_df,
        LOSS_BY_STANDARD: fleet_loss.estimate_fleet_kw_loss(losses_df),
        MISSING_FROM_REGISTRY: matched_df.where("found_in = 'sample'"),
        MISSING_FROM_SAMPLE: matched_df.where("found_in = 'registry'"),
    }
    with commit(spark, output) as txn:
        txn.write_all(tables, "csv", runs.parts())
    return Snapshot(spark, output)


def estimate_generation_by_class(
    underlying_df: DataFrame, registry_by_size: DataFrame, runs: Runs, output: str
) -> Snapshot:
    """Write each run's regional MW time series by compliance class as CSV, from one variant of underlying data."""
    spark = underlying_df.sparkSession
    label_columns = [
        "run_id",
        "c_id",
        "site_id",
        "standard_version",
        "compliance_status",
    ]
    readings_df = materialise(
        underlying_df.select(*label_columns, "ts", "site_performance_factor"),
        "class-readings",
    )
    site_classes_df = materialise(
        upscaling.classify_sites(readings_df.select(*label_columns).distinct()),
        "site-classes",
    )
    installed_mw_df = upscaling.compute_installed_mw_by_standard(
        registry.forward_fill_daily(registry_by_size), runs.table
    )
    with commit(spark, output) as txn:
        txn.write(
            GENERATION_BY_CLASS,
            upscaling.upscale_by_class(readings_df, site_classes_df, installed_mw_df),
            "csv",
            runs.parts(),
        )
    return Snapshot(spark, output)


def report_recovery(
    dataset: Dataset,
    runs: Runs,
    output: str,
    lookups: Inputs,
    settings: Settings = Settings(),
) -> Snapshot:
    """Write regional generation drop and recovery metrics per standard, and the underlying time series, as CSV.

    Uses cleaned metadata. `lookups` must contain `registry_by_size`. Runs that fail validation are skipped.
    """
    event = Event(dataset, runs, lookups, settings, skip_failed=True)
    upscaled_df = Study(event, Variant.CLEAN).upscaled_power()
    series_df = materialise(
        recovery.build_fleet_series(upscaled_df, runs.table), "fleet-series"
    )
    metrics_df = recovery.measure_fleet_recovery(
        series_df, runs.table, settings.recovery
    )
    analyse.warn_of_skipped_runs(event.checks)
    with commit(dataset.spark, output) as txn:
        txn.write_all(
            {FLEET_RECOVERY: metrics_df, FLEET_SERIES: series_df}, "csv", runs.parts()
        )
    return Snapshot(dataset.spark, output)


def estimate_droop_shortfall(
    dataset: Dataset,
    runs: Runs,
    output: str,
    lookups: Inputs,
    settings: Settings = Settings(),
) -> Snapshot:
    """Write each run's time series of the fleet's required and actual kW reduction as CSV.

    Uses cleaned metadata. `lookups` must contain `grid_frequency` and `registry_by_size`. Runs that fail validation
    are skipped.
    """
    lookups.check("grid_frequency", "registry_by_size")
    event = Event(dataset, runs, lookups, settings, skip_failed=True)
    study = Study(event, Variant.CLEAN)
    readings_df = study.normalised.join(study.circuits("response_category"), TRACE_KEY)
    recovery_df = recovery.measure_fleet_recovery(
        recovery.build_fleet_series(study.upscaled_power(), runs.table), runs.table
    )
    shortfall_df = shortfall.compute_droop_shortfall(
        readings_df, event.downsampled_curves, recovery_df
    )
    analyse.warn_of_skipped_runs(event.checks)
    with commit(dataset.spark, output) as txn:
        txn.write(DROOP_SHORTFALL, shortfall_df, "csv", runs.parts())
    return Snapshot(dataset.spark, output)
