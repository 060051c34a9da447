"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any

from heliotrip.errors import HeliotripError, SettingsError
from heliotrip.jobs import (
    analyse,
    build,
    clean,
    edit,
    extract,
    fleet,
    late_files,
    learn,
    refresh,
    regions,
    registry,
    split,
    validate,
)
from heliotrip.labels import REGIONS, Variant
from heliotrip.operators.checks import MIN_SHARED_IDS
from heliotrip.plans.dataset import Dataset
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.event import Event
from heliotrip.plans.runs import Runs
from heliotrip.plans.store import Store
from heliotrip.plans.study import Study
from heliotrip.queries.catalogue import discover_queries
from heliotrip.session import start_session
from heliotrip.settings import DetectionRules, Settings, SheddingRules
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.snapshots import Snapshot, commit
from heliotrip.streaming import episodes, readings, responses, sessions, state_power
from heliotrip.streaming.runner import Sink

log = logging.getLogger(__name__)

Job = Callable[[Inputs, Namespace], Snapshot]


def _make_option_parser(flag: str, **kwargs: Any) -> ArgumentParser:
    """Create a single-argument parent parser that subcommands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


_KEY_VALUE_KWARGS = {"type": _parse_key_value, "action": "append", "default": []}
_COMMON_OPTIONS = (
    _make_option_parser("--master", help="Spark master; leave out under spark-submit"),
    _make_option_parser(
        "--inputs",
        metavar="FOLDER",
        help="folder of input tables, each NAME.parquet or NAME.csv",
    ),
    _make_option_parser(
        "--table",
        metavar="NAME=PATH",
        help="an input table that lies elsewhere",
        **_KEY_VALUE_KWARGS,
    ),
    _make_option_parser(
        "--header",
        metavar="NAME=COLUMN",
        help="another CSV header name; NAME= discards it",
        **_KEY_VALUE_KWARGS,
    ),
)
_STORE_OPTION = _make_option_parser(
    "--store", required=True, help="folder of the store"
)
_OPTIONAL_STORE_OPTION = _make_option_parser(
    "--store", help="folder of a store; without one, the inputs are used as delivered"
)
_OUTPUT_OPTION = _make_option_parser(
    "--output", required=True, help="folder for the results"
)
_SETTINGS_OPTION = _make_option_parser(
    "--settings", type=Path, help="JSON file of thresholds, filters and grouping"
)
_VARIANT_OPTION = _make_option_parser(
    "--variant", choices=Variant.ALL, default=Variant.CLEAN, help="metadata to use"
)
_PERIOD_OPTION = _make_option_parser(
    "--period",
    type=int,
    metavar="SECONDS",
    help="time per folder of a new table; by default 30 days",
)
_FILES_OPTION = _make_option_parser(
    "--files",
    metavar="FOLDER",
    help="folder of CSV files; by default the table reading_files",
)
_SAVED_OPTION = _make_option_parser(
    "--saved",
    required=True,
    help="output folder of an earlier job, or CSV files from one",
)

_parser = ArgumentParser(
    "heliotrip", description="Analyse rooftop solar in grid disturbances."
)
_subparsers = _parser.add_subparsers(required=True, metavar="COMMAND")


def _register_command(name: str, *options: ArgumentParser) -> Callable[[Job], Job]:
    """Return a decorator that registers a job as a subcommand, using its docstring as the help text."""

    def decorator(job: Job) -> Job:
        parents = [*_COMMON_OPTIONS, *options]
        _subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        ).set_defaults(job=job)
        return job

    return decorator


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the paths of its tables. Return exit status 1 if the input or settings are invalid."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("heliotrip").setLevel(logging.INFO)
    header_mapping = {header: column or None for header, column in args.header}
    try:
        inputs = Inputs(
            start_session(args.master), args.inputs, dict(args.table), header_mapping
        )
        snapshot = args.job(inputs, args)
    except HeliotripError as error:
        log.error("%s", error)
        return 1
    for table in snapshot.tables():
        print(table, *snapshot.folders(table), sep="\n  ")
    return 0


@_register_command("validate", _OUTPUT_OPTION)
def _validate(inputs: Inputs, args: Namespace) -> Snapshot:
    """Report each input's missing and unknown columns, and count the unusable cells of the others."""
    return validate.validate_delivery(inputs, args.output)


@_register_command(
    "build",
    _STORE_OPTION,
    _PERIOD_OPTION,
    _make_option_parser(
        "--min-shared-ids",
        type=int,
        default=MIN_SHARED_IDS,
        help="ids that the inputs must share",
    ),
    _make_option_parser(
        "--repair",
        action="store_true",
        help="repair durations now, so that cleaning need not rewrite them",
    ),
)
def _build(inputs: Inputs, args: Namespace) -> Snapshot:
    """Load a delivery into a new store."""
    store = build.build_store(
        inputs,
        args.store,
        period_seconds=args.period,
        min_shared_ids=args.min_shared_ids,
        repair=args.repair,
    )
    build.build_report(inputs, store).show()
    return store.snapshot


@_register_command(
    "clean",
    _STORE_OPTION,
    _make_option_parser(
        "--daylight-date",
        type=date.fromisoformat,
        help="date of the sun times; by default the first",
    ),
)
def _clean(inputs: Inputs, args: Namespace) -> Snapshot:
    """Repair a store's durations, capacities, connection types and polarities."""
    return clean.clean_store(inputs.spark, args.store, args.daylight_date).snapshot


@_register_command("edit", _STORE_OPTION)
def _edit(inputs: Inputs, args: Namespace) -> Snapshot:
    """Merge analysts' edits into a store."""
    return edit.edit_store(args.store, inputs["analyst_edits"])


@_register_command(
    "ingest-files",
    _OUTPUT_OPTION,
    _FILES_OPTION,
    _make_option_parser("--store", help="folder of a store to merge the readings into"),
)
def _ingest_files(inputs: Inputs, args: Namespace) -> Snapshot:
    """Parse delivered CSV files into typed readings, and merge them into the store if one is given."""
    snapshot = late_files.ingest_files(_load_reading_files(inputs, args), args.output)
    if args.store:
        late_files.merge_files(args.store, snapshot.read(late_files.TYPED_READINGS))
    return snapshot


@_register_command(
    "refresh", _STORE_OPTION, _OUTPUT_OPTION, _FILES_OPTION, _SETTINGS_OPTION
)
def _refresh(inputs: Inputs, args: Namespace) -> Snapshot:
    """Merge late-arriving files into a cleaned store, refresh the saved results, and list changed verdicts."""
    late_readings = _load_reading_files(inputs, args).readings()
    runs = Runs(inputs["event_runs"])
    return refresh.refresh_analyses(
        args.store, late_readings, runs, args.output, inputs, _load_settings(args)
    )


@_register_command(
    "history",
    _OPTIONAL_STORE_OPTION,
    _OUTPUT_OPTION,
    _make_option_parser("circuits", type=int, nargs="+", metavar="C_ID"),
)
def _export_history(inputs: Inputs, args: Namespace) -> Snapshot:
    """Export all readings for the given circuits."""
    circuit_ids_df = inputs.spark.createDataFrame(
        [(c_id,) for c_id in args.circuits], "c_id bigint"
    )
    return extract.write_histories(
        _load_dataset(inputs, args), circuit_ids_df, args.output
    )


@_register_command("resample", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION)
def _resample(inputs: Inputs, args: Namespace) -> Snapshot:
    """Resample readings of any duration and offset to aligned one-minute intervals."""
    return extract.write_resampled(_load_dataset(inputs, args), args.output)


@_register_command("split", _OUTPUT_OPTION)
def _split(inputs: Inputs, args: Namespace) -> Snapshot:
    """Split a delivery of readings into one folder per state."""
    return split.split_by_state(inputs, args.output)


@_register_command(
    "build-regions",
    _OUTPUT_OPTION,
    _make_option_parser(
        "--min-shared-ids", type=int, default=0, help="ids to share in a region"
    ),
)
def _build_regions(inputs: Inputs, args: Namespace) -> Snapshot:
    """Split a delivery by state, and build a store for each region under `stores` in the output folder."""
    regions.build_region_stores(inputs, args.output, args.min_shared_ids)
    return Snapshot(inputs.spark, args.output)


@_register_command(
    "fill-registry",
    _OUTPUT_OPTION,
    _make_option_parser(
        "--by", choices=("size", "manufacturer"), required=True, help="which registry"
    ),
)
def _fill_registry(inputs: Inputs, args: Namespace) -> Snapshot:
    """Forward-fill the gaps in a registry of installed capacity."""
    if args.by == "size":
        return registry.write_daily_registry(inputs["registry_by_size"], args.output)
    return registry.write_monthly_registry(
        inputs["registry_by_manufacturer"], args.output
    )


@_register_command("load", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION)
def _load(inputs: Inputs, args: Namespace) -> Snapshot:
    """Write each run's readings with raw and cleaned metadata, plus validation issues for runs and sites."""
    return analyse.load_runs(
        _load_dataset(inputs, args), Runs(inputs["event_runs"])
    ).save(args.output)


@_register_command(
    "detect",
    _OPTIONAL_STORE_OPTION,
    _OUTPUT_OPTION,
    _make_option_parser(
        "--share",
        type=float,
        default=DetectionRules.least_share,
        help="share of circuits that must drop",
    ),
    _make_option_parser(
        "--sites",
        type=int,
        default=DetectionRules.least_sites,
        help="sites that the drops must span",
    ),
)
def _detect_disturbances(inputs: Inputs, args: Namespace) -> Snapshot:
    """Detect disturbances in the readings, and estimate the t0 and location of each."""
    return analyse.write_disturbances(
        _load_dataset(inputs, args), args.output, DetectionRules(args.share, args.sites)
    )


@_register_command("screen", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION)
def _screen_sites(inputs: Inputs, args: Namespace) -> Snapshot:
    """Report each run's sites with an unknown or conflicting state or postcode."""
    return analyse.screen_runs(
        _load_dataset(inputs, args),
        Runs(inputs["event_runs"]),
        args.output,
        inputs,
        _load_settings(args),
    )


@_register_command("analyse", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION)
def _analyse(inputs: Inputs, args: Namespace) -> Snapshot:
    """Write each run's circuit summary, cohort tables and ideal response."""
    runs = Runs(inputs["event_runs"])
    return analyse.analyse_runs(
        _load_dataset(inputs, args), runs, args.output, inputs, _load_settings(args)
    )


@_register_command("export", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION)
def _export(inputs: Inputs, args: Namespace) -> Snapshot:
    """Write each run's labelled readings, circuit summary and settings."""
    runs = Runs(inputs["event_runs"])
    return analyse.export_runs(
        _load_dataset(inputs, args), runs, args.output, inputs, _load_settings(args)
    )


@_register_command(
    "load-shedding",
    _OPTIONAL_STORE_OPTION,
    _OUTPUT_OPTION,
    _make_option_parser("--region", choices=REGIONS, required=True),
    _make_option_parser(
        "--t0",
        type=datetime.fromisoformat,
        required=True,
        help="such as 2021-11-17T12:41:55+10:00",
    ),
    _make_option_parser(
        "--pre-seconds",
        type=int,
        default=SheddingRules.pre_seconds,
        help="window before t0",
    ),
    _make_option_parser(
        "--post-seconds",
        type=int,
        default=SheddingRules.post_seconds,
        help="window after t0",
    ),
    _make_option_parser(
        "--stability",
        type=float,
        default=SheddingRules.stability,
        help="share to be covered before t0",
    ),
)
def _detect_load_shedding(inputs: Inputs, args: Namespace) -> Snapshot:
    """Find the meters in a region that stopped reporting at a given time."""
    rules = SheddingRules(args.pre_seconds, args.post_seconds, args.stability)
    return analyse.write_load_shedding_at(
        _load_dataset(inputs, args), args.region, args.t0, args.output, rules
    )


@_register_command(
    "fleet-loss",
    _SAVED_OPTION,
    _OUTPUT_OPTION,
    _SETTINGS_OPTION,
    _VARIANT_OPTION,
    _make_option_parser(
        "--exclude",
        metavar="MANUFACTURER",
        help="leave one manufacturer out of sample and registry",
    ),
)
def _estimate_fleet_loss(inputs: Inputs, args: Namespace) -> Snapshot:
    """Estimate fleet-wide kW loss from the disconnections in a saved circuit summary."""
    spark = inputs.spark
    runs = Runs(inputs["event_runs"])
    rules = _load_settings(args).fleet
    if args.exclude:
        rules = replace(rules, excluded_manufacturer=args.exclude)
    summary_df = fleet.read_circuit_summary(spark, args.saved, args.variant)
    analysed_runs_df = fleet.get_analysed_runs(spark, args.saved, runs)
    capacity_df = fleet.get_registered_capacity(
        inputs["registry_by_manufacturer"], analysed_runs_df
    )
    return fleet.estimate_fleet_loss(summary_df, capacity_df, runs, args.output, rules)


@_register_command("generation", _SAVED_OPTION, _OUTPUT_OPTION, _VARIANT_OPTION)
def _estimate_generation(inputs: Inputs, args: Namespace) -> Snapshot:
    """Estimate regional generation by compliance class from exported underlying data."""
    underlying_df = fleet.read_underlying_data(inputs.spark, args.saved, args.variant)
    runs = Runs(inputs["event_runs"])
    return fleet.estimate_generation_by_class(
        underlying_df, inputs["registry_by_size"], runs, args.output
    )


@_register_command("recovery", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION)
def _report_recovery(inputs: Inputs, args: Namespace) -> Snapshot:
    """Report the drop in regional generation, the recovery time and the energy lost for each standard."""
    runs = Runs(inputs["event_runs"])
    return fleet.report_recovery(
        _load_dataset(inputs, args), runs, args.output, inputs, _load_settings(args)
    )


@_register_command(
    "shortfall", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION
)
def _estimate_shortfall(inputs: Inputs, args: Namespace) -> Snapshot:
    """Estimate the fleet's required and actual kW reduction during over-frequency."""
    runs = Runs(inputs["event_runs"])
    return fleet.estimate_droop_shortfall(
        _load_dataset(inputs, args), runs, args.output, inputs, _load_settings(args)
    )


@_register_command(
    "scorecard", _OPTIONAL_STORE_OPTION, _OUTPUT_OPTION, _SETTINGS_OPTION
)
def _build_scorecard(inputs: Inputs, args: Namespace) -> Snapshot:
    """Score each manufacturer across all runs, relative to circuits with the same exposure."""
    runs = Runs(inputs["event_runs"])
    return analyse.write_scorecard(
        _load_dataset(inputs, args), runs, args.output, inputs, _load_settings(args)
    )


@_register_command(
    "learn",
    _OPTIONAL_STORE_OPTION,
    _OUTPUT_OPTION,
    _SETTINGS_OPTION,
    _VARIANT_OPTION,
    _make_option_parser("model", choices=("risk", "verdicts", "shapes")),
)
def _train_model(inputs: Inputs, args: Namespace) -> Snapshot:
    """Train a model of disconnection risk, analyst verdicts or response shapes."""
    study = _build_study(inputs, args)
    match args.model:
        case "risk":
            return learn.train_risk_model(study, args.output)
        case "verdicts":
            return learn.train_verdict_model(
                study, inputs["analyst_edits"], args.output
            )
        case _:
            return learn.cluster_response_shapes(study, args.output)


@_register_command(
    "stream",
    _OPTIONAL_STORE_OPTION,
    _OUTPUT_OPTION,
    _SETTINGS_OPTION,
    _make_option_parser(
        "keep", choices=("readings", "state-power", "episodes", "sessions", "responses")
    ),
    _make_option_parser(
        "--variant", choices=Variant.ALL, default=Variant.RAW, help="metadata to use"
    ),
    _PERIOD_OPTION,
    _make_option_parser(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default stop once caught up",
    ),
    _make_option_parser("--files-per-batch", type=int, help="most files in one batch"),
)
def _stream(inputs: Inputs, args: Namespace) -> Snapshot:
    """Incrementally update a table as Parquet files land in the readings or grid frequency folder."""
    sink = Sink(args.output, args.period, args.every)
    dataset = _load_dataset(inputs, args)
    stream_df = inputs.stream(
        "grid_frequency" if args.keep == "episodes" else "readings",
        args.files_per_batch,
    )
    match args.keep:
        case "readings":
            query = readings.ingest_readings(stream_df, sink)
        case "episodes":
            query = episodes.track_episodes(stream_df, sink)
        case "sessions":
            query = sessions.track_sessions(stream_df, sink)
        case "state-power":
            query = state_power.track_state_power(
                stream_df, dataset.described_circuits(args.variant), sink
            )
        case _:
            query = responses.track_responses(
                stream_df, _build_study(inputs, args), sink
            )
    query.awaitTermination()
    return Snapshot(inputs.spark, args.output)


@_register_command(
    "query",
    _OUTPUT_OPTION,
    _make_option_parser(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
)
def _query(inputs: Inputs, args: Namespace) -> Snapshot:
    """Run a predefined query on an input folder and write the result as CSV."""
    if args.table or args.header:
        raise SettingsError("a query reads only the folder given as --inputs")
    with commit(inputs.spark, args.output) as txn:
        txn.write(
            args.name, discover_queries()[args.name](inputs.spark, args.inputs), "csv"
        )
    return Snapshot(inputs.spark, args.output)


@_register_command("compact", _make_option_parser("folder"))
def _compact(inputs: Inputs, args: Namespace) -> Snapshot:
    """Compact the tables of a store or output folder, merging in changes appended by upserts and streams."""
    return clean.compact_tables(inputs.spark, args.folder)


@_register_command("tables", _make_option_parser("folder"))
def _tables(inputs: Inputs, args: Namespace) -> Snapshot:
    """List the current table paths and superseded folders of a store or output folder."""
    snapshot = Snapshot(inputs.spark, args.folder)
    print("(superseded)", *snapshot.superseded(), sep="\n  ")
    return snapshot


def _load_reading_files(inputs: Inputs, args: Namespace) -> ReadingFiles:
    if args.files:
        return ReadingFiles.from_folder(
            inputs.spark, args.files, inputs.headers_of("readings")
        )
    return ReadingFiles.from_table(
        inputs["reading_files"], inputs.headers_of("readings")
    )


def _build_study(inputs: Inputs, args: Namespace) -> Study:
    return Study(
        Event(
            _load_dataset(inputs, args),
            Runs(inputs["event_runs"]),
            inputs,
            _load_settings(args),
        ),
        args.variant,
    )


def _load_dataset(inputs: Inputs, args: Namespace) -> Dataset:
    return Store.open(inputs.spark, args.store) if args.store else Delivery(inputs)


def _load_settings(args: Namespace) -> Settings:
    return (
        Settings.from_json(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else Settings()
    )
