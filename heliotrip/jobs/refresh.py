"""Incrementally refresh a cleaned store and its saved analyses when late files arrive."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heliotrip.errors import StoreError
from heliotrip.jobs import analyse
from heliotrip.jobs.clean import clean_again
from heliotrip.jobs.late_files import deduplicate_readings, upsert_readings
from heliotrip.operators.comparisons import UNCHANGED, diff_verdicts
from heliotrip.operators.keyed import checksum
from heliotrip.plans.analysis import Analysis
from heliotrip.plans.event import Event
from heliotrip.plans.impact import find_changed_circuits, find_affected_runs
from heliotrip.plans.runs import Runs
from heliotrip.plans.store import Store
from heliotrip.settings import Settings
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.snapshots import Draft, Snapshot, commit

VERDICT_CHANGES = "verdict_changes"
CHANGED_CIRCUITS = "last_refresh_circuits"

_LAST_REFRESH = "last_refresh"
_LOOKUP_TABLES = ("grid_frequency", "off_grid_postcodes")

log = logging.getLogger(__name__)


def refresh_analyses(
    store_path: str,
    typed_readings: DataFrame,
    runs: Runs,
    results_path: str,
    lookups: Inputs | None = None,
    settings: Settings = Settings(),
) -> Snapshot:
    """Merge late readings, rerun cleaning, recompute the affected runs, and report the verdict changes.

    A run is also recomputed if it was saved from a different store version, with different settings, or with
    `lookups` that gave it different off-grid postcodes or a different ideal response. Other results are left unchanged.

    The store is updated in one commit, and the results and change report in a second. The old results remain until the
    second commit, so rerunning an interrupted job reports the same changes. Rerunning a completed job is a no-op.
    """
    spark = typed_readings.sparkSession
    store = Store.open(spark, store_path)
    saved = Draft(spark, results_path)
    if not store.is_cleaned or analyse.CIRCUIT_SUMMARY not in saved:
        raise StoreError(
            f"a refresh needs a cleaned store at {store_path} and its saved analysis at {results_path}"
        )
    if lookups:
        lookups.check(*(name for name in _LOOKUP_TABLES if name in lookups))

    late_readings = deduplicate_readings(typed_readings)
    store = _merge_and_clean(store, late_readings)
    current_event = Event(store, runs, lookups, settings)
    outdated_ids = analyse.outdated_runs(saved, current_event, store.version)
    if not outdated_ids and VERDICT_CHANGES in saved:
        return Snapshot(spark, results_path)

    previous_version = store.snapshot.notes[_LAST_REFRESH]["version_before"]
    affected_ids = find_affected_runs(
        store,
        runs,
        late_readings,
        store.snapshot.read(CHANGED_CIRCUITS),
        settings.shedding,
    )
    ids_to_refresh = outdated_ids & (
        affected_ids | analyse.outdated_runs(saved, current_event, previous_version)
    )
    log.info("%d of %d runs are analysed again", len(ids_to_refresh), len(runs.ids))

    previous_summary = saved.read(analyse.CIRCUIT_SUMMARY, ids_to_refresh)
    if ids_to_refresh:
        analysis = Analysis(
            Event(store, runs.only(ids_to_refresh), lookups, settings, skip_failed=True)
        )
        analyse.write_analysis(
            saved, analysis, partial(_select_tables_to_refresh, saved, analysis)
        )
    changes = diff_verdicts(
        previous_summary, saved.read(analyse.CIRCUIT_SUMMARY, ids_to_refresh)
    )
    saved.write(
        VERDICT_CHANGES, changes.where(col("change") != UNCHANGED), "csv", runs.parts()
    )
    analyse.note_origins(saved, current_event, store.version)
    saved.publish()
    return Snapshot(spark, results_path)


def _merge_and_clean(store: Store, late_readings: DataFrame) -> Store:
    """Upsert late readings, rerun cleaning and return the store. No-op if its last commit applied the same readings."""
    digest = late_readings.agg(checksum(late_readings.columns)).first()[0]
    last_refresh = store.snapshot.notes.get(_LAST_REFRESH, {})
    if (last_refresh.get("readings"), last_refresh.get("snapshot")) == (
        digest,
        store.snapshot.number,
    ):
        return store
    with commit(store.spark, store.snapshot.root.path) as draft:
        upsert_readings(draft, late_readings)
        clean_again(draft, late_readings)
        merged = Store(draft)
        draft.write(CHANGED_CIRCUITS, find_changed_circuits(store, merged))
        # If a concurrent job has committed since the store was opened, these readings are not the only change.
        previous_version = (
            store.version if draft.number == store.snapshot.number else None
        )
        draft.notes[_LAST_REFRESH] = {
            "readings": digest,
            "snapshot": draft.number + 1,
            "version_before": previous_version,
        }
    return merged


def _select_tables_to_refresh(
    saved: Snapshot, analysis: Analysis
) -> dict[str, DataFrame]:
    """Return the analysis tables, the export table or both, depending on which were previously saved."""
    tables = (
        analyse.analysis_tables(analysis) if analyse.IDEAL_RESPONSE in saved else {}
    )
    if analyse.UNDERLYING_DATA in saved:
        tables[analyse.UNDERLYING_DATA] = analysis.underlying_data()
    return tables
