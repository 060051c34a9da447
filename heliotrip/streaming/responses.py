"""Classify circuit responses incrementally as a disturbance's readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliotrip.functions.times import TimeRange
from heliotrip.operators.coverage import detect_load_shedding
from heliotrip.operators.readings import (
    FAST_DURATION,
    filter_readings_by_circuits,
    filter_readings_by_spans,
    with_power,
)
from heliotrip.operators.response import (
    compute_response_features,
    with_response_category,
)
from heliotrip.operators.selection import TRACE_KEY, select_run_readings
from heliotrip.plans.dataset import add_repair_margin
from heliotrip.plans.runs import Runs
from heliotrip.plans.store import StoredReadings
from heliotrip.plans.study import Study
from heliotrip.sources.snapshots import Draft
from heliotrip.sources.time_tables import get_covering_spans
from heliotrip.streaming.runner import Sink, cached

RESPONSES_TABLE = "responses"


def track_responses(feed: DataFrame, study: Study, sink: Sink) -> StreamingQuery:
    """Start a stream that maintains the `response_category` of each run and circuit.

    `study` provides the runs, cohort and settings; its own readings are not used. Only readings in the time ranges
    around the runs are stored. A category depends only on the circuit's own readings, so each batch recomputes
    just the affected runs and circuits.
    """
    settings = study.settings
    all_runs = study.event.runs
    cohort = study.cohort.select("c_id", "polarity")
    regions = study.dataset.circuit_regions
    shedding_window = (settings.shedding.pre_seconds, settings.shedding.post_seconds)

    def get_run_ranges(runs: Runs) -> list[TimeRange]:
        return runs.load_spans() + runs.spans_around_t0(*shedding_window)

    def classify_responses(readings: DataFrame, runs: Runs) -> DataFrame:
        run_readings = with_power(
            select_run_readings(readings, regions, runs.table).join(cohort, "c_id")
        )
        return with_response_category(
            run_readings.select(*TRACE_KEY).distinct(),
            compute_response_features(run_readings, settings.response),
            detect_load_shedding(readings, regions, runs.table, settings.shedding),
            settings.response,
        ).select(*TRACE_KEY, "response_category")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        updates_df = filter_readings_by_circuits(
            filter_readings_by_spans(
                batch_df, add_repair_margin(get_run_ranges(all_runs))
            ),
            cohort,
        )
        store = StoredReadings(draft, sink.period_seconds)
        time_ranges = get_covering_spans(updates_df)
        store.add(updates_df, time_ranges)
        runs = all_runs.meeting(
            [r.widened(0, FAST_DURATION) for r in time_ranges], *shedding_window
        )
        affected_circuits = updates_df.select("c_id").distinct()
        with cached(
            store.read(get_run_ranges(runs))
            .drop("v", "f")
            .join(affected_circuits, "c_id", "left_semi")
        ) as readings:
            responses_df = classify_responses(readings, runs)
            existing_df = (
                draft.read(RESPONSES_TABLE, runs.ids)
                if RESPONSES_TABLE in draft
                else responses_df.limit(0)
            )
            draft.revise(
                RESPONSES_TABLE,
                existing_df.join(affected_circuits, "c_id", "left_semi"),
                responses_df,
                TRACE_KEY,
                runs.parts(),
            )

    return sink.start("responses", feed, process_batch)
