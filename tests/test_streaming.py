"""Tests that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heliotrip.labels import Response, Variant
from heliotrip.plans.store import READINGS
from heliotrip.queries.folders import build_raw_study
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.snapshots import MAX_CHANGE_FOLDERS, Draft, Snapshot
from heliotrip.streaming import readings, responses, sessions, state_power
from heliotrip.streaming.runner import Sink
from tests import small_fleet
from tests.awkward_fleet import EdgeCaseFleet
from tests.rows import make_input_arrow_table, rows_of, write_inputs
from tests.sql_check import SqlStatementRunner, assert_same_table

QueryStarter = Callable[[DataFrame, Sink], StreamingQuery]


class FileStreamHarness:
    """Writes files to a landing directory and restarts a streaming query over it after each one."""

    def __init__(self, base_dir: Path, table: str, start: QueryStarter) -> None:
        self.landing = base_dir / "landing"
        self.sink = Sink(str(base_dir / "tables"))
        self.start = start
        self.landing.mkdir()
        self.stream = Inputs(SparkSession.active(), paths={table: self.landing}).stream(
            table
        )

    def deliver(self, batch: pa.Table) -> Snapshot:
        pq.write_table(
            batch, self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )
        self.start(self.stream, self.sink).awaitTermination()
        return Snapshot(self.stream.sparkSession, self.sink.path)

    def deliver_scrambled(self, rows: pa.Table) -> Snapshot:
        """Deliver the rows in three random batches, failing after the second commits to force its replay."""
        first, second, third = map(
            rows.take,
            np.array_split(np.random.default_rng(1).permutation(len(rows)), 3),
        )
        original_publish = Draft.publish

        def publish_then_fail(draft: Draft) -> None:
            original_publish(draft)
            raise RuntimeError("stopped on purpose")

        self.deliver(first)
        with patch.object(Draft, "publish", publish_then_fail), pytest.raises(
            StreamingQueryException, match="purpose"
        ):
            self.deliver(second)
        return self.deliver(third)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), EdgeCaseFleet(seed=2).tables()
    )


@pytest.fixture(scope="module")
def sql(awkward) -> SqlStatementRunner:
    return SqlStatementRunner(awkward)


def make_response_tracker(spark: SparkSession, input_dir: str) -> QueryStarter:
    study = build_raw_study(spark, input_dir)
    return lambda stream_df, sink: responses.track_responses(stream_df, study, sink)


def test_ingested_readings_match_sql_reference(sql, tmp_path):
    snapshot = FileStreamHarness(
        tmp_path, "readings", readings.ingest_readings
    ).deliver_scrambled(sql.select("FROM readings"))
    assert_same_table(
        snapshot.read(READINGS).drop("d"), sql.result("stream_ingest_readings")
    )
    assert_same_table(
        snapshot.read(readings.QUARANTINE_TABLE),
        sql.select("FROM readings WHERE ts IS NULL OR c_id IS NULL"),
    )


def test_state_power_matches_sql_reference(spark, awkward, sql, tmp_path):
    circuits_df = build_raw_study(spark, awkward).dataset.described_circuits(
        Variant.RAW
    )
    harness = FileStreamHarness(
        tmp_path,
        "readings",
        lambda stream_df, sink: state_power.track_state_power(
            stream_df, circuits_df, sink
        ),
    )
    snapshot = harness.deliver_scrambled(sql.select("FROM readings"))
    assert_same_table(
        snapshot.read(state_power.STATE_POWER_TABLE), sql.result("stream_state_power")
    )


def test_sessions_match_sql_reference(sql, tmp_path):
    snapshot = FileStreamHarness(
        tmp_path, "readings", sessions.track_sessions
    ).deliver_scrambled(sql.select("FROM readings"))
    assert_same_table(
        snapshot.read(sessions.SESSIONS_TABLE), sql.result("stream_reporting_sessions")
    )


def test_responses_match_sql_reference(spark, awkward, sql, tmp_path):
    snapshot = FileStreamHarness(
        tmp_path, "readings", make_response_tracker(spark, awkward)
    ).deliver_scrambled(sql.select("FROM readings"))
    assert_same_table(
        snapshot.read(responses.RESPONSES_TABLE), sql.result("stream_response_category")
    )


def test_late_reading_merges_sessions_that_end_hours_apart(tmp_path):
    harness = FileStreamHarness(tmp_path, "readings", sessions.track_sessions)

    def ingest_and_collect_sessions(seconds: Iterable[int | None]) -> list[tuple]:
        snapshot = harness.deliver(
            make_input_arrow_table("readings", [(second, 1) for second in seconds])
        )
        return rows_of(snapshot.read(sessions.SESSIONS_TABLE).drop("c_id"))

    assert ingest_and_collect_sessions([None]) == []
    assert ingest_and_collect_sessions([-100, *range(500, 20_001, 300)]) == [
        (-100, -100, 1),
        (500, 20_000, 66),
    ]
    assert ingest_and_collect_sessions([200, 500]) == [(-100, 20_000, 68)]
    assert ingest_and_collect_sessions([9001]) == [(-100, 20_000, 69)]


def test_apparent_dropout_is_reclassified_when_late_readings_arrive(spark, tmp_path):
    harness = FileStreamHarness(
        tmp_path,
        "readings",
        make_response_tracker(spark, write_inputs(tmp_path, small_fleet.tables())),
    )

    def ingest_and_collect_categories(
        rows: list[tuple], first_order: int
    ) -> list[tuple]:
        snapshot = harness.deliver(
            make_input_arrow_table("readings", rows, first_order)
        )
        return rows_of(
            snapshot.read(responses.RESPONSES_TABLE), "c_id", "response_category"
        )

    on_time_rows = [
        row
        for row in small_fleet.readings()
        if row[1] == 2 or row[1] == 1 and row[0] <= 0
    ]
    late_rows = [row for row in small_fleet.readings() if row[1] == 1 and row[0] > 0]
    assert ingest_and_collect_categories(on_time_rows, 1) == [
        (1, Response.DROPOUT),
        (2, Response.CURTAIL),
    ]
    assert ingest_and_collect_categories(late_rows, 1000) == [
        (1, Response.RIDE_THROUGH),
        (2, Response.CURTAIL),
    ]


@pytest.mark.parametrize(
    ("keep", "rows_written"), [("readings", 1), ("state power", 2), ("sessions", 2)]
)
def test_single_row_batch_writes_only_changed_rows(spark, tmp_path, keep, rows_written):
    circuits_df = spark.range(50).selectExpr(
        "id AS c_id", "1 AS polarity", "'pv_site' AS con_type", "'SA' AS s_state"
    )
    query_starters = {
        "readings": readings.ingest_readings,
        "state power": lambda stream_df, sink: state_power.track_state_power(
            stream_df, circuits_df, sink
        ),
        "sessions": sessions.track_sessions,
    }
    harness = FileStreamHarness(tmp_path, "readings", query_starters[keep])
    harness.deliver(
        make_input_arrow_table(
            "readings",
            [
                (60 * minute, c_id, 60, 1.0)
                for minute in range(100)
                for c_id in range(50)
            ],
        )
    )
    existing_files = set(Path(harness.sink.path).rglob("*.parquet"))
    harness.deliver(
        make_input_arrow_table("readings", [(90, 7, 60, 1.0)], first_order=10_000)
    )
    new_files = set(Path(harness.sink.path).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == rows_written


def test_single_row_batches_bound_change_folders_without_rewriting_partition(
    spark, tmp_path
):
    harness = FileStreamHarness(tmp_path, "readings", readings.ingest_readings)
    (base_folder,) = harness.deliver(
        make_input_arrow_table("readings", [(60, c_id, 60, 0.0) for c_id in range(50)])
    ).folders(READINGS)
    num_batches = MAX_CHANGE_FOLDERS + 3
    for n in range(num_batches):
        pq.write_table(
            make_input_arrow_table("readings", [(60, n % 5, 60, n)], 100 + n),
            harness.landing / f"late-{n}.parquet",
        )
    stream_df = Inputs(spark, paths={"readings": harness.landing}).stream(
        "readings", files_per_batch=1
    )
    readings.ingest_readings(stream_df, harness.sink).awaitTermination()

    snapshot = Snapshot(spark, harness.sink.path)
    assert rows_of(snapshot.read(READINGS).where("e > 0"), "e") == [
        (n,) for n in range(num_batches - 5, num_batches)
    ]
    assert (
        snapshot.folders(READINGS)[0] == base_folder
        and len(snapshot.folders(READINGS)) <= 1 + MAX_CHANGE_FOLDERS
    )
    manifests = [
        file.read_text() for file in Path(harness.sink.path, "manifests").glob("*.json")
    ]
    assert len(manifests) == 1 + num_batches
    assert (
        max(manifest.count("period=") for manifest in manifests)
        <= 1 + MAX_CHANGE_FOLDERS
    )


def test_batch_is_retried_after_commit_conflict(spark, tmp_path):
    harness = FileStreamHarness(tmp_path, "readings", readings.ingest_readings)
    original_publish = Draft.publish

    def publish_with_one_conflict(draft: Draft) -> None:
        if not draft.number:
            concurrent_draft = Draft(spark, harness.sink.path)
            concurrent_draft.notes["by"] = "another job"
            original_publish(concurrent_draft)
        original_publish(draft)

    with patch.object(Draft, "publish", publish_with_one_conflict):
        snapshot = harness.deliver(
            make_input_arrow_table("readings", [(60, 1, 60, 1.0)])
        )
    assert (
        snapshot.notes["by"] == "another job" and snapshot.read(READINGS).count() == 1
    )
