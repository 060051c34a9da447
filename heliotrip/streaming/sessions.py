"""Sessionize meter readings to track reporting periods and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    overlaps_time_ranges,
    period_number,
    time_range_from,
)
from heliotrip.sources.snapshots import Draft
from heliotrip.sources.time_tables import TimePartitionedTable, get_covering_spans
from heliotrip.streaming.runner import Sink, cached

SESSIONS_TABLE = "sessions"
MAX_GAP_SECONDS = 300

_INSTANTS_TABLE = "reported_instants"


def merge_sessions(sessions: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge each circuit's sessions that overlap or are at most `max_gap` seconds apart.

    Input sessions must not share a reading timestamp. They are pre-aggregated by day, so the single task
    that merges a circuit's full history receives at most a few hundred rows per day.
    """
    by_day = sessions.withColumn(
        "day", period_number(unix_seconds("start_ts"), SECONDS_PER_DAY)
    )
    return _merge_sessions_by_key(
        _merge_sessions_by_key(by_day, ["c_id", "day"], max_gap), ["c_id"], max_gap
    )


def _merge_sessions_by_key(
    sessions: DataFrame, key_columns: Sequence[str], max_gap: int
) -> DataFrame:
    window = Window.partitionBy(*key_columns).orderBy("start_ts")
    preceding_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    gap_seconds = unix_seconds("start_ts") - unix_seconds(
        F.max("end_ts").over(preceding_window)
    )
    return (
        sessions.withColumn("after_silence", gap_seconds > max_gap)
        .withColumn("session", count_if("after_silence").over(running_window))
        .groupBy(*key_columns, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("instants").alias("instants"),
        )
        .select("c_id", "start_ts", "end_ts", "instants")
    )


def track_sessions(
    feed: DataFrame, sink: Sink, max_gap: int = MAX_GAP_SECONDS
) -> StreamingQuery:
    """Start a streaming query that maintains one row per circuit and reporting session.

    A late reading can merge two sessions. Sessions are partitioned by end time, so a micro-batch can skip
    partitions that end more than `max_gap` seconds before its earliest reading.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        instants = TimePartitionedTable(
            draft, _INSTANTS_TABLE, sink.period_seconds, other_keys=["c_id"]
        )
        sessions = TimePartitionedTable(
            draft, SESSIONS_TABLE, sink.period_seconds, "end_ts", ["c_id"]
        )
        batch_instants = batch.select(*instants.key).dropna()
        spans = get_covering_spans(batch_instants)
        existing_instants = instants.read_or_empty(spans, batch_instants)
        with cached(
            batch_instants.distinct().join(existing_instants, instants.key, "left_anti")
        ) as new_instants:
            instants.revise(new_instants.limit(0), new_instants)
            new_sessions = _instants_to_sessions(new_instants)
            padded_spans = [span.widened(max_gap, max_gap) for span in spans]
            candidates = sessions.read_or_empty(
                [time_range_from(span.start) for span in padded_spans], new_sessions
            )
            circuits = new_instants.select("c_id").distinct()
            affected = candidates.where(
                overlaps_time_ranges(padded_spans, "start_ts", "end_ts")
            ).join(circuits, "c_id", "left_semi")
            sessions.revise(
                affected, merge_sessions(affected.unionByName(new_sessions), max_gap)
            )

    return sink.start("sessions", feed, process_batch)


def _instants_to_sessions(instants: DataFrame) -> DataFrame:
    return instants.selectExpr(
        "c_id", "ts AS start_ts", "ts AS end_ts", "1L AS instants"
    )
