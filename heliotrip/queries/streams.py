"""Queries that run each streaming job over all data in a folder and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliotrip.labels import Variant
from heliotrip.plans.store import READINGS
from heliotrip.queries.folders import load_delivery, build_raw_study
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import new_scratch_path
from heliotrip.sources.snapshots import Snapshot
from heliotrip.streaming import episodes, readings, responses, sessions, state_power
from heliotrip.streaming.runner import Sink


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the meter stream into a store and return its readings. Re-sent readings replace earlier versions."""
    stream, sink = _create_stream_and_sink(Inputs(spark, folder), "readings")
    readings.ingest_readings(stream, sink).awaitTermination()
    return Snapshot(spark, sink.path).read(READINGS).drop("d")


def stream_state_power(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monitored solar power by state and minute."""
    delivery = load_delivery(spark, folder)
    stream, sink = _create_stream_and_sink(delivery.inputs, "readings")
    state_power.track_state_power(
        stream, delivery.described_circuits(Variant.RAW), sink
    ).awaitTermination()
    return Snapshot(spark, sink.path).read(state_power.STATE_POWER_TABLE)


def stream_frequency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the over-frequency episodes detected in each region."""
    stream, sink = _create_stream_and_sink(Inputs(spark, folder), "grid_frequency")
    episodes.track_episodes(stream, sink).awaitTermination()
    return Snapshot(spark, sink.path).read(episodes.EPISODES_TABLE)


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each meter's readings into sessions with a maximum gap of five minutes."""
    stream, sink = _create_stream_and_sink(Inputs(spark, folder), "readings")
    sessions.track_sessions(stream, sink).awaitTermination()
    return Snapshot(spark, sink.path).read(sessions.SESSIONS_TABLE)


def stream_response_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest response category for each circuit and disturbance."""
    study = build_raw_study(spark, folder)
    stream, sink = _create_stream_and_sink(study.event.lookups, "readings")
    responses.track_responses(stream, study, sink).awaitTermination()
    return Snapshot(spark, sink.path).read(responses.RESPONSES_TABLE)


def _create_stream_and_sink(inputs: Inputs, table: str) -> tuple[DataFrame, Sink]:
    return inputs.stream(table), Sink(new_scratch_path(inputs.spark, "stream"))
