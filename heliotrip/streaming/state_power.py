"""Aggregate monitored solar power by state and minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from heliotrip.functions.times import SECONDS_PER_MINUTE, period_number
from heliotrip.labels import PV_TYPES
from heliotrip.operators.readings import compute_interval_power
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.snapshots import Draft
from heliotrip.sources.time_tables import TimePartitionedTable, get_covering_spans
from heliotrip.streaming.runner import Sink, upsert_latest

STATE_POWER_TABLE = "state_power"
_MINUTE_READINGS_TABLE = "minute_readings"


def aggregate_state_power(
    minute_readings: DataFrame, circuit_metadata: DataFrame
) -> DataFrame:
    """Count solar readings and sum their power, grouped by state and the minute in which each reading ends."""
    solar_circuits = circuit_metadata.where(
        col("con_type").isin(*PV_TYPES) & isnotnull("s_state")
    )
    return (
        compute_interval_power(
            minute_readings, solar_circuits.select("c_id", "polarity", "s_state")
        )
        .where("power_kw IS NOT NULL")
        .groupBy("s_state", _minute_end())
        .agg(count("*").alias("readings"), F.sum("power_kw").alias("power_kw"))
    )


def track_state_power(
    feed: DataFrame, circuit_metadata: DataFrame, sink: Sink
) -> StreamingQuery:
    """Start a streaming query that maintains the `state_power` table from the feed's 60 s readings.

    Totals are recomputed from the latest version of each reading rather than updated incrementally, so
    corrections do not accumulate rounding error.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        readings = TimePartitionedTable(
            draft, _MINUTE_READINGS_TABLE, sink.period_seconds, other_keys=["c_id"]
        )
        totals = TimePartitionedTable(
            draft, STATE_POWER_TABLE, sink.period_seconds, "minute_end", ["s_state"]
        )
        batch_readings = batch.where(col("d") == SECONDS_PER_MINUTE).select(
            "ts", "c_id", "d", "e", ORDER_COLUMN
        )
        spans = [
            span.whole_periods(SECONDS_PER_MINUTE)
            for span in get_covering_spans(batch_readings)
        ]
        upsert_latest(readings, batch_readings, spans)

        affected_minutes = batch_readings.select(_minute_end()).distinct()
        new_totals = aggregate_state_power(readings.read(spans), circuit_metadata)
        old_and_new = (totals.read_or_empty(spans, new_totals), new_totals)
        totals.revise(
            *(
                df.join(affected_minutes, "minute_end", "left_semi").select(
                    *new_totals.columns
                )
                for df in old_and_new
            )
        )

    return sink.start("state-power", feed, process_batch)


def _minute_end() -> Column:
    return timestamp_seconds(
        (period_number(unix_seconds("ts"), SECONDS_PER_MINUTE) + 1) * SECONDS_PER_MINUTE
    ).alias("minute_end")
