"""Stream readings from the meter feed into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from heliotrip.plans.store import StoredReadings
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.snapshots import Draft, PartitionSpec
from heliotrip.streaming.runner import Sink

QUARANTINE_TABLE = "quarantined_readings"

# Quarantined rows may lack a timestamp, so blocks of 2**26 consecutive `src_order` values are bucketed round-robin.
_BUCKET_BITS = 26
_NUM_BUCKETS = 64


def ingest_readings(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the feed into the sink's stored readings, and quarantine rows with a null timestamp or circuit id."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        StoredReadings(draft, sink.period_seconds).add(batch_df)
        _write_quarantine(draft, batch_df.where("c_id IS NULL OR ts IS NULL"))

    return sink.start("ingest", feed, process_batch)


def _write_quarantine(draft: Draft, invalid_df: DataFrame) -> None:
    bucket = pmod(shiftright(ORDER_COLUMN, _BUCKET_BITS), lit(_NUM_BUCKETS))
    draft.revise(
        QUARANTINE_TABLE,
        invalid_df.limit(0),
        invalid_df.distinct(),
        invalid_df.columns,
        PartitionSpec("shelf", bucket),
    )
