"""Run streaming queries that commit each micro-batch to snapshot tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliotrip.errors import ConflictError
from heliotrip.functions.times import TimeRange
from heliotrip.operators.keyed import get_latest_per_key
from heliotrip.sources.inputs import validate_batch
from heliotrip.sources.snapshots import Draft
from heliotrip.sources.time_tables import TimePartitionedTable

_MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Sink:
    """Output location and trigger settings for a stream.

    `period_seconds` is the length of each time partition. It defaults to that of the existing tables, or else
    `DEFAULT_PERIOD_SECONDS`. `every_seconds` is the trigger interval; if None, the stream processes all available
    data and then stops.
    """

    path: str
    period_seconds: int | None = None
    every_seconds: int | None = None

    def start(
        self,
        name: str,
        feed: DataFrame,
        process_batch: Callable[[Draft, DataFrame], None],
    ) -> StreamingQuery:
        """Start a stream that applies `process_batch` to each micro-batch and commits the result.

        The checkpoint is stored alongside the tables, so a restart resumes from it. If another job commits during
        a batch, the batch is retried against the latest snapshot.
        """
        last_manifest_number = 0

        def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
            nonlocal last_manifest_number
            validated_df = validate_batch(batch_df)
            for attempts_left in reversed(range(_MAX_ATTEMPTS)):
                draft = Draft(
                    batch_df.sparkSession, self.path, at_least=last_manifest_number
                )
                process_batch(draft, validated_df)
                try:
                    draft.publish()
                    break
                except ConflictError:
                    if not attempts_left:
                        raise
            last_manifest_number = draft.number

        writer = feed.writeStream.foreachBatch(commit_batch)
        writer = writer.option("checkpointLocation", f"{self.path}/progress/{name}")
        if self.every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.every_seconds} seconds").start()


def upsert_latest(
    table: TimePartitionedTable, updates_df: DataFrame, time_ranges: Sequence[TimeRange]
) -> None:
    """Upsert `updates_df`, keeping the row with the highest `src_order` per key. `time_ranges` must cover all updates."""
    matched_df = table.read_or_empty(time_ranges, updates_df).join(
        updates_df.select(*table.key).distinct(), table.key, "left_semi"
    )
    table.revise(
        matched_df, get_latest_per_key(matched_df.unionByName(updates_df), table.key)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for one batch and unpersist on exit. Scratch tables would accumulate in a long-running stream."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
