"""Maintain a table of over-frequency episodes from the frequency feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from heliotrip.functions.times import SECONDS_PER_HOUR, in_time_ranges, time_range_from
from heliotrip.labels import REGIONS
from heliotrip.operators import frequency
from heliotrip.sources.snapshots import Draft
from heliotrip.sources.time_tables import TimePartitionedTable, get_covering_spans
from heliotrip.streaming.runner import Sink, upsert_latest

EPISODES_TABLE = "episodes"
_SECONDS_TABLE = "frequency_seconds"
_SEGMENTS_TABLE = "episode_pieces"


def track_episodes(feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that maintains one row per region and episode.

    A late sample can open, close, split or merge episodes far from its timestamp, but only changes the segments
    of its own minute. So only the affected hours are re-aggregated, and segments are relinked from that point on.
    """
    frequency.validate_log_columns(
        [name for name in feed.columns if not name.startswith("_")], REGIONS
    )
    margin_seconds = frequency.RECOVERY_SECONDS - 1

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        samples_table = TimePartitionedTable(draft, _SECONDS_TABLE, sink.period_seconds)
        segments_table = TimePartitionedTable(
            draft, _SEGMENTS_TABLE, sink.period_seconds, "end_ts", ["region"]
        )
        episodes_table = TimePartitionedTable(
            draft, EPISODES_TABLE, sink.period_seconds, "start_ts", ["region"]
        )
        updates_df = frequency.parse_log_timestamps(batch_df)
        time_ranges = get_covering_spans(updates_df)
        upsert_latest(samples_table, updates_df, time_ranges)

        hour_ranges = [
            r.widened(0, margin_seconds).whole_periods(SECONDS_PER_HOUR)
            for r in time_ranges
        ]
        samples_df = frequency.unpivot_regions(
            samples_table.read([r.widened(margin_seconds, 0) for r in hour_ranges])
        )
        segments_df = frequency.summarise_segments(
            frequency.select_candidate_samples(samples_df)
        ).where(in_time_ranges(hour_ranges, "end_ts"))
        segments_table.revise(
            segments_table.read_or_empty(hour_ranges, segments_df), segments_df
        )
        if not episodes_table.exists():
            episodes_table.write(frequency.summarise_episodes(segments_table.read()))
        elif hour_ranges:
            _relink_segments(episodes_table, segments_table, hour_ranges[0].start)

    return sink.start("episodes", feed, process_batch)


def _relink_segments(
    episodes_table: TimePartitionedTable,
    segments_table: TimePartitionedTable,
    changed_from: int,
) -> None:
    """Rebuild each region's episodes from `changed_from` (epoch seconds), or from the start of any episode open then."""
    affected_df = episodes_table.read().where(
        ~col("closed") | (unix_seconds("end_ts") >= changed_from)
    )
    episode_starts = dict(
        affected_df.groupBy("region").agg(F.min(unix_seconds("start_ts"))).collect()
    )
    relink_starts = {
        region: min(changed_from, episode_starts.get(region, changed_from))
        for region in REGIONS
    }
    region_start = map_from_arrays(
        lit(list(relink_starts)), lit(list(relink_starts.values()))
    )[col("region")]
    segments_df = segments_table.read(
        [time_range_from(min(relink_starts.values()))]
    ).where(unix_seconds("end_ts") >= region_start)
    episodes_table.revise(affected_df, frequency.summarise_episodes(segments_df))
