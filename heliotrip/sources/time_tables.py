"""Time-partitioned tables that support partition pruning on read."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from heliotrip.errors import SettingsError, StoreError
from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    TimeRange,
    coalesce_time_ranges,
    in_time_ranges,
    period_number,
)
from heliotrip.sources.snapshots import Draft, PartitionSpec, Snapshot

# Periods can be long because files hold disjoint time ranges, so scans also skip most data within a partition.
DEFAULT_PERIOD_SECONDS = 30 * SECONDS_PER_DAY
# Bloom filters skip whole row groups, so tables queried by id use small row groups.
ROW_GROUP_BYTES = 16 << 20

_PERIOD_METADATA_KEY = "period_seconds"


def get_covering_spans(df: DataFrame) -> list[TimeRange]:
    """Return coalesced time ranges covering every `ts` in `df`. Collects at most one row per hour to the driver."""
    ts_seconds = unix_seconds("ts")
    hourly_bounds = (
        df.where(ts_seconds.isNotNull())
        .groupBy(period_number(ts_seconds, SECONDS_PER_HOUR))
        .agg(F.min(ts_seconds), F.max(ts_seconds))
    )
    return coalesce_time_ranges(
        TimeRange(start, end) for _, start, end in hourly_bounds.collect()
    )


class TimePartitionedTable:
    """A snapshot table with one partition per period of its time column.

    The primary key is the time column plus `other_keys`. All tables under a root share a period length, fixed by
    the first write. It must be a whole number of hours, so that no minute or hour crosses a partition boundary.

    In a dense table every id occurs at every timestamp, so sorting by time would prevent row group skipping by id.
    If `sought_by` names an id column, each file is sorted by hour and then by that column, with Bloom filters on it.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        name: str,
        period_seconds: int | None = None,
        time_column: str = "ts",
        other_keys: Sequence[str] = (),
        sought_by: str | None = None,
    ) -> None:
        self.snapshot = snapshot
        self.name = name
        self.time_column = time_column
        self.key = [time_column, *other_keys]
        self.sought_by = sought_by
        requested_seconds = (
            DEFAULT_PERIOD_SECONDS if period_seconds is None else period_seconds
        )
        if requested_seconds <= 0 or requested_seconds % SECONDS_PER_HOUR:
            raise SettingsError(
                f"a period must be a whole number of hours, not {requested_seconds} seconds"
            )
        self.period_seconds: int = snapshot.notes.get(
            _PERIOD_METADATA_KEY, requested_seconds
        )
        if period_seconds not in (None, self.period_seconds):
            raise SettingsError(
                f"{snapshot.root.path} has periods of {self.period_seconds} seconds, not {requested_seconds}"
            )

    @property
    def draft(self) -> Draft:
        """The draft to write to. Raises `StoreError` if the snapshot is read-only."""
        if not isinstance(self.snapshot, Draft):
            raise StoreError(f"{self.name!r} can be changed only within a commit")
        return self.snapshot

    def exists(self) -> bool:
        """Return whether the table exists in the snapshot."""
        return self.name in self.snapshot

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct periods in `df`. Collects only one row per period to the driver."""
        return sorted(
            period
            for (period,) in df.select(self.period()).dropna().distinct().collect()
        )

    def stored_periods(self) -> list[int]:
        """Return the sorted period numbers of the stored partitions."""
        return sorted(int(partition) for partition in self.snapshot.parts(self.name))

    def span_of(self, period: int) -> TimeRange:
        """Return the time range of a period, in epoch seconds."""
        return TimeRange(
            period * self.period_seconds + 1, (period + 1) * self.period_seconds
        )

    def read(self, time_ranges: Sequence[TimeRange] | None = None) -> DataFrame:
        """Read the whole table, or at least the rows in `time_ranges`. Other partitions are pruned before listing."""
        if time_ranges is None:
            return self.snapshot.read(self.name)
        merged_ranges = coalesce_time_ranges(time_ranges, at_most=len(time_ranges))
        overlapping_periods = [
            n
            for n in self.stored_periods()
            if any(map(self.span_of(n).meets, merged_ranges))
        ]
        return self.snapshot.read(
            self.name,
            overlapping_periods,
            in_time_ranges(time_ranges, self.time_column),
        )

    def read_or_empty(
        self, time_ranges: Sequence[TimeRange], template_df: DataFrame
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with the schema of `template_df` if the table does not exist."""
        return self.read(time_ranges) if self.exists() else template_df.limit(0)

    def write(
        self,
        df: DataFrame,
        periods: Collection[int] | None = None,
        *,
        as_stored: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the given periods, which must cover every row of `df`.

        Set `as_stored` to skip the shuffle when `df` is already range-partitioned by time.
        """
        # Range partitioning gives each task few periods, while splitting a skewed period or timestamp across tasks.
        partitioned_df = df if as_stored else df.repartitionByRange(*self.key)
        sorted_df = partitioned_df.sortWithinPartitions(self.period(), self.time_column)
        self.draft.notes[_PERIOD_METADATA_KEY] = self.period_seconds
        if self.sought_by:
            self._cluster_by(self.sought_by)
        self.draft.write(
            self.name, sorted_df, parts=PartitionSpec("period", self.period(), periods)
        )

    def revise(self, old: DataFrame, new: DataFrame) -> list[int]:
        """Replace the stored `old` rows with `new`, writing only the differences. Returns the changed periods."""
        if self.exists():
            return list(
                map(
                    int,
                    self.draft.revise(
                        self.name,
                        old,
                        new,
                        self.key,
                        PartitionSpec("period", self.period()),
                    ),
                )
            )
        self.write(new)
        return self.stored_periods()

    def period(self) -> Column:
        """Return the partition expression, which computes each row's period number."""
        return period_number(unix_seconds(self.time_column), self.period_seconds)

    def _cluster_by(self, column: str) -> None:
        options = {
            "compression": "zstd",
            "parquet.block.size": str(ROW_GROUP_BYTES),
            f"parquet.bloom.filter.enabled#{column}": "true",
            # Each filter uses the smallest candidate size (each half the last) that fits its ids, so small files stay small.
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.bloom.filter.max.bytes": str(ROW_GROUP_BYTES // 16),
            f"parquet.bloom.filter.candidates.number#{column}": "10",
        }
        hour_expr = f"(unix_seconds({self.time_column}) - 1) div {SECONDS_PER_HOUR}"
        self.draft.lay_out(self.name, [hour_expr, column, self.time_column], options)
