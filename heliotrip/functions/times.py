"""Date and time arithmetic on epoch seconds. Local time is electricity market time: UTC+10 all year."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    explode,
    floor,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_seconds,
    try_mod,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
LOCAL_OFFSET_HOURS = 10

# Spark stores timestamps as 64-bit microsecond counts.
_MAX_EPOCH_SECOND = 2**63 // 10**6


class TimeRange(NamedTuple):
    """A time range in epoch seconds, inclusive at both ends."""

    start: int
    end: int

    def meets(self, other: TimeRange) -> bool:
        """Return whether the two ranges overlap."""
        return self.start <= other.end and other.start <= self.end

    def widened(self, before: int, after: int) -> TimeRange:
        """Return the range extended by `before` seconds at the start and `after` seconds at the end."""
        return TimeRange(self.start - before, self.end + after)

    def whole_periods(self, period_seconds: int) -> TimeRange:
        """Return the range expanded to fully cover each period (start, start + period_seconds] that it overlaps."""
        return TimeRange(
            (self.start - 1) // period_seconds * period_seconds + 1,
            -(-self.end // period_seconds) * period_seconds,
        )


def time_range_from(start: int) -> TimeRange:
    """Return an open-ended range beginning at the given epoch second."""
    return TimeRange(start, _MAX_EPOCH_SECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(floor(unix_seconds(ts) / SECONDS_PER_DAY))


def local_date(ts: Column | str) -> Column:
    """Return the local date of a timestamp."""
    return epoch_day_to_date(
        floor(
            (unix_seconds(ts) + LOCAL_OFFSET_HOURS * SECONDS_PER_HOUR) / SECONDS_PER_DAY
        )
    )


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def local_second_of_day(epoch_second: Column) -> Column:
    """Convert an epoch second to seconds since local midnight."""
    return pmod(
        epoch_second + LOCAL_OFFSET_HOURS * SECONDS_PER_HOUR, lit(SECONDS_PER_DAY)
    )


def format_time_of_day(second_of_day: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    parts = (
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
        second_of_day % SECONDS_PER_MINUTE,
    )
    # `format_string` would re-parse its pattern for every row.
    hours, minutes, seconds = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, the format used by raw readings."""
    return concat(
        utc_date(ts).cast("string"),
        lit(" "),
        format_time_of_day(pmod(unix_seconds(ts), lit(SECONDS_PER_DAY))),
    )


def period_number(epoch_second: Column, period_seconds: int) -> Column:
    """Return the index of the period (start, start + period_seconds] that contains an epoch second.

    Periods are right-closed because a reading covers the interval ending at its timestamp.
    """
    return floor((epoch_second - 1) / period_seconds)


def explode_periods(
    epoch_second: Column, period_seconds: int, lookback_seconds: Column | int
) -> Column:
    """Generate one row per period that overlaps [epoch_second, epoch_second + lookback_seconds].

    Partitioning a window by the period number distributes a long time series across tasks, while each
    partition still includes the `lookback_seconds` preceding its own period.
    """
    return explode(
        sequence(
            period_number(epoch_second, period_seconds),
            period_number(epoch_second + lookback_seconds, period_seconds),
        )
    )


def time_offset(ts: Column | str, duration: Column | str) -> Column:
    """Return the offset, in seconds, of a reading's timestamp within its sampling period."""
    return try_mod(pmod(unix_seconds(ts), lit(SECONDS_PER_MINUTE)), duration).cast(
        "int"
    )


def coalesce_time_ranges(
    time_ranges: Iterable[TimeRange], at_most: int = 32
) -> list[TimeRange]:
    """Merge the ranges into up to `at_most` disjoint ranges that cover them all, closing the smallest gaps first."""
    sorted_ranges = sorted(
        time_range for time_range in time_ranges if time_range.start <= time_range.end
    )
    if not sorted_ranges:
        return []
    gaps, end = [], sorted_ranges[0].end
    for time_range in sorted_ranges:
        if time_range.start > end + 1:
            gaps.append(TimeRange(end, time_range.start))
        end = max(end, time_range.end)
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap.start - gap.end)[: at_most - 1]
    )
    starts = [sorted_ranges[0].start, *(gap.end for gap in largest_gaps)]
    ends = [*(gap.start for gap in largest_gaps), end]
    return [TimeRange(*bounds) for bounds in zip(starts, ends)]


def in_time_ranges(time_ranges: Iterable[TimeRange], column: str = "ts") -> Column:
    """Build a predicate for timestamps within the ranges that supports Parquet pushdown. It may match extra rows."""
    return overlaps_time_ranges(time_ranges, column, column)


def overlaps_time_ranges(
    time_ranges: Iterable[TimeRange], start_column: str, end_column: str
) -> Column:
    """Build a predicate for rows whose interval overlaps any of the ranges. It may match extra rows."""
    row_start = col(start_column)
    row_end = col(end_column)
    predicates = [
        (row_end >= timestamp_seconds(lit(start)))
        & (row_start <= timestamp_seconds(lit(end)))
        for start, end in coalesce_time_ranges(time_ranges)
    ]
    return reduce(or_, predicates, lit(False))


def local_string_in_time_ranges(
    time_ranges: Iterable[TimeRange], column: str = "ts"
) -> Column:
    """Like `in_time_ranges`, but for local yyyy-MM-dd HH:mm:ss strings, which sort chronologically."""
    local_tz = timezone(timedelta(hours=LOCAL_OFFSET_HOURS))
    predicates = [
        col(column).between(
            *(
                f"{datetime.fromtimestamp(epoch_second, local_tz):%Y-%m-%d %H:%M:%S}"
                for epoch_second in time_range
            )
        )
        for time_range in coalesce_time_ranges(time_ranges)
    ]
    return reduce(or_, predicates, lit(False))
