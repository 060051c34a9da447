"""Strict parsers for raw string columns. Each returns null for malformed input instead of raising an error.

Spark's casts alone are too lenient: they accept '2021' as a date and '5d' as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, timestamp_seconds, unix_date, when

from heliotrip.functions.nulls import finite
from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an integer within the range of the Spark type `kind`, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, ignoring surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a valid date in the exact format yyyy-MM-dd."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column, utc_offset_hours: int = 0) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss, interpreted at the given UTC offset."""
    # Casting a string with a UTC offset would re-parse the offset for every row.
    epoch_day = unix_date(substring(text, 1, 10).try_cast("date")).cast("bigint")
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    epoch_second = (
        epoch_day * SECONDS_PER_DAY
        + (hours - utc_offset_hours) * SECONDS_PER_HOUR
        + minutes * SECONDS_PER_MINUTE
        + seconds
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp_seconds(epoch_second))
