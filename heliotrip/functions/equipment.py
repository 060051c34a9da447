"""Column expressions for inverter install dates, standard versions, size groups and average power."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, try_divide, when

from heliotrip.functions.nulls import finite, null_safe_isin
from heliotrip.functions.parsing import parse_date
from heliotrip.labels import SizeGroup, Standard

# Earliest install date for each standard version. Voltage disturbance ride-through (VDRT) applies in one state only.
TRANSITION_START_DATE = "2015-10-01"
STANDARD_2015_START_DATE = "2016-11-01"
VDRT_START_DATE = "2020-10-01"
VDRT_STATE = "SA"

# Placeholders for an unknown install date, the month imputed for them, and the day imputed for month-only dates.
_PLACEHOLDER_DATES = (None, "", "NaT", "0/01/1900")
_DEFAULT_INSTALL_MONTH = "2015-11"
_DEFAULT_DAY_SUFFIX = "-28"

_LARGE_SIZE_THRESHOLD_KW = 30


def date_literal(date_str: str) -> Column:
    """Create a date literal from a yyyy-MM-dd string."""
    return lit(date_str).cast("date")


def parse_install_date(column: str) -> Column:
    """Parse a yyyy-MM or yyyy-MM-dd string column. Placeholders get a default date; other values become null."""
    date_str = when(
        null_safe_isin(column, _PLACEHOLDER_DATES), _DEFAULT_INSTALL_MONTH
    ).otherwise(col(column))
    has_day = length(date_str) == len("yyyy-MM-dd")
    return parse_date(
        when(has_day, date_str).otherwise(concat(date_str, lit(_DEFAULT_DAY_SUFFIX)))
    )


def standard_version(date: Column, state: Column) -> Column:
    """Return the inverter standard version in effect for a date and state, or null if it cannot be determined."""
    return (
        when(date < date_literal(TRANSITION_START_DATE), Standard.OF_2005)
        .when(date < date_literal(STANDARD_2015_START_DATE), Standard.TRANSITION)
        .when(
            (date >= date_literal(VDRT_START_DATE)) & (state == VDRT_STATE),
            Standard.VDRT,
        )
        .when(date.isNotNull() & state.isNotNull(), Standard.OF_2015)
    )


def size_group(ac_kw: Column) -> Column:
    """Return the registry size group for an inverter capacity."""
    return when(ac_kw >= _LARGE_SIZE_THRESHOLD_KW, SizeGroup.LARGE).otherwise(
        SizeGroup.SMALL
    )


def power_kw(joules: Column, seconds: Column) -> Column:
    """Return the average power in kW over an interval, or null if its duration is zero."""
    return finite(try_divide(joules, seconds * 1000.0))
