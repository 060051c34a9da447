"""Null-propagating and null-safe column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, isnotnull, isnull, lit, when

from heliotrip.labels import MISSING


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < math.inf, column)


def agg_propagating_nulls(agg_func: Callable[[str], Column], column: str) -> Column:
    """Aggregate a column, returning null if any input is null instead of skipping nulls as Spark does."""
    return when(bool_and(isnotnull(column)), agg_func(column))


def if_else(condition: Column, if_true: Column | str, if_false: Column | str) -> Column:
    """Return `if_true` or `if_false`, or null if the condition is null. Plain strings are treated as literals."""
    return when(condition, if_true).when(~condition, if_false)


def change_flag(new_column: str, old_column: str) -> Column:
    """Return 1 if the two columns differ, 0 if they are equal, or null if either is null."""
    return (col(new_column) != col(old_column)).cast("int")


def null_safe_isin(column: str, values: Collection[object]) -> Column:
    """Check whether the column's value is in `values`, which may include None. Never returns null."""
    matches_non_null = col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        isnull(column) | matches_non_null
        if None in values
        else isnotnull(column) & matches_non_null
    )


def or_missing(column: Column | str) -> Column:
    """Cast the column to string, replacing nulls with the `MISSING` label."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(value.cast("string"), lit(MISSING))
