"""Read Parquet columns whose stored types differ from the declared schema.

Types vary by writer: pandas, for example, stores integers in 64 bits (or as doubles if any is null) and timestamps in
nanoseconds. Spark detects a mismatch only when a task reads the file, which may be hours into a job. The footers show
up front whether a column can be read directly, needs conversion, or is incompatible.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

from heliotrip.sources.layouts import Layout
from heliotrip.sources.schemas import to_ddl

_NANOSECONDS, _ONLY_NULLS = "nanoseconds", "null"

# Arrow type name patterns, mapped to the Spark type that represents them losslessly. Naive timestamps are UTC.
_ARROW_TO_SPARK_TYPES = {
    r"u?int(8|16)|int32": "int",
    r"uint32|int64": "bigint",
    r"uint64": "decimal(20, 0)",
    r"decimal\d+(\(.*\))": r"decimal\1",
    r"float|double": "double",
    r"(large_)?(string|binary)(_view)?": "string",
    r"date(32|64)\[.*\]": "date",
    r"timestamp\[[mu]?s\b.*\]": "timestamp",
    r"timestamp\[ns\b.*\]": _NANOSECONDS,
}
_NUMERIC_TYPES = ("int", "bigint", "decimal", "double")
# (stored, declared) type pairs: those that Spark's reader widens automatically, and those converted in this module.
_WIDENING_CASTS = {("int", "bigint"), ("int", "double")}
_SUPPORTED_CONVERSIONS = {(_NANOSECONDS, "timestamp"), ("date", "string")}


def differing_types(layout: Layout, declared: Mapping[str, str]) -> dict[str, str]:
    """Return the stored type of each column that cannot be read directly with the declared schema."""
    stored_types = {
        name: _to_spark_type(data_type)
        for name, data_type in zip(layout.columns, layout.types)
        if name in declared
    }
    mismatches = {
        name: data_type
        for name, data_type in stored_types.items()
        if data_type != declared[name]
    }
    return {
        name: data_type
        for name, data_type in mismatches.items()
        if (data_type, declared[name]) not in _WIDENING_CASTS
    }


def unusable_types(layout: Layout, declared: Mapping[str, str]) -> dict[str, str]:
    """Return the subset of `differing_types` that cannot be converted, such as a string declared as a number."""
    mismatches = differing_types(layout, declared)
    return {
        name: data_type
        for name, data_type in mismatches.items()
        if not _is_convertible(data_type, declared[name])
    }


def read_with_declared_types(
    spark: SparkSession, layout: Layout, declared: Mapping[str, str]
) -> DataFrame:
    """Read a layout's files and cast to the declared types. As in CSV, a number that does not fit becomes null.

    Predicate pushdown does not apply to converted columns, but still applies to other columns and other layouts.
    """
    mismatches = differing_types(layout, declared)
    read_types = {
        name: "bigint" if data_type == _NANOSECONDS else data_type
        for name, data_type in mismatches.items()
        if data_type != _ONLY_NULLS
    }
    df = layout.load(
        spark.read.format("parquet").schema(to_ddl({**declared, **read_types}))
    )
    cast_columns = {
        name: _convert_column(name, data_type, declared[name])
        for name, data_type in mismatches.items()
    }
    return df.select(
        *(cast_columns.get(name, col(name)).alias(name) for name in declared)
    )


def _to_spark_type(arrow_type: str) -> str:
    matches = (
        (re.fullmatch(pattern, arrow_type), spark_type)
        for pattern, spark_type in _ARROW_TO_SPARK_TYPES.items()
    )
    return next(
        (match.expand(spark_type) for match, spark_type in matches if match), arrow_type
    )


def _is_convertible(source_type: str, target_type: str) -> bool:
    both_numeric = (
        source_type.partition("(")[0] in _NUMERIC_TYPES
        and target_type in _NUMERIC_TYPES
    )
    return (
        both_numeric
        or source_type == _ONLY_NULLS
        or (source_type, target_type) in _SUPPORTED_CONVERSIONS
    )


def _convert_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == _ONLY_NULLS:
        return lit(None).cast(target_type)
    if source_type == _NANOSECONDS:
        return timestamp_micros(expr(f"`{name}` div 1000"))
    cast_value = col(name).try_cast(target_type)
    return (
        when(cast_value == col(name), cast_value)
        if target_type in ("int", "bigint")
        else cast_value
    )
