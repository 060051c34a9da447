"""Validate the schemas and profile the columns of a delivery before it is processed."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, trim

from heliotrip.errors import InputError
from heliotrip.functions.nulls import finite
from heliotrip.session import as_delivered, run_in_parallel
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import INPUT_SCHEMAS
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Snapshot, commit

COLUMN_REPORT = "column_report"

_COUNT_COLUMNS = ("row_count", "nulls", "non_finite", "blanks")
_UNREADABLE_FILE_PATTERN = re.compile(r"\[FAILED_READ_FILE\b.*")

log = logging.getLogger(__name__)


def validate_delivery(inputs: Inputs, output: str) -> Snapshot:
    """Write a CSV report that marks each column of each input table as 'ok', 'missing' or 'unknown'.

    An expected column is missing if any file lacks it; an extra column in any file is unknown. Columns that are ok get
    row, null, non-finite and blank counts, computed in a single pass that reads files with the same schema together.
    Tables that other jobs would reject do not fail the report, and absent tables are skipped. A file that cannot be
    fully read is treated as missing every column, since the counts would be inexact.
    """
    with as_delivered(inputs.spark):
        reports = run_in_parallel(
            inputs.spark,
            *(
                partial(_validate_table, inputs, name)
                for name in INPUT_SCHEMAS
                if name in inputs
            ),
        )
    if not reports:
        raise InputError(f"none of the input tables {list(INPUT_SCHEMAS)} was found")
    with commit(inputs.spark, output) as draft:
        draft.write(COLUMN_REPORT, reduce(DataFrame.unionByName, reports), "csv")
    return Snapshot(inputs.spark, output)


def _validate_table(inputs: Inputs, table: str) -> DataFrame:
    """Build a table's report in its own Spark job, as corrupt files with a valid footer or header only fail on scan."""
    try:
        return materialise(
            _build_table_report(table, inputs.inspect(table)), "column-report"
        )
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := _UNREADABLE_FILE_PATTERN.search(str(error))):
            raise
        log.warning(
            "input %r has a file that cannot be read: %s", table, error_match[0]
        )
        return _build_table_report(table, [(inputs.spark.range(0).select(), [])])


def _build_table_report(
    table: str, schema_groups: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    common_columns = set(INPUT_SCHEMAS[table]).intersection(
        *(df.columns for df, _ in schema_groups)
    )
    statuses = {
        column: "ok" if column in common_columns else "missing"
        for column in INPUT_SCHEMAS[table]
    }
    statuses |= {
        column: "unknown"
        for _, unknown_columns in schema_groups
        for column in unknown_columns
    }

    def profile_columns(df: DataFrame) -> DataFrame:
        dtypes, entries = dict(df.dtypes), []
        for column, status in statuses.items():
            counts = (
                _build_count_exprs(col(column), dtypes[column])
                if status == "ok"
                else [lit(None)] * len(_COUNT_COLUMNS)
            )
            count_fields = (
                count.cast("bigint").alias(name)
                for name, count in zip(_COUNT_COLUMNS, counts)
            )
            entries.append(
                struct(
                    lit(column).alias("column_name"),
                    lit(status).alias("status"),
                    *count_fields,
                )
            )
        return df.agg(array(*entries).alias("entries")).select(inline("entries"))

    return (
        reduce(DataFrame.unionByName, (profile_columns(df) for df, _ in schema_groups))
        .groupBy(lit(table).alias("table_name"), "column_name", "status")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def _build_count_exprs(column: Column, dtype: str) -> list[Column]:
    non_finite = (
        F.count(column) - F.count(finite(column))
        if dtype in ("float", "double")
        else lit(0)
    )
    blanks = count_if(trim(column) == "") if dtype == "string" else lit(0)
    return [F.count("*"), F.count("*") - F.count(column), non_finite, blanks]
