"""Helpers for building small test tables from rows. Timestamps are passed and returned as seconds after `T0`."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heliotrip.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMN

# Midnight UTC (10:00 local time), so that rows around it also cross minute, hour and day boundaries.
T0 = datetime(2022, 1, 15, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = Iterable[Sequence[Any]]


def timestamp_at(seconds: int) -> datetime:
    return T0 + timedelta(seconds=seconds)


def format_timestamp(seconds: int, utc_offset_hours: int = 0) -> str:
    return (
        f"{timestamp_at(seconds) + timedelta(hours=utc_offset_hours):%Y-%m-%d %H:%M:%S}"
    )


def table(schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a DDL schema such as 'c_id bigint, ts timestamp'. Short rows are padded with nulls."""
    columns = dict(column.split() for column in schema.split(","))
    return SparkSession.active().createDataFrame(_to_arrow_table(columns, rows))


def make_input_arrow_table(
    table_name: str, rows: Rows, first_order: int = 1
) -> pa.Table:
    """Build an Arrow input table, generating sequential `src_order` values if its schema has that column."""
    if ORDER_COLUMN in INPUT_SCHEMAS[table_name]:
        rows = [(order, *row) for order, row in enumerate(rows, first_order)]
    return _to_arrow_table(INPUT_SCHEMAS[table_name], rows)


def make_input_df(table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from `make_input_arrow_table`, reversed to catch any reliance on physical row order."""
    return SparkSession.active().createDataFrame(
        make_input_arrow_table(table_name, rows)[::-1]
    )


def write_inputs(directory: Path, tables: Mapping[str, Rows]) -> str:
    """Write every input table to a directory as Parquet. Tables missing from `tables` are written empty."""
    directory.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_arrow_table(name, tables.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    rows = [
        tuple(map(_to_plain_value, row.values()))
        for row in selected_df.toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(frame: DataFrame, column: str, by: str = "c_id") -> list:
    """Collect the values of `column`, sorted by the `by` column."""
    return [value for _, value in rows_of(frame, by, column)]


@contextmanager
def session_options(options: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_options = {name: conf.get(name, None) for name in options}
    for name, value in options.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _to_arrow_table(columns: Mapping[str, str], rows: Rows) -> pa.Table:
    records = [
        {
            name: (
                timestamp_at(value)
                if dtype == "timestamp" and value is not None
                else value
            )
            for (name, dtype), value in zip(columns.items(), row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def _to_plain_value(value: Any) -> Any:
    return int((value - T0).total_seconds()) if isinstance(value, datetime) else value
