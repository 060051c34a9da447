"""Helpers for running the library's SQL statements in DuckDB and comparing the results with Spark's."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliotrip.queries import statements
from heliotrip.sources.schemas import INPUT_SCHEMAS


class SqlStatementRunner:
    """Run SQL statements over a directory of tables, materialising each once for reuse by its dependents."""

    def __init__(self, input_dir: str | Path) -> None:
        self.connection = duckdb.connect()
        self._made: set[str] = set()
        for table in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")

    def result(self, name: str) -> pa.Table:
        """Return the result of the named statement."""
        return self.select(f"FROM {name}", name)

    def select(self, sql: str, *dependencies: str) -> pa.Table:
        """Run a SQL query over the input tables and the statements named in `dependencies`."""
        for name in dependencies:
            for step_name, step_sql in statements.resolve_dependencies(name).items():
                if step_name not in self._made:
                    self.connection.execute(f"CREATE TABLE {step_name} AS\n{step_sql}")
                    self._made.add(step_name)
        return pa.table(self.connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for field, left, right in zip(actual.schema, actual.columns, expected.columns):
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert matches.all(), (
            f"{(~matches).sum()} rows differ in {field.name}, such as"
            f"\n{actual.take(first_mismatch).to_pylist()}\n{expected.take(first_mismatch).to_pylist()}"
        )


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
