"""Tests that Parquet columns that differ from the declared schema are cast, or rejected before any row is read."""

from __future__ import annotations

import math
import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliotrip.errors import InputError
from heliotrip.queries import ingest
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import INPUT_SCHEMAS
from tests import small_fleet
from tests.rows import make_input_arrow_table, rows_of, collect_column, write_inputs

READINGS = make_input_arrow_table(
    "readings", [(0, 1, 60, 1.0, 240.0, 50.0), (-5, 2, None, -3.0), (None, None, 5)]
)


def cast_columns(arrow_table: pa.Table, **types: pa.DataType) -> pa.Table:
    return arrow_table.cast(
        pa.schema(
            {
                field.name: types.get(field.name, field.type)
                for field in arrow_table.schema
            }
        )
    )


def make_parquet_inputs(
    spark, folder, table_name: str, *arrow_tables: pa.Table
) -> Inputs:
    folder.mkdir(exist_ok=True)
    for index, arrow_table in enumerate(arrow_tables):
        pq.write_table(arrow_table, folder / f"{index}.parquet")
    return Inputs(spark, paths={table_name: folder})


def test_mixed_schema_files_in_one_directory_yield_same_rows(spark, tmp_path):
    arrow_tables = [
        READINGS,
        cast_columns(
            READINGS, ts=pa.timestamp("ns"), c_id=pa.float64(), d=pa.float64()
        ),
        cast_columns(
            READINGS,
            ts=pa.timestamp("ns", "Australia/Adelaide"),
            c_id=pa.uint64(),
            d=pa.int64(),
            e=pa.int64(),
        ),
        cast_columns(
            READINGS,
            ts=pa.timestamp("ms"),
            c_id=pa.int16(),
            d=pa.uint8(),
            e=pa.int32(),
            v=pa.float32(),
        ),
        cast_columns(
            READINGS, ts=pa.timestamp("s", "UTC"), d=pa.uint32(), e=pa.decimal128(12, 3)
        ),
    ]
    expected = rows_of(
        spark.createDataFrame(pa.concat_tables([READINGS] * (len(arrow_tables) + 1)))
    )
    pq.write_table(
        READINGS, tmp_path / "int96.parquet", use_deprecated_int96_timestamps=True
    )
    readings_df = make_parquet_inputs(spark, tmp_path, "readings", *arrow_tables)[
        "readings"
    ]
    assert (
        dict(readings_df.dtypes) == INPUT_SCHEMAS["readings"]
        and rows_of(readings_df) == expected
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        (
            pa.array([5000.0, 5000.5, 3e9, math.nan, math.inf, None]),
            [5000, None, None, None, None, None],
        ),
        (pa.array([-(2**31), 2**31]), [-(2**31), None]),
        (pa.array([7, 2**32 - 1], pa.uint32()), [7, None]),
        (pa.array([Decimal("7.00"), Decimal("7.01")]), [7, None]),
        (pa.nulls(2), [None, None]),
    ],
)
def test_lossy_integer_cast_returns_null(spark, tmp_path, stored, expected):
    arrow_table = make_input_arrow_table("postcodes", [()] * len(stored)).set_column(
        1, "postcode", stored
    )
    postcodes_df = make_parquet_inputs(spark, tmp_path, "postcodes", arrow_table)[
        "postcodes"
    ]
    assert collect_column(postcodes_df, "postcode", by="src_order") == expected


def test_date_dictionary_and_null_columns_are_read_as_strings(spark, tmp_path):
    string_columns = {
        "date": [date(2021, 3, 4)],
        "state": pa.array(["SA"]).dictionary_encode(),
        "sizegroup": [None],
    }
    arrow_table = pa.table(
        {"src_order": [1], **string_columns, "number": [2], "capacity": [3]}
    )
    registry_df = make_parquet_inputs(spark, tmp_path, "registry_by_size", arrow_table)[
        "registry_by_size"
    ]
    assert rows_of(registry_df) == [(1, "2021-03-04", "SA", None, 2, 3.0)]


def test_conversion_preserves_partition_columns_and_predicate_pushdown(spark, tmp_path):
    arrow_table = READINGS.drop_columns("d")
    make_parquet_inputs(spark, tmp_path / "d=5", "readings", arrow_table)
    make_parquet_inputs(
        spark,
        tmp_path / "d=30",
        "readings",
        cast_columns(arrow_table, ts=pa.timestamp("ns")),
    )
    filtered_df = Inputs(spark, paths={"readings": tmp_path})["readings"].where(
        "c_id = 2"
    )
    assert rows_of(filtered_df, "ts", "d") == [(-5, 5), (-5, 30)]
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("EqualTo(c_id,2)")
        == 2
    )


def test_files_with_compatible_types_use_single_scan(spark, tmp_path):
    downcast_table = cast_columns(READINGS, c_id=pa.int32(), v=pa.float32())
    readings_df = make_parquet_inputs(
        spark, tmp_path, "readings", READINGS, downcast_table
    )["readings"]
    assert (
        readings_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("types", "message"),
    [
        ({"e": pa.string()}, "'e' (string, not double)"),
        (
            {"ts": pa.int64(), "d": pa.bool_()},
            "'ts' (bigint, not timestamp), 'd' (bool, not int)",
        ),
        ({"c_id": pa.timestamp("us")}, "'c_id' (timestamp, not bigint)"),
    ],
)
def test_rejects_incompatible_column_types(spark, tmp_path, types, message):
    inputs = make_parquet_inputs(
        spark, tmp_path, "readings", READINGS, cast_columns(READINGS, **types)
    )
    with pytest.raises(
        InputError,
        match=f"'readings' has mistyped columns {re.escape(message)} in .*1.parquet",
    ):
        inputs.check("readings")


def test_stream_rejects_files_that_need_conversion(spark, tmp_path):
    inputs = make_parquet_inputs(
        spark, tmp_path, "readings", cast_columns(READINGS, ts=pa.timestamp("ns"))
    )
    with pytest.raises(InputError, match="'ts' .nanoseconds, not timestamp"):
        inputs.stream("readings")


def test_pandas_round_trip_builds_same_dataset(spark, tmp_path):
    original_dir = write_inputs(tmp_path / "original", small_fleet.tables())
    for file in (tmp_path / "original").iterdir():
        pq.read_table(file).to_pandas(coerce_temporal_nanoseconds=True).to_parquet(
            tmp_path / file.name
        )
    for name in INPUT_SCHEMAS:
        assert repr(rows_of(Inputs(spark, tmp_path)[name])) == repr(
            rows_of(Inputs(spark, original_dir)[name])
        )
    assert rows_of(ingest.build_dataset(spark, str(tmp_path))) == rows_of(
        ingest.build_dataset(spark, original_dir)
    )
