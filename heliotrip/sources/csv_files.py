"""CSV I/O: schema validation for input tables, and lossless round trips for results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim
from pyspark.sql.types import StructType

from heliotrip.errors import InputError
from heliotrip.functions.parsing import parse_decimal, parse_integer, parse_time
from heliotrip.sources.files import Location
from heliotrip.sources.layouts import Layout, discover_layouts
from heliotrip.sources.numbering import add_line_numbers, with_origin
from heliotrip.sources.schemas import ORDER_COLUMN

# Quotes inside a field are escaped by doubling; there is no other escape character.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# RFC 4180 with a header. Null is an empty field, an empty string is "", and timestamps are ISO 8601 in UTC.
RESULT_CSV_OPTIONS = {
    "header": "true",
    **_QUOTE_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Rows in a directory are ordered by file, then by line. Each file reserves this many sort key values.
_MAX_LINES_PER_FILE = 2**40


def read_result_csv(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read results written with `RESULT_CSV_OPTIONS`, failing if a header or value does not match the schema."""
    return spark.read.options(**RESULT_CSV_OPTIONS).csv(
        paths,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        # By default Spark also reads "" as null. With a sentinel that appears in no file, only empty fields are null.
        nullValue=uuid.uuid4().hex,
    )


def scan_csv_by_header(
    location: Location, *, multiline: bool = False
) -> dict[str, DataFrame]:
    """Return one string-typed DataFrame per distinct CSV header, keyed by the first file with that header.

    Files that cannot be decompressed map to a DataFrame with no columns.
    """
    empty_df = location.spark.range(0).select()

    def scan_layout(layout: Layout) -> DataFrame:
        options = {
            "header": True,
            "enforceSchema": False,
            "multiLine": multiline,
            **_QUOTE_OPTIONS,
        }
        return (
            empty_df
            if layout.broken
            else layout.load(location.spark.read.format("csv").options(**options))
        )

    return {
        layout.first_file: scan_layout(layout)
        for layout in discover_layouts(location, "csv")
    } or {location.path: empty_df}


def read_input_csv(
    location: Location,
    schema: Mapping[str, str],
    *,
    aliases: Mapping[str, str | None] | None = None,
    optional: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read an input table from a CSV file, or from a directory of files that each have their own header.

    Columns are matched case-insensitively and in any order, by name or through `aliases`; an alias of None
    drops the column. An unknown, missing or duplicate column in any file is an error, while a value that cannot be
    parsed as its type becomes null. If the files lack `src_order`, it is derived from file name and line number.
    """
    header_to_column = {name: name for name in schema} | {
        name.lower(): target for name, target in (aliases or {}).items()
    }
    scans = scan_csv_by_header(location, multiline=multiline)
    present_columns = {
        header_to_column.get(header.lower())
        for scan in scans.values()
        for header in scan.columns
    }
    required_columns = [
        name
        for name in schema
        if name in present_columns or name not in (ORDER_COLUMN, *optional)
    ]
    parsed_dfs = []
    for file, scan in scans.items():
        _validate_header(file, scan.columns, header_to_column, set(required_columns))
        column_to_header = {
            header_to_column[header.lower()]: header for header in scan.columns
        }
        parsed_dfs.append(
            scan.select(
                *parse_columns(
                    {name: column_to_header[name] for name in required_columns}, schema
                )
            )
        )
    if ORDER_COLUMN in required_columns or ORDER_COLUMN not in schema:
        return reduce(DataFrame.union, parsed_dfs)
    numbered_df = add_line_numbers(
        reduce(DataFrame.union, map(with_origin, parsed_dfs))
    )
    return numbered_df.select(
        (col("file_id") * _MAX_LINES_PER_FILE + col("line_no")).alias(ORDER_COLUMN),
        *required_columns,
    )


def parse_columns(
    column_to_header: Mapping[str, str], schema: Mapping[str, str]
) -> list[Column]:
    """Build expressions that parse each mapped CSV column to its name and type in `schema`."""
    return [
        _parse_as_type(col(f"`{header}`"), schema[name]).alias(name)
        for name, header in column_to_header.items()
    ]


def _validate_header(
    path: str,
    header: list[str],
    header_to_column: Mapping[str, str | None],
    required_columns: set[str],
) -> None:
    column_counts = Counter(header_to_column.get(name.lower()) for name in header)
    errors = {
        "unknown": [name for name in header if name.lower() not in header_to_column],
        "missing": sorted(required_columns - set(column_counts)),
        "repeated": [
            name for name, count in column_counts.items() if name and count > 1
        ],
    }
    if any(errors.values()):
        details = "; ".join(
            f"{error_type} columns {names}"
            for error_type, names in errors.items()
            if names
        )
        raise InputError(f"{path} has the header {header}: {details}")


def _parse_as_type(column: Column, data_type: str) -> Column:
    match data_type:
        case "int" | "bigint":
            return parse_integer(column, data_type)
        case "double":
            return parse_decimal(column)
        case "timestamp":
            return parse_time(trim(column))
        case _:
            return column
