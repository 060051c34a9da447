"""Batch and streaming readers for a delivery's Parquet and CSV input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heliotrip.errors import InputError
from heliotrip.labels import REGIONS
from heliotrip.sources.csv_files import (
    scan_csv_by_header,
    read_input_csv,
    parse_columns,
)
from heliotrip.sources.files import Location
from heliotrip.sources.layouts import Layout, discover_layouts, read_parquet_columns
from heliotrip.sources.parquet_types import (
    differing_types,
    read_with_declared_types,
    unusable_types,
)
from heliotrip.sources.schemas import (
    INPUT_SCHEMAS,
    ORDER_COLUMN,
    READING_HEADER_ALIASES,
    to_ddl,
)

# Tables whose fields may contain line breaks. Spark cannot split multiline CSV, so it is disabled for other tables.
_FREE_TEXT_TABLES = ("sites", "analyst_edits", "reading_files")
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
# A frequency log may omit a region's column, as long as no job requires it.
_OPTIONAL_COLUMNS = [region.lower() for region in REGIONS]
_SOURCE_FILE_COLUMN = "_source_file"


class Inputs:
    """Input tables keyed by name, each loaded lazily with its declared schema.

    A table is rejected if any of its files has an unknown or duplicate column, lacks a required column, or stores one
    with a type that cannot be converted to the declared type.

    A table is read from its entry in `paths`, defaulting to `<folder>/<name>.parquet` or `<folder>/<name>.csv`.
    The path may be a file or a directory; CSV is detected from the extension of the path or of the files in it.
    `headers` maps additional CSV header aliases to column names, or to None to drop the column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        paths: Mapping[str, str] | None = None,
        headers: Mapping[str, str | None] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._paths = {name: str(path) for name, path in (paths or {}).items()}
        self._headers = dict(headers or {})
        self._tables: dict[str, DataFrame] = {}
        if unknown_tables := sorted(set(self._paths) - set(INPUT_SCHEMAS)):
            raise InputError(
                f"unknown input tables {unknown_tables}; expected some of {list(INPUT_SCHEMAS)}"
            )

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def get(self, name: str) -> DataFrame | None:
        """Return an optional table, or None if it does not exist."""
        return self[name] if name in self else None

    def check(self, *names: str) -> None:
        """Validate the schemas of the given tables eagerly, so that a job fails before writing any output."""
        self._tables |= {
            name: self._read(name) for name in names if name not in self._tables
        }

    def with_table(self, name: str, path: str) -> Inputs:
        """Return a copy of these inputs with one table's path overridden."""
        return Inputs(
            self.spark, self._folder, self._paths | {name: path}, self._headers
        )

    def location(self, name: str) -> Location:
        """Return a table's location, raising `InputError` if it does not exist."""
        if (location := self._find(name)) is None:
            raise InputError(
                f"no input table {name!r} at {self._paths.get(name, self._folder)}"
            )
        return location

    def headers_of(self, name: str) -> dict[str, str | None]:
        """Return a table's header aliases, each mapped to a column name or to None if the column is dropped."""
        aliases = {
            header: column
            for header, column in self._headers.items()
            if column in (None, *INPUT_SCHEMAS[name])
        }
        return READING_HEADER_ALIASES | aliases if name == "readings" else aliases

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files.

        Rows read from a directory include their source file path, which `validate_batch` uses to validate new files.
        A stream has one schema for all its files, so files that would need type conversion are rejected.
        """
        location = self.location(name)
        reader = self.spark.readStream.schema(
            self._read_parquet(name, convert=False).schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not location.is_file():
            return reader.parquet(location.path).withColumn(
                _SOURCE_FILE_COLUMN, col("_metadata.file_path")
            )
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        parent_dir, separator, file_name = location.path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")

    def inspect(self, name: str) -> list[tuple[DataFrame, list[str]]]:
        """Return a DataFrame of declared columns and a list of unknown column names for each file layout of a table.

        Schema mismatches do not raise. Parquet columns keep their source types, and columns duplicated within a file
        are excluded. A directory with no files is treated as an empty table.
        """
        location = self.location(name)
        schema = INPUT_SCHEMAS[name]
        if _is_csv(location):
            scans = scan_csv_by_header(location, multiline=name in _FREE_TEXT_TABLES)
            return [self._inspect_csv(name, scan) for scan in scans.values()]

        def inspect_layout(layout: Layout) -> tuple[DataFrame, list[str]]:
            columns = _get_file_columns(layout.first_file, layout.columns, scan.columns)
            df = (
                scan.limit(0)
                if layout.broken
                else _read_source_parquet(self.spark, layout, schema)
            )
            return df.select(*(c for c in schema if columns.count(c) == 1)), [
                c for c in columns if c not in schema
            ]

        scan = self.spark.read.schema(to_ddl(schema)).parquet(location.path)
        return list(
            map(inspect_layout, discover_layouts(location, "parquet", scan))
        ) or [(scan, [])]

    def _inspect_csv(self, name: str, scan: DataFrame) -> tuple[DataFrame, list[str]]:
        schema = INPUT_SCHEMAS[name]
        header_to_column = {column: column for column in schema} | {
            h.lower(): target for h, target in self.headers_of(name).items()
        }
        column_to_header: dict[str, str] = {}
        unknown_headers = []
        for header in scan.columns:
            if (
                header.lower() not in header_to_column
                or header_to_column[header.lower()] in column_to_header
            ):
                unknown_headers.append(header)
            elif column_name := header_to_column[header.lower()]:
                column_to_header[column_name] = header
        df = scan.select(*parse_columns(column_to_header, schema))
        # The reader generates the order column for files that lack it, so it is never missing or null.
        return (
            df.withColumn(ORDER_COLUMN, lit(0))
            if ORDER_COLUMN in schema.keys() - column_to_header
            else df
        ), unknown_headers

    def _find(self, name: str) -> Location | None:
        if name in self._paths:
            paths = [self._paths[name]]
        else:
            paths = [
                f"{self._folder}/{name}.{extension}"
                for extension in ("parquet", "csv")
                if self._folder
            ]
        locations = (Location(self.spark, path) for path in paths)
        return next((location for location in locations if location.exists()), None)

    def _read(self, name: str) -> DataFrame:
        location = self.location(name)
        if not _is_csv(location):
            return self._read_parquet(name)
        return read_input_csv(
            location,
            INPUT_SCHEMAS[name],
            aliases=self.headers_of(name),
            optional=_OPTIONAL_COLUMNS,
            multiline=name in _FREE_TEXT_TABLES,
        )

    def _read_parquet(self, name: str, *, convert: bool = True) -> DataFrame:
        """Read a Parquet table, validating every file's footer. An optional column must be in all files or none."""
        location = self.location(name)
        schema = INPUT_SCHEMAS[name]
        scan = self.spark.read.schema(to_ddl(schema)).parquet(location.path)
        layouts = discover_layouts(location, "parquet", scan)
        columns_by_file = {
            layout.first_file: _get_file_columns(
                layout.first_file, layout.columns, scan.columns
            )
            for layout in layouts
        }
        present_columns = (
            set().union(*columns_by_file.values()) if columns_by_file else schema
        )
        required_columns = [
            column
            for column in schema
            if column in present_columns or column not in _OPTIONAL_COLUMNS
        ]
        for file, columns in columns_by_file.items():
            if errors := _describe_column_errors(columns, required_columns):
                raise InputError(f"input {name!r} has {errors} in {file}")
        for layout in layouts:
            if mismatches := (unusable_types if convert else differing_types)(
                layout, schema
            ):
                details = ", ".join(
                    f"{column!r} ({data_type}, not {schema[column]})"
                    for column, data_type in mismatches.items()
                )
                raise InputError(
                    f"input {name!r} has mistyped columns {details} in {layout.first_file}"
                )
        if any(differing_types(layout, schema) for layout in layouts):
            scan = reduce(
                DataFrame.union,
                (
                    read_with_declared_types(self.spark, layout, schema)
                    for layout in layouts
                ),
            )
        return scan.select(*required_columns)


def validate_batch(batch_df: DataFrame) -> DataFrame:
    """Validate a micro-batch's source files against the stream's columns and drop the source file column.

    Batches without that column, which `Inputs.stream` adds, are returned unchanged.
    """
    if _SOURCE_FILE_COLUMN not in batch_df.columns:
        return batch_df
    df = batch_df.drop(_SOURCE_FILE_COLUMN)
    for file, columns in read_parquet_columns(
        batch_df.select(col(_SOURCE_FILE_COLUMN).alias("file_name")).distinct()
    ).items():
        if errors := _describe_column_errors(
            _get_file_columns(file, columns, df.columns), df.columns
        ):
            raise InputError(f"input {file} has {errors}")
    return df


def _is_csv(location: Location) -> bool:
    return location.path.endswith(_CSV_EXTENSIONS) or location.first_name().endswith(
        _CSV_EXTENSIONS
    )


def _get_file_columns(
    file: str, footer_columns: Sequence[str], scan_columns: Sequence[str]
) -> list[str]:
    """Return a file's footer columns, plus any scan columns that appear as partition directories in its path."""
    return [
        *footer_columns,
        *(
            column
            for column in scan_columns
            if f"/{column}=" in file and column not in footer_columns
        ),
    ]


def _read_source_parquet(
    spark: SparkSession, layout: Layout, schema: Mapping[str, str]
) -> DataFrame:
    """Read Parquet files with their source types, falling back to the declared schema if inference fails."""
    try:
        return layout.load(spark.read.format("parquet"))
    except AnalysisException:
        return layout.load(spark.read.format("parquet").schema(to_ddl(schema)))


def _describe_column_errors(
    actual_columns: Sequence[str], required_columns: Collection[str]
) -> str:
    errors = {
        "unknown": [
            column for column in actual_columns if column not in required_columns
        ],
        "missing": [
            column for column in required_columns if column not in actual_columns
        ],
        "repeated": [
            column for column in required_columns if actual_columns.count(column) > 1
        ],
    }
    return " and ".join(
        f"{error_type} columns {names}" for error_type, names in errors.items() if names
    )
