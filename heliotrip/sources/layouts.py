"""Group an input table's files by layout (Parquet schema or CSV header) without reading any rows.

Spark reads a column missing from a Parquet file as nulls, and applies one CSV file's header to all files. To detect
such differences, tasks read the footer or header of every file with PyArrow, and only one row per distinct layout is
collected. Files that PyArrow cannot access, such as those on a Hadoop-only file system, are read on the driver.
"""

from __future__ import annotations

import bz2
import gzip
import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from io import SEEK_END, BufferedReader, BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heliotrip.sources.files import Location
from heliotrip.sources.listing import list_scan_files, load_listed_files
from heliotrip.sources.scratch import materialise

_MAX_HEADER_BYTES = 1 << 16
# Enough bytes to decompress a file's first line, which requires a whole block in bzip2.
_COMPRESSED_HEAD_BYTES = 1 << 20
# A Parquet file ends with its footer, a four-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_CORRUPT_LAYOUT = json.dumps({"broken": True})


class Layout(NamedTuple):
    """A group of files with the same schema, identified by its first file. `load` reads only those files.

    `columns` and their Arrow `types` come from the Parquet footer; CSV headers are left for the reader to parse.
    `broken` marks files whose footer or header is unreadable.
    """

    first_file: str
    columns: list[str]
    types: list[str]
    broken: bool
    load: Callable[[DataFrameReader], DataFrame]


def discover_layouts(
    location: Location, file_format: str, scan: DataFrame | None = None
) -> list[Layout]:
    """Return the distinct layouts of a file or directory. Pass an existing `scan` to reuse its file listing."""

    def load_all(reader: DataFrameReader) -> DataFrame:
        return reader.load(location.path)

    if location.is_file():
        layout = _read_layout_on_driver(location, file_format)
        return [_build_layout(location.path, layout, load_all)] if layout else []

    files_df = list_scan_files(
        location.spark.read.text(location.path) if scan is None else scan
    )
    layouts_df, first_files = _detect_file_layouts(files_df, file_format)
    if len(first_files) < 2:
        return [_build_layout(file, layout, load_all) for file, layout in first_files]
    layouts_df = materialise(layouts_df, "file-layouts")

    def load_matching_files(layout: str, reader: DataFrameReader) -> DataFrame:
        return load_listed_files(
            reader.option("basePath", location.path),
            layouts_df.where(col("layout") == layout),
        )

    return [
        _build_layout(file, layout, partial(load_matching_files, layout))
        for file, layout in first_files
    ]


def read_parquet_columns(files_df: DataFrame) -> dict[str, list[str]]:
    """Map the first file of each layout to its column names, given a DataFrame of `file_name` values."""
    return {
        file: _parse_column_names(layout)
        for file, layout in _detect_file_layouts(files_df, "parquet")[1]
    }


def _detect_file_layouts(
    files_df: DataFrame, file_format: str
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Return `files_df` with a `layout` column, and the first file of each layout. Empty CSV files have no layout."""

    def collect_first_files(df: DataFrame) -> dict[str | None, str]:
        return dict(df.groupBy("layout").agg(F.min("file_name")).collect())

    spark = files_df.sparkSession
    layouts_df = files_df.mapInArrow(
        _make_layout_task(file_format), "file_name string, layout string"
    )
    if None in (first_files := collect_first_files(layouts_df)):
        uris = layouts_df.where("layout IS NULL").toArrow()["file_name"]
        layouts = [
            _read_layout_on_driver(Location(spark, unquote(uri.as_py())), file_format)
            for uri in uris
        ]
        fallback_df = spark.createDataFrame(
            pa.table({"file_name": uris, "layout": layouts})
        )
        first_files = collect_first_files(
            layouts_df := layouts_df.where("layout IS NOT NULL").unionByName(
                fallback_df
            )
        )
    return layouts_df, sorted(
        (file, layout) for layout, file in first_files.items() if layout
    )


def _build_layout(
    first_file: str, layout: str, load: Callable[[DataFrameReader], DataFrame]
) -> Layout:
    return Layout(
        first_file,
        _parse_column_names(layout),
        json.loads(layout).get("types", []),
        layout == _CORRUPT_LAYOUT,
        load,
    )


def _parse_column_names(layout: str) -> list[str]:
    return json.loads(layout).get("names", [])


def _read_layout_on_driver(file: Location, file_format: str) -> str:
    with file.open() as stream:
        return _make_layout_reader(file_format)(file.path, stream)


def _make_layout_reader(file_format: str) -> Callable[[str, BinaryIO], str]:
    """Return a function that reads the layout of an open file.

    The function is nested so that it is pickled by value and runs on executors without this library installed.
    Bytes are read before they are parsed, so that a file system error is not mistaken for a corrupt file.
    """

    def read_tail(stream: BinaryIO, num_bytes: int) -> bytes:
        stream.seek(max(0, stream.seek(0, SEEK_END) - num_bytes))
        return stream.read(num_bytes)

    def read_parquet_footer(_path: str, stream: BinaryIO) -> str:
        trailer = read_tail(stream, 8)
        length = int.from_bytes(trailer[:4], "little") + 8
        if trailer[4:] != _PARQUET_MAGIC or length > stream.tell():
            return _CORRUPT_LAYOUT
        content = pa.BufferReader(_PARQUET_MAGIC + read_tail(stream, length))
        try:
            # Spark reads its INT96 timestamps natively, so they must not be reported as 64-bit nanoseconds.
            schema = parquet.ParquetFile(
                content, coerce_int96_timestamp_unit="us"
            ).schema_arrow
        except (OSError, ValueError, pa.ArrowException):
            return _CORRUPT_LAYOUT
        types = [
            str(
                data_type.value_type if pa.types.is_dictionary(data_type) else data_type
            )
            for data_type in schema.types
        ]
        return json.dumps({"names": schema.names, "types": types})

    def read_header_line(stream: BinaryIO) -> str:
        lines = (
            line.rstrip(b"\r\n")
            for line in iter(lambda: stream.readline(_MAX_HEADER_BYTES), b"")
        )
        return next(
            (
                json.dumps({"header": line.decode("latin-1")})
                for line in lines
                if line.strip()
            ),
            "",
        )

    def read_csv_header(path: str, stream: BinaryIO) -> str:
        if not (
            open_compressed := {"gz": gzip.open, "bz2": bz2.open}.get(
                path.rpartition(".")[2]
            )
        ):
            return read_header_line(
                BufferedReader(pa.input_stream(stream, compression=None))
            )
        content = stream.read(_COMPRESSED_HEAD_BYTES)
        try:
            return read_header_line(open_compressed(BytesIO(content)))
        except (OSError, EOFError, zlib.error):
            return _CORRUPT_LAYOUT

    return read_csv_header if file_format == "csv" else read_parquet_footer


def _make_layout_task(
    file_format: str,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    read_layout = _make_layout_reader(file_format)

    def iter_layouts(uris: list[str]) -> Iterator[str]:
        file_system, first_path = fs.FileSystem.from_uri(
            uris[0].replace("s3a:", "s3:", 1)
        )
        bucket = first_path.removesuffix(unquote(urlsplit(uris[0]).path))
        for path in (bucket + unquote(urlsplit(uri).path) for uri in uris):
            with file_system.open_input_file(path) as stream:
                yield read_layout(path, stream)

    def add_layout_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            try:
                layouts = pa.array(
                    iter_layouts(batch["file_name"].to_pylist()), pa.string()
                )
            except (OSError, pa.ArrowException):
                layouts = pa.nulls(len(batch), pa.string())
            yield batch.append_column("layout", layouts)

    return add_layout_column
