"""Parse meter readings from unquoted CSV files whose headers can differ from file to file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from heliotrip.functions.parsing import parse_decimal, parse_integer, parse_time
from heliotrip.operators.keyed import join_lookup
from heliotrip.sources.listing import list_scan_files
from heliotrip.sources.numbering import add_line_numbers, with_origin
from heliotrip.sources.schemas import READING_HEADER_ALIASES
from heliotrip.sources.scratch import materialise

ACCEPTED = "accepted"
EMPTY = "empty"
TYPED_COLUMNS = ("file_id", "line_no", "ts", "c_id", "d_key", "e", "v", "f")

# Reasons for skipping a line regardless of whether it is malformed.
_REPEATED_HEADER = "repeated header"
_REJECTED_FILE = "refused file"

_FILE_COLUMNS = ("file_id", "file_name", "header", "status")
_REQUIRED_COLUMNS = ["ts", "c_id", "d", "e", "v", "f"]
_LINES_PER_BLOCK = 4096

HeaderMapping = Mapping[str, str | None]


@dataclass(frozen=True)
class ReadingFiles:
    """A batch of CSV files, parsed line by line.

    `files` holds each file's `header` and `status`. `lines` holds every non-empty line after the header, with its
    typed values and a `fault` column giving the rejection reason (null for valid readings).
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_table(
        cls, raw_files: DataFrame, aliases: HeaderMapping = READING_HEADER_ALIASES
    ) -> ReadingFiles:
        """Parse a DataFrame with one file per row. Large files are repartitioned to be parsed in parallel."""
        content = col("content")
        first_line = when(
            content != "", regexp_extract(content, r"(?s)\A(.*?)(\r?\n|\z)", 1)
        )
        files = _add_file_layout(raw_files.withColumn("header", first_line), aliases)
        lines = (
            files.select(
                "*", posexplode(split(content, r"\r?\n")).alias("index", "line")
            )
            .withColumn("line_no", col("index") + 1)
            .transform(_select_data_lines)
            .repartition("file_id", floor(col("line_no") / _LINES_PER_BLOCK))
        )
        return cls(files.select(*_FILE_COLUMNS), _parse_lines(lines))

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        aliases: HeaderMapping = READING_HEADER_ALIASES,
    ) -> ReadingFiles:
        """Parse the files in a folder. File ids are assigned in name order; empty files get a null id."""
        text_df = spark.read.text(folder, lineSep="\n")
        lines = add_line_numbers(
            with_origin(
                text_df.select(regexp_replace("value", r"\r\z", "").alias("line"))
            )
        )
        first_lines = lines.where("line_no = 1").select(
            "file_id", "file_name", col("line").alias("header")
        )
        files = materialise(_add_file_layout(first_lines, aliases), "file-layouts")
        lines_with_layout = join_lookup(
            lines.drop("file_name"), files, "file_id", spread_by="line_no"
        )
        empty_files = (
            list_scan_files(text_df)
            .join(files, "file_name", "left_anti")
            .withColumn("status", lit(EMPTY))
        )
        all_files = files.select(*_FILE_COLUMNS).unionByName(
            empty_files, allowMissingColumns=True
        )
        return cls(all_files, _parse_lines(_select_data_lines(lines_with_layout)))

    def readings(self) -> DataFrame:
        """Return the valid, typed readings with their file id and line number, without deduplicating them."""
        return self.lines.where("fault IS NULL").select(*TYPED_COLUMNS)

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their header and rejection reason."""
        return self.files.where(col("status") != ACCEPTED)

    def bad_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, with their `fault`."""
        is_malformed = ~col("fault").isin(_REPEATED_HEADER, _REJECTED_FILE)
        return self.lines.where(is_malformed).select(
            "file_id", "line_no", "fault", "line"
        )

    def audit(self) -> DataFrame:
        """Return each file's status, line counts by outcome, and the time range of its valid readings."""
        fault = col("fault")
        counts = {
            "data_lines": F.count("*"),
            "repeated_headers": count_if(fault == _REPEATED_HEADER),
            "rows_accepted": count_if(fault.isNull()),
            "rows_rejected": count_if(fault != _REPEATED_HEADER),
        }
        accepted_ts = when(fault.isNull(), col("ts"))
        file_stats = self.lines.groupBy("file_id").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(accepted_ts).alias("first_ts"),
            F.max(accepted_ts).alias("last_ts"),
        )
        return (
            self.files.select("file_id", "status")
            .join(file_stats, "file_id", "left")
            .fillna(0, list(counts))
        )


def _add_file_layout(files: DataFrame, aliases: HeaderMapping) -> DataFrame:
    """Validate each file's header and add its `status`, `field_count` and the `positions` of required columns."""
    alias_map = map_from_arrays(
        lit(list(aliases)), lit([name or "" for name in aliases.values()])
    )
    columns = col("columns")
    required = lit(_REQUIRED_COLUMNS)
    status = (
        when(isnull("header"), EMPTY)
        .when(exists(columns, isnull), "unknown column")
        .when(array_size(array_except(required, columns)) > 0, "missing column")
        .when(
            array_size(array_remove(columns, "")) > len(_REQUIRED_COLUMNS),
            "repeated column",
        )
        .otherwise(ACCEPTED)
    )
    canonical_names = transform(
        split("header", ","), lambda name: try_element_at(alias_map, name)
    )
    return files.withColumn("columns", canonical_names).withColumns(
        {
            "status": status,
            "field_count": array_size(columns),
            "positions": array(
                *(
                    array_position(columns, name).cast("int") - 1
                    for name in _REQUIRED_COLUMNS
                )
            ),
        }
    )


def _select_data_lines(lines: DataFrame) -> DataFrame:
    skip_reason = when(col("line") == col("header"), _REPEATED_HEADER).when(
        col("status") != ACCEPTED, _REJECTED_FILE
    )
    return lines.where("line_no > 1 AND line != ''").select(
        "file_id",
        "line_no",
        "line",
        "field_count",
        "positions",
        skip_reason.alias("skipped"),
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        return get("fields", get("positions", _REQUIRED_COLUMNS.index(name)))

    parsed_values = struct(
        parse_time(trim(get_field("ts"))).alias("ts"),
        parse_integer(get_field("c_id"), "bigint").alias("c_id"),
        coalesce(parse_integer(get_field("d")), lit(0)).alias("d_key"),
        *(parse_decimal(get_field(name)).alias(name) for name in ("e", "v", "f")),
    )
    fault = (
        when(isnotnull("skipped"), col("skipped"))
        .when(array_size("fields") != col("field_count"), "wrong number of fields")
        .when(isnull("ts"), "bad time")
        .when(isnull("c_id"), "bad circuit id")
    )
    # The generator blocks predicate pushdown, which would re-evaluate the parsing expressions in downstream filters.
    return (
        lines.withColumn("fields", split("line", ","))
        .select("*", inline(array(parsed_values)))
        .select(*TYPED_COLUMNS, "line", fault.alias("fault"))
    )
