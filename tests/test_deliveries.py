"""Tests for reporting and rejecting delivery schema mismatches, and for building stores from a split delivery."""

from __future__ import annotations

import bz2
import gzip
import math
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heliotrip.errors import InputError, StoreError
from heliotrip.jobs import regions, validate
from heliotrip.plans.store import READINGS
from heliotrip.queries import events, fleet, ingest, quality, streams
from heliotrip.sources import files as file_system
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import INPUT_SCHEMAS
from heliotrip.sources.snapshots import Snapshot
from heliotrip.streaming.readings import ingest_readings
from heliotrip.streaming.runner import Sink
from tests import small_fleet
from tests.rows import make_input_arrow_table, rows_of, collect_column, write_inputs


@pytest.mark.parametrize(
    ("query", "name", "change", "message"),
    [
        (
            ingest.ingest_frequency,
            "grid_frequency",
            lambda data: data.rename_columns({"sa": "south"}),
            "south",
        ),
        (
            ingest.ingest_frequency,
            "grid_frequency",
            lambda data: data.drop_columns("sa"),
            "lacks .'sa'",
        ),
        (
            streams.stream_frequency_episodes,
            "grid_frequency",
            lambda data: data.drop_columns("sa"),
            "lacks .'sa'",
        ),
        (
            ingest.build_dataset,
            "readings",
            lambda data: data.drop_columns("e"),
            "'readings'.*missing columns .'e'",
        ),
        (
            streams.stream_state_power,
            "readings",
            lambda data: data.rename_columns({"e": "energy"}),
            "energy",
        ),
    ],
)
def test_rejects_parquet_with_schema_mismatch(
    spark, tmp_path, query, name, change, message
):
    input_dir = write_inputs(tmp_path, small_fleet.tables())
    pq.write_table(
        change(make_input_arrow_table(name, small_fleet.tables()[name])),
        tmp_path / f"{name}.parquet",
    )
    with pytest.raises(InputError, match=message):
        query(spark, input_dir)


def test_late_arriving_invalid_file_fails_streaming_and_batch_reads(spark, tmp_path):
    (landing_dir := tmp_path / "landing place").mkdir()
    inputs = Inputs(spark, paths={"readings": landing_dir})
    data = make_input_arrow_table("readings", [(0, 1, 60, 1.0)])
    pq.write_table(data, landing_dir / "good.parquet")
    stream_df = inputs.stream("readings")
    pq.write_table(data.rename_columns({"e": "energy"}), landing_dir / "late.parquet")
    with pytest.raises(
        StreamingQueryException, match="late.parquet has unknown columns .'energy'"
    ):
        ingest_readings(stream_df, Sink(str(tmp_path / "store"))).awaitTermination()
    assert Snapshot(spark, tmp_path / "store").tables() == []
    with pytest.raises(InputError, match="energy"):
        inputs["readings"]


@pytest.mark.parametrize(
    ("query", "name", "column"),
    [
        (ingest.build_dataset, "readings", "e"),
        (ingest.split_by_region, "readings", "v"),
        (ingest.ingest_circuits, "circuits", "polarity"),
        (ingest.ingest_frequency, "grid_frequency", "wa"),
        (events.detect_disturbances, "readings", "e"),
        (events.detect_load_shedding, "readings", "e"),
        (events.export_event_results, "readings", "e"),
        (quality.screen_run_sites, "readings", "e"),
        (fleet.report_fleet_recovery, "readings", "e"),
        (fleet.estimate_fleet_loss, "readings", "e"),
        (fleet.upscale_by_class, "readings", "e"),
    ],
)
def test_rejects_directory_when_one_file_is_missing_a_column(
    spark, tmp_path, query, name, column
):
    input_dir = write_inputs(tmp_path, small_fleet.tables())
    data = make_input_arrow_table(name, small_fleet.tables()[name])
    (table_dir := tmp_path / f"{name}.parquet").unlink()
    table_dir.mkdir()
    pq.write_table(data, table_dir / "a.parquet")
    pq.write_table(data.drop_columns(column), table_dir / "b.parquet")
    with pytest.raises(
        InputError, match=f"'{name}' has missing columns .'{column}'. in .*b.parquet"
    ):
        query(spark, input_dir)


@pytest.mark.parametrize(
    "query", [ingest.ingest_reading_files, ingest.merge_late_deliveries]
)
def test_late_files_missing_content_column_are_rejected_not_treated_as_empty(
    spark, tmp_path, query
):
    pq.write_table(
        make_input_arrow_table("readings", [(0, 1, 60, 1.0)]),
        tmp_path / "readings.parquet",
    )
    data = pa.table(
        {"file_id": [1], "file_name": ["late.csv"], "content": ["ts,c_id,d,e,v,f"]}
    )
    (table_dir := tmp_path / "reading_files.parquet").mkdir()
    pq.write_table(data, table_dir / "a.parquet")
    pq.write_table(data.drop_columns("content"), table_dir / "b.parquet")
    with pytest.raises(
        InputError,
        match="'reading_files' has missing columns .'content'. in .*b.parquet",
    ):
        query(spark, str(tmp_path))


def test_all_null_and_partition_columns_are_not_treated_as_missing(spark, tmp_path):
    df = spark.createDataFrame(
        make_input_arrow_table("readings", [(0, 1, None, None), (60, 1, 60, 1.0)])
    )
    df.write.partitionBy("d").parquet(str(tmp_path / "by duration"))
    inputs = Inputs(spark, paths={"readings": tmp_path / "by duration"})
    inputs.check("readings")
    assert inputs["readings"].count() == 2


def test_column_report_handles_type_mismatches_and_empty_directory(spark, tmp_path):
    columns = {
        "src_order": [1, 2],
        "postcode": ["5000", " "],
        "lon": pa.array([math.nan, None], pa.float32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "postcodes.parquet")
    (tmp_path / "off_grid_postcodes.parquet").mkdir()
    report = validate.validate_delivery(Inputs(spark, tmp_path), tmp_path / "out").read(
        validate.COLUMN_REPORT
    )
    assert set(map(tuple, report.collect())) == {
        ("postcodes", "src_order", "ok", 2, 0, 0, 0),
        ("postcodes", "postcode", "ok", 2, 0, 0, 1),
        ("postcodes", "lon", "ok", 2, 1, 1, 0),
        ("postcodes", "lat", "missing", None, None, None, None),
        ("off_grid_postcodes", "postcode", "ok", 0, 0, 0, 0),
    }


def test_column_report_covers_invalid_empty_and_csv_tables(spark, tmp_path):
    postcodes = make_input_arrow_table(
        "postcodes", [(1, math.nan, 1.0), (None, math.inf, 1.0), (1, None, 1.0)]
    )
    pq.write_table(
        postcodes.rename_columns({"lat": "Lat"}), tmp_path / "postcodes.parquet"
    )
    pq.write_table(
        make_input_arrow_table("off_grid_postcodes", []),
        tmp_path / "off_grid_postcodes.parquet",
    )
    (tmp_path / "manufacturer_map.csv").write_text("Maker,notes\n  ,a\n\t,b\n,c\n")
    snapshot = validate.validate_delivery(
        Inputs(spark, tmp_path, headers={"maker": "source_name"}), tmp_path / "report"
    )
    empty_stats = (None,) * 4
    assert rows_of(snapshot.read(validate.COLUMN_REPORT)) == [
        ("manufacturer_map", "canonical_name", "missing", *empty_stats),
        ("manufacturer_map", "notes", "unknown", *empty_stats),
        ("manufacturer_map", "source_name", "ok", 3, 1, 0, 1),
        ("manufacturer_map", "src_order", "ok", 3, 0, 0, 0),
        ("off_grid_postcodes", "postcode", "ok", 0, 0, 0, 0),
        ("postcodes", "Lat", "unknown", *empty_stats),
        ("postcodes", "lat", "missing", *empty_stats),
        ("postcodes", "lon", "ok", 3, 1, 2, 0),
        ("postcodes", "postcode", "ok", 3, 1, 0, 0),
        ("postcodes", "src_order", "ok", 3, 0, 0, 0),
    ]


def test_schema_validation_reads_only_parquet_footers(spark, tmp_path):
    for name in ("a.parquet", "b.parquet"):
        pq.write_table(
            make_input_arrow_table("readings", small_fleet.readings()), tmp_path / name
        )
        # Deliberately zero out the data pages, leaving only the footer intact.
        content = (tmp_path / name).read_bytes()
        footer_size = pq.read_metadata(tmp_path / name).serialized_size + 8
        (tmp_path / name).write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
    assert Inputs(spark, paths={"readings": tmp_path})["readings"].columns == list(
        INPUT_SCHEMAS["readings"]
    )


def test_validates_files_on_hadoop_only_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./delivery", tmp_path.as_uri()
    )
    (tmp_path / "circuits.parquet").mkdir()
    (tmp_path / "off_grid_postcodes.csv").mkdir()
    (tmp_path / "off_grid_postcodes.csv" / "a.csv.gz").write_bytes(
        gzip.compress(b"postcode\n5000\n")
    )
    data = make_input_arrow_table("circuits", [(1, 1, "load", 1)])
    pq.write_table(data, tmp_path / "circuits.parquet" / "a.parquet")
    inputs = Inputs(spark, "viewfs://test/delivery")
    assert inputs["circuits"].count() == inputs["off_grid_postcodes"].count() == 1
    pq.write_table(
        data.drop_columns("c_id"), tmp_path / "circuits.parquet" / "b.parquet"
    )
    with pytest.raises(
        InputError, match="missing columns .'c_id'. in viewfs:.*b.parquet"
    ):
        Inputs(spark, "viewfs://test/delivery")["circuits"]


def test_column_report_handles_inconsistent_schemas_and_corrupt_files(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in 1", small_fleet.tables())

    def write_part_files(name: str, *transforms) -> None:
        (table_dir := tmp_path / "in 1" / f"{name}.parquet").unlink()
        table_dir.mkdir()
        for index, transform in enumerate(transforms):
            pq.write_table(
                transform(make_input_arrow_table(name, small_fleet.tables()[name])),
                table_dir / f"[{index}] + 5%.parquet",
            )

    write_part_files(
        "circuits",
        pa.table,
        lambda data: data.set_column(4, "polarity", pa.nulls(len(data), pa.int64())),
    )
    write_part_files("readings", pa.table, lambda data: data.drop_columns("e"))
    write_part_files("sites", pa.table)
    (tmp_path / "in 1" / "sites.parquet" / "cut off.parquet").write_bytes(
        b"PAR1 and no footer"
    )
    rows = quality.validate_delivery(spark, input_dir).collect()
    report = {(row.table_name, row.column_name): row[2:5] for row in rows}
    assert {name for name, _ in report} == set(INPUT_SCHEMAS) and len(report) == len(
        rows
    )
    assert report["circuits", "polarity"] == ("ok", 24, 12)
    assert (report["readings", "e"], report["readings", "d"]) == (
        ("missing", None, None),
        ("ok", 500, 2),
    )
    assert {report["sites", column][0] for column in INPUT_SCHEMAS["sites"]} == {
        "missing"
    }
    with pytest.raises(InputError, match="cut%20off.parquet"):
        Inputs(spark, input_dir)["sites"]


def to_parquet_bytes(arrow_table: pa.Table) -> bytes:
    pq.write_table(arrow_table, sink := pa.BufferOutputStream())
    return sink.getvalue().to_pybytes()


POSTCODES = make_input_arrow_table("postcodes", [(n, 1.0, None) for n in range(100)])
PARQUET_BYTES = to_parquet_bytes(POSTCODES)
FOOTER_SIZE = int.from_bytes(PARQUET_BYTES[-8:-4], "little") + 8
CSV_BYTES = b"postcode,lon,lat\n" + b"".join(b"%d,1,\n" % n for n in range(50_000))
# Synthetic files, deliberately corrupted in the footer or header (unopenable) or in the data (unreadable).
UNOPENABLE_FILES = {
    "garbled footer.parquet": PARQUET_BYTES[:-FOOTER_SIZE]
    + b"\xff" * (FOOTER_SIZE - 8)
    + PARQUET_BYTES[-8:],
    "endless footer.parquet": PARQUET_BYTES[:-8] + b"\xff\xff\xff\xffPAR1",
    "not packed.csv.gz": CSV_BYTES,
    "cut off.csv.bz2": bz2.compress(CSV_BYTES)[:-100],
}
UNREADABLE_FILES = {
    "blank pages.parquet": PARQUET_BYTES[-FOOTER_SIZE:].rjust(
        len(PARQUET_BYTES), b"\0"
    ),
    "cut off.csv.gz": gzip.compress(CSV_BYTES)[:-100],
}


def get_postcode_report(
    spark, input_dir, file_name: str, content: bytes
) -> dict[str, tuple]:
    """Return the postcodes report for one valid file plus the given file, asserting another table is unaffected."""
    file_format = file_name.split(".")[1]
    (table_dir := input_dir / f"postcodes.{file_format}").mkdir()
    (table_dir / f"a.{file_format}").write_bytes(
        PARQUET_BYTES if file_format == "parquet" else CSV_BYTES
    )
    (table_dir / file_name).write_bytes(content)
    (input_dir / "off_grid_postcodes.csv").write_text("postcode\n5999\n")
    rows = rows_of(quality.validate_delivery(spark, str(input_dir)))
    assert rows[0] == ("off_grid_postcodes", "postcode", "ok", 1, 0, 0, 0)
    return {
        column: (status, row_count, nulls)
        for _, column, status, row_count, nulls, *_ in rows[1:]
    }


@pytest.mark.parametrize("name", UNOPENABLE_FILES | UNREADABLE_FILES)
def test_corrupt_file_reports_missing_columns_without_affecting_other_tables(
    spark, tmp_path, name
):
    report = get_postcode_report(
        spark, tmp_path, name, (UNOPENABLE_FILES | UNREADABLE_FILES)[name]
    )
    assert {report[column] for column in ("postcode", "lon", "lat")} == {
        ("missing", None, None)
    }


@pytest.mark.parametrize("name", UNOPENABLE_FILES)
def test_rejects_unopenable_file_by_file_or_directory_path(spark, tmp_path, name):
    (tmp_path / name).write_bytes(UNOPENABLE_FILES[name])
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(InputError, match=name.split()[1]):
            Inputs(spark, paths={"postcodes": path})["postcodes"]


def test_file_system_error_is_not_treated_as_corrupt_file(spark, tmp_path):
    (tmp_path / "postcodes.parquet").write_bytes(PARQUET_BYTES)
    with patch.object(
        file_system._HadoopReader, "readinto", side_effect=TimeoutError
    ), pytest.raises(TimeoutError):
        quality.validate_delivery(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            POSTCODES.append_column("LAT", POSTCODES["lon"]),
            {"lat": ("ok", 200, 200), "LAT": ("unknown", None, None)},
        ),
        (
            POSTCODES.append_column("lat", POSTCODES["lon"]),
            {"lat": ("missing", None, None)},
        ),
        (
            POSTCODES.set_column(3, "lat", pa.array(range(100), pa.timestamp("ns"))),
            {"lat": ("ok", 200, 100)},
        ),
    ],
)
def test_column_report_includes_columns_spark_would_reject(
    spark, tmp_path, rows, expected
):
    valid_columns = dict.fromkeys(("src_order", "postcode", "lon"), ("ok", 200, 0))
    assert (
        get_postcode_report(spark, tmp_path, "b.parquet", to_parquet_bytes(rows))
        == valid_columns | expected
    )


def test_rejects_parquet_with_duplicate_column(spark, tmp_path):
    pq.write_table(
        POSTCODES.append_column("lat", POSTCODES["lon"]), tmp_path / "postcodes.parquet"
    )
    with pytest.raises(InputError, match="repeated columns .'lat'"):
        Inputs(spark, tmp_path)["postcodes"]


def test_each_csv_file_is_parsed_and_validated_using_its_own_header(spark, tmp_path):
    (table_dir := tmp_path / "postcodes.csv").mkdir()
    (table_dir / "a.csv").write_text("postcode,lon,lat\n1,10,20\n")
    (table_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"\nLAT,lon,postcode\r\n21,11,2\r\n")
    )
    (table_dir / "c.csv").write_text("postcode,lon,lat\n3,12,\n")
    (table_dir / "d.csv").touch()
    assert collect_column(
        Inputs(spark, tmp_path)["postcodes"], "lat", by="src_order"
    ) == [20, 21, None]

    (table_dir / "e.csv").write_text("postcode,long,lat\n4,13,23\n")
    with pytest.raises(
        InputError,
        match="e.csv has the header.*unknown columns .'long'.; missing columns .'lon'",
    ):
        Inputs(spark, tmp_path)["postcodes"]
    assert rows_of(
        quality.validate_delivery(spark, str(tmp_path)),
        "column_name",
        "status",
        "row_count",
        "nulls",
    ) == [
        ("lat", "ok", 4, 1),
        ("lon", "missing", None, None),
        ("long", "unknown", None, None),
        ("postcode", "ok", 4, 0),
        ("src_order", "ok", 4, 0),
    ]


def test_builds_region_stores_from_split_files_after_interrupted_run(spark, tmp_path):
    duplicates = [(0, 1, 60, float(version)) for version in range(40)]
    sites = [(101, 1, "SA"), (101, 1, "VIC"), (102, 1, "SA"), (103, 1, "ACT")]
    tables = {
        **small_fleet.tables(),
        "readings": small_fleet.readings() + duplicates,
        "sites": sites,
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "inputs", tables))
    output_dir = str(tmp_path / "regions")
    with patch.object(regions, "commit", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        regions.build_region_stores(inputs, output_dir)
    stores = regions.build_region_stores(inputs, output_dir)

    assert (0, 39.0) in rows_of(stores["VIC"].snapshot.read(READINGS), "ts", "e")
    reports = Snapshot(spark, output_dir)
    assert rows_of(reports.read(regions.REGION_COUNTS)) == [
        ("SA", 86, 0, 40, 46),
        ("VIC", 64, 0, 40, 24),
    ]
    assert rows_of(reports.read(regions.READINGS_WITHOUT_REGION)) == [(250 - 46,)]
    with pytest.raises(StoreError, match="already holds"):
        regions.build_region_stores(inputs, output_dir)
