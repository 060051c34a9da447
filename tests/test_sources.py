"""Tests for CSV I/O, delivered files, snapshots and scratch tables. All malformed input is synthetic."""

from __future__ import annotations

import math
from datetime import date
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor, lit

from heliotrip.errors import InputError, StoreError
from heliotrip.sources import scratch
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.schemas import READING_HEADER_ALIASES
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Draft, PartitionSpec, Snapshot, commit
from tests.rows import (
    make_input_df,
    rows_of,
    session_options,
    table,
    format_timestamp,
    collect_column,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    alphabet = ["", "a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\0", "é", "﻿"]
    strings = [
        None,
        "NA",
        "null",
        *{"".join(chars) for chars in product(alphabet, repeat=3)},
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, math.inf]
    df = table(
        "first string, number double, ts timestamp, day date, last string",
        [
            (text, numbers[n % 5], n * 7919, date(1, 2, 3), text)
            for n, text in enumerate(strings)
        ]
        + [()],
    )
    with commit(spark, tmp_path) as draft:
        draft.write("rows", df, "csv")
    assert rows_of(Snapshot(spark, tmp_path).read("rows")) == rows_of(df)


def test_csv_schema_is_applied_regardless_of_header_order_case_or_alias(
    spark, tmp_path
):
    header = "Energy,c_id,power,utc_tstamp,volts,f,d"
    lines = [
        header,
        f'1e2,7,9,"{format_timestamp(5)}", 240 ,NA,x',
        header,
        f"1,8,9,{format_timestamp(6)},,50,60",
    ]
    (tmp_path / "readings.csv").write_text("\r\n".join(lines))
    readings_df = Inputs(spark, tmp_path, headers={"volts": "v"})["readings"]
    assert [row[1:] for row in rows_of(readings_df)] == [
        (5, 7, None, 100.0, 240.0, None),
        (None,) * 6,
        (6, 8, 60, 1.0, None, 50.0),
    ]


def test_header_alias_applies_only_to_tables_with_target_column(spark, tmp_path):
    (tmp_path / "manufacturer_map.csv").write_text("sa,registry\nAcme,Acme \n")
    (tmp_path / "grid_frequency.csv").write_text("ts,SA\nnoon,50.1\n")
    inputs = Inputs(
        spark, tmp_path, headers={"sa": "source_name", "registry": "canonical_name"}
    )
    assert rows_of(inputs["manufacturer_map"], "source_name", "canonical_name") == [
        ("Acme", "Acme ")
    ]
    assert rows_of(inputs["grid_frequency"], "ts", "sa") == [("noon", 50.1)]


def test_csv_row_order_is_preserved_across_files_and_splits(spark, tmp_path):
    (csv_dir := tmp_path / "circuits.csv").mkdir()
    for name, ids in (("b.csv", range(100, 1500)), ("a.csv", range(100))):
        (csv_dir / name).write_text(
            "c_id,site_id,con_type,polarity\n" + "".join(f"{n},1,load,1\n" for n in ids)
        )
    with session_options(SMALL_SPLITS_CONF):
        assert collect_column(
            Inputs(spark, tmp_path)["circuits"], "c_id", by="src_order"
        ) == list(range(1500))


def test_many_files_are_numbered_by_name_without_single_partition_shuffle(
    spark, tmp_path
):
    for n in range(300):
        (tmp_path / f"{n:03d}.csv").write_text(
            f"c_id,site_id,con_type,polarity\n{n},1,load,1\n"
        )
    with patch.object(scratch, "_write_table", wraps=scratch._write_table) as write_spy:
        circuits_df = Inputs(spark, paths={"circuits": tmp_path})["circuits"]
    assert rows_of(circuits_df, "c_id", "src_order") == [
        (n, (n + 1) * 2**40 + 1) for n in range(300)
    ]
    dfs = [circuits_df, *(call.args[2] for call in write_spy.call_args_list)]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in dfs]
    assert any("Window" in plan for plan in plans) and not any(
        "SinglePartition" in plan for plan in plans
    )


@pytest.mark.parametrize(
    ("header", "fault"),
    [
        ("ts,c_id,d,e,volts,f", "unknown"),
        ("ts,c_id,d,e,v", "missing"),
        ("ts,c_id,d,e,energy,v,f", "repeated"),
    ],
)
def test_csv_input_with_invalid_header_is_rejected(spark, tmp_path, header, fault):
    (tmp_path / "readings.csv").write_text(f"{header}\n")
    with pytest.raises(InputError, match=f"{fault} columns"):
        Inputs(spark, tmp_path)["readings"]


def test_missing_and_unknown_input_tables(spark, tmp_path):
    assert Inputs(spark, tmp_path).get("sites") is None
    with pytest.raises(InputError, match="no input table 'sites'"):
        Inputs(spark, tmp_path)["sites"]
    with pytest.raises(InputError, match="unknown input tables"):
        Inputs(spark, paths={"sights": tmp_path})


def test_malformed_lines_and_rejected_files_are_reported():
    header = "ts,c_id,d,e,v,f"
    ts = format_timestamp(0)
    malformed_lines = [f"{ts},1", "soon,1,5,1,2,3", f"{ts},x,5,1,2,3"]
    lines = [header, f"{ts},1,5,1,2,3", "", header, *malformed_lines, f"{ts}, 2,?,,,"]
    files = [
        (1, "a", "\r\n".join(lines)),
        (2, "b", f"ts,c_id,d,e,volts,f\n{ts},1,5,1,2,3"),
        (3, "c", ""),
    ]
    reading_files = ReadingFiles.from_table(make_input_df("reading_files", files))
    assert rows_of(reading_files.readings()) == [
        (1, 2, 0, 1, 5, 1.0, 2.0, 3.0),
        (1, 8, 0, 2, 0, None, None, None),
    ]
    assert rows_of(reading_files.bad_lines(), "line_no", "fault") == [
        (5, "wrong number of fields"),
        (6, "bad time"),
        (7, "bad circuit id"),
    ]
    assert rows_of(reading_files.refused_files()) == [
        (2, "b", "ts,c_id,d,e,volts,f", "unknown column"),
        (3, "c", None, "empty"),
    ]
    aliased = ReadingFiles.from_table(
        make_input_df("reading_files", files[1:]),
        READING_HEADER_ALIASES | {"volts": "v"},
    )
    assert aliased.readings().count() == 1


def test_from_folder_matches_from_table(spark, data_root, tmp_path):
    contents = collect_column(
        Inputs(spark, data_root / "sf0.001")["reading_files"], "content", by="file_id"
    )
    files = [
        (n, f"{n:03d} late.csv", text)
        for n, text in enumerate(filter(None, contents), 1)
    ]
    for _, name, text in files:
        (tmp_path / name).write_bytes(text.encode())
    with session_options(SMALL_SPLITS_CONF):
        from_folder = ReadingFiles.from_folder(spark, str(tmp_path))
    from_table = ReadingFiles.from_table(make_input_df("reading_files", files))
    assert rows_of(from_folder.lines) == rows_of(from_table.lines)
    assert rows_of(from_folder.audit()) == rows_of(from_table.audit())


def test_from_folder_reports_empty_file(spark, tmp_path):
    (tmp_path / "no lines.csv").touch()
    (tmp_path / "50% ü header.csv").write_text("ts,c_id,d,e,v,f")
    rejected_df = ReadingFiles.from_folder(spark, str(tmp_path)).refused_files()
    assert rows_of(rejected_df) == [
        (None, f"file:{tmp_path}/no%20lines.csv", None, "empty")
    ]


def make_int_df(*values: int):
    return table("n int", [(value,) for value in values])


def test_interrupted_commit_leaves_tables_unchanged(spark, tmp_path):
    with commit(spark, tmp_path) as draft:
        draft.write_all({"a": make_int_df(1), "b": make_int_df(1)})
    with pytest.raises(KeyboardInterrupt), commit(spark, tmp_path) as draft:
        draft.write("a", make_int_df(2))
        assert rows_of(draft.read("a")) == [(2,)]
        raise KeyboardInterrupt
    assert rows_of(Snapshot(spark, tmp_path).read("a")) == [(1,)]


def test_overwrites_only_listed_partitions_including_those_without_new_rows(
    spark, tmp_path
):
    partition_expr = floor(col("n") / 10)
    with commit(spark, tmp_path) as draft:
        draft.write(
            "a", make_int_df(10, 20, 30), parts=PartitionSpec("ten", partition_expr)
        )
    before = Snapshot(spark, tmp_path)
    with commit(spark, tmp_path) as draft:
        draft.write(
            "a", make_int_df(21), parts=PartitionSpec("ten", partition_expr, [2, 3])
        )
    after = Snapshot(spark, tmp_path)
    assert rows_of(after.read("a")) == [(10,), (21,)]
    assert rows_of(after.read("a", [3])) == []
    assert rows_of(before.read("a")) == [(10,), (20,), (30,)]
    assert after.superseded() == before.folders("a", [2, 3])
    with pytest.raises(StoreError, match="other parts"), commit(
        spark, tmp_path
    ) as draft:
        draft.write(
            "a",
            make_int_df(22).withColumn("extra", lit(1)),
            parts=PartitionSpec("ten", partition_expr, [2]),
        )


def test_second_concurrent_writer_fails_to_publish(spark, tmp_path):
    slow_writer = Draft(spark, tmp_path)
    fast_writer = Draft(spark, tmp_path)
    fast_writer.notes["by"] = "fast"
    fast_writer.publish()
    with pytest.raises(StoreError, match="another job"):
        slow_writer.publish()
    assert Snapshot(spark, tmp_path).notes == {"by": "fast"}


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialise(session.range(3), "test").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
