"""End-to-end CLI tests, from CSV ingestion to fleet loss estimates."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliotrip.cli import main
from heliotrip.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMN
from heliotrip.sources.snapshots import Snapshot
from tests import small_fleet
from tests.rows import rows_of, format_timestamp
from tests.sql_check import assert_same_table


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> Path:
    """Write the small fleet as CSV files, with an analyst edit that excludes a disconnected circuit from the cohort."""
    csv_dir = tmp_path_factory.mktemp("csv")
    tables = {
        **small_fleet.tables(),
        "analyst_edits": [(1, "circuits_cleaned", None, 11, None, "con_type", "load")],
    }
    for name, rows in tables.items():
        columns = {
            column: dtype
            for column, dtype in INPUT_SCHEMAS[name].items()
            if column != ORDER_COLUMN
        }
        with open(csv_dir / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            for row in rows:
                values = zip(columns.items(), row)
                writer.writerow(
                    {
                        column: (
                            format_timestamp(value) if dtype == "timestamp" else value
                        )
                        for (column, dtype), value in values
                    }
                )
    return csv_dir


def run_cli(*arguments: object) -> None:
    assert main([str(argument) for argument in arguments]) == 0


def test_pipeline_computes_fleet_loss_from_csv_files(
    spark, delivered, tmp_path, capsys
):
    store_dir, results_dir, late_dir, settings_path = (
        tmp_path / name for name in ("store", "results", "late", "settings.json")
    )
    late_dir.mkdir()
    (late_dir / "gap.csv").write_text(
        f"ts,c_id,d,e,volts,f\n{format_timestamp(120)},8,60,0,240,50\n"
    )
    settings_path.write_text('{"fleet": {"min_sample": 5}}')

    run_cli("build", "--inputs", delivered, "--store", store_dir, "--repair")
    run_cli(
        "ingest-files",
        "--files",
        late_dir,
        "--header",
        "volts=v",
        "--store",
        store_dir,
        "--output",
        tmp_path / "typed",
    )
    run_cli("clean", "--store", store_dir)
    run_cli("edit", "--inputs", delivered, "--store", store_dir)
    run_cli(
        "analyse", "--inputs", delivered, "--store", store_dir, "--output", results_dir
    )
    run_cli(
        "fleet-loss",
        "--inputs",
        delivered,
        "--saved",
        results_dir,
        "--output",
        results_dir,
        "--settings",
        settings_path,
    )

    snapshot = Snapshot(spark, results_dir)
    losses_df = snapshot.read("loss_by_manufacturer").where("sample_size > 0")
    assert rows_of(
        losses_df, "manufacturer", "disconnections", "predicted_kw_loss"
    ) == [("Even", 3, 0), ("Odd", 1, 200)]
    assert snapshot.folders("loss_by_standard")[0] in capsys.readouterr().out


def test_load_shedding_accepts_region_and_local_time(spark, delivered, tmp_path):
    event_args = (
        "--region",
        "SA",
        "--t0",
        "2022-01-15T10:01:00+10:00",
        "--pre-seconds",
        60,
        "--post-seconds",
        60,
    )
    run_cli("load-shedding", "--inputs", delivered, "--output", tmp_path, *event_args)
    statuses_df = Snapshot(spark, tmp_path).read("load_shedding")
    assert rows_of(statuses_df.where("ufls_status = 'UFLS Dropout'"), "c_id") == [(8,)]


def test_split_partitions_readings_by_state(spark, delivered, tmp_path):
    sites_path = tmp_path / "sites.csv"
    sites_path.write_text(
        ",".join(list(INPUT_SCHEMAS["sites"])[1:]) + "\n101,1,SA\n101,1,N/A\n102,1,SA\n"
    )
    run_cli(
        "split",
        "--inputs",
        delivered,
        "--table",
        f"sites={sites_path}",
        "--output",
        tmp_path / "states",
    )
    snapshot = Snapshot(spark, tmp_path / "states")
    assert rows_of(snapshot.read("readings", ["SA"]).groupBy("c_id").count()) == [
        (1, 24),
        (2, 22),
    ]
    counts = {
        state: snapshot.read("readings", [state]).count()
        for state in snapshot.parts("readings")
    }
    assert counts == {"N/A": 24, "SA": 46}
    assert rows_of(snapshot.read("circuits_without_state")) == [
        (c_id,) for c_id in range(3, 13)
    ]


def test_invalid_input_logs_error_instead_of_raising(tmp_path, caplog):
    assert main(["clean", "--store", str(tmp_path)]) == 1
    assert "has no table 'readings'" in caplog.text


def test_fill_registry_is_idempotent(spark, delivered, tmp_path, capsys):
    run_cli(
        "fill-registry", "--by", "size", "--inputs", delivered, "--output", tmp_path
    )
    first_snapshot = Snapshot(spark, tmp_path)
    (registry_dir,) = first_snapshot.folders("daily_registry")
    run_cli(
        "fill-registry",
        "--by",
        "size",
        "--table",
        f"registry_by_size={registry_dir}",
        "--output",
        tmp_path,
    )
    assert_same_table(
        Snapshot(spark, tmp_path).read("daily_registry"),
        first_snapshot.read("daily_registry"),
    )
    run_cli("tables", tmp_path)
    assert f"(superseded)\n  {registry_dir}\n" in capsys.readouterr().out


def test_query_command_writes_result_table(spark, delivered, tmp_path):
    run_cli("query", "ingest_postcodes", "--inputs", delivered, "--output", tmp_path)
    assert (
        rows_of(Snapshot(spark, tmp_path).read("ingest_postcodes"))
        == small_fleet.tables()["postcodes"]
    )
