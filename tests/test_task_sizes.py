"""Tests that task size stays bounded as meter data grows, even with coarse session partitioning settings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from heliotrip.queries import ingest
from heliotrip.queries.folders import load_delivery
from heliotrip.sources.scratch import materialise
from tests.rows import T0, make_input_df, session_options

NUM_ROWS = 40_000
COARSE_PARTITIONING_CONF = {
    "spark.heliotrip.taskBytes": str(64 << 10),
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("fleet")
    key_exprs = (
        f"timestamp_seconds({int(T0.timestamp())} + 60 * (id div 2000 + 1)) AS ts",
        "id % 2000 AS c_id",
        "60 AS d",
    )
    readings_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS src_order", *key_exprs, "rand(0) e", "2d v", "3d f"
    )
    readings_df.write.parquet(f"{path}/readings.parquet")
    make_input_df("circuits", [(1, 1, "pv_site", 1)]).write.parquet(
        f"{path}/circuits.parquet"
    )
    return str(path)


def test_resampling_large_delivery_bounds_rows_per_task(spark, folder):
    with session_options(COARSE_PARTITIONING_CONF):
        original_conf = spark.conf.getAll
        resampled_df = ingest.resample_readings(spark, folder)
        for name in (
            "files.maxPartitionBytes",
            "adaptive.advisoryPartitionSizeInBytes",
            "shuffle.partitions",
        ):
            assert spark.conf.getAll.get(f"spark.sql.{name}") == original_conf.get(
                f"spark.sql.{name}"
            )
    row_counts = [
        count for _, count in resampled_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < NUM_ROWS / 4


def test_materialising_large_delivery_bounds_rows_per_scan_task(spark, folder):
    with session_options(COARSE_PARTITIONING_CONF):
        scanned_df = (
            load_delivery(spark, folder)
            .inputs["readings"]
            .withColumn("task", spark_partition_id())
        )
        row_counts = [
            count
            for _, count in materialise(scanned_df, "readings")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < NUM_ROWS / 4
