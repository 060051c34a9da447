"""Materialise intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from heliotrip.errors import SettingsError
from heliotrip.session import (
    bounded_tasks,
    use_microsecond_timestamps,
    eager_shuffle_cleanup,
)
from heliotrip.sources.files import Location

Materialise = Callable[[DataFrame, str], DataFrame]

_app_scratch_dirs: dict[tuple[str, str], str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, whose contents last until the application ends."""
    return _make_unique_path(_get_app_scratch_dir(spark), label)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, so a plan can reuse them without recomputation.

    Unlike a cache, the table survives executor loss, supports column pruning and predicate pushdown
    for each reader, and gives the optimiser accurate size statistics.
    """
    with bounded_tasks(rows):
        return _write_table(
            _get_app_scratch_dir(rows.sparkSession), "snappy", rows, label
        )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materialise]:
    """Yield a `materialise` function for large tables, which are zstd-compressed and deleted on exit."""
    with Location(spark, _get_app_scratch_dir(spark)).working_folder(
        label
    ) as folder, eager_shuffle_cleanup(spark):
        yield partial(_write_table, folder.path, "zstd")


def _write_table(
    folder: str, compression: str, rows: DataFrame, label: str
) -> DataFrame:
    spark = rows.sparkSession
    path = _make_unique_path(folder, label)
    with use_microsecond_timestamps(spark):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _make_unique_path(folder: str, label: str) -> str:
    return f"{folder}/{label}-{uuid.uuid4().hex}"


def _get_app_scratch_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    cache_key = (context.applicationId, checkpoint_dir or _get_local_temp_dir(context))
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = (
            Location(spark, cache_key[1]).new_temporary_folder("heliotrip").path
        )
    return _app_scratch_dirs[cache_key]


def _get_local_temp_dir(context: SparkContext) -> str:
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
