"""Run vectorised code in Spark tasks on bounded slices, so that memory use is independent of partition size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from heliotrip.llm.arrays import get_lengths, lengths_to_offsets
from heliotrip.sources.files import Location
from heliotrip.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# Spark's default batch limit is 64 MB, and both the JVM and each Python worker buffer several times that.
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_initialised_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this library to be installed on the executors."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to its arguments in slices sized by the first argument."""
    _prepare_session(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        slices = _iter_slices(get_lengths(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply, return_type)


def rebatch(
    batches: Batches, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each with the row at which `column` reaches `limit` bytes or values."""
    pending: list[pa.RecordBatch] = []
    remaining = limit
    for batch in batches:
        offsets = lengths_to_offsets(get_lengths(batch[column]) + 1)
        start = 0
        while (end := int(np.searchsorted(offsets, offsets[start] + remaining))) <= len(
            batch
        ):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining, start = [], limit, end
        if start < len(batch):
            # Copy the remainder so that it does not keep the whole batch in memory.
            pending.append(pa.concat_batches([batch[start:]]))
            remaining -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def _iter_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    offsets = lengths_to_offsets(lengths + 1)
    start = 0
    while start < len(lengths):
        end = int(np.searchsorted(offsets, offsets[start] + limit))
        yield slice(start, end)
        start = end


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship this library to executors once per application."""
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _initialised_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(resources.files("heliotrip"), "heliotrip"):
            archive.writestr(name, source)
    directory, _, name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    Location(spark, directory).publish(name, buffer.getvalue())
    sc.addPyFile((Location(spark, directory) / name).uri())
    _initialised_app_ids.add(sc.applicationId)


def _sources(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
