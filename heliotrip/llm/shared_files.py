"""Share a large read-only value between all Python workers on a node through a memory-mapped file.

A broadcast variable is unpickled into every worker's memory. This module instead stores the value's NumPy and Arrow
buffers in one file, which each executor fetches once and its workers memory-map. The node therefore holds a single
copy and loads only the pages that are accessed.
"""

from __future__ import annotations

import mmap
import pickle
from collections.abc import Iterator, Sequence
from typing import Generic, TypeVar

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from heliotrip.sources.files import Location
from heliotrip.sources.scratch import new_scratch_path

T = TypeVar("T")

_ALIGNMENT = 64
_CHUNK_BYTES = 4 << 20


class SharedFile(Generic[T]):
    """A handle to a value stored in the cluster's shared folder, small enough to capture in a task closure."""

    def __init__(self, spark: SparkSession, value: T, label: str) -> None:
        buffers: list[pickle.PickleBuffer] = []
        self._outline = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        self._sizes = [len(buffer.raw()) for buffer in buffers]
        folder, _, self._name = new_scratch_path(spark, label).rpartition("/")
        Location(spark, folder).publish(self._name, _iter_padded_chunks(buffers))
        spark.sparkContext.addFile((Location(spark, folder) / self._name).uri())

    def mapped(self) -> T:
        """Return the value backed by a memory map of this node's local file, without reading or copying buffers."""
        with open(SparkFiles.get(self._name), "rb") as file:
            remaining = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        buffers = []
        for size in self._sizes:
            buffers.append(remaining[:size])
            remaining = remaining[size + _padding_size(size) :]
        return pickle.loads(self._outline, buffers=buffers)


def _padding_size(size: int) -> int:
    return _ALIGNMENT - size % _ALIGNMENT


def _iter_padded_chunks(buffers: Sequence[pickle.PickleBuffer]) -> Iterator[bytes]:
    for data in (buffer.raw() for buffer in buffers):
        yield from (
            bytes(data[offset : offset + _CHUNK_BYTES])
            for offset in range(0, len(data), _CHUNK_BYTES)
        )
        yield bytes(_padding_size(len(data)))
