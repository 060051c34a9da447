"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory, accessed with the same Hadoop configuration as the session's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, so that the path resolves consistently across machines and libraries."""
        return self._system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those that Spark treats as hidden."""
        entries = self._system.listStatus(self._hadoop_path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def first_name(self) -> str:
        """Return the name of the file, or of an arbitrary non-hidden directory entry, without a full listing."""
        entries = self._system.listStatusIterator(self._hadoop_path)
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(
                _HIDDEN_PREFIXES
            ):
                return name
        return ""

    def last_matching(self, pattern: str) -> Location | None:
        """Return the last directory entry that matches a glob pattern, or None if there is no match."""
        matches = self._system.globStatus((self / pattern)._hadoop_path)
        return self / matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def open(self) -> io.BufferedReader:
        """Open the file as a seekable binary stream."""
        return io.BufferedReader(
            _HadoopReader(self._system.open(self._hadoop_path), self.size())
        )

    def publish(self, name: str, content: bytes | Iterable[bytes]) -> None:
        """Write a temporary file in the directory and rename it to `name`, so readers never see a partial write."""
        temp_file = self / f".{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            for chunk in [content] if isinstance(content, bytes) else content:
                stream.write(chunk)
        finally:
            stream.close()
        if target.exists() or not self._system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._hadoop_path)
        self._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory. Only that subdirectory is deleted when the context exits."""
        temp_dir = self.new_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._hadoop_path, True)


class _HadoopReader(io.RawIOBase):
    """Adapter that exposes an open Hadoop input stream as a Python file object."""

    def __init__(self, stream: JavaObject, size: int) -> None:
        self._stream, self._size = stream, size

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._stream.getPos(),
                io.SEEK_END: self._size,
            }[whence]
        )
        self._stream.seek(position)
        return position

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()
