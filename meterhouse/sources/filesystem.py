"""File operations on any filesystem Spark supports (HDFS, object stores, local disk).

PySpark has no filesystem API, so all calls to the Hadoop FileSystem API are isolated here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("\\*?[]{}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return a Parquet file's schema as a string, reading only the footer."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return footer.getFileMetaData().getSchema().getFields().toString()


class Folder:
    """A folder that may not exist yet. All file names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._make_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._store.exists(self._make_path(self / name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._store.getContentSummary(self._make_path(self / name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._store.globStatus(
            self._make_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in matches or ())
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._make_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        self.create_bytes(name, content.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._store.rename(
            temp_path, self._make_path(self / name)
        ):
            raise FileExistsError(f"{self / name} was created by another writer")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on context exit."""
        path = self / f"{prefix}-{uuid.uuid4().hex}"
        self._store.mkdirs(self._make_path(path))
        try:
            yield path
        finally:
            self._store.delete(self._make_path(path), True)
