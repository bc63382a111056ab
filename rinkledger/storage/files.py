"""File operations that DataFrame readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    name: str
    size: int


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this location matches the glob pattern."""
        return bool(self._fs.globStatus(self._child(pattern)))

    def size(self, name: str) -> int:
        """Return the total size of `name` in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def subfolders(self, name: str) -> list[str]:
        """List the immediate subdirectories of `name` as paths relative to this location."""
        if not self.contains(name):
            return []
        entries = self._fs.listStatus(self._child(name))
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def files(self, name: str) -> list[File]:
        """List the Parquet files directly inside `name`, with paths relative to this location and sizes in bytes."""
        entries = self._fs.listStatus(self._child(name))
        files = (
            File(f"{name}/{entry.getPath().getName()}", entry.getLen())
            for entry in entries
        )
        return sorted(file for file in files if file.name.endswith(".parquet"))

    def row_count(self, name: str) -> int:
        """Read the row count from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        file = parquet.util.HadoopInputFile.fromPath(
            self._child(name), self._fs.getConf()
        )
        reader = parquet.ParquetFileReader.open(file)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)
