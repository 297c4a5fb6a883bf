"""File utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self._spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's non-hidden entry names, sorted; empty if it does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_file = (
            HadoopPath(self._spark, self.path.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was written by another run")

    def new_temporary_folder(self) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"work-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._hadoop_path)
        self._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary_folder(self) -> Iterator[HadoopPath]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        temp_dir = self.new_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._system.cancelDeleteOnExit(temp_dir._hadoop_path)
            self._system.delete(temp_dir._hadoop_path, True)
