"""Helpers for paths and small JSON documents on any Hadoop file system configured for the session."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def holds(self, name: str) -> bool:
        """Return whether the relative path `name` exists under this directory."""
        return self.file_system.exists(self.hadoop_path.suffix(f"/{name}"))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subdir`, or an empty list if it does not exist.

        Names are fetched from the JVM as a single string to avoid a Py4J call per entry.
        """
        directory = self.hadoop_path.suffix(f"/{subdir}")
        if not self.file_system.exists(directory):
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(directory)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def move_to(self, target: Location) -> None:
        """Move this file or directory to `target`, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial write."""
        temp_path = self.hadoop_path.suffix(".draft")
        stream = self.file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self.file_system.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        file_context.rename(temp_path, self.hadoop_path, rename_options)


class Document:
    """A JSON object file of a few kilobytes, such as job state, a table schema or a quality report."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file = Location(spark, path)

    def read(self) -> dict[str, Any]:
        """Return the stored fields, or an empty dict if the document does not exist."""
        return json.loads(self._file.read_text()) if self._file.exists() else {}

    def write(self, fields: dict[str, Any]) -> None:
        self._file.write_text(json.dumps(fields, indent=2) + "\n")

    def update(self, **fields: Any) -> None:
        """Merge the given fields into the document, skipping the write if nothing changes."""
        existing = self.read()
        if {**existing, **fields} != existing:
            self.write({**existing, **fields})

    def forget(self, name: str) -> None:
        """Remove a field from the document."""
        self.write(
            {field: value for field, value in self.read().items() if field != name}
        )
