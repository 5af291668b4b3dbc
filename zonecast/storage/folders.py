"""A minimal wrapper around the Hadoop FileSystem API for direct file operations."""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a local, HDFS or object-store file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The path as an ``org.apache.hadoop.fs.Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The ``org.apache.hadoop.fs.FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """The folder's entries in ascending order; none if it does not exist."""
        return (
            self._relative(self.file_system.listStatus(self.hadoop_path), 1)
            if self.exists()
            else []
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        escaped_folder = Folder(
            self.spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        )
        statuses = self.file_system.globStatus((escaped_folder / pattern).hadoop_path)
        return self._relative(statuses, pattern.count("/") + 1) if statuses else []

    def _relative(self, statuses, depth: int) -> list[str]:
        # Concatenate the paths in the JVM; fetching each entry would cost a Py4J round trip per table version.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def uri_for_tasks(self) -> str:
        """Return the ``pyarrow.fs`` URI of an existing path, resolving mount tables and the default file system."""
        return re.sub(
            "^s3a:",
            "s3:",
            self.file_system.resolvePath(self.hadoop_path).toUri().toASCIIString(),
        )

    def create(self) -> Folder:
        """Create the folder and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_json(self, name: str) -> Any:
        """Read a small JSON file from the folder, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self.file_system.open(file.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_file = self / f"_{uuid.uuid4().hex}.tmp"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode() + b"\n"))
        finally:
            stream.close()
        temp_file.move_to(self / name)
