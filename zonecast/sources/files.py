"""Read the checksums, lines or full contents of the files under a folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.errors import MissingInputError
from zonecast.functions.expressions import derive, project
from zonecast.operators.sizing import shuffle_partitions
from zonecast.storage.folders import Folder

_FILE_METADATA_SCHEMA = (
    "file_name string, modified_at timestamp, bytes bigint, sha256 string"
)


class FileSet:
    """The files at or under ``path`` whose names match the glob ``pattern``. At least one file must match.

    Files are identified by ``file_name``, their path relative to the folder.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str):
        self._root = Folder(spark, str(path))
        if not self._root.exists():
            raise MissingInputError(f"{path} does not exist")
        self._options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        self._files = spark.read.format("binaryFile").load(
            self._root.path, **self._options
        )
        # Reuse Spark's file listing, which stays in the JVM. Unlike a scan, it includes zero-byte files.
        self._listing = self._files._jdf.inputFiles()
        if not len(self._listing):
            raise MissingInputError(f"no file in {path} matches {pattern}")
        file_system = self._root.file_system
        root = file_system.makeQualified(self._root.hadoop_path)
        self._folder = (
            root if file_system.getFileStatus(root).isDirectory() else root.getParent()
        )

    def checksums(self) -> DataFrame:
        """Return ``bytes`` and ``sha256`` for each file. Executors stream the files, so any size is supported."""
        return self._describe(self._names()).drop("modified_at")

    def contents(self) -> DataFrame:
        """Return ``modified_at`` and the binary ``content`` of each file. Intended for small files."""
        relative_path = self._relative("_metadata.file_path")
        files = project(
            self._files,
            "content",
            file_name=relative_path,
            modified_at="modificationTime",
        )
        empty_files = self._describe(
            self._names().join(files.select("file_name"), "file_name", "left_anti")
        )
        return files.unionByName(
            derive(empty_files.select("file_name", "modified_at"), content="X''")
        )

    def times(self) -> DataFrame:
        """Return ``modified_at`` for each file without reading its contents."""
        return self.contents().drop("content")

    def with_contents(self, selected_files: DataFrame) -> DataFrame:
        """Add the binary ``content`` of the small file named in each row. Executors open only these files."""
        uri = self._uri_for_tasks()

        def read_contents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
                for row_index, name in enumerate(batch["file_name"].to_pylist()):
                    with file_system.open_input_stream(
                        f"{folder}/{name}", compression=None
                    ) as stream:
                        yield batch.slice(row_index, 1).append_column(
                            "content", pa.array([stream.read()], pa.binary())
                        )

        repartitioned = selected_files.repartition(
            shuffle_partitions(selected_files.sparkSession)
        )
        return repartitioned.mapInArrow(
            read_contents, derive(selected_files, content="binary(NULL)").schema
        )

    def lines(self) -> DataFrame:
        """Return one row per ``line``, with the byte offset of its file split as ``split_start``."""
        return project(
            self._root.spark.read.format("text").load(
                self._root.path, lineSep="\n", **self._options
            ),
            file_name=self._relative("_metadata.file_path"),
            split_start="_metadata.file_block_start",
            line=r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)",
        )

    def _names(self) -> DataFrame:
        spark = self._root.spark
        uris = (
            getattr(spark._jvm, "scala.Predef").genericWrapArray(self._listing).toSeq()
        )
        uri_dataset = spark._jsparkSession.createDataset(
            uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        )
        return project(
            DataFrame(uri_dataset.toDF(), spark), file_name=self._relative("value")
        )

    def _uri_for_tasks(self) -> str:
        return Folder(self._root.spark, self._folder.toString()).uri_for_tasks()

    def _describe(self, file_names: DataFrame) -> DataFrame:
        spark = self._root.spark
        uri = self._uri_for_tasks()
        schema = to_arrow_schema(StructType.fromDDL(_FILE_METADATA_SCHEMA))

        def read_metadata(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (file_system, folder), rows = pyarrow.fs.FileSystem.from_uri(uri), []
                for name in batch["file_name"].to_pylist():
                    file_info = file_system.get_file_info(f"{folder}/{name}")
                    with file_system.open_input_stream(
                        file_info.path, compression=None
                    ) as stream:
                        digest = hashlib.file_digest(stream, "sha256").hexdigest()
                    rows.append(
                        dict(
                            zip(
                                schema.names,
                                (name, file_info.mtime, file_info.size, digest),
                            )
                        )
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

        return file_names.repartition(shuffle_partitions(spark)).mapInArrow(
            read_metadata, _FILE_METADATA_SCHEMA
        )

    def _relative(self, uri: str) -> str:
        path = f"url_decode(replace(regexp_replace({uri}, '^[^/]*:(//[^/]*)?', ''), '+', '%2B'))"
        return f"substr({path}, {len(self._folder.toUri().getPath().rstrip('/')) + 2})"
