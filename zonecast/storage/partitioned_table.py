"""A Parquet table with atomic partition overwrites.

Writes behave like Spark's dynamic partition overwrite, except that Spark deletes the old folders
before moving the new ones in. Here, new partitions are written alongside the old ones and committed
together through a manifest. Readers load the current folders under one base path, which enables
partition discovery and both static and dynamic partition pruning.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from zonecast.functions.expressions import derive, text
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.versions import Version, VersionStore


@dataclass(frozen=True)
class PartitionLayout:
    """A table's name, schema and low-cardinality partition columns."""

    name: str
    schema: str
    partition_by: tuple[str, ...]


class PartitionedTable:
    """A stored table with one folder per partition. Assumes a single writer at a time."""

    def __init__(self, folder: Folder, layout: PartitionLayout):
        self.layout = layout
        self._data = folder / "data"
        self._versions = VersionStore(folder)

    def partitions(self) -> dict[str, str]:
        """The folder of each current partition, by a name such as ``model_name=ridge/split_name=val``."""
        return {
            name: (self._data / write_dir / name).path
            for name, write_dir in _get_manifest_partitions(
                self._versions.current()
            ).items()
        }

    def values(self) -> list[dict[str, str]]:
        """Return the current partition values as strings, without listing or opening data files."""
        return [
            _parse_partition_values(name)
            for name in _get_manifest_partitions(self._versions.current())
        ]

    def read(self) -> DataFrame:
        """Read the current rows, with support for partition pruning."""
        spark = self._data.spark
        partition_paths = self.partitions().values()
        if not partition_paths:
            return read_rows(spark, [], self.layout.schema)
        reader = spark.read.schema(f"{self.layout.schema}, write string").option(
            "basePath", self._data.path
        )
        return reader.parquet(*partition_paths).select(
            *StructType.fromDDL(self.layout.schema).names
        )

    def replace(self, rows: DataFrame, /, **static_values: str) -> None:
        """Atomically overwrite the partitions present in ``rows``, leaving the others unchanged.

        ``static_values`` sets partition columns to constants for all rows. Existing partitions that match
        these values are dropped even if ``rows`` has no data for them.
        """
        base = self._versions.current()
        write_dir = f"write={uuid.uuid4().hex}"
        output_df = derive(
            rows, **{column: text(value) for column, value in static_values.items()}
        )
        folder = self._data / write_dir
        partition_columns = self.layout.partition_by
        write_rows(
            output_df.to(StructType.fromDDL(self.layout.schema)),
            folder.path,
            partition_by=partition_columns,
        )
        written_partitions = dict.fromkeys(
            folder.matches("/".join(f"{column}=*" for column in partition_columns)),
            write_dir,
        )
        dropped_partitions = {
            name
            for name in _get_manifest_partitions(base)
            if static_values
            and static_values.items() <= _parse_partition_values(name).items()
        }
        retained_partitions = {
            name: existing_dir
            for name, existing_dir in _get_manifest_partitions(base).items()
            if name not in dropped_partitions
        }
        self._versions.publish_after(
            base,
            self._versions.next_number(),
            {"partitions": retained_partitions | written_partitions},
        )


def _get_manifest_partitions(version: Version | None) -> dict[str, str]:
    return version.manifest["partitions"] if version else {}


def _parse_partition_values(name: str) -> dict[str, str]:
    return dict(map(unquote, segment.split("=")) for segment in name.split("/"))
