"""Workspace directory where jobs store tables, DataFrames, models, reports and the run log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.errors import MissingInputError
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.keyed_table import KeyedTable, TableLayout
from zonecast.storage.partitioned_table import PartitionedTable, PartitionLayout
from zonecast.storage.run_log import RunLog
from zonecast.storage.scratch import new_scratch_folder
from zonecast.storage.versions import MANIFEST_FILE, Version, VersionStore

_INPUTS_FILE = "_inputs.json"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """One published version of a named output."""

    version: Version

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Output:
        """Load the version at ``path``, or the current version if ``path`` is the output's root folder."""
        folder = Folder(spark, str(path).rstrip("/"))
        name = folder.path.rpartition("/")[2]
        manifest = folder.read_json(MANIFEST_FILE)
        version_number = int(name) if name.isdigit() else 0
        version = (
            Version(version_number, folder, manifest)
            if manifest
            else VersionStore(folder).current()
        )
        if version is None:
            raise MissingInputError(f"nothing has been saved at {path}")
        return cls(version)

    @property
    def path(self) -> str:
        """The path of the folder containing this version's files."""
        return self.version.folder.path

    @property
    def figures(self) -> dict[str, Any]:
        """The metrics recorded in the manifest."""
        return self.version.manifest["figures"]

    @property
    def file_format(self) -> str | None:
        """The data file format, or ``None`` for a metrics-only output."""
        return self.version.manifest.get("format")

    @cached_property
    def rows(self) -> DataFrame:
        """The output as a DataFrame, read with the schema recorded in the manifest."""
        return self.read(StructType.fromJson(self.version.manifest["schema"]))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the output with the given schema."""
        return read_rows(
            self.version.folder.spark, [self.path], schema, self.file_format
        )


@dataclass(frozen=True)
class Run:
    """Checkpointed progress of a multi-stage job."""

    folder: Folder

    def stage(self, name: str, func: Callable[[], Any]) -> Any:
        """Call ``func`` and checkpoint its JSON-serializable result, or reuse the result already saved by this run."""
        checkpoint = self.folder.read_json(f"{name}.json")
        if checkpoint is None:
            checkpoint = {"result": func()}
            self.folder.write_json(f"{name}.json", checkpoint)
        return checkpoint["result"]

    def once(self, name: str, func: Callable[[], Any]) -> None:
        """Like :meth:`stage`, but call ``func`` only for its side effects and discard the result."""
        if self.folder.read_json(f"{name}.json") is None:
            func()
            self.folder.write_json(f"{name}.json", {})


class Workspace:
    """Named outputs under one root. Replacing an output publishes a new version and retains the earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, str(path))
        self.run_log = RunLog(self.root / "run_log")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create a scratch workspace in the shared checkpoint folder."""
        return cls(spark, new_scratch_folder(spark).path)

    def table(self, layout: TableLayout) -> KeyedTable:
        """Return the keyed table for ``layout``, which is empty until the first write."""
        return KeyedTable(self.root / "tables" / layout.name, layout)

    def partitioned(self, layout: PartitionLayout) -> PartitionedTable:
        """Return the partitioned table for ``layout``, which is empty until the first write."""
        return PartitionedTable(self.root / "tables" / layout.name, layout)

    def save(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        /,
        facts: Mapping | None = None,
        **figures: str,
    ) -> Output:
        """Replace an output with ``rows``, recording the row count, SQL aggregates ``figures`` and literal ``facts``."""

        def write_version(folder: Folder) -> dict[str, Any]:
            metrics = write_rows(
                rows, folder.path, file_format, rows_written="count(*)", **figures
            )
            return {
                "format": file_format,
                "schema": rows.schema.jsonValue(),
                "figures": {**metrics, **(facts or {})},
            }

        return self.save_by(name, write_version)

    def save_by(
        self, name: str, write_func: Callable[[Folder], dict[str, Any]]
    ) -> Output:
        """Publish a new version written by ``write_func``, which must return a manifest containing ``figures``."""
        version_store = VersionStore(self.root / name)
        version_number = version_store.next_number()
        output = Output(
            version_store.publish(
                version_number, write_func(version_store.folder(version_number))
            )
        )
        _logger.info("wrote %s %s", output.path, output.figures)
        return output

    def report(
        self, name: str, rows: DataFrame, file_format: str = "json", /, **figures: str
    ) -> Output:
        """Publish a new version of a report table."""
        return self.save(f"reports/{name}", rows, file_format, **figures)

    def report_figures(self, name: str, figures: dict[str, Any]) -> Output:
        """Publish a new version of a metrics-only report."""
        return self.save_by(f"reports/{name}", lambda _: {"figures": figures})

    def versions(self, name: str) -> Iterator[Output]:
        """Iterate over all versions of an output, newest first."""
        return map(Output, VersionStore(self.root / name).published())

    def find(self, name: str) -> Output | None:
        """Return the current version of an output, or ``None`` if it does not exist."""
        return next(self.versions(name), None)

    def load(self, name: str) -> Output:
        """Return the current version of an output, raising ``MissingInputError`` if it does not exist."""
        output = self.find(name)
        if output is None:
            raise MissingInputError(f"{name} has not been written to {self.root.path}")
        return output

    def outputs(self, group: str) -> list[Output]:
        """Return the current version of every ``<group>/<name>`` output, sorted by name."""
        versions = (
            VersionStore(self.root / group / name).current()
            for name in (self.root / group).names()
        )
        return [Output(version) for version in versions if version]

    def output_paths(self, group: str) -> list[str]:
        """Return the paths of :meth:`outputs` using a single glob, without reading any manifests."""
        split_paths = (
            path.split("/")
            for path in (self.root / group).matches(f"*/*/{MANIFEST_FILE}")
        )
        current_versions = {
            name: version_number for name, version_number, _ in split_paths
        }
        return [
            (self.root / group / name / version_number).path
            for name, version_number in current_versions.items()
        ]

    @contextmanager
    def resumable(self, name: str, inputs: str = "") -> Iterator[Run]:
        """Resume the last run of this name if it was interrupted and had the same ``inputs``, or start a new run."""
        run_store = VersionStore(self.root / "runs" / name)
        run_number = run_store.next_number() - 1
        last_run_folder = run_store.folder(run_number)
        if (
            last_run_folder.read_json(_INPUTS_FILE) != inputs
            or (last_run_folder / MANIFEST_FILE).exists()
        ):
            run_number += 1
            run_store.folder(run_number).write_json(_INPUTS_FILE, inputs)
        yield Run(run_store.folder(run_number))
        run_store.publish(run_number, {})
