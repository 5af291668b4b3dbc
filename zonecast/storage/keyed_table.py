"""Upserts into a keyed Parquet table.

A table is divided into logical partitions called slices, such as UTC days. An upsert joins its batch
with the affected slices and rewrites only those as a new version. The version's manifest maps each
slice to its folder, so the cost of a refresh does not grow with the retained history.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import derive, project, struct_of
from zonecast.functions.parsing import to_json_string
from zonecast.operators.upsert import OUTCOME_COL, MergeRule, upsert
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.scratch import staged
from zonecast.storage.versions import Version, VersionStore

# Minimum row count for writing a version with a subfolder per slice. Smaller writes would produce tiny files.
PARTITIONED_ROWS = 50_000_000

_EMPTY_MANIFEST = {"slices": {}, "rows": 0, "batch_id": -1}


@dataclass(frozen=True)
class TableLayout:
    """A table's name, column types, key columns, and the integer expression that maps a key to its slice.

    ``origins`` are provenance columns that record the source of a row's values. Every writer merges
    them like regular columns, but they are hidden from readers.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ("zone_id", "ts")
    slice_by: str = epoch_day("ts")
    origins: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class UpsertResult:
    """Row counts and version of an upsert. ``version`` is None if the batch was empty and nothing was written."""

    attempted: int
    inserted: int
    table_rows: int
    version: int | None

    def summary(self) -> dict[str, Any]:
        """Return the row counts and message for the run log."""
        counts = {
            "attempted": self.attempted,
            "inserted": self.inserted,
            "table_rows": self.table_rows,
        }
        return {**counts, "message": f"{self.attempted} rows upserted"}


class KeyedTable:
    """A stored table with one row per key. Assumes a single writer at a time."""

    def __init__(self, folder: Folder, layout: TableLayout):
        self.layout = layout
        self._root = folder
        self._versions = VersionStore(folder)

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._versions.current() is not None

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        return batch_id <= _manifest(self._versions.current())["batch_id"]

    def version(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        current = self._versions.current()
        return current.number if current else 0

    def slices(self, after: int = 0) -> list[int]:
        """List the non-empty slices, optionally only those written after the given version."""
        locations = _manifest(self._versions.current())["slices"]
        return [
            int(slice_id)
            for slice_id, location in locations.items()
            if location["version"] > after
        ]

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given slices."""
        return project(
            self._read_slices(self._versions.current(), slices), *self.layout.columns
        )

    def read_outcomes(self, last: UpsertResult) -> DataFrame:
        """Read the current rows, each with its ``outcome`` from the last upsert."""
        outcome_expr = f"IF(_version = {last.version or 0}, {OUTCOME_COL}, 'kept')"
        return project(
            self._read_slices(self._versions.current(), None),
            *self.layout.columns,
            **{OUTCOME_COL: outcome_expr},
        )

    def written_by(self, *results: UpsertResult) -> DataFrame:
        """Read the rows inserted or merged by each upsert, as of its version. ``inserted`` flags new keys."""
        df = self._scan(
            {
                VersionStore.name(result.version)
                for result in results
                if result.version is not None
            }
        )
        return project(
            df.where(f"{OUTCOME_COL} != 'kept'"),
            *self.layout.columns,
            inserted=f"{OUTCOME_COL} = 'inserted'",
        )

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table from rows that are unique by key. No-op if the table already exists."""
        if not self.exists():
            self._commit(
                None,
                project(rows, *self.layout.columns, **{OUTCOME_COL: "'inserted'"}),
                rows.count(),
                None,
            )

    def upsert(
        self,
        batch_df: DataFrame,
        rules: Mapping[str, MergeRule] | None = None,
        batch_id: int | None = None,
    ) -> UpsertResult:
        """Merge a batch atomically; see :func:`~zonecast.operators.upsert.upsert`.

        A batch with duplicate keys raises :class:`~zonecast.errors.DataQualityError` and leaves the table unchanged.
        ``batch_id`` is committed together with the rows, for use by :meth:`has_applied`.
        """
        with staged(
            batch_df, slices=f"collect_set({self.layout.slice_by})", size="count(*)"
        ) as (staged_df, metrics):
            return self.upsert_measured(
                staged_df, metrics["slices"], metrics["size"], rules, batch_id
            )

    def upsert_measured(
        self,
        batch_df: DataFrame,
        slices: Collection[int],
        size: int,
        rules: Mapping[str, MergeRule] | None = None,
        batch_id: int | None = None,
    ) -> UpsertResult:
        """Merge like :meth:`upsert`, but in a single pass, given the batch's slices and approximate row count."""
        base = self._versions.current()
        manifest = _manifest(base)
        if not slices:
            return UpsertResult(0, 0, manifest["rows"], None)
        existing_df = project(
            self._read_slices(base, slices), *self.layout.columns, *self.layout.origins
        )
        existing_row_estimate = (
            manifest["rows"] * len(slices) // max(len(slices), len(manifest["slices"]))
        )
        return self._commit(
            base,
            upsert(existing_df, batch_df, self.layout.keys, rules),
            size + existing_row_estimate,
            batch_id,
        )

    def upsert_parts(
        self, batch_df: DataFrame, parts: DataFrame, slices: Collection[int]
    ) -> UpsertResult:
        """Upsert a batch that fully replaces the given ``parts`` of its slices, such as specific zone-days.

        A part is identified by a subset of the key columns and its ``slice``. The batch must contain every existing
        and new key in those parts exactly once, with new keys flagged as ``inserted``. This avoids shuffling either
        the batch or the rows it replaces. The version has no subfolders regardless of size; its files are sorted by
        slice, so readers can skip data using the Parquet index.
        """
        base = self._versions.current()
        if not slices:
            return UpsertResult(0, 0, _manifest(base)["rows"], None)
        existing_df, parts = self._read_slices(base, slices), parts.withColumnRenamed(
            "slice", "_slice"
        )
        output_df = project(
            batch_df,
            *self.layout.columns,
            **{OUTCOME_COL: "IF(inserted, 'inserted', 'merged')"},
        )
        unchanged_parts_df = (
            existing_df.select(parts.columns)
            .distinct()
            .join(parts, parts.columns, "left_anti")
        )
        with staged(unchanged_parts_df, size="count(*)") as (staged_parts_df, metrics):
            if metrics["size"]:
                unchanged_df = existing_df.join(
                    staged_parts_df,
                    [
                        existing_df[name].eqNullSafe(staged_parts_df[name])
                        for name in parts.columns
                    ],
                    "semi",
                )
                unchanged_df = project(
                    unchanged_df,
                    *self.layout.columns,
                    *self.layout.origins,
                    **{OUTCOME_COL: "'kept'"},
                )
                output_df = output_df.unionByName(
                    unchanged_df, allowMissingColumns=True
                )
            return self._commit(base, output_df, 0, None)

    def obsolete_folders(self) -> list[str]:
        """List older version folders that the current manifest does not reference, for retention cleanup."""
        current = self._versions.current()
        if current is None:
            return []
        referenced_versions = {
            location["version"] for location in current.manifest["slices"].values()
        }
        older_versions = (
            number for number in self._versions.numbers() if number < current.number
        )
        return [
            self._versions.folder(number).path
            for number in older_versions
            if number not in referenced_versions
        ]

    def _commit(
        self, base: Version | None, rows: DataFrame, size: int, batch_id: int | None
    ) -> UpsertResult:
        base_manifest = _manifest(base)
        version_number = self._versions.next_number()
        version_dir = VersionStore.name(version_number)
        is_partitioned = size >= PARTITIONED_ROWS
        rows = derive(
            rows,
            _slice=f"CAST({self.layout.slice_by} AS INT)",
            _version=str(version_number),
        )
        if is_partitioned:
            rows = derive(rows, slice="_slice").hint("rebalance", "slice")
        metrics = write_rows(
            rows.sortWithinPartitions(
                "slice" if is_partitioned else "_slice", *self.layout.keys
            ),
            (self._root / version_dir).path,
            partition_by=["slice"] if is_partitioned else [],
            slices="collect_set(_slice)",
            attempted=f"count_if({OUTCOME_COL} != 'kept')",
            inserted=f"count_if({OUTCOME_COL} = 'inserted')",
            repeated_key=f"min(IF({OUTCOME_COL} = 'repeated', {to_json_string(struct_of(*self.layout.keys))}, NULL))",
        )
        if metrics["repeated_key"]:
            raise DataQualityError(
                f"a batch for {self.layout.name} holds {metrics['repeated_key']} more than once"
            )
        written_slices = {
            str(slice_id): {
                "version": version_number,
                "folder": (
                    f"{version_dir}/slice={slice_id}" if is_partitioned else version_dir
                ),
            }
            for slice_id in metrics["slices"]
        }
        manifest = {
            "slices": base_manifest["slices"] | written_slices,
            "rows": base_manifest["rows"] + metrics["inserted"],
            "batch_id": base_manifest["batch_id"] if batch_id is None else batch_id,
        }
        self._versions.publish_after(base, version_number, manifest)
        return UpsertResult(
            metrics["attempted"], metrics["inserted"], manifest["rows"], version_number
        )

    def _read_slices(
        self, state: Version | None, slices: Collection[int] | None
    ) -> DataFrame:
        locations = {
            int(slice_id): location
            for slice_id, location in _manifest(state)["slices"].items()
        }
        if slices is not None:
            locations = {
                slice_id: locations[slice_id]
                for slice_id in slices
                if slice_id in locations
            }
        df = self._scan({location["folder"] for location in locations.values()})
        if not locations:
            return df
        # The first predicate is pushed down to Parquet; the second excludes rows rewritten by a later version.
        slice_ids = ", ".join(map(str, locations))
        live_slice_versions = ", ".join(
            f"{(location['version'] << 32) + slice_id}L"
            for slice_id, location in locations.items()
        )
        return df.where(
            f"_slice IN ({slice_ids}) AND _version * {1 << 32}L + _slice IN ({live_slice_versions})"
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        columns = {
            **self.layout.columns,
            **self.layout.origins,
            OUTCOME_COL: "string",
            "_slice": "int",
            "_version": "int",
        }
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return read_rows(
            self._root.spark,
            [(self._root / folder).path for folder in sorted(folders)],
            schema,
        )


def _manifest(version: Version | None) -> dict[str, Any]:
    return version.manifest if version else _EMPTY_MANIFEST
