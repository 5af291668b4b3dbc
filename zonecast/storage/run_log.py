"""An append-only log with one row per executed step."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.versions import VersionStore

SCHEMA = (
    "run_ts timestamp, step_name string, step_no int, workflow_name string, status string, message string,"
    " error_text string, attempted bigint, inserted bigint, table_rows bigint, run_id bigint"
)

_logger = logging.getLogger(__name__)


class RunLog:
    """A run log written without Spark jobs, so failures are recorded even when jobs cannot run.

    Each row is a small file in a daily folder. :meth:`compact` merges the files of past days to speed up reads.
    """

    def __init__(self, folder: Folder):
        self._days = folder / "days"
        self._compacted = VersionStore(folder / "compacted")

    @contextmanager
    def step(
        self,
        workflow_name: str,
        step_name: str,
        step_no: int,
        run_ts: datetime | None = None,
    ) -> Iterator[dict[str, Any]]:
        """Log the block as a success, or as a failure with its error. Callers may add counts to the yielded entry."""
        started_at = datetime.now(UTC)
        entry = {
            "run_id": int(started_at.timestamp() * 1_000_000),
            "run_ts": (run_ts or started_at).isoformat(timespec="microseconds"),
            "workflow_name": workflow_name,
            "step_name": step_name,
            "step_no": step_no,
        }
        try:
            yield entry
            entry["status"] = "success"
        except BaseException as error:
            entry.update(
                status="failure", error_text=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            day_folder = self._days / datetime.now(UTC).date().isoformat()
            day_folder.write_json(
                f"{entry['run_id']}-{uuid.uuid4().hex[:8]}.json", entry
            )
            _logger.info(
                "%s/%s: %s %s",
                workflow_name,
                step_name,
                entry["status"],
                entry.get("message", ""),
            )

    def read(self) -> DataFrame:
        """Read all logged steps."""
        versions, days = self._parts()
        compacted_paths = [self._compacted.folder(number).path for number in versions]
        return self._entries(days).unionByName(
            read_rows(self._days.spark, compacted_paths, SCHEMA)
        )

    def compact(self, before: date) -> None:
        """Compact the days earlier than ``before`` into Parquet. Those days must not receive further entries."""
        base, (versions, days) = self._compacted.current(), self._parts()
        days_to_compact = [day for day in days if day < before.isoformat()]
        if days_to_compact:
            version_number = self._compacted.next_number()
            write_rows(
                self._entries(days_to_compact).hint("rebalance"),
                self._compacted.folder(version_number).path,
            )
            self._compacted.publish_after(
                base,
                version_number,
                {
                    "versions": [*versions, version_number],
                    "through": days_to_compact[-1],
                },
            )

    def _parts(self) -> tuple[list[int], list[str]]:
        """Return the compacted version numbers and the days not yet compacted."""
        current = self._compacted.current()
        manifest = current.manifest if current else {"versions": [], "through": ""}
        return manifest["versions"], [
            day for day in self._days.names() if day > manifest["through"]
        ]

    def _entries(self, days: list[str]) -> DataFrame:
        return read_rows(
            self._days.spark, [(self._days / day).path for day in days], SCHEMA, "json"
        )
