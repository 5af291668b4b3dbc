"""Atomic replacement of an output using versioned folders.

Every write goes to a new numbered folder, which becomes visible only once its manifest is written.
Readers use the latest published version, so they never see a partial write, and a job can read an
output while replacing it. Older versions are retained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from zonecast.errors import WriteConflictError
from zonecast.storage.folders import Folder

MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A published version of an output."""

    number: int
    folder: Folder
    manifest: dict[str, Any]


@dataclass(frozen=True)
class VersionStore:
    """The numbered version folders of one output."""

    root: Folder

    @staticmethod
    def name(number: int) -> str:
        """Return the zero-padded folder name for a version."""
        return f"{number:08d}"

    def folder(self, number: int) -> Folder:
        """Return the folder for a version."""
        return self.root / self.name(number)

    def numbers(self) -> list[int]:
        """List all version numbers, including those of incomplete writes."""
        return [int(name) for name in self.root.names() if name.isdigit()]

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in reversed(self.numbers()):
            folder = self.folder(number)
            manifest = folder.read_json(MANIFEST_FILE)
            if manifest is not None:
                yield Version(number, folder, manifest)

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.published(), None)

    def next_number(self) -> int:
        """Return the version number for the next write."""
        return max(self.numbers(), default=0) + 1

    def publish(self, number: int, manifest: dict[str, Any]) -> Version:
        """Write a version's manifest, making the version visible to readers."""
        folder = self.folder(number)
        folder.write_json(MANIFEST_FILE, manifest)
        return Version(number, folder, manifest)

    def publish_after(
        self, base: Version | None, number: int, manifest: dict[str, Any]
    ) -> Version:
        """Publish a version derived from ``base``, or raise ``WriteConflictError`` if ``base`` is no longer current."""
        if self.current() != base:
            raise WriteConflictError(
                f"{self.root.path} was changed by another writer; run the job again"
            )
        return self.publish(number, manifest)
