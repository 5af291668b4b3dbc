"""Storage for parsed feed pages, so the cost of an hourly refresh scales with new pages rather than the full history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import as_utc, epoch_day, instant
from zonecast.functions.expressions import aggregate, text
from zonecast.operators.sizing import spread
from zonecast.sources.json_bodies import PAGE_METADATA_COLUMNS, PageFormat
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.workspace import Workspace

# Sentinel partition for pages without a valid timestamp. It sorts before any real day.
_UNDATED_PARTITION = -1_000_000


class PageStore:
    """One feed's parsed pages, partitioned by the day of each page's latest timestamp."""

    def __init__(self, workspace: Workspace, page_format: PageFormat):
        parsed_columns = {
            "content": page_format.schema,
            "reason": "string",
            "first_ts": "timestamp",
            "last_ts": "timestamp",
        }
        partition_expr = f"coalesce({epoch_day('last_ts')}, {_UNDATED_PARTITION})"
        self._format = page_format
        layout = TableLayout(
            f"{page_format.feed}_pages",
            PAGE_METADATA_COLUMNS | parsed_columns,
            keys=("page_id",),
            slice_by=partition_expr,
        )
        self._table = workspace.table(layout)

    def absorb(self, raw_pages_df: DataFrame) -> int:
        """Parse and store new pages, returning the number inserted. Only the IDs of existing pages are read."""
        new_pages_df = raw_pages_df = raw_pages_df.where(
            f"feed = {text(self._format.feed)}"
        )
        if self._table.exists():
            new_pages_df = raw_pages_df.join(
                self._table.read().select("page_id"), "page_id", "left_anti"
            )
            (min_fetched_micros,) = aggregate(
                new_pages_df, [], since="unix_micros(min(fetched_at))"
            ).first()
            if min_fetched_micros is None:
                return 0
            # Redundant with the anti join, but lets the scan skip the page bodies in older files.
            new_pages_df = new_pages_df.where(
                f"fetched_at >= timestamp_micros({min_fetched_micros})"
            )
        deduplicated_df = spread(
            new_pages_df, ["page_id"], scan=raw_pages_df
        ).dropDuplicates(["page_id"])
        return self._table.upsert(
            self._format.with_range(self._format.open(deduplicated_df))
        ).inserted

    def covering(self, start: datetime, end: datetime) -> DataFrame:
        """Return the pages whose time range overlaps ``[start, end]``, regardless of when they were fetched."""
        start_day = (as_utc(start).date() - date(1970, 1, 1)).days
        pages_df = self._table.read(
            [day for day in self._table.slices() if day >= start_day]
        )
        return pages_df.where(
            f"last_ts >= {instant(start)} AND first_ts <= {instant(end)}"
        )

    def undated(self) -> DataFrame:
        """Return the pages without a valid timestamp, including all rejected pages."""
        return self._table.read([_UNDATED_PARTITION])
