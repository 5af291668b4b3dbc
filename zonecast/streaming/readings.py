"""Deduplicate demand readings across polls, each of which redelivers the last two days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import floor_hour, add_hours
from zonecast.functions.expressions import project
from zonecast.sources import load_feed
from zonecast.storage.formats import read_rows
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

SCHEMA = "respondent string, ts timestamp, reading_type string, value_mw double"
_TABLE_PATH = "tables/demand_readings"


def deduplicate_readings(
    workspace: Workspace,
    pages_folder: str,
    lookback_hours: int = load_feed.LOOKBACK_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new or revised reading; pages must arrive in fetch order.

    A reading stays in the polling lookback window for at most ``lookback_hours + 1`` hours, so its
    deduplication state is evicted after that time.
    """
    poll_hour = floor_hour("fetched_at")
    polled_df = load_feed.records(
        read_landing_stream(workspace.spark, pages_folder, "feed_pages", in_order=True)
    ).where(
        f"value_mw IS NOT NULL AND ts BETWEEN {add_hours(poll_hour, -lookback_hours)} AND {poll_hour}"
    )
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
    deduplicated_df = (
        project(
            polled_df,
            "fetched_at",
            "respondent",
            "ts",
            "reading_type",
            value_mw="value_mw + 0D",
        )
        .withWatermark("fetched_at", f"{lookback_hours + 1} hours")
        .dropDuplicatesWithinWatermark(["respondent", "ts", "reading_type", "value_mw"])
        .drop("fetched_at")
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "path", (workspace.root / _TABLE_PATH).path
    )
    return start(writer, workspace, "demand_readings", every)


def read_demand_readings(workspace: Workspace) -> DataFrame:
    """Return all deduplicated readings written so far."""
    return read_rows(workspace.spark, [(workspace.root / _TABLE_PATH).path], SCHEMA)
