"""Publish each hour's demand exactly once, after it leaves the polling lookback window and can no longer be revised.

This requires two queries. Only the first record per hour in a download is used, and the others must
not advance the watermark; a watermark also drops late rows without reporting their keys. The first query
therefore parses each micro-batch of pages into readings and flags the late ones. It then runs the second
over the on-time readings: a windowed aggregation in append mode, whose state store holds only the open hours.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import HOUR_MICROS, floor_hour
from zonecast.functions.expressions import aggregate, derive, aliased_columns, struct_of
from zonecast.sources import load_feed
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

SETTLED_TABLE_PATH = "tables/settled_demand"
_SETTLED_SCHEMA = "respondent string, hour_start timestamp, n_readings bigint, first_demand_mw double, settled_demand_mw double"
_READINGS_TABLE_PATH = "tables/settling_readings"
_READINGS_SCHEMA = "respondent string, fetched_at timestamp, ts timestamp, demand_mw double, late boolean"
_READING_KEY_COLUMNS = ["respondent", "fetched_at", "ts"]
_HOUR_KEY_COLUMNS = ["respondent", "hour_start"]
_PROGRESS_FILENAME = "_progress.json"


def settle_demand(
    workspace: Workspace,
    pages_folder: str,
    lookback_hours: int = load_feed.LOOKBACK_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each hour's first and last demand once its window closes, and count late readings.

    After each batch, windows that ended at least ``lookback_hours`` before the latest reading close for all respondents.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace.run_log.step("demand_stream", "settled_demand", 1) as log_entry:
            if not _get_batch_dir(workspace, batch_id).exists():
                _commit_readings_batch(workspace, batch_df, batch_id, lookback_hours)
            late_count = _get_batch_dir(workspace, batch_id).read_json(
                _PROGRESS_FILENAME
            )["late"]
            workspace.report_figures(
                f"late_readings/batch_{batch_id:08d}", {"late_readings": late_count}
            )
            _start_hourly_aggregation(workspace, lookback_hours).awaitTermination()
            log_entry["message"] = f"{late_count} late readings left out"

    pages_df = read_landing_stream(
        workspace.spark, pages_folder, "feed_pages", in_order=True
    )
    return start(
        pages_df.writeStream.foreachBatch(process_batch),
        workspace,
        "settled_demand",
        every,
    )


def read_settled_hours(workspace: Workspace) -> DataFrame:
    """Return each closed hour's on-time aggregates and ``n_late``, including hours with only late readings."""
    folder = workspace.root / SETTLED_TABLE_PATH
    settled_df = read_rows(
        workspace.spark, [folder.path] if folder.exists() else [], _SETTLED_SCHEMA
    )
    late_df = derive(
        _read_readings_stream(workspace).where("late"), hour_start=floor_hour("ts")
    )
    joined_df = settled_df.join(
        aggregate(late_df, _HOUR_KEY_COLUMNS, n_late="count(*)"),
        _HOUR_KEY_COLUMNS,
        "full",
    ).fillna(0, ["n_readings", "n_late"])
    return joined_df.select(
        *_HOUR_KEY_COLUMNS,
        "n_readings",
        "n_late",
        "first_demand_mw",
        "settled_demand_mw",
    )


def _get_batch_dir(workspace: Workspace, batch_id: int) -> Folder:
    return workspace.root / _READINGS_TABLE_PATH / f"{batch_id:08d}"


def _read_readings_stream(workspace: Workspace) -> DataFrame:
    reader = workspace.spark.read.schema(_READINGS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet((workspace.root / _READINGS_TABLE_PATH).create().path)


def _commit_readings_batch(
    workspace: Workspace, pages_df: DataFrame, batch_id: int, lookback_hours: int
) -> None:
    """Atomically commit a batch's readings together with the updated watermark, in microseconds."""
    prev_progress = _get_batch_dir(workspace, batch_id - 1).read_json(
        _PROGRESS_FILENAME
    ) or {"watermark": 0, "last_fetch": 0}
    readings_df = load_feed.aggregate_hourly_load(pages_df).where(
        "demand_mw IS NOT NULL AND ts <= fetched_at"
    )
    (first_fetch,) = aggregate(
        pages_df, [], first_fetch="unix_micros(min(fetched_at))"
    ).first()
    if first_fetch is not None and first_fetch <= prev_progress["last_fetch"]:
        stored_df = _read_readings_stream(workspace).where(
            f"fetched_at >= timestamp_micros({first_fetch}L)"
        )
        readings_df = readings_df.join(stored_df, _READING_KEY_COLUMNS, "left_anti")
    is_late_expr = f"unix_micros({floor_hour('ts')}) + {HOUR_MICROS}L <= {prev_progress['watermark']}L"

    staging_folder = (
        workspace.root / f"{_READINGS_TABLE_PATH}_drafts" / uuid.uuid4().hex
    )
    progress = write_rows(
        derive(
            readings_df.select(*_READING_KEY_COLUMNS, "demand_mw"), late=is_late_expr
        ),
        staging_folder.path,
        late="count_if(late)",
        watermark=f"greatest(unix_micros(max(ts)) - {lookback_hours * HOUR_MICROS}L, {prev_progress['watermark']}L)",
        last_fetch=f"greatest(unix_micros(max(fetched_at)), {prev_progress['last_fetch']}L)",
    )
    staging_folder.write_json(_PROGRESS_FILENAME, progress)
    (workspace.root / _READINGS_TABLE_PATH).create()
    staging_folder.move_to(_get_batch_dir(workspace, batch_id))


def _start_hourly_aggregation(
    workspace: Workspace, lookback_hours: int
) -> StreamingQuery:
    reader = workspace.spark.readStream.schema(_READINGS_SCHEMA).option(
        "recursiveFileLookup", True
    )
    on_time_df = reader.parquet((workspace.root / _READINGS_TABLE_PATH).path).where(
        "NOT late"
    )
    reading_struct = struct_of("fetched_at", "ts", "demand_mw")
    agg_exprs = {
        "n_readings": "count(*)",
        "first_demand_mw": f"min({reading_struct}).demand_mw",
        "settled_demand_mw": f"max({reading_struct}).demand_mw",
    }
    hourly_df = (
        on_time_df.withWatermark("ts", f"{lookback_hours} hours")
        .groupBy("respondent", F.window("ts", "1 hour"))
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("respondent", "window.start AS hour_start", *agg_exprs)
    )
    writer = (
        hourly_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", (workspace.root / SETTLED_TABLE_PATH).path)
    )
    return start(writer, workspace, "open_hours/demand", None)
