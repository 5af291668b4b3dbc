"""Queries that ingest landed feeds into the stored tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import ingest
from zonecast.jobs.ingest import GRID_LOAD_LAYOUT, WEATHER_LAYOUT
from zonecast.sources import load_feed, price_feed, weather_feed
from zonecast.sources.tables import LOAD_MEASURES, TableFolder, read_table
from zonecast.storage.workspace import Workspace

HISTORY_DATE_RANGE = (date(2024, 1, 1), date(2025, 12, 20))
HISTORY_TIME_RANGE = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2025, 12, 21, tzinfo=UTC),
)
REFRESH_TIME = datetime(2025, 12, 19, 3, 10, tzinfo=UTC)


def load_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each demand download into hourly demand and forecast rows, keeping all revisions."""
    return load_feed.aggregate_hourly_load(read_table(spark, data_dir, "feed_pages"))


def weather_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather pages into rows and flag duplicate hours within each page."""
    return weather_feed.flag_superseded_entries(
        read_table(spark, data_dir, "feed_pages")
    )


def system_price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean zonal price per download and hour, keeping all revisions."""
    return price_feed.get_price_revisions(read_table(spark, data_dir, "price_quotes"))


def ingest_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed demand data and return the load table."""
    workspace = Workspace.scratch(spark)
    ingest.load_history(workspace, TableFolder(spark, data_dir), *HISTORY_TIME_RANGE)
    return workspace.table(GRID_LOAD_LAYOUT).read()


def ingest_load_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one hourly demand refresh and return the rows it wrote."""
    workspace = Workspace.scratch(spark)
    refresh_result = ingest.refresh_load(
        workspace, TableFolder(spark, data_dir), REFRESH_TIME
    )
    return workspace.table(GRID_LOAD_LAYOUT).written_by(refresh_result)


def ingest_price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed prices and return the load table."""
    workspace = Workspace.scratch(spark)
    ingest.backfill_prices(workspace, TableFolder(spark, data_dir), *HISTORY_DATE_RANGE)
    return workspace.table(GRID_LOAD_LAYOUT).read()


def ingest_price_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one hourly price refresh and return the rows it wrote."""
    workspace = Workspace.scratch(spark)
    refresh_result = ingest.refresh_prices(
        workspace, TableFolder(spark, data_dir), REFRESH_TIME
    )
    return workspace.table(GRID_LOAD_LAYOUT).written_by(refresh_result)


def ingest_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed weather data and return the weather table."""
    workspace = Workspace.scratch(spark)
    ingest.weather_history(workspace, TableFolder(spark, data_dir), *HISTORY_DATE_RANGE)
    return workspace.table(WEATHER_LAYOUT).read()


def ingest_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full weather history and return a summary per weather zone and month-sized chunk."""
    return ingest.backfill_weather(
        Workspace.scratch(spark), TableFolder(spark, data_dir), *HISTORY_DATE_RANGE
    )


def ingest_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one hourly weather refresh and return the rows it wrote."""
    workspace = Workspace.scratch(spark)
    refresh_result = ingest.refresh_weather(
        workspace, TableFolder(spark, data_dir), REFRESH_TIME
    )
    return workspace.table(WEATHER_LAYOUT).written_by(refresh_result)


def hourly_ingest_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three hourly cycles of weather, demand and price refreshes and return the run log."""
    workspace = Workspace.scratch(spark)
    tables = TableFolder(spark, data_dir)
    for hour_offset in range(3):
        ingest.hourly_cycle(
            workspace, tables, REFRESH_TIME + timedelta(hours=hour_offset)
        )
    return workspace.run_log.read().drop("run_id")


def upsert_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each weather download and report its inserted, updated and unchanged rows.

    Downloads with a duplicate hour are reported as rejected.
    """
    return ingest.apply_weather_downloads(
        Workspace.scratch(spark), TableFolder(spark, data_dir)
    )


def upsert_keep_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load table after merging both feeds without overwriting existing values with nulls."""
    merged = ingest.merge_known_values(
        Workspace.scratch(spark), TableFolder(spark, data_dir)
    )
    return merged.select("zone_id", "ts", *LOAD_MEASURES, "outcome")
