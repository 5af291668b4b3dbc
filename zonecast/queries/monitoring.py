"""Queries that monitor ingestion freshness, run health and completeness."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans import monitoring
from zonecast.sources.tables import TableFolder, read_table

FRESHNESS_TIME = datetime(2025, 12, 18, 0, 10, tzinfo=UTC)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness lag of each zone's stored demand, price and weather data."""
    tables = TableFolder(spark, data_dir)
    return monitoring.check_freshness(
        tables["zones"], tables["grid_load"], tables["weather"], FRESHNESS_TIME
    )


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's latest status and its failure count since the last success."""
    return monitoring.summarise_step_health(
        read_table(spark, data_dir, "ingestion_runs")
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with a missing row, demand or price in the load table."""
    return monitoring.find_incomplete_hours(read_table(spark, data_dir, "grid_load"))


def price_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price completeness per zone and day to identify the days that need a backfill."""
    return monitoring.daily_price_completeness(
        read_table(spark, data_dir, "price_quotes")
    )
