"""Data quality queries for the historical snapshot and the raw price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import features
from zonecast.plans import history_quality, locations
from zonecast.queries.features import read_history
from zonecast.sources.tables import MEASURES, TableFolder, read_table
from zonecast.storage.workspace import Workspace


def validate_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each zone's price distribution, gaps, spikes and next-hour target availability."""
    return features.validate_prices(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value rate per zone and column, ranked from highest to lowest."""
    return history_quality.missing_value_rates(
        read_table(spark, data_dir, "hourly_snapshot")
    )


def duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hours in the snapshot and saved predictions, and report whether their values conflict."""
    tables = TableFolder(spark, data_dir)
    snapshot_duplicates = history_quality.repeated_hours(
        tables["hourly_snapshot"], "'snapshot'", MEASURES
    )
    series_name_expr = "concat('predictions/', target_name)"
    return snapshot_duplicates.unionByName(
        history_quality.repeated_hours(
            tables["predictions"], series_name_expr, ["y_true", "y_pred"]
        )
    )


def hourly_step_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return irregular intervals in each zone's hourly series, with the previous and next timestamps."""
    history = read_history(spark, data_dir)
    return history_quality.find_irregular_steps(history.hours, history.series)


def frame_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each stage of the feature pipeline, per zone."""
    return history_quality.audit_row_counts(read_history(spark, data_dir))


def approx_quote_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw location prices per zone and overall, using approximate percentiles."""
    return locations.profile_quotes(read_table(spark, data_dir, "price_quotes"))
