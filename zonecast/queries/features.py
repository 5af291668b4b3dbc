"""Queries that build training frames, feature frames and splits from the history snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import features
from zonecast.plans import frames, hourly, locations, splits
from zonecast.plans.frames import History
from zonecast.sources.tables import TableFolder, read_table
from zonecast.storage.workspace import Workspace


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the hourly snapshot in ``data_dir`` as a ``History``, which exposes its derived frames."""
    tables = TableFolder(spark, data_dir)
    return History(
        tables["hourly_snapshot"], lambda: tables.identity("hourly_snapshot")
    )


def demand_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned hourly data with demand 24 rows ahead as the target."""
    return features.write_demand_training(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def price_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand training frame with the next row's price as a second target."""
    return features.write_price_training(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def demand_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode local hour, weekday and month as cyclical features."""
    return features.write_calendar_features(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand target and its 15 calendar, lag and rolling features, dropping rows with nulls."""
    return features.write_demand_features(
        Workspace.scratch(spark), read_history(spark, data_dir)
    ).drop("demand_mw")


def price_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price lags, rolling means and rolling standard deviations with the demand and weather columns."""
    return features.write_price_features(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def clock_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand target and lag features on a dense hourly grid so missing hours cannot shift the offsets."""
    return frames.clock_aligned_frame(read_table(spark, data_dir, "hourly_snapshot"))


def location_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price target and features for each location."""
    return locations.price_features(read_table(spark, data_dir, "price_quotes"))


def cutoff_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign demand training rows to time-based splits and flag labels that leak across a cutoff."""
    history = read_history(spark, data_dir)
    return splits.assign_time_splits(history.hours, history.series)


def fraction_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign price rows to splits by exact fractions of each zone's row count."""
    history = read_history(spark, data_dir)
    return splits.assign_fraction_splits(history.price_model, history.series).select(
        "zone_id", "ts", "row_no", "split_name"
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, price and weather by zone and local day."""
    return hourly.aggregate_daily_metrics(read_history(spark, data_dir).hours)
