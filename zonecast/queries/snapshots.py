"""Queries that build and validate snapshots of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import snapshots
from zonecast.plans.snapshot_gates import column_missing_rates
from zonecast.queries.ingestion import HISTORY_DATE_RANGE
from zonecast.sources.snapshot_csv import SnapshotFiles
from zonecast.sources.tables import TableFolder, read_table
from zonecast.storage.workspace import Workspace


def _files(spark: SparkSession, data_dir: str) -> SnapshotFiles:
    return SnapshotFiles.from_table(read_table(spark, data_dir, "snapshot_files"))


def hourly_base_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join load, price and weather by hour, export the result as a CSV snapshot and read it back."""
    workspace = Workspace.scratch(spark)
    snapshots.export_snapshot(workspace, TableFolder(spark, data_dir))
    return snapshots.load_exported_rows(workspace)


def build_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reporting table with local calendar features, demand lags and rolling means of preceding hours."""
    return snapshots.rebuild_features(
        Workspace.scratch(spark), TableFolder(spark, data_dir)
    ).rows


def regional_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, price and forecast errors by local hour per zone, region and overall.

    The report reads the rebuilt feature table by name.
    """
    workspace = Workspace.scratch(spark)
    tables = TableFolder(spark, data_dir)
    snapshots.rebuild_features(workspace, tables)
    return snapshots.report_regional_load(workspace, tables)


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV snapshots into typed rows, replacing invalid values with null."""
    return snapshots.import_snapshots(Workspace.scratch(spark), _files(spark, data_dir))


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check for each snapshot file."""
    return snapshots.validate_snapshots(
        Workspace.scratch(spark), _files(spark, data_dir), strict=False
    ).drop("examples")


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot file's checksum, row count, time range, sort order flag and zones."""
    return snapshots.write_manifest(Workspace.scratch(spark), _files(spark, data_dir))


def snapshot_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of missing or unparseable values in each of the nine columns, per accepted snapshot file."""
    return column_missing_rates(_files(spark, data_dir))


def exports_to_training_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV export's validation result and missing value rates, plus training set baselines if it passes."""
    return snapshots.exports_to_training_frames(
        Workspace.scratch(spark), _files(spark, data_dir)
    )


def feeds_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feeds, export and validate the snapshot, and return each zone's validation result."""
    return snapshots.feeds_to_snapshot(
        Workspace.scratch(spark), TableFolder(spark, data_dir), *HISTORY_DATE_RANGE
    )
