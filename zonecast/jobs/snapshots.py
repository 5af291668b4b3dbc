"""Jobs that export the stored tables as a snapshot and validate snapshots before training."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.clock import format_iso_timestamp
from zonecast.functions.expressions import aggregate, derive
from zonecast.functions.numbers import mean_absolute_error
from zonecast.jobs import ingest
from zonecast.operators.series import Series
from zonecast.operators.sizing import shuffle_partitions
from zonecast.parallel import run_concurrently
from zonecast.plans import frames, hourly, regions, snapshot_gates
from zonecast.plans.baselines import NAIVE_ERROR
from zonecast.plans.feed_batches import parse_date_range
from zonecast.sources import snapshot_csv
from zonecast.sources.files import FileSet
from zonecast.sources.snapshot_csv import FILE_KEY, SnapshotFiles
from zonecast.sources.tables import Tables
from zonecast.storage import catalog
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.workspace import Output, Workspace

SNAPSHOT_NAME = "snapshot"
FEATURES_NAME = "features_hourly"


def _current(workspace: Workspace, tables: Tables, layout: TableLayout) -> DataFrame:
    """Read a keyed table from the workspace, falling back to the input table if nothing has been ingested."""
    table = workspace.table(layout)
    return (
        table.read()
        if table.exists() or layout.name not in tables
        else tables[layout.name]
    )


def _build_base_frame(workspace: Workspace, tables: Tables) -> DataFrame:
    grid_load_df, weather_df = (
        _current(workspace, tables, layout)
        for layout in (ingest.GRID_LOAD_LAYOUT, ingest.WEATHER_LAYOUT)
    )
    return hourly.build_base_frame(grid_load_df, weather_df, tables["zones"])


def export_snapshot(workspace: Workspace, tables: Tables) -> Output:
    """Export the joined load, price and weather rows as a CSV snapshot.

    The recorded ``fingerprint`` identifies the data regardless of row order and file partitioning.
    """
    return workspace.save(
        SNAPSHOT_NAME,
        snapshot_csv.to_snapshot(_build_base_frame(workspace, tables)),
        "csv",
        fingerprint=f"hex(bit_xor(xxhash64({', '.join(snapshot_csv.COLUMNS)})))",
        first_ts=format_iso_timestamp("min(timestamp)"),
        last_ts=format_iso_timestamp("max(timestamp)"),
    )


def load_exported_rows(workspace: Workspace) -> DataFrame:
    """Read the latest exported snapshot with the schema of the ``hourly_snapshot`` table."""
    return snapshot_csv.from_snapshot(
        workspace.load(SNAPSHOT_NAME).read(snapshot_csv.SCHEMA)
    )


def rebuild_features(
    workspace: Workspace,
    tables: Tables,
    table: str = FEATURES_NAME,
    buckets: int | None = None,
) -> Output:
    """Overwrite the features_hourly reporting table, which can be queried by name in SQL.

    The table is bucketed by zone and hour, so a large zone cannot skew a bucket. The bucket count
    defaults to the session's number of shuffle partitions.
    """
    series = Series.of(_current(workspace, tables, ingest.GRID_LOAD_LAYOUT))
    features_df = hourly.reporting_features(
        _build_base_frame(workspace, tables), series
    )
    buckets = buckets or shuffle_partitions(workspace.spark)
    return catalog.publish_table(
        workspace, table, features_df, ["zone_id", "ts"], buckets
    )


def report_regional_load(
    workspace: Workspace, tables: Tables, table: str = FEATURES_NAME
) -> DataFrame:
    """Report load, price and the operator's forecast error by zone, region and overall, from the published features."""
    catalog.register_table(workspace, table)
    features_df = workspace.spark.table(table)
    report_df = regions.build_load_report(
        features_df, Series.of(features_df), tables["zones"]
    )
    return workspace.report("regional_load", report_df, "parquet").rows


def import_snapshots(workspace: Workspace, files: SnapshotFiles) -> DataFrame:
    """Import CSV snapshots as typed rows, and report rejected files and lines without a parseable timestamp."""
    rejected_df = (
        files.column_checks()
        .where("array_size(missing_columns) > 0")
        .select("file_name", "missing_columns")
    )
    invalid_ts_df = (
        files.lines().where("accepted AND ts IS NULL").select("file_name", "line")
    )
    imported, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.save("imported_snapshots", files.rows()),
        lambda: workspace.report("refused_snapshot_files", rejected_df),
        lambda: workspace.report("undated_snapshot_lines", invalid_ts_df),
    )
    return imported.rows


def validate_snapshots(
    workspace: Workspace,
    files: SnapshotFiles,
    strict: bool = True,
    min_rows: int = snapshot_gates.EXPECTED_ROWS[0],
    max_rows: int = snapshot_gates.EXPECTED_ROWS[1],
) -> DataFrame:
    """Write a validation report for snapshot files, then raise in strict mode if any fails a fatal quality gate."""
    report = workspace.report(
        "snapshot_validation",
        snapshot_gates.evaluate_file_gates(files, (min_rows, max_rows)),
        failed_gates="count_if(severity = 'fatal' AND n_bad > 0)",
        warnings="count_if(severity = 'warn' AND n_bad > 0)",
    )
    if strict and report.figures["failed_gates"]:
        raise DataQualityError(
            f"{report.figures['failed_gates']} fatal gates failed; see {report.path}"
        )
    return report.rows


def write_manifest(workspace: Workspace, files: SnapshotFiles) -> DataFrame:
    """Record the checksum, size, time range and zones of snapshot files."""
    return workspace.report("snapshot_manifest", snapshot_gates.manifest(files)).rows


def exports_to_training_frames(workspace: Workspace, files: SnapshotFiles) -> DataFrame:
    """Validate CSV exports, and build both training frames and their baselines from the files that pass.

    Each file is a separate time series. Failed files are reported and do not block the others.
    """
    summary_df = workspace.report("export_summary", snapshot_gates.summary(files)).rows
    valid_df = files.rows().join(
        summary_df.where("file_passed"), "file_name", "left_semi"
    )
    series = Series.of(files.raw_lines, FILE_KEY)
    demand_df = frames.demand_training_frame(
        frames.nullify_invalid_values(valid_df, *FILE_KEY), series
    )
    demand_df = workspace.save("export_frames/demand_training", demand_df).rows
    price_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            "export_frames/price_training",
            frames.price_training_frame(demand_df, series),
        ).rows,
        lambda: workspace.report(
            "failed_exports",
            summary_df.where("NOT file_passed").select(*FILE_KEY, "failed_gates"),
        ),
    )
    persistence_error = f"price_per_mwh - {frames.PRICE_TARGET}"
    report_df = summary_df.join(
        aggregate(
            demand_df,
            FILE_KEY,
            demand_rows="count(*)",
            naive_mae=mean_absolute_error(NAIVE_ERROR),
        ),
        "file_name",
        "left",
    ).join(
        aggregate(
            price_df,
            FILE_KEY,
            price_rows="count(*)",
            persistence_mae=mean_absolute_error(persistence_error),
        ),
        "file_name",
        "left",
    )
    count_exprs = {
        name: f"IF(file_passed, coalesce({name}, 0), NULL)"
        for name in ("demand_rows", "price_rows")
    }
    report_df = derive(report_df, **count_exprs).select(
        *summary_df.columns, *count_exprs, "naive_mae", "persistence_mae"
    )
    return workspace.report("export_baselines", report_df).rows


def validate_export(workspace: Workspace) -> Output:
    """Run the quality gates on each zone of the exported snapshot, and record the file checksums."""
    df = load_exported_rows(workspace)
    checksums_df = FileSet(
        workspace.spark, workspace.load(SNAPSHOT_NAME).path, "*.csv"
    ).checksums()
    report, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "export_validation/zones",
            snapshot_gates.evaluate_zone_gates(df, Series.of(df)),
            failed="count_if(NOT passed)",
        ),
        lambda: workspace.report("export_validation/checksums", checksums_df),
    )
    return report


def feeds_to_snapshot(
    workspace: Workspace, tables: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Upsert all three feeds for a date range, export the snapshot and validate the export.

    A failing zone does not block other zones or fail the run. An interrupted run resumes after its last completed step.
    """
    first_day, last_day = parse_date_range(first_day, last_day)
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (first_day, last_day + timedelta(days=1))
    )

    def run_logged_step(
        step_name: str, step_no: int, write_fn: Callable[[], Output]
    ) -> None:
        with workspace.run_log.step(
            "feeds_to_snapshot", step_name, step_no
        ) as log_entry:
            output = write_fn()
            log_entry.update(
                attempted=output.figures["rows_written"], message=f"wrote {output.path}"
            )

    with workspace.resumable(f"feeds_to_snapshot_{first_day}_{last_day}") as run:
        run.once(
            "weather",
            lambda: ingest.weather_history(workspace, tables, first_day, last_day),
        )
        run.once("grid", lambda: ingest.load_history(workspace, tables, start, end))
        run.once(
            "price",
            lambda: ingest.backfill_prices(workspace, tables, first_day, last_day),
        )
        run.once(
            "export",
            lambda: run_logged_step(
                "export", 4, lambda: export_snapshot(workspace, tables)
            ),
        )
        run.once(
            "validate",
            lambda: run_logged_step("validate", 5, lambda: validate_export(workspace)),
        )
    return workspace.load("reports/export_validation/zones").rows
