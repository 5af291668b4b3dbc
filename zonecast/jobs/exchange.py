"""Export and import the snapshot as quoted CSV, quarantining invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.functions.clock import ISO_FORMAT
from zonecast.functions.expressions import derive
from zonecast.parallel import run_concurrently
from zonecast.plans.frames import History
from zonecast.sources import quoted_csv, snapshot_csv
from zonecast.storage.scratch import materializing
from zonecast.storage.workspace import Output, Workspace

ACCEPTED_PATH = "tables/imported_exports"
QUARANTINE_PATH = "quarantine/imported_exports"


@dataclass(frozen=True)
class ImportResult:
    """Valid, typed records, and quarantined records with their source file, raw text and rejection reason."""

    accepted: Output
    quarantined: Output

    def records(self) -> DataFrame:
        """Return all stored records, with the rejection reason in ``fault`` for quarantined ones."""
        invalid_df = self.quarantined.rows.drop("file", "raw_text")
        return self.accepted.rows.unionByName(invalid_df, allowMissingColumns=True)


def export_quoted(
    history: History, folder: str, rows_per_file: int = 1_000_000
) -> None:
    """Export the known values of the deduplicated hourly snapshot to a new CSV folder, quoting every field."""
    format_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": ISO_FORMAT,
    }
    writer = snapshot_csv.to_snapshot(history.hours).write.options(
        timeZone="UTC", maxRecordsPerFile=rows_per_file
    )
    writer.csv(str(folder), header=True, quoteAll=True, escape='"', **format_options)


def import_quoted(
    workspace: Workspace,
    folder: str,
    schema: str = snapshot_csv.SCHEMA,
    pattern: str = "*.csv",
) -> ImportResult:
    """Import a folder of quoted or unquoted CSV files: save valid records, quarantine the rest and report counts."""
    with materializing(workspace.spark) as materialize:
        parsed_df = quoted_csv.read_records(
            workspace.spark, folder, pattern, schema, materialize
        )
        records_df = materialize(
            derive(
                parsed_df,
                **{
                    column: f"IF(fault IS NULL, NULL, {column})"
                    for column in ("file", "raw_text")
                },
            )
        )
        accepted, quarantined = run_concurrently(
            workspace.spark,
            lambda: workspace.save(
                ACCEPTED_PATH,
                records_df.where("fault IS NULL").drop("file", "raw_text", "fault"),
            ),
            lambda: workspace.save(
                QUARANTINE_PATH, records_df.where("fault IS NOT NULL")
            ),
        )
    counts = {
        "accepted": accepted.figures["rows_written"],
        "quarantined": quarantined.figures["rows_written"],
    }
    workspace.report_figures(
        "imported_exports", {"read": sum(counts.values()), **counts}
    )
    return ImportResult(accepted, quarantined)


def load_imported_rows(workspace: Workspace) -> DataFrame:
    """Load the latest import's accepted records in the ``hourly_snapshot`` schema, dropping rows with null keys."""
    return snapshot_csv.from_snapshot(
        workspace.load(ACCEPTED_PATH).read(snapshot_csv.SCHEMA)
    ).dropna(subset=["zone_id", "ts"])
