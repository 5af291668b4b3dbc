"""Update each zone's dashboard row as bundles are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.plans import dashboard
from zonecast.sources.bundles import bundle_files
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

VIEW_LAYOUT = TableLayout(
    "decision_view",
    {
        "zone_id": "string",
        "file_name": "string",
        "modified_at": "timestamp",
        **dashboard.FIGURES,
    },
    keys=("zone_id",),
    slice_by="pmod(hash(zone_id), 256)",
)


def _merge_latest_file(stored: str, incoming: str) -> str:
    stored_sort_key, incoming_sort_key = (
        f"({alias}.modified_at, {alias}.file_name)" for alias in ("stored", "incoming")
    )
    return f"IF({stored_sort_key} > {incoming_sort_key}, {stored}, {incoming})"


def maintain_view(
    workspace: Workspace, bundles_folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each zone's latest bundle into the view; older or replayed bundles have no effect."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        workspace.table(VIEW_LAYOUT).upsert(
            dashboard.zone_figures(batch_df),
            dict.fromkeys(VIEW_LAYOUT.columns, _merge_latest_file),
        )

    files_df = bundle_files(
        read_landing_stream(workspace.spark, bundles_folder, "bundles")
    )
    return start(
        files_df.writeStream.foreachBatch(process_batch),
        workspace,
        "decision_view",
        every,
    )


def read_decision_view(workspace: Workspace) -> DataFrame:
    """Return the dashboard row for each zone."""
    return workspace.table(VIEW_LAYOUT).read().drop("modified_at")
