"""Score each incoming hourly row with its zone's pretrained price model.

Each micro-batch uses the batch feature logic, with the last 24 priced rows of each zone prepended as history.
This state is committed atomically with the batch's forecasts, so each forecast is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import add_hours
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.functions.signals import is_volatile
from zonecast.operators.ranking import latest_rows
from zonecast.operators.scoring import score
from zonecast.operators.series import ZONE, Series
from zonecast.parallel import run_concurrently
from zonecast.plans import frames
from zonecast.plans.forecasts import select_usable_models
from zonecast.plans.targets import PRICE
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.versions import VersionStore
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

SCHEMA = (
    "zone_id string, feature_ts timestamp, forecast_ts timestamp, last_price double, predicted_price double,"
    " volatility_flag boolean"
)
_STATE_SCHEMA = "zone_id string, ts timestamp, price_per_mwh double"
# Compact this many folders with equal batch counts into one, so the folder count grows only logarithmically.
MERGED_AT_ONCE = 16


def forecast_prices(
    workspace: Workspace,
    saved_models: DataFrame,
    hours_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a next-hour price forecast for each incoming hourly row; rows must arrive in event-time order.

    A row at or before its zone's latest processed timestamp gets no forecast. It is reported as late, unless
    it duplicates one of the zone's last 24 timestamps.
    """
    version_store = _get_version_store(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_version = version_store.current()
        if last_version and last_version.manifest["batch_id"] >= batch_id:
            return
        state_df = read_rows(
            workspace.spark,
            [(last_version.folder / "carried").path] if last_version else [],
            _STATE_SCHEMA,
        )
        joined_df = batch_df.join(
            aggregate(state_df, ZONE, seen_until="max(ts)"), "zone_id", "left"
        )
        new_df = derive(
            joined_df.where("seen_until IS NULL OR ts > seen_until").drop("seen_until"),
            is_new="true",
        )
        late_df = (
            joined_df.where("ts <= seen_until")
            .select("zone_id", "ts")
            .subtract(state_df.select("zone_id", "ts"))
        )
        series = Series.of(batch_df)
        history_df = series.distinct(
            new_df.unionByName(state_df, allowMissingColumns=True)
        )

        version_number = version_store.next_number()
        folder = version_store.folder(version_number)
        next_state_df = latest_rows(
            history_df.select(*state_df.columns), frames.PRICE_HISTORY_ROWS
        )
        run_concurrently(
            workspace.spark,
            lambda: write_rows(
                _compute_forecasts(history_df, series, saved_models),
                (folder / "forecasts").path,
            ),
            lambda: write_rows(next_state_df, (folder / "carried").path),
            lambda: workspace.report(f"late_hours/batch_{batch_id}", late_df),
        )
        parts = _append_and_compact(
            workspace,
            last_version.manifest["parts"] if last_version else [],
            version_number,
        )
        version_store.publish_after(
            last_version, version_number, {"batch_id": batch_id, "parts": parts}
        )

    hourly_df = frames.nullify_invalid_values(
        read_landing_stream(
            workspace.spark, hours_folder, "hourly_snapshot", in_order=True
        )
    )
    writer = hourly_df.where("price_per_mwh IS NOT NULL").writeStream.foreachBatch(
        process_batch
    )
    return start(writer, workspace, "price_forecasts", every)


def _compute_forecasts(
    rows: DataFrame, series: Series, saved_models: DataFrame
) -> DataFrame:
    scored_df = score(
        frames.price_model_frame(rows, series).where("is_new"),
        select_usable_models(saved_models, PRICE),
        series,
        keep=["ts", "price_per_mwh", "price_roll_std_24"],
        complete_only=True,
    )
    return project(
        scored_df,
        "zone_id",
        feature_ts="ts",
        forecast_ts=add_hours("ts", PRICE.horizon),
        last_price="price_per_mwh",
        predicted_price="y_pred",
        volatility_flag=is_volatile("y_pred", "price_per_mwh", "price_roll_std_24"),
    )


def _get_version_store(workspace: Workspace) -> VersionStore:
    return VersionStore(workspace.root / "tables" / "price_forecasts")


def _append_and_compact(
    workspace: Workspace, parts: list[dict], number: int
) -> list[dict]:
    """Return ``parts`` with the forecast folder of version ``number`` appended, compacting folders as needed."""
    parts = [*parts, {"folder": f"{VersionStore.name(number)}/forecasts", "batches": 1}]
    while (
        len(parts) >= MERGED_AT_ONCE
        and parts[-MERGED_AT_ONCE]["batches"] == parts[-1]["batches"]
    ):
        num_batches = MERGED_AT_ONCE * parts[-1]["batches"]
        compacted_part = {
            "folder": f"{VersionStore.name(number)}/last_{num_batches}",
            "batches": num_batches,
        }
        compacted_df = _read(workspace, parts[-MERGED_AT_ONCE:]).hint("rebalance")
        write_rows(
            compacted_df,
            (_get_version_store(workspace).root / compacted_part["folder"]).path,
        )
        parts[-MERGED_AT_ONCE:] = [compacted_part]
    return parts


def _read(workspace: Workspace, parts: list[dict]) -> DataFrame:
    return read_rows(
        workspace.spark,
        [(_get_version_store(workspace).root / part["folder"]).path for part in parts],
        SCHEMA,
    )


def read_price_forecasts(workspace: Workspace) -> DataFrame:
    """Return all committed price forecasts."""
    last_version = _get_version_store(workspace).current()
    return _read(workspace, last_version.manifest["parts"] if last_version else [])
