"""Evaluate the decision rules and published forecasts against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.jobs import ingest
from zonecast.jobs.features import Frames
from zonecast.jobs.publishing import published_bundles
from zonecast.plans import dashboard, reviews
from zonecast.plans.frames import ModelFrames
from zonecast.plans.insights import DEFAULT_ALERT_CONFIG, AlertConfig
from zonecast.sources.bundles import bundle_files
from zonecast.sources.tables import Tables
from zonecast.storage.scratch import materializing
from zonecast.storage.workspace import Workspace


def backtest_decisions(
    workspace: Workspace,
    frames: Frames,
    saved_models: DataFrame,
    alerts: AlertConfig = DEFAULT_ALERT_CONFIG,
) -> DataFrame:
    """Replay the decision job for each historical day, and compare its alerts with actual outcomes.

    Thresholds use only the history up to each day. Zones and days without a decision are reported as skipped.
    """
    with materializing(workspace.spark) as materialize:
        model_frames = ModelFrames(
            frames.demand_model, frames.price_model, frames.series
        )
        decisions_df = materialize(
            reviews.replay_decisions(model_frames, saved_models, alerts, materialize)
        )
        empty_zones_df = frames.zone_ids.join(
            decisions_df, "zone_id", "left_anti"
        ).selectExpr("*", "'no_rows' AS skipped")
        skipped_df = decisions_df.where("skipped IS NOT NULL").select(
            "zone_id", "run_day", "skipped"
        )
        workspace.report(
            "decision_backtest/skipped",
            skipped_df.unionByName(empty_zones_df, allowMissingColumns=True),
        )
        return workspace.report(
            "decision_backtest/days",
            decisions_df.where("skipped IS NULL").drop("skipped"),
            "parquet",
        ).rows


def report_forecast_accuracy(
    workspace: Workspace, tables: Tables, published: bool = False
) -> DataFrame:
    """Report the daily accuracy of all bundle forecasts against the stored load table.

    Bundles come from the input tables, or from the workspace if ``published`` is true. Unreadable files are reported.
    """
    bundles_df = (
        published_bundles(workspace) if published else bundle_files(tables["bundles"])
    )
    grid_load_df = ingest.stored_table(
        workspace, tables, ingest.GRID_LOAD_LAYOUT
    ).read()
    with materializing(workspace.spark) as materialize:
        forecasts_df = materialize(dashboard.listed_forecasts(bundles_df))
        workspace.report(
            "unreadable_bundles",
            forecasts_df.where("forecasts IS NULL").drop("forecasts"),
        )
        accuracy_df = reviews.forecast_accuracy(
            forecasts_df.selectExpr("zone_id", "inline(forecasts)"), grid_load_df
        )
        return workspace.report("forecast_accuracy", accuracy_df, "csv").rows
