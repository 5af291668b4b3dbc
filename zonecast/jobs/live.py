"""Run the hourly pipelines that turn landed feed data into published decisions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from zonecast.functions.clock import as_utc
from zonecast.functions.expressions import derive, project
from zonecast.jobs import ingest
from zonecast.jobs.publishing import FORECAST_DOCUMENTS
from zonecast.jobs.serving import ServingStore, get_or_compute_thresholds
from zonecast.parallel import run_concurrently
from zonecast.plans import documents
from zonecast.plans.digests import serving_digest
from zonecast.plans.forecasts import CANNOT_FORECAST
from zonecast.plans.frames import History, ModelFrames
from zonecast.plans.insights import DEFAULT_ALERT_CONFIG, AlertConfig
from zonecast.plans.outlook import Outlook
from zonecast.sources.tables import Tables
from zonecast.storage.bundle_store import BundleStore, run_name
from zonecast.storage.formats import read_rows
from zonecast.storage.scratch import materializing
from zonecast.storage.workspace import Output, Workspace

STALE_AFTER = timedelta(hours=48)
_ALERT_CHANGES_PATH = "tables/alert_changes"


@dataclass(frozen=True)
class LiveRun:
    """A run's published outputs: bundles, and forecast-only documents for zones without thresholds."""

    bundles: Output
    forecasts_only: Output

    def figures(self) -> DataFrame:
        """Return one row of metrics per zone, read back from the published outputs."""
        return documents.live_figures(self.bundles.rows, self.forecasts_only.rows)


def feeds_to_decisions(
    workspace: Workspace,
    tables: Tables,
    history: History,
    saved_models: DataFrame,
    as_of: datetime | None = None,
    alerts: AlertConfig = DEFAULT_ALERT_CONFIG,
) -> LiveRun:
    """Refresh the stored tables, score the latest hours with the frozen models, and publish decisions for all zones.

    Thresholds come from the frozen history. A document is marked stale if either forecast is based
    on an input timestamp more than 48 hours before ``as_of``.
    """
    generated_at = datetime.now(UTC)
    as_of = as_utc(as_of) if as_of else generated_at
    (serving_store, thresholds_df), stale_cutoff = (
        _refresh_serving_data(workspace, tables, history, as_of, alerts),
        as_of - STALE_AFTER,
    )

    with _log_step(workspace, "publish", 5, as_of) as log_entry, materializing(
        workspace.spark
    ) as materialize:
        outlook = _prepare_outlook(
            serving_store.latest_frames(as_of),
            saved_models,
            thresholds_df,
            alerts,
            materialize,
        )
        bundles_df = documents.decision_documents(
            outlook.advice(), thresholds_df, generated_at, stale_cutoff
        )
        forecasts_df = documents.forecast_documents(
            outlook.demand.forecast, outlook.price.forecast, generated_at, stale_cutoff
        )
        forecasts_only_df = forecasts_df.join(thresholds_df, "zone_id", "left_anti")
        run = LiveRun(
            *run_concurrently(
                workspace.spark,
                lambda: BundleStore(workspace).publish(generated_at, bundles_df),
                lambda: workspace.save(
                    run_name(FORECAST_DOCUMENTS, generated_at),
                    forecasts_only_df,
                    "json",
                ),
            )
        )
        workspace.report(
            "skipped_zones/live",
            _get_skip_reasons(outlook, _all_zone_ids(tables, serving_store)),
        )
        log_entry["attempted"] = (
            run.bundles.figures["rows_written"]
            + run.forecasts_only.figures["rows_written"]
        )
    return run


def update_alerts(
    workspace: Workspace,
    tables: Tables,
    history: History,
    saved_models: DataFrame,
    as_of: datetime | None = None,
    alerts: AlertConfig = DEFAULT_ALERT_CONFIG,
) -> DataFrame:
    """Republish only zones whose hourly data changed, and report which recommendations were raised or cleared.

    Returns one row per zone that has a bundle, based on its latest bundle. The next run recovers an interrupted
    run regardless of its ``as_of``, and rerunning a completed run is a no-op. New models, thresholds or alert
    settings apply to a zone when its hourly data next changes, or to all zones at once via feeds-to-decisions.
    """
    as_of, last_run = as_utc(as_of or datetime.now(UTC)), workspace.find(
        _ALERT_CHANGES_PATH
    )
    if last_run and as_of <= as_utc(last_run.figures["as_of"]):
        return _load_completed_run(workspace, as_of).rows
    serving_store, thresholds_df = _refresh_serving_data(
        workspace, tables, history, as_of, alerts
    )

    with _log_step(workspace, "publish", 5, as_of) as log_entry, materializing(
        workspace.spark
    ) as materialize:
        changed_zones_df = materialize(
            serving_store.changes_since(
                last_run.figures["serving_version"] if last_run else 0
            )
        )
        outlook = _prepare_outlook(
            serving_store.latest_frames(as_of, changed_zones_df),
            saved_models,
            thresholds_df,
            alerts,
            materialize,
        )
        bundles_df = documents.decision_documents(
            outlook.advice(), thresholds_df, as_of, as_of - STALE_AFTER
        )
        unchanged_zones_df = project(
            serving_store.zone_ids.join(changed_zones_df, "zone_id", "left_anti"),
            "zone_id",
            status="'unchanged'",
        )
        skipped_df = _get_skip_reasons(
            outlook,
            _all_zone_ids(tables, serving_store).join(
                unchanged_zones_df, "zone_id", "left_anti"
            ),
        )
        run, _ = run_concurrently(
            workspace.spark,
            lambda: BundleStore(workspace).publish(as_of, bundles_df),
            lambda: workspace.report(
                "skipped_zones/live",
                skipped_df.unionByName(unchanged_zones_df, allowMissingColumns=True),
            ),
        )
        log_entry["attempted"] = run.figures["rows_written"]
        alert_changes_df = documents.alert_changes(
            BundleStore(workspace).newest(),
            last_run and last_run.rows,
            changed_zones_df,
            as_of,
        )
        metadata = {
            "as_of": as_of.isoformat(),
            "serving_version": serving_store.version,
        }
        return workspace.save(
            _ALERT_CHANGES_PATH, alert_changes_df, facts=metadata
        ).rows


def alert_history(workspace: Workspace) -> DataFrame:
    """Return the results of all completed alert updates."""
    schema = workspace.load(_ALERT_CHANGES_PATH).rows.schema
    return read_rows(
        workspace.spark,
        [run.path for run in workspace.versions(_ALERT_CHANGES_PATH)],
        schema,
    )


def _load_completed_run(workspace: Workspace, as_of: datetime) -> Output:
    for run in workspace.versions(_ALERT_CHANGES_PATH):
        if as_utc(run.figures["as_of"]) == as_of:
            return run
    raise ValueError(f"the alerts have already been updated beyond {as_of}")


def _log_step(workspace: Workspace, step_name: str, step_no: int, as_of: datetime):
    return workspace.run_log.step(ingest.HOURLY_WORKFLOW, step_name, step_no, as_of)


def _refresh_serving_data(
    workspace: Workspace,
    tables: Tables,
    history: History,
    as_of: datetime,
    alerts: AlertConfig,
) -> tuple[ServingStore, DataFrame]:
    """Refresh the stored tables, serving features and thresholds."""
    ingest.hourly_cycle(workspace, tables, as_of)
    serving_store = ServingStore(workspace)
    with _log_step(workspace, "features", 4, as_of) as log_entry:
        log_entry["attempted"], thresholds_df = run_concurrently(
            workspace.spark,
            lambda: serving_store.refresh(tables["zones"], as_of),
            lambda: get_or_compute_thresholds(workspace, history),
        )
    return serving_store, derive(thresholds_df, vol_k=f"{alerts.vol_k}D")


def _prepare_outlook(
    frames: ModelFrames,
    saved_models: DataFrame,
    thresholds_df: DataFrame,
    alerts: AlertConfig,
    materialize: Callable,
) -> Outlook:
    return replace(
        Outlook.prepare(frames, saved_models, alerts, serving_digest, materialize),
        given_limits=thresholds_df,
    )


def _all_zone_ids(tables: Tables, serving_store: ServingStore) -> DataFrame:
    return tables["zones"].select("zone_id").union(serving_store.zone_ids).distinct()


def _get_skip_reasons(outlook: Outlook, zone_ids_df: DataFrame) -> DataFrame:
    """Return the skip reason for each of the given zones that gets no bundle."""
    cannot_forecast_df = (
        outlook.readiness(zone_ids_df).where(CANNOT_FORECAST).drop("history_rows")
    )
    no_thresholds_df = zone_ids_df.join(outlook.limits, "zone_id", "left_anti").join(
        cannot_forecast_df, "zone_id", "left_anti"
    )
    return cannot_forecast_df.unionByName(
        project(no_thresholds_df, "zone_id", status="'no_thresholds'"),
        allowMissingColumns=True,
    )
