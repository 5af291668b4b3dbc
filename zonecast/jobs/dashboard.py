"""Build current and historical dashboard reports from a folder of bundle files or the workspace's own runs.

With either source, a report reads only the bundles it needs, so it does not slow down as old bundles accumulate.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from zonecast.plans import bundle_history, dashboard
from zonecast.sources.bundles import (
    BUNDLE_PATTERN,
    BundleFolder,
    BundleSource,
    read_newest_bundles,
    require_bundles,
)
from zonecast.sources.tables import Tables
from zonecast.storage.bundle_store import BundleStore
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace


def report_newest_bundles(
    workspace: Workspace,
    folder: str | None = None,
    pattern: str = BUNDLE_PATTERN,
    zone_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report the latest bundle and its timestamps for one or all zones, optionally as of a past time."""
    latest_df = _load_latest_bundles(workspace, folder, pattern, zone_id, as_of)
    report_name = "newest_bundles_as_of" if as_of else "newest_bundles"
    return workspace.report(report_name, dashboard.newest_bundle_times(latest_df)).rows


def report_zone_figures(
    workspace: Workspace,
    folder: str | None = None,
    pattern: str = BUNDLE_PATTERN,
    zone_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Report dashboard metrics from the latest bundle for one or all zones, optionally as of a past time."""
    latest_df = _load_latest_bundles(workspace, folder, pattern, zone_id, as_of)
    return workspace.report(
        "dashboard_as_of" if as_of else "dashboard", dashboard.zone_figures(latest_df)
    ).rows


def report_daily_figures(
    workspace: Workspace,
    folder: str | None = None,
    pattern: str = BUNDLE_PATTERN,
    zone_id: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report end-of-day dashboard metrics and their changes for each day that has a bundle."""
    daily_metrics_df = bundle_history.daily_bundle_metrics(
        _get_bundle_source(workspace, folder, pattern), first_day, last_day, zone_id
    )
    return workspace.report("dashboard_history", daily_metrics_df, "parquet").rows


def report_question_contexts(
    workspace: Workspace,
    tables: Tables,
    folder: str | None = None,
    pattern: str = BUNDLE_PATTERN,
) -> DataFrame:
    """Enrich each question with the relevant sections of the bundle that was current when it was asked."""
    with staged(
        bundle_history.bundles_for_questions(
            _get_bundle_source(workspace, folder, pattern), tables["questions"]
        )
    ) as (bundles_df, _):
        contexts_df = dashboard.question_contexts(tables["questions"], bundles_df)
        return workspace.report("question_contexts", contexts_df, "parquet").rows


def _get_bundle_source(
    workspace: Workspace, folder: str | None, pattern: str
) -> BundleSource:
    return (
        BundleStore(workspace)
        if folder is None
        else BundleFolder(workspace.spark, folder, pattern)
    )


def _load_latest_bundles(
    workspace: Workspace,
    folder: str | None,
    pattern: str,
    zone_id: str | None,
    as_of: datetime | None,
) -> DataFrame:
    """Load the latest bundle per zone, raising if the folder is missing or no bundle is found."""
    if as_of is not None:
        return require_bundles(
            bundle_history.bundles_as_of(
                _get_bundle_source(workspace, folder, pattern), as_of, zone_id
            )
        )
    if folder is None:
        return require_bundles(BundleStore(workspace).newest(zone_id))
    return require_bundles(
        read_newest_bundles(workspace.spark, folder, pattern, zone_id)
    )
