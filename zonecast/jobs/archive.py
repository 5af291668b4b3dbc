"""Incremental archive of monthly backtests, so that adding a month requires only that month's refits.

A month's result does not depend on rows later than its targets. The archive is therefore partitioned by model
and month: a job overwrites only the partitions it computes, and a report scans only the requested months.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from zonecast.errors import MissingInputError
from zonecast.functions.clock import utc_month
from zonecast.functions.expressions import project, text
from zonecast.jobs.features import Frames
from zonecast.plans import backtests
from zonecast.plans.backtests import MONTHS, Months
from zonecast.plans.frames import CALENDAR_FEATURES
from zonecast.plans.targets import DEMAND
from zonecast.storage.partitioned_table import PartitionLayout
from zonecast.storage.scratch import materializing
from zonecast.storage.workspace import Workspace

ARCHIVE_LAYOUT = PartitionLayout(
    "backtest_archive",
    "zone_id string, eval_rows bigint, mae double, rmse double, model_name string, month date",
    ("model_name", "month"),
)
MODEL_NAMES = ("naive", "ridge_calendar", "ridge_lag", "boosted")
"""Ordered from simplest to most complex; ranking ties go to the simpler model."""

_DEFAULT_MODELS = "naive,ridge_calendar,ridge_lag"


def archive_backtests(
    workspace: Workspace,
    frames: Frames,
    months: Months = MONTHS,
    models: str = _DEFAULT_MODELS,
) -> None:
    """Backtest a comma-separated list of demand models and overwrite only their archive partitions for these months."""
    _archive_backtests(
        workspace, frames, dict.fromkeys(_parse_model_names(models), months)
    )


def extend_archive(
    workspace: Workspace,
    frames: Frames,
    months: Months = MONTHS,
    models: str = _DEFAULT_MODELS,
) -> None:
    """Backtest each model incrementally, starting with its last archived month in case that month was incomplete."""
    partitions = workspace.partitioned(ARCHIVE_LAYOUT).values()
    months_by_model = {}
    for model in _parse_model_names(models):
        archived_months = (
            date.fromisoformat(partition["month"])
            for partition in partitions
            if partition["model_name"] == model
        )
        first_month = max([months.first, *archived_months])
        if first_month <= months.last:
            months_by_model[model] = Months(first_month, months.last)
    if months_by_model:
        _archive_backtests(workspace, frames, months_by_model)


def report_standings(workspace: Workspace, months: Months = MONTHS) -> DataFrame:
    """Rank the archived demand models for each month, using only the zones covered by every model."""
    archive = workspace.partitioned(ARCHIVE_LAYOUT)
    if not archive.values():
        raise MissingInputError(
            f"no backtest has been archived in {workspace.root.path}"
        )
    rankings_df = backtests.monthly_standings(
        archive.read().where(months.contain("month")), MODEL_NAMES
    )
    return workspace.report("backtest_standings", rankings_df, "parquet").rows


def _parse_model_names(models: str) -> list[str]:
    names = [name.strip() for name in models.split(",")]
    if not set(names) <= set(MODEL_NAMES):
        raise ValueError(
            f"the models must be among {', '.join(MODEL_NAMES)}, not {models}"
        )
    return names


def _archive_backtests(
    workspace: Workspace, frames: Frames, months_by_model: Mapping[str, Months]
) -> None:
    with materializing(workspace.spark) as materialize:
        results_df = reduce(
            DataFrame.union,
            (
                _run_backtest(frames, model, months, materialize)
                for model, months in months_by_model.items()
            ),
        )
        workspace.partitioned(ARCHIVE_LAYOUT).replace(
            results_df.hint("rebalance", *ARCHIVE_LAYOUT.partition_by)
        )


def _run_backtest(
    frames: Frames,
    model: str,
    months: Months,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if model == "naive":
        metrics_df = backtests.naive_backtest(frames.demand_training, months).where(
            "eval_rows > 0"
        )
    elif model == "ridge_calendar":
        metrics_df = backtests.ridge_backtest(
            frames.calendar, frames.series, CALENDAR_FEATURES, months
        )
    elif model == "ridge_lag":
        metrics_df = backtests.ridge_backtest(
            frames.demand_model, frames.series, DEMAND.task.features, months
        )
    else:
        metrics_df = backtests.boosted_backtest(
            materialize(frames.demand_model), months
        )
    row_count_column = "eval_rows" if "eval_rows" in metrics_df.columns else "test_rows"
    partition_exprs = {"model_name": text(model), "month": utc_month("test_start")}
    return project(
        metrics_df,
        "zone_id",
        "mae",
        "rmse",
        eval_rows=row_count_column,
        **partition_exprs,
    ).where(months.contain("month"))
