"""Command-line interface: one subcommand per job, with options derived from the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonecast import queries
from zonecast.errors import MissingInputError, ZonecastError
from zonecast.functions.clock import as_utc
from zonecast.jobs import (
    archive,
    boosters,
    dashboard,
    evaluation,
    exchange,
    features,
    ingest,
    live,
    publishing,
    reviews,
    selection,
    snapshots,
    training,
)
from zonecast.plans import monitoring
from zonecast.plans.backtests import MONTHS, Months
from zonecast.plans.frames import History
from zonecast.plans.insights import AlertConfig
from zonecast.plans.splits import SplitCutoffs
from zonecast.plans.targets import PRICE
from zonecast.plans.window_backtests import StressWindowConfig
from zonecast.session import build_session
from zonecast.sources.snapshot_csv import SnapshotFiles
from zonecast.sources.tables import TableFolder, Tables
from zonecast.storage.catalog import register_table
from zonecast.storage.folders import Folder
from zonecast.storage.workspace import Output, Workspace
from zonecast.streaming import (
    decision_view,
    demand_features,
    feed_upserts,
    hourly_prices,
    price_forecasts,
    readings,
    settled_demand,
)


def _make_tables(spark: SparkSession, tables_dir: str = ".") -> Tables:
    return TableFolder(spark, tables_dir)


def _workspace(spark: SparkSession, workspace_dir: str) -> Workspace:
    return Workspace(spark, workspace_dir)


def _make_history(
    workspace: Workspace,
    tables: TableFolder,
    exported: bool = False,
    imported: bool = False,
) -> History:
    if exported and imported:
        raise ValueError("choose either the exported or the imported snapshot")
    if imported:
        return History(
            exchange.load_imported_rows(workspace),
            lambda: workspace.load(exchange.ACCEPTED_PATH).path,
        )
    if exported:
        return History(
            snapshots.load_exported_rows(workspace),
            lambda: workspace.load(snapshots.SNAPSHOT_NAME).path,
        )
    return History(
        tables["hourly_snapshot"], lambda: tables.identity("hourly_snapshot")
    )


def _read_windows(spark: SparkSession, windows_path: str) -> DataFrame:
    if not Folder(spark, windows_path).exists():
        raise MissingInputError(f"{windows_path} does not exist")
    return spark.read.parquet(windows_path)


def _load_saved_models(
    workspace: Workspace,
    tables: Tables,
    trained: bool = False,
    imported_boosters: bool = False,
) -> DataFrame:
    if trained and imported_boosters:
        raise ValueError("choose either the trained or the imported models")
    if imported_boosters:
        return boosters.load_imported_models(workspace)
    return training.trained_models(workspace) if trained else tables["saved_models"]


def _load_predictions(
    workspace: Workspace, tables: Tables, trained: bool = False
) -> DataFrame:
    return (
        workspace.load(f"predictions/{PRICE.name}").rows
        if trained
        else tables["predictions"]
    )


def _make_months(
    first_month: date = MONTHS.first, last_month: date = MONTHS.last
) -> Months:
    return Months(first_month, last_month)


def run_log_health(workspace: Workspace) -> DataFrame:
    """Show the latest status of each step in the workspace's run log."""
    return monitoring.summarise_step_health(workspace.run_log.read())


def run_sql(
    workspace: Workspace, statement: str, table: str = snapshots.FEATURES_NAME
) -> DataFrame:
    """Register the published feature table and run a SQL statement that references it by name."""
    register_table(workspace, table)
    return workspace.spark.sql(statement)


def run_query(workspace: Workspace, name: str, tables_dir: str = ".") -> DataFrame:
    """Run a predefined query over the input tables and save the result as Parquet."""
    catalog = queries.catalog()
    if name not in catalog:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(catalog))}"
        )
    return workspace.save(
        f"results/{name}", catalog[name](workspace.spark, tables_dir)
    ).rows


# Parameters with these names are injected by their providers, resolved recursively; the rest become CLI options.
_PROVIDERS: dict[str, Callable[..., Any]] = {
    "tables": _make_tables,
    "workspace": _workspace,
    "history": _make_history,
    "frames": features.StoredFrames,
    "saved_models": _load_saved_models,
    "predictions": _load_predictions,
    "files": SnapshotFiles.from_path,
    "cutoffs": SplitCutoffs,
    "alerts": AlertConfig,
    "months": _make_months,
    "stress": StressWindowConfig,
    "windows": _read_windows,
}

COMMANDS: dict[str, Callable[..., Any]] = {
    "hourly-cycle": ingest.hourly_cycle,
    "refresh-weather": ingest.refresh_weather,
    "refresh-load": ingest.refresh_load,
    "refresh-prices": ingest.refresh_prices,
    "load-history": ingest.load_history,
    "weather-history": ingest.weather_history,
    "backfill-weather": ingest.backfill_weather,
    "backfill-prices": ingest.backfill_prices,
    "apply-weather-downloads": ingest.apply_weather_downloads,
    "merge-known-values": ingest.merge_known_values,
    "adopt-database": ingest.adopt_database,
    "run-log-health": run_log_health,
    "rebuild-features": snapshots.rebuild_features,
    "regional-load": snapshots.report_regional_load,
    "export-quoted": exchange.export_quoted,
    "import-quoted": exchange.import_quoted,
    "export-snapshot": snapshots.export_snapshot,
    "import-snapshots": snapshots.import_snapshots,
    "validate-snapshots": snapshots.validate_snapshots,
    "snapshot-manifest": snapshots.write_manifest,
    "feeds-to-snapshot": snapshots.feeds_to_snapshot,
    "exports-to-training-frames": snapshots.exports_to_training_frames,
    "demand-training-frame": features.write_demand_training,
    "calendar-features": features.write_calendar_features,
    "demand-features": features.write_demand_features,
    "validate-prices": features.validate_prices,
    "price-training-frame": features.write_price_training,
    "price-features": features.write_price_features,
    "price-baselines": evaluation.evaluate_price_baselines,
    "backtest-naive": evaluation.backtest_naive,
    "backtest-ridge-calendar": evaluation.backtest_ridge_calendar,
    "backtest-ridge-lag": evaluation.backtest_ridge_lag,
    "backtest-boosted": evaluation.backtest_boosted,
    "backtest-windows": evaluation.backtest_windows,
    "backtest-stress": evaluation.backtest_stress,
    "refit-windows": evaluation.refit_windows,
    "refit-stress": evaluation.refit_stress,
    "compare-backtests": evaluation.compare_backtests,
    "archive-backtests": archive.archive_backtests,
    "extend-archive": archive.extend_archive,
    "backtest-standings": archive.report_standings,
    "train-demand": training.train_demand,
    "train-price": training.train_price,
    "train-pooled-ridge": training.train_pooled_ridge,
    "train-gap-tolerant-price": training.train_gap_tolerant_price,
    "validation-curves": training.report_validation_curves,
    "export-boosters": boosters.export_boosters,
    "import-boosters": boosters.import_boosters,
    "audit-boosters": boosters.audit_boosters,
    "select-demand-models": selection.select_demand_models,
    "refit-candidate": selection.refit_candidate,
    "choose-demand-models": selection.choose_demand_models,
    "winning-predictions": selection.winning_predictions,
    "diagnose-prices": evaluation.diagnose_price_errors,
    "rank-price-models": evaluation.rank_price_models,
    "export-demand-holdout": evaluation.export_demand_holdout,
    "forecast-demand": publishing.forecast_demand,
    "forecast-price": publishing.forecast_price,
    "forecast-with": publishing.forecast_with,
    "publish-forecasts": publishing.publish_forecasts,
    "publish-decisions": publishing.publish_decisions,
    "snapshot-to-decisions": publishing.snapshot_to_decisions,
    "feeds-to-decisions": live.feeds_to_decisions,
    "update-alerts": live.update_alerts,
    "alert-history": live.alert_history,
    "reindex-bundles": publishing.reindex_bundles,
    "backtest-decisions": reviews.backtest_decisions,
    "forecast-accuracy": reviews.report_forecast_accuracy,
    "newest-bundles": dashboard.report_newest_bundles,
    "dashboard": dashboard.report_zone_figures,
    "dashboard-history": dashboard.report_daily_figures,
    "question-contexts": dashboard.report_question_contexts,
    "stream-feeds": feed_upserts.upsert_feeds,
    "stream-hourly-prices": hourly_prices.roll_up_prices,
    "stream-readings": readings.deduplicate_readings,
    "stream-settled-demand": settled_demand.settle_demand,
    "stream-demand-features": demand_features.maintain_features,
    "stream-price-forecasts": price_forecasts.forecast_prices,
    "stream-dashboard": decision_view.maintain_view,
    "sql": run_sql,
    "query": run_query,
}

_CONVERTERS = {
    datetime: as_utc,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="zonecast", description="Electricity demand and price forecasting jobs."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _options(job).values():
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on a missing input, an invalid argument or a failed check."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)
    options["spark"] = SparkSession.getActiveSession() or build_session(
        options["master"]
    )
    try:
        _display_result(_call_with_dependencies(COMMANDS[options["command"]], options))
    except (ZonecastError, ValueError) as error:
        print(f"zonecast: {error}", file=sys.stderr)
        return 1
    return 0


def _options(function: Callable[..., Any]) -> dict[str, inspect.Parameter]:
    options = {}
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        if name in _PROVIDERS:
            options |= _options(_PROVIDERS[name])
        elif name != "spark":
            options[name] = parameter
    return options


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": _CONVERTERS[option_type]}
    )
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _call_with_dependencies(
    function: Callable[..., Any], options: dict[str, Any]
) -> Any:
    parameters = inspect.signature(function).parameters
    return function(
        **{
            name: (
                _call_with_dependencies(_PROVIDERS[name], options)
                if name in _PROVIDERS
                else options[name]
            )
            for name in parameters
        }
    )


def _display_result(result: Any) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, live.LiveRun):
        result.figures().show()
    elif isinstance(result, Output):
        print(result.path)
