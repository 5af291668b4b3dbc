"""Queries for baseline, ridge and gradient-boosted models and their backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import archive, evaluation, selection, training
from zonecast.parallel import run_concurrently
from zonecast.plans import backtests, baselines, linear_models
from zonecast.plans.frames import CALENDAR_FEATURES
from zonecast.plans.splits import DEFAULT_CUTOFFS
from zonecast.plans.targets import DEMAND
from zonecast.queries.features import read_history
from zonecast.storage.workspace import Workspace


def naive_demand_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-zone error metrics for the naive forecast, which predicts tomorrow's demand as today's."""
    return baselines.naive_demand_errors(read_history(spark, data_dir).demand_training)


def naive_demand_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive forecast's error metrics for the training, validation and test splits."""
    split_df = DEFAULT_CUTOFFS.assign(read_history(spark, data_dir).demand_training)
    return baselines.naive_demand_errors(split_df, ["zone_id", "split_name"])


def naive_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly error metrics for the naive forecast."""
    return evaluation.backtest_naive(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def price_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the persistence and 24-hour rolling mean price baselines."""
    return evaluation.evaluate_price_baselines(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def ridge_demand_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test error metrics for each zone's ridge demand model."""
    history = read_history(spark, data_dir)
    return linear_models.holdout_errors(history.demand_model, history.series)


def ridge_calendar_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly expanding-window backtest of a ridge model with calendar features only."""
    return evaluation.backtest_ridge_calendar(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def ridge_lag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly expanding-window backtest of a ridge model with all 15 features."""
    return evaluation.backtest_ridge_lag(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def pooled_ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling parameters and coefficients of a ridge demand model pooled across all zones."""
    return training.train_pooled_ridge(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def boosted_demand_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted demand models and return validation and test predictions with the naive baseline."""
    predictions = training.train_demand(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )
    return predictions.selectExpr(
        "zone_id",
        "ts",
        "split_name",
        "y_true",
        "y_baseline AS pred_naive",
        "y_pred",
        "best_iteration",
    )


def boosted_price_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted price models and return test predictions with the persistence baseline."""
    predictions = training.train_price(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )
    return predictions.selectExpr(
        "zone_id",
        "ts",
        "y_true",
        "y_baseline AS pred_persistence",
        "y_pred",
        "best_iteration",
    )


def zone_validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's price model errors per boosting round until early stopping, and the best iteration."""
    workspace = Workspace.scratch(spark)
    training.train_price(workspace, read_history(spark, data_dir))
    return training.report_validation_curves(workspace)


def gap_tolerant_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a saved and reloaded price model that imputes and flags missing features."""
    predictions = training.train_gap_tolerant_price(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )
    return predictions.withColumnRenamed("y_baseline", "pred_persistence")


def demand_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's best demand model (naive, ridge or boosted) by validation error and forecast the next day."""
    return selection.select_demand_models(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def stress_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline error metrics around each price spike episode and in overlapping two-week reference windows."""
    return evaluation.backtest_stress(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def stress_ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge and naive demand error metrics, refitting ridge before each spike episode and two-week window."""
    return evaluation.refit_stress(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's monthly backtest windows, flagging a partial last month."""
    return backtests.zone_windows(read_history(spark, data_dir).demand_model)


def boosted_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest boosted demand models monthly, using the last 30 days of each training window for early stopping."""
    return evaluation.backtest_boosted(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )


def backtest_comparison_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the naive, ridge and boosted backtests and compare monthly error metrics from their stored reports."""
    workspace = Workspace.scratch(spark)
    history = read_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: evaluation.backtest_boosted(workspace, history),
        lambda: evaluation.backtest_ridge_lag(workspace, history),
        lambda: evaluation.backtest_naive(workspace, history),
    )
    return evaluation.compare_backtests(workspace)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise and rank the naive and both ridge models over their common backtest months."""
    history = read_history(spark, data_dir)
    return backtests.rank_models(
        {
            "naive": backtests.naive_backtest(history.demand_training),
            "ridge_calendar": backtests.ridge_backtest(
                history.calendar, history.series, CALENDAR_FEATURES
            ),
            "ridge_lag": backtests.ridge_backtest(
                history.demand_model, history.series, DEMAND.task.features
            ),
        }
    )


def backtest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive backtests through June 2025, extend the archive, and rank the naive and both ridge models per month."""
    workspace = Workspace.scratch(spark)
    history = read_history(spark, data_dir)
    archive.archive_backtests(
        workspace, history, backtests.Months(last=date(2025, 6, 1))
    )
    archive.extend_archive(workspace, history)
    return archive.report_standings(workspace)
