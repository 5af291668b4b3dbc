"""Diagnostic queries for saved predictions and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs import boosters, evaluation
from zonecast.plans import diagnostics, forecasts
from zonecast.queries.features import read_history
from zonecast.sources.tables import read_table
from zonecast.storage.workspace import Workspace


def price_error_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price error metrics overall, by price regime and by hour of day."""
    return evaluation.diagnose_price_errors(
        Workspace.scratch(spark), read_table(spark, data_dir, "predictions")
    )


def price_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank saved price predictions against the persistence and rolling-mean baselines on the same hours."""
    predictions = read_table(spark, data_dir, "predictions")
    return evaluation.rank_price_models(
        Workspace.scratch(spark), predictions, read_history(spark, data_dir)
    )


def price_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of actual prices, predictions and errors for each zone."""
    return diagnostics.residual_summary(read_table(spark, data_dir, "predictions"))


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of price errors and demand residuals."""
    return diagnostics.error_histograms(read_table(spark, data_dir, "predictions"))


def worst_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's 20 largest absolute price errors, with the persistence baseline for comparison."""
    return diagnostics.worst_errors(
        read_table(spark, data_dir, "predictions"),
        read_history(spark, data_dir).price_model,
    )


def demand_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test splits with the saved demand models and compute residuals."""
    saved_models = read_table(spark, data_dir, "saved_models")
    return evaluation.export_demand_holdout(
        Workspace.scratch(spark), read_history(spark, data_dir), saved_models
    )


def demand_residuals_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error metrics of saved demand predictions for the validation and test splits."""
    return diagnostics.demand_bias(read_table(spark, data_dir, "predictions"))


def prediction_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether saved predictions join one-to-one to their model frames."""
    return diagnostics.check_alignment(
        read_table(spark, data_dir, "predictions"),
        read_history(spark, data_dir).model_frames,
    )


def inspection_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first week of price predictions and two summer weeks of demand predictions."""
    return diagnostics.select_inspection_periods(
        read_table(spark, data_dir, "predictions")
    )


def top_features_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 features by gain for each current model."""
    return forecasts.feature_gains(read_table(spark, data_dir, "saved_models"))


def model_exchange_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current model's predictions on its zone's history before and after an XGBoost JSON round trip."""
    workspace = Workspace.scratch(spark)
    models = read_table(spark, data_dir, "saved_models")
    return boosters.verify_export(
        workspace,
        read_history(spark, data_dir),
        models,
        (workspace.root / "exports").path,
    )
