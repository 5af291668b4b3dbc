"""Queries that build forecasts, insights, recommendations and published bundles from saved models."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.expressions import derive, text
from zonecast.jobs import live, publishing, reviews, training
from zonecast.parallel import run_concurrently
from zonecast.plans import dashboard, documents, insights, locations, recommendations
from zonecast.plans.digests import serving_digest
from zonecast.plans.insights import DEFAULT_ALERT_CONFIG, AlertConfig
from zonecast.plans.outlook import Outlook
from zonecast.plans.targets import PRICE
from zonecast.queries.features import read_history
from zonecast.queries.ingestion import REFRESH_TIME
from zonecast.sources.tables import TableFolder, read_table
from zonecast.storage.bundle_store import BundleStore
from zonecast.storage.workspace import Workspace


def _read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def _prepare_outlook(spark: SparkSession, data_dir: str, **options) -> Outlook:
    return Outlook.prepare(
        read_history(spark, data_dir).model_frames,
        _read_saved_models(spark, data_dir),
        **options,
    )


def forecast_demand_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 24 hours of demand for each zone."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    return publishing.forecast_demand(Workspace.scratch(spark), history, models)


def forecast_price_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's price for each zone."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    return publishing.forecast_price(Workspace.scratch(spark), history, models)


def saved_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled ridge demand model and per-zone price tree models, then reload them by path and forecast."""
    workspace = Workspace.scratch(spark)
    history = read_history(spark, data_dir)
    series = history.series

    def forecast_demand() -> DataFrame:
        training.train_pooled_ridge(workspace, history)
        return publishing.forecast_with(
            workspace, history, workspace.load(training.POOLED_RIDGE).path
        )

    def forecast_price() -> DataFrame:
        with training.price_examples(history) as examples_df:
            training.train_price_on(workspace, examples_df, series)
            model_path = workspace.load(f"models/{PRICE.name}").path
            return publishing.forecast_with(
                workspace, history.with_price_model(examples_df), model_path
            )

    demand, price = run_concurrently(spark, forecast_demand, forecast_price)
    demand = derive(demand, model_kind=text("linear"))
    price = derive(price, model_kind=text("trees"))
    return demand.unionByName(price, allowMissingColumns=True)


def scoring_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each configured zone and target is ready for scoring and insights, with the reason if not."""
    zone_ids = read_table(spark, data_dir, "zones").select("zone_id")
    return _prepare_outlook(spark, data_dir, digest=serving_digest).readiness(zone_ids)


def insight_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand-peak and price-regime thresholds for each zone."""
    history = read_history(spark, data_dir)
    return insights.frame_thresholds(history.model_frames, history.zone_ids)


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds from the raw history using approximate percentiles with bounded rank error."""
    return insights.sketched_thresholds(read_table(spark, data_dir, "hourly_snapshot"))


def demand_peak_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast hours at or above each peak threshold and the top three hours per zone."""
    return _prepare_outlook(spark, data_dir).demand_insights().drop("demand_forecast")


def price_regime_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zone's next-hour price as normal, high or spike, and flag unusually large price changes."""
    return _prepare_outlook(spark, data_dir).price_insights().drop("price_forecast")


def zone_recommendations(
    spark: SparkSession, data_dir: str, alerts: AlertConfig = DEFAULT_ALERT_CONFIG
) -> DataFrame:
    """Return rule-based recommendations for each zone, with severity, reason and evidence."""
    return recommendations.recommendation_rows(
        _prepare_outlook(spark, data_dir, alerts=alerts).advice()
    )


def forecast_only_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each zone's forecast document and read it back."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    published = publishing.publish_forecasts(Workspace.scratch(spark), history, models)
    return published.rows.withColumnRenamed("generated_at_utc", "generated_at")


def decision_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each zone's decision bundle and read back its key metrics."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    return documents.key_figures(
        publishing.publish_decisions(Workspace.scratch(spark), history, models).rows
    )


def published_decision_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decision bundles and return the dashboard metrics read from them."""
    workspace = Workspace.scratch(spark)
    publishing.publish_decisions(
        workspace, read_history(spark, data_dir), _read_saved_models(spark, data_dir)
    )
    metrics_df = dashboard.zone_figures(BundleStore(workspace).newest())
    return metrics_df.drop("file_name", "modified_at", "last_updated")


def snapshot_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models, publish bundles with them and return each zone's decisions."""
    published = publishing.snapshot_to_decisions(
        Workspace.scratch(spark), read_history(spark, data_dir)
    )
    return documents.key_figures(published.rows).selectExpr(
        "zone_id",
        "demand_as_of",
        "price_as_of",
        "demand_p95",
        "price_p95",
        "price_p99",
        "array_max(demand_24h.yhat_demand_mw) AS peak_forecast_mw",
        "predicted_price",
        "rec_types[0] AS demand_rec",
        "regime",
    )


def feeds_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline once on the landed feeds and return each zone's forecasts, decisions and freshness."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    run = live.feeds_to_decisions(
        Workspace.scratch(spark),
        TableFolder(spark, data_dir),
        history,
        models,
        REFRESH_TIME,
    )
    return run.figures()


def live_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's latest recommendations and raised or cleared alerts for live runs at +0, +1 and +24 hours."""
    workspace = Workspace.scratch(spark)
    tables = TableFolder(spark, data_dir)
    for hour_offset in (0, 1, 24):
        history = read_history(spark, data_dir)
        as_of = REFRESH_TIME + timedelta(hours=hour_offset)
        live.update_alerts(workspace, tables, history, tables["saved_models"], as_of)
    return live.alert_history(workspace)


def decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily decision runs, comparing the alerts they would have raised with actual outcomes."""
    history = read_history(spark, data_dir)
    models = _read_saved_models(spark, data_dir)
    return reviews.backtest_decisions(Workspace.scratch(spark), history, models)


def price_signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the regime and volatility rules trigger on saved price predictions, by actual regime."""
    return insights.backtest_signals(
        read_table(spark, data_dir, "predictions"), read_history(spark, data_dir)
    )


def location_price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's high and spike hours using its zone's exact price percentiles."""
    return locations.regime_counts(read_table(spark, data_dir, "price_quotes"))
