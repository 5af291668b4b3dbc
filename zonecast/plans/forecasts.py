"""Forecasting with saved models: model selection, readiness checks and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.clock import add_hours
from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    struct_of,
    text,
)
from zonecast.functions.signals import MIN_HISTORY_ROWS
from zonecast.operators.ranking import top_k_per_group
from zonecast.operators.scoring import score
from zonecast.operators.series import ZONE, Series
from zonecast.plans.digests import recent_rows
from zonecast.plans.splits import DEFAULT_CUTOFFS, SplitCutoffs
from zonecast.plans.targets import DEMAND, ForecastTarget

CANNOT_FORECAST = "status NOT IN ('ready', 'short_history')"

_NEWEST_FIRST = "saved_at DESC, model_id DESC"


def current_models(saved_models: DataFrame, target: ForecastTarget) -> DataFrame:
    """Return each zone's latest model for a target, listing features missing from the frame in ``unknown_features``."""
    latest = top_k_per_group(
        saved_models.where(f"target_name = {text(target.name)}"), ZONE, _NEWEST_FIRST, 1
    )
    available_features = array_of(map(text, target.task.features))
    return derive(
        latest, unknown_features=f"array_except(feature_names, {available_features})"
    )


def select_usable_models(saved_models: DataFrame, target: ForecastTarget) -> DataFrame:
    """Return the current models that have a usable feature list, with no fallback to older versions."""
    return current_models(saved_models, target).where(
        "array_size(unknown_features) = 0"
    )


def forecast(
    digest: DataFrame, saved_models: DataFrame, target: ForecastTarget
) -> DataFrame:
    """Generate forecasts from each zone's latest rows. :func:`readiness` reports why a zone has none."""
    scored = score(
        recent_rows(digest, target.horizon),
        select_usable_models(saved_models, target),
        Series(),
        keep=["ts", "model_id"],
        complete_only=True,
    )
    return format_forecasts(scored, target, "model_id")


def format_forecasts(
    scored: DataFrame, target: ForecastTarget, *passthrough_cols: str
) -> DataFrame:
    """Select predictions under the target's output column name, with their feature and forecast timestamps."""
    timestamp_exprs = (
        f"{add_hours('ts', target.horizon)} AS forecast_ts",
        "ts AS feature_ts",
    )
    return project(
        scored,
        "zone_id",
        *timestamp_exprs,
        *passthrough_cols,
        **{target.forecast_column: "y_pred"},
    )


def _null_features_sql(target: ForecastTarget) -> str:
    """Build a SQL expression listing the features that are null in any digest row to be scored."""
    row_null_features = array_of(
        f"IF(r.{name} IS NULL, {text(name)}, NULL)" for name in target.task.features
    )
    return f"array_compact(flatten(transform(slice(recent, 1, {target.horizon}), r -> {row_null_features})))"


def collect_forecasts_sql(target: ForecastTarget) -> str:
    """Build a SQL aggregate that collects a zone's forecasts into a small array sorted by time."""
    return f"sort_array(collect_list({struct_of('feature_ts', 'forecast_ts', target.forecast_column)}))"


def readiness(
    zone_ids: DataFrame,
    digest: DataFrame,
    saved_models: DataFrame,
    target: ForecastTarget,
) -> DataFrame:
    """Return each zone's status ('ready' or the first failed check) and any unknown or null features.

    A 'short_history' zone can be forecast, but has no thresholds to assess the forecast against.
    """
    zones = zone_ids.join(current_models(saved_models, target), "zone_id", "left").join(
        digest, "zone_id", "left"
    )
    status = f"""CASE
        WHEN model_id IS NULL THEN 'no_model'
        WHEN feature_names IS NULL THEN 'no_feature_list'
        WHEN array_size(unknown_features) > 0 THEN 'unknown_features'
        WHEN history_rows IS NULL THEN 'no_rows'
        WHEN array_size(null_features) > 0 THEN 'null_features'
        WHEN history_rows < {MIN_HISTORY_ROWS} THEN 'short_history'
        ELSE 'ready' END"""
    return project(
        derive(
            zones,
            null_features=f"coalesce(array_intersect(feature_names, {_null_features_sql(target)}), array())",
        ),
        "zone_id",
        target_name=text(target.name),
        model_id="model_id",
        history_rows="coalesce(history_rows, 0)",
        status=status,
        bad_features="array_sort(IF(array_size(unknown_features) > 0, unknown_features, null_features))",
    )


def holdout_predictions(
    frame: DataFrame,
    series: Series,
    saved_models: DataFrame,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Score every held-out hour of the demand frame with its zone's saved model."""
    holdout = project(
        cutoffs.held_out(frame),
        "zone_id",
        "ts",
        "split_name",
        *DEMAND.task.features,
        y_true=DEMAND.task.label,
    )
    scored = score(
        holdout,
        select_usable_models(saved_models, DEMAND),
        series,
        keep=["ts", "split_name", "y_true"],
    )
    return derive(scored, resid="y_true - y_pred")


def feature_gains(saved_models: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` features by mean split gain for each current model."""
    keys = ["zone_id", "target_name"]
    models = top_k_per_group(saved_models, keys, _NEWEST_FIRST, 1).where(
        "feature_names IS NOT NULL"
    )
    nodes = project(
        models, *keys, "model_id", "feature_names", "inline(flatten(trees))"
    )
    gains = aggregate(
        derive(
            nodes.where("feature_index IS NOT NULL"),
            feature_name="get(feature_names, feature_index)",
        ),
        [*keys, "model_id", "feature_name"],
        n_splits="count(*)",
        gain="avg(gain)",
    )
    top_features = top_k_per_group(
        gains, keys, "gain DESC, feature_name", k, "gain_rank"
    )
    return project(
        top_features, *keys, "gain_rank", "model_id", "feature_name", "n_splits", "gain"
    )
