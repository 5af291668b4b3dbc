"""Per-zone demand model selection based on the candidates' stored holdout predictions.

Predictions are partitioned by candidate and split, so one candidate can be refitted or read
without touching the others, and rerunning selection requires no training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project, text
from zonecast.functions.numbers import error_metric_exprs
from zonecast.jobs.features import Frames
from zonecast.jobs.training import fit_trees, split_sizes
from zonecast.operators.joins import join_per_group
from zonecast.operators.ranking import latest_rows
from zonecast.operators.series import ZONE, Series
from zonecast.plans import linear_models
from zonecast.plans.forecasts import collect_forecasts_sql
from zonecast.plans.saved_models import load_model
from zonecast.plans.splits import DEFAULT_CUTOFFS, SplitCutoffs
from zonecast.plans.targets import DEMAND
from zonecast.storage.partitioned_table import PartitionLayout
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace

CANDIDATES = {
    "naive": lambda df, series: linear_models.naive_model(df.sparkSession),
    "ridge": lambda df, series: linear_models.zone_models(
        df.where("split_name = 'train'"), series
    ),
    "boosted": lambda df, series: fit_trees(df, DEMAND),
}
"""Fit function for each candidate. Ties go to the earlier, simpler candidate."""

CANDIDATE_MODELS_PATH = "models/demand_candidates"
HOLDOUT_LAYOUT = PartitionLayout(
    "demand_candidates",
    "zone_id string, ts timestamp, y_true double, y_pred double, model_name string, split_name string",
    ("model_name", "split_name"),
)
CHOSEN_MODELS_PATH = "forecasts/chosen_demand_models"


def select_demand_models(
    workspace: Workspace, frames: Frames, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Fit all candidate demand models, select the best per zone on validation, and forecast the next day with it."""
    with staged(frames.demand_model) as (features_df, _):
        trainable_df = _filter_trainable_zones(
            workspace, frames, cutoffs.assign(features_df)
        )
        for candidate in CANDIDATES:
            _fit_candidate(workspace, trainable_df, frames.series, candidate)
        return _select_and_forecast(workspace, features_df, frames.series)


def refit_candidate(
    workspace: Workspace,
    frames: Frames,
    candidate: str,
    cutoffs: SplitCutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Refit one candidate demand model and overwrite only its stored predictions."""
    if candidate not in CANDIDATES:
        raise ValueError(
            f"the candidate must be among {', '.join(CANDIDATES)}, not {candidate}"
        )
    with staged(cutoffs.assign(frames.demand_model)) as (split_df, _):
        _fit_candidate(
            workspace,
            _filter_trainable_zones(workspace, frames, split_df),
            frames.series,
            candidate,
        )
    return (
        workspace.partitioned(HOLDOUT_LAYOUT)
        .read()
        .where(f"model_name = {text(candidate)}")
    )


def choose_demand_models(workspace: Workspace, frames: Frames) -> DataFrame:
    """Compare the candidates' stored predictions, then load each zone's best model and forecast the next day.

    Selection uses the lowest validation MAE; test metrics are for reporting only.
    """
    return _select_and_forecast(workspace, frames.demand_model, frames.series)


def _select_and_forecast(
    workspace: Workspace, features_df: DataFrame, series: Series
) -> DataFrame:
    saved_models = {
        candidate: workspace.load(f"{CANDIDATE_MODELS_PATH}/{candidate}")
        for candidate in CANDIDATES
    }
    metrics_df = aggregate(
        workspace.partitioned(HOLDOUT_LAYOUT).read(),
        ["zone_id", *HOLDOUT_LAYOUT.partition_by],
        eval_rows="count(*)",
        **error_metric_exprs("y_pred - y_true"),
    )
    best_df = _select_best_models(
        workspace.report("candidate_errors", metrics_df, "parquet").rows
    )
    curves_df = project(
        saved_models["boosted"].rows, "zone_id", val_curve="curve.val_rmse"
    )
    with staged(latest_rows(features_df, DEMAND.horizon).join(best_df, "zone_id")) as (
        latest_df,
        _,
    ):
        model_forecasts = (
            load_model(workspace.spark, model.path).forecast(
                latest_df.where(f"chosen_model = {text(name)}"), series.tasks
            )
            for name, model in saved_models.items()
        )
        forecasts_df = aggregate(
            reduce(DataFrame.unionByName, model_forecasts),
            ZONE,
            demand_24h=collect_forecasts_sql(DEMAND),
        )
        selection_cols = ["chosen_model", "test_mae"]
        columns = [
            *best_df.drop(*selection_cols).columns,
            "val_curve",
            *selection_cols,
            "demand_24h",
        ]
        return workspace.save(
            CHOSEN_MODELS_PATH,
            best_df.join(curves_df, "zone_id")
            .join(forecasts_df, "zone_id")
            .select(columns),
        ).rows


def winning_predictions(workspace: Workspace, zone_id: str) -> DataFrame:
    """Return the holdout predictions of a zone's selected model without scanning the other candidates' partitions."""
    best_df = project(
        workspace.load(CHOSEN_MODELS_PATH).rows, "zone_id", model_name="chosen_model"
    )
    # Dynamic partition pruning applies only if the zone's single row is the broadcast side of the join.
    zone_model_df = best_df.where(f"zone_id = {text(zone_id)}").hint("broadcast")
    return (
        workspace.partitioned(HOLDOUT_LAYOUT)
        .read()
        .join(zone_model_df, ["zone_id", "model_name"])
    )


def _filter_trainable_zones(
    workspace: Workspace, frames: Frames, split_df: DataFrame
) -> DataFrame:
    """Filter to zones that have both training and validation rows, and report the skipped zones."""
    status_expr = """CASE WHEN train_rows IS NULL THEN 'no_rows' WHEN train_rows = 0 THEN 'no_train_rows'
        WHEN val_rows = 0 THEN 'no_val_rows' END"""
    status_df = project(
        frames.zone_ids.join(split_sizes(split_df), "zone_id", "left"),
        "zone_id",
        status=status_expr,
    )
    skipped_df = workspace.report(
        "skipped_zones/model_selection", status_df.where("status IS NOT NULL")
    ).rows
    return join_per_group(split_df, skipped_df, frames.series, ZONE, "left_anti")


def _fit_candidate(
    workspace: Workspace, split_df: DataFrame, series: Series, candidate: str
) -> None:
    """Fit and save a candidate, then store holdout predictions from the reloaded model so they match later forecasts."""
    model_df = CANDIDATES[candidate](split_df, series)
    saved_model = workspace.save(
        f"{CANDIDATE_MODELS_PATH}/{candidate}",
        model_df,
        facts={"target_name": DEMAND.name},
    )
    holdout_df = derive(
        split_df.where("split_name != 'train'"), y_true=DEMAND.task.label
    )
    predictions_df = load_model(workspace.spark, saved_model.path).predict(
        holdout_df, series, ["ts", "split_name", "y_true"]
    )
    workspace.partitioned(HOLDOUT_LAYOUT).replace(predictions_df, model_name=candidate)


def _select_best_models(metrics_df: DataFrame) -> DataFrame:
    """Return the validation errors, the best model and its test error for each zone scored by all candidates."""

    def metric_expr(metric: str, candidate: str, split: str) -> str:
        return f"max({metric}) FILTER (WHERE model_name = {text(candidate)} AND split_name = {text(split)})"

    val_mae_aggs = {
        f"{candidate}_mae": metric_expr("mae", candidate, "val")
        for candidate in CANDIDATES
    }
    zone_metrics_df = aggregate(
        metrics_df,
        ZONE,
        **{
            f"{split}_rows": f"coalesce({metric_expr('eval_rows', 'naive', split)}, 0)"
            for split in ("val", "test")
        },
        **val_mae_aggs,
        boosted_rmse=metric_expr("rmse", "boosted", "val"),
        tested="map_from_entries(collect_list(struct(model_name, mae)) FILTER (WHERE split_name = 'test'))",
    ).dropna(subset=list(val_mae_aggs))
    when_clauses = " ".join(
        f"WHEN {candidate}_mae THEN {text(candidate)}" for candidate in CANDIDATES
    )
    best_df = derive(
        zone_metrics_df,
        chosen_model=f"CASE least({', '.join(val_mae_aggs)}) {when_clauses} END",
    )
    return derive(best_df, test_mae="tested[chosen_model]").drop("tested")
