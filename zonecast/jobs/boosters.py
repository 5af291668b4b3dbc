"""Export and import tree models as XGBoost JSON files, and validate imported models before use."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, array_of, derive, project, text
from zonecast.functions.numbers import mean_absolute_error
from zonecast.functions.parsing import parse_timestamp
from zonecast.jobs.features import Frames
from zonecast.operators.scoring import score_multiple_models
from zonecast.operators.series import ZONE, Series
from zonecast.plans.forecasts import select_usable_models, current_models
from zonecast.plans.targets import DEMAND, TARGETS, ForecastTarget
from zonecast.sources.booster_json import build_booster_documents, parse_boosters
from zonecast.sources.files import FileSet
from zonecast.storage.formats import write_rows
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace

IMPORTED_MODELS_PATH = "models/imported"
ROUNDING_TOLERANCE = 1e-5
"""Upper bound on the relative prediction error caused by single-precision rounding."""

_ID_COLUMNS = ("model_id", "zone_id", "target_name", "saved_at")
_MODEL_COLUMNS = ("feature_names", "base_score", "best_iteration", "trees")


def export_boosters(
    workspace: Workspace, saved_models: DataFrame, folder: str
) -> DataFrame:
    """Export each zone's current tree models to a new folder as XGBoost JSON, one file and subfolder per model.

    The report lists each model's subfolder, or null if the model was skipped because it has no usable feature list.
    """
    name_expr = "concat_ws('.', left(regexp_replace(zone_id, '[^A-Za-z0-9-]', '_'), 100), target_name, model_id)"
    current_df = _union_over_targets(
        lambda target: current_models(saved_models, target)
    )
    with staged(
        derive(
            current_df, model=f"IF(array_size(unknown_features) = 0, {name_expr}, NULL)"
        )
    ) as (models_df, _):
        write_rows(
            build_booster_documents(models_df.where("model IS NOT NULL"), "model"),
            str(folder),
            "json",
            ["model"],
        )
        return workspace.report(
            "exported_boosters",
            project(models_df, *_ID_COLUMNS, subfolder="'model=' || model"),
        ).rows


def import_boosters(
    workspace: Workspace, path: str, zone_id: str | None = None, pattern: str = "*.json"
) -> DataFrame:
    """Import an XGBoost JSON file, or a folder of them, replacing the previous import.

    A model's zone comes from ``zone_id``, falling back to its attributes and then to its subfolder name.
    Its target is the one whose features include all of the model's. If several models share a zone and target,
    the most recently saved is used. The report has one row per file, with the rejection reason, if any.
    """
    files_df = FileSet(workspace.spark, path, pattern).contents()
    parsed_df = parse_boosters(
        project(files_df, "file_name", "modified_at", body="CAST(content AS STRING)")
    )
    subfolder_expr = "try_element_at(split(file_name, '/'), -2)"
    target_cases = " ".join(
        f"WHEN array_size(array_except(feature_names, {array_of(map(text, target.task.features))})) = 0 THEN '{name}'"
        for name, target in TARGETS.items()
    )
    resolved_df = derive(
        parsed_df,
        model_id="coalesce(try_cast(attributes.model_id AS BIGINT), xxhash64(file_name, modified_at))",
        zone_id=(
            f"coalesce(attributes.zone_id, {subfolder_expr})"
            if zone_id is None
            else text(zone_id)
        ),
        target_name=f"CASE WHEN array_size(feature_names) = 0 THEN NULL {target_cases} END",
        saved_at=f"coalesce({parse_timestamp('attributes.saved_at')}, modified_at)",
    )
    unresolved_reason = "CASE WHEN target_name IS NULL THEN 'unknown_features' WHEN zone_id IS NULL THEN 'no_zone' END"
    with staged(
        project(
            resolved_df,
            "file_name",
            *_ID_COLUMNS,
            *_MODEL_COLUMNS,
            reason=f"coalesce(reason, {unresolved_reason})",
        )
    ) as (staged_df, _):
        for name in TARGETS:
            models_df = staged_df.where(
                f"reason IS NULL AND target_name = '{name}'"
            ).select(*_ID_COLUMNS, *_MODEL_COLUMNS)
            workspace.save(
                f"{IMPORTED_MODELS_PATH}/{name}", models_df, facts={"target_name": name}
            )
        return workspace.report(
            "imported_boosters", staged_df.drop(*_MODEL_COLUMNS)
        ).rows


def load_imported_models(workspace: Workspace) -> DataFrame:
    """Load the demand and price models from the latest import, using the ``saved_models`` schema."""
    return _union_over_targets(
        lambda target: workspace.load(f"{IMPORTED_MODELS_PATH}/{target.name}").rows
    )


def audit_boosters(
    workspace: Workspace, frames: Frames, saved_models: DataFrame
) -> DataFrame:
    """Score all complete rows with each zone's current and imported models, and report the differences.

    A prediction counts as changed if the difference exceeds the single-precision rounding tolerance.
    """
    return _write_audit_report(
        workspace, frames, saved_models, load_imported_models(workspace)
    )


def verify_export(
    workspace: Workspace, frames: Frames, saved_models: DataFrame, folder: str
) -> DataFrame:
    """Round-trip the current models through export and import, and report any prediction differences."""
    if (
        export_boosters(workspace, saved_models, folder)
        .where("subfolder IS NOT NULL")
        .isEmpty()
    ):
        return _write_audit_report(
            workspace, frames, saved_models, saved_models.limit(0)
        )
    import_boosters(workspace, folder)
    return audit_boosters(workspace, frames, saved_models)


def _write_audit_report(
    workspace: Workspace,
    frames: Frames,
    saved_models: DataFrame,
    imported_df: DataFrame,
) -> DataFrame:
    def compare_predictions(target: ForecastTarget) -> DataFrame:
        features_df = frames.demand_model if target is DEMAND else frames.price_model
        return _prediction_differences(
            features_df, frames.series, target, saved_models, imported_df
        )

    return workspace.report(
        "booster_audit", _union_over_targets(compare_predictions), "parquet"
    ).rows


def _prediction_differences(
    features_df: DataFrame,
    series: Series,
    target: ForecastTarget,
    current_df: DataFrame,
    imported_df: DataFrame,
) -> DataFrame:
    """Compare current and imported predictions per zone, scoring both in one pass to pair them without a shuffle."""
    examples_df = project(
        features_df, "zone_id", "ts", *target.task.features, y_true=target.task.label
    )
    models_by_column = {
        "y_current": select_usable_models(current_df, target),
        "y_imported": select_usable_models(imported_df, target),
    }
    scored_df = score_multiple_models(
        examples_df, models_by_column, series, ["y_true"], complete_only=True
    )
    abs_diff = "abs(y_imported - y_current)"
    return aggregate(
        derive(scored_df, target_name=text(target.name)),
        [*ZONE, "target_name"],
        n_rows="count(*)",
        n_changed=f"count_if({abs_diff} > {ROUNDING_TOLERANCE}D * greatest(abs(y_current), 1))",
        max_change=f"max({abs_diff})",
        current_mae=mean_absolute_error("y_current - y_true"),
        imported_mae=mean_absolute_error("y_imported - y_true"),
    )


def _union_over_targets(build_df: Callable[[ForecastTarget], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(build_df, TARGETS.values()))
