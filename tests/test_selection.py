"""Tests for selecting each zone's demand model from stored predictions."""

import shutil
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import (
    utc_time,
    frame,
    fit_reference_ridge,
    get_physical_plan,
    records,
    to_pandas,
    collect_tuples,
)
from tests.samples import history
from zonecast.jobs import selection
from zonecast.plans.frames import History
from zonecast.plans.splits import SplitCutoffs
from zonecast.plans.targets import DEMAND
from zonecast.storage.workspace import Workspace

CUTOFFS = SplitCutoffs(utc_time("2025-06-30T23:00Z"), utc_time("2025-07-08T23:00Z"))


@pytest.fixture(scope="module")
def frames(spark):
    rows = history("rhythmic", "2025-06-01", 1100)
    rows += [("flat", utc_time("2025-06-01", hour), 500.0) for hour in range(900)]
    rows += [
        ("growing", utc_time("2025-06-01", hour), 500.0 + hour) for hour in range(1100)
    ]
    rows += (
        history("early", "2025-06-01", 250)
        + history("late", "2025-07-02", 250)
        + history("new", "2025-07-02", 20)
    )
    return History(frame(spark, "hourly_snapshot", rows))


@pytest.fixture(scope="module")
def selected(spark, frames, tmp_path_factory):
    workspace = Workspace(spark, tmp_path_factory.mktemp("selected"))
    selection.select_demand_models(workspace, frames, CUTOFFS)
    return workspace


@pytest.fixture(scope="module")
def choices(selected):
    return {
        row["zone_id"]: row
        for row in records(selected.load(selection.CHOSEN_MODELS_PATH).rows)
    }


@pytest.fixture
def copy(selected, workspace):
    shutil.copytree(selected.root.path, workspace.root.path)
    return workspace


def test_selects_lowest_validation_mae_and_breaks_ties_by_simplest_model(
    selected, choices
):
    assert choices.keys() == {"rhythmic", "flat", "growing"}
    for choice in choices.values():
        assert choice["chosen_model"] == min(
            selection.CANDIDATES, key=lambda name: choice[f"{name}_mae"]
        )
    flat = choices["flat"]
    assert (
        flat["chosen_model"],
        flat["boosted_mae"],
        flat["test_rows"],
        flat["test_mae"],
    ) == ("naive", 0, 0, None)
    assert [point["yhat_demand_mw"] for point in flat["demand_24h"]] == [500.0] * 24

    skip_reasons = dict(
        collect_tuples(selected.load("reports/skipped_zones/model_selection").rows)
    )
    assert skip_reasons == {
        "early": "no_val_rows",
        "late": "no_train_rows",
        "new": "no_rows",
    }


def test_selected_ridge_metrics_and_forecasts_match_numpy(frames, choices):
    pdf = to_pandas(CUTOFFS.assign(frames.demand_model).where("zone_id = 'growing'"))
    choice = choices["growing"]
    train = pdf[pdf.split_name == "train"]
    predictions = fit_reference_ridge(
        train[list(DEMAND.task.features)], train[DEMAND.task.label]
    )(pdf)
    split_mae = (
        (predictions - pdf[DEMAND.task.label]).abs().groupby(pdf.split_name).mean()
    )

    assert (choice["chosen_model"], choice["naive_mae"], choice["val_rows"]) == (
        "ridge",
        24,
        8 * 24,
    )
    assert (choice["ridge_mae"], choice["test_mae"]) == pytest.approx(
        (split_mae["val"], split_mae["test"]), rel=1e-4
    )
    assert [point["feature_ts"] for point in choice["demand_24h"]] == list(pdf.ts[-24:])
    assert [point["yhat_demand_mw"] for point in choice["demand_24h"]] == pytest.approx(
        predictions[-24:]
    )


def test_reloaded_trees_match_best_validation_iteration(choices):
    for choice in choices.values():
        curve = choice["val_curve"]
        assert choice["boosted_rmse"] == pytest.approx(min(curve))
        assert len(curve) == min(
            np.argmin(curve) + 1 + DEMAND.boosting.patience, DEMAND.boosting.max_rounds
        )


def test_refit_candidate_overwrites_only_its_partitions(copy, frames):
    table = copy.partitioned(selection.HOLDOUT_LAYOUT)
    before = table.partitions()
    refitted_df = selection.refit_candidate(
        copy,
        frames,
        "ridge",
        SplitCutoffs(CUTOFFS.train_end, utc_time("2026-01-01T00:00Z")),
    )

    changed = {name for name, _ in before.items() ^ table.partitions().items()}
    assert len(before) == 6 and changed == {
        "model_name=ridge/split_name=val",
        "model_name=ridge/split_name=test",
    }
    assert set(collect_tuples(refitted_df, "model_name", "split_name")) == {
        ("ridge", "val")
    }
    with pytest.raises(ValueError, match="must be among"):
        selection.refit_candidate(copy, frames, "oracle")


def test_selected_model_join_uses_dynamic_partition_pruning(copy):
    for name, partition_dir in (
        copy.partitioned(selection.HOLDOUT_LAYOUT).partitions().items()
    ):
        if not name.startswith("model_name=naive/"):
            for file in Path(partition_dir).glob("*.parquet"):
                file.write_text("corrupted for the test")

    predictions_df = selection.winning_predictions(copy, "flat")
    assert "dynamicpruningexpression(model_name" in get_physical_plan(predictions_df)
    assert set(collect_tuples(predictions_df, "zone_id", "model_name", "y_pred")) == {
        ("flat", "naive", 500.0)
    }
