"""Tests comparing model refits on arbitrary test windows with per-window reference fits and the monthly backtests."""

import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    utc_time,
    frame,
    fit_reference_ridge,
    get_physical_plan,
    records,
    to_pandas,
    write_tables,
)
from tests.samples import history
from zonecast import cli
from zonecast.operators.series import Series
from zonecast.plans import window_refits
from zonecast.plans.frames import DEMAND_TARGET, History
from zonecast.plans.targets import DEMAND
from zonecast.storage.scratch import materialize
from zonecast.storage.workspace import Workspace

WINDOWS = "zone_id string, window_kind string, test_start timestamp, test_end timestamp"
FEATURES = list(DEMAND.task.features)
SMALL_DEMAND_TARGET = replace(
    DEMAND,
    boosting=replace(DEMAND.boosting, max_rounds=30, rounds_without_validation=20),
)


@pytest.fixture(scope="module")
def model_frame(spark):
    """Demand model features for one zone with a two-month gap and one zone with a late start."""
    rows = history("north", "2024-05-01", 2300) + history(
        "north", "2024-10-10", 600, seed=2
    )
    rows += history("south", "2024-07-20", 1100, seed=1)
    return materialize(History(frame(spark, "hourly_snapshot", rows)).demand_model)


def test_ridge_refits_match_reference_fit_per_window(spark, model_frame, either_layout):
    rng, windows = random.Random(1), []
    for _ in range(60):
        start = rng.randrange(5000) + rng.choice([0, 0.5])
        bounds = utc_time("2024-04-20", start), utc_time(
            "2024-04-20", start + rng.randrange(-20, 1200)
        )
        windows.append(
            (
                rng.choice(["north", "north", "south", "absent"]),
                rng.choice(["drawn", None]),
                *bounds,
            )
        )
    windows += [
        ("north", "from the gap on", utc_time("2024-09-25"), end)
        for end in (utc_time("2024-10-20"), utc_time("2200-01-01"))
    ] * 2
    invalid_windows = [
        ("north", "open", None, utc_time("2024-08-01")),
        (None, "nowhere", utc_time("2024-07-01"), utc_time("2024-08-01")),
    ]
    results_df = window_refits.ridge_errors(
        model_frame,
        Series.of(model_frame),
        frame(spark, WINDOWS, windows + invalid_windows),
    )

    model_pdf, expected = to_pandas(model_frame), {}
    for zone_id, kind, start, end in windows:
        zone_pdf = model_pdf[model_pdf.zone_id == zone_id]
        train = zone_pdf[zone_pdf.ts < utc_time(start.isoformat(), -24)]
        test = zone_pdf[zone_pdf.ts.between(start, end)]
        if len(train) and len(test):
            errors = (
                fit_reference_ridge(train[FEATURES], train[DEMAND_TARGET])(test)
                - test[DEMAND_TARGET]
            )
            naive_mae = (test.demand_mw - test[DEMAND_TARGET]).abs().mean()
            metrics = (
                len(train),
                len(test),
                errors.abs().mean(),
                np.sqrt(np.square(errors).mean()),
                naive_mae,
            )
            expected[zone_id, kind, start, end] = pytest.approx(metrics)
    actual = records(results_df)
    assert len(actual) == len(expected) > 15
    for row in actual:
        metrics = tuple(
            row[name]
            for name in (
                "train_rows",
                "test_rows",
                "model_mae",
                "model_rmse",
                "naive_mae",
            )
        )
        assert (
            metrics
            == expected[
                row["zone_id"], row["window_kind"], row["test_start"], row["test_end"]
            ]
        )
    assert "NestedLoop" not in get_physical_plan(
        results_df
    ) and "Cartesian" not in get_physical_plan(results_df)


@pytest.mark.parametrize("refit", window_refits.REFIT_FUNCTIONS.values())
def test_refit_returns_no_rows_without_windows_and_rejects_negative_embargo(
    spark, model_frame, refit
):
    assert records(refit(model_frame, Series(), frame(spark, WINDOWS, []))) == []
    with pytest.raises(ValueError, match="embargo"):
        refit(model_frame, Series(), frame(spark, WINDOWS, []), -1)


def test_refit_windows_command_saves_report_and_summary(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", hourly_snapshot=history("north", "2024-06-01", 1500)
    )
    weeks = [
        (
            "north",
            "week",
            utc_time("2024-07-15", 24 * day),
            utc_time("2024-07-22", 24 * day),
        )
        for day in range(3)
    ]
    pq.write_table(arrow_table(WINDOWS, weeks), tmp_path / "windows.parquet")
    workspace_args = ["--workspace-dir", str(tmp_path / "work")]
    assert (
        cli.main(["demand-training-frame", "--tables-dir", tables_dir, *workspace_args])
        == 0
    )
    assert (
        cli.main(["calendar-features", *workspace_args])
        == cli.main(["demand-features", *workspace_args])
        == 0
    )

    refit_args = [
        "refit-windows",
        "--windows-path",
        str(tmp_path / "windows.parquet"),
        *workspace_args,
    ]
    assert (cli.main([*refit_args, "--model", "lasso"]), cli.main(refit_args)) == (1, 0)
    report = Workspace(spark, tmp_path / "work").load(
        "reports/backtest_summaries/windows_ridge"
    )
    summary = {row["measure"]: row for row in records(report.rows)}
    assert summary["model_mae"]["n_windows"] == 3
    assert summary["model_mae"]["mean"] < summary["naive_mae"]["mean"]
