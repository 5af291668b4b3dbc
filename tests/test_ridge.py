"""Tests that compare each ridge model with a NumPy reference fit on the same rows."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_rows_equal,
    utc_time,
    pandas_to_records,
    run_sql,
    to_pandas,
    write_tables,
)
from tests.samples import history
from zonecast.plans.frames import CALENDAR_FEATURES, DEMAND_TARGET
from zonecast.plans.targets import DEMAND
from zonecast.queries import features_sql, models, models_sql

FEATURES = list(DEMAND.task.features)
TRAIN_END = utc_time("2025-06-30 23:00")
VAL_END = utc_time("2025-09-30 23:00")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write one zone per edge case: a month-long gap, a single training row, constant demand, and no training rows."""
    gapped = history("gapped", "2025-04-10", 5000)
    rows = gapped[:2400] + gapped[3600:] + gapped[:50]
    rows += history("one row", "2025-06-23 23:00", 500, seed=1) + history(
        "late", "2025-10-01", 900, seed=2
    )
    rows += [
        ("stuck", ts, 123456.7) for _, ts, *_ in history("stuck", "2025-06-10", 900)
    ]
    return write_tables(tmp_path_factory.mktemp("ridge"), hourly_snapshot=rows)


def fit(train, features):
    x = train[features].to_numpy(float)
    y = train[DEMAND_TARGET].to_numpy()
    mean, std = x.mean(axis=0), (x - x[0]).std(axis=0)
    scale = np.where(std < 1e-9, np.inf, std)
    z = (x - mean) / scale
    weights = np.linalg.solve(z.T @ z + np.eye(len(features)), z.T @ (y - y.mean()))
    return (
        mean,
        std,
        weights,
        lambda pdf: y.mean() + (pdf[features].to_numpy(float) - mean) / scale @ weights,
    )


def reference_error_metrics(train, test, features):
    error = fit(train, features)[-1](test) - test[DEMAND_TARGET].to_numpy()
    return {
        "train_rows": len(train),
        "mae": float(np.abs(error).mean()),
        "rmse": float(np.sqrt(np.square(error).mean())),
    }


def reference_backtest(data_dir, sql, features):
    results = []
    for zone_id, pdf in to_pandas(run_sql(data_dir, sql)).groupby("zone_id"):
        for start in pd.date_range("2024-07-01", "2025-11-01", freq="MS"):
            bounds = {
                "test_start": start,
                "test_end": start + pd.DateOffset(months=1, hours=-1),
                "train_end": start - pd.Timedelta("1h"),
            }
            train = pdf[pdf.ts < start]
            test = pdf[pdf.ts.between(start, bounds["test_end"])]
            if len(train) and len(test):
                results.append(
                    {
                        "zone_id": zone_id,
                        **bounds,
                        "test_rows": len(test),
                        **reference_error_metrics(train, test, features),
                    }
                )
    return results


def test_calendar_backtest(spark, data_dir):
    expected = reference_backtest(
        data_dir, features_sql.DEMAND_CALENDAR_FEATURES, list(CALENDAR_FEATURES)
    )
    assert_rows_equal(models.ridge_calendar_backtest(spark, data_dir), expected, 1e-7)


def test_lag_backtest(spark, data_dir, either_layout):
    expected = reference_backtest(data_dir, features_sql.DEMAND_LAG_FEATURES, FEATURES)
    assert len(expected) == 9
    assert_rows_equal(models.ridge_lag_backtest(spark, data_dir), expected, 1e-7)


def test_holdout(spark, data_dir):
    expected = []
    for zone_id, pdf in to_pandas(
        run_sql(data_dir, features_sql.DEMAND_LAG_FEATURES)
    ).groupby("zone_id"):
        train = pdf[pdf.ts <= TRAIN_END]
        holdout = pdf[pdf.ts > TRAIN_END]
        for name, test in holdout.groupby(
            np.where(holdout.ts <= VAL_END, "val", "test")
        ):
            if len(train):
                expected.append(
                    {
                        "zone_id": zone_id,
                        "split_name": name,
                        "eval_rows": len(test),
                        **reference_error_metrics(train, test, FEATURES),
                    }
                )
    assert_rows_equal(models.ridge_demand_holdout(spark, data_dir), expected, 1e-7)


def test_pooled_coefficients(spark, data_dir):
    train = to_pandas(run_sql(data_dir, features_sql.DEMAND_LAG_FEATURES)).query(
        "ts <= @TRAIN_END"
    )
    mean, std, weights, _ = fit(train, FEATURES)
    expected = pd.DataFrame(
        {
            "feature_name": FEATURES,
            "feature_mean": mean,
            "feature_std": std,
            "weight": weights,
        }
    )
    expected = expected.assign(
        intercept=train[DEMAND_TARGET].mean(), train_rows=len(train)
    )
    assert_rows_equal(
        models.pooled_ridge_coefficients(spark, data_dir),
        pandas_to_records(expected),
        1e-6,
    )


def test_backtest_summary_uses_months_common_to_all_models(spark, data_dir):
    results = {
        "naive": run_sql(data_dir, models_sql.NAIVE_DEMAND_BACKTEST),
        "ridge_calendar": reference_backtest(
            data_dir, features_sql.DEMAND_CALENDAR_FEATURES, list(CALENDAR_FEATURES)
        ),
        "ridge_lag": reference_backtest(
            data_dir, features_sql.DEMAND_LAG_FEATURES, FEATURES
        ),
    }
    combined_pdf = pd.concat(
        pd.DataFrame(rows).assign(model_name=name) for name, rows in results.items()
    ).dropna(subset="mae")
    common_pdf = combined_pdf[
        combined_pdf.groupby(["zone_id", "test_start"]).mae.transform("size") == 3
    ]
    aggs = {
        f"{metric}_{agg}": (metric, agg)
        for metric in ("mae", "rmse")
        for agg in ("mean", "median", "max")
    }
    expected = common_pdf.groupby(["zone_id", "model_name"], as_index=False).agg(
        n_windows=("mae", "size"), **aggs
    )
    expected["model_rank"] = (
        expected.mae_median.round(6)
        .groupby(expected.zone_id)
        .rank(method="first")
        .astype(int)
    )
    assert_rows_equal(
        models.backtest_summary(spark, data_dir), pandas_to_records(expected), 1e-7
    )
