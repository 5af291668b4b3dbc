"""Backtests of the demand models over arbitrary test windows, refitting on the rows before each window.

Each model is trained on the rows before the window's ``cutoff``, which is ``embargo_hours`` before its start. The
default, the forecast horizon, ensures every training label was known at the window start; with 0, calendar-month
windows reproduce the errors of :mod:`zonecast.plans.backtests`. A zone's windows with the same start share a model.

The result has one row for each distinct window that has both training and test rows. The model frame and the
windows are read several times and should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.functions.clock import add_hours, add_micros
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.numbers import error_metric_exprs, improvement_pct
from zonecast.operators.boosting import predict_windows
from zonecast.operators.intervals import interval_join
from zonecast.operators.joins import as_of_join
from zonecast.operators.ridge import fit_ridge_before, unpacked
from zonecast.operators.series import ZONE, Series
from zonecast.plans.backtests import MIN_FIT_ROWS, MIN_VALIDATION_ROWS, VALIDATION_HOURS
from zonecast.plans.baselines import NAIVE_ERROR
from zonecast.plans.frames import DEMAND_HORIZON, DEMAND_TARGET
from zonecast.plans.targets import DEMAND, ForecastTarget
from zonecast.plans.window_backtests import WINDOW_COLUMNS

_FIT_KEYS = ["zone_id", "cutoff"]


def ridge_errors(
    frame: DataFrame,
    series: Series,
    windows: DataFrame,
    embargo_hours: int = DEMAND_HORIZON,
    features: Sequence[str] = DEMAND.task.features,
) -> DataFrame:
    """Return per-window error metrics for a refitted ridge model and for the naive forecast on the same rows."""
    test_windows_df = _add_cutoffs(windows, embargo_hours)
    models_df, prediction_expr = unpacked(
        fit_ridge_before(frame, test_windows_df, series, DEMAND_TARGET, features),
        features,
    )
    test_df = interval_join(
        frame,
        test_windows_df.join(models_df, _FIT_KEYS),
        ZONE,
        "test_start",
        "test_end",
    )
    return _compute_error_metrics(derive(test_df, y_pred=prediction_expr))


def boosted_errors(
    frame: DataFrame,
    series: Series,
    windows: DataFrame,
    embargo_hours: int = DEMAND_HORIZON,
    target: ForecastTarget = DEMAND,
) -> DataFrame:
    """Return the same metrics as :func:`ridge_errors` for gradient-boosted trees.

    Early stopping validates on the last 30 days of training data if there are enough rows; otherwise
    ``best_iteration`` is null. Each distinct window start in a zone requires a full model fit.
    """
    test_windows_df = _add_cutoffs(windows, embargo_hours)
    val_start = add_hours("cutoff", -VALIDATION_HOURS)
    fits_df = _count_rows_before(
        aggregate(test_windows_df, _FIT_KEYS, test_stop=add_micros("max(test_end)", 1)),
        series.numbered(frame.select("zone_id", "ts")),
        fit_rows=val_start,
        train_rows="cutoff",
        all_rows="test_stop",
    ).where("0 < train_rows AND train_rows < all_rows")
    use_early_stopping = (
        f"train_rows - fit_rows >= {MIN_VALIDATION_ROWS} AND fit_rows >= {MIN_FIT_ROWS}"
    )
    fit_windows_df = derive(
        fits_df,
        val_start=f"IF({use_early_stopping}, {val_start}, cutoff)",
        test_start="cutoff",
    )
    predictions_df = predict_windows(
        frame,
        fit_windows_df,
        ZONE,
        target.task,
        target.boosting,
        ["ts", DEMAND_TARGET, "demand_mw"],
    )
    windows_with_counts_df = test_windows_df.join(
        fits_df.select(*_FIT_KEYS, "train_rows"), _FIT_KEYS
    )
    test_df = predictions_df.withColumnRenamed("test_start", "cutoff").join(
        windows_with_counts_df, _FIT_KEYS
    )
    return _compute_error_metrics(
        test_df.where("ts BETWEEN test_start AND test_end"), "best_iteration"
    )


REFIT_FUNCTIONS = {"ridge": ridge_errors, "boosted": boosted_errors}


def _add_cutoffs(windows: DataFrame, embargo_hours: int) -> DataFrame:
    if embargo_hours < 0:
        raise ValueError("a negative embargo would train on the test rows")
    valid_df = (
        windows.select(*WINDOW_COLUMNS).where("test_start <= test_end").distinct()
    )
    return derive(valid_df, cutoff=add_hours("test_start", -embargo_hours))


def _count_rows_before(
    fits_df: DataFrame, numbered_df: DataFrame, /, **boundaries: str
) -> DataFrame:
    """Add to each fit its zone's row count before each named boundary, using an as-of join to look up ``row_no``."""
    explode_expr = explode_structs(
        *(
            struct_of(mark=text(name), ts=add_micros(boundary, -1))
            for name, boundary in boundaries.items()
        )
    )
    boundaries_df = project(fits_df, *fits_df.columns, explode_expr)
    joined_df = as_of_join(
        boundaries_df,
        numbered_df,
        Series.of(boundaries_df.select("zone_id").union(numbered_df.select("zone_id"))),
    )
    count_exprs = {
        name: f"coalesce(max(IF(mark = {text(name)}, row_no, NULL)), 0)"
        for name in boundaries
    }
    return aggregate(joined_df, fits_df.columns, **count_exprs)


def _compute_error_metrics(
    predictions_df: DataFrame, *extra_group_cols: str
) -> DataFrame:
    error_exprs = {"model": f"y_pred - {DEMAND_TARGET}", "naive": NAIVE_ERROR}
    metric_exprs = {
        f"{kind}_{name}": sql
        for kind, error in error_exprs.items()
        for name, sql in error_metric_exprs(error).items()
    }
    metrics_df = aggregate(
        predictions_df,
        [*WINDOW_COLUMNS, "cutoff", "train_rows", *extra_group_cols],
        test_rows="count(*)",
        **metric_exprs,
    )
    return derive(
        metrics_df, mae_improvement_pct=improvement_pct("naive_mae", "model_mae")
    )
