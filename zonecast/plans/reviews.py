"""Backtest forecasts and alerts against actuals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from zonecast.functions.clock import epoch_day, add_hours, utc_day
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.numbers import (
    error_metric_exprs,
    mean_absolute_error,
    snap_to_zero,
)
from zonecast.functions.signals import MIN_HISTORY_ROWS, is_volatile, price_regime
from zonecast.operators.expanding import expanding_percentiles
from zonecast.operators.scoring import score
from zonecast.operators.series import Series
from zonecast.operators.windows import lead, trailing_agg
from zonecast.plans import insights
from zonecast.plans.forecasts import select_usable_models
from zonecast.plans.frames import VALID_DEMAND_EXPR, ModelFrames
from zonecast.plans.insights import DEFAULT_ALERT_CONFIG, AlertConfig
from zonecast.plans.targets import DEMAND, PRICE, ForecastTarget
from zonecast.storage.scratch import materialize

_DAY_KEYS = ["zone_id", "day"]


def replay_decisions(
    frames: ModelFrames,
    models_df: DataFrame,
    alert_config: AlertConfig = DEFAULT_ALERT_CONFIG,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Replay the decision run for each zone and UTC day in ``frames``, using the history up to and including that day.

    ``skipped`` holds the reason no bundle would have been produced, or null. The frames are scored in the tasks that
    build them. Only each threshold's source column is read repeatedly, so it is persisted with ``materialize_fn``.
    """

    def compute_daily_thresholds(df: DataFrame, target: ForecastTarget) -> DataFrame:
        history_df = materialize_fn(
            project(df, "zone_id", target.history, day=epoch_day("ts"))
        )
        return expanding_percentiles(
            history_df, frames.series, target.history, target.levels
        )

    demand_thresholds_df = compute_daily_thresholds(frames.demand, DEMAND)
    price_thresholds_df = compute_daily_thresholds(frames.price, PRICE)
    daily_df = (
        demand_thresholds_df.withColumnRenamed("history_rows", "demand_rows")
        .join(
            price_thresholds_df.withColumnRenamed("history_rows", "price_rows"),
            _DAY_KEYS,
            "full",
        )
        .join(_daily_demand_forecasts(frames, models_df), _DAY_KEYS, "left")
        .join(_daily_price_forecasts(frames, models_df), _DAY_KEYS, "left")
    )
    skip_reason_expr = f"""CASE
        WHEN demand_rows IS NULL THEN 'no_demand_row'
        WHEN price_rows IS NULL THEN 'no_price_row'
        WHEN least(demand_rows, price_rows) < {MIN_HISTORY_ROWS} THEN 'short_history'
        WHEN demand_forecast IS NULL THEN 'no_usable_demand_model'
        WHEN predicted_price IS NULL THEN 'no_usable_price_model_or_null_feature' END"""
    actual_peaks_expr = "filter(demand_forecast, p -> p.actual >= threshold_mw)"
    return project(
        derive(daily_df, threshold_mw=f"demand_{alert_config.peak_level}"),
        "zone_id",
        "date_from_unix_date(day) AS run_day",
        f"demand_{alert_config.peak_level}",
        *PRICE.levels,
        peak_hours=insights.PEAK_HOURS_EXPR,
        top_peak_hours=f"{insights.top_peaks(alert_config.top_n)}.ts",
        n_actual_peaks=f"array_size({actual_peaks_expr})",
        n_peaks_caught=f"array_size(filter({actual_peaks_expr}, p -> p.yhat_demand_mw >= threshold_mw))",
        predicted_price="predicted_price",
        regime=price_regime("predicted_price"),
        volatility_flag=is_volatile(
            "predicted_price",
            "price_per_mwh",
            "price_roll_std_24",
            f"{alert_config.vol_k}D",
        ),
        actual_price="actual_price",
        actual_regime=price_regime("actual_price"),
        skipped=skip_reason_expr,
    )


def _last_row_per_day(df: DataFrame, series: Series, **window_exprs) -> DataFrame:
    """Add the ``window_exprs`` columns and return the last row per zone and day."""
    windowed_df = series.derive(
        derive(df, day=epoch_day("ts")), {"next_day": lead("day"), **window_exprs}
    )
    return windowed_df.where("NOT day <=> next_day")


def _daily_demand_forecasts(frames: ModelFrames, models_df: DataFrame) -> DataFrame:
    label_col = DEMAND.task.label
    scored_df = score(
        frames.demand,
        select_usable_models(models_df, DEMAND),
        frames.series,
        keep=["ts", label_col],
    )
    forecast_struct = struct_of(
        forecast_ts=add_hours("ts", DEMAND.horizon),
        yhat_demand_mw="y_pred",
        actual=label_col,
    )
    forecasts_expr = trailing_agg(f"collect_list({forecast_struct})", DEMAND.horizon)
    return _last_row_per_day(
        scored_df, frames.series, demand_forecast=forecasts_expr
    ).select(*_DAY_KEYS, "demand_forecast")


def _daily_price_forecasts(frames: ModelFrames, models_df: DataFrame) -> DataFrame:
    end_of_day_df = derive(
        _last_row_per_day(frames.price, frames.series), actual_price=PRICE.task.label
    )
    passthrough_cols = ["day", "price_per_mwh", "price_roll_std_24", "actual_price"]
    scored_df = score(
        end_of_day_df,
        select_usable_models(models_df, PRICE),
        Series(),
        passthrough_cols,
        complete_only=True,
    )
    return scored_df.withColumnRenamed("y_pred", "predicted_price")


def forecast_accuracy(forecasts_df: DataFrame, grid_load_df: DataFrame) -> DataFrame:
    """Compute forecast and baseline error metrics per zone, target and UTC day.

    ``forecasts_df`` has the columns zone_id, target_name, ts and y_pred. The baseline is the value one horizon
    earlier. Forecasts without a baseline or an actual are counted but excluded from the error metrics.
    """

    def build_observation_structs(target: ForecastTarget, value_expr: str) -> list[str]:
        name_literal = text(target.name)
        shifted_ts = add_hours("ts", target.horizon)
        return [
            struct_of(
                target_name=name_literal,
                ts="ts",
                actual=value_expr,
                baseline="double(NULL)",
            ),
            struct_of(
                target_name=name_literal,
                ts=shifted_ts,
                actual="double(NULL)",
                baseline=value_expr,
            ),
        ]

    join_keys = ["zone_id", "target_name", "ts"]
    observations_df = project(
        grid_load_df,
        "zone_id",
        explode_structs(
            *build_observation_structs(DEMAND, VALID_DEMAND_EXPR),
            *build_observation_structs(PRICE, PRICE.measure),
        ),
    )
    actuals_df = aggregate(
        observations_df, join_keys, actual="max(actual)", baseline="max(baseline)"
    ).dropna()
    error_aggs = {
        "bias": "avg(y_pred - actual)",
        **error_metric_exprs("y_pred - actual"),
        "baseline_mae": mean_absolute_error("baseline - actual"),
    }
    return aggregate(
        derive(
            forecasts_df.join(actuals_df, join_keys, "left"), forecast_day=utc_day("ts")
        ),
        ["zone_id", "target_name", "forecast_day"],
        n_forecasts="count(*)",
        eval_rows="count(actual)",
        **{name: snap_to_zero(expr) for name, expr in error_aggs.items()},
    )
