"""Evaluate forecasts against each zone's history to detect demand peaks, price regimes and volatility."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.signals import (
    DEMAND_QUANTILES,
    MIN_HISTORY_ROWS,
    MIN_VOLATILITY_PRICES,
    PRICE_QUANTILES,
    VOLATILITY_FACTOR,
    VOLATILITY_ROWS,
    is_volatile,
    price_regime,
)
from zonecast.operators.joins import as_of_join, join_per_group
from zonecast.operators.percentiles import sketched_percentiles
from zonecast.operators.ranking import latest_rows
from zonecast.operators.series import ZONE, Series
from zonecast.operators.windows import trailing_agg
from zonecast.plans.diagnostics import filter_valid_predictions
from zonecast.plans.digests import history_percentiles
from zonecast.plans.forecasts import collect_forecasts_sql
from zonecast.plans.frames import History, ModelFrames, nullify_invalid_values
from zonecast.plans.targets import DEMAND, PRICE

PEAK_LEVELS = ("p90", "p95")
PEAK_HOURS_EXPR = (
    "filter(demand_forecast, p -> p.yhat_demand_mw >= threshold_mw).forecast_ts"
)

_HAS_ENOUGH_HISTORY = (
    f"demand_rows >= {MIN_HISTORY_ROWS} AND price_rows >= {MIN_HISTORY_ROWS}"
)


@dataclass(frozen=True)
class AlertConfig:
    """Settings for forecast alerts.

    ``peak_level`` is the percentile threshold for demand peaks; the ``top_n`` highest hours are listed. A price change
    above ``vol_k`` standard deviations is volatile. ``normal_notes`` adds a note when an alert does not fire.
    """

    peak_level: str = "p95"
    top_n: int = 3
    vol_k: float = VOLATILITY_FACTOR
    normal_notes: bool = True

    def __post_init__(self):
        if self.peak_level not in PEAK_LEVELS:
            raise ValueError(
                f"the peak level must be among {PEAK_LEVELS}, not {self.peak_level}"
            )
        if self.top_n < 0 or not self.vol_k >= 0:
            raise ValueError("top_n and vol_k must not be negative")


DEFAULT_ALERT_CONFIG = AlertConfig()


def top_peaks(n: int) -> str:
    """Build SQL for the ``n`` highest hours in a row's ``demand_forecast``, breaking ties by earliest timestamp."""
    sort_struct = struct_of(
        rank="-p.yhat_demand_mw",
        peak=struct_of(ts="p.forecast_ts", yhat_demand_mw="p.yhat_demand_mw"),
    )
    return f"slice(sort_array(transform(demand_forecast, p -> {sort_struct})).peak, 1, {n})"


def compute_thresholds(
    demand: DataFrame,
    price: DataFrame,
    zone_ids: DataFrame | None = None,
    vol_k: float = VOLATILITY_FACTOR,
) -> DataFrame:
    """Join the demand and price percentiles per zone. Thresholds are null if either history is too short.

    Returns one row per zone in ``zone_ids``, or by default per zone present in either input.
    """
    percentiles_df = project(
        demand, "zone_id", *DEMAND_QUANTILES, demand_rows="history_rows"
    ).join(
        project(price, "zone_id", *PRICE_QUANTILES, price_rows="history_rows"),
        "zone_id",
        "full",
    )
    if zone_ids is not None:
        percentiles_df = zone_ids.join(percentiles_df, "zone_id", "left")
    return project(
        percentiles_df.fillna(0, ["demand_rows", "price_rows"]),
        "zone_id",
        "demand_rows",
        "price_rows",
        enough_history=_HAS_ENOUGH_HISTORY,
        **{
            name: f"IF({_HAS_ENOUGH_HISTORY}, {name}, NULL)"
            for name in DEMAND_QUANTILES | PRICE_QUANTILES
        },
        vol_k=f"{vol_k}D",
    )


def frame_thresholds(
    frames: ModelFrames,
    zone_ids: DataFrame | None = None,
    vol_k: float = VOLATILITY_FACTOR,
) -> DataFrame:
    """Compute thresholds directly from the model frames. See :func:`compute_thresholds`."""
    demand_df = history_percentiles(frames.demand, frames.series, DEMAND)
    price_df = history_percentiles(frames.price, frames.series, PRICE)
    return compute_thresholds(demand_df, price_df, zone_ids, vol_k)


def sketched_thresholds(snapshot: DataFrame) -> DataFrame:
    """Approximate the thresholds from the raw history with a bounded rank error, avoiding a per-zone sort."""
    sketches_df = aggregate(
        nullify_invalid_values(snapshot.dropDuplicates(["zone_id", "ts"])),
        ZONE,
        demand_rows="count(demand_mw)",
        price_rows="count(price_per_mwh)",
        demand=sketched_percentiles("demand_mw", DEMAND_QUANTILES.values()),
        price=sketched_percentiles("price_per_mwh", PRICE_QUANTILES.values()),
    )
    threshold_exprs = {
        name: f"IF({_HAS_ENOUGH_HISTORY}, {sketch_col}[{index}], NULL)"
        for sketch_col, quantiles in (
            ("demand", DEMAND_QUANTILES),
            ("price", PRICE_QUANTILES),
        )
        for index, name in enumerate(quantiles)
    }
    return project(
        sketches_df, "zone_id", "demand_rows", "price_rows", **threshold_exprs
    )


def demand_insights(
    forecasts: DataFrame,
    thresholds_df: DataFrame,
    peak_levels: Sequence[str] = PEAK_LEVELS,
    top_n: int = DEFAULT_ALERT_CONFIG.top_n,
) -> DataFrame:
    """Return the forecast hours at or above the threshold, and the ``top_n`` highest, per zone and peak level.

    ``demand_forecast`` holds the forecasts that were evaluated.
    """
    if not peak_levels or set(peak_levels) - set(PEAK_LEVELS):
        raise ValueError(
            f"peak levels must be among {PEAK_LEVELS}, not {tuple(peak_levels)}"
        )
    zone_forecasts_df = aggregate(
        forecasts, ZONE, demand_forecast=collect_forecasts_sql(DEMAND)
    )
    levels_expr = explode_structs(
        *(
            struct_of(peak_level=text(level), threshold_mw=f"demand_{level}")
            for level in peak_levels
        )
    )
    return project(
        project(
            zone_forecasts_df.join(thresholds_df.where("enough_history"), "zone_id"),
            "zone_id",
            "demand_forecast",
            levels_expr,
        ),
        "zone_id",
        "demand_forecast",
        "peak_level",
        "threshold_mw",
        peak_hours=PEAK_HOURS_EXPR,
        top_peaks=top_peaks(top_n),
        explanation=(
            "format_string('An hour counts as a peak when its forecast reaches the %s of past demand, %s MW.',"
            " peak_level, format_number(threshold_mw, 0))"
        ),
    )


def price_insights(
    forecasts: DataFrame, prices: DataFrame, thresholds_df: DataFrame
) -> DataFrame:
    """Classify the regime of each zone's single price forecast, and flag unusually large price changes.

    If the latest row of ``prices`` has no ``price_roll_std_24``, fall back to the standard deviation of the
    last 24 prices, provided at least 12 are non-null. ``price_forecast`` holds the forecast that was evaluated.
    """
    error_message_expr = (
        "concat('expected one price forecast for zone ', zone_id, ', found ', count(*))"
    )
    zone_forecasts_df = aggregate(
        forecasts,
        ZONE,
        price_forecast=collect_forecasts_sql(PRICE),
        forecast_ts="max(forecast_ts)",
        predicted_price=f"IF(count(*) = 1, max(yhat_price_per_mwh), raise_error({error_message_expr}))",
    )
    stored_std_expr = (
        "max_by(price_roll_std_24, ts)"
        if "price_roll_std_24" in prices.columns
        else "NULL"
    )
    fallback_std_expr = f"IF(count(price_per_mwh) >= {MIN_VOLATILITY_PRICES}, stddev_samp(price_per_mwh), NULL)"
    observed_df = aggregate(
        latest_rows(prices, VOLATILITY_ROWS),
        ZONE,
        last_observed_ts="max(ts)",
        last_observed_price="max_by(price_per_mwh, ts)",
        std_24=f"coalesce({stored_std_expr}, {fallback_std_expr})",
    )
    classified_df = derive(
        zone_forecasts_df.join(thresholds_df.where("enough_history"), "zone_id").join(
            observed_df, "zone_id"
        ),
        regime=price_regime("predicted_price"),
        volatility_flag=is_volatile(
            "predicted_price", "last_observed_price", "std_24", "vol_k"
        ),
    )
    regime_reason = """format_string('Predicted price %.2f %s threshold (%.2f).', predicted_price,
        CASE regime WHEN 'spike' THEN '> p99' WHEN 'high' THEN '> p95' ELSE '<= p95' END,
        IF(regime = 'spike', price_p99, price_p95))"""
    volatility_reason = """IF(std_24 > 0,
        format_string('The predicted move of %.2f is %s the limit of %.2f, which is %.1f times the deviation of %.2f.',
            abs(predicted_price - last_observed_price), IF(volatility_flag, 'above', 'within'),
            vol_k * std_24, vol_k, std_24),
        'The volatility check is unavailable: recent prices are too few or do not vary.')"""
    return project(
        classified_df,
        "zone_id",
        "price_forecast",
        "forecast_ts",
        "predicted_price",
        "regime",
        f"{regime_reason} AS regime_reason",
        "last_observed_ts",
        "last_observed_price",
        "std_24",
        "volatility_flag",
        f"{volatility_reason} AS volatility_reason",
    )


def backtest_signals(predictions: DataFrame, history: History) -> DataFrame:
    """Backtest the regime and volatility rules on saved price predictions, counting by predicted and actual regime."""
    valid_df = filter_valid_predictions(predictions, PRICE).select(
        "zone_id", "ts", "y_true", "y_pred"
    )
    series = Series.of(
        valid_df.select("zone_id").union(history.snapshot.select("zone_id"))
    )
    rolling_df = history.series.derive(
        history.hours.select("zone_id", "ts", "price_per_mwh"),
        {
            "n_prices": trailing_agg("count(price_per_mwh)", VOLATILITY_ROWS),
            "deviation": trailing_agg("stddev_samp(price_per_mwh)", VOLATILITY_ROWS),
            "last_price": trailing_agg("last(price_per_mwh, true)", VOLATILITY_ROWS),
        },
    )
    rolling_df = project(
        rolling_df,
        "zone_id",
        "ts",
        "last_price",
        deviation=f"IF(n_prices >= {MIN_VOLATILITY_PRICES}, deviation, NULL)",
    )
    thresholds_df = (
        frame_thresholds(history.model_frames)
        .where("enough_history")
        .select("zone_id", *PRICE_QUANTILES)
    )
    joined_df = join_per_group(
        as_of_join(valid_df.distinct(), rolling_df, series), thresholds_df, series, ZONE
    )
    return aggregate(
        derive(
            joined_df,
            predicted_regime=price_regime("y_pred"),
            actual_regime=price_regime("y_true"),
        ),
        ["zone_id", "predicted_regime", "actual_regime"],
        n_rows="count(*)",
        n_checked="count_if(deviation > 0)",
        n_volatile=f"count_if({is_volatile('y_pred', 'last_price', 'deviation')})",
    )
