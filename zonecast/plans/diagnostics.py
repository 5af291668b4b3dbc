"""Error analysis for saved predictions.

Price errors are predicted minus actual; demand residuals are actual minus predicted.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import instant, add_hours, utc_hour
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.numbers import error_metric_exprs, improvement_pct, snap_to_zero
from zonecast.functions.parsing import finite
from zonecast.functions.signals import PRICE_QUANTILES, price_regime
from zonecast.operators.joins import join_per_group
from zonecast.operators.percentiles import exact_percentiles
from zonecast.operators.ranking import with_row_number, top_k_per_group
from zonecast.operators.series import ZONE, Series
from zonecast.plans.frames import PRICE_TARGET, ModelFrames
from zonecast.plans.splits import DEFAULT_CUTOFFS, SplitCutoffs
from zonecast.plans.targets import DEMAND, PRICE, ForecastTarget

PRICE_BINS = 80
DEMAND_BINS = 60
PRICE_INSPECTION_HOURS = 7 * 24
DEMAND_INSPECTION = (
    datetime(2025, 8, 1, tzinfo=UTC),
    datetime(2025, 8, 14, 23, tzinfo=UTC),
)

_IS_COMPLETE = f"{finite('y_true')} IS NOT NULL AND {finite('y_pred')} IS NOT NULL"
_HOUR_KEYS = ["zone_id", "ts"]


def filter_valid_predictions(
    predictions: DataFrame, target: ForecastTarget
) -> DataFrame:
    """Return the target's predictions where both the actual and predicted values are finite."""
    return predictions.where(f"target_name = {text(target.name)} AND {_IS_COMPLETE}")


def _price_errors(predictions: DataFrame) -> DataFrame:
    valid_rows = filter_valid_predictions(predictions, PRICE)
    return project(
        valid_rows,
        *_HOUR_KEYS,
        "y_true",
        "y_pred",
        err="y_pred - y_true",
        abs_err="abs(y_pred - y_true)",
    )


def error_breakdown(predictions: DataFrame) -> DataFrame:
    """Compute price error metrics per zone: overall, by actual price regime, and by UTC hour of day."""
    errors = _price_errors(predictions)
    series = Series.of(errors)
    errors = series.gather(errors)
    thresholds = exact_percentiles(errors, series, ZONE, "y_true", PRICE_QUANTILES)
    buckets = explode_structs(
        struct_of(section_name="'overall'", bucket_name="'all'"),
        struct_of(section_name="'regime'", bucket_name=price_regime("y_true")),
        struct_of(
            section_name="'hour'",
            bucket_name=f"lpad(CAST({utc_hour('ts')} AS STRING), 2, '0')",
        ),
    )
    keys = ["zone_id", "section_name", "bucket_name"]
    summary = exact_percentiles(
        project(
            join_per_group(errors, thresholds, series, ZONE),
            "zone_id",
            "abs_err",
            *PRICE_QUANTILES,
            buckets,
        ),
        series,
        keys,
        "abs_err",
        {"median_abs_err": 0.5},
        n_rows="count(*)",
        **error_metric_exprs("abs_err"),
        p95="max(price_p95)",
        p99="max(price_p99)",
    )
    return project(
        summary, *keys, "n_rows", "mae", "rmse", "median_abs_err", "p95", "p99"
    )


def residual_summary(predictions: DataFrame) -> DataFrame:
    """Compute per-zone summary statistics for actual prices, predictions, errors and absolute errors."""
    errors = _price_errors(predictions)
    series = Series.of(errors)
    measures = explode_structs(
        *(
            struct_of(measure_name=text(name), value=name)
            for name in ("y_true", "y_pred", "err", "abs_err")
        )
    )
    summary = exact_percentiles(
        project(series.gather(errors), "zone_id", measures),
        series,
        ["zone_id", "measure_name"],
        "value",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        n_rows="count(*)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    stat_cols = (
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    return project(
        summary,
        "zone_id",
        "measure_name",
        "n_rows",
        **{name: snap_to_zero(name) for name in stat_cols},
    )


def error_histograms(
    predictions: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Build equal-width histograms over each zone's range of price errors and held-out demand residuals."""
    price = explode_structs(
        struct_of(series_name="'price_err'", bins=str(PRICE_BINS), value="err"),
        struct_of(series_name="'price_abs_err'", bins=str(PRICE_BINS), value="abs_err"),
    )
    demand = project(
        cutoffs.held_out(filter_valid_predictions(predictions, DEMAND)),
        "zone_id",
        series_name="concat('demand_', split_name)",
        bins=str(DEMAND_BINS),
        value="y_true - y_pred",
    )
    series = Series.of(predictions)
    keys = ["zone_id", "series_name"]
    values = project(_price_errors(predictions), "zone_id", price).unionByName(demand)
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate(
        values, keys, low=f"min(value) - {padding}", high=f"max(value) + {padding}"
    )
    binned = derive(
        join_per_group(values, ranges, series, keys),
        bin_no="CAST(least(floor(try_divide(value - low, high - low) * bins), bins - 1) AS INT)",
    )
    counts = aggregate(binned, [*keys, "low", "high", "bins", "bin_no"], n="count(*)")
    histograms = aggregate(
        counts,
        [*keys, "low", "high", "bins"],
        counts=f"map_from_entries(collect_list({struct_of('bin_no', 'n')}))",
    )
    return project(
        derive(histograms, bin_no="explode(sequence(0, bins - 1))"),
        *keys,
        "bin_no",
        bin_low=snap_to_zero("low + (high - low) * bin_no / bins"),
        bin_high=snap_to_zero("low + (high - low) * (bin_no + 1) / bins"),
        n_rows="coalesce(counts[bin_no], 0)",
    )


def worst_errors(
    predictions: DataFrame, price_frame: DataFrame, k: int = 20
) -> DataFrame:
    """Return each zone's ``k`` largest absolute price errors alongside the persistence baseline."""
    worst = top_k_per_group(
        _price_errors(predictions).distinct(),
        ZONE,
        "abs_err DESC, ts, y_pred, y_true",
        k,
        "error_rank",
    )
    return project(
        worst.join(
            project(price_frame, *_HOUR_KEYS, pred_persistence="price_per_mwh"),
            _HOUR_KEYS,
            "left",
        ),
        "zone_id",
        "error_rank",
        "ts",
        "y_true",
        "y_pred",
        "err",
        "abs_err",
        "pred_persistence",
        abs_err_persistence="abs(pred_persistence - y_true)",
    )


def match_predictions_to_frame(
    predictions: DataFrame, price_frame: DataFrame
) -> DataFrame:
    """Join one prediction per zone and hour to the price frame; ``match`` is 'matched', 'ambiguous' or 'unmatched'.

    An hour is ambiguous if it has duplicate rows with conflicting values.
    """
    hourly_errors = aggregate(
        filter_valid_predictions(predictions, PRICE),
        _HOUR_KEYS,
        err="min(y_pred - y_true)",
        agreed="min(y_true) = max(y_true) AND min(y_pred) = max(y_pred)",
    )
    baselines = project(
        price_frame,
        *_HOUR_KEYS,
        persistence_err=f"price_per_mwh - {PRICE_TARGET}",
        roll_mean_24_err=f"price_roll_mean_24 - {PRICE_TARGET}",
    )
    match = "CASE WHEN NOT agreed THEN 'ambiguous' WHEN persistence_err IS NULL THEN 'unmatched' ELSE 'matched' END"
    return derive(hourly_errors.join(baselines, _HOUR_KEYS, "left"), match=match).drop(
        "agreed"
    )


def build_leaderboard(hourly_errors: DataFrame) -> DataFrame:
    """Rank saved predictions against both price baselines on rows matched by :func:`match_predictions_to_frame`."""
    errors = explode_structs(
        struct_of(model_name="'saved'", error="err"),
        struct_of(model_name="'persistence'", error="persistence_err"),
        struct_of(model_name="'roll_mean_24'", error="roll_mean_24_err"),
    )
    scores = aggregate(
        project(hourly_errors.where("match = 'matched'"), "zone_id", errors),
        ["zone_id", "model_name"],
        n_rows="count(*)",
        **error_metric_exprs("error"),
    )
    improvements = {
        f"{metric}_improvement_pct": improvement_pct(
            f"max(IF(model_name = 'persistence', {metric}, NULL)) OVER (PARTITION BY zone_id)",
            metric,
        )
        for metric in ("mae", "rmse")
    }
    return derive(
        with_row_number(scores, ZONE, "mae, model_name", "mae_rank"), **improvements
    )


def demand_bias(
    predictions: DataFrame, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compute the mean residual and error metrics of saved demand predictions per zone and holdout split."""
    holdout = cutoffs.held_out(predictions.where(f"target_name = {text(DEMAND.name)}"))
    return aggregate(
        derive(holdout, residual=f"IF({_IS_COMPLETE}, y_true - y_pred, NULL)"),
        ["zone_id", "split_name"],
        n_rows="count(*)",
        eval_rows="count(residual)",
        resid_mean="avg(residual)",
        **error_metric_exprs("residual"),
    )


def check_alignment(predictions: DataFrame, frames: ModelFrames) -> DataFrame:
    """Report, per zone and target, whether predictions join one-to-one to their model frame."""
    keys = ["zone_id", "target_name", "ts"]
    hourly_counts = aggregate(
        predictions.where(f"target_name IN ({text(DEMAND.name)}, {text(PRICE.name)})"),
        keys,
        n="count(*)",
        incomplete=f"count_if(NOT ({_IS_COMPLETE}))",
    )
    demand, price = (
        project(frame, *_HOUR_KEYS, target_name=text(target.name), in_frame="true")
        for frame, target in ((frames.demand, DEMAND), (frames.price, PRICE))
    )
    return aggregate(
        hourly_counts.join(demand.unionByName(price), keys, "left"),
        ["zone_id", "target_name"],
        n_rows="sum(n)",
        n_hours="count(*)",
        repeated_hours="count_if(n > 1)",
        null_rows="sum(incomplete)",
        unmatched_hours="count_if(in_frame IS NULL)",
        one_to_one="max(n) = 1",
    )


def select_inspection_periods(
    predictions: DataFrame, demand_period: tuple[datetime, datetime] = DEMAND_INSPECTION
) -> DataFrame:
    """Select predictions for plotting: each zone's first week of prices, and demand within ``demand_period``."""
    columns = ["zone_id", "target_name", "ts", "y_true", "y_pred"]
    prices = filter_valid_predictions(predictions, PRICE)
    weeks = aggregate(
        prices, ZONE, week_end=add_hours("min(ts)", PRICE_INSPECTION_HOURS)
    )
    first_week = join_per_group(
        prices.select(*columns), weeks, Series.of(prices), ZONE
    ).where("ts <= week_end")
    start, end = map(instant, demand_period)
    demand = filter_valid_predictions(predictions, DEMAND).where(
        f"ts BETWEEN {start} AND {end}"
    )
    return project(first_week, *columns, residual="y_pred - y_true").unionByName(
        project(demand, *columns, residual="y_true - y_pred")
    )
