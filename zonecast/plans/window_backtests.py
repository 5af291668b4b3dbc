"""Backtests of the baseline forecasts over arbitrary test windows, such as fortnights or days around price spikes.

A windows DataFrame has the columns zone_id, window_kind, test_start and test_end. Both bounds are inclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import HOUR_MICROS, instant, add_hours
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.intervals import sum_per_interval
from zonecast.operators.joins import join_per_group
from zonecast.operators.percentiles import exact_percentiles
from zonecast.operators.series import ZONE, Series
from zonecast.operators.windows import lag, lead
from zonecast.plans.baselines import NAIVE_ERROR
from zonecast.plans.frames import PRICE_TARGET

WINDOW_COLUMNS = ("zone_id", "window_kind", "test_start", "test_end")


@dataclass(frozen=True)
class StressWindowConfig:
    """Fortnights start every ``step_hours`` from ``first_start``. Spikes are padded by ``margin_hours`` each side."""

    first_start: datetime = datetime(2024, 7, 1, tzinfo=UTC)
    step_hours: int = 168
    margin_hours: int = 24

    def __post_init__(self):
        if self.step_hours < 1 or self.margin_hours < 0:
            raise ValueError(
                "step_hours must be positive, and margin_hours not negative"
            )

    def fortnights(self, df: DataFrame) -> DataFrame:
        """Return the 14-day sliding windows that overlap each zone's ``ts`` range."""
        end_offset_hours = 14 * 24 - 1
        step = self.step_hours * HOUR_MICROS
        origin = f"unix_micros({instant(self.first_start)})"
        index_ranges_df = aggregate(
            df.where(f"ts >= {instant(self.first_start)}"),
            ZONE,
            first=f"greatest(unix_micros({add_hours('min(ts)', -end_offset_hours)}) - {origin} + {step - 1}L, 0) DIV {step}L",
            last=f"(unix_micros(max(ts)) - {origin}) DIV {step}L",
        )
        window_indices_df = derive(
            index_ranges_df.where("first <= last"),
            number="explode(sequence(first, last))",
        )
        start = f"timestamp_micros({origin} + number * {step}L)"
        bounds = {"test_start": start, "test_end": add_hours(start, end_offset_hours)}
        return project(
            window_indices_df, "zone_id", window_kind="'fortnight'", **bounds
        )

    def spikes(
        self, hourly_df: DataFrame, series: Series, thresholds_df: DataFrame
    ) -> DataFrame:
        """Return a window per spike: a maximal run of prices above the zone's ``price_p99``, at most an hour apart."""
        prices_df = hourly_df.select("zone_id", "ts", "price_per_mwh")
        spike_hours_df = join_per_group(
            prices_df, thresholds_df.select("zone_id", "price_p99"), series, ZONE
        ).where("price_per_mwh > price_p99")
        flagged_df = derive(
            series.derive(spike_hours_df, {"earlier": lag("ts"), "later": lead("ts")}),
            opens=f"coalesce(ts > {add_hours('earlier', 1)}, true)",
            closes=f"coalesce(later > {add_hours('ts', 1)}, true)",
        )
        # After filtering to boundary rows, a spike's end directly follows its start, regardless of its length.
        spikes_df = series.derive(
            flagged_df.where("opens OR closes"), {"next_end": lead("ts")}
        ).where("opens")
        return project(
            spikes_df,
            "zone_id",
            window_kind="'spike'",
            test_start=add_hours("ts", -self.margin_hours),
            test_end=add_hours("IF(closes, ts, next_end)", self.margin_hours),
        )


DEFAULT_STRESS_WINDOWS = StressWindowConfig()


def compute_baseline_errors(training_df: DataFrame, series: Series) -> DataFrame:
    """Return the naive demand and price persistence forecast errors for each demand training row."""
    labelled_df = series.derive(training_df, {PRICE_TARGET: lead("price_per_mwh")})
    return project(
        labelled_df,
        "zone_id",
        "ts",
        demand_error=NAIVE_ERROR,
        price_error=f"price_per_mwh - {PRICE_TARGET}",
    )


def compute_window_errors(errors_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_baseline_errors` into MAE and RMSE for each non-empty window.

    A row contributes to every window that contains it.
    """
    sum_exprs, metric_exprs = {"test_rows": "1L"}, {}
    for measure, count_col in {"demand": "eval_rows", "price": "price_rows"}.items():
        sum_exprs[count_col] = f"bigint({measure}_error IS NOT NULL)"
        sum_exprs[f"{measure}_sum"] = f"abs({measure}_error)"
        sum_exprs[f"{measure}_squares"] = f"{measure}_error * {measure}_error"
        metric_exprs[count_col] = count_col
        metric_exprs[f"{measure}_mae"] = f"try_divide({measure}_sum, {count_col})"
        metric_exprs[f"{measure}_rmse"] = (
            f"sqrt(try_divide({measure}_squares, {count_col}))"
        )
    totals_df = sum_per_interval(
        errors_df,
        windows.select(*WINDOW_COLUMNS),
        ZONE,
        "test_start",
        "test_end",
        **sum_exprs,
    )
    return project(totals_df, *WINDOW_COLUMNS, "test_rows", **metric_exprs)


def summarize_by_window_kind(results_df: DataFrame) -> DataFrame:
    """Return the mean, median and max of each :func:`compute_window_errors` metric per window kind, across zones."""
    metric_cols = [
        name for name in results_df.columns if name.endswith(("_mae", "_rmse"))
    ]
    keys = ["window_kind", "measure"]
    errors_df = results_df.unpivot(
        "window_kind", metric_cols, "measure", "error"
    ).dropna(subset=["error"])
    aggs = {"n_windows": "count(*)", "mean": "avg(error)", "maximum": "max(error)"}
    return exact_percentiles(
        errors_df, Series.of(errors_df, keys), keys, "error", {"median": 0.5}, **aggs
    )
