"""Build the model training DataFrames from the frozen hourly snapshot.

    hours -> demand training frame -> calendar frame -> demand model frame
                                   -> price training frame -> price model frame

Targets, lags and rolling windows use row offsets in their input DataFrame rather than time offsets, so
they span gaps in the series. :func:`clock_aligned_frame` is the time-based alternative.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from zonecast.functions.expressions import array_of, project
from zonecast.functions.parsing import finite
from zonecast.operators.checks import fingerprint
from zonecast.operators.grid import build_hourly_grid
from zonecast.operators.series import Series
from zonecast.operators.windows import (
    Windowed,
    lag,
    lead,
    rolling_mean,
    rolling_moments,
    rolling_std,
)
from zonecast.plans.hourly import with_local_calendar
from zonecast.sources.tables import MEASURES

DEMAND_HORIZON = 24
DEMAND_TARGET = "target_demand_mw_t_plus_24h"
PRICE_TARGET = "target_price_per_mwh_t_plus_1"

CALENDAR_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
    "month_sin",
    "month_cos",
)

# A reading of exactly 0 MW means the meter failed to report, so treat it as missing.
VALID_DEMAND_EXPR = f"IF(demand_mw != 0, {finite('demand_mw')}, NULL)"

_DEMAND_LAGS = {f"demand_lag_{k}": lag("demand_mw", k) for k in (1, 24, 48, 168)}
_DEMAND_ROLLING = {
    "demand_roll_mean_24": rolling_mean(24),
    "demand_roll_std_24": rolling_std(24),
    "demand_roll_mean_168": rolling_mean(168),
    "demand_roll_std_168": rolling_std(168),
}
DEMAND_HISTORY_FEATURES = (*_DEMAND_LAGS, *_DEMAND_ROLLING)
DEMAND_HISTORY_ROWS = 168
# These two cover all rows that the other features use; filtering on only them lets Spark prune the other columns.
HAS_DEMAND_HISTORY = "demand_lag_168 IS NOT NULL AND demand_roll_mean_168 IS NOT NULL"

_PRICE_LAGS = {f"price_lag_{k}": lag("price_per_mwh", k) for k in (1, 2, 3, 6, 24)}
_PRICE_MEANS = {
    f"price_roll_mean_{w}": rolling_mean(w, tolerance=1e-9) for w in (3, 6, 24)
}
_PRICE_STDS = {f"price_roll_std_{w}": rolling_std(w) for w in (6, 24)}
PRICE_HISTORY_FEATURES = (*_PRICE_LAGS, *_PRICE_MEANS, *_PRICE_STDS)
PRICE_HISTORY_ROWS = 24


def nullify_invalid_values(snapshot: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the snapshot columns, replacing non-finite values and zero demand with null."""
    measures = {measure: finite(measure) for measure in MEASURES} | {
        "demand_mw": VALID_DEMAND_EXPR
    }
    return project(snapshot, *passthrough_cols, "zone_id", "ts", **measures)


def demand_training_frame(hours: DataFrame, series: Series) -> DataFrame:
    """Add the demand 24 rows ahead as the target, and drop rows where it is null."""
    return series.derive(
        hours, {DEMAND_TARGET: lead("demand_mw", DEMAND_HORIZON)}
    ).where(f"{DEMAND_TARGET} IS NOT NULL")


def calendar_frame(training: DataFrame) -> DataFrame:
    """Select the target and demand, and add the calendar features."""
    return with_calendar_features(
        training.select("zone_id", "ts", DEMAND_TARGET, "demand_mw")
    )


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add cyclical (sin/cos) encodings of the local hour, weekday and month, and a weekend flag."""
    cycles = {
        "hour": ("local_hour", 24),
        "dow": ("local_dayofweek", 7),
        "month": ("local_month", 12),
    }
    features = {
        f"{name}_{trig_fn.__name__}": f"{_cyclical_lookup_sql(trig_fn, period)}[{index_col}]"
        for name, (index_col, period) in cycles.items()
        for trig_fn in (math.sin, math.cos)
    }
    features["is_weekend"] = "CAST(local_dayofweek >= 5 AS INT)"
    ordered_features = {name: features[name] for name in CALENDAR_FEATURES}
    return project(with_local_calendar(rows), *rows.columns, **ordered_features)


def _cyclical_lookup_sql(trig_fn: Callable[[float], float], period: int) -> str:
    """Build a SQL lookup array of ``trig_fn`` over one full period, rounding near-zero values to exactly 0."""
    values = (trig_fn(2 * math.pi * step / period) for step in range(period + 1))
    return array_of(f"{value if abs(value) > 1e-12 else 0.0!r}D" for value in values)


def with_demand_history(
    rows: DataFrame, series: Series, **extra_exprs: Windowed
) -> DataFrame:
    """Add demand lags, and the 24- and 168-row rolling mean and standard deviation (null for incomplete windows)."""
    return series.derive(
        rows,
        extra_exprs | _DEMAND_LAGS,
        *rolling_moments("demand_mw", (6, 24, 168)),
        _DEMAND_ROLLING,
    )


def demand_model_frame(calendar: DataFrame, series: Series) -> DataFrame:
    """Add demand history and keep rows with all 15 features. ``demand_mw`` is retained for the naive forecast."""
    return with_demand_history(calendar, series).where(HAS_DEMAND_HISTORY)


def price_training_frame(training: DataFrame, series: Series) -> DataFrame:
    """Add the next row's price as the target, and drop rows with a null price or target."""
    labeled_df = series.derive(training, {PRICE_TARGET: lead("price_per_mwh")})
    return labeled_df.where(f"price_per_mwh IS NOT NULL AND {PRICE_TARGET} IS NOT NULL")


def price_model_frame(priced: DataFrame, series: Series) -> DataFrame:
    """Add price lags and rolling statistics, and drop the first 24 rows per series. Prices must be non-null."""
    df = series.derive(
        priced,
        _PRICE_LAGS,
        *rolling_moments("price_per_mwh", (3, 6, 24)),
        _PRICE_MEANS | _PRICE_STDS,
    )
    return df.where(f"price_lag_{PRICE_HISTORY_ROWS} IS NOT NULL")


def clock_aligned_frame(snapshot: DataFrame) -> DataFrame:
    """Compute the demand target and history features by elapsed hours, on a gap-filled hourly grid per zone."""
    grid_df, series = build_hourly_grid(
        project(snapshot, "zone_id", "ts", demand_mw=VALID_DEMAND_EXPR), ["demand_mw"]
    )
    return with_demand_history(
        grid_df, series, **{DEMAND_TARGET: lead("demand_mw", DEMAND_HORIZON)}
    )


@dataclass(frozen=True)
class ModelFrames:
    """The demand and price model frames used to compute forecasts and thresholds."""

    demand: DataFrame
    price: DataFrame
    series: Series


class History:
    """A snapshot and its lazily derived DataFrames. The optional ``identity_fn`` identifies it without a scan."""

    def __init__(
        self, snapshot: DataFrame, identity_fn: Callable[[], str] | None = None
    ):
        self.snapshot = snapshot
        self._identify = identity_fn

    @cached_property
    def identity(self) -> str:
        """A fingerprint that changes whenever the snapshot changes."""
        return self._identify() if self._identify else fingerprint(self.snapshot)

    @cached_property
    def _measured(self) -> tuple[DataFrame, Series]:
        return Series.of_distinct(self.snapshot)

    @property
    def series(self) -> Series:
        """The series spec shared by the snapshot and all derived DataFrames."""
        return self._measured[1]

    @cached_property
    def zone_ids(self) -> DataFrame:
        """The distinct zone IDs in the snapshot."""
        return self.snapshot.select("zone_id").distinct()

    @cached_property
    def hours(self) -> DataFrame:
        """The deduplicated snapshot, with invalid values replaced by null."""
        return nullify_invalid_values(self._measured[0])

    @cached_property
    def demand_training(self) -> DataFrame:
        """See :func:`demand_training_frame`."""
        return demand_training_frame(self.hours, self.series)

    @cached_property
    def calendar(self) -> DataFrame:
        """See :func:`calendar_frame`."""
        return calendar_frame(self.demand_training)

    @cached_property
    def demand_model(self) -> DataFrame:
        """See :func:`demand_model_frame`."""
        return demand_model_frame(self.calendar, self.series)

    @cached_property
    def price_training(self) -> DataFrame:
        """See :func:`price_training_frame`."""
        return price_training_frame(self.demand_training, self.series)

    @cached_property
    def price_model(self) -> DataFrame:
        """See :func:`price_model_frame`."""
        return price_model_frame(self.price_training, self.series)

    @property
    def model_frames(self) -> ModelFrames:
        """The demand and price model frames."""
        return ModelFrames(self.demand_model, self.price_model, self.series)

    def with_price_model(self, stored_df: DataFrame) -> History:
        """Return a copy that reads its price model frame from ``stored_df``, ignoring any extra columns."""
        history = copy(self)
        history.price_model = stored_df.select(self.price_model.columns)
        return history
