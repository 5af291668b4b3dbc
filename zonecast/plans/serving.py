"""Incremental refresh of serving features: detect changed hours and find the days they affect.

Feature windows are row-based, so the time range they cover depends on the gaps in a zone's series.
That range is derived from row counts per zone and day, without scanning the hourly data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.functions.signals import VOLATILITY_ROWS
from zonecast.operators.series import Series
from zonecast.plans import frames
from zonecast.plans.frames import ModelFrames
from zonecast.plans.targets import DEMAND, PRICE
from zonecast.sources.tables import MEASURES

HOUR, DAY = ["zone_id", "ts"], ["zone_id", "day"]
TOLERANCE = 1e-9

_HAS_PRICE_FEATURES = " AND ".join(
    f"{name} IS NOT NULL" for name in PRICE.task.features
)
DAY_COUNT_AGGS = {
    "n_rows": "count(*)",
    "n_prices": "count(price_per_mwh)",
    "n_demand_ready": f"count_if({frames.HAS_DEMAND_HISTORY})",
    "n_price_ready": f"count_if({_HAS_PRICE_FEATURES})",
}
_FEATURE_LOOKBACK_ROWS = {
    "n_rows": frames.DEMAND_HISTORY_ROWS,
    "n_prices": frames.PRICE_HISTORY_ROWS,
}
_SCORED_ROWS = {"n_demand_ready": DEMAND.horizon, "n_price_ready": VOLATILITY_ROWS}


def with_utc_day(hourly_df: DataFrame) -> DataFrame:
    """Add ``day``, the UTC epoch day of ``ts``."""
    return derive(hourly_df, day=epoch_day("ts"))


def changed_hours(current_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the hourly rows that are new or have a changed measure, compared null-safely within ``TOLERANCE``."""
    joined_df = current_df.join(
        project(stored_df, *HOUR, _stored=struct_of(*MEASURES)), HOUR, "left"
    )
    is_unchanged = " AND ".join(
        f"coalesce(abs({m} - _stored.{m}) <= {TOLERANCE}D, {m} <=> _stored.{m})"
        for m in MEASURES
    )
    return joined_df.where(f"_stored IS NULL OR NOT ({is_unchanged})").drop("_stored")


def days_to_rebuild(changed_df: DataFrame, day_counts_df: DataFrame) -> DataFrame:
    """Return each zone's days whose features are ``affected`` by changed hours, plus the lookback days they need."""
    changed_days_df = aggregate(with_utc_day(changed_df), DAY, n_changed="count(*)")
    days_df = project(
        day_counts_df.join(changed_days_df, "zone_id", "left_semi").join(
            changed_days_df, DAY, "full"
        ),
        *DAY,
        changed="n_changed IS NOT NULL",
        most_rows="coalesce(n_rows, 0) + coalesce(n_changed, 0)",
        # A changed day's counts are stale. Treating them as zero is safe because it can only widen the range.
        **{
            count_col: f"IF(n_changed IS NULL, {count_col}, 0)"
            for count_col in _FEATURE_LOOKBACK_ROWS
        },
    )
    flagged_df = _mark_dependent_days(
        _mark_dependent_days(days_df, "changed", "ASC", "affected"),
        "affected",
        "DESC",
        "needed",
    )
    return flagged_df.where("needed").select(*DAY, "affected", "most_rows")


def _mark_dependent_days(
    days_df: DataFrame, flag_col: str, direction: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, true for flagged days and days with a row within lookback range of one in ``direction``."""
    window = f"OVER (PARTITION BY zone_id ORDER BY day {direction})"
    cumulative_df = derive(
        days_df,
        **{
            f"_{count_col}": f"sum({count_col}) {window}"
            for count_col in _FEATURE_LOOKBACK_ROWS
        },
    )
    within_lookback = (
        f"({count_col} > 0 AND _{count_col} - {count_col} - max(IF({flag_col}, _{count_col}, NULL)) {window} < {lookback})"
        for count_col, lookback in _FEATURE_LOOKBACK_ROWS.items()
    )
    return project(
        cumulative_df,
        *days_df.columns,
        **{output_col: f"coalesce({' OR '.join([flag_col, *within_lookback])}, false)"},
    )


def with_features(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Add the demand and price features to every hourly row, leaving nulls where history is insufficient."""
    price_df = frames.price_model_frame(
        hourly_df.where("price_per_mwh IS NOT NULL"), series
    )
    demand_df = frames.with_demand_history(
        frames.with_calendar_features(hourly_df), series
    )
    return demand_df.join(
        price_df.select(*HOUR, *frames.PRICE_HISTORY_FEATURES), HOUR, "left"
    )


def days_to_score(day_counts_df: DataFrame, today: int) -> DataFrame:
    """Return the days that contain each zone's latest feature-complete rows as of any time during ``today``."""
    later_days_window = "OVER (PARTITION BY zone_id ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_needed = " OR ".join(
        f"({count_col} > 0 AND coalesce(sum(IF(day < {today}, {count_col}, 0)) {later_days_window}, 0) < {required_rows})"
        for count_col, required_rows in _SCORED_ROWS.items()
    )
    return (
        derive(day_counts_df.where(f"day <= {today}"), needed=is_needed)
        .where("needed")
        .select(*DAY)
    )


def filter_complete_rows(features_df: DataFrame, series: Series) -> ModelFrames:
    """Return the feature-complete rows for each model. No label is required, so the latest hours are included."""
    return ModelFrames(
        features_df.where(frames.HAS_DEMAND_HISTORY),
        features_df.where(_HAS_PRICE_FEATURES),
        series,
    )
