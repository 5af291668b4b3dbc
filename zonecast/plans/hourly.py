"""Build the hourly base DataFrame from the stored tables, and the reporting tables derived from hourly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.functions.clock import to_local_time, local_day, utc_day, utc_hour
from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.functions.parsing import finite
from zonecast.operators.series import Series
from zonecast.operators.windows import lag, rolling_mean, rolling_moments
from zonecast.sources.tables import LOAD_MEASURES, MEASURES, WEATHER_MEASURES

REPORTING_LAGS = (1, 2, 24, 48, 168)
REPORTING_MEAN_WINDOWS = (3, 6, 24)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return derive(df, **{column: finite(column) for column in columns})


def build_base_frame(
    grid_load_df: DataFrame, weather_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Left join the load table to weather on each zone's ``weather_zone_id`` and the timestamp."""
    joined_df = (
        project(grid_load_df, "zone_id", "ts", *LOAD_MEASURES)
        .join(project(zones_df, "zone_id", "weather_zone_id"), "zone_id", "left")
        .join(
            project(weather_df, "zone_id AS weather_zone_id", "ts", *WEATHER_MEASURES),
            ["weather_zone_id", "ts"],
            "left",
        )
    )
    return project(
        joined_df, "zone_id", "ts", **{measure: finite(measure) for measure in MEASURES}
    )


def with_local_calendar(df: DataFrame) -> DataFrame:
    """Add the local hour, weekday (Monday is 0) and month."""
    return derive(
        derive(df, _clock=to_local_time("ts")),
        local_hour=utc_hour("_clock"),
        local_dayofweek=f"weekday({utc_day('_clock')})",
        local_month=f"month({utc_day('_clock')})",
    ).drop("_clock")


def reporting_features(df: DataFrame, series: Series) -> DataFrame:
    """Add calendar columns, demand lags and rolling means of preceding rows; keep rows with 24 rows of history."""
    features_df = series.derive(
        with_local_calendar(df),
        {f"demand_lag_{k}": lag("demand_mw", k) for k in REPORTING_LAGS},
        *rolling_moments("demand_lag_1", REPORTING_MEAN_WINDOWS),
        {f"demand_rollmean_{w}": rolling_mean(w) for w in REPORTING_MEAN_WINDOWS},
    )
    return features_df.where(
        "demand_lag_24 IS NOT NULL AND demand_rollmean_24 IS NOT NULL"
    )


def aggregate_daily_metrics(hourly_df: DataFrame) -> DataFrame:
    """Aggregate demand, price and weather per zone and local day. Tied peaks use the earliest timestamp."""
    peak_expr = (
        f"min(IF(demand_mw IS NULL, NULL, {struct_of(rank='-demand_mw', ts='ts')}))"
    )
    return aggregate(
        derive(hourly_df, local_day=local_day("ts")),
        ["zone_id", "local_day"],
        n_hours="count(*)",
        demand_hours="count(demand_mw)",
        avg_demand_mw="avg(demand_mw)",
        peak_demand_mw="max(demand_mw)",
        peak_ts=f"{peak_expr}.ts",
        avg_price="avg(price_per_mwh)",
        max_price="max(price_per_mwh)",
        avg_temp_c="avg(temp_c)",
        total_precipitation="sum(precipitation)",
    )
