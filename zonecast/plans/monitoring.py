"""Ingestion monitoring reports: stale feeds, failing steps and hours to backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import (
    floor_hour,
    hours_between,
    instant,
    local_day,
    local_day_hours,
)
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.parsing import finite
from zonecast.operators.grid import build_hourly_grid
from zonecast.operators.joins import join_per_group
from zonecast.operators.series import ZONE, Series
from zonecast.plans.frames import VALID_DEMAND_EXPR
from zonecast.sources import price_feed
from zonecast.sources.load_feed import LOOKBACK_HOURS
from zonecast.sources.tables import WEATHER_MEASURES


def check_freshness(
    zones_df: DataFrame,
    grid_load_df: DataFrame,
    weather_df: DataFrame,
    as_of: datetime,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Report the latest value's age per zone and feed; ``stale`` if absent or beyond the hourly refresh's lookback."""
    latest_grid_df = aggregate(
        grid_load_df,
        ZONE,
        load=_latest_valid_ts_sql("demand_mw"),
        price=_latest_valid_ts_sql("price_per_mwh"),
    )
    latest_weather_df = aggregate(
        weather_df, ZONE, weather=_latest_valid_ts_sql(*WEATHER_MEASURES)
    ).toDF("weather_zone_id", "weather")
    feeds_df = project(
        zones_df.join(latest_grid_df, "zone_id", "left").join(
            latest_weather_df, "weather_zone_id", "left"
        ),
        "zone_id",
        explode_structs(
            *(
                struct_of(feed=text(feed), latest_ts=feed)
                for feed in ("load", "price", "weather")
            )
        ),
    )
    lag_df = derive(feeds_df, lag_hours=hours_between("latest_ts", instant(as_of)))
    return derive(lag_df, stale=f"coalesce(lag_hours > {lookback_hours}, true)")


def _latest_valid_ts_sql(*measures: str) -> str:
    return f"max(IF(coalesce({', '.join(map(finite, measures))}) IS NULL, NULL, ts))"


def summarise_step_health(runs_df: DataFrame) -> DataFrame:
    """Report the latest status, latest error and failures since the last success, per workflow and step."""
    keys = ["workflow_name", "step_name"]
    outcomes_df = derive(
        runs_df,
        run=struct_of("run_ts", "run_id"),
        succeeded="lower(trim(status)) = 'success'",
    )
    last_success_df = aggregate(
        outcomes_df.where("succeeded"), keys, last_success="max(run)"
    )
    return aggregate(
        join_per_group(
            outcomes_df, last_success_df, Series.of(runs_df, keys), keys, "left"
        ),
        keys,
        n_runs="count(*)",
        n_failed="count_if(NOT succeeded)",
        last_run_ts="max(run_ts)",
        last_succeeded="max_by(succeeded, run)",
        last_success_ts="max(last_success.run_ts)",
        failures_since_success="count_if(last_success IS NULL OR run > last_success)",
        last_error="max_by(error_text, IF(succeeded, NULL, run))",
    )


def find_incomplete_hours(grid_load_df: DataFrame) -> DataFrame:
    """Find the hours in each zone's time range that have no row, or are missing demand, price or both."""
    cleaned_df = project(
        grid_load_df,
        "zone_id",
        "ts",
        demand=VALID_DEMAND_EXPR,
        price=finite("price_per_mwh"),
    )
    grid_df, _ = build_hourly_grid(cleaned_df, ["demand", "price"])
    missing_type_expr = (
        "CASE WHEN NOT observed THEN 'row' WHEN price IS NOT NULL THEN 'demand'"
        " WHEN demand IS NOT NULL THEN 'price' ELSE 'both' END"
    )
    return project(
        grid_df.where("demand IS NULL OR price IS NULL"),
        "zone_id",
        "ts",
        lacks=missing_type_expr,
    )


def daily_price_completeness(quotes_df: DataFrame) -> DataFrame:
    """Classify every local day in each zone's range of zonal prices as 'complete', 'partial' or 'missing'."""
    prices_df = derive(
        price_feed.aggregate_zonal_quotes(quotes_df).where("n_prices > 0"),
        local_day=local_day("ts"),
    )
    daily_df = aggregate(
        prices_df,
        ["zone_id", "local_day"],
        hours=f"array_size(collect_set({floor_hour('ts')}))",
    )
    daily_df = derive(
        daily_df,
        days_to_next="datediff(lead(local_day) OVER (PARTITION BY zone_id ORDER BY local_day), local_day)",
    )
    filled_df = derive(
        daily_df, later="explode(sequence(0, coalesce(days_to_next, 1) - 1))"
    )
    filled_df = derive(
        filled_df,
        local_day="date_add(local_day, later)",
        priced_hours="IF(later = 0, hours, 0)",
    )
    return project(
        derive(filled_df, expected_hours=local_day_hours("local_day")),
        "zone_id",
        "local_day",
        "expected_hours",
        "priced_hours",
        status="CASE priced_hours WHEN 0 THEN 'missing' WHEN expected_hours THEN 'complete' ELSE 'partial' END",
    )
