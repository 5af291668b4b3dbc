"""Queries that replay stored tables through the streaming jobs and return the final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonecast.jobs.ingest import GRID_LOAD_LAYOUT, WEATHER_LAYOUT
from zonecast.plans.hourly import build_base_frame
from zonecast.sources.tables import TableFolder, read_table
from zonecast.storage.workspace import Workspace
from zonecast.streaming import (
    decision_view,
    demand_features,
    feed_upserts,
    hourly_prices,
    price_forecasts,
    readings,
    settled_demand,
)
from zonecast.streaming.replay import replay, replay_by_day


def stream_feed_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly frame after upserting all feed pages and quotes, in any order."""
    workspace = Workspace.scratch(spark)
    tables = TableFolder(spark, data_dir)
    replay(
        partial(feed_upserts.upsert_feeds, workspace, tables),
        [tables["feed_pages"], tables["price_quotes"]],
    )
    return build_base_frame(
        workspace.table(GRID_LOAD_LAYOUT).read(),
        workspace.table(WEATHER_LAYOUT).read(),
        tables["zones"],
    )


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly aggregates of the zonal quotes fetched at most 48 hours late."""
    workspace = Workspace.scratch(spark)
    quotes = read_table(spark, data_dir, "price_quotes")
    replay(
        partial(hourly_prices.roll_up_prices, workspace),
        [quotes],
        order_by="fetched_at",
    )
    return hourly_prices.read_hourly_prices(workspace)


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand readings deduplicated across polls."""
    workspace = Workspace.scratch(spark)
    pages = read_table(spark, data_dir, "feed_pages")
    replay(
        partial(readings.deduplicate_readings, workspace),
        [pages],
        order_by="fetched_at",
    )
    return readings.read_demand_readings(workspace)


def stream_settled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pages in daily batches and return each closed hour's first demand, settled demand and late reading count."""
    workspace = Workspace.scratch(spark)
    pages = read_table(spark, data_dir, "feed_pages")
    replay_by_day(
        partial(settled_demand.settle_demand, workspace), pages, order_by="fetched_at"
    )
    return settled_demand.read_settled_hours(workspace)


def stream_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand serving features after replaying all hourly rows, in any order."""
    workspace = Workspace.scratch(spark)
    hourly_df = read_table(spark, data_dir, "hourly_snapshot")
    replay(partial(demand_features.maintain_features, workspace), [hourly_df])
    return demand_features.read_demand_features(workspace)


def stream_price_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay hourly rows in event-time order and return the next-hour price forecast for each."""
    workspace = Workspace.scratch(spark)
    tables = TableFolder(spark, data_dir)
    job = partial(price_forecasts.forecast_prices, workspace, tables["saved_models"])
    replay(job, [tables["hourly_snapshot"]], order_by="ts")
    return price_forecasts.read_price_forecasts(workspace)


def stream_decision_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's dashboard row after replaying all bundles, in any order."""
    workspace = Workspace.scratch(spark)
    replay(
        partial(decision_view.maintain_view, workspace),
        [read_table(spark, data_dir, "bundles")],
    )
    return decision_view.read_decision_view(workspace)
