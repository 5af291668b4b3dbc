"""Upsert the load, price and weather feeds into the load and weather tables, regardless of arrival order.

Each stored row records the download that its measures came from. Merges compare these revisions,
so an older download that arrives late has no effect, a download may span multiple micro-batches,
and the query itself is stateless. The batch jobs maintain the same columns, so they can
alternate with this stream.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.expressions import derive, aliased_columns, project, struct_of
from zonecast.jobs.ingest import (
    GRID_LOAD_LAYOUT,
    LOAD_FEED,
    PRICE_FEED,
    WEATHER_LAYOUT,
    WEATHER_FEED,
    Feed,
    stored_table,
)
from zonecast.operators.upsert import MergeRule, greatest
from zonecast.parallel import run_concurrently
from zonecast.plans.feed_batches import (
    PRICE_TOTALS,
    map_respondents_to_zones,
    weather_batch,
)
from zonecast.sources import load_feed, price_feed, weather_feed
from zonecast.sources.json_bodies import parse_feed_pages
from zonecast.sources.tables import WEATHER_MEASURES, Tables
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start


def _merge_latest_revision(stored: str, incoming: str) -> str:
    return f"IF(stored.revision > incoming.revision, {stored}, {incoming})"


def _merge_price_totals(stored: str, incoming: str) -> str:
    summed_totals = struct_of(
        fetched_at=f"{stored}.fetched_at",
        **{
            field: f"{stored}.{field} + {incoming}.{field}"
            for field in ("n_prices", "lmp_sum")
        },
    )
    return f"IF({stored}.fetched_at = {incoming}.fetched_at, {summed_totals}, {greatest(stored, incoming)})"


def _update_if_from_feed(feed: str, value_expr: str) -> MergeRule:
    return lambda stored, _: f"IF(incoming.from_{feed}, {value_expr}, {stored})"


_MERGED_DEMAND = greatest("stored.demand_reading", "incoming.demand_reading")
_MERGED_FORECAST = greatest("stored.forecast_reading", "incoming.forecast_reading")
_MERGED_PRICE_TOTALS = _merge_price_totals(
    "stored.price_totals", "incoming.price_totals"
)

_WEATHER_MERGE_RULES = dict.fromkeys(
    [*WEATHER_MEASURES, "revision"], _merge_latest_revision
)
_LOAD_MERGE_RULES = {
    "demand_reading": greatest,
    "forecast_reading": greatest,
    "price_totals": _merge_price_totals,
    "region_name": _update_if_from_feed("load", "incoming.region_name"),
    "demand_mw": _update_if_from_feed(
        "load", load_feed.current_value(_MERGED_DEMAND, _MERGED_FORECAST)
    ),
    "demand_forecast_mw": _update_if_from_feed(
        "load", load_feed.current_value(_MERGED_FORECAST, _MERGED_DEMAND)
    ),
    "price_per_mwh": _update_if_from_feed(
        "prices",
        price_feed.mean_price(
            f"{_MERGED_PRICE_TOTALS}.lmp_sum", f"{_MERGED_PRICE_TOTALS}.n_prices"
        ),
    ),
}


def upsert_feeds(
    workspace: Workspace,
    tables: Tables,
    pages_folder: str,
    quotes_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert incoming feed pages and price quotes into the stored tables, with no limit on lateness."""
    spark = workspace.spark
    run_concurrently(
        spark,
        *(
            partial(stored_table, workspace, tables, layout)
            for layout in (WEATHER_LAYOUT, GRID_LOAD_LAYOUT)
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = batch_df.where("zone_id IS NOT NULL")
        # Micro-batch filters are not pushed down to the files, so every scan of the pages also decodes all quotes.
        with staged(
            parse_feed_pages(batch_df, load_feed.PAGES, weather_feed.PAGES)
        ) as (parsed_df, _):
            load_df = load_feed.PAGES.among(parsed_df)
            weather_df = weather_feed.PAGES.among(parsed_df)
            rejected_df = load_feed.PAGES.rejected(load_df).unionByName(
                weather_feed.PAGES.rejected(weather_df)
            )
            run_concurrently(
                spark,
                lambda: _upsert_load_and_prices(
                    workspace, load_df, quotes_df, tables["zones"], batch_id
                ),
                lambda: _upsert_weather(workspace, weather_df),
                lambda: workspace.report(
                    f"rejected_pages/batch_{batch_id}", rejected_df
                ),
            )

    # One query reads both folders, so that the load table has a single writer.
    feeds_df = read_landing_stream(spark, pages_folder, "feed_pages").unionByName(
        read_landing_stream(spark, quotes_folder, "price_quotes"),
        allowMissingColumns=True,
    )
    return start(
        feeds_df.writeStream.foreachBatch(process_batch),
        workspace,
        "feed_upserts",
        every,
    )


def _upsert_weather(workspace: Workspace, pages_df: DataFrame) -> None:
    with _log_feed_step(workspace, WEATHER_FEED) as log_entry:
        log_entry.update(
            workspace.table(WEATHER_LAYOUT)
            .upsert(weather_batch(pages_df), _WEATHER_MERGE_RULES)
            .summary()
        )


def _upsert_load_and_prices(
    workspace: Workspace,
    pages_df: DataFrame,
    quotes_df: DataFrame,
    zones_df: DataFrame,
    batch_id: int,
) -> None:
    table = workspace.table(GRID_LOAD_LAYOUT)
    # Skip replayed batches: unlike the other merges, summing price totals is not idempotent.
    if table.has_applied(batch_id):
        return
    load_df = derive(
        map_respondents_to_zones(load_feed.latest_hours(pages_df), zones_df),
        from_load="true",
    )
    prices_df = project(
        price_feed.latest_hours(quotes_df),
        "zone_id",
        "ts",
        "price_per_mwh",
        price_totals=PRICE_TOTALS,
        from_prices="true",
    )
    hourly_df = derive(
        load_df.join(prices_df, ["zone_id", "ts"], "full"),
        source_name="IF(from_prices, 'price_feed', source_name)",
    )
    row_counts = Observation()
    with _log_feed_step(workspace, LOAD_FEED) as load_entry, _log_feed_step(
        workspace, PRICE_FEED
    ) as price_entry:
        observed_df = hourly_df.observe(
            row_counts,
            *aliased_columns(load="count(from_load)", prices="count(from_prices)"),
        )
        result = table.upsert(observed_df, _LOAD_MERGE_RULES, batch_id)
        for log_entry, feed in ((load_entry, "load"), (price_entry, "prices")):
            log_entry.update(
                attempted=row_counts.get[feed],
                table_rows=result.table_rows,
                message=f"batch {batch_id}",
            )


def _log_feed_step(workspace: Workspace, feed: Feed) -> AbstractContextManager[dict]:
    return workspace.run_log.step("feed_stream", feed.step_name, feed.step_no)
