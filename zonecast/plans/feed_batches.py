"""Build the batches that each feed upserts into the stored tables."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from zonecast.functions.clock import date_literal, instant, local_day, utc_day
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    explode_structs,
)
from zonecast.sources import load_feed, price_feed, weather_feed
from zonecast.sources.tables import LOAD_MEASURES, WEATHER_MEASURES

DateRange = tuple[date, date]
"""Start and end dates, both inclusive."""

PRICE_TOTALS = struct_of("fetched_at", "n_prices", lmp_sum="coalesce(lmp_sum, 0)")


def parse_date_range(start: date | str, end: date | str) -> DateRange:
    """Parse and validate a date range given as dates or ``yyyy-MM-dd`` strings."""
    start, end = (
        datetime.strptime(d, "%Y-%m-%d").date() if isinstance(d, str) else d
        for d in (start, end)
    )
    if end < start:
        raise ValueError(f"the last day {end} lies before the first day {start}")
    return start, end


def split_into_months(date_range: DateRange) -> list[DateRange]:
    """Split a date range into month-long chunks, each ending the day before the same day of the next month."""
    start, end = date_range
    chunks = []
    while start <= end:
        year = start.year + start.month // 12
        month = start.month % 12 + 1
        next_start = date(
            year, month, min(start.day, calendar.monthrange(year, month)[1])
        )
        chunks.append((start, min(next_start - timedelta(days=1), end)))
        start = next_start
    return chunks


def date_range_predicate(date_expr: str, date_range: DateRange) -> str:
    """Build a SQL predicate that checks whether a date is within an inclusive range."""
    return f"{date_expr} BETWEEN {date_literal(date_range[0])} AND {date_literal(date_range[1])}"


def weather_batch(pages: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the latest weather and its ``revision`` for each hour, optionally filtered to a UTC date range."""
    hourly = weather_feed.latest_hours(pages).where(
        date_range_predicate(utc_day("ts"), date_range) if date_range else "true"
    )
    return project(
        hourly,
        "zone_id",
        "ts",
        *WEATHER_MEASURES,
        revision=struct_of(*weather_feed.REVISION_ORDER),
    )


def load_batch(
    pages: DataFrame, zones: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the latest demand, forecast and source readings for each hour from ``start`` through ``end``."""
    return map_respondents_to_zones(
        load_feed.latest_hours(pages).where(
            f"ts BETWEEN {instant(start)} AND {instant(end)}"
        ),
        zones,
    )


def map_respondents_to_zones(hourly_load: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each respondent's rows to the zones that it reports for."""
    zone_lookup = project(
        zones, "respondent", "zone_id", "region_name", source_name="'load_feed'"
    )
    return hourly_load.join(zone_lookup, "respondent").drop("respondent")


def price_batch(quotes: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the latest system price for each timestamp within a local date range."""
    # Valid timestamp strings start with their date, which a UTC offset shifts by at most two days.
    # Unlike the exact predicate, this coarse filter can be pushed down to the scan.
    lower_bound = date_range[0] - timedelta(days=2)
    upper_bound = date_range[1] + timedelta(days=3)
    prefiltered = quotes.where(
        f"quote_time >= '{lower_bound}' AND quote_time < '{upper_bound}'"
    )
    hourly = price_feed.latest_hours(prefiltered).where(
        date_range_predicate(local_day("ts"), date_range)
    )
    return project(
        hourly,
        "zone_id",
        "ts",
        "price_per_mwh",
        source_name="'price_feed'",
        price_totals=PRICE_TOTALS,
    )


def latest_non_null_batch(
    pages: DataFrame, quotes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the latest non-null value of each measure per zone and timestamp across the load and price feeds."""
    prices = project(
        price_feed.aggregate_system_prices(quotes),
        "zone_id",
        "ts",
        "fetched_at",
        "price_per_mwh",
        source_name="'price_feed'",
    )
    downloads = map_respondents_to_zones(
        load_feed.aggregate_hourly_load(pages), zones
    ).unionByName(prices, allowMissingColumns=True)
    return aggregate(
        downloads,
        ["zone_id", "ts"],
        **{
            name: f"max_by({name}, IF({name} IS NULL, NULL, fetched_at))"
            for name in LOAD_MEASURES
        },
        region_name="max(region_name)",
        source_name=f"max({struct_of('fetched_at', 'source_name')}).source_name",
    )


def backfill_chunk_stats(
    zones: DataFrame, chunks: Sequence[DateRange], written: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count the rows written, newly inserted and stored for each weather zone and backfill chunk."""
    chunk_start = " ".join(
        f"WHEN {date_range_predicate('day', chunk)} THEN {date_literal(chunk[0])}"
        for chunk in chunks
    )
    combined = written.select("zone_id", "ts", "inserted").unionByName(
        stored.select("zone_id", "ts"), allowMissingColumns=True
    )
    combined = project(
        combined, "zone_id AS weather_zone_id", "inserted", day=utc_day("ts")
    )
    counts = aggregate(
        derive(combined, chunk_start=f"CASE {chunk_start} END"),
        ["weather_zone_id", "chunk_start"],
        attempted="count(inserted)",
        inserted="count_if(inserted)",
        stored_rows="count_if(inserted IS NULL)",
    )
    chunks_expr = explode_structs(
        *(
            struct_of(chunk_start=date_literal(a), chunk_end=date_literal(b))
            for a, b in chunks
        )
    )
    zone_chunks = (
        zones.select("weather_zone_id")
        .distinct()
        .selectExpr("weather_zone_id", chunks_expr)
    )
    return zone_chunks.join(counts, ["weather_zone_id", "chunk_start"], "left").fillna(
        0
    )
