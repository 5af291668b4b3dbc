"""Parse and aggregate the price feed: day-ahead quotes per location, refetched whenever a day is revised."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, prevent_inlining, project
from zonecast.functions.numbers import snap_to_zero
from zonecast.functions.parsing import finite, parse_timestamp
from zonecast.operators.series import Series
from zonecast.operators.upsert import latest_per_key

LOCATION = ("zone_id", "location_id")
TOTALS_SCHEMA = "struct<fetched_at: timestamp, n_prices: bigint, lmp_sum: double>"


def aggregate_zonal_quotes(quotes: DataFrame) -> DataFrame:
    """Aggregate zonal quotes by zone, download and raw timestamp string, dropping unparseable timestamps.

    Locations are aggregated before timestamps are parsed, so zones with many locations add
    no parsing cost or shuffle volume.
    """
    zonal_quotes = derive(
        quotes.where("lower(location_type) = 'zone'"), lmp=finite("lmp")
    )
    totals = aggregate(
        zonal_quotes,
        ["zone_id", "fetched_at", "quote_time"],
        n_quotes="count(*)",
        n_prices="count(lmp)",
        lmp_sum="sum(lmp)",
        lmp_min="min(lmp)",
        lmp_max="max(lmp)",
    )
    return _parse_quote_times(totals)


def mean_price(lmp_sum: str, n_prices: str) -> str:
    """Build SQL for the mean price from a sum and a count, or null if there are no prices."""
    return snap_to_zero(f"try_divide({lmp_sum}, {n_prices})")


def aggregate_system_prices(quotes: DataFrame) -> DataFrame:
    """Compute the system price (the unweighted mean over zonal locations) per zone, download and timestamp."""
    totals = aggregate(
        aggregate_zonal_quotes(quotes).repartition("zone_id", "ts"),
        ["zone_id", "fetched_at", "ts"],
        n_quotes="sum(n_quotes)",
        n_prices="sum(n_prices)",
        lmp_sum="sum(lmp_sum)",
    )
    return derive(totals, price_per_mwh=mean_price("lmp_sum", "n_prices"))


def get_price_revisions(quotes: DataFrame) -> DataFrame:
    """Return the system prices from every download, with ``is_latest`` flagging the most recent revision."""
    is_latest = "fetched_at = max(fetched_at) OVER (PARTITION BY zone_id, ts)"
    return derive(aggregate_system_prices(quotes).drop("lmp_sum"), is_latest=is_latest)


def latest_hours(quotes: DataFrame) -> DataFrame:
    """Return the latest download's system price and the underlying totals for each zone and timestamp."""
    value_cols = ["n_prices", "lmp_sum", "price_per_mwh"]
    return latest_per_key(
        aggregate_system_prices(quotes), ["zone_id", "ts"], ["fetched_at"], value_cols
    )


def location_prices(quotes: DataFrame) -> tuple[DataFrame, Series]:
    """Return one price per location and timestamp, along with the series spec.

    Deduplication keeps the latest download, breaking ties by highest price.
    """
    location_quotes = quotes.where("location_id IS NOT NULL")
    series = Series.of(location_quotes, LOCATION)
    valid_quotes = _parse_quote_times(
        series.gather(location_quotes.where(f"{finite('lmp')} IS NOT NULL"))
    )
    latest = latest_per_key(valid_quotes, [*LOCATION, "ts"], ["fetched_at"], ["lmp"])
    return project(latest, *LOCATION, "ts", price_per_mwh="lmp"), series


def _parse_quote_times(df: DataFrame) -> DataFrame:
    return (
        derive(df, ts=prevent_inlining(parse_timestamp("quote_time")))
        .where("ts IS NOT NULL")
        .drop("quote_time")
    )
