"""Parse the demand feed: JSON pages of hourly demand ('D') and demand forecast ('DF') records.

Pages with the same respondent and fetch time form one download. Polls overlap and revise earlier
values. Within a download, the first record for each hour and type is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import (
    aggregate,
    derive,
    prevent_inlining,
    project,
    struct_of,
)
from zonecast.functions.parsing import parse_number, parse_timestamp
from zonecast.operators.sizing import spread
from zonecast.sources.json_bodies import PageFormat

# Number of past hours that each hourly poll refetches.
LOOKBACK_HOURS = 48

PAGES = PageFormat(
    feed="load",
    path="response.data",
    schema="array<struct<period: string, type: string, value: string>>",
    times="content.period",
    defect="IF(content IS NULL, 'no_record_list', NULL)",
)
READING_SCHEMA = "struct<fetched_at: timestamp, page_order: bigint, record_order: int, value_mw: double>"

# max() over this struct picks the latest download, breaking ties by earliest page and position.
_READING_STRUCT = struct_of(
    "fetched_at", page_order="~page_id", record_order="~position", value_mw="value_mw"
)


def records(pages: DataFrame) -> DataFrame:
    """Return the demand and forecast records that have a parseable timestamp and a non-null value.

    ``value_mw`` is null if the value is not numeric.
    """
    exploded = PAGES.open(pages).selectExpr(
        "feed_key AS respondent",
        "fetched_at",
        "page_id",
        "posexplode(content) AS (position, entry)",
    )
    return project(
        exploded.where("entry.type IN ('D', 'DF') AND entry.value IS NOT NULL"),
        "respondent",
        "fetched_at",
        "page_id",
        "position",
        ts=prevent_inlining(parse_timestamp("entry.period")),
        reading_type="entry.type",
        value_mw=parse_number("entry.value"),
    ).where("ts IS NOT NULL")


def aggregate_hourly_load(pages: DataFrame) -> DataFrame:
    """Return one row per download and hour, with demand and forecast pivoted into columns."""
    hourly_df = aggregate(
        records(spread(pages, ["page_id"]).distinct()),
        ["respondent", "fetched_at", "ts"],
        demand=_latest_reading("D"),
        forecast=_latest_reading("DF"),
        n_records="count(*)",
    )
    return hourly_df.selectExpr(
        "respondent",
        "fetched_at",
        "ts",
        "demand.value_mw AS demand_mw",
        "forecast.value_mw AS demand_forecast_mw",
        "n_records",
    )


def latest_hours(pages: DataFrame) -> DataFrame:
    """Return the latest download's values and the underlying readings for each respondent and hour."""
    readings = aggregate(
        records(spread(pages, ["page_id"])),
        ["respondent", "ts"],
        demand_reading=_latest_reading("D"),
        forecast_reading=_latest_reading("DF"),
    )
    return derive(
        readings,
        demand_mw=current_value("demand_reading", "forecast_reading"),
        demand_forecast_mw=current_value("forecast_reading", "demand_reading"),
    )


def current_value(reading: str, other_reading: str) -> str:
    """Build SQL for a reading's value, or null if a later download has only the other reading type for that hour."""
    return f"IF({other_reading}.fetched_at > {reading}.fetched_at, NULL, {reading}.value_mw)"


def _latest_reading(reading_type: str) -> str:
    return f"max(IF(reading_type = '{reading_type}', {_READING_STRUCT}, NULL))"
