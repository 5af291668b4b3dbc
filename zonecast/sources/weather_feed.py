"""The weather feed: JSON pages with an array of timestamps and a parallel array per measure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import derive, prevent_inlining, project
from zonecast.functions.parsing import parse_number, parse_timestamp
from zonecast.operators.sizing import spread
from zonecast.operators.upsert import latest_per_key
from zonecast.sources.json_bodies import PageFormat

# Maps each measure column to its source field in the feed.
FEED_FIELDS = {
    "temp_c": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "wind_speed": "wind_speed_10m",
    "precipitation": "precipitation",
}
_HOURLY_ARRAYS_SCHEMA = ", ".join(
    f"{field}: array<string>" for field in ("time", *FEED_FIELDS.values())
)
_ARRAY_LENGTH_MISMATCH = " OR ".join(
    f"array_size(content.{field}) != array_size(content.time)"
    for field in FEED_FIELDS.values()
)
PAGES = PageFormat(
    feed="weather",
    path="hourly",
    schema=f"struct<{_HOURLY_ARRAYS_SCHEMA}>",
    times="content.time",
    defect=f"CASE WHEN content.time IS NULL THEN 'no_time_list' WHEN {_ARRAY_LENGTH_MISMATCH} THEN 'unequal_lists' END",
)
REVISION_ORDER = ("fetched_at", "page_id", "entry_no")
REVISION_SCHEMA = "struct<fetched_at: timestamp, page_id: bigint, entry_no: int>"


def explode_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry with a valid timestamp. Missing measure arrays yield nulls.

    Pages with mismatched array lengths are dropped, because their values cannot be aligned with timestamps.
    """
    # arrays_zip returns null if any input array is null, which would drop the whole page.
    measure_arrays = ", ".join(
        f"coalesce(content.{field}, array())" for field in FEED_FIELDS.values()
    )
    entry_schema = ", ".join(f"{name}: string" for name in ("time", *FEED_FIELDS))
    zip_expr = f"CAST(arrays_zip(content.time, {measure_arrays}) AS array<struct<{entry_schema}>>)"
    exploded_df = (
        PAGES.open(pages)
        .where("reason IS NULL")
        .selectExpr(
            "page_id",
            "feed_key",
            "fetched_at",
            f"posexplode({zip_expr}) AS (entry_no, entry)",
        )
    )
    return project(
        exploded_df,
        "page_id",
        "entry_no",
        "feed_key AS weather_zone_id",
        "fetched_at",
        ts=prevent_inlining(parse_timestamp("entry.time")),
        **{name: parse_number(f"entry.{name}") for name in FEED_FIELDS},
    ).where("ts IS NOT NULL")


def flag_superseded_entries(pages: DataFrame) -> DataFrame:
    """Explode deduplicated pages, flagging an entry as ``superseded`` if its hour recurs later in the same page."""
    return derive(
        explode_entries(spread(pages, ["page_id"]).distinct()),
        superseded="entry_no < max(entry_no) OVER (PARTITION BY page_id, ts)",
    )


def latest_hours(pages: DataFrame) -> DataFrame:
    """Return the latest entry for each weather zone and hour."""
    entries_df = explode_entries(spread(pages, ["page_id"])).withColumnRenamed(
        "weather_zone_id", "zone_id"
    )
    return latest_per_key(
        entries_df, ["zone_id", "ts"], REVISION_ORDER, list(FEED_FIELDS)
    )
