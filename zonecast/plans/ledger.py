"""Compute the changes each weather download makes when downloads are applied sequentially and atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.operators.upsert import latest_per_key
from zonecast.sources import weather_feed
from zonecast.sources.tables import WEATHER_MEASURES

DOWNLOAD_KEYS = ["weather_zone_id", "fetched_at"]
_CHANGE_TYPES = ("inserted", "updated", "unchanged")


def deduplicate_download_hours(pages_df: DataFrame) -> DataFrame:
    """Return the last row and the row count per download and hour, ignoring duplicate pages."""
    entries_df = weather_feed.explode_entries(pages_df.dropDuplicates(["page_id"]))
    last_entry_expr = f"max({struct_of('page_id', 'entry_no', *WEATHER_MEASURES)})"
    hourly_df = aggregate(
        entries_df, [*DOWNLOAD_KEYS, "ts"], n_rows="count(*)", last=last_entry_expr
    )
    return hourly_df.select(*DOWNLOAD_KEYS, "ts", "n_rows", "last.*")


def build_upsert_batch(hourly_df: DataFrame) -> DataFrame:
    """Build a single upsert batch equivalent to applying all accepted downloads in order."""
    accepted_df = _filter_accepted_downloads(hourly_df).withColumnRenamed(
        "weather_zone_id", "zone_id"
    )
    latest_df = latest_per_key(
        accepted_df, ["zone_id", "ts"], weather_feed.REVISION_ORDER, WEATHER_MEASURES
    )
    return project(
        latest_df,
        "zone_id",
        "ts",
        *WEATHER_MEASURES,
        revision=struct_of(*weather_feed.REVISION_ORDER),
    )


def audit_downloads(
    pages_df: DataFrame, hourly_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Report each download's status, row count, inserted/updated/unchanged counts and resulting stored row count.

    Each hour is compared with its own previous version, so the work is partitioned by zone and hour.
    """
    initial_df = project(
        stored_df, "zone_id AS weather_zone_id", "ts", *WEATHER_MEASURES
    )
    versions_df = derive(
        _filter_accepted_downloads(hourly_df).unionByName(
            initial_df, allowMissingColumns=True
        ),
        now=struct_of(*WEATHER_MEASURES),
    )
    previous_expr = "lag(now) OVER (PARTITION BY weather_zone_id, ts ORDER BY fetched_at NULLS FIRST)"
    comparison_df = derive(versions_df, before=previous_expr)
    # Existing rows count as inserts from a download with a null fetched_at, which sorts first.
    changes_df = aggregate(
        comparison_df,
        DOWNLOAD_KEYS,
        inserted="count_if(before IS NULL)",
        updated="count_if(before != now)",
        unchanged="count_if(before = now)",
    )
    row_counts_df = aggregate(
        hourly_df,
        DOWNLOAD_KEYS,
        n_duplicate_keys="count_if(n_rows > 1)",
        n_rows="sum(n_rows)",
    )
    combined_df = pages_df.selectExpr("feed_key AS weather_zone_id", "fetched_at")
    for metrics_df in (row_counts_df, changes_df):
        combined_df = combined_df.unionByName(metrics_df, allowMissingColumns=True)
    count_cols = ("n_rows", "n_duplicate_keys", *_CHANGE_TYPES)
    downloads_df = derive(
        aggregate(
            combined_df,
            DOWNLOAD_KEYS,
            **{name: f"coalesce(sum({name}), 0)" for name in count_cols},
        ),
        status="CASE WHEN n_rows = 0 THEN 'empty' WHEN n_duplicate_keys > 0 THEN 'refused' ELSE 'applied' END",
        stored_rows="sum(inserted) OVER (PARTITION BY weather_zone_id ORDER BY fetched_at NULLS FIRST)",
    )
    return downloads_df.where("fetched_at IS NOT NULL").select(
        *DOWNLOAD_KEYS, "status", *count_cols, "stored_rows"
    )


def _filter_accepted_downloads(df: DataFrame) -> DataFrame:
    return df.join(
        df.where("n_rows > 1").select(*DOWNLOAD_KEYS).distinct(),
        DOWNLOAD_KEYS,
        "left_anti",
    )
