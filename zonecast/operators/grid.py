"""A gap-free hourly grid per zone, so that row offsets correspond to hour offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.functions.clock import floor_hour, epoch_hour, hour_start
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.series import Series
from zonecast.operators.sizing import shuffle_partitions

_HOURS_PER_CHUNK = 1024


def build_hourly_grid(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, Series]:
    """Return a grid of every whole UTC hour between each zone's first and last row, and its ``Series``.

    ``observed`` is true if an input row has exactly that timestamp; otherwise the measures are null.
    Rows with the same zone and hour must be exact duplicates.
    """
    hour_ranges = aggregate(
        df,
        ["zone_id"],
        first_hour=f"{epoch_hour('timestamp_micros(unix_micros(min(ts)) - 1)')} + 1",
        last_hour=epoch_hour("max(ts)"),
        n_rows="count(*)",
    ).where("first_hour <= last_hour")
    series = Series.of_sizes(
        derive(hour_ranges, n_rows="greatest(n_rows, last_hour - first_hour)")
    )

    observed = project(
        df.where(f"ts = {floor_hour('ts')}"),
        "zone_id",
        "ts",
        *measures,
        observed="true",
    )
    grid = series.per_instant(
        observed.unionByName(_explode_hours(hour_ranges), allowMissingColumns=True),
        observed="max(observed)",
        **{measure: f"max({measure})" for measure in measures},
    )
    return grid, series


def _explode_hours(hour_ranges: DataFrame) -> DataFrame:
    """Explode ranges into chunks and then into hours, so that a long range is distributed across tasks."""
    chunks = project(
        hour_ranges,
        "zone_id",
        "last_hour",
        start=f"explode(sequence(first_hour, last_hour, {_HOURS_PER_CHUNK}))",
    ).repartition(shuffle_partitions(hour_ranges.sparkSession), "zone_id", "start")
    hours = project(
        chunks,
        "zone_id",
        hour=f"explode(sequence(start, least(start + {_HOURS_PER_CHUNK - 1}, last_hour)))",
    )
    return project(hours, "zone_id", ts=hour_start("hour"), observed="false")
