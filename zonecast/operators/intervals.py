"""Joins and sums over arbitrary time intervals, using equi-joins on day bins instead of a range join.

Binning distributes a long series by day. Sums use daily pre-aggregates for an interval's interior days
and join only its first and last day row by row, so the cost scales with the number of days the intervals
cover rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import aggregate, derive, project


def interval_join(
    rows: DataFrame, intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Join each row to every interval of its series where ``ts`` is between ``start`` and ``end``, inclusive.

    Intervals may overlap, repeat and have any length; a null key, timestamp or bound matches nothing. A row is
    compared only with intervals that overlap its day. ``rows`` is read twice and should be materialized.
    """
    binned = derive(rows, _day=epoch_day("ts"))
    series_bounds = aggregate(
        binned.dropna(subset="ts"), keys, _first="min(_day)", _last="max(_day)"
    )
    clipped = derive(
        intervals.where(f"{start} <= {end}").join(series_bounds, list(keys)),
        _first=f"greatest(_first, {epoch_day(start)})",
        _last=f"least(_last, {epoch_day(end)})",
    )
    interval_days = project(
        clipped.where("_first <= _last"),
        *intervals.columns,
        _day="explode(sequence(_first, _last))",
    )
    return (
        binned.join(interval_days, [*keys, "_day"])
        .where(f"ts BETWEEN {start} AND {end}")
        .drop("_day")
    )


def sum_per_interval(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    /,
    **measures: str,
) -> DataFrame:
    """Sum ``measures`` for each distinct interval over its series' rows from ``start`` to ``end``, inclusive.

    Intervals may overlap and have any length. Those with no matching rows, a null bound or an end before
    their start are dropped. Both inputs are read more than once and should be materialized.
    """
    bin_keys = [*keys, "_day"]
    sum_exprs = {name: f"sum({name})" for name in measures}
    binned = project(rows, *keys, _ts="ts", _day=epoch_day("ts"), **measures)
    daily_sums = aggregate(binned, bin_keys, **sum_exprs)
    day_ranges = derive(
        intervals.where(f"{start} <= {end}").distinct(),
        _first=epoch_day(start),
        _last=epoch_day(end),
    )

    boundary_days = derive(
        day_ranges, _day="explode(array_distinct(array(_first, _last)))"
    )
    boundary_df = boundary_days.join(binned, bin_keys).where(
        f"_ts BETWEEN {start} AND {end}"
    )
    # Clip to the series' date range, so that an open-ended interval costs no more than one covering the whole series.
    with_bounds = day_ranges.join(
        aggregate(daily_sums, keys, _earliest="min(_day)", _latest="max(_day)"),
        list(keys),
    )
    clipped = derive(
        with_bounds,
        _first="greatest(_first + 1, _earliest)",
        _last="least(_last - 1, _latest)",
    )
    interior_df = derive(
        clipped.where("_first <= _last"), _day="explode(sequence(_first, _last))"
    ).join(daily_sums, bin_keys)

    columns = [*intervals.columns, *measures]
    return aggregate(
        boundary_df.select(columns).union(interior_df.select(columns)),
        intervals.columns,
        **sum_exprs,
    )
