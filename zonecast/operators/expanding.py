"""Exact daily percentiles over an expanding window."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.operators.joins import join_per_group
from zonecast.operators.percentiles import sketched_percentiles
from zonecast.operators.series import Series

NUM_BANDS = 256
"""Number of bands (quantile buckets) to split a series into when it is too long for one task."""


def expanding_percentiles(
    df: DataFrame, series: Series, value_expr: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return the running count (``history_rows``) and the named expanding percentiles per series and numeric ``day``.

    Cumulative counts per band of values locate each target rank's band, and its offset within it, on each day.
    One task then sorts a band and resolves its ranks for all days. Rows are never replicated to later days.
    """
    keys = list(series.keys)
    values_df = project(df, *series.keys, "day", value=value_expr).dropna(
        subset="value"
    )

    def count_by_band(long_df: DataFrame) -> DataFrame:
        edges_df = aggregate(
            long_df,
            keys,
            edges=sketched_percentiles(
                "value", (n / NUM_BANDS for n in range(1, NUM_BANDS))
            ),
        )
        banded_df = derive(
            join_per_group(long_df, edges_df, series, keys),
            band="size(filter(edges, edge -> edge < value))",
        )
        return series.stored(
            aggregate(banded_df, [*keys, "band", "day", "value"], n="count(*)")
        )

    # Pre-aggregate only long series, since only they can have more duplicate values than fit in one task.
    counts_df = series.by_length(
        lambda short_df: derive(short_df, band="0", n="1L"), count_by_band, values_df
    )
    requests_df = _interpolation_ranks(counts_df, keys, levels)

    def resolve_ranks(requests: pa.Table, band: pa.Table) -> pa.Table:
        band = band.sort_by("value")
        days = band["day"].to_numpy()
        counts = band["n"].to_numpy()
        request_days = requests["day"].to_numpy()
        ranks = requests["rank"].to_numpy()
        indices = np.empty(len(ranks), np.int64)
        for day in np.unique(request_days):
            day_mask = request_days == day
            indices[day_mask] = np.searchsorted(
                np.cumsum(counts * (days <= day)), ranks[day_mask], "right"
            )
        return requests.append_column("value", band["value"].take(indices))

    grouped_bands = series.spread(
        project(counts_df, **{name: name for name in counts_df.columns}), "band"
    ).groupBy(*keys, "band")
    schema = derive(requests_df, value="double(NULL)").schema
    rank_values_df = (
        requests_df.groupBy(*keys, "band")
        .cogroup(grouped_bands)
        .applyInArrow(resolve_ranks, schema)
    )

    def build_interpolation_sql(name: str, level: float) -> str:
        low, high = (
            f"{agg_func}(IF(level = {text(name)}, value, NULL))"
            for agg_func in ("min", "max")
        )
        position = f"({level!r}D * (history_rows - 1))"
        interpolated = f"(ceil{position} - {position}) * {low} + ({position} - floor{position}) * {high}"
        return f"IF({low} = {high}, {low}, {interpolated})"

    percentile_exprs = {
        name: build_interpolation_sql(name, level) for name, level in levels.items()
    }
    return aggregate(rank_values_df, [*keys, "day", "history_rows"], **percentile_exprs)


def _interpolation_ranks(
    counts_df: DataFrame, keys: list[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return the two ranks to interpolate between for each day and percentile level, relative to their bands."""
    partition_by = ", ".join(keys)
    band_counts_df = aggregate(counts_df, [*keys, "day", "band"], n="sum(n)")
    count_map_expr = "map_from_entries(collect_list(struct(band, n)))"
    daily_df = aggregate(
        band_counts_df, [*keys, "day"], arrived=count_map_expr, top="max(band)"
    )
    grid_df = derive(
        derive(daily_df, top=f"max(top) OVER (PARTITION BY {partition_by})"),
        band="explode(sequence(0, top))",
    )
    grid_df = derive(
        grid_df,
        held=f"sum(coalesce(arrived[band], 0)) OVER (PARTITION BY {partition_by}, band ORDER BY day)",
    )
    grid_df = derive(
        grid_df,
        below=f"sum(held) OVER (PARTITION BY {partition_by}, day ORDER BY band) - held",
        history_rows=f"sum(held) OVER (PARTITION BY {partition_by}, day)",
    )
    rank_exprs = (
        struct_of(
            level=text(name),
            rank=f"{round_func}({level!r}D * (history_rows - 1)) - below",
        )
        for name, level in levels.items()
        for round_func in ("floor", "ceil")
    )
    ranks_df = project(
        grid_df,
        *keys,
        "band",
        "day",
        "history_rows",
        "held",
        explode_structs(*rank_exprs),
    )
    return ranks_df.where("rank >= 0 AND rank < held").drop("held")
