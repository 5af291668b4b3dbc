"""Exact and approximate percentiles per group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, array_of, derive
from zonecast.operators.series import Series
from zonecast.operators.sizing import max_group_rows, find_oversized_groups

SKETCH_ACCURACY = 10_000

# Buckets per log unit for each compaction pass; in the last pass only neighbouring doubles share a bucket.
_RESOLUTIONS = (2**12, 2**24, 2**36, 2**48)


def exact_percentiles(
    rows: DataFrame,
    series: Series,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    **aggregates: str,
) -> DataFrame:
    """Compute ``aggregates`` and the named percentiles of ``value`` per group, interpolating at rank q*(n-1).

    ``keys`` must include the series key. Spark's exact percentile buffers a group's distinct values
    in one task, so long series are first reduced to value counts, which are compacted until they fit.
    """
    levels_sql = _levels_array_sql(levels.values())

    def compute_directly(short_df: DataFrame) -> DataFrame:
        return aggregate(
            short_df,
            keys,
            **aggregates,
            _percentiles=f"percentile({value}, {levels_sql})",
        )

    def compute_from_counts(long_df: DataFrame) -> DataFrame:
        counts = series.stored(aggregate(long_df, [*keys, value], _n=f"count({value})"))
        for resolution in _RESOLUTIONS:
            if find_oversized_groups(
                counts, keys, max_group_rows(rows.sparkSession)
            ).isEmpty():
                break
            counts = series.stored(
                _compact_value_counts(counts, keys, value, levels.values(), resolution)
            )
        percentiles = aggregate(
            counts, keys, _percentiles=f"percentile({value}, {levels_sql}, _n)"
        )
        return (
            aggregate(long_df, keys, **aggregates).join(percentiles, list(keys))
            if aggregates
            else percentiles
        )

    output_exprs = {name: f"_percentiles[{index}]" for index, name in enumerate(levels)}
    return derive(
        series.by_length(compute_directly, compute_from_counts, rows), **output_exprs
    ).drop("_percentiles")


def sketched_percentiles(
    value: str, levels: Iterable[float], accuracy: int = SKETCH_ACCURACY
) -> str:
    """Return a SQL aggregate for an array of approximate percentiles, with rank error at most ``n / accuracy``."""
    return f"percentile_approx({value}, {_levels_array_sql(levels)}, {accuracy})"


def _compact_value_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Iterable[float],
    resolution: int,
) -> DataFrame:
    """Keep the values in buckets that contain a target rank, and collapse each run of other buckets into one row.

    This preserves the sort order and the values at the target ranks, so the percentiles stay exact.
    """
    bucketed = derive(
        counts, _bucket=f"floor(signum({value}) * log1p(abs({value})) * {resolution})"
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    buckets = derive(
        aggregate(bucketed, [*keys, "_bucket"], _n="sum(_n)", _least=f"min({value})"),
        _end=f"sum(_n) OVER ({partition_by} ORDER BY _bucket)",
        _last_rank=f"sum(_n) OVER ({partition_by}) - 1",
    )
    contains_rank = (
        f"(_end - _n <= ceil({q!r}D * _last_rank) AND floor({q!r}D * _last_rank) < _end)"
        for q in levels
    )
    buckets = derive(buckets, _wanted=f"_n > 0 AND ({' OR '.join(contains_rank)})")
    runs = derive(
        buckets, _stretch=f"count_if(_wanted) OVER ({partition_by} ORDER BY _bucket)"
    ).where("NOT _wanted")
    merged_counts = aggregate(
        runs, [*keys, "_stretch"], _n="sum(_n)", **{value: "min(_least)"}
    )
    target_counts = bucketed.join(
        buckets.where("_wanted"), [*keys, "_bucket"], "left_semi"
    )
    return target_counts.select(*counts.columns).union(
        merged_counts.select(*counts.columns)
    )


def _levels_array_sql(levels: Iterable[float]) -> str:
    return array_of(f"{level!r}D" for level in levels)
