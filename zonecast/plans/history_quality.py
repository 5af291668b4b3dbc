"""Data quality profiles of the frozen history: missing values, duplicates, gaps, price tails and dropped rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from zonecast.functions.clock import hours_between
from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.functions.numbers import exact_percentage
from zonecast.functions.parsing import finite
from zonecast.operators.percentiles import exact_percentiles
from zonecast.operators.ranking import with_row_number
from zonecast.operators.series import ZONE, Series
from zonecast.operators.windows import lag, lead
from zonecast.plans.frames import History
from zonecast.plans.hourly import nullify_non_finite
from zonecast.sources.tables import MEASURES

PROFILE_LEVELS = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}

# Price profile thresholds: spike sizes per MWh, the longest interval in hours that is not a gap, and
# the missing percentage and p99 - p50 spread above which a zone is flagged.
SPIKE_SIZES = (100, 200, 500, 1000)
GAP_HOURS = 1.01
MAX_MISSING_PCT = 1
MAX_TAIL_PRICE = 200


def missing_value_rates(
    df: DataFrame, key: str = "zone_id", extra_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the percentage of null or non-finite values per ``key`` and measure, ranked highest first.

    ``extra_exprs`` maps the names of additional columns to profile to their SQL expressions.
    """
    exprs = {**(extra_exprs or {}), **{name: finite(name) for name in MEASURES}}
    missing_aggs = {
        f"missing_{name}": f"count_if({expr} IS NULL)" for name, expr in exprs.items()
    }
    counts_df = aggregate(df, [key], n_rows="count(*)", **missing_aggs)
    structs = (
        struct_of(column_name=text(name), n_rows="n_rows", n_missing=f"missing_{name}")
        for name in exprs
    )
    unpivot_expr = explode_structs(*structs)
    rates_df = derive(
        project(counts_df, key, unpivot_expr),
        missing_pct=exact_percentage("n_missing", "n_rows", 3),
    )
    return with_row_number(
        rates_df, [key], "n_missing DESC, column_name", "missing_rank"
    )


def repeated_hours(
    df: DataFrame, series_name: str, value_cols: Sequence[str]
) -> DataFrame:
    """Find duplicated hours and count their distinct versions of ``value_cols``; missing values compare equal."""
    keys = ["series_name", "zone_id", "ts"]
    versions_df = aggregate(
        nullify_non_finite(derive(df, series_name=series_name), value_cols),
        [*keys, *value_cols],
        n="count(*)",
    )
    return aggregate(versions_df, keys, n_copies="sum(n)", n_versions="count(*)").where(
        "n_copies > 1"
    )


def find_irregular_steps(hourly_df: DataFrame, series: Series) -> DataFrame:
    """Return rows that are not exactly one hour after the previous row, with the previous and next timestamps."""
    steps_df = series.derive(
        hourly_df.select("zone_id", "ts"),
        {"previous_ts": lag("ts"), "next_ts": lead("ts")},
    )
    return derive(steps_df, step_hours=hours_between("previous_ts", "ts")).where(
        "step_hours != 1"
    )


def profile_prices(training_df: DataFrame, series: Series) -> DataFrame:
    """Profile prices per zone: distribution, spikes, gaps, rows without a next-hour target, and quality flags."""
    prices_df = series.derive(
        project(training_df, "zone_id", "ts", price="price_per_mwh"),
        {
            "previous_ts": lag("ts"),
            "next_price": lead("price"),
        },
    )
    distribution_aggs = {
        "n_rows": "count(*)",
        "first_ts": "min(ts)",
        "last_ts": "max(ts)",
        "missing_pct": "100 * count_if(price IS NULL) / count(*)",
        "price_mean": "avg(price)",
        "price_std": "stddev_samp(price)",
        "price_min": "min(price)",
    }
    quality_aggs = {
        "price_max": "max(price)",
        **{f"abs_gt_{size}": f"count_if(abs(price) > {size})" for size in SPIKE_SIZES},
        "largest_gap_hours": "coalesce(max(step), 0)",
        "n_gaps": f"count_if(step > {GAP_HOURS})",
        "target_rows_dropped": "count_if(next_price IS NULL)",
        "target_missing_pct": "100 * count_if(next_price IS NULL) / count(*)",
    }
    profile_df = exact_percentiles(
        derive(prices_df, step=hours_between("previous_ts", "ts")),
        series,
        ZONE,
        "price",
        PROFILE_LEVELS,
        **distribution_aggs,
        **quality_aggs,
    )
    return project(
        profile_df,
        "zone_id",
        *distribution_aggs,
        *PROFILE_LEVELS,
        *quality_aggs,
        flag_missing=f"missing_pct > {MAX_MISSING_PCT}",
        flag_gaps="n_gaps > 0",
        flag_heavy_tail=f"coalesce(p99 - p50 > {MAX_TAIL_PRICE}, false)",
    )


def audit_row_counts(history: History) -> DataFrame:
    """Report input, output and dropped row counts per zone and pipeline stage."""
    stages = {
        "distinct_rows": ("stored", history.hours),
        "demand_training_frame": ("distinct_rows", history.demand_training),
        "demand_lag_features": ("demand_training_frame", history.demand_model),
        "price_training_frame": ("demand_training_frame", history.price_training),
        "price_model_features": ("price_training_frame", history.price_model),
    }
    stage_dfs = {"stored": history.snapshot} | {
        stage: df for stage, (_, df) in stages.items()
    }
    stats_expr = struct_of(n="count(*)", first_ts="min(ts)", last_ts="max(ts)")
    stats_dfs = (
        aggregate(df, ZONE, stage=text(stage), extent=stats_expr)
        for stage, df in stage_dfs.items()
    )
    pivoted_df = aggregate(
        reduce(DataFrame.unionByName, stats_dfs),
        ZONE,
        **{
            stage: f"max(IF(stage = {text(stage)}, extent, NULL))"
            for stage in stage_dfs
        },
    )
    audit_structs = (
        struct_of(
            stage=text(stage),
            rows_in=f"coalesce({source}.n, 0)",
            rows_out=f"coalesce({stage}.n, 0)",
            rows_dropped=f"coalesce({source}.n, 0) - coalesce({stage}.n, 0)",
            first_ts=f"{stage}.first_ts",
            last_ts=f"{stage}.last_ts",
        )
        for stage, (source, _) in stages.items()
    )
    return project(pivoted_df, "zone_id", explode_structs(*audit_structs))
