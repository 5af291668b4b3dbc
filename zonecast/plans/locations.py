"""Location-level price features and statistics, computed directly from the raw quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.functions.parsing import finite
from zonecast.functions.signals import MIN_HISTORY_ROWS, PRICE_QUANTILES, price_regime
from zonecast.operators.joins import join_per_group
from zonecast.operators.percentiles import exact_percentiles, sketched_percentiles
from zonecast.operators.series import ZONE, Series
from zonecast.plans import frames
from zonecast.plans.history_quality import PROFILE_LEVELS
from zonecast.sources.price_feed import LOCATION, location_prices
from zonecast.storage.scratch import materialize

# Sized for half of the profile's 0.1% rank error tolerance, and a distinct count error of about 1%.
_PROFILE_ACCURACY = 2000
_DISTINCT_SKETCH_BITS = 14


def price_features(quotes_df: DataFrame) -> DataFrame:
    """Compute the next-hour target, lags and rolling statistics for each location's price series."""
    prices_df, series = location_prices(quotes_df)
    return frames.price_model_frame(
        frames.price_training_frame(prices_df, series), series
    )


def regime_counts(quotes_df: DataFrame) -> DataFrame:
    """Count each location's normal, high and spike hours, using zone-wide price percentiles as thresholds."""
    prices_df = materialize(location_prices(quotes_df)[0].drop("ts"))
    zone_series = Series.of(prices_df)
    thresholds_df = exact_percentiles(
        prices_df, zone_series, ZONE, "price_per_mwh", PRICE_QUANTILES, n="count(*)"
    )
    thresholds_df = thresholds_df.where(f"n >= {MIN_HISTORY_ROWS}").drop("n")
    classified_df = derive(
        join_per_group(prices_df, thresholds_df, zone_series, ZONE, "left"),
        regime=price_regime("price_per_mwh"),
    )
    return aggregate(
        classified_df,
        LOCATION,
        n_prices="count(*)",
        **{
            f"n_{regime}": f"sum(CAST(regime = '{regime}' AS INT))"
            for regime in ("normal", "high", "spike")
        },
        **{level: f"max({level})" for level in PRICE_QUANTILES},
    )


def profile_quotes(quotes_df: DataFrame) -> DataFrame:
    """Compute exact min, max and mean, and approximate percentiles and location counts, per zone and overall."""
    valid_df = quotes_df.where(f"{finite('lmp')} IS NOT NULL")
    stats_df = aggregate(
        project(
            valid_df,
            "lmp",
            "location_id",
            scope_name="explode(array(concat('zone/', zone_id), 'all'))",
        ),
        ["scope_name"],
        n_quotes="count(*)",
        n_locations=f"hll_sketch_estimate(hll_sketch_agg(location_id, {_DISTINCT_SKETCH_BITS}))",
        lmp_min="min(lmp)",
        lmp_max="max(lmp)",
        lmp_mean="avg(lmp)",
        sketch=sketched_percentiles("lmp", PROFILE_LEVELS.values(), _PROFILE_ACCURACY),
    )
    return derive(
        stats_df,
        **{name: f"sketch[{index}]" for index, name in enumerate(PROFILE_LEVELS)},
    ).drop("sketch")
