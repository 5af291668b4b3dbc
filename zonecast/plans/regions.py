"""Roll up load, price and the operator's forecast error by local hour, at zone, region and grid level."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.functions.numbers import snap_to_zero
from zonecast.operators.joins import join_per_group
from zonecast.operators.series import ZONE, Series

_SCOPE_HOUR_KEYS = ["scope_name", "local_hour"]
_ROLLUP_SCOPES = (
    "explode(array(coalesce(concat('region/', region_name), 'no_region'), 'all'))"
)
_LOAD_AGGS = {"avg_load": "avg(demand_mw)", "peak_load": "max(demand_mw)"}
# These aggregates and the zone count are additive, so they can be summed from zones to regions.
_TOTAL_AGGS = {
    "n_rows": "count(*)",
    "n_prices": "count(price_per_mwh)",
    "price_sum": "sum(price_per_mwh)",
    "eval_rows": "count_if(comparable)",
    "operator_sum": "sum(abs(demand_mw - demand_forecast_mw)) FILTER (WHERE comparable)",
    "naive_sum": "sum(abs(demand_mw - demand_lag_24)) FILTER (WHERE comparable)",
}


def build_load_report(
    features_df: DataFrame, series: Series, zones_df: DataFrame
) -> DataFrame:
    """Aggregate the reporting features to one row per scope and local hour.

    A scope's load at a timestamp is the sum of its non-null demands, treating 0 as missing. The operator's forecast
    and the naive baseline (24-row lag) are evaluated on the same rows: those with both values and an actual demand.
    Zones without a region, including those missing from ``zones_df``, are grouped under the scope 'no_region'.
    """
    cleaned_df = derive(
        features_df,
        **{name: f"nullif({name}, 0)" for name in ("demand_mw", "demand_lag_24")},
    )
    cleaned_df = derive(
        cleaned_df,
        comparable="demand_mw + demand_forecast_mw + demand_lag_24 IS NOT NULL",
    )
    regions_df = zones_df.select("zone_id", "region_name")
    zone_stats_df = aggregate(
        cleaned_df, ["zone_id", "local_hour"], **_TOTAL_AGGS, **_LOAD_AGGS
    )

    scoped_stats_df = derive(
        zone_stats_df.join(regions_df, "zone_id", "left"), scope_name=_ROLLUP_SCOPES
    )
    totals_df = aggregate(
        scoped_stats_df,
        _SCOPE_HOUR_KEYS,
        n_zones="count(*)",
        **{name: f"sum({name})" for name in _TOTAL_AGGS},
    )
    demand_df = cleaned_df.where("demand_mw IS NOT NULL").select(
        "zone_id", "ts", "local_hour", "demand_mw"
    )
    scoped_demand_df = derive(
        join_per_group(demand_df, regions_df, series, ZONE, "left"),
        scope_name=_ROLLUP_SCOPES,
    )
    loads_df = aggregate(
        aggregate(
            scoped_demand_df, [*_SCOPE_HOUR_KEYS, "ts"], demand_mw="sum(demand_mw)"
        ),
        _SCOPE_HOUR_KEYS,
        **_LOAD_AGGS,
    )

    zone_report_df = derive(
        zone_stats_df, scope_name="concat('zone/', zone_id)", n_zones="1L"
    ).drop("zone_id")
    return project(
        zone_report_df.unionByName(totals_df.join(loads_df, _SCOPE_HOUR_KEYS, "left")),
        *_SCOPE_HOUR_KEYS,
        "n_rows",
        "n_zones",
        avg_load_mw=snap_to_zero("avg_load"),
        peak_load_mw=snap_to_zero("peak_load"),
        avg_price=snap_to_zero("try_divide(price_sum, n_prices)"),
        eval_rows="eval_rows",
        operator_mae=snap_to_zero("try_divide(operator_sum, eval_rows)"),
        naive_mae=snap_to_zero("try_divide(naive_sum, eval_rows)"),
    )
