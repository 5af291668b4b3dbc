"""Single-pass summaries of a model frame, with one row per zone, used by forecasts and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, project, struct_of
from zonecast.functions.signals import VOLATILITY_ROWS
from zonecast.operators.percentiles import exact_percentiles
from zonecast.operators.series import ZONE, Series
from zonecast.operators.windows import lead
from zonecast.plans.targets import ForecastTarget


def history_percentiles(
    frame: DataFrame, series: Series, target: ForecastTarget
) -> DataFrame:
    """Compute each zone's ``history_rows`` and the exact percentiles used to assess the target's forecasts."""
    return _summarise_history(frame.select("zone_id", target.history), series, target)


def serving_digest(
    frame: DataFrame, series: Series, target: ForecastTarget
) -> DataFrame:
    """Aggregate forecast inputs per zone: ``history_rows`` and ``recent`` (the last day of rows, newest first)."""
    flagged, recent_agg = _with_recent_flag(frame, series, target)
    return aggregate(flagged, ZONE, history_rows="count(*)", recent=recent_agg)


def frame_digest(frame: DataFrame, series: Series, target: ForecastTarget) -> DataFrame:
    """Combine :func:`serving_digest` and :func:`history_percentiles` to both generate and assess forecasts."""
    flagged, recent_agg = _with_recent_flag(frame, series, target)
    return _summarise_history(flagged, series, target, recent=recent_agg)


def _with_recent_flag(
    frame: DataFrame, series: Series, target: ForecastTarget
) -> tuple[DataFrame, str]:
    flagged = series.derive(
        project(frame, "zone_id", "ts", *target.task.features),
        {"later_ts": lead("ts", max(target.horizon, VOLATILITY_ROWS))},
    )
    recent_agg = f"sort_array(collect_list(IF(later_ts IS NULL, {struct_of('ts', *target.task.features)}, NULL)), false)"
    return flagged, recent_agg


def recent_rows(digest: DataFrame, k: int) -> DataFrame:
    """Return each zone's ``k`` most recent frame rows."""
    return digest.selectExpr("zone_id", f"inline(slice(recent, 1, {k}))")


def _summarise_history(
    df: DataFrame, series: Series, target: ForecastTarget, **extra_aggs: str
) -> DataFrame:
    return exact_percentiles(
        df,
        series,
        ZONE,
        target.history,
        target.levels,
        history_rows="count(*)",
        **extra_aggs,
    )
