"""Point-in-time queries over published bundles: past dashboard metrics and the bundles available to each question.

Each plan filters the file listing of a :class:`~zonecast.sources.bundles.BundleSource` before reading any
bundles, so parsing cost scales with the result size rather than the number of runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import date_literal, instant, utc_day
from zonecast.functions.expressions import aggregate, derive, project, struct_of, text
from zonecast.operators.joins import as_of_join
from zonecast.operators.series import ZONE, Series
from zonecast.plans import dashboard
from zonecast.sources.bundles import BundleSource

_MODIFIED_DAY = utc_day("modified_at")
_LATEST_BUNDLE_AGG = f"max({struct_of('modified_at', 'file_name', 'file')})"


def bundles_as_of(
    source: BundleSource, as_of: datetime, zone_id: str | None = None
) -> DataFrame:
    """Return the latest bundle at ``as_of`` for one or all zones, with the count up to then as ``n_bundles``."""
    return source.open(
        _last(_listing(source, zone_id).where(f"modified_at <= {instant(as_of)}"), ZONE)
    )


def daily_bundle_metrics(
    source: BundleSource,
    start_date: date | None = None,
    end_date: date | None = None,
    zone_id: str | None = None,
) -> DataFrame:
    """Return end-of-day dashboard metrics for each zone and UTC ``day`` with a published bundle.

    Changes are relative to the zone's ``previous_day`` within the range, and are null on its first day. As on the
    dashboard, a malformed bundle yields nulls, with no fallback to an earlier bundle.
    """
    listing = derive(_listing(source, zone_id), day=_MODIFIED_DAY)
    for comparison, bound in ((">=", start_date), ("<=", end_date)):
        if bound is not None:
            listing = listing.where(f"day {comparison} {date_literal(bound)}")
    metrics = derive(
        dashboard.zone_figures(source.open(_last(listing, ["zone_id", "day"]))),
        day=_MODIFIED_DAY,
    )

    def lag_expr(column: str) -> str:
        return f"lag({column}) OVER (PARTITION BY zone_id ORDER BY day)"

    return project(
        metrics,
        "zone_id",
        "day",
        "file_name",
        *dashboard.FIGURES,
        previous_day=lag_expr("day"),
        price_change_per_kwh=f"price_per_kwh - {lag_expr('price_per_kwh')}",
        peak_change_mw=f"peak_demand_mw - {lag_expr('peak_demand_mw')}",
        headline_changed=f"IF({lag_expr('day')} IS NULL, NULL, NOT headline <=> {lag_expr('headline')})",
    )


def bundles_for_questions(source: BundleSource, questions: DataFrame) -> DataFrame:
    """Return the latest bundle for each question's zone as of its ``asked_at``, deduplicated across questions."""
    question_times = project(questions, "zone_id", ts="asked_at")
    published = derive(
        _last(source.listing(), ["zone_id", "modified_at"]), ts="modified_at"
    )
    series = Series.of(
        question_times.select("zone_id").union(published.select("zone_id"))
    )
    matched = as_of_join(question_times, published, series).where("file IS NOT NULL")
    return source.open(matched.drop("ts", "n_bundles").distinct())


def _listing(source: BundleSource, zone_id: str | None) -> DataFrame:
    return (
        source.listing()
        if zone_id is None
        else source.listing().where(f"zone_id = {text(zone_id)}")
    )


def _last(listing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently modified entry per group, breaking ties by descending file name."""
    return aggregate(
        listing, keys, newest=_LATEST_BUNDLE_AGG, n_bundles="count(*)"
    ).select("zone_id", "newest.*", "n_bundles")
