"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.helpers import utc_time
from zonecast.operators.sizing import MAX_GROUP_ROWS
from zonecast.plans import diagnostics, digests, feed_batches, insights
from zonecast.plans.frames import History
from zonecast.plans.targets import DEMAND
from zonecast.sources import load_feed, weather_feed
from zonecast.sources.snapshot_csv import SnapshotFiles
from zonecast.sources.tables import TableFolder


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TableFolder(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def history(tables):
    return History(tables["hourly_snapshot"])


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", ["demand_model", "price_model"])
def test_model_frame_uses_one_shuffle_one_sort_and_no_python_udfs(history, plan, name):
    plan_text = plan(getattr(history, name))
    assert (count(plan_text, "Exchange"), count(plan_text, "Sort")) == (1, 1)
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_oversized_series_adds_no_shuffle_sort_or_scan_to_short_series(
    tables, plan, setting
):
    setting(MAX_GROUP_ROWS, 1000)
    history = History(tables["hourly_snapshot"])
    plan_text = plan(history.price_model.where(f"NOT ({history.series.too_long})"))
    assert (
        count(plan_text, "Exchange"),
        count(plan_text, "Sort"),
        count(plan_text, "Scan"),
    ) == (1, 1, 1)


def test_thresholds_do_not_compute_deviations(history, plan):
    assert "_scatter_" not in plan(insights.frame_thresholds(history.model_frames))


def test_price_refresh_pushes_down_date_filter(tables, plan):
    day = utc_time("2025-12-18").date()
    assert "GreaterThanOrEqual(quote_time,2025-12-16)" in plan(
        feed_batches.price_batch(tables["price_quotes"], (day, day))
    )


def test_worst_errors_applies_partial_limit_before_shuffle(tables, history, plan):
    assert "20, Partial" in plan(
        diagnostics.worst_errors(tables["predictions"], history.price_model)
    )


def test_forecast_does_not_compute_percentiles(history, plan):
    plan_text = plan(
        digests.serving_digest(history.demand_model, history.series, DEMAND)
    )
    assert "percentile" not in plan_text and count(plan_text, "Exchange") == 1


@pytest.mark.parametrize("feed", [load_feed, weather_feed])
def test_page_is_parsed_once_for_extraction_and_validation(tables, plan, feed):
    assert (
        plan(feed.PAGES.with_range(feed.PAGES.open(tables["feed_pages"]))).count(
            "parseJson"
        )
        == 1
    )


def test_joins_on_skewed_zone_or_file_are_salted(
    spark, tables, plan, setting, tmp_path
):
    setting(MAX_GROUP_ROWS, 10)
    (tmp_path / "long.csv").write_text("timestamp\n" * 50)
    files = SnapshotFiles.from_path(spark, tmp_path)
    assert "_salt" in plan(
        diagnostics.select_inspection_periods(tables["predictions"])
    ) and "_salt" in plan(files.raw_lines)
    assert "content" not in plan(files.headers)
