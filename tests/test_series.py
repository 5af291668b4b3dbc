"""Tests that compare windows, ranks, percentiles and joins with pandas, for both unsplit and split series."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_rows_equal,
    utc_time,
    frame,
    pandas_to_records,
    collect_tuples,
)
from zonecast.errors import DataQualityError
from zonecast.operators import checks
from zonecast.operators.grid import build_hourly_grid
from zonecast.operators.joins import as_of_join, join_per_group
from zonecast.operators.percentiles import exact_percentiles
from zonecast.operators.series import ZONE, Series
from zonecast.operators.sizing import MAX_GROUP_ROWS
from zonecast.operators.windows import (
    lag,
    lead,
    rolling_mean,
    rolling_moments,
    rolling_std,
    trailing_agg,
)

SCHEMA = "zone_id string, ts timestamp, x double"


@pytest.fixture(scope="module")
def panel():
    """Return a skewed panel: a large zone with intervals from minutes to weeks, a short zone, and a single-row zone."""
    rng = np.random.default_rng(7)
    zone_pdfs = []
    for zone_id, n in {"hot": 900, "short": 30, "single": 1}.items():
        minutes = rng.choice(
            [1, 60, 180, 60 * 24 * 20], n, p=[0.3, 0.65, 0.04, 0.01]
        ).cumsum()
        x = np.where(rng.random(n) < 0.01, np.nan, rng.normal(1000, 50, n).round(1))
        zone_pdfs.append(
            pd.DataFrame(
                {
                    "zone_id": zone_id,
                    "ts": utc_time("2024-01-01") + pd.to_timedelta(minutes, "m"),
                    "x": x,
                }
            )
        )
    return pd.concat(zone_pdfs, ignore_index=True)


def make_shuffled_df(spark, panel):
    return frame(spark, SCHEMA, pandas_to_records(panel.sample(frac=1, random_state=1)))


def test_window_functions_match_pandas(spark, panel, either_layout):
    df, series = Series.of_distinct(
        make_shuffled_df(spark, pd.concat([panel, panel[::7]]))
    )
    features_df = series.derive(
        df,
        {
            "before": lag("x", 30),
            "after": lead("x", 24),
            "known": trailing_agg("count(x)", 5),
        },
        *rolling_moments("x", (3, 6, 24)),
        {
            "mean_3": rolling_mean(3),
            "mean_24": rolling_mean(24),
            "std_24": rolling_std(24),
        },
    )
    x = panel.groupby("zone_id").x
    expected = panel.assign(
        before=x.shift(30),
        after=x.shift(-24),
        known=x.transform(lambda s: s.rolling(5, min_periods=0).count()).astype(int),
        mean_3=x.transform(lambda s: s.rolling(3).mean()),
        mean_24=x.transform(lambda s: s.rolling(24).mean()),
        std_24=x.transform(lambda s: s.rolling(24).std()),
    )
    assert_rows_equal(features_df, pandas_to_records(expected))


def test_row_numbers_match_pandas(spark, panel, either_layout):
    df = make_shuffled_df(spark, panel)
    by_zone = panel.groupby("zone_id")
    expected = panel.assign(
        row_no=by_zone.cumcount() + 1, series_rows=by_zone.ts.transform("size")
    )
    assert_rows_equal(Series.of(df).numbered(df), pandas_to_records(expected))


def test_split_series_block_sizes_are_bounded(spark, panel, setting):
    setting(MAX_GROUP_ROWS, 400)
    df = make_shuffled_df(spark, panel)
    sizes = [
        size
        for (size,) in collect_tuples(
            Series.of(df).blocks(df).groupBy("zone_id", "_block").count(), "count"
        )
    ]
    assert sum(sizes) == 900 and max(sizes) < 200


def test_splits_all_series_when_oversized_series_count_exceeds_limit(
    spark, panel, setting, monkeypatch
):
    setting(MAX_GROUP_ROWS, 20)
    monkeypatch.setattr("zonecast.operators.series.MAX_LISTED_SERIES", 1)
    df = make_shuffled_df(spark, panel)
    features = {"before": lag("x", 3), "after": lead("x")}
    assert Series.of(df).too_long == "true"
    assert_rows_equal(Series.of(df).derive(df, features), Series().derive(df, features))


def test_duplicate_rows_do_not_trigger_series_split(spark, setting):
    setting(MAX_GROUP_ROWS, 40)
    df, series = Series.of_distinct(
        frame(spark, SCHEMA, [("a", utc_time("2024-01-01"), 1.0)] * 500)
    )
    assert series.too_long is None and df.count() == 1


def test_rolling_std_of_constant_values_is_exactly_zero_after_spike(spark):
    values = [1e9] + [0.1] * 200
    df = frame(
        spark,
        SCHEMA,
        [("a", utc_time("2024-01-01", hour), x) for hour, x in enumerate(values)],
    )
    features_df = Series().derive(
        df,
        *rolling_moments("x", (6, 24, 168)),
        {"mean": rolling_mean(168), "std": rolling_std(168)},
    )
    assert set(collect_tuples(features_df.where("mean < 1"), "mean", "std")) == {
        (0.1, 0.0)
    }


def test_rolling_moments_rejects_non_divisible_window_sizes():
    with pytest.raises(ValueError, match="cannot be pooled"):
        rolling_moments("x", (5, 24))


def test_percentiles_match_numpy(spark, either_layout):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.standard_cauchy(6000),
        "ties": rng.integers(0, 4, 2000).astype(float),
        "narrow": 1000 + rng.random(3000) * 1e-6,
        "constant": np.full(900, 0.1),
        "pair": np.array([1.0, 2.0]),
    }
    quantiles = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    rows = [(name, float(x)) for name, group in groups.items() for x in group]
    rows += [("ties", None), ("empty", None)] * 50
    df = frame(spark, "zone_id string, x double", rows)
    expected = [
        {
            "zone_id": name,
            "top": float(group.max()),
            **{p: float(np.quantile(group, q)) for p, q in quantiles.items()},
        }
        for name, group in groups.items()
    ]
    expected.append({"zone_id": "empty", "top": None, **dict.fromkeys(quantiles)})
    assert_rows_equal(
        exact_percentiles(df, Series.of(df), ZONE, "x", quantiles, top="max(x)"),
        expected,
        1e-13,
    )


def test_as_of_join_matches_pandas(spark, panel, either_layout):
    states = (
        panel[5::9].assign(state=lambda pdf: pdf.index.astype(float)).drop(columns="x")
    )
    events = pd.concat([panel, panel[:3].assign(zone_id="unknown")])
    left_df = make_shuffled_df(spark, events)
    right_df = frame(
        spark, "zone_id string, ts timestamp, state double", pandas_to_records(states)
    )
    expected = pd.merge_asof(
        events.sort_values("ts"), states.sort_values("ts"), on="ts", by="zone_id"
    )
    assert_rows_equal(
        as_of_join(left_df, right_df, Series.of(left_df)), pandas_to_records(expected)
    )


def test_salted_join_matches_unsalted_join(spark, panel, either_layout):
    df = make_shuffled_df(spark, panel)
    limits_df = frame(spark, "zone_id string, limit int", [("hot", 1)])
    assert_rows_equal(
        join_per_group(df, limits_df, Series.of(df), ZONE, "left"),
        df.join(limits_df, "zone_id", "left"),
    )


def test_hourly_grid_contains_every_whole_hour_in_range(spark, either_layout):
    start = "2024-01-01"
    rows = [
        ("a", utc_time(start, 0.5), 9.0),
        ("a", utc_time(start, 2), 1.0),
        ("a", utc_time(start, 2), 1.0),
        ("a", utc_time(start, 2500), None),
    ]
    grid_df, _ = build_hourly_grid(
        frame(spark, SCHEMA, [*rows, ("between hours", utc_time(start, 0.5), 5.0)]),
        ["x"],
    )
    expected = [
        {
            "zone_id": "a",
            "ts": utc_time(start, hour),
            "observed": hour in (2, 2500),
            "x": 1.0 if hour == 2 else None,
        }
        for hour in range(1, 2501)
    ]
    assert_rows_equal(grid_df, expected)


def test_data_quality_checks_raise_descriptive_errors(spark):
    df = frame(
        spark,
        SCHEMA,
        [("a", utc_time("2024-01-01"), None), ("a", utc_time("2024-01-01"), 1.0)],
    )
    with pytest.raises(DataQualityError, match="lacks the columns y"):
        checks.require_columns(df, ["x", "y"], "the frame")
    with pytest.raises(DataQualityError, match="1 in x"):
        checks.require_non_null(df, ["ts", "x"], "the frame")
    with pytest.raises(DataQualityError, match="more than one row"):
        checks.require_unique(df, ["zone_id", "ts"], "the frame")
