"""Test forecasts from pretrained models, the insight rules applied to them, and the published documents."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.helpers import utc_time, frame, records, collect_tuples
from tests.samples import history, model, make_stump
from zonecast.jobs.features import StoredFrames
from zonecast.plans import diagnostics, insights
from zonecast.plans.frames import History
from zonecast.sources.tables import read_table

NOW = "2025-12-14 22:00"
THRESHOLDS_SCHEMA = (
    "zone_id string, enough_history boolean, demand_p90 double, demand_p95 double,"
    " price_p95 double, price_p99 double, vol_k double"
)
PRICE_FORECAST_SCHEMA = "zone_id string, feature_ts timestamp, forecast_ts timestamp, yhat_price_per_mwh double"


def limits(spark, zone_ids):
    return frame(
        spark,
        THRESHOLDS_SCHEMA,
        [
            (zone_id, True, 2100.0, 2344.9, 115.931, 177.817, 2.0)
            for zone_id in zone_ids
        ],
    )


def compute_price_insights(spark, predictions, observed_df):
    forecasts_df = frame(
        spark,
        PRICE_FORECAST_SCHEMA,
        [
            (zone_id, utc_time(NOW), utc_time(NOW, 1), price)
            for zone_id, price in predictions
        ],
    )
    return insights.price_insights(
        forecasts_df, observed_df, limits(spark, dict(predictions))
    )


def make_last_prices_df(spark, rows):
    schema = (
        "zone_id string, ts timestamp, price_per_mwh double, price_roll_std_24 double"
    )
    return frame(
        spark,
        schema,
        [(zone_id, utc_time(NOW), price, stddev) for zone_id, price, stddev in rows],
    )


def compute_demand_insights(spark, predictions, peak_levels):
    schema = "zone_id string, feature_ts timestamp, forecast_ts timestamp, yhat_demand_mw double"
    forecasts_df = frame(
        spark,
        schema,
        [
            ("a", utc_time(NOW, hour - 24), utc_time(NOW, hour), mw)
            for hour, mw in enumerate(predictions)
        ],
    )
    return insights.demand_insights(forecasts_df, limits(spark, "a"), peak_levels)


def test_regime_and_volatility_are_independent(spark):
    observed_df = make_last_prices_df(
        spark,
        [("a", 192.74, 20.13), ("b", 100.0, 10.0), ("c", 10.0, 0.0), ("d", 30.0, 10.0)],
    )
    insights_df = compute_price_insights(
        spark,
        [("a", 180.014), ("b", 177.817), ("c", 115.931), ("d", 50.0)],
        observed_df,
    )
    insights_by_zone = {row["zone_id"]: row for row in records(insights_df)}

    assert {
        zone_id: (row["regime_reason"], row["volatility_flag"])
        for zone_id, row in insights_by_zone.items()
    } == {
        "a": ("Predicted price 180.01 > p99 threshold (177.82).", False),
        "b": ("Predicted price 177.82 > p95 threshold (115.93).", True),
        "c": ("Predicted price 115.93 <= p95 threshold (115.93).", False),
        "d": ("Predicted price 50.00 <= p95 threshold (115.93).", False),
    }
    assert all(
        value in insights_by_zone["a"]["volatility_reason"]
        for value in ("12.73", "20.13", "40.26")
    )
    assert "unavailable" in insights_by_zone["c"]["volatility_reason"]


def test_stddev_fallback_requires_12_of_last_24_prices(spark):
    rows = [
        (
            zone_id,
            utc_time(NOW, -lag),
            float(lag % 2) if lag < non_null_count or lag >= 24 else None,
        )
        for zone_id, non_null_count in {"eleven": 11, "twelve": 12}.items()
        for lag in range(30)
    ]
    observed_df = frame(
        spark, "zone_id string, ts timestamp, price_per_mwh double", rows
    )
    stddev_by_zone = dict(
        collect_tuples(
            compute_price_insights(
                spark, [("eleven", 9.0), ("twelve", 9.0)], observed_df
            ),
            "zone_id",
            "std_24",
        )
    )
    assert stddev_by_zone == {"eleven": None, "twelve": pytest.approx((3 / 11) ** 0.5)}


def test_rejects_multiple_price_forecasts_per_zone(spark):
    with pytest.raises(
        PySparkException, match="expected one price forecast for zone a, found 2"
    ):
        compute_price_insights(
            spark,
            [("a", 1.0), ("a", 2.0)],
            make_last_prices_df(spark, [("a", 1.0, 1.0)]),
        ).collect()


def test_peak_threshold_is_inclusive_and_ties_prefer_earlier_hour(spark):
    p90, p95 = sorted(
        records(
            compute_demand_insights(
                spark, [2000.0, 2100.0, 2000.0, 2344.9], ["p90", "p95"]
            )
        ),
        key=lambda r: r["peak_level"],
    )
    assert (p90["peak_hours"], p95["peak_hours"]) == (
        [utc_time(NOW, 1), utc_time(NOW, 3)],
        [utc_time(NOW, 3)],
    )
    assert [peak["ts"] for peak in p95["top_peaks"]] == [
        utc_time(NOW, 3),
        utc_time(NOW, 1),
        utc_time(NOW),
    ]
    assert "p95" in p95["explanation"] and "2,345 MW" in p95["explanation"]
    with pytest.raises(ValueError, match="p99"):
        compute_demand_insights(spark, [1.0], ["p99"])


def test_regimes_split_distinct_prices_at_p95_and_p99(spark):
    rows = [("a", "price_1h", utc_time(NOW, n), float(n), n + 1.0) for n in range(3420)]
    regimes_df = diagnostics.error_breakdown(frame(spark, "predictions", rows)).where(
        "section_name = 'regime'"
    )
    assert dict(collect_tuples(regimes_df, "bucket_name", "n_rows")) == {
        "normal": 3249,
        "high": 136,
        "spike": 35,
    }


@pytest.fixture(scope="module")
def frozen(spark):
    """Hourly history and saved models, with one zone for each condition that prevents scoring."""
    null_temp_rows = [
        (*row[:5], None, *row[6:]) for row in history("blind", "2025-10-01", 300)
    ]
    rows = (
        history("ready", "2025-10-01", 1300)
        + history("short", "2025-10-01", 300)
        + history("new", "2025-10-01", 20)
    )
    trees = [
        make_stump(1, 15.0, -1.0, 500.0),
        make_stump(0, 1e9, 0.25, -1.0),
        make_stump(0, 0.0, 7.0, 7.0),
    ]
    models = [
        model(
            1,
            "ready",
            "price_1h",
            ["price_lag_1", "temp_c"],
            [make_stump(0, 0.0, -9.0, -9.0)],
        ),
        model(
            2,
            "ready",
            "price_1h",
            ["price_lag_1", "temp_c"],
            trees,
            base_score=1.0,
            best_iteration=1,
        ),
        model(
            3,
            "ready",
            "demand_24h",
            ["demand_lag_24"],
            [make_stump(0, 1000.0, 800.0, 5000.0)],
        ),
        model(4, "blind", "price_1h", ["price_lag_1", "temp_c"], trees),
        model(5, "blind", "demand_24h", ["moon", "hour_sin", "cloud"], trees),
        model(
            6,
            "blind",
            "demand_24h",
            ["hour_sin", "hour_cos"],
            trees,
            saved_at="2025-01-01",
        ),
        model(7, "short", "price_1h", ["price_lag_1", "temp_c"], trees),
        model(8, "short", "demand_24h", None, trees),
        model(9, "new", "price_1h", ["price_lag_1", "temp_c"], trees),
    ]
    return History(frame(spark, "hourly_snapshot", rows + null_temp_rows)), frame(
        spark, "saved_models", models
    )
