"""Small synthetic inputs for the tests."""

import json

import numpy as np

from tests.helpers import utc_time

ZONES = [
    ("north", "Nörth", "RN", "WX"),
    ("twin", None, "RN", "WX"),
    ("south", "South", "RS", "WS"),
]


def make_load_page(page_id, fetched_at, records, respondent="RN"):
    """Build a load feed page from (period, type, value) records."""
    data = [
        dict(zip(("period", "type", "value"), r)) if isinstance(r, tuple) else r
        for r in records
    ]
    return (
        page_id,
        "load",
        respondent,
        utc_time(fetched_at),
        json.dumps({"response": {"total": len(data), "data": data}}),
    )


def make_weather_page(page_id, fetched_at, times, feed_key="WX", **hourly_values):
    return (
        page_id,
        "weather",
        feed_key,
        utc_time(fetched_at),
        json.dumps({"hourly": {"time": times, **hourly_values}}),
    )


def make_quote(
    fetched_at, quote_time, lmp, location_id=1, location_type="Zone", zone_id="north"
):
    return zone_id, utc_time(fetched_at), quote_time, location_id, location_type, lmp


def history(zone_id, start, hours, level=1000.0, seed=0):
    """Generate hourly snapshot rows with daily and weekly seasonality in demand and a correlated price."""
    rng = np.random.default_rng(seed)
    rows = []
    for hour in range(hours):
        ts = utc_time(start, hour)
        seasonality = (
            1
            + 0.2 * np.sin(2 * np.pi * ts.hour / 24)
            - 0.15 * (utc_time(start, hour - 4).weekday() >= 5)
        )
        demand = level * (seasonality + rng.normal(0, 0.01))
        price = 40 * seasonality + rng.normal(0, 0.3)
        rows.append(
            (
                zone_id,
                ts,
                round(demand, 1),
                round(level * seasonality, 1),
                round(price, 2),
                15.0,
                60.0,
                9.0,
                0.0,
            )
        )
    return rows


def make_stump(feature_index, threshold, left_value, right_value, gain=1.0):
    """Build a tree with a single split."""
    split = {
        "feature_index": feature_index,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
        "gain": gain,
    }
    return [split, {"leaf_value": left_value}, {"leaf_value": right_value}]


def model(
    model_id,
    zone_id,
    target_name,
    feature_names,
    trees,
    saved_at="2025-12-01",
    **fields
):
    return {
        "model_id": model_id,
        "zone_id": zone_id,
        "target_name": target_name,
        "saved_at": utc_time(saved_at),
        "feature_names": feature_names,
        "base_score": 0.0,
        "trees": trees,
        **fields,
    }
