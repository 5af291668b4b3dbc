"""Tests for sums and backtests over arbitrary windows, checked against a brute-force range join."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import utc_time, frame, get_physical_plan, records, collect_tuples
from tests.samples import history
from zonecast.operators.intervals import interval_join, sum_per_interval
from zonecast.operators.series import ZONE
from zonecast.plans.frames import DEMAND_TARGET, History
from zonecast.plans.window_backtests import StressWindowConfig


def test_interval_sums_match_range_join_using_only_equi_joins(spark):
    rng = random.Random(2)

    def random_timestamp():
        return utc_time(
            "1969-12-20", rng.randrange(0, 30 * 24, 6) + rng.choice([0, 0, 0.5])
        )

    rows = [
        (rng.choice("ab"), random_timestamp(), rng.randrange(100)) for _ in range(400)
    ]
    windows = [
        (rng.choice("abc"), random_timestamp(), random_timestamp()) for _ in range(120)
    ]
    windows += [
        windows[0],
        (*rows[0][:2], rows[0][1]),
        ("a", None, utc_time("1970-01-05")),
    ]
    windows += [("b", utc_time("1900-01-01"), utc_time("9999-01-01"))]
    sums_df = sum_per_interval(
        frame(spark, "zone_id string, ts timestamp, mw bigint", rows),
        frame(spark, "zone_id string, opens timestamp, closes timestamp", windows),
        ZONE,
        "opens",
        "closes",
        n="1L",
        total="mw",
    )

    expected = set()
    for zone_id, start, end in windows:
        if window_values := [
            mw
            for zone, ts, mw in rows
            if zone == zone_id and start and start <= ts <= end
        ]:
            expected.add((zone_id, start, end, len(window_values), sum(window_values)))
    assert sorted(collect_tuples(sums_df)) == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(
        sums_df
    ) and "Cartesian" not in get_physical_plan(sums_df)


def test_interval_join_matches_range_join_using_only_equi_joins(spark):
    rng = random.Random(4)

    def random_timestamp():
        return utc_time("1969-12-25", rng.randrange(0, 12 * 24, 6))

    rows = [(rng.choice("ab"), random_timestamp()) for _ in range(150)] + [
        ("a", None),
        (None, random_timestamp()),
        ("c", None),
    ]
    windows = [
        (rng.choice(["a", "b", "c", None]), random_timestamp(), random_timestamp())
        for _ in range(60)
    ] * 2
    windows += [
        ("a", None, utc_time("1970-01-05")),
        ("b", utc_time("1900-01-01"), utc_time("9999-01-01")),
    ]
    joined_df = interval_join(
        frame(spark, "zone_id string, ts timestamp", rows),
        frame(spark, "zone_id string, opens timestamp, closes timestamp", windows),
        ZONE,
        "opens",
        "closes",
    )

    expected = [
        (zone, ts, start, end)
        for zone, ts in rows
        for zone_id, start, end in windows
        if zone and zone == zone_id and ts and start and start <= ts <= end
    ]
    assert Counter(collect_tuples(joined_df)) == Counter(expected)
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_spike_episode_ends_at_non_spike_or_missing_hour(spark, either_layout):
    spike_hours = {0, 10, 11, 13, 14, 16, *range(30, 90), 99}
    rows = [
        (
            "north",
            utc_time("2025-01-01", n),
            1.0,
            1.0,
            101.0 if n in spike_hours else 100.0,
        )
        for n in range(100)
        if n != 15
    ]
    frames = History(
        frame(
            spark, "hourly_snapshot", [*rows, *rows[:12], ("unassessed", *rows[0][1:])]
        )
    )
    thresholds_df = frame(spark, "zone_id string, price_p99 double", [("north", 100.0)])

    windows = collect_tuples(
        StressWindowConfig(margin_hours=2).spikes(
            frames.hours, frames.series, thresholds_df
        ),
        "test_start",
        "test_end",
    )
    episodes = [(0, 0), (10, 11), (13, 14), (16, 16), (30, 89), (99, 99)]
    assert windows == [
        (utc_time("2025-01-01", start - 2), utc_time("2025-01-01", end + 2))
        for start, end in episodes
    ]
