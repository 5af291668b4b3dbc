"""Tests for training and feature frames, splits and backtest windows."""

from datetime import date

import pytest

from tests.helpers import assert_rows_equal, utc_time, frame, records, collect_tuples
from tests.samples import history
from zonecast.errors import MissingInputError
from zonecast.functions.clock import as_utc, instant
from zonecast.jobs import features
from zonecast.operators.series import Series
from zonecast.plans import frames, splits
from zonecast.plans.frames import History

START = "2025-06-20"


def test_features_do_not_leak_from_future_rows_or_other_zones(spark):
    rows = history("a", START, 300)
    modified_rows = (
        rows[:250]
        + history("a", START, 300, level=5000.0, seed=1)[250:]
        + history("b", START, 300, seed=2)
    )
    unchanged_filter = f"zone_id = 'a' AND ts < {instant(utc_time(START, 250))}"
    original, modified = (
        History(frame(spark, "hourly_snapshot", snapshot))
        for snapshot in (rows, modified_rows)
    )
    for name in ("demand_model", "price_model"):
        original_df, modified_df = (
            getattr(h, name)
            .where(unchanged_filter)
            .drop(frames.DEMAND_TARGET, frames.PRICE_TARGET)
            for h in (original, modified)
        )
        assert original_df.count() > 80
        assert_rows_equal(modified_df, original_df, tolerance=0)


def test_gap_shifts_row_based_target_but_not_clock_aligned_target(spark):
    rows = [
        ("a", utc_time(START, hour), float(hour)) for hour in range(1, 60) if hour != 10
    ]
    snapshot_df = frame(spark, "hourly_snapshot", rows)
    row_based = dict(
        collect_tuples(
            History(snapshot_df).demand_training, "demand_mw", frames.DEMAND_TARGET
        )
    )
    clock_aligned = dict(
        collect_tuples(
            frames.clock_aligned_frame(snapshot_df), "demand_mw", frames.DEMAND_TARGET
        )
    )
    assert (
        row_based[1.0],
        clock_aligned[1.0],
        row_based[11.0],
        clock_aligned[11.0],
    ) == (26.0, 25.0, 35.0, 35.0)


def test_stored_frames_match_lazy_frames_and_report_row_counts(spark, workspace):
    rows = history("a", START, 260)
    rows[30] = ("a", rows[30][1], 0.0, *rows[30][3:])
    source = History(
        frame(spark, "hourly_snapshot", rows + rows[:5] + history("tiny", START, 3))
    )
    stored_frames = features.StoredFrames(workspace)
    with pytest.raises(MissingInputError):
        features.write_price_training(workspace, stored_frames)

    features.write_demand_training(workspace, source)
    features.write_calendar_features(workspace, stored_frames)
    assert_rows_equal(
        features.write_demand_features(workspace, stored_frames), source.demand_model
    )
    assert_rows_equal(
        workspace.load("frames/demand_training_csv").rows,
        stored_frames.demand_training,
        tolerance=0,
    )

    metrics = workspace.load("reports/frames/demand_training").figures
    assert (metrics["rows_before"], metrics["rows_after"], metrics["rows_dropped"]) == (
        263,
        235,
        28,
    )
    assert (metrics["null_demand_mw"], metrics["first_ts"]) == (
        1,
        "2025-06-20T00:00:00+00:00",
    )
    assert collect_tuples(stored_frames.zone_ids) == [("a",), ("tiny",)]


def test_split_sizes_round_half_to_even(spark):
    rows = [
        (str(n), utc_time(START, hour)) for n in (2, 6, 19, 31, 44) for hour in range(n)
    ]
    sizes_df = splits.assign_fraction_splits(
        frame(spark, "zone_id string, ts timestamp", rows), Series()
    )
    sizes_df = (
        sizes_df.groupBy("series_rows")
        .pivot("split_name", ["val", "test"])
        .count()
        .fillna(0)
    )
    assert sorted(collect_tuples(sizes_df)) == [
        (2, 0, 0),
        (6, 0, 1),
        (19, 2, 4),
        (31, 2, 6),
        (44, 4, 9),
    ]


def test_embargo_excludes_exactly_the_rows_with_label_leakage(spark):
    source = History(frame(spark, "hourly_snapshot", history("a", START, 200)))
    cutoffs = splits.SplitCutoffs(
        as_utc(utc_time(START, 60)), as_utc(utc_time(START, 120))
    )
    embargo_cutoffs = splits.SplitCutoffs(
        cutoffs.train_end, cutoffs.val_end, embargo_hours=24
    )
    expected_df = (
        splits.assign_time_splits(source.hours, source.series, cutoffs)
        .where("NOT embargoed")
        .select("ts", "split_name")
    )
    assert_rows_equal(
        embargo_cutoffs.assign(source.demand_training).select("ts", "split_name"),
        expected_df,
    )
    assert (
        expected_df.count(),
        embargo_cutoffs.training(source.demand_training).count(),
    ) == (176 - 48, 61 - 24)
