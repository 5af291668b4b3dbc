"""Tests for incremental live runs, which recompute only the results affected by new data."""

import pytest

from tests.helpers import (
    assert_rows_equal,
    utc_time,
    frame,
    records,
    stop,
    collect_tuples,
)
from tests.samples import history, model
from zonecast.functions.clock import datetime_to_epoch_day
from zonecast.jobs import serving
from zonecast.jobs.ingest import GRID_LOAD_LAYOUT, WEATHER_LAYOUT
from zonecast.plans import insights
from zonecast.plans.frames import History
from zonecast.storage.keyed_table import KeyedTable
from zonecast.storage.workspace import Workspace

ZONES = [(zone_id, None, zone_id, zone_id) for zone_id in ("north", "south")]


def store_snapshot_rows(workspace, rows):
    """Upsert snapshot rows into the load and weather tables."""
    rows_by_table = {
        GRID_LOAD_LAYOUT.name: [(*row[:2], None, *row[2:5]) for row in rows]
    }
    rows_by_table[WEATHER_LAYOUT.name] = [(*row[:2], *row[5:]) for row in rows]
    for layout in (GRID_LOAD_LAYOUT, WEATHER_LAYOUT):
        batch_df = frame(workspace.spark, layout.name, rows_by_table[layout.name])
        workspace.table(layout).upsert_measured(
            batch_df, {datetime_to_epoch_day(row[1]) for row in rows}, len(rows)
        )


def revise_row(row, demand=None, price=None):
    return (*row[:2], demand or row[2], row[3], price or row[4], *row[5:])


def test_refresh_rewrites_only_affected_days_and_matches_full_rebuild(
    spark, workspace, tmp_path, monkeypatch
):
    # Lags are row-based, so a revision before the gap also affects the days after it.
    north = history("north", "2025-11-01", 10 * 24) + history(
        "north", "2025-11-21", 20 * 24
    )
    south = history("south", "2025-11-01", 40 * 24, seed=1)
    zones_df = frame(spark, "zones", ZONES)
    late_row = north.pop(9 * 24 + 5)
    feature_table = workspace.table(serving.FEATURES_LAYOUT)
    store_snapshot_rows(workspace, north + south)
    store = serving.ServingStore(workspace)
    assert (
        store.refresh(zones_df, utc_time("2025-12-10 03:10"))
        == len(north + south) - 2 * 20
    )
    version = store.version
    as_of = utc_time("2025-12-10 04:10")

    north[8 * 24] = revise_row(north[8 * 24], demand=5000.0)
    store_snapshot_rows(workspace, [late_row, north[8 * 24], south[15 * 24]])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "written_by", stop)
        store.refresh(zones_df, as_of)
    rebuilt_count = store.refresh(zones_df, as_of)

    rewritten_days = sorted(
        day - datetime_to_epoch_day("2025-10-31")
        for day in feature_table.slices(after=version)
    )
    assert (
        rewritten_days == [9, 10, *range(21, 28), 40]
        and rebuilt_count == 9 * 24 + 2 * 5
    )
    assert dict(collect_tuples(store.changes_since(version))) == {
        "north": 3,
        "south": 1,
    }
    assert store.refresh(zones_df, as_of) == 0

    fresh_workspace = Workspace(spark, tmp_path / "afresh")
    store_snapshot_rows(fresh_workspace, [late_row, *north, *south])
    serving.ServingStore(fresh_workspace).refresh(zones_df, as_of)
    assert_rows_equal(
        feature_table.read().drop("changed_after"),
        fresh_workspace.table(serving.FEATURES_LAYOUT).read().drop("changed_after"),
    )


def test_thresholds_are_recomputed_only_when_snapshot_changes(
    spark, workspace, monkeypatch
):
    rows = history("north", "2025-10-01", 1300) + history("short", "2025-10-01", 200)
    thresholds = records(
        serving.get_or_compute_thresholds(
            workspace, History(frame(spark, "hourly_snapshot", rows))
        )
    )
    assert [row["zone_id"] for row in thresholds] == ["north"]

    monkeypatch.setattr(insights, "frame_thresholds", stop)
    assert (
        records(
            serving.get_or_compute_thresholds(
                workspace, History(frame(spark, "hourly_snapshot", rows[::-1]))
            )
        )
        == thresholds
    )
    with pytest.raises(InterruptedError):
        serving.get_or_compute_thresholds(
            workspace, History(frame(spark, "hourly_snapshot", rows[1:]))
        )
