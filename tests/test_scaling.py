"""Tests that large panels use more tasks and fewer passes over the data without changing the results."""

import re

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    utc_time,
    frame,
    get_physical_plan,
    records,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.samples import history, model, make_stump
from zonecast.jobs import reviews
from zonecast.operators import scoring, trees
from zonecast.operators.series import Series
from zonecast.operators.sizing import TASK_ROWS
from zonecast.plans.frames import History
from zonecast.queries import features, features_sql, streams_sql
from zonecast.sources import quoted_csv
from zonecast.storage import keyed_table, scratch
from zonecast.storage.formats import write_rows
from zonecast.streaming import demand_features


@pytest.mark.parametrize(("depth", "in_bytes"), [(1, True), (6, True), (9, False)])
def test_routing_uses_byte_indices_for_shallow_trees_and_matches_serialized_leaves(
    depth, in_bytes
):
    rng = np.random.default_rng(depth)
    params = trees.BoostingParams(depth=depth, max_rounds=1, patience=1)
    values = rng.normal(size=(5, 2000))
    residuals = rng.normal(size=2000)
    edges = trees.compute_bin_edges(values, params.bins)
    bin_indices = trees.assign_bins(values, edges)
    tree = trees.Tree(params, len(values), rng)
    sample = trees.TreeSample(
        bin_indices[tree.candidates], residuals + 5 * values.sum(axis=0), params
    )
    while not tree.is_grown:
        tree.split(sample.histogram(tree.route(bin_indices), 2**tree.levels))

    nodes = tree.route(bin_indices)
    assert (nodes.itemsize == 1) == in_bytes and nodes.max() >= 2 ** (depth - 1)
    assert np.array_equal(
        trees.sum_leaf_values(trees.serialize_trees([tree], edges), values),
        tree.leaves[nodes],
    )


def count_plan_operators(df, operator):
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_panel_partitions_scale_with_row_count_and_use_one_shuffle(
    spark, setting, tmp_path
):
    rows = [
        row
        for zone in range(40)
        for row in history(f"zone {zone}", "2025-01-01", 30, seed=zone)
    ]
    data_dir = write_tables(tmp_path, hourly_snapshot=rows + rows[:30])
    setting(TASK_ROWS, 60)
    daily_df = features.daily_rollup(spark, data_dir)
    assert daily_df.rdd.getNumPartitions() >= len(rows) / 60
    assert_rows_equal(daily_df, run_sql(data_dir, features_sql.DAILY_ROLLUP))
    assert (
        count_plan_operators(
            features.read_history(spark, data_dir).price_model, "Exchange"
        )
        == 1
    )


def test_multiple_models_score_common_rows_in_one_pass(spark):
    rows = [
        ("a", utc_time("2025-01-01", n), *values)
        for n, values in enumerate([(0.0, 2.0), (2.0, 0.0), (2.0, None)])
    ]
    df = frame(
        spark,
        "zone_id string, ts timestamp, x double, y double",
        [*rows, ("b", *rows[0][1:])],
    )
    x_models = [
        model(n, zone_id, "price_1h", ["x"], [make_stump(0, 1.0, 10.0, 20.0)])
        for n, zone_id in enumerate("ab")
    ]
    y_models = [model(2, "a", "price_1h", ["y"], [make_stump(0, 1.0, 30.0, 40.0)])]
    models_by_name = {
        "one": frame(spark, "saved_models", x_models),
        "other": frame(spark, "saved_models", y_models),
    }

    scored_df = scoring.score_multiple_models(
        df, models_by_name, Series(), ["x"], complete_only=True
    )
    assert count_plan_operators(scored_df, "FlatMapCoGroupsInArrow") == 1
    assert sorted(collect_tuples(scored_df, "zone_id", "x", "one", "other")) == [
        ("a", 0, 10, 40),
        ("a", 2, 20, 30),
    ]


def test_csv_import_avoids_sort_aggregate_and_parses_numbers_in_one_step(
    spark, tmp_path
):
    # The malformed numbers are synthetic test data.
    (tmp_path / "numbers.csv").write_bytes(
        b'c,b,a\r\n1," 2.5 ",-3e1\r\n\r\n1e999,,4\r\n5d,NaN,6\r\n'
    )

    def check_and_materialize(df):
        assert count_plan_operators(df, "SortAggregate") == 0
        return scratch.materialize(df)

    parsed_df = quoted_csv.read_records(
        spark, tmp_path, "*.csv", "a double, b double, c double", check_and_materialize
    )
    assert get_physical_plan(parsed_df).count("try_cast(") == 1
    expected = [
        (-30, 2.5, 1, None),
        (4, None, None, "bad_number"),
        (6, None, None, "bad_number"),
    ]
    assert sorted(collect_tuples(parsed_df, "a", "b", "c", "fault")) == expected


def capture_writes(module, monkeypatch):
    """Spy on the module's `write_rows` and return a list that collects each DataFrame it writes."""
    written_dfs = []

    def spy_write_rows(rows, *args, **options):
        written_dfs.append(rows)
        return write_rows(rows, *args, **options)

    monkeypatch.setattr(module, "write_rows", spy_write_rows)
    return written_dfs


def test_late_data_overwrites_affected_zone_days_without_merging_features(
    spark, workspace, monkeypatch, tmp_path
):
    rows = history("a", "2025-01-01", 200) + history("b", "2025-01-01", 200, seed=1)
    written_dfs = capture_writes(keyed_table, monkeypatch)
    for batch in (rows[:20] + rows[21:], rows[19:21]):
        batch_df = frame(
            spark,
            "zone_id string, ts timestamp, demand_mw double",
            [row[:3] for row in batch],
        )
        demand_features.upsert_hourly_features(workspace, batch_df)

    assert [
        "FullOuter" in get_physical_plan(df)
        for df in written_dfs
        if "demand_mw" in df.columns
    ] == [False, False]
    expected = run_sql(
        write_tables(tmp_path / "all", hourly_snapshot=rows),
        streams_sql.STREAM_DEMAND_FEATURES,
    )
    assert len(expected) == 2 * (200 - 168)
    assert_rows_equal(demand_features.read_demand_features(workspace), expected)


def test_grid_partitions_scale_with_time_range_for_sparse_data(
    spark, setting, tmp_path, either_layout
):
    rows = [
        (f"zone {zone}", utc_time("2025-01-01", hour), 1.0 + hour)
        for zone in range(20)
        for hour in (0, 1, 60)
    ]
    data_dir = write_tables(tmp_path, hourly_snapshot=rows)
    setting(TASK_ROWS, 60)
    grid_df = features.clock_aligned_features(spark, data_dir)
    assert grid_df.rdd.getNumPartitions() >= 20
    assert_rows_equal(grid_df, run_sql(data_dir, features_sql.CLOCK_ALIGNED_FEATURES))


@pytest.fixture
def line(spark):
    """Return weekly points on the line y = 2x, with four points per period."""
    rows = [
        ("a", utc_time("2025-01-01", 168 * x), x // 4, float(x), 2.0 * x)
        for x in range(12)
    ]
    return frame(
        spark, "zone_id string, ts timestamp, period int, x double, y double", rows
    )


def test_decision_backtest_does_not_materialize_feature_frames(
    spark, workspace, monkeypatch
):
    frames = History(frame(spark, "hourly_snapshot", history("a", "2025-01-01", 240)))
    written_dfs = capture_writes(scratch, monkeypatch)
    assert (
        records(
            reviews.backtest_decisions(
                workspace, frames, frame(spark, "saved_models", [])
            )
        )
        == []
    )
    hourly_columns = [df.columns for df in written_dfs if "run_day" not in df.columns]
    assert hourly_columns == [
        ["zone_id", "demand_lag_1", "day"],
        ["zone_id", "price_per_mwh", "day"],
    ]
