"""Tests for keyed tables, versioned outputs and the run log."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, utc_time, frame, collect_tuples
from zonecast.errors import DataQualityError, MissingInputError, WriteConflictError
from zonecast.operators.upsert import add, keep_known, latest_per_key
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.scratch import materialize, staged
from zonecast.storage.versions import VersionStore

LAYOUT = TableLayout(
    "t", {"zone_id": "string", "ts": "timestamp", "a": "double", "b": "double"}
)
SCHEMA = "zone_id string, ts timestamp, a double, b double"
DAY_1 = utc_time("1969-12-31")
DAY_2 = utc_time("2025-01-02")
DAY_3 = utc_time("2025-01-03")
SEED_ROWS = [
    ("z", DAY_1, 1.0, 10.0),
    ("other", DAY_2, 5.0, 50.0),
    ("z", DAY_2, 2.0, 20.0),
]


@pytest.fixture(params=["few rows", "many rows"])
def table(spark, workspace, request, monkeypatch):
    if request.param == "many rows":
        monkeypatch.setattr("zonecast.storage.keyed_table.PARTITIONED_ROWS", 3)
    keyed_table = workspace.table(LAYOUT)
    keyed_table.seed(frame(spark, SCHEMA, SEED_ROWS))
    return keyed_table


def test_upsert_updates_batch_columns_and_rewrites_only_affected_days(spark, table):
    result = table.upsert(
        frame(
            spark,
            "zone_id string, ts timestamp, a double",
            [("z", DAY_2, None), ("z", DAY_3, 3.0)],
        )
    )

    assert (result.attempted, result.inserted, result.table_rows) == (2, 1, 4)
    assert collect_tuples(table.read()) == [
        *SEED_ROWS[:2],
        ("z", DAY_2, None, 20.0),
        ("z", DAY_3, 3.0, None),
    ]
    assert collect_tuples(table.written_by(result), "ts", "inserted") == [
        (DAY_2, False),
        (DAY_3, True),
    ]
    assert sorted(collect_tuples(table.read_outcomes(result), "outcome")) == [
        ("inserted",),
        ("kept",),
        ("kept",),
        ("merged",),
    ]
    unchanged_df = table.read([-1])
    assert collect_tuples(unchanged_df) == SEED_ROWS[:1] and all(
        "/00000001/" in file for file in unchanged_df.inputFiles()
    )


def test_upsert_applies_per_column_merge_rules(spark, table):
    table.upsert(
        frame(spark, SCHEMA, [("z", DAY_1, None, 1.0), ("z", DAY_3, 3.0, 1.0)]),
        {"a": keep_known, "b": add},
    )
    assert collect_tuples(table.read().where("b IN (1, 11)")) == [
        ("z", DAY_1, 1.0, 11.0),
        ("z", DAY_3, 3.0, 1.0),
    ]


def test_upsert_of_empty_batch_writes_nothing(spark, workspace, table):
    result = table.upsert(frame(spark, SCHEMA, []))
    assert (result.attempted, result.table_rows, table.written_by(result).count()) == (
        0,
        3,
        0,
    )
    assert (workspace.root / "tables" / "t").names() == ["00000001"]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    batch_df = frame(spark, SCHEMA, [("z", DAY_1, 7.0, 7.0), ("z", DAY_2, 8.0, 8.0)])
    with pytest.raises(PySparkException):
        table.upsert(
            batch_df,
            {
                "a": lambda existing, incoming: f"IF({existing} = 2, raise_error('stop'), {incoming})"
            },
        )
    assert collect_tuples(table.read()) == SEED_ROWS
    assert table.upsert(batch_df).attempted == 2


def test_obsolete_folders_are_listed_but_not_deleted(spark, table):
    assert table.obsolete_folders() == []
    table.upsert(frame(spark, SCHEMA, SEED_ROWS))
    (obsolete_dir,) = table.obsolete_folders()
    assert Path(obsolete_dir).name == "00000001" and Path(obsolete_dir).exists()


def test_publish_from_stale_version_raises_write_conflict(workspace):
    versions = VersionStore(workspace.root / "output")
    base = versions.publish(1, {})
    versions.publish_after(base, 2, {})
    with pytest.raises(WriteConflictError):
        versions.publish_after(base, 3, {})


def test_latest_per_key_returns_latest_row_even_with_nulls(spark):
    df = frame(
        spark, "k int, seq int, v double", [(1, 1, 5.0), (1, 2, None), (2, 1, 6.0)]
    )
    assert collect_tuples(latest_per_key(df, ["k"], ["seq"], ["v"])) == [
        (1, 2, None),
        (2, 1, 6.0),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_outputs_round_trip(spark, workspace, file_format):
    edge_cases = [
        (' a,"é"\n\\ ', utc_time("2025-10-05 02:00:00.000001"), 1e-17, None),
        ("", utc_time("2025-04-05 16:00"), -0.1, 1e300),
    ]
    df = frame(spark, SCHEMA, [*edge_cases, (None, DAY_1, None, 1.0)])
    workspace.save("output", df.limit(1), file_format)
    workspace.save("output", df, file_format, top="max(b)")

    assert workspace.load("output").figures == {"rows_written": 3, "top": 1e300}
    assert_rows_equal(workspace.load("output").rows, df, tolerance=0)


def test_load_raises_on_missing_output(workspace):
    with pytest.raises(MissingInputError, match="frames/calendar"):
        workspace.load("frames/calendar")


def test_upsert_rejects_duplicate_keys_and_leaves_table_unchanged(spark, table):
    with pytest.raises(DataQualityError, match="2025-01-03.*more than once"):
        table.upsert(
            frame(spark, SCHEMA, [("z", DAY_2, 7.0), *[("z", DAY_3, 1.0)] * 2])
        )
    assert set(collect_tuples(table.read())) == set(SEED_ROWS)


def test_interrupted_run_resumes_only_if_next_run_has_same_inputs(workspace):
    processed_inputs = []
    for inputs in "aaba":
        with pytest.raises(InterruptedError), workspace.resumable(
            "job", inputs
        ) as progress:
            progress.once("first", partial(processed_inputs.append, inputs))
            raise InterruptedError
    assert processed_inputs == ["a", "b", "a"]


def test_run_log_compaction_preserves_rows(workspace):
    for i in range(3):
        with workspace.run_log.step("flow", "step", i):
            pass
    before = collect_tuples(workspace.run_log.read())
    for _ in range(2):
        workspace.run_log.compact(before=date.max)
    assert (
        collect_tuples(workspace.run_log.read()) == before
        and len(workspace.run_log.read().inputFiles()) == 1
    )


def test_interrupted_run_resumes_and_completed_run_restarts(workspace):
    executed_steps = []

    def run_job(interrupt):
        with workspace.resumable("job") as progress:
            progress.once("first", lambda: executed_steps.append("first"))
            if interrupt:
                raise InterruptedError
            progress.once("second", lambda: executed_steps.append("second"))

    with pytest.raises(InterruptedError):
        run_job(interrupt=True)
    run_job(interrupt=False)
    run_job(interrupt=False)
    assert executed_steps == ["first", "second", "first", "second"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    before = set(Path(checkpoint_dir).iterdir())
    with staged(spark.range(3), n="count(*)") as (staged_df, metrics):
        assert metrics == {"n": 3} and staged_df.count() == 3
    assert set(Path(checkpoint_dir).iterdir()) == before
