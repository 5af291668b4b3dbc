"""Tests for CSV snapshots and their data quality gates. The corrupted files are synthetic test data."""

import hashlib

import pytest

from tests.helpers import assert_rows_equal, utc_time, frame, records, collect_tuples
from zonecast.errors import DataQualityError, MissingInputError
from zonecast.jobs import snapshots
from zonecast.plans import snapshot_gates
from zonecast.sources.snapshot_csv import COLUMNS, SnapshotFiles

HEADER = ",".join(COLUMNS)


def line(hour, zone="z", demand="100", temp="5", humidity="50"):
    return f"{utc_time('2025-01-01', hour).isoformat()},{zone},{demand},99,20.5,{temp},{humidity},3,0"


FILES = {
    "z/good one+.csv": "\r\n".join(
        ["", HEADER + ",remark", line(0) + ",fine", "", line(1, demand="0"), ""]
    ),
    "reordered.csv": "\n".join(
        ",".join(text.split(",")[::-1]) for text in (HEADER, line(0, demand=" 7 "))
    ),
    "bad.csv": "\n".join(
        [
            HEADER,
            line(3),
            line(0, demand="-1"),
            line(0, "Z", temp="61"),
            line(1, humidity="101"),
            "soon,z,-2",
            line(4)[:21],
        ]
    ),
    "narrow.csv": "timestamp,zone_id\n2025-01-01T00,z",
    "header.csv": HEADER,
    "empty.csv": "",
}


@pytest.fixture
def files(spark):
    return SnapshotFiles.from_table(frame(spark, "snapshot_files", FILES.items()))


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "exports"
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return root


def test_gates_report_violation_counts_and_examples(files, either_layout):
    results = records(snapshot_gates.evaluate_file_gates(files, expected_rows=(2, 5)))
    violations = {
        name: {
            r["gate"]: r["n_bad"]
            for r in results
            if r["file_name"] == name and r["n_bad"]
        }
        for name in FILES
    }
    assert violations == {
        "z/good one+.csv": {"extra_columns": 1, "zero_demand": 1},
        "reordered.csv": {"row_count": 1},
        "bad.csv": {
            "bad_timestamps": 1,
            "duplicate_timestamps": 1,
            "irregular_steps": 1,
            "zone_count": 1,
            "negative_demand": 2,
            "temp_range": 1,
            "humidity_range": 1,
            "row_count": 1,
        },
        "narrow.csv": {"missing_columns": 7},
        "header.csv": {"zone_count": 1, "row_count": 1},
        "empty.csv": {"missing_columns": 9},
    }
    assert {r["file_name"] for r in results if r["file_passed"]} == {
        "z/good one+.csv",
        "reordered.csv",
    }
    examples = {
        r["gate"]: r["examples"] for r in results if r["file_name"] == "bad.csv"
    }
    assert examples["irregular_steps"] == [line(3)] and examples["negative_demand"] == [
        "soon,z,-2",
        line(0, demand="-1"),
    ]


def test_import_casts_columns_and_reports_rejected_files_and_lines(workspace, files):
    imported_df = snapshots.import_snapshots(workspace, files)
    assert collect_tuples(imported_df.where("file_name = 'reordered.csv'")) == [
        (
            "reordered.csv",
            "z",
            utc_time("2025-01-01"),
            7.0,
            99.0,
            20.5,
            5.0,
            50.0,
            3.0,
            0.0,
        )
    ]
    assert imported_df.count() == 8
    assert collect_tuples(
        workspace.load("reports/refused_snapshot_files").rows, "file_name"
    ) == [
        ("empty.csv",),
        ("narrow.csv",),
    ]
    assert collect_tuples(workspace.load("reports/undated_snapshot_lines").rows) == [
        ("bad.csv", "soon,z,-2")
    ]


def test_from_path_matches_from_table_when_files_are_split(
    spark, files, folder, setting
):
    setting("spark.sql.files.maxPartitionBytes", 128)
    disk_files = SnapshotFiles.from_path(spark, folder)
    assert_rows_equal(disk_files.rows(), files.rows())
    assert_rows_equal(
        snapshot_gates.manifest(disk_files), snapshot_gates.manifest(files)
    )


def test_manifest_detects_out_of_order_timestamps_across_non_adjacent_lines(spark):
    ordered_lines = [line(hour, zone=f"z{hour % 30:02d}") for hour in range(9000)]
    contents = {
        "ordered": [HEADER, *ordered_lines],
        "rotated": [HEADER, *ordered_lines[-4095:], "soon", *ordered_lines[:-4095]],
    }
    contents = {name: "\n".join(lines) for name, lines in contents.items()}
    ordered, rotated = records(
        snapshot_gates.manifest(
            SnapshotFiles.from_table(frame(spark, "snapshot_files", contents.items()))
        )
    )

    assert (ordered["in_time_order"], rotated["in_time_order"], rotated["n_rows"]) == (
        True,
        False,
        9001,
    )
    assert ordered["sha256"] == hashlib.sha256(contents["ordered"].encode()).hexdigest()
    assert (ordered["n_zones"], ordered["zone_ids"]) == (
        30,
        [f"z{n:02d}" for n in range(20)],
    )


def test_validation_allows_warnings_and_raises_on_fatal_gates_after_writing_report(
    spark, workspace, folder
):
    snapshots.validate_snapshots(
        workspace, SnapshotFiles.from_path(spark, folder / "z")
    )
    assert workspace.load("reports/snapshot_validation").figures["warnings"] == 3
    with pytest.raises(DataQualityError, match="7 fatal gates"):
        snapshots.validate_snapshots(
            workspace, SnapshotFiles.from_path(spark, folder / "bad.csv")
        )
    assert set(
        collect_tuples(workspace.load("reports/snapshot_validation").rows, "file_name")
    ) == {("bad.csv",)}


def test_from_path_raises_on_missing_or_empty_directory(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        SnapshotFiles.from_path(spark, tmp_path / "absent")
    with pytest.raises(MissingInputError, match="no file"):
        SnapshotFiles.from_path(spark, tmp_path)


def test_export_round_trips_and_passes_validation(spark, workspace):
    tables = {
        "zones": frame(spark, "zones", [("z", None, "R", "WX")]),
        "grid_load": frame(
            spark,
            "grid_load",
            [
                ("z", utc_time("2025-01-01", h), None, 1e7 + h, float("nan"), -0.5)
                for h in range(3)
            ],
        ),
        "weather": frame(spark, "weather", [("WX", utc_time("2025-01-01"), 1e-5)]),
    }
    exported = snapshots.export_snapshot(workspace, tables)
    assert_rows_equal(
        SnapshotFiles.from_path(spark, exported.path).rows().drop("file_name"),
        snapshots.load_exported_rows(workspace),
    )
    assert collect_tuples(
        snapshots.validate_export(workspace).rows, "n_rows", "temp_rows", "passed"
    ) == [(3, 1, True)]

    tables["grid_load"] = tables["grid_load"].repartition(2)
    assert snapshots.export_snapshot(workspace, tables).figures == exported.figures


def test_training_frames_include_only_valid_files(spark, workspace, tmp_path):
    lines = [
        HEADER,
        *(
            line(hour, zone="z" * (hour > 0), demand=str(100 + hour))
            for hour in range(27)
        ),
    ]
    contents = {
        "a.csv": "\n".join(lines),
        "b.csv": "\n".join(lines[:26]),
        "bad.csv": FILES["bad.csv"],
        "empty.csv": "",
    }
    (folder := tmp_path / "exports").mkdir()
    for name, text in contents.items():
        (folder / name).write_text(text)
    summary_df = snapshots.exports_to_training_frames(
        workspace, SnapshotFiles.from_path(spark, folder)
    )

    assert set(
        collect_tuples(
            summary_df,
            "file_name",
            "demand_rows",
            "price_rows",
            "naive_mae",
            "persistence_mae",
        )
    ) == {
        ("a.csv", 3, 2, 24.0, 0.0),
        ("b.csv", 1, 0, 24.0, None),
        ("bad.csv", None, None, None, None),
        ("empty.csv", None, None, None, None),
    }
    missing_pct = dict(collect_tuples(summary_df, "file_name", "missing_pct"))
    assert (
        missing_pct["a.csv"] == [0, 3.704, *[0] * 7]
        and missing_pct["empty.csv"] is None
    )
    assert missing_pct["bad.csv"] == [16.667, 0, 16.667, *[33.333] * 6]
    assert dict(collect_tuples(workspace.load("reports/failed_exports").rows))[
        "empty.csv"
    ] == ["missing_columns"]
