"""Tests for importing quoted CSV files, whole and in splits. All records, including malformed ones, are synthetic."""

import csv
import random

import pytest

from tests.helpers import assert_rows_equal, utc_time, frame, records, collect_tuples
from tests.samples import history
from zonecast.errors import MissingInputError
from zonecast.jobs import exchange
from zonecast.plans.frames import History
from zonecast.sources.quoted_csv import MAX_WHOLE_FILE_BYTES

SCHEMA = "id double, seen timestamp, remark string"


@pytest.fixture(params=["whole files", "split files"])
def folder(request, setting, tmp_path):
    if request.param == "split files":
        setting(MAX_WHOLE_FILE_BYTES, 40)
        setting("spark.sql.files.maxPartitionBytes", 300)
    (tmp_path / "exports" / "more").mkdir(parents=True)
    return tmp_path / "exports"


def test_import_round_trips_python_csv_writer_output(workspace, folder):
    rng, tokens = random.Random(7), [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        '",\n"',
        " ",
        "\\",
        "é",
        "#",
        "x",
    ]
    remarks = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(150)]
    remarks[70:72] = ['1,,"looks like a record"\n' * 30, "one long line " * 50]
    with open(folder / "random.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                ("remark", "id", "seen"),
                *((text, n, "") for n, text in enumerate(remarks)),
            ]
        )

    imported = exchange.import_quoted(workspace, folder, SCHEMA)
    assert sorted(collect_tuples(imported.records(), "id", "remark", "fault")) == [
        (*row, None) for row in enumerate(remarks)
    ]


def test_import_quarantines_malformed_records_and_accepts_valid_ones(workspace, folder):
    malformed = {
        '"2","","too\nmany","x"': "field_count",
        "4,": "field_count",
        "lonely": "field_count",
        '"1,234",,unreadable': "bad_number",
        "6,yesterday,undated": "bad_time",
    }
    valid = [
        '"1","2025-12-18 01:00-05:00"," a, ""b"" "',
        '3,,5" disk',
        "5,,",
        ',,""',
        "7,,C:\\",
    ]
    lines = [line for pair in zip(valid, malformed, strict=True) for line in pair]
    header = '\N{BYTE ORDER MARK}"id","seen","remark"'
    (folder / "a.csv").write_bytes(
        "\r\n".join([header, *lines, "", "8,,last"]).encode()
    )
    (folder / "more" / "b.csv").write_text("extra,remark,seen,id\nx,reordered,,9\n")
    (folder / "c.csv").write_text("id,remark\n10,no time\n")
    (folder / "header only.csv").write_text("id,seen,remark\n")
    (folder / "empty.csv").touch()
    (folder / "notes.txt").write_text("id,seen,remark\n11,,no export\n")

    imported = exchange.import_quoted(workspace, folder, SCHEMA)
    assert set(collect_tuples(imported.accepted.rows)) == {
        (1, utc_time("2025-12-18 06:00"), ' a, "b" '),
        (3, None, '5" disk'),
        (5, None, None),
        (None, None, ""),
        (7, None, "C:\\"),
        (8, None, "last"),
        (9, None, "reordered"),
    }
    quarantined = {
        (row["file"][-5:], row["raw_text"], row["fault"])
        for row in records(imported.quarantined.rows)
    }
    assert quarantined == {
        ("c.csv", "10,no time", "missing_column"),
        *(("a.csv", *item) for item in malformed.items()),
    }
    assert workspace.load("reports/imported_exports").figures == {
        "read": 13,
        "accepted": 7,
        "quarantined": 6,
    }


def test_export_round_trips_and_reimport_overwrites_previous_import(
    spark, workspace, tmp_path
):
    rows = history(' a,"é\n', "2025-03-08", 60) + [
        ("sparse", utc_time("2025-03-09 07:00:01.5"), float("nan"), None, -1e-7)
    ]
    snapshot = History(frame(spark, "hourly_snapshot", rows + rows[:5]))
    exchange.export_quoted(snapshot, tmp_path / "export", rows_per_file=25)
    exchange.import_quoted(workspace, tmp_path / "export")
    assert_rows_equal(
        exchange.load_imported_rows(workspace), snapshot.hours, tolerance=0
    )

    exchange.import_quoted(workspace, tmp_path / "export", pattern="*.none")
    assert exchange.load_imported_rows(workspace).isEmpty()


def test_import_raises_on_missing_directory_or_unsupported_type(workspace, tmp_path):
    with pytest.raises(MissingInputError):
        exchange.import_quoted(workspace, tmp_path / "absent")
    with pytest.raises(ValueError, match="must be of type"):
        exchange.import_quoted(workspace, tmp_path, "flags array<int>")
