"""Test the command-line interface."""

import pytest

from tests.helpers import collect_tuples, write_tables
from tests.samples import history
from zonecast import cli
from zonecast.queries import catalog


@pytest.fixture
def run(workspace):
    return lambda *args: cli.main(
        [*map(str, args), "--workspace-dir", workspace.root.path]
    )


def test_all_jobs_and_queries_are_documented():
    assert all(
        function.__doc__ for function in [*cli.COMMANDS.values(), *catalog().values()]
    )
    assert "hourly-cycle" in cli.build_parser().format_help()


def test_jobs_depend_on_upstream_outputs(run, workspace, data_root, capsys):
    assert run("backtest-naive") == 1
    assert "frames/demand_training has not been written" in capsys.readouterr().err

    assert run("demand-training-frame", "--tables-dir", data_root / "sf0.001") == 0
    assert (
        run(
            "backtest-naive",
            "--first-month",
            "2025-08-01",
            "--last-month",
            "2025-09-15",
        )
        == 0
    )
    assert max(
        collect_tuples(
            workspace.load("reports/backtest_summaries/naive").rows, "n_windows"
        )
    ) == (2,)


def test_options_are_passed_to_job(run, workspace, data_root):
    options = [
        "--tables-dir",
        data_root / "sf0.001",
        "--as-of",
        "2025-12-18T22:10-05:00",
        "--lookback-hours",
        3,
    ]
    assert run("refresh-load", *options) == 0
    ((run_ts, status),) = collect_tuples(workspace.run_log.read(), "run_ts", "status")
    assert (str(run_ts), status) == ("2025-12-19 03:10:00", "success")


def test_invalid_arguments_and_missing_inputs_fail(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("backfill-prices", "--first-day", "2025-02-30", "--last-day", "2025-03-01")
    assert (
        run("backfill-weather", "--first-day", "2025-03-02", "--last-day", "2025-03-01")
        == 1
    )
    assert run("validate-snapshots", "--path", tmp_path / "absent") == 1
    assert run("diagnose-prices", "--tables-dir", tmp_path) == 1
    assert "table predictions not found" in capsys.readouterr().err


def test_query_saves_result_to_workspace(run, workspace, data_root):
    assert (
        run("query", "--name", "feed_freshness", "--tables-dir", data_root / "sf0.001")
        == 0
    )
    assert workspace.load("results/feed_freshness").figures["rows_written"] > 0
    assert run("query", "--name", "unknown") == 1


def test_quoted_csv_export_can_be_imported_and_used_downstream(
    run, workspace, tmp_path
):
    tables_dir = write_tables(
        tmp_path / "tables", hourly_snapshot=history("a, b", "2025-10-01", 30)
    )
    assert (
        run("export-quoted", "--tables-dir", tables_dir, "--folder", tmp_path / "csv")
        == 0
    )
    assert run("import-quoted", "--folder", tmp_path / "csv") == 0
    assert run("demand-training-frame", "--imported") == 0
    assert (
        collect_tuples(workspace.load("frames/demand_training").rows, "zone_id")
        == [("a, b",)] * 6
    )
    assert run("demand-training-frame", "--imported", "--exported") == 1
