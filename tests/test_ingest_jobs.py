"""Tests for the ingestion jobs' operational guarantees: idempotency, failure handling, restarts, logs and reports."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import utc_time, frame, records, collect_tuples
from tests.samples import ZONES, make_load_page, make_quote, make_weather_page
from zonecast.jobs import ingest, snapshots
from zonecast.plans import monitoring
from zonecast.storage.keyed_table import KeyedTable

AS_OF = utc_time("2025-12-19 03:10")
HOUR = "2025-12-19T01"


@pytest.fixture
def tables(spark):
    pages = [
        make_load_page(
            1,
            "2025-12-19 02:10",
            [(HOUR, "D", 500), ("2025-12-17T03", "D", 1), ("2025-12-17T02", "D", 2)],
        ),
        make_load_page(2, "2025-12-19 04:10", [(HOUR, "D", 600)]),
        make_weather_page(
            3,
            "2025-12-19 02:10",
            [HOUR, "2025-10-31T23", "2025-11-15T00"],
            temperature_2m=[4, 5, 6],
        ),
        # A synthetic malformed response.
        (4, "weather", "WX", utc_time("2025-12-19 02:10"), "<html>"),
    ]
    return {
        "zones": frame(spark, "zones", ZONES),
        "feed_pages": frame(spark, "feed_pages", pages),
        "price_quotes": frame(
            spark, "price_quotes", [make_quote("2025-12-19 02:10", HOUR, 30.0)]
        ),
        "grid_load": frame(
            spark,
            "grid_load",
            [("north", utc_time(HOUR), "old", 1.0, float("nan"), 25.0, "price_feed")],
        ),
    }


def test_hourly_cycle_is_idempotent_and_logs_every_step(workspace, tables):
    first_run = ingest.hourly_cycle(workspace, tables, AS_OF)
    stored_rows = collect_tuples(workspace.table(ingest.GRID_LOAD_LAYOUT).read())
    second_run = ingest.hourly_cycle(workspace, tables, AS_OF)

    assert set(stored_rows) == {
        ("north", utc_time(HOUR), "Nörth", 500.0, None, 30.0, "price_feed"),
        ("twin", utc_time(HOUR), None, 500.0, None, None, "load_feed"),
        ("north", utc_time("2025-12-17T03"), "Nörth", 1.0, None, None, "load_feed"),
        ("twin", utc_time("2025-12-17T03"), None, 1.0, None, None, "load_feed"),
    }
    assert (
        collect_tuples(workspace.table(ingest.GRID_LOAD_LAYOUT).read()) == stored_rows
    )
    assert [
        (result.attempted, result.inserted) for result in first_run + second_run
    ] == [
        (1, 1),
        (4, 3),
        (1, 0),
        (1, 0),
        (4, 0),
        (1, 0),
    ]
    assert (
        collect_tuples(
            monitoring.summarise_step_health(workspace.run_log.read()),
            "n_runs",
            "n_failed",
        )
        == [(2, 0)] * 3
    )
    assert collect_tuples(
        workspace.load("reports/rejected_pages/weather").rows, "page_id", "reason"
    ) == [(4, "invalid_json")]


def test_refresh_parses_only_new_pages_and_reuses_old_pages_in_range(
    spark, workspace, tables
):
    def refresh(pages, as_of):
        ingest.refresh_weather(
            workspace, {"feed_pages": frame(spark, "feed_pages", pages)}, as_of
        )
        return collect_tuples(workspace.table(ingest.WEATHER_LAYOUT).read(), "temp_c")

    old_page = make_weather_page(
        7, "2025-01-01 00:00", ["2025-01-01T00", "2025-12-20T00"], temperature_2m=[1, 2]
    )
    assert refresh([old_page], AS_OF) == []

    # Give the old page a synthetic malformed body, so it would be rejected if it were parsed again.
    late_page = make_weather_page(3, "2024-06-01 00:00", [HOUR], temperature_2m=[3])
    assert refresh(
        [(*old_page[:4], "<gone>"), late_page], AS_OF + timedelta(days=1)
    ) == [(2.0,), (3.0,)]
    assert workspace.load("reports/rejected_pages/weather").rows.isEmpty()


def test_rejects_download_with_duplicate_hour_and_reports_every_outcome(
    spark, workspace
):
    hours = [f"2025-12-19T0{hour}" for hour in range(3)]
    pages = [
        *[make_weather_page(1, "2025-12-19 05:00", hours[:2], temperature_2m=[None, 5])]
        * 2,
        make_weather_page(2, "2025-12-19 06:00", hours[1:], temperature_2m=[9, 9]),
        make_weather_page(3, "2025-12-19 06:00", hours[2:], temperature_2m=[9]),
        make_weather_page(4, "2025-12-19 07:00", []),
        make_weather_page(5, "2025-12-19 08:00", hours, temperature_2m=[1, 5, 2]),
    ]
    existing_df = frame(spark, "weather", [("WX", utc_time(hours[0]), float("nan"))])
    tables = {"feed_pages": frame(spark, "feed_pages", pages), "weather": existing_df}

    assert [
        row[2:]
        for row in collect_tuples(ingest.apply_weather_downloads(workspace, tables))
    ] == [
        ("applied", 2, 0, 1, 0, 1, 2),
        ("refused", 3, 1, 0, 0, 0, 2),
        ("empty", 0, 0, 0, 0, 0, 2),
        ("applied", 3, 0, 1, 1, 1, 3),
    ]
    assert collect_tuples(workspace.load("reports/refused_downloads").rows, "ts") == [
        (utc_time(hours[2]),)
    ]
    ingest.apply_weather_downloads(workspace, tables)
    assert [
        temp
        for _, temp in collect_tuples(
            workspace.table(ingest.WEATHER_LAYOUT).read(), "ts", "temp_c"
        )
    ] == [1.0, 5.0, 2.0]


def test_failed_step_is_logged_and_aborts_cycle(workspace, tables):
    del tables["zones"]
    with pytest.raises(KeyError):
        ingest.hourly_cycle(workspace, tables, AS_OF)
    assert set(
        collect_tuples(
            workspace.run_log.read(), "run_ts", "step_name", "status", "error_text"
        )
    ) == {
        (AS_OF, "weather", "success", None),
        (AS_OF, "grid", "failure", "KeyError: 'zones'"),
    }


def test_history_covers_the_last_180_days_by_default(spark, workspace, tables):
    now = datetime.now(UTC)
    readings = [
        (f"{now - timedelta(days=days):%Y-%m-%dT%H}", "D", days)
        for days in (-1, 1, 179, 181)
    ]
    source_tables = {
        "zones": tables["zones"],
        "feed_pages": frame(
            spark, "feed_pages", [make_load_page(1, "2025-01-01", readings, "RS")]
        ),
    }
    ingest.load_history(workspace, source_tables)
    assert collect_tuples(
        workspace.table(ingest.GRID_LOAD_LAYOUT).read(), "demand_mw"
    ) == [(1.0,), (179.0,)]


def test_price_backfill_reports_row_counts_per_local_day(workspace, tables):
    ingest.backfill_prices(workspace, tables, "2025-12-01", "2025-12-20")
    report = workspace.load("reports/price_backfill")
    assert (
        collect_tuples(report.rows) == [(utc_time("2025-12-18").date(), 1)]
        and report.figures["attempted"] == 1
    )


def test_interrupted_weather_backfill_keeps_committed_chunks(
    workspace, tables, monkeypatch
):
    original_upsert = KeyedTable.upsert_measured
    attempted_batches = []

    def fail_on_second_upsert(table, batch, *args):
        attempted_batches.append(collect_tuples(batch, "temp_c"))
        if len(attempted_batches) == 2:
            raise InterruptedError
        return original_upsert(table, batch, *args)

    monkeypatch.setattr(KeyedTable, "upsert_measured", fail_on_second_upsert)
    with pytest.raises(InterruptedError):
        ingest.backfill_weather(workspace, tables, "2025-10-01", "2025-11-20")
    assert collect_tuples(workspace.table(ingest.WEATHER_LAYOUT).read(), "temp_c") == [
        (5.0,)
    ]

    report_df = ingest.backfill_weather(workspace, tables, "2025-10-01", "2025-11-20")
    assert attempted_batches == [[(5.0,)], [(6.0,)], [(6.0,)]]
    assert sorted(
        collect_tuples(
            report_df, "weather_zone_id", "attempted", "inserted", "stored_rows"
        )
    ) == ([("WS", 0, 0, 0)] * 2 + [("WX", 1, 1, 1)] * 2)


def test_interrupted_snapshot_run_resumes_after_last_successful_step(
    workspace, tables, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(snapshots, "export_snapshot", lambda *_: 1 / 0)
        snapshots.feeds_to_snapshot(workspace, tables, "2025-12-19", "2025-12-19")
    validation_df = snapshots.feeds_to_snapshot(
        workspace, tables, "2025-12-19", "2025-12-19"
    )

    assert collect_tuples(
        validation_df, "zone_id", "avg_demand_mw", "temp_rows", "passed"
    ) == [
        ("north", 600.0, 1, True),
        ("twin", 600.0, 1, True),
    ]
    log = sorted(records(workspace.run_log.read()), key=lambda entry: entry["run_id"])
    assert [entry["step_name"] for entry in log] == [
        "weather",
        "grid",
        "price",
        "export",
        "export",
        "validate",
    ]
    assert [entry["status"] for entry in log].count("failure") == 1
    checksums = collect_tuples(
        workspace.load("reports/export_validation/checksums").rows, "sha256"
    )
    assert checksums and all(len(checksum) == 64 for (checksum,) in checksums)


def test_merging_known_values_reports_each_outcome(workspace, tables):
    merged_df = ingest.merge_known_values(workspace, tables)
    assert ("north", 600.0, 30.0, "merged") in collect_tuples(
        merged_df, "zone_id", "demand_mw", "price_per_mwh", "outcome"
    )
    assert workspace.load("reports/merge_outcomes").figures == {
        "inserted": 5,
        "merged": 1,
        "kept": 0,
    }
