"""Tests for streaming jobs across micro-batch boundaries, late-arriving data and mid-batch restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_rows_equal,
    utc_time,
    frame,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.samples import (
    ZONES,
    history,
    make_load_page,
    model,
    make_quote,
    make_stump,
    make_weather_page,
)
from zonecast.jobs import ingest
from zonecast.jobs.ingest import GRID_LOAD_LAYOUT, WEATHER_LAYOUT
from zonecast.queries import streams_sql
from zonecast.streaming import (
    decision_view,
    demand_features,
    feed_upserts,
    hourly_prices,
    price_forecasts,
    readings,
    settled_demand,
)

EARLY = "2025-12-18 10:10"
LATE = "2025-12-18 11:10"
HOUR = "2025-12-18T01"


class StreamHarness:
    """Writes input files for a streaming job and runs it, each time as a new query on the same checkpoint.

    Each delivery's files are backdated by another 30 days to simulate a backfill that preserves modification times.
    """

    def __init__(self, workspace, job, *tables):
        self._root = Path(workspace.root.path)
        self._job = job
        self._landed = 0
        self._folders = {table: self._root.parent / table for table in tables}
        for folder in self._folders.values():
            folder.mkdir()

    def deliver(self, **tables):
        self._landed += 1
        for table, rows in tables.items():
            file = self._folders[table] / f"{self._landed}.parquet"
            pq.write_table(arrow_table(table, rows), file)
            os.utime(file, (time.time() - (self._landed - 1) * 30 * 86_400,) * 2)
        query = self._job(*map(str, self._folders.values()))
        query.awaitTermination()
        return query

    def repeat_last_batch(self):
        """Replay the last batch, simulating a failure between writing its output and committing it."""
        (commits_dir,) = self._root.glob("streams/*/commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        self.deliver()


def test_feed_upserts_keep_latest_download_regardless_of_arrival_order(
    spark, workspace
):
    tables = {
        "zones": frame(spark, "zones", ZONES[:1]),
        "grid_load": frame(
            spark, "grid_load", [("north", utc_time(HOUR), None, 1.0, 2.0, 3.0)]
        ),
    }
    stream = StreamHarness(
        workspace,
        partial(feed_upserts.upsert_feeds, workspace, tables),
        "feed_pages",
        "price_quotes",
    )

    def read_grid_load():
        return collect_tuples(
            workspace.table(GRID_LOAD_LAYOUT).read(),
            "demand_mw",
            "demand_forecast_mw",
            "price_per_mwh",
        )

    stream.deliver(
        price_quotes=[make_quote(LATE, HOUR, 10.0)],
        feed_pages=[make_weather_page(9, LATE, [HOUR], precipitation=[1])],
    )
    assert read_grid_load() == [(1.0, 2.0, 10.0)]
    stream.deliver(
        feed_pages=[
            make_load_page(5, LATE, [(HOUR, "D", 55)]),
            make_weather_page(1, EARLY, [HOUR], temperature_2m=[4]),
        ]
    )
    assert read_grid_load() == [(55.0, None, 10.0)]
    stream.deliver(
        feed_pages=[
            make_load_page(4, LATE, [(HOUR, "D", 44)]),
            make_load_page(2, EARLY, [(HOUR, "DF", 7)]),
            make_weather_page(3, LATE, None),
        ],
        price_quotes=[make_quote(LATE, HOUR, 20.0), make_quote(EARLY, HOUR, 999.0)],
    )
    stream.repeat_last_batch()

    assert read_grid_load() == [(44.0, None, 15.0)]
    assert collect_tuples(
        workspace.table(WEATHER_LAYOUT).read(), "temp_c", "precipitation"
    ) == [(None, 1.0)]
    assert collect_tuples(
        workspace.load("reports/rejected_pages/batch_2").rows, "page_id"
    ) == [(3,)]
    assert collect_tuples(
        workspace.run_log.read().where("step_name = 'price'"), "attempted"
    ) == [(0,), (1,), (1,)]


def test_load_and_weather_pages_share_one_scan_per_batch(spark, workspace):
    tables = {"zones": frame(spark, "zones", ZONES[:1])}
    stream = StreamHarness(
        workspace,
        partial(feed_upserts.upsert_feeds, workspace, tables),
        "feed_pages",
        "price_quotes",
    )
    # The truncated JSON bodies are synthetic test data.
    malformed_pages = [
        (page_id, feed, "X", utc_time(LATE), '{"hourly":')
        for page_id, feed in enumerate(["load", "weather", "other"])
    ]
    pages = [
        *malformed_pages,
        make_load_page(5, LATE, [(HOUR, "D", 55)]),
        make_weather_page(6, LATE, [HOUR], temperature_2m=[4]),
    ]
    query = stream.deliver(
        feed_pages=pages, price_quotes=[make_quote(LATE, HOUR, 10.0)]
    )

    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * (
        len(pages) + 1
    )
    assert collect_tuples(
        workspace.table(GRID_LOAD_LAYOUT).read(), "demand_mw", "price_per_mwh"
    ) == [(55.0, 10.0)]
    assert collect_tuples(workspace.table(WEATHER_LAYOUT).read(), "temp_c") == [(4.0,)]
    rejected_df = workspace.load("reports/rejected_pages/batch_0").rows
    assert collect_tuples(rejected_df, "page_id", "reason") == [
        (0, "invalid_json"),
        (1, "invalid_json"),
    ]


def test_batch_and_streaming_upserts_preserve_each_others_revisions(spark, workspace):
    def make_downloads(page_id, fetched_at, hours, value):
        pages = [
            make_weather_page(
                page_id, fetched_at, hours, temperature_2m=[value] * len(hours)
            ),
            make_load_page(
                page_id + 1, fetched_at, [(hour, "D", value) for hour in hours]
            ),
        ]
        return {
            "feed_pages": pages,
            "price_quotes": [make_quote(fetched_at, hour, value) for hour in hours],
        }

    other_hour = "2025-12-18T02"
    tables = {"zones": frame(spark, "zones", ZONES[:1])}
    stream = StreamHarness(
        workspace,
        partial(feed_upserts.upsert_feeds, workspace, tables),
        "feed_pages",
        "price_quotes",
    )
    stream.deliver(**make_downloads(10, LATE, [HOUR], 20.0))
    batch_tables = {
        name: frame(spark, name, rows)
        for name, rows in make_downloads(20, LATE, [other_hour], 20.0).items()
    }
    ingest.hourly_cycle(workspace, tables | batch_tables, utc_time(LATE))
    stream.deliver(**make_downloads(1, EARLY, [HOUR, other_hour], 10.0))

    assert (
        collect_tuples(workspace.table(WEATHER_LAYOUT).read(), "temp_c")
        == [(20.0,)] * 2
    )
    assert (
        collect_tuples(
            workspace.table(GRID_LOAD_LAYOUT).read(), "demand_mw", "price_per_mwh"
        )
        == [(20.0, 20.0)] * 2
    )


def test_drops_only_quotes_fetched_more_than_48_hours_late(workspace):
    stream = StreamHarness(
        workspace, partial(hourly_prices.roll_up_prices, workspace), "price_quotes"
    )
    stream.deliver(
        price_quotes=[
            make_quote(EARLY, HOUR, 10.0),
            make_quote(EARLY, "2026-06-01T00", 1.0),
        ]
    )
    stream.deliver(price_quotes=[make_quote(LATE, HOUR, 5.0, location_type="Hub")])
    stream.deliver(
        price_quotes=[
            make_quote("2025-12-20 01:00", f"{HOUR}:30", 30.0),
            *[make_quote("2025-12-20 01:00:01", HOUR, 9.0)] * 2,
        ]
    )
    stream.repeat_last_batch()

    hourly_rows = collect_tuples(
        hourly_prices.read_hourly_prices(workspace),
        "hour_start",
        "n_quotes",
        "avg_lmp",
        "min_lmp",
        "max_lmp",
    )
    assert hourly_rows == [
        (utc_time(HOUR), 2, 20.0, 10.0, 30.0),
        (utc_time("2026-06-01"), 1, 1.0, 1.0, 1.0),
    ]
    assert [
        report.figures["late_quotes"]
        for report in workspace.outputs("reports/late_quotes")
    ] == [0, 0, 2]


def test_deduplicates_readings_and_evicts_expired_state(workspace):
    stream = StreamHarness(
        workspace, partial(readings.deduplicate_readings, workspace), "feed_pages"
    )
    stream.deliver(
        feed_pages=[
            make_load_page(
                1,
                "2025-12-18 01:00",
                [(HOUR, "D", "5"), (HOUR, "DF", "0"), ("2025-12-18T02", "D", 1)],
            )
        ]
    )
    stream.deliver(
        feed_pages=[make_load_page(2, "2025-12-20 01:59:58", [(HOUR, "D", 6)])]
    )
    stream.repeat_last_batch()
    stream.deliver(
        feed_pages=[
            make_load_page(
                3, "2025-12-20 01:59:59", [(HOUR, "D", "0.5e1"), (HOUR, "DF", "-0.0")]
            )
        ]
    )
    query = stream.deliver(
        feed_pages=[
            make_load_page(
                4, "2025-12-30 00:10", [("2025-12-30T00", "D", 8), (HOUR, "D", 7)]
            )
        ]
    )

    deduplicated_rows = collect_tuples(
        readings.read_demand_readings(workspace), "reading_type", "value_mw"
    )
    assert deduplicated_rows == [("D", 5.0), ("D", 6.0), ("D", 8.0), ("DF", 0.0)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_settles_each_hour_once_across_restart_and_counts_late_readings(
    spark, workspace
):
    def deliver_demand(page_id, fetched_at, demand_by_hour):
        page = make_load_page(
            page_id,
            fetched_at,
            [(f"2025-12-{hour}", "D", mw) for hour, mw in demand_by_hour.items()],
        )
        stream.deliver(feed_pages=[page, page])

    def read_settled_rows():
        return collect_tuples(
            settled_demand.read_settled_hours(workspace).drop("respondent")
        )

    stream = StreamHarness(
        workspace, partial(settled_demand.settle_demand, workspace), "feed_pages"
    )
    deliver_demand(1, EARLY, {"18T01": 5, "18T02": 6, "31T00": 1})
    deliver_demand(2, "2025-12-20 02:10", {"18T01": 7, "20T02": 1})
    assert read_settled_rows() == [(utc_time(HOUR), 2, 0, 5.0, 7.0)]
    file_contents = {
        file: file.read_bytes()
        for file in Path(workspace.root.path, settled_demand.SETTLED_TABLE_PATH).glob(
            "*.parquet"
        )
    }

    stream.repeat_last_batch()
    deliver_demand(
        3, "2025-12-20 03:10", {"17T00": 3, "18T01": 99, "18T02": 0, "20T03": 2}
    )
    assert read_settled_rows() == [
        (utc_time(HOUR, -25), 0, 1, None, None),
        (utc_time(HOUR), 2, 1, 5.0, 7.0),
        (utc_time(HOUR, 1), 2, 0, 6.0, 0.0),
    ]
    assert file_contents and all(
        file.read_bytes() == content for file, content in file_contents.items()
    )
    assert [
        report.figures["late_readings"]
        for report in workspace.outputs("reports/late_readings")
    ] == [0, 0, 2]
    state_df = spark.read.format("statestore").load(
        (workspace.root / "streams/open_hours/demand").path
    )
    assert collect_tuples(state_df, "key.window.start") == [
        (utc_time("2025-12-20T02"),),
        (utc_time("2025-12-20T03"),),
    ]


def test_late_rows_update_features_across_long_gap(workspace, tmp_path):
    rows = (
        history("a", "2025-01-01", 400)
        + history("a", "2025-06-01", 400, seed=1)
        + history("b", "2025-01-01", 200)
    )
    late_rows = [rows.pop(390), ("b", rows.pop(980)[1], 0.0), rows[5]]
    stream = StreamHarness(
        workspace,
        partial(demand_features.maintain_features, workspace),
        "hourly_snapshot",
    )
    stream.deliver(hourly_snapshot=rows)
    initial_count = demand_features.read_demand_features(workspace).count()
    stream.deliver(hourly_snapshot=late_rows)
    stream.repeat_last_batch()

    expected = run_sql(
        write_tables(tmp_path / "all", hourly_snapshot=rows + late_rows),
        streams_sql.STREAM_DEMAND_FEATURES,
    )
    assert len(expected) < initial_count
    assert_rows_equal(demand_features.read_demand_features(workspace), expected)


def test_new_hour_rewrites_only_its_day_partition(spark, workspace):
    rows = [row[:3] for row in history("a", "2025-01-01", 24 * 30 + 1)]
    for batch in (rows[:-1], rows[-1:]):
        demand_features.upsert_hourly_features(
            workspace,
            frame(spark, "zone_id string, ts timestamp, demand_mw double", batch),
        )
    rewritten_df = spark.read.parquet(
        f"{workspace.root.path}/tables/{demand_features.FEATURES_LAYOUT.name}/00000002"
    )
    assert collect_tuples(rewritten_df, "ts", "demand_lag_168") == [
        (rows[-1][1], rows[-169][2])
    ]


def test_price_forecasts_are_independent_of_batch_boundaries(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(price_forecasts, "MERGED_AT_ONCE", 2)
    rows = history("a", "2025-01-01", 70)
    rows[40] = (*rows[40][:4], float("nan"))
    rows[50] = (*rows[50][:2], 0.0, *rows[50][3:])
    saved_models = [
        model(
            1,
            "a",
            "price_1h",
            ["price_roll_mean_24", "demand_mw"],
            [make_stump(0, 40.0, 35.0, 90.0)],
        )
    ]
    job = partial(
        price_forecasts.forecast_prices,
        workspace,
        frame(spark, "saved_models", saved_models),
    )
    stream = StreamHarness(workspace, job, "hourly_snapshot")
    for batch in (rows[:10], rows[9:45], rows[44:] + rows[:1]):
        stream.deliver(hourly_snapshot=batch)
    stream.repeat_last_batch()

    data_dir = write_tables(
        tmp_path / "all", hourly_snapshot=rows, saved_models=saved_models
    )
    expected = run_sql(data_dir, streams_sql.STREAM_PRICE_FORECASTS)
    assert len(expected) == 70 - 24 - 2
    assert_rows_equal(price_forecasts.read_price_forecasts(workspace), expected)
    assert (
        len(
            {
                Path(file).parent
                for file in price_forecasts.read_price_forecasts(workspace).inputFiles()
            }
        )
        == 2
    )
    assert [
        collect_tuples(report.rows)
        for report in workspace.outputs("reports/late_hours")
    ] == [[], [], [rows[0][:2]]]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_decision_view_shows_latest_bundle_even_if_malformed(workspace, order):
    # The truncated JSON body is synthetic test data.
    files = [
        ("z", "bundle_9.json", utc_time(EARLY), '{"forecasts": {"price_1h": 50}}'),
        ("z", "bundle_1.json", utc_time(LATE), "{"),
    ]
    stream = StreamHarness(
        workspace, partial(decision_view.maintain_view, workspace), "bundles"
    )
    for index in order:
        stream.deliver(
            bundles=[files[index], ("z", "bundle_2.json.tmp", utc_time(LATE, 5), "{}")]
        )
    assert collect_tuples(
        decision_view.read_decision_view(workspace), "file_name", "price_per_kwh"
    ) == [("bundle_1.json", None)]
