"""Upsert landed feed data into the stored load and weather tables.

Every job is atomic and idempotent, and writes a row to the run log. If a stored table does not
exist in the workspace yet, it is seeded from the input table of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from zonecast.functions.clock import (
    LOCAL_TIME_ZONE,
    as_utc,
    epoch_day,
    instant,
    local_day,
    utc_day,
)
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.sizing import spread
from zonecast.operators.upsert import MergeRule, keep_known
from zonecast.parallel import run_concurrently
from zonecast.plans import feed_batches, ledger
from zonecast.plans.feed_batches import DateRange, parse_date_range
from zonecast.plans.hourly import nullify_non_finite
from zonecast.sources import jdbc, load_feed, price_feed, weather_feed
from zonecast.sources.json_bodies import PageFormat
from zonecast.sources.tables import LOAD_MEASURES, WEATHER_MEASURES, Tables
from zonecast.storage.keyed_table import KeyedTable, TableLayout, UpsertResult
from zonecast.storage.page_store import PageStore
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace

_KEY_COLUMNS = {"zone_id": "string", "ts": "timestamp"}
GRID_LOAD_LAYOUT = TableLayout(
    "grid_load",
    {
        **_KEY_COLUMNS,
        "region_name": "string",
        **dict.fromkeys(LOAD_MEASURES, "double"),
        "source_name": "string",
    },
    origins={
        "demand_reading": load_feed.READING_SCHEMA,
        "forecast_reading": load_feed.READING_SCHEMA,
        "price_totals": price_feed.TOTALS_SCHEMA,
    },
)
WEATHER_LAYOUT = TableLayout(
    "weather",
    {**_KEY_COLUMNS, **dict.fromkeys(WEATHER_MEASURES, "double")},
    origins={"revision": weather_feed.REVISION_SCHEMA},
)

DEFAULT_HISTORY = timedelta(days=180)
HOURLY_WORKFLOW = "hourly_refresh"


@dataclass(frozen=True)
class Feed:
    """Feed configuration: run log step, target table layout and optional page format."""

    step_name: str
    step_no: int
    layout: TableLayout
    pages: PageFormat | None = None


WEATHER_FEED = Feed("weather", 1, WEATHER_LAYOUT, weather_feed.PAGES)
LOAD_FEED = Feed("grid", 2, GRID_LOAD_LAYOUT, load_feed.PAGES)
PRICE_FEED = Feed("price", 3, GRID_LOAD_LAYOUT)


def stored_table(
    workspace: Workspace, tables: Tables, layout: TableLayout
) -> KeyedTable:
    """Return the workspace's copy of a keyed table, seeding it from ``tables`` on first use."""
    table = workspace.table(layout)
    if not table.exists() and layout.name in tables:
        measures = [
            column for column, dtype in layout.columns.items() if dtype == "double"
        ]
        table.seed(nullify_non_finite(tables[layout.name], measures))
    return table


def adopt_database(
    workspace: Workspace, url: str, first_day: date, last_day: date
) -> None:
    """Seed the stored tables from a database's load and weather tables over JDBC."""
    for layout in (GRID_LOAD_LAYOUT, WEATHER_LAYOUT):
        source_df = jdbc.read_hourly_table(
            workspace.spark, jdbc.jdbc_options(url, layout.name, first_day, last_day)
        )
        stored_table(workspace, {layout.name: source_df}, layout)


def load_history(
    workspace: Workspace,
    tables: Tables,
    start: datetime | None = None,
    end: datetime | None = None,
) -> UpsertResult:
    """Upsert actual and forecast demand from start through end, by default the 180 days up to the current hour."""
    end = as_utc(end) if end else _floor_hour(_resolve_as_of(None))
    start = as_utc(start) if start else end - DEFAULT_HISTORY
    if end < start:
        raise ValueError(f"the end {end} lies before the start {start}")
    with _feed_step(workspace, tables, LOAD_FEED, "load_history") as step:
        return step.upsert(
            feed_batches.load_batch(step.all_pages(), tables["zones"], start, end)
        )


def refresh_load(
    workspace: Workspace,
    tables: Tables,
    as_of: datetime | None = None,
    lookback_hours: int = load_feed.LOOKBACK_HOURS,
) -> UpsertResult:
    """Upsert demand over the lookback window to pick up late-arriving and revised values."""
    as_of = _resolve_as_of(as_of)
    end = _floor_hour(as_of)
    start = end - timedelta(hours=lookback_hours)
    with _feed_step(workspace, tables, LOAD_FEED, HOURLY_WORKFLOW, as_of) as step:
        return step.upsert(
            feed_batches.load_batch(
                step.pages_covering(start, end), tables["zones"], start, end
            )
        )


def backfill_prices(
    workspace: Workspace, tables: Tables, first_day: date, last_day: date
) -> UpsertResult:
    """Upsert system prices for a local date range, and report the rows written per day."""
    date_range = parse_date_range(first_day, last_day)
    with _feed_step(workspace, tables, PRICE_FEED, "price_backfill") as step:
        result = step.upsert(
            feed_batches.price_batch(step.landed("price_quotes"), date_range)
        )
        written_df = derive(
            workspace.table(GRID_LOAD_LAYOUT).written_by(result),
            local_day=local_day("ts"),
        )
        daily_counts_df = aggregate(written_df, ["local_day"], attempted="count(*)")
        workspace.report(
            "price_backfill",
            daily_counts_df,
            "csv",
            attempted="coalesce(sum(attempted), 0)",
        )
        return result


def refresh_prices(
    workspace: Workspace, tables: Tables, as_of: datetime | None = None
) -> UpsertResult:
    """Upsert yesterday's and today's system prices without modifying demand."""
    as_of = _resolve_as_of(as_of)
    today = as_of.astimezone(ZoneInfo(LOCAL_TIME_ZONE)).date()
    with _feed_step(workspace, tables, PRICE_FEED, HOURLY_WORKFLOW, as_of) as step:
        return step.upsert(
            feed_batches.price_batch(
                step.landed("price_quotes"), (today - timedelta(days=1), today)
            )
        )


def weather_history(
    workspace: Workspace, tables: Tables, first_day: date, last_day: date
) -> UpsertResult:
    """Upsert weather data for a UTC date range."""
    date_range = parse_date_range(first_day, last_day)
    with _feed_step(workspace, tables, WEATHER_FEED, "weather_history") as step:
        return step.upsert(feed_batches.weather_batch(step.all_pages(), date_range))


def refresh_weather(
    workspace: Workspace, tables: Tables, as_of: datetime | None = None
) -> UpsertResult:
    """Upsert weather data for today and the previous two days."""
    as_of = _resolve_as_of(as_of)
    date_range = (as_of.date() - timedelta(days=2), as_of.date())
    with _feed_step(workspace, tables, WEATHER_FEED, HOURLY_WORKFLOW, as_of) as step:
        pages_df = step.pages_covering(
            datetime.combine(date_range[0], time.min),
            datetime.combine(date_range[1], time.max),
        )
        return step.upsert(feed_batches.weather_batch(pages_df, date_range))


def backfill_weather(
    workspace: Workspace, tables: Tables, first_day: date, last_day: date
) -> DataFrame:
    """Backfill weather data in month-sized chunks, and report statistics for each chunk.

    Pages are read once, and each chunk is committed separately. Rerunning an interrupted backfill
    with the same date range resumes after the last completed chunk.
    """
    date_range = parse_date_range(first_day, last_day)
    chunks = feed_batches.split_into_months(date_range)
    table = stored_table(workspace, tables, WEATHER_LAYOUT)
    chunk_predicates = {
        str(chunk[0]): feed_batches.date_range_predicate(utc_day("ts"), chunk)
        for chunk in chunks
    }
    affected_days_exprs = {
        name: f"collect_set(IF({predicate}, {epoch_day('ts')}, NULL))"
        for name, predicate in chunk_predicates.items()
    }
    with (
        workspace.resumable(f"weather_backfill_{date_range[0]}_{date_range[1]}") as run,
        _feed_step(workspace, tables, WEATHER_FEED, "weather_backfill") as step,
    ):
        hourly_df = derive(
            feed_batches.weather_batch(step.all_pages(), date_range), day=utc_day("ts")
        )
        hourly_df = hourly_df.sortWithinPartitions("day")
        hourly_df, stats = step.cleanup.enter_context(
            staged(hourly_df, size="count(*)", **affected_days_exprs)
        )

        def upsert_chunk(chunk: DateRange) -> dict:
            batch_df = hourly_df.where(
                feed_batches.date_range_predicate("day", chunk)
            ).drop("day")
            return asdict(
                table.upsert_measured(
                    batch_df, stats[str(chunk[0])], stats["size"] // len(chunks)
                )
            )

        results = [
            UpsertResult(**run.stage(str(chunk[0]), partial(upsert_chunk, chunk)))
            for chunk in chunks
        ]
        attempted, inserted = (
            sum(getattr(result, name) for result in results)
            for name in ("attempted", "inserted")
        )
        step.log_entry.update(
            UpsertResult(attempted, inserted, results[-1].table_rows, None).summary()
        )
        step.report_rejected_pages()
        chunk_stats_df = feed_batches.backfill_chunk_stats(
            tables["zones"], chunks, table.written_by(*results), table.read()
        )
        return workspace.report("weather_backfill", chunk_stats_df, "csv").rows


def apply_weather_downloads(workspace: Workspace, tables: Tables) -> DataFrame:
    """Apply each weather download atomically, and report what each one changed.

    A download with duplicate hours is rejected and reported with those hours. The effects of the remaining
    downloads are determined by their order, so they are computed in parallel and written in a single commit.
    """
    with _feed_step(workspace, tables, WEATHER_FEED, "weather_downloads") as step:
        pages_df = step.all_pages()
        existing_df = stored_table(workspace, tables, WEATHER_LAYOUT).read()
        with staged(ledger.deduplicate_download_hours(pages_df)) as (hourly_df, _):
            duplicates_df = project(
                hourly_df.where("n_rows > 1"), *ledger.DOWNLOAD_KEYS, "ts", "n_rows"
            )
            step.upsert(ledger.build_upsert_batch(hourly_df))
            workspace.report("refused_downloads", duplicates_df)
            return workspace.report(
                "download_ledger",
                ledger.audit_downloads(pages_df, hourly_df, existing_df),
            ).rows


def hourly_cycle(
    workspace: Workspace, tables: Tables, as_of: datetime | None = None
) -> list[UpsertResult]:
    """Refresh weather, demand and prices in that order, stopping at the first failure."""
    as_of = _resolve_as_of(as_of)
    results = [
        refresh(workspace, tables, as_of)
        for refresh in (refresh_weather, refresh_load, refresh_prices)
    ]
    workspace.run_log.compact(before=datetime.now(UTC).date() - timedelta(days=1))
    return results


def merge_known_values(workspace: Workspace, tables: Tables) -> DataFrame:
    """Merge the load and price feeds into the load table without overwriting existing values with nulls.

    Returns the merged table, with each row's ``outcome``: 'inserted', 'merged' or 'kept'.
    """
    with _feed_step(workspace, tables, LOAD_FEED, "merge_known_values") as step:
        batch_df = feed_batches.latest_non_null_batch(
            step.all_pages(), tables["price_quotes"], tables["zones"]
        )
        result = step.upsert(
            batch_df, dict.fromkeys([*LOAD_MEASURES, "region_name"], keep_known)
        )
        workspace.report_figures(
            "merge_outcomes",
            {
                "inserted": result.inserted,
                "merged": result.attempted - result.inserted,
                "kept": result.table_rows - result.attempted,
            },
        )
        return workspace.table(GRID_LOAD_LAYOUT).read_outcomes(result)


@dataclass
class _FeedStep:
    """Runtime context for a single feed's ingestion step."""

    workspace: Workspace
    tables: Tables
    feed: Feed
    as_of: datetime | None
    log_entry: dict
    cleanup: ExitStack
    rejected: DataFrame | None = None

    def landed(self, table_name: str) -> DataFrame:
        """Return an input table, limited to rows fetched at or before ``as_of`` if it is set."""
        return self._due(self.tables[table_name])

    def all_pages(self) -> DataFrame:
        """Parse the feed's landed pages once and stage them for the duration of the step."""
        landed_df = spread(self.landed("feed_pages"), ["page_id"])
        pages_df, _ = self.cleanup.enter_context(
            staged(self.feed.pages.open(landed_df))
        )
        self.rejected = self.feed.pages.rejected(pages_df)
        return pages_df

    def pages_covering(self, start: datetime, end: datetime) -> DataFrame:
        """Return the landed pages that overlap a time range, parsing only those not seen by an earlier refresh."""
        page_store = PageStore(self.workspace, self.feed.pages)
        page_store.absorb(self.landed("feed_pages"))
        self.rejected = self.feed.pages.rejected(self._due(page_store.undated()))
        return self._due(page_store.covering(start, end))

    def upsert(
        self, batch_df: DataFrame, merge_rules: Mapping[str, MergeRule] | None = None
    ) -> UpsertResult:
        """Upsert the batch and concurrently report unparseable pages."""

        def write_batch() -> UpsertResult:
            return stored_table(self.workspace, self.tables, self.feed.layout).upsert(
                batch_df, merge_rules
            )

        result, _ = run_concurrently(
            self.workspace.spark, write_batch, self.report_rejected_pages
        )
        self.log_entry.update(result.summary())
        return result

    def report_rejected_pages(self) -> None:
        """Overwrite the feed's rejected pages report if this step has read any pages."""
        if self.rejected is not None:
            self.workspace.report(
                f"rejected_pages/{self.feed.step_name}", self.rejected
            )

    def _due(self, df: DataFrame) -> DataFrame:
        return df.where(f"fetched_at <= {instant(self.as_of)}") if self.as_of else df


@contextmanager
def _feed_step(
    workspace: Workspace,
    tables: Tables,
    feed: Feed,
    workflow: str,
    as_of: datetime | None = None,
) -> Iterator[_FeedStep]:
    with (
        workspace.run_log.step(
            workflow, feed.step_name, feed.step_no, as_of
        ) as log_entry,
        ExitStack() as cleanup,
    ):
        yield _FeedStep(workspace, tables, feed, as_of, log_entry, cleanup)


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return as_utc(as_of) if as_of else datetime.now(UTC)


def _floor_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)
