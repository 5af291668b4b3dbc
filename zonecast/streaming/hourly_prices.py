"""Aggregate incoming location quotes into hourly price statistics per zone.

Lateness is based on each quote's fetch time rather than a watermark: day-ahead quotes have future event times
and would advance the watermark past quotes that are still on time. Running totals are stored
in the table, so open hours are immediately readable and the query is stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import epoch_day, floor_hour, add_hours
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.upsert import add, greatest, least
from zonecast.sources import price_feed
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

ALLOWED_LATENESS_HOURS = 48

HOURLY_PRICES_LAYOUT = TableLayout(
    "hourly_prices",
    {
        "zone_id": "string",
        "hour_start": "timestamp",
        "n_quotes": "bigint",
        "lmp_sum": "double",
        "min_lmp": "double",
        "max_lmp": "double",
        "last_fetched_at": "timestamp",
    },
    keys=("zone_id", "hour_start"),
    slice_by=epoch_day("hour_start"),
)
_MERGE_RULES = {
    "n_quotes": add,
    "lmp_sum": add,
    "min_lmp": least,
    "max_lmp": greatest,
    "last_fetched_at": greatest,
}
_BATCH_METRICS = {
    "days": f"collect_set(IF(n_quotes > 0, {HOURLY_PRICES_LAYOUT.slice_by}, NULL))",
    "size": "count(n_quotes)",
    "late": "coalesce(sum(n_late), 0)",
}


def roll_up_prices(
    workspace: Workspace,
    quotes_folder: str,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming zonal quotes into the hourly aggregates and log the number dropped as late."""
    table = workspace.table(HOURLY_PRICES_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        with (
            workspace.run_log.step("price_stream", "hourly_prices", 1) as log_entry,
            staged(
                _aggregate_hourly_totals(batch_df, lateness_hours), **_BATCH_METRICS
            ) as (hourly_df, metrics),
        ):
            # Write the report first, since an already applied batch is skipped after a restart.
            workspace.report_figures(
                f"late_quotes/batch_{batch_id}", {"late_quotes": metrics["late"]}
            )
            on_time_df = hourly_df.where("n_quotes > 0").drop("n_late")
            result = table.upsert_measured(
                on_time_df, metrics["days"], metrics["size"], _MERGE_RULES, batch_id
            )
            log_entry.update(
                result.summary(), message=f"{metrics['late']} late quotes left out"
            )

    quotes_df = read_landing_stream(workspace.spark, quotes_folder, "price_quotes")
    return start(
        quotes_df.writeStream.foreachBatch(process_batch),
        workspace,
        "hourly_prices",
        every,
    )


def _aggregate_hourly_totals(quotes_df: DataFrame, lateness_hours: int) -> DataFrame:
    totals_df = derive(
        price_feed.aggregate_zonal_quotes(quotes_df).where("n_prices > 0"),
        hour_start=floor_hour("ts"),
    )
    return aggregate(
        derive(
            totals_df, timely=f"fetched_at <= {add_hours('hour_start', lateness_hours)}"
        ),
        HOURLY_PRICES_LAYOUT.keys,
        n_quotes="sum(n_prices) FILTER (WHERE timely)",
        lmp_sum="sum(lmp_sum) FILTER (WHERE timely)",
        min_lmp="min(lmp_min) FILTER (WHERE timely)",
        max_lmp="max(lmp_max) FILTER (WHERE timely)",
        last_fetched_at="max(fetched_at) FILTER (WHERE timely)",
        n_late="sum(n_prices) FILTER (WHERE NOT timely)",
    )


def read_hourly_prices(workspace: Workspace) -> DataFrame:
    """Return the price statistics for all hours, including open hours that may still receive quotes."""
    return project(
        workspace.table(HOURLY_PRICES_LAYOUT).read(),
        *HOURLY_PRICES_LAYOUT.keys,
        "n_quotes",
        f"{price_feed.mean_price('lmp_sum', 'n_quotes')} AS avg_lmp",
        "min_lmp",
        "max_lmp",
        "last_fetched_at",
    )
