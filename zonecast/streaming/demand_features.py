"""Incrementally update demand serving features from hourly rows that may arrive out of order.

Features use row-based windows, so a late row affects the next 168 rows, and recomputing them requires the
preceding 168 rows, regardless of their age. A small index of row counts per zone and day identifies
the days involved, so only those partitions are read and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.series import ZONE, Series
from zonecast.plans import frames
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.scratch import staged
from zonecast.storage.workspace import Workspace
from zonecast.streaming.runtime import read_landing_stream, start

FEATURES_LAYOUT = TableLayout(
    "demand_serving_features",
    {
        "zone_id": "string",
        "ts": "timestamp",
        **dict.fromkeys(("demand_mw", *frames.DEMAND_HISTORY_FEATURES), "double"),
    },
)
DAY_INDEX_LAYOUT = TableLayout(
    "demand_serving_days",
    {"zone_id": "string", "day": "int", "n_rows": "bigint"},
    ("zone_id", "day"),
    "day",
)
_DAY_KEYS = list(DAY_INDEX_LAYOUT.keys)


def maintain_features(
    workspace: Workspace, hours_folder: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored demand features with each micro-batch of hourly rows."""
    hourly_df = read_landing_stream(workspace.spark, hours_folder, "hourly_snapshot")
    demand_df = project(hourly_df, "zone_id", "ts", demand_mw=frames.VALID_DEMAND_EXPR)
    writer = demand_df.writeStream.foreachBatch(
        lambda batch_df, _: upsert_hourly_features(workspace, batch_df)
    )
    return start(writer, workspace, "demand_features", every)


def upsert_hourly_features(workspace: Workspace, batch_df: DataFrame) -> None:
    """Idempotently upsert hourly rows into the feature table and recompute the rows they affect."""
    feature_table = workspace.table(FEATURES_LAYOUT)
    index_table = workspace.table(DAY_INDEX_LAYOUT)
    required_days_df = _find_required_days(
        _add_day_column(batch_df), index_table.read()
    )
    metric_exprs = {
        "days": "collect_set(day)",
        "affected": "collect_set(IF(affected, day, NULL))",
    }
    with staged(required_days_df, **metric_exprs) as (days_df, metrics):
        series = Series.of_sizes(aggregate(days_df, ZONE, n_rows="sum(n_rows)"))
        stored_df = project(
            feature_table.read(metrics["days"]), *batch_df.columns, inserted="false"
        )
        merged_df = series.per_instant(
            _add_day_column(
                stored_df.unionByName(derive(batch_df, inserted="true"))
            ).join(days_df.drop("n_rows"), _DAY_KEYS),
            demand_mw="min_by(demand_mw, inserted)",
            inserted="min(inserted)",
            affected="max(affected)",
        )
        recomputed_df = frames.with_demand_history(merged_df, series).where("affected")
        result = feature_table.upsert_parts(
            recomputed_df,
            project(days_df.where("affected"), *ZONE, slice="day"),
            metrics["affected"],
        )
    # Update the index last: if an interruption leaves it stale, the replayed batch only reads more days than necessary.
    index_table.upsert(
        aggregate(
            _add_day_column(feature_table.written_by(result)),
            _DAY_KEYS,
            n_rows="count(*)",
        )
    )


def _add_day_column(df: DataFrame) -> DataFrame:
    return derive(df, day=epoch_day("ts"))


def _find_required_days(batch_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each zone's days within one feature window of a new row; ``affected`` days contain or follow one."""
    days_df = aggregate(
        project(batch_df, *_DAY_KEYS, n_arrived="1").unionByName(
            index_df, allowMissingColumns=True
        ),
        _DAY_KEYS,
        n_arrived="count(n_arrived)",
        n_rows="coalesce(max(n_rows), 0)",
    )
    asc_window, desc_window = (
        f"PARTITION BY zone_id ORDER BY day {order}" for order in ("ASC", "DESC")
    )
    days_df = derive(days_df, rows_through=f"sum(n_rows) OVER ({asc_window})")
    rows_since_expr = f"rows_through - n_rows - max(IF(n_arrived > 0, rows_through, NULL)) OVER ({asc_window})"
    rows_until_expr = f"min(IF(n_arrived > 0, rows_through - n_rows, NULL)) OVER ({desc_window}) - rows_through"
    window_size = frames.DEMAND_HISTORY_ROWS
    days_df = derive(
        days_df,
        affected=f"coalesce({rows_since_expr} < {window_size}, false)",
        precedes=f"{rows_until_expr} < {window_size}",
    )
    return project(
        days_df.where("affected OR precedes"),
        *_DAY_KEYS,
        "affected",
        n_rows="n_rows + n_arrived",
    )


def read_demand_features(workspace: Workspace) -> DataFrame:
    """Return the hourly rows that have all eight features."""
    return workspace.table(FEATURES_LAYOUT).read().where(frames.HAS_DEMAND_HISTORY)
