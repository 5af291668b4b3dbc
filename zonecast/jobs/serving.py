"""Incremental state for hourly live runs, so each run's cost scales with new data rather than stored history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import as_utc, datetime_to_epoch_day, instant
from zonecast.functions.expressions import aggregate, derive
from zonecast.jobs.ingest import GRID_LOAD_LAYOUT, WEATHER_LAYOUT
from zonecast.operators.checks import fingerprint
from zonecast.operators.series import ZONE, Series
from zonecast.operators.sizing import max_group_rows
from zonecast.plans import hourly, insights, serving
from zonecast.plans.frames import History, ModelFrames, nullify_invalid_values
from zonecast.plans.serving import DAY, DAY_COUNT_AGGS, HOUR
from zonecast.plans.targets import DEMAND, PRICE
from zonecast.storage.keyed_table import TableLayout
from zonecast.storage.scratch import staged
from zonecast.storage.versions import VersionStore
from zonecast.storage.workspace import Workspace

THRESHOLDS_PATH = "tables/thresholds"
FEATURES_LAYOUT = TableLayout(
    "serving_features",
    {
        "zone_id": "string",
        "ts": "timestamp",
        **dict.fromkeys(PRICE.task.features + DEMAND.task.features, "double"),
        "is_weekend": "int",
        # The version of this table that was current when the row's measurements last changed.
        "changed_after": "int",
    },
)
DAYS_LAYOUT = TableLayout(
    "serving_days",
    {"zone_id": "string", "day": "int", **dict.fromkeys(DAY_COUNT_AGGS, "bigint")},
    tuple(DAY),
    "day",
)


def get_or_compute_thresholds(workspace: Workspace, history: History) -> DataFrame:
    """Return thresholds for zones with enough history, recomputing them only if the snapshot has changed."""
    cached = workspace.find(THRESHOLDS_PATH)
    if cached is None or cached.figures["snapshot"] != history.identity:
        thresholds_df = insights.frame_thresholds(history.model_frames)
        cached = workspace.save(
            THRESHOLDS_PATH, thresholds_df, facts={"snapshot": history.identity}
        )
    return cached.rows.where("enough_history")


class ServingStore:
    """Hourly feature store for both models, built from the stored load and weather tables.

    A refresh compares only the days that were rewritten in those tables, or became due, since the last
    refresh. It is committed once its state is recorded; the next refresh recovers from an interrupted one.
    """

    def __init__(self, workspace: Workspace):
        self._spark = workspace.spark
        self._load = workspace.table(GRID_LOAD_LAYOUT)
        self._weather = workspace.table(WEATHER_LAYOUT)
        self._features = workspace.table(FEATURES_LAYOUT)
        self._days = workspace.table(DAYS_LAYOUT)
        self._states = VersionStore(workspace.root / "runs" / FEATURES_LAYOUT.name)

    @property
    def version(self) -> int:
        """The current feature table version, for use with :meth:`changes_since`."""
        return self._features.version()

    @property
    def zone_ids(self) -> DataFrame:
        """The zones with at least one hourly row."""
        return self._days.read().select("zone_id").distinct()

    def refresh(self, zones_df: DataFrame, as_of: datetime) -> int:
        """Process all hours through ``as_of`` and return the number of rows whose features were recomputed."""
        checkpoint = self._states.current()
        as_of_iso = as_utc(as_of).isoformat()
        prev_state = (
            checkpoint.manifest
            if checkpoint
            else {"zones": None, "features": 0, "due": as_of_iso}
        )
        # Record the watermark first, so anything written by an interrupted refresh is checked again.
        watermark = max(prev_state["due"], as_of_iso, key=as_utc)
        self._record(prev_state | {"due": watermark})
        new_state = {
            "zones": fingerprint(zones_df.select("zone_id", "weather_zone_id")),
            "load": self._load.version(),
            "weather": self._weather.version(),
            "through": watermark,
            "due": watermark,
        }

        days = {
            day
            for day in self._load.slices()
            if day <= datetime_to_epoch_day(watermark)
        }
        if new_state["zones"] == prev_state["zones"]:
            rewritten_days = {
                *self._load.slices(after=prev_state["load"]),
                *self._weather.slices(after=prev_state["weather"]),
            }
            days = {
                day
                for day in days
                if day in rewritten_days
                or day >= datetime_to_epoch_day(prev_state["through"])
            }
        load_df = self._load.read(days).where(f"ts <= {instant(watermark)}")
        current_df = nullify_invalid_values(
            hourly.build_base_frame(load_df, self._weather.read(days), zones_df)
        )
        committed_df = self._features.read(days).where(
            f"changed_after < {prev_state['features']}"
        )
        with staged(
            serving.changed_hours(current_df, committed_df), size="count(*)"
        ) as (changed_df, stats):
            rebuilt_count = (
                self._rebuild(derive(changed_df, changed_after=str(self.version)))
                if stats["size"]
                else 0
            )
        self._record(new_state | {"features": self.version})
        return rebuilt_count

    def changes_since(self, version: int) -> DataFrame:
        """Count the hours inserted or updated since ``version`` as ``changed_hours`` per zone, omitting unchanged zones."""
        rewritten_df = self._features.read(self._features.slices(after=version))
        return aggregate(
            rewritten_df.where(f"changed_after >= {version}"),
            ZONE,
            changed_hours="count(*)",
        )

    def latest_frames(
        self, as_of: datetime, zone_ids: DataFrame | None = None
    ) -> ModelFrames:
        """Return the few days of complete rows needed to forecast at ``as_of``, optionally limited to ``zone_ids``."""
        day_counts_df = self._days.read()
        if zone_ids is not None:
            day_counts_df = day_counts_df.join(zone_ids, "zone_id", "left_semi")
        scoring_days_df = serving.days_to_score(
            day_counts_df, datetime_to_epoch_day(as_of)
        )
        days = [day for (day,) in scoring_days_df.select("day").distinct().collect()]
        hourly_df = serving.with_utc_day(
            self._features.read(days).where(f"ts <= {instant(as_of)}")
        )
        return serving.filter_complete_rows(
            hourly_df.join(scoring_days_df, DAY, "left_semi"), Series()
        )

    def _rebuild(self, changed_df: DataFrame) -> int:
        required_days_df = serving.days_to_rebuild(changed_df, self._days.read())
        day_aggs = {
            "read": "collect_set(day)",
            "written": "collect_set(IF(affected, day, NULL))",
        }
        with staged(required_days_df, **day_aggs, size="sum(most_rows)") as (
            days_df,
            stats,
        ):
            zone_sizes_df = aggregate(days_df, ZONE, n_rows="sum(most_rows)")
            series = Series.listing(
                zone_sizes_df.where(f"n_rows > {max_group_rows(self._spark)}")
            )
            unchanged_df = (
                self._features.read(stats["read"])
                .select(*changed_df.columns)
                .join(changed_df, HOUR, "left_anti")
            )
            hourly_df = serving.with_utc_day(unchanged_df.unionByName(changed_df)).join(
                days_df, DAY
            )
            rebuilt_df = (
                serving.with_features(hourly_df, series)
                .where("affected")
                .select(*FEATURES_LAYOUT.columns)
            )
            upsert_result = self._features.upsert_measured(
                rebuilt_df, stats["written"], stats["size"]
            )
        day_counts_df = aggregate(
            serving.with_utc_day(self._features.written_by(upsert_result)),
            DAY,
            **DAY_COUNT_AGGS,
        )
        self._days.upsert_measured(
            day_counts_df, stats["written"], upsert_result.attempted // 24
        )
        return upsert_result.attempted

    def _record(self, state: dict) -> None:
        self._states.publish(self._states.next_number(), state)
