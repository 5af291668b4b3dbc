"""Write the training and feature frames, and report how many rows each one drops."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Observation

from zonecast.functions.clock import format_iso_timestamp
from zonecast.functions.expressions import aliased_columns
from zonecast.operators.checks import require_columns
from zonecast.operators.series import Series
from zonecast.parallel import run_concurrently
from zonecast.plans import frames as plans
from zonecast.plans.frames import History, ModelFrames
from zonecast.plans.history_quality import profile_prices
from zonecast.storage.workspace import Workspace


class StoredFrames:
    """The frames of a :class:`~zonecast.plans.frames.History`, loaded from the output of earlier jobs.

    Accessing a frame that has not been written raises :class:`~zonecast.errors.MissingInputError`.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace

    def _load(self, name: str) -> DataFrame:
        return self._workspace.load(f"frames/{name}").rows

    demand_training = property(lambda self: self._load("demand_training"))
    calendar = property(lambda self: self._load("calendar"))
    demand_model = property(lambda self: self._load("demand_model"))
    price_training = property(lambda self: self._load("price_training"))
    price_model = property(lambda self: self._load("price_model"))

    @cached_property
    def series(self) -> Series:
        """The series spec of the demand training frame, from which all other frames are derived."""
        return Series.of(self.demand_training)

    @property
    def zone_ids(self) -> DataFrame:
        """All zone IDs in the snapshot, including zones whose rows were all dropped."""
        return self._load("zone_ids")

    @property
    def model_frames(self) -> ModelFrames:
        """The demand and price model frames."""
        return ModelFrames(self.demand_model, self.price_model, self.series)


Frames = History | StoredFrames
"""Input frames for a job, either computed on the fly or loaded from storage."""


def write_demand_training(workspace: Workspace, history: History) -> DataFrame:
    """Write the day-ahead demand training frame as Parquet and CSV."""
    training_df = _write_frame(
        workspace,
        "demand_training",
        plans.demand_training_frame,
        history.hours,
        history.series,
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.save("frames/demand_training_csv", training_df, "csv"),
        lambda: workspace.save("frames/zone_ids", history.zone_ids),
    )
    return training_df


def write_calendar_features(workspace: Workspace, frames: Frames) -> DataFrame:
    """Write the demand training frame's cyclical calendar features."""
    return _write_frame(
        workspace,
        "calendar",
        lambda df, _: plans.calendar_frame(df),
        frames.demand_training,
        frames.series,
    )


def write_demand_features(workspace: Workspace, frames: Frames) -> DataFrame:
    """Write the demand model frame: calendar features, lags and rolling statistics."""
    return _write_frame(
        workspace,
        "demand_model",
        plans.demand_model_frame,
        frames.calendar,
        frames.series,
    )


def write_price_training(workspace: Workspace, frames: Frames) -> DataFrame:
    """Write the next-hour price training frame."""
    return _write_frame(
        workspace,
        "price_training",
        plans.price_training_frame,
        frames.demand_training,
        frames.series,
    )


def write_price_features(workspace: Workspace, frames: Frames) -> DataFrame:
    """Write the price model frame: price lags, means and deviations, plus demand and weather features."""
    return _write_frame(
        workspace,
        "price_model",
        plans.price_model_frame,
        frames.price_training,
        frames.series,
    )


def validate_prices(workspace: Workspace, frames: Frames) -> DataFrame:
    """Report each zone's price distribution, gaps and spikes, and the rows a next-hour target would drop."""
    require_columns(
        frames.demand_training,
        ["zone_id", "ts", "price_per_mwh"],
        "the demand training frame",
    )
    return workspace.report(
        "price_validation", profile_prices(frames.demand_training, frames.series), "csv"
    ).rows


def _write_frame(
    workspace: Workspace,
    name: str,
    transform: Callable[[DataFrame, Series], DataFrame],
    source_df: DataFrame,
    series: Series,
) -> DataFrame:
    """Build and overwrite a frame, and report its input and output row counts, time range and null counts."""
    # An Observation counts source rows without an extra scan. However, it would interfere with splitting
    # long series, and Spark may prune it along with a plan branch that turns out to be empty.
    observation = None if series.too_long else Observation()
    result_df = transform(
        (
            source_df.observe(observation, *aliased_columns(rows="count(*)"))
            if observation
            else source_df
        ),
        series,
    )
    output = workspace.save(
        f"frames/{name}",
        result_df,
        first_ts=format_iso_timestamp("min(ts)"),
        last_ts=format_iso_timestamp("max(ts)"),
        **{
            f"null_{column}": f"count(*) - count({column})"
            for column in result_df.columns
        },
    )
    rows_after = output.figures["rows_written"]
    rows_before = (
        observation.get["rows"] if observation and rows_after else source_df.count()
    )
    counts = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "rows_dropped": rows_before - rows_after,
    }
    workspace.report_figures(f"frames/{name}", counts | output.figures)
    return output.rows
