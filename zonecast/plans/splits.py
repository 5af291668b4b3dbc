"""Chronological train, validation and test splits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from zonecast.functions.clock import instant, add_hours
from zonecast.functions.expressions import derive, project
from zonecast.operators.series import Series
from zonecast.operators.windows import lead
from zonecast.plans.frames import DEMAND_HORIZON

TEST_ROWS_EXPR = "CAST(bround(series_rows / 5) AS BIGINT)"
VAL_ROWS = f"CAST(bround((series_rows - {TEST_ROWS_EXPR}) / 10) AS BIGINT)"


@dataclass(frozen=True)
class SplitCutoffs:
    """Inclusive end timestamps of the training and validation periods.

    Rows in the last ``embargo_hours`` before each cutoff are dropped. Setting this to the forecast
    horizon prevents label leakage across periods.
    """

    train_end: datetime = datetime(2025, 6, 30, 23, tzinfo=UTC)
    val_end: datetime = datetime(2025, 9, 30, 23, tzinfo=UTC)
    embargo_hours: int = 0

    def __post_init__(self):
        if self.val_end <= self.train_end:
            raise ValueError("the validation period must end after the training period")

    def split_name(self, ts: str = "ts") -> str:
        """Return SQL mapping ``ts`` to 'train', 'val' or 'test'. A cutoff itself belongs to the earlier split."""
        return (
            f"CASE WHEN {ts} <= {instant(self.train_end)} THEN 'train'"
            f" WHEN {ts} <= {instant(self.val_end)} THEN 'val' ELSE 'test' END"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``split_name`` and drop embargoed rows."""
        assigned_df = derive(df, split_name=self.split_name())
        if not self.embargo_hours:
            return assigned_df
        return assigned_df.where(
            f"split_name = {self.split_name(add_hours('ts', self.embargo_hours))}"
        )

    def training(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training period, excluding embargoed rows."""
        return df.where(
            f"ts <= {add_hours(instant(self.train_end), -self.embargo_hours)}"
        )

    def held_out(self, df: DataFrame) -> DataFrame:
        """Return the validation and test rows, with ``split_name``."""
        return self.assign(df.where(f"ts > {instant(self.train_end)}"))


DEFAULT_CUTOFFS = SplitCutoffs()


def assign_time_splits(
    hourly_df: DataFrame, series: Series, cutoffs: SplitCutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Assign each demand training row to a split, flagging it as ``embargoed`` if its label is in a later split.

    Excluding the flagged rows prevents data after a cutoff from leaking into the model.
    """
    labelled_df = series.derive(
        hourly_df,
        {
            "label": lead("demand_mw", DEMAND_HORIZON),
            "label_ts": lead("ts", DEMAND_HORIZON),
        },
    )
    return project(
        cutoffs.assign(labelled_df.where("label IS NOT NULL")),
        "zone_id",
        "ts",
        "split_name",
        "label_ts",
        embargoed=f"{cutoffs.split_name('label_ts')} != split_name",
    )


def assign_fraction_splits(df: DataFrame, series: Series) -> DataFrame:
    """Add ``row_no``, ``series_rows`` and ``split_name``.

    The last 20% of each series is 'test' and the last 10% of the remainder is 'val'; sizes are rounded
    half to even.
    """
    split_expr = (
        f"CASE WHEN row_no > series_rows - {TEST_ROWS_EXPR} THEN 'test'"
        f" WHEN row_no > series_rows - {TEST_ROWS_EXPR} - {VAL_ROWS} THEN 'val' ELSE 'train' END"
    )
    return derive(series.numbered(df), split_name=split_expr)
