"""Skew-aware partitioning and window operations for a panel of time series.

Series sizes are computed once. Short series, which fit in one task, are partitioned by key so that a
chain of windows shares a single shuffle and sort. Long series are split into blocks of whole days.
Each block is padded with the neighbouring days its window frames need, and the overlap is dropped
afterwards, so both paths produce the same rows. The task count scales with the row count, so memory
per task does not grow with the panel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonecast.functions.clock import epoch_day
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.sizing import (
    max_group_rows,
    shuffle_partitions,
    required_task_count,
)
from zonecast.operators.windows import WindowStep, lag
from zonecast.storage.scratch import materialize

ZONE = ("zone_id",)

# Above this many long series, their keys are no longer listed and all series are treated as long.
MAX_LISTED_SERIES = 10_000
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Series:
    """The key columns of a panel ordered by ``ts``, and a SQL predicate matching its long series, if any.

    ``tasks`` is set when the panel needs more tasks than the session default.
    """

    keys: tuple[str, ...] = ZONE
    too_long: str | None = None
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str] = ZONE) -> Series:
        """Build a spec by counting ``rows``. It is also valid for any derived DataFrame that adds no rows."""
        return cls.of_sizes(aggregate(rows, keys, n_rows="count(*)"), keys)

    @classmethod
    def of_sizes(cls, sizes: DataFrame, keys: Sequence[str] = ZONE) -> Series:
        """Build a spec from precomputed ``n_rows`` per series."""
        spark = sizes.sparkSession
        flagged = derive(
            sizes,
            _long=f"IF(n_rows > {max_group_rows(spark)}, {_key_hash_sql(keys)}, NULL)",
        )
        # All short series aggregate into one row with a null key, which sorts first.
        totals = (
            aggregate(flagged, ["_long"], n_rows="sum(n_rows)")
            .orderBy("_long")
            .take(MAX_LISTED_SERIES + 2)
        )
        predicate = _key_hash_predicate(
            keys, [key_hash for key_hash, _ in totals if key_hash is not None]
        )
        return cls(
            tuple(keys),
            predicate,
            required_task_count(spark, sum(n_rows for _, n_rows in totals)),
        )

    @classmethod
    def listing(cls, long_series: DataFrame, keys: Sequence[str] = ZONE) -> Series:
        """Build a spec from the keys of series already known to be long."""
        hash_rows = long_series.selectExpr(_key_hash_sql(keys)).take(
            MAX_LISTED_SERIES + 1
        )
        return cls(
            tuple(keys), _key_hash_predicate(keys, [row[0] for row in hash_rows])
        )

    @classmethod
    def of_distinct(
        cls, rows: DataFrame, keys: Sequence[str] = ZONE
    ) -> tuple[DataFrame, Series]:
        """Return the :meth:`distinct` rows and their spec. A series that fits after deduplication is not split."""
        series = cls.of(rows, keys)
        if series.too_long:
            rows = series.by_length(
                lambda short_df: short_df, series._drop_repeats, rows
            )
            series = cls.of(rows.where(series.too_long), keys)
        return series.distinct(rows), series

    def by_length(
        self,
        short_fn: Callable[..., DataFrame],
        long_fn: Callable[..., DataFrame],
        *inputs: DataFrame,
    ) -> DataFrame:
        """Apply ``short_fn`` to the series that fit in one task and ``long_fn`` to the rest, and union the results.

        When these calls are chained, Catalyst sees that the two predicates are mutually exclusive
        and keeps the short series in a single branch of the plan.
        """
        if not self.too_long:
            return short_fn(*inputs)
        short_df = short_fn(*(df.where(f"NOT ({self.too_long})") for df in inputs))
        return short_df.unionByName(
            long_fn(*(df.where(self.too_long) for df in inputs))
        )

    def stored(self, long_df: DataFrame) -> DataFrame:
        """Materialize long-series rows, reapplying the predicate so that Catalyst retains the constraint."""
        return materialize(long_df).where(self.too_long)

    def spread(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition a large panel into ``tasks`` partitions by the series key and ``extra_keys``.

        Spark skips the shuffle if the rows are already partitioned that way.
        """
        return (
            rows.repartition(self.tasks, *self.keys, *extra_keys)
            if self.tasks
            else rows
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by series key if every series fits in one task, so that later steps need no shuffle."""
        if self.too_long:
            return rows
        return self.spread(rows) if self.tasks else rows.repartition(*self.keys)

    def per_instant(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Compute the named aggregates per series and timestamp, partitioned for downstream windows."""
        partitioned = self.spread(rows, "ts") if self.too_long else self.gather(rows)
        return aggregate(partitioned, [*self.keys, "ts"], **aggregates)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by series and timestamp, assuming that duplicate rows are identical."""

        def deduplicate_sorted(short_df: DataFrame) -> DataFrame:
            # Reuse the sort that downstream windows need anyway.
            lagged = _apply_window_steps(
                self.spread(short_df), self.keys, [{"_previous": lag("ts")}]
            )
            return lagged.where("NOT ts <=> _previous").drop("_previous")

        return self.by_length(deduplicate_sorted, self._drop_repeats, rows)

    def derive(self, rows: DataFrame, *steps: WindowStep) -> DataFrame:
        """Add window features to rows that are unique per series and timestamp.

        A step may reference columns from earlier steps. Columns with a leading underscore are
        intermediate and are dropped from the result.
        """

        def derive_in_blocks(long_df: DataFrame) -> DataFrame:
            lookback = sum(
                max(feature.before for feature in step.values()) for step in steps
            )
            lookahead = sum(
                max(feature.after for feature in step.values()) for step in steps
            )
            blocks = _apply_window_steps(
                self._overlapping_blocks(long_df, lookback, lookahead),
                (*self.keys, "_block"),
                steps,
            )
            return blocks.where("_block = _home").drop("_block", "_home")

        derived = self.by_length(
            lambda short_df: _apply_window_steps(
                self.spread(short_df), self.keys, steps
            ),
            derive_in_blocks,
            rows,
        )
        return derived.drop(
            *(name for step in steps for name in step if name.startswith("_"))
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``row_no``, the 1-based row number in time order, and ``series_rows``, the series' row count."""
        partition_by = f"PARTITION BY {', '.join(self.keys)}"

        def number_directly(short_df: DataFrame) -> DataFrame:
            unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            row_no = f"CAST(row_number() OVER ({partition_by} ORDER BY ts) AS BIGINT)"
            series_rows = (
                f"count(*) OVER ({partition_by} ORDER BY ts {unbounded_frame})"
            )
            return derive(self.spread(short_df), row_no=row_no, series_rows=series_rows)

        def number_by_day(long_df: DataFrame) -> DataFrame:
            row_no = (
                f"_rows_before + row_number() OVER ({partition_by}, _day ORDER BY ts)"
            )
            return project(
                self._located(long_df),
                *rows.columns,
                row_no=row_no,
                series_rows="_series_rows",
            )

        return self.by_length(number_directly, number_by_day, rows)

    def blocks(self, long_df: DataFrame) -> DataFrame:
        """Add ``_block``, which splits long series into blocks that each fit in one task."""
        return self._overlapping_blocks(long_df, 0, 0).drop("_home")

    def _drop_repeats(self, rows: DataFrame) -> DataFrame:
        return self.spread(rows, "ts").dropDuplicates([*self.keys, "ts"])

    def _located(self, rows: DataFrame) -> DataFrame:
        """Add each day's row offset within its series, computed from daily row counts."""
        binned = derive(
            self.stored(rows), _day=f"coalesce({epoch_day('ts')}, {-(2**31)})"
        )
        partition_by = f"PARTITION BY {', '.join(self.keys)}"
        daily_counts = derive(
            aggregate(binned, [*self.keys, "_day"], _day_rows="count(*)"),
            _rows_before=f"sum(_day_rows) OVER ({partition_by} ORDER BY _day) - _day_rows",
            _series_rows=f"sum(_day_rows) OVER ({partition_by})",
            _fullest_day=f"max(_day_rows) OVER ({partition_by})",
        )
        # A left join stops Spark from broadcasting the rows and streaming the few daily counts through one task.
        return binned.join(daily_counts, [*self.keys, "_day"], "left")

    def _overlapping_blocks(
        self, rows: DataFrame, lookback: int, lookahead: int
    ) -> DataFrame:
        """Replicate each row to every block that may need it; ``_home`` is the block where its day starts."""
        block_size = max(1, max_group_rows(rows.sparkSession) // _BLOCKS_PER_TASK)
        owner_block = f"_rows_before DIV {block_size}"
        # A block's last day may extend past its nominal end by up to one day of rows.
        first = (
            f"greatest(_rows_before - _fullest_day - {lookahead}, 0) DIV {block_size}"
            if lookahead
            else owner_block
        )
        last = (
            f"(_rows_before + _day_rows + {lookback} - 1) DIV {block_size}"
            if lookback
            else owner_block
        )
        replicated = project(
            self._located(rows),
            *rows.columns,
            _home=owner_block,
            _block=f"explode(sequence({first}, {last}))",
        )
        # An explicit partition count stops adaptive query execution from coalescing the blocks by byte size.
        return replicated.repartition(
            max(self.tasks or 0, shuffle_partitions(rows.sparkSession)),
            *self.keys,
            "_block",
        )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _key_hash_predicate(keys: Sequence[str], key_hashes: Sequence[int]) -> str | None:
    if len(key_hashes) > MAX_LISTED_SERIES:
        return "true"
    return (
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in key_hashes)})"
        if key_hashes
        else None
    )


def _apply_window_steps(
    rows: DataFrame, partition_keys: Sequence[str], steps: Sequence[WindowStep]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY ts"
    for step in steps:
        rows = derive(
            rows, **{name: feature.sql(window) for name, feature in step.items()}
        )
    return rows
