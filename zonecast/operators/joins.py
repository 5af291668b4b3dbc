"""Joins that stay distributed when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from zonecast.functions.clock import epoch_hour
from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.operators.series import Series
from zonecast.operators.sizing import shuffle_partitions


def join_per_group(
    df: DataFrame,
    lookup_df: DataFrame,
    series: Series,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` many-to-one with ``lookup_df`` on ``keys``, which must include the series key.

    The join is salted for long series. This distributes their rows and lets adaptive query execution
    split them further, since no downstream step can rely on the join's partitioning.
    """

    def join_salted(long_df: DataFrame, lookup: DataFrame) -> DataFrame:
        n_salts = shuffle_partitions(df.sparkSession)
        salted = derive(
            long_df, _salt=f"pmod(hash({', '.join(df.columns)}), {n_salts})"
        )
        replicated = derive(lookup, _salt=f"explode(sequence(0, {n_salts - 1}))")
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    return series.by_length(
        lambda short_df, lookup: short_df.join(lookup, list(keys), how),
        join_salted,
        df,
        lookup_df,
    )


def as_of_join(events: DataFrame, states: DataFrame, series: Series) -> DataFrame:
    """Left-join each event to the latest state of its series at or before its ``ts``.

    ``states`` must be unique per series and ``ts``, and ``series`` must be computed from the union of
    both inputs. Events and states are merged in time order, so no candidate pairs are generated.
    """
    return series.by_length(
        partial(_as_of_join_sorted, series),
        partial(_as_of_join_bucketed, series),
        events,
        states,
    )


def _as_of_join_sorted(
    series: Series, events: DataFrame, states: DataFrame
) -> DataFrame:
    state_cols = [
        column for column in states.columns if column not in (*series.keys, "ts")
    ]
    timeline = events.unionByName(
        project(states, *series.keys, "ts", _state=struct_of(*state_cols)),
        allowMissingColumns=True,
    )
    window = f"PARTITION BY {', '.join(series.keys)} ORDER BY ts, _state IS NULL ROWS UNBOUNDED PRECEDING"
    forward_filled = derive(timeline, _current=f"last(_state, true) OVER ({window})")
    return forward_filled.where("_state IS NULL").select(*events.columns, "_current.*")


def _as_of_join_bucketed(
    series: Series, events: DataFrame, states: DataFrame
) -> DataFrame:
    """Match distinct timestamps in hourly buckets, then look up the states with equi-joins."""
    keys = series.keys
    events = series.stored(events)
    states = series.stored(states)
    timestamps = aggregate(
        events.select(*keys, "ts").unionByName(
            project(states, *keys, "ts", _state_ts="ts"), allowMissingColumns=True
        ),
        [*keys, "ts"],
        _state_ts="max(_state_ts)",
    )
    timestamps = derive(timestamps, _hour=epoch_hour("ts"))
    partition_by = f"PARTITION BY {', '.join(keys)}"
    prior_hours_window = f"{partition_by} ORDER BY _hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_states = project(
        aggregate(timestamps, [*keys, "_hour"], _last="max(_state_ts)"),
        *keys,
        "_hour",
        _carried=f"max(_last) OVER ({prior_hours_window})",
    )
    matches = project(
        timestamps.join(prior_states, [*keys, "_hour"]),
        *keys,
        "ts",
        _state_ts=f"coalesce(max(_state_ts) OVER ({partition_by}, _hour ORDER BY ts), _carried)",
    )
    return (
        events.join(matches, [*keys, "ts"], "left")
        .join(states.withColumnRenamed("ts", "_state_ts"), [*keys, "_state_ts"], "left")
        .drop("_state_ts")
    )
