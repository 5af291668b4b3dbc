"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.functions.expressions import derive


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for groups that are known to be small."""
    return derive(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        },
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col`` if given.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so groups
    may be of any size.
    """
    row_number_col = rank_col or "_rank"
    return (
        with_row_number(df, keys, order_by, row_number_col)
        .where(f"{row_number_col} <= {k}")
        .drop("_rank")
    )


def latest_rows(df: DataFrame, k: int) -> DataFrame:
    """Return the latest ``k`` rows for each zone."""
    return top_k_per_group(df, ["zone_id"], "ts DESC", k)
