"""Upsert by key with per-column merge rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, project, struct_of

OUTCOME_COL = "outcome"

MergeRule = Callable[[str, str], str]
"""Builds the SQL that merges a column's stored and incoming values; the stored value is null for new keys."""


def overwrite(stored: str, incoming: str) -> str:
    """Use the incoming value, even if it is null."""
    return incoming


def keep_known(stored: str, incoming: str) -> str:
    """Use the incoming value if it is not null, otherwise keep the stored value."""
    return f"coalesce({incoming}, {stored})"


def greatest(stored: str, incoming: str) -> str:
    """Use the greater of the two values."""
    return f"greatest({stored}, {incoming})"


def least(stored: str, incoming: str) -> str:
    """Use the smaller of the two values."""
    return f"least({stored}, {incoming})"


def add(stored: str, incoming: str) -> str:
    """Sum the two values, ignoring nulls."""
    return f"coalesce({stored} + {incoming}, {stored}, {incoming})"


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, MergeRule] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``stored``, which must be unique by key.

    Batch columns overwrite stored columns unless ``rules`` specifies otherwise. Columns missing from
    the batch keep their stored value, and are null for new keys. ``outcome`` is 'inserted' for a new
    key, 'merged' for a key on both sides, and 'kept' for a key that is not in the batch.
    If the batch has duplicate keys, each row after the first is marked 'repeated'; a result
    containing such rows must not be written.
    Rules can reference other columns through the ``stored`` and ``incoming`` aliases.
    """
    # The row_number window reuses the shuffle and sort that the join already requires.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {keys[-1]})"
    )
    incoming = project(batch, "*", _incoming="true", _number=row_number_expr).alias(
        "incoming"
    )
    joined = (
        project(stored, "*", _stored="true")
        .alias("stored")
        .join(incoming, list(keys), "full")
    )

    def build_merge_expr(column: str) -> str:
        if column in keys:
            return column
        if column not in batch.columns:
            return f"stored.{column}"
        rule = (rules or {}).get(column, overwrite)
        return f"IF(_incoming, {rule(f'stored.{column}', f'incoming.{column}')}, stored.{column})"

    outcome = """CASE WHEN _number > 1 THEN 'repeated' WHEN _stored IS NULL THEN 'inserted'
        WHEN _incoming THEN 'merged' ELSE 'kept' END"""
    return project(
        joined,
        **{column: build_merge_expr(column) for column in stored.columns},
        **{OUTCOME_COL: outcome},
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``order_by`` and ``value_cols`` from the row that sorts last per key, using map-side aggregation."""
    return aggregate(
        df, keys, _last=f"max({struct_of(*order_by, *value_cols)})"
    ).select(*keys, "_last.*")
