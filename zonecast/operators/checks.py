"""Data quality checks that fail a job early on input that would invalidate its results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import aggregate
from zonecast.operators.sizing import find_oversized_groups


def require_columns(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataQualityError`` if any of ``columns`` is missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise DataQualityError(f"{dataset_name} lacks the columns {', '.join(missing)}")


def require_non_null(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataQualityError`` if any of ``columns`` is missing or contains nulls."""
    require_columns(df, columns, dataset_name)
    invalid_df = df.where(" OR ".join(f"{column} IS NULL" for column in columns))
    if not invalid_df.isEmpty():
        null_counts = aggregate(
            invalid_df,
            [],
            **{column: f"count_if({column} IS NULL)" for column in columns},
        ).first()
        summary = ", ".join(
            f"{null_counts[column]} in {column}"
            for column in columns
            if null_counts[column]
        )
        raise DataQualityError(f"{dataset_name} has null values: {summary}")


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataQualityError`` if there are duplicate keys."""
    duplicate_key = find_oversized_groups(df, keys, 1).first()
    if duplicate_key is not None:
        raise DataQualityError(
            f"{dataset_name} has more than one row for {duplicate_key.asDict()}"
        )


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the row values that is independent of row order and file layout."""
    hash_expr = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in df.columns)})"
    )
    return str(
        aggregate(df, [], total=f"sum(CAST({hash_expr} AS DECIMAL(28, 0)))").first()[0]
    )
