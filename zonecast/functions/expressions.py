"""Apply named SQL expressions to a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per expression."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` followed by the named expressions."""
    return rows.selectExpr(
        *columns, *(f"{sql} AS `{name}`" for name, sql in expressions.items())
    )


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*aliased_columns(**aggregates))


def prevent_inlining(sql: str) -> str:
    """Prevent an expensive expression from being inlined into every filter that uses its column.

    Catalyst inlines a derived column into the predicates it pushes down, but does not push
    them through a generator.
    """
    return f"explode(array({sql}))"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array_of(elements: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(elements)})"


def struct_of(*columns: str, **fields: str) -> str:
    """Build a struct of ``columns`` under their own names, followed by the named expressions."""
    field_exprs = {**{column: column for column in columns}, **fields}
    return f"named_struct({', '.join(f'{text(name)}, {sql}' for name, sql in field_exprs.items())})"


def explode_structs(*structs: str) -> str:
    """Build a generator that explodes each input row into one row per struct."""
    return f"inline({array_of(structs)})"
