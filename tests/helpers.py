"""Helpers for building small test inputs and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.sources.tables import SCHEMAS


def utc_time(text, hours=0):
    """Parse an ISO timestamp and add ``hours``, giving a naive UTC datetime like those from :func:`records`."""
    return datetime.fromisoformat(text) + timedelta(hours=hours)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows))


def pandas_to_records(pdf):
    """Convert a pandas DataFrame to a list of dicts, with None for missing values."""
    return pa.Table.from_pandas(pdf, preserve_index=False).to_pylist()


def to_pandas(rows):
    """Convert a Spark DataFrame or dicts to a pandas DataFrame sorted by zone and timestamp."""
    return pd.DataFrame(records(rows)).sort_values(["zone_id", "ts"], ignore_index=True)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def records(rows):
    """Collect a DataFrame or Arrow table as dicts in deterministic order, with naive UTC timestamps."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(
            _normalize_value,
            table.to_pylist() if isinstance(table, pa.Table) else table,
        ),
        key=_sort_key,
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in deterministic order."""
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return records(pa.table(connection.sql(sql)))


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fit_reference_ridge(features, labels):
    """Fit closed-form ridge regression on a pandas DataFrame and return a prediction function."""
    varying_cols = features.columns[features.std(ddof=0) >= 1e-9]
    means = features[varying_cols].mean()
    stds = features[varying_cols].std(ddof=0)
    scaled = ((features[varying_cols] - means) / stds).values
    weights = np.linalg.solve(
        scaled.T @ scaled + np.eye(len(varying_cols)),
        scaled.T @ (labels - labels.mean()),
    )
    return (
        lambda pdf: labels.mean()
        + ((pdf[varying_cols] - means) / stds).values @ weights
    )


def stop(*_, **__):
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError("stopped")


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing doubles with a relative and absolute tolerance."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\ninstead of\n{expected_row}"


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(field) for name, field in value.items()}
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    fields = sorted(row.items())
    exact_fields = [
        (name, value)
        for name, value in fields
        if not isinstance(value, float | list | dict | None)
    ]
    return exact_fields, [
        (name, round(value, 4)) for name, value in fields if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
