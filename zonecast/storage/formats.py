"""Readers and writers with matching options, so data round-trips unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.functions.clock import ISO_FORMAT
from zonecast.functions.expressions import aliased_columns

_UTC_TIMESTAMP_OPTIONS = {"timeZone": "UTC", "timestampFormat": ISO_FORMAT}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_UTC_TIMESTAMP_OPTIONS, "ignoreNullFields": False},
    "csv": {
        **_UTC_TIMESTAMP_OPTIONS,
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Keeps every file small enough to be read back or checksummed by one task.
        "maxRecordsPerFile": 1_000_000,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": _UTC_TIMESTAMP_OPTIONS,
    "csv": {
        **_UTC_TIMESTAMP_OPTIONS,
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "mode": "FAILFAST",
        # Read unquoted empty fields as null, but preserve quoted empty strings.
        "nullValue": "\0",
    },
}


def write_rows(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **figures: str,
) -> dict[str, Any]:
    """Write ``rows`` to a new folder and return the aggregate metrics in ``figures``, computed in the same pass."""
    observation = Observation()
    observed_df = (
        rows.observe(observation, *aliased_columns(**figures)) if figures else rows
    )
    observed_df.write.save(
        path, file_format, partitionBy=list(partition_by), **_WRITE_OPTIONS[file_format]
    )
    return observation.get if figures else {}


def read_rows(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read folders with an explicit schema. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            spark.range(0)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
            .limit(0)
        )
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(list(paths))
    )
