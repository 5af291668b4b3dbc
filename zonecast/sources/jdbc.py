"""Read an hourly table or view over JDBC, for example from an existing PostgreSQL database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table: str,
    first_day: date,
    last_day: date,
    time_column: str = "timestamp",
    max_connections: int = 32,
) -> dict[str, str]:
    """Build JDBC options that partition the read into time ranges of at least a day, one per connection.

    The dates only determine the partition boundaries; rows outside the range are still read.
    """
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": time_column,
        "lowerBound": f"{first_day} 00:00:00",
        "upperBound": f"{last_day} 23:59:59",
        "numPartitions": str(min(max_connections, (last_day - first_day).days + 1)),
        "fetchsize": "10000",
    }


def read_hourly_table(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read the table described by :func:`jdbc_options` and rename its columns to this library's conventions."""
    column_mapping = {
        options["partitionColumn"]: "ts",
        "region": "region_name",
        "source": "source_name",
    }
    return (
        spark.read.format("jdbc")
        .options(**options)
        .load()
        .withColumnsRenamed(column_mapping)
    )
