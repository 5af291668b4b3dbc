"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import MissingInputError
from zonecast.operators.checks import fingerprint
from zonecast.operators.trees import TREES_SCHEMA
from zonecast.storage.folders import Folder

LOAD_MEASURES = ("demand_mw", "demand_forecast_mw", "price_per_mwh")
WEATHER_MEASURES = ("temp_c", "humidity", "wind_speed", "precipitation")
MEASURES = LOAD_MEASURES + WEATHER_MEASURES


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Build a DDL string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "zones": "zone_id string, region_name string, respondent string, weather_zone_id string",
    "feed_pages": "page_id bigint, feed string, feed_key string, fetched_at timestamp, body string",
    "price_quotes": (
        "zone_id string, fetched_at timestamp, quote_time string, location_id bigint, location_type string,"
        " lmp double, congestion double, loss double"
    ),
    "grid_load": f"zone_id string, ts timestamp, region_name string, {double_columns_ddl(LOAD_MEASURES)}, source_name string",
    "weather": f"zone_id string, ts timestamp, {double_columns_ddl(WEATHER_MEASURES)}",
    "ingestion_runs": (
        "run_id bigint, run_ts timestamp, workflow_name string, step_name string, status string,"
        " message string, error_text string"
    ),
    "snapshot_files": "file_name string, csv_text string",
    "hourly_snapshot": f"zone_id string, ts timestamp, {double_columns_ddl(MEASURES)}",
    "saved_models": (
        "model_id bigint, zone_id string, target_name string, saved_at timestamp, feature_names array<string>,"
        f" base_score double, best_iteration int, trees {TREES_SCHEMA}"
    ),
    "predictions": "zone_id string, target_name string, ts timestamp, y_true double, y_pred double",
    "bundles": "zone_id string, file_name string, modified_at timestamp, body string",
    "questions": "question_id bigint, zone_id string, asked_at timestamp, question string",
}

Tables = Mapping[str, DataFrame]
"""Input tables by name: a :class:`TableFolder`, or any dictionary of DataFrames."""


class TableFolder(Mapping[str, DataFrame]):
    """A folder that stores each table as a Parquet file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, str(path))

    def __getitem__(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        location = self._root / f"{name}.parquet"
        if not location.exists():
            raise MissingInputError(f"table {name} not found at {location.path}")
        return self._root.spark.read.schema(schema).parquet(location.path)

    def identity(self, name: str) -> str:
        """Fingerprint a table's file paths, sizes and modification times without opening the files."""
        reader = self._root.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return fingerprint(
            reader.load((self._root / f"{name}.parquet").path).drop("content")
        )

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and (self._root / f"{name}.parquet").exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return TableFolder(spark, data_dir)[name]
