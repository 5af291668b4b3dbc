"""Helpers to read landing folders as streams and start queries checkpointed in the workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast.sources.tables import SCHEMAS
from zonecast.storage.workspace import Workspace

# By default Spark silently skips files that are over a week older than the newest, such as a copied-in backfill.
_MAX_FILE_AGE = "365000d"
MAX_BATCH_BYTES = "spark.zonecast.maxBatchBytes"


def read_landing_stream(
    spark: SparkSession, folder: str, table_name: str, in_order: bool = False
) -> DataFrame:
    """Stream Parquet files of any age recursively from ``folder``, using the declared schema of ``table_name``.

    A backlog is processed in size-limited micro-batches, which can split a delivery at arbitrary files. Jobs
    that rely on delivery order set ``in_order`` to read all available files in a single micro-batch instead.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    if not in_order:
        options["maxBytesPerTrigger"] = spark.conf.get(MAX_BATCH_BYTES, str(64 << 30))
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(str(folder))
    )


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as '10 minutes', or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", (workspace.root / "streams" / name).path)
        .trigger(**trigger)
        .start()
    )
