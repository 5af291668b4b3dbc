"""Catalog tables that can be queried by name in SQL, bucketed and sorted by key.

Two tables with the same key and bucket count can be joined without a shuffle. The data files are a
versioned workspace output, registered in the session catalog as an external table.
Republishing writes a complete new version and then updates the table location.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonecast.errors import WriteConflictError
from zonecast.functions.expressions import text
from zonecast.storage.folders import Folder
from zonecast.storage.workspace import Output, Workspace

_LAYOUT_PROPERTY = "zonecast.layout"


def publish_table(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
) -> Output:
    """Create or fully replace the table ``name``, which may be database-qualified."""
    spark = workspace.spark
    staging_table = f"{_validate_table_name(name)}_{uuid.uuid4().hex}"

    def write_bucketed(folder: Folder) -> dict:
        # Bucketed writes require a table. Using one task per bucket yields a single sorted file for each.
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(staging_table, "parquet", path=folder.absolute())
        try:
            metrics = {
                "rows_written": spark.table(staging_table).count(),
                "keys": list(keys),
                "buckets": num_buckets,
            }
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
        return {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "figures": metrics,
        }

    output = workspace.save_by(f"tables/{name}", write_bucketed)
    register_table(workspace, name)
    return output


def register_table(workspace: Workspace, name: str) -> None:
    """Register the current version of a published table in the session catalog.

    Without a metastore, call this once per session. A table with the same name created elsewhere is never replaced.
    """
    spark = workspace.spark
    output = workspace.load(f"tables/{_validate_table_name(name)}")
    keys = ", ".join(output.figures["keys"])
    location = text(output.version.folder.absolute())
    layout_ddl = (
        f"({output.rows.schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {output.figures['buckets']} BUCKETS"
    )
    if spark.catalog.tableExists(name):
        existing_ddl = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _LAYOUT_PROPERTY
        )
        if existing_ddl is None or spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise WriteConflictError(f"the catalog has another table called {name}")
        if existing_ddl == layout_ddl:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} {layout_ddl} LOCATION {location} TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {text(layout_ddl)})"
    )


def _validate_table_name(name: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
        raise ValueError(f"{name} is no plain table name")
    return name
