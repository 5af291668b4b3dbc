"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import MissingInputError
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="zonecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path under the checkpoint root."""
    return Folder(spark, get_checkpoint_root(spark)) / f"zonecast-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def staged(
    rows: DataFrame, /, **figures: str
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Stage ``rows`` in a temporary folder, yielding the staged DataFrame and the aggregate metrics in ``figures``."""
    with temporary_folder(rows.sparkSession) as folder:
        metrics = write_rows(rows, folder.path, **figures)
        yield read_rows(rows.sparkSession, [folder.path], rows.schema), metrics


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them out and reading them back."""
    folder = folder or new_scratch_folder(rows.sparkSession)
    write_rows(rows, folder.path)
    return read_rows(rows.sparkSession, [folder.path], rows.schema)


@contextmanager
def materializing(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` function whose files are deleted on exit, for jobs that save their final output."""
    with temporary_folder(spark) as folder:
        yield lambda rows: materialize(rows, folder / uuid.uuid4().hex)
