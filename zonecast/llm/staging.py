"""Staged intermediate tables with size statistics, and joins that choose a strategy from those statistics.

The tables are stored as Parquet in the cluster's checkpoint directory, so they survive executor loss.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.operators.sizing import max_group_rows
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.scratch import new_scratch_folder, temporary_folder

MAX_BROADCAST_ROWS = "spark.zonecast.maxBroadcastRows"
MAX_BROADCAST_BYTES = 16 << 20
ROWS_PER_FILE = 1_000_000

SALT_BUCKETS = 1 << 16
"""Number of hash buckets used to detect hot keys. Counting per bucket bounds the size of the broadcast salt table."""
# A bucket is hot above this multiple of the mean size, so salting grows a table by about 25% at most.
_SKEW_FACTOR = 4

MAX_BLOOM_FILTER_KEYS = 40_000_000
"""The Bloom filter takes 12 MB. Its false positive rate is 1% at ten million keys, and over 50% beyond this limit."""
_FILTER_BLOCK_BITS, _FILTER_LANES = 18, 6

ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
"""Identifies a document even when ids are null or duplicated. Rows with the same id and text share a key."""


@dataclass(frozen=True)
class StagedTable:
    """A materialized DataFrame with its row count, size on disk, and any other metrics collected during the write."""

    rows: DataFrame
    count: int
    size: int
    figures: dict[str, Any]

    def select(self, /, *columns: str, **expressions: str) -> StagedTable:
        """Return a projection of the table, keeping the original statistics as upper bounds."""
        return replace(self, rows=project(self.rows, *columns, **expressions))

    @property
    def fits_in_memory(self) -> bool:
        """Whether the table is small enough to broadcast."""
        max_rows = int(self.rows.sparkSession.conf.get(MAX_BROADCAST_ROWS, "500000"))
        return self.count <= max_rows and self.size <= MAX_BROADCAST_BYTES


class StagingArea:
    """Materializes the intermediate tables of one run."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._numbers = itertools.count()

    def __call__(
        self, rows: DataFrame, /, *, at_most: int | None = None, **figures: str
    ) -> StagedTable:
        """Materialize ``rows``. Pass ``at_most``, an upper bound on the input row count, to avoid many small files."""
        spark = rows.sparkSession
        target = self._folder / str(next(self._numbers))
        if at_most is not None:
            rows = rows.coalesce(
                max(spark.sparkContext.defaultParallelism, at_most // ROWS_PER_FILE)
            )
        metrics = write_rows(rows, target.path, count="count(1)", **figures)
        size = target.file_system.getContentSummary(target.hadoop_path).getLength()
        return StagedTable(
            read_rows(spark, [target.path], rows.schema),
            metrics["count"],
            size,
            metrics,
        )

    def local(self, table: pa.Table) -> StagedTable:
        """Wrap an Arrow table computed on the driver, without writing it to disk."""
        return StagedTable(
            self._folder.spark.createDataFrame(table), len(table), table.nbytes, {}
        )


def checkpoint_table(rows: DataFrame, /, **figures: str) -> StagedTable:
    """Write a table that stays in the checkpoint directory, so it can back a DataFrame returned to the caller."""
    return StagingArea(new_scratch_folder(rows.sparkSession))(rows, **figures)


@contextmanager
def staging(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a staging area whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        yield StagingArea(folder)


def lookup(
    rows: DataFrame, table: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to a table. ``how`` is inner or any left join type.

    Uses a broadcast join if the table's statistics show it is small enough, and a :func:`salted_join` otherwise.
    """
    if table.fits_in_memory:
        return rows.join(F.broadcast(table.rows), key, how)
    return salted_join(rows, table.rows, key, how)


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the hash buckets of ``rows`` that are both skewed and too large for one task."""
    bucket = F.pmod(_join_key_hash(rows, other, key), F.lit(SALT_BUCKETS))
    left, right = (side.withColumn("_bucket", bucket) for side in (rows, other))
    task_rows = f"greatest({max_group_rows(rows.sparkSession)}, {_SKEW_FACTOR} * sum(n) OVER () / {SALT_BUCKETS})"
    salts = project(
        aggregate(left, ["_bucket"], n="count(1)"),
        "_bucket",
        _salts=f"int(ceil(n / {task_rows}))",
    )
    skewed = F.broadcast(salts.where("_salts > 1"))
    salted = derive(
        left.join(skewed, "_bucket", "left"),
        _salt="pmod(spark_partition_id(), coalesce(_salts, 1))",
    )
    replicated = derive(
        right.join(skewed, "_bucket", "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    salted, replicated = (
        side.drop("_bucket", "_salts") for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def bloom_filtered_lookup(
    rows: DataFrame, table: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup` optimized for rows that are expensive to shuffle, such as texts, and rarely match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows
    that pass it are shuffled. Join types that keep unmatched rows read the remaining rows in a second scan.
    """
    if table.fits_in_memory or table.count > MAX_BLOOM_FILTER_KEYS:
        return lookup(rows, table, key, how)
    flagged = _with_bloom_filter_flag(rows, table, key)
    joined = lookup(flagged.where("_passes").drop("_passes"), table, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.where("NOT _passes").drop("_passes"), allowMissingColumns=True
    )


def _join_key_hash(rows: DataFrame, other: DataFrame, key: str) -> Column:
    """Hash the join key after casting to a common type, so both sides agree even if one uses a narrower type."""
    (common_field,) = rows.select(key).union(other.select(key)).schema
    return F.xxhash64(F.col(key).cast(common_field.dataType))


def _with_bloom_filter_flag(rows: DataFrame, table: StagedTable, key: str) -> DataFrame:
    """Add ``_passes`` from a split-block Bloom filter: true for every key in the table and a few false positives."""
    key_hash = _join_key_hash(rows, table.rows, key)
    probe_side, build_side = (
        derive(
            side.withColumn("_hash", key_hash),
            _block=f"_hash & {(1 << _FILTER_BLOCK_BITS) - 1}",
        )
        for side in (rows, table.rows)
    )
    bits = {
        f"_lane{lane}": f"shiftleft(1L, int(shiftright(_hash, {_FILTER_BLOCK_BITS + 6 * lane}) & 63))"
        for lane in range(_FILTER_LANES)
    }
    blocks = aggregate(
        build_side, ["_block"], **{lane: f"bit_or({bit})" for lane, bit in bits.items()}
    )
    passes = " AND ".join(
        f"coalesce({lane}, 0) & {bit} != 0" for lane, bit in bits.items()
    )
    return derive(
        probe_side.join(F.broadcast(blocks), "_block", "left"), _passes=passes
    ).drop("_hash", "_block", *bits)


def with_row_key(documents: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Return ``row_key`` and the original row, nested in a ``document`` struct to avoid column name collisions."""
    return project(documents, row_key=key, document="struct(*)")
