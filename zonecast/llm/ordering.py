"""Running totals over a global sort order, without moving the table into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.llm.staging import StagingArea, StagedTable, lookup
from zonecast.operators.sizing import max_group_rows

_RANGE_PARTITION_BYTES = 64 << 20


def running_totals(
    table: StagedTable, order_by: Sequence[str], stage: StagingArea, /, **sum_exprs: str
) -> DataFrame:
    """Add an inclusive running total for each of ``sum_exprs``. The ``order_by`` key must be unique per row.

    The table is range-partitioned so that each partition fits in a task. Running totals are computed
    within each partition in parallel, then offset by the totals of all preceding partitions.
    """
    max_rows_per_task = max_group_rows(table.rows.sparkSession)
    num_partitions = math.ceil(
        max(table.count / max_rows_per_task, table.size / _RANGE_PARTITION_BYTES, 1)
    )
    partitioned = derive(
        table.rows.repartitionByRange(num_partitions, *map(F.expr, order_by)),
        _range="spark_partition_id()",
    )
    running_window = (
        f"PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    local_sums = stage(
        derive(
            partitioned,
            **{
                name: f"sum({expr}) OVER ({running_window})"
                for name, expr in sum_exprs.items()
            },
        )
    )
    if num_partitions == 1:
        return local_sums.rows.drop("_range")

    partition_totals = aggregate(
        local_sums.rows,
        ["_range"],
        **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
    )
    preceding_window = (
        "ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = {
        f"_{name}": f"coalesce(sum({name}) OVER ({preceding_window}), 0)"
        for name in sum_exprs
    }
    with_offsets = lookup(
        local_sums.rows, stage(project(partition_totals, "_range", **offsets)), "_range"
    )
    return derive(
        with_offsets, **{name: f"{name} + _{name}" for name in sum_exprs}
    ).drop("_range", *offsets)
