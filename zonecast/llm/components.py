"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, project
from zonecast.llm.staging import StagingArea, StagedTable, lookup


def connected_components(edges_df: DataFrame, stage: StagingArea) -> StagedTable:
    """Map each ``node`` in the undirected ``edges_df`` (a, b) to its ``root``, the smallest node in its component.

    Root nodes are omitted. Each iteration points every node at its smallest neighbour, applies
    pointer jumping, and reconnects all other edges to their endpoints' pointers. Path lengths halve and
    the edge count never grows, so the graph converges to stars in a logarithmic number of iterations.
    """
    directed_df = project(
        edges_df.where("a != b"), node="greatest(a, b)", root="least(a, b)"
    )
    current_edges = stage(directed_df.distinct(), moved="count(1)")
    while current_edges.figures["moved"]:
        pointers = stage(
            aggregate(current_edges.rows, ["node"], pointer="min(root)"),
            at_most=current_edges.count,
        )
        endpoints_df = lookup(current_edges.rows, pointers, "node")
        endpoints_df = lookup(
            endpoints_df, pointers.select(root="node", beyond="pointer"), "root", "left"
        )
        rewired_df = project(
            endpoints_df,
            a="if(root = pointer, node, pointer)",
            b="coalesce(beyond, root)",
            moved="root != pointer OR beyond IS NOT NULL",
        )
        directed_df = project(
            rewired_df.where("a != b"),
            "moved",
            node="greatest(a, b)",
            root="least(a, b)",
        )
        deduplicated_df = aggregate(directed_df, ["node", "root"], moved="any(moved)")
        current_edges = stage(
            deduplicated_df, at_most=current_edges.count, moved="count_if(moved)"
        )
    return current_edges.select("node", "root")
