"""Distributed construction of per-host template trees of any width or depth.

A branch with too many generalised paths for one task is expanded one level at a time using aggregations.
Smaller branches are processed in a single task by :mod:`zonecast.llm.templates`. Both produce the same rows.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.llm.staging import StagingArea, StagedTable, lookup
from zonecast.llm.templates import (
    MAX_LISTED_SEGMENTS,
    group_by_rate,
    build_tree,
    merge_similar,
    score_templates,
)
from zonecast.llm.texts import ddl_to_arrow_schema
from zonecast.operators.sizing import max_group_rows

_TEMPLATES_SCHEMA = "host string, leaf string, template string, purity double"
_POOLS_SCHEMA = (
    "host string, template string, labelled bigint, unwanted bigint, pool bigint"
)
_SUM_AGGS = {"labelled": "sum(labelled)", "unwanted": "sum(unwanted)"}
_TOTAL_AGGS = {"all_labelled": "sum(labelled)", "all_unwanted": "sum(unwanted)"}
_CHILD_KEY = struct_of("branch", "segment")
_ROWS_PER_BATCH = 2_000


def learn_templates(
    paths: StagedTable, base_rate: float, z: float, strength: float, stage: StagingArea
) -> DataFrame:
    """Return the template and its purity for each host and leaf in ``paths`` (host, leaf, labelled, unwanted)."""
    counts = aggregate(paths.rows, ["host", "leaf"], **_SUM_AGGS)
    roots = project(
        counts,
        "leaf",
        *_SUM_AGGS,
        branch=struct_of("host", template="''"),
        prior=f"{base_rate!r}D",
    )
    leaves = stage(roots, at_most=paths.count).rows
    results = []
    for level in itertools.count():
        sizes = aggregate(leaves, ["branch"], n="count(1)", **_TOTAL_AGGS)
        large = stage(
            sizes.where(f"n > {max_group_rows(leaves.sparkSession)}").drop("n"),
            at_most=paths.count,
        )
        small = lookup(leaves, large, "branch", "left_anti") if large.count else leaves
        results.append(_finalize_templates(small, level, z, strength))
        if not large.count:
            return functools.reduce(lambda acc, df: acc.unionByName(df), results)
        # An empty segment marks the end of a path.
        with_segment = derive(
            lookup(leaves, large, "branch"),
            segment=f"split_part(leaf, '/', {level + 1})",
        )
        next_level = _descend_level(
            stage(derive(with_segment, child=_CHILD_KEY)), level, z, strength, stage
        )
        template = "coalesce(nullif(branch.template, ''), '/') AS template"
        results.append(
            project(
                next_level.where("name = ''"), "branch.host", "leaf", template, "purity"
            )
        )
        branch = struct_of(
            host="branch.host", template="branch.template || '/' || name"
        )
        leaves = project(
            next_level.where("name != ''"), "leaf", *_SUM_AGGS, "prior", branch=branch
        )


def _apply_per_branch(
    df: DataFrame, func: Callable[[dict, Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each branch and its rows, and return the rows it produces."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["branch"],
        )
        for chunk in itertools.batched(
            itertools.chain.from_iterable(itertools.starmap(func, groups)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return (
        df.repartition("branch")
        .sortWithinPartitions("branch")
        .mapInArrow(process_partition, schema)
    )


def _finalize_templates(
    leaves: DataFrame, level: int, z: float, strength: float
) -> DataFrame:
    def score_branch(branch: dict, rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        root = build_tree(
            (
                (row["leaf"], row["labelled"], row["unwanted"])
                for row in itertools.chain([first], rows)
            ),
            level,
        )
        for scored in score_templates(
            merge_similar(root, z), first["prior"], strength, branch["template"]
        ):
            yield {"host": branch["host"], **scored}

    return _apply_per_branch(leaves, score_branch, _TEMPLATES_SCHEMA)


def _descend_level(
    leaves: StagedTable, level: int, z: float, strength: float, stage: StagingArea
) -> DataFrame:
    """Annotate each leaf with the ``name``, ``prior`` and ``purity`` of the merged child node that contains it."""
    stage = functools.partial(stage, at_most=leaves.count)
    children = stage(aggregate(leaves.rows, ["child"], **_SUM_AGGS)).rows.selectExpr(
        "*", "child.*"
    )
    members = _remove_outliers(
        leaves.rows, stage(_pool_siblings(children, z, stage)), level, z, stage
    )
    merge_key = struct_of(
        "branch", pool="coalesce(pool, -1)", alone="if(pool IS NULL, segment, '')"
    )
    keyed = stage(
        derive(lookup(children, members, "child", "left"), merged=merge_key)
    ).rows

    sizes = stage(aggregate(keyed, ["merged"], n="count(1)"))
    joined_segments = f"array_join(sort_array(collect_list(if(n <= {MAX_LISTED_SEGMENTS}, segment, NULL))), '|')"
    alternatives = f"if(n <= {MAX_LISTED_SEGMENTS}, {joined_segments}, min(segment) || '|?' || (n - 1) || ' more')"
    name = f"if(n = 1, min(segment), '(?:' || {alternatives} || ')')"
    nodes = stage(
        aggregate(
            lookup(keyed, sizes, "merged"),
            ["merged", "n"],
            node=struct_of(name=name, **_SUM_AGGS),
        )
    )
    child_to_node = stage(lookup(keyed, nodes, "merged").select("child", "node"))

    prior = f"(all_unwanted - node.unwanted + {strength!r}D * prior) / (all_labelled - node.labelled + {strength!r}D)"
    purity = (
        f"(node.unwanted + {strength!r}D * prior) / (node.labelled + {strength!r}D)"
    )
    with_prior = derive(lookup(leaves.rows, child_to_node, "child"), prior=prior)
    return stage(
        project(
            with_prior,
            "branch",
            "leaf",
            *_SUM_AGGS,
            "node.name",
            "prior",
            purity=purity,
        )
    ).rows


def _pool_siblings(children: DataFrame, z: float, stage: StagingArea) -> DataFrame:
    """Assign each labelled ``child`` to a ``pool`` of siblings with a similar rate.

    Siblings with identical counts are aggregated into one row before pooling.
    """

    def assign_pools(branch: dict, rows: Iterator[dict]) -> Iterator[dict]:
        siblings = {(row["labelled"], row["unwanted"]): row["n"] for row in rows}
        for (labelled, unwanted), pool in group_by_rate(siblings, z).items():
            yield {**branch, "labelled": labelled, "unwanted": unwanted, "pool": pool}

    eligible = children.where("segment != '' AND labelled > 0")
    pools = stage(
        _apply_per_branch(
            aggregate(eligible, ["branch", *_SUM_AGGS], n="count(1)"),
            assign_pools,
            _POOLS_SCHEMA,
        )
    )
    join_key = struct_of("host", "template", *_SUM_AGGS)
    keyed = project(eligible.selectExpr("*", "branch.*"), "child", counts=join_key)
    return lookup(keyed, pools.select("pool", counts=join_key), "counts").select(
        "child", "pool"
    )


def _remove_outliers(
    leaves: DataFrame, members: StagedTable, level: int, z: float, stage: StagingArea
) -> StagedTable:
    """Iteratively drop ``members`` whose rate differs significantly from the rest of their pool at any shared node."""
    suffix = (
        f"array_prepend(slice(split(leaf || '/', '/'), {level + 2}, length(leaf)), '')"
    )
    with_digest = derive(
        leaves.where("segment != '' AND labelled > 0"), digest="unhex(sha2(leaf, 256))"
    )
    segments = project(
        with_digest,
        "child",
        "digest",
        *_SUM_AGGS,
        f"posexplode({suffix}) AS (depth, step)",
    )
    prefixes = derive(
        segments,
        route="bit_xor(xxhash64(depth, step)) OVER (PARTITION BY child, digest ORDER BY depth)",
    )
    nodes = stage(aggregate(prefixes, ["child", "route"], **_SUM_AGGS)).rows

    n_others = "nullif(all_labelled - labelled, 0)"
    pooled = "(all_unwanted / all_labelled)"
    rate_diff = f"unwanted / labelled - (all_unwanted - unwanted) / {n_others}"
    is_outlier = f"abs({rate_diff}) > {z!r}D * sqrt({pooled} * (1 - {pooled}) * (1 / labelled + 1 / {n_others}))"
    while True:
        pool_nodes = derive(
            lookup(nodes, members, "child"),
            spot=struct_of("pool", "route", branch="child.branch"),
        )
        impure = stage(
            aggregate(pool_nodes, ["spot"], **_TOTAL_AGGS).where(
                "all_unwanted NOT IN (0, all_labelled)"
            )
        )
        if not impure.count:
            return members
        outliers = stage(
            lookup(pool_nodes, impure, "spot")
            .where(is_outlier)
            .select("child")
            .distinct()
        )
        if not outliers.count:
            return members
        members = stage(lookup(members.rows, outliers, "child", "left_anti"))
