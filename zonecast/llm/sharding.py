"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Labels propagate from seeds: the linked documents, with one representative for duplicate texts. Seeds are
bin-packed by their own size plus that of their duplicates. In each round, a join finds the shards of each
document's neighbours, and the document requests a move to the shard that cuts the fewest of its edges.
Requests are aggregated into buckets and approved subject to quotas: no shard may exceed its capacity, and
enough data must remain to fill the others. Unlabelled documents are assigned last to balance the shards.

Neighbours that moved simultaneously would oscillate indefinitely. To prevent this, documents are ranked by
a hash, and each round moves either only those that follow a neighbour with a smaller rank, or only the rest.
"""

from __future__ import annotations

import heapq
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from zonecast.functions.expressions import (
    aggregate,
    derive,
    project,
    struct_of,
    explode_structs,
)
from zonecast.llm.staging import (
    StagingArea,
    StagedTable,
    with_row_key,
    checkpoint_table,
    lookup,
    salted_join,
    staging,
)
from zonecast.operators.sizing import max_group_rows
from zonecast.storage.scratch import materialize

MAX_SHARDS = 512
"""Move requests are aggregated per shard pair and collected to the driver, so the shard count must be bounded."""

_BUCKETS_PER_SHARD = 512
_REPEATS_PER_TASK = 1 << 16
# Requests to join one seed are split into this many buckets so that they can be partially approved.
_BUCKETS_PER_SEED = 8
_UNASSIGNED = -1

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for ``shards`` shards, each within a fraction ``slack`` of the mean size where document sizes allow.

    If label propagation has not converged after ``max_rounds``, a warning is logged; the shards are still balanced.
    """

    shards: int = 8
    slack: float = 0.02
    max_rounds: int = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")


def assign_shards(
    documents: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    links: DataFrame | None = None,
) -> DataFrame:
    """Return each row's doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot (contiguous from 0 per shard).

    Rows with identical texts are linked, as are the id pairs in ``links`` (doc_id, other_id); pairs
    with a null or unknown id are ignored. A group too large for one shard is split. Slots are in
    pseudo-random order. Null texts are treated as empty. Ids may be null or duplicated, and each duplicate
    row gets its own slot. Texts may have any length. Other columns are ignored, and empty input gives
    empty output. The result does not depend on the input partitioning.
    """
    texts = documents.select("doc_id", "text")
    with staging(documents.sparkSession) as stage:
        assigned = _compute_assignments(texts, config, links, stage)
        return materialize(
            assigned.select(
                "row_key.doc_id", "size", "content.text_crc32", "shard", "slot"
            )
        )


def shard_documents(
    documents: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    links: DataFrame | None = None,
) -> DataFrame:
    """Add shard and slot columns to ``documents``, replacing any existing columns with those names.

    Nulls and duplicate rows are handled as in :func:`assign_shards`. The texts are shuffled once, unless
    a row has too many duplicates for one task, in which case a second shuffle spreads them across tasks.
    """
    documents = documents.drop("shard", "slot")
    with staging(documents.sparkSession) as stage:
        assigned = _compute_assignments(documents, config, links, stage).select(
            "row_key", "repeats", "shard", "slot"
        )
        slots = checkpoint_table(assigned, most_repeats="coalesce(max(repeats), 0)")
    # The checkpointed key has nullable fields. Cast up front, since an implicit cast in the join would add a shuffle.
    join_key = f"cast({_whole_row_key(documents)} AS {slots.rows.schema['row_key'].dataType.simpleString()})"
    deduplicated = with_row_key(documents, join_key).dropDuplicates(["row_key"])
    if slots.figures["most_repeats"] > max_group_rows(documents.sparkSession):
        joined = salted_join(slots.rows, deduplicated, "row_key")
    else:
        # There are no hot keys, and a plain join reuses the partitioning from deduplication.
        joined = deduplicated.join(
            slots.rows.hint("broadcast") if slots.fits_in_memory else slots.rows,
            "row_key",
        )
    return joined.select("document.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_documents` as Parquet partitioned by shard, one sorted slot range per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(path))


def approve_moves(
    requests: Sequence[Row],
    loads: Sequence[int],
    capacity: float,
    min_load: float = 0,
    unassigned_bytes: int = 0,
) -> tuple[list[Row], list[int]]:
    """Return the approved move requests (shard, wish, gain, size) and the resulting shard loads.

    Each request moves ``size`` bytes from ``shard`` to ``wish``. All are tentatively approved, so moves that
    cancel out need no spare capacity. A shard over its quota then rejects incoming moves, lowest gain first,
    which may push their source shards over quota in turn. The quota is ``capacity``, or less if too few
    ``unassigned_bytes`` would otherwise remain to bring all shards up to ``min_load``.
    """
    new_loads = dict(enumerate(loads)) | {_UNASSIGNED: unassigned_bytes}
    incoming = [[] for _ in loads]
    for request in sorted(requests, key=lambda request: (-request.gain, *request)):
        incoming[request.wish].append(request)
        new_loads[request.wish] += request.size
        new_loads[request.shard] -= request.size

    reserved = [max(load, min_load) for load in loads]
    spare = max(sum(loads) + unassigned_bytes - sum(reserved), 0)
    demands = [
        max(min(new_loads[shard], capacity) - base, 0)
        for shard, base in enumerate(reserved)
    ]
    fill_ratio = min(1, spare / (sum(demands) or 1))
    surplus_per_shard = max(spare - sum(demands), 0) / len(loads)
    quotas = [
        min(base + demand * fill_ratio + surplus_per_shard, capacity)
        for base, demand in zip(reserved, demands)
    ]

    worklist = list(range(len(loads)))
    while worklist:
        shard = worklist.pop()
        while shard != _UNASSIGNED and new_loads[shard] > max(
            quotas[shard], loads[shard]
        ):
            request = incoming[shard].pop()
            new_loads[shard] -= request.size
            new_loads[request.shard] += request.size
            worklist.append(request.shard)
    return [request for approved in incoming for request in approved], [
        new_loads[shard] for shard in range(len(loads))
    ]


def _whole_row_key(documents: DataFrame) -> str:
    other_columns = (
        f"`{name.replace('`', '``')}`" for name in documents.drop("text").columns
    )
    return struct_of(
        "doc_id",
        row_hash=f"xxhash64(text IS NULL, text, to_json(struct({', '.join(other_columns)})))",
    )


def _compute_assignments(
    documents: DataFrame,
    config: ShardingConfig,
    links: DataFrame | None,
    stage: StagingArea,
) -> DataFrame:
    nodes = stage(_build_nodes(documents, config), total="coalesce(sum(size), 0)")
    edges = stage(
        _build_edges(nodes, links, nodes.figures["total"] / config.shards, stage)
    )
    node_stats = stage(
        aggregate(edges.rows, ["node"], is_copy="any(is_copy)", drawn="sum(drawn)"),
        at_most=edges.count,
    )
    linked = lookup(nodes.rows.select("node", "rank", "size"), node_stats, "node")

    seeds = _bin_pack_nodes(
        linked.where("NOT is_copy"), "size + drawn", [0] * config.shards, stage
    )
    initial = seeds.unionByName(
        derive(linked.where("is_copy"), shard=str(_UNASSIGNED))
    ).drop("is_copy", "drawn")
    labels, loads = _propagate_labels(
        stage(initial, at_most=nodes.count),
        edges,
        nodes.figures["total"],
        config,
        stage,
    )
    labelled = lookup(
        nodes.rows,
        labels.select("node", shard=f"nullif(shard, {_UNASSIGNED})"),
        "node",
        "left",
    )
    remaining = _bin_pack_nodes(
        labelled.where("shard IS NULL").drop("shard"), "size", loads, stage
    )
    return _with_slots(
        stage(
            labelled.where("shard IS NOT NULL").unionByName(remaining),
            at_most=nodes.count,
        ),
        stage,
    )


def _build_nodes(documents: DataFrame, config: ShardingConfig) -> DataFrame:
    """Build one node per row. Duplicates are counted and then numbered to distinguish them regardless of row order."""
    encoded = "binary(coalesce(text, ''))"
    content = struct_of(
        text_hash=f"xxhash64({encoded})", text_crc32=f"crc32({encoded})"
    )
    keyed = project(
        documents,
        row_key=_whole_row_key(documents),
        content=content,
        size=f"length({encoded}) + 1L",
    )
    counts = aggregate(keyed, keyed.columns, repeats="count(1)")
    chunks = derive(
        counts, first=f"explode(sequence(0, repeats - 1, {_REPEATS_PER_TASK}))"
    )
    numbered = derive(
        chunks.repartition("row_key", "first"),
        repeat=f"explode(sequence(first, least(first + {_REPEATS_PER_TASK}, repeats) - 1))",
    )
    rank = f"xxhash64({config.seed}, row_key, repeat)"
    return project(
        numbered,
        *keyed.columns,
        "repeats",
        rank=rank,
        node="monotonically_increasing_id()",
    )


def _build_edges(
    nodes: StagedTable, links: DataFrame | None, mean_size: float, stage: StagingArea
) -> DataFrame:
    """Build edges in both directions. ``is_copy`` marks a duplicate, and ``drawn`` credits its bytes to the hub.

    Identical texts form a star around the row with the smallest rank instead of a clique, or several stars
    if they are too large for one shard.
    """
    groups = aggregate(
        nodes.rows,
        ["content"],
        members="count(1)",
        stars=f"ceil(sum(size) / {mean_size!r}D)",
    )
    duplicates = stage(groups.where("members > 1").drop("members"), at_most=nodes.count)
    members = derive(
        lookup(nodes.rows, duplicates, "content"),
        star=struct_of("content", number="pmod(rank, stars)"),
    )
    hubs = stage(
        aggregate(members, ["star"], other="min_by(node, rank)"), at_most=nodes.count
    )
    pairs = lookup(members, hubs, "star").select("node", "other", "size")
    if links is not None:
        node_ids = stage(
            aggregate(nodes.rows, ["row_key.doc_id"], node="min_by(node, rank)")
        )
        link_sources = lookup(
            links.select("doc_id", "other_id").distinct(), node_ids, "doc_id"
        )
        resolved_links = lookup(
            link_sources, node_ids.select(other_id="doc_id", other="node"), "other_id"
        )
        pairs = pairs.unionByName(project(resolved_links, "node", "other", size="0L"))
    symmetrize_expr = explode_structs(
        struct_of("node", "other", is_copy="size > 0", drawn="0L"),
        struct_of(node="other", other="node", is_copy="false", drawn="size"),
    )
    return pairs.where("node != other").selectExpr(symmetrize_expr)


def _bin_pack_nodes(
    nodes: DataFrame, weight: str, loads: Sequence[int], stage: StagingArea
) -> DataFrame:
    """Hash nodes into a fixed number of buckets and assign each bucket, largest first, to the least-loaded shard."""
    bucketed = derive(nodes, lot=f"pmod(rank, {_BUCKETS_PER_SHARD * len(loads)})")
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    buckets = aggregate(bucketed, ["lot"], size=f"sum({weight})").collect()
    for bucket, size in sorted(buckets, key=lambda row: (-row.size, row.lot)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        assignments.append({"lot": bucket, "shard": shard})
    table = pa.Table.from_pylist(
        assignments, pa.schema({"lot": pa.int64(), "shard": pa.int32()})
    )
    return lookup(bucketed, stage.local(table), "lot").drop("lot")


def _propagate_labels(
    labels: StagedTable,
    edges: StagedTable,
    total: int,
    config: ShardingConfig,
    stage: StagingArea,
) -> tuple[StagedTable, list[int]]:
    initial_loads = dict(aggregate(labels.rows, ["shard"], size="sum(size)").collect())
    loads = [initial_loads.get(shard, 0) for shard in range(config.shards)]
    mean_size = total / config.shards
    # Reserve half of the slack below the mean for the final bin packing, which balances shards only approximately.
    capacity = mean_size * (1 + config.slack)
    min_load = mean_size * (1 - config.slack / 2)
    for round_number in range(config.max_rounds):
        proposals = stage(_propose_moves(labels, edges, config), at_most=edges.count)
        group_keys = ["shard", "wish", "gain", "follows", "lot", "request"]
        requests = aggregate(
            proposals.rows.where("gain IS NOT NULL"), group_keys, size="sum(size)"
        ).collect()
        for follows in (round_number % 2 == 0, round_number % 2 == 1):
            eligible = [request for request in requests if request.follows == follows]
            approved, loads = approve_moves(
                eligible, loads, capacity, min_load, total - sum(loads)
            )
            if approved:
                break
        else:
            return labels, loads
        approvals = pa.table(
            {
                "request": [request.request for request in approved],
                "granted": [True] * len(approved),
            }
        )
        joined = lookup(proposals.rows, stage.local(approvals), "request", "left")
        labels = replace(
            proposals,
            rows=project(
                joined, "node", "rank", "size", shard="if(granted, wish, shard)"
            ),
        )
    _logger.warning(
        "documents were still moving after %d rounds; more rounds may cut fewer links",
        config.max_rounds,
    )
    return labels, loads


def _propose_moves(
    labels: StagedTable, edges: StagedTable, config: ShardingConfig
) -> DataFrame:
    """Return each node's best target shard and the log of its edge-cut reduction, or null if there is no gain."""
    neighbours = lookup(
        edges.rows.select("node", "other"),
        labels.select("rank", "shard", other="node"),
        "other",
    )
    votes = aggregate(
        neighbours,
        ["node", "shard"],
        votes=f"count_if(shard != {_UNASSIGNED})",
        seniority="~min(rank)",
    )
    candidates = aggregate(
        votes,
        ["node"],
        options=f"collect_list({struct_of('votes', 'seniority', 'shard')})",
    )
    scored = derive(
        lookup(candidates, labels, "node"),
        best="array_max(options)",
        at_home="aggregate(options, 0L, (found, option) -> if(option.shard = shard, option.votes, found))",
    )
    # Bucket unassigned nodes by the neighbour they follow, so that few groups are split when a shard fills up.
    bucket_offset = f"pmod(xxhash64(best.seniority), {_BUCKETS_PER_SHARD // _BUCKETS_PER_SEED}) * {_BUCKETS_PER_SEED}"
    n_buckets = f"if(shard = {_UNASSIGNED}, {_BUCKETS_PER_SEED}, {max(_BUCKETS_PER_SHARD // config.shards, 1)})"
    proposals = project(
        scored,
        *labels.rows.columns,
        wish="best.shard",
        gain="int(floor(log2(best.votes - at_home)))",
        follows=f"shard = {_UNASSIGNED} OR best.seniority > ~rank",
        lot=f"if(shard = {_UNASSIGNED}, {bucket_offset}, 0) + pmod(xxhash64(rank), {n_buckets})",
    )
    return derive(proposals, request="xxhash64(shard, wish, gain, follows, lot)")


def _with_slots(assigned: StagedTable, stage: StagingArea) -> DataFrame:
    """Assign slots by numbering each shard's hash buckets in parallel, offset by the row count of preceding buckets."""
    bucketed = derive(
        assigned.rows,
        stripe=struct_of("shard", number=f"pmod(xxhash64(rank), {_BUCKETS_PER_SHARD})"),
    )
    counts = aggregate(bucketed, ["stripe"], n="count(1)")
    offsets = project(
        counts,
        "stripe",
        before="sum(n) OVER (PARTITION BY stripe.shard ORDER BY stripe.number) - n",
    )
    numbered = derive(
        bucketed,
        position="row_number() OVER (PARTITION BY stripe ORDER BY rank, node) - 1",
    )
    return derive(
        lookup(numbered, stage(offsets, at_most=assigned.count), "stripe"),
        slot="before + position",
    )
