"""Linear-time detection of cliques and independent sets among the shingle sets of an oversized block.

A block's centroid consists of the shingles found in most of a small sample of its sets. Every set is then
intersected with the centroid. Sets close enough to it are guaranteed to match each other, so their edges
can be counted without pairwise comparison. A poor centroid only leaves more work for the tiled comparison;
it never changes the result. Conversely, sets with many shingles unique to them cannot match each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate
from zonecast.llm.incidence import JaccardRule, rowwise_intersection_sizes
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.staging import StagingArea, StagedTable, lookup, bloom_filtered_lookup
from zonecast.llm.texts import slices

CENTROID_SAMPLE_SIZE = 24
"""Approximate number of sets per block, sampled by hash, used to compute its centroid."""


def find_clique_members(
    texts_df: DataFrame,
    members: StagedTable,
    similarity: JaccardRule,
    stage: StagingArea,
) -> DataFrame:
    """Return the block, node and copies of the ``members`` that are close to their block's centroid.

    ``members`` has one row per set: block, n_sets (in the block), node, row_key, copies, n_shingles and set_check.
    """
    sample = stage(
        members.rows.where(f"pmod(set_check, n_sets) < {CENTROID_SAMPLE_SIZE}"),
        at_most=members.count,
    )
    centroids = stage(
        _compute_centroids(
            bloom_filtered_lookup(texts_df, sample, "row_key"), similarity
        ),
        at_most=sample.count,
    )
    output_cols = ["block", "node", "copies"]

    def filter_near_centroid(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = similarity.sets(batch["text"])
            centroid_col = batch["centre"]
            centroid_sets = RaggedArray(
                centroid_col.flatten().to_numpy().view(np.uint64),
                lengths_to_offsets(centroid_col.value_lengths().to_numpy()),
            )
            is_close = similarity.is_close(
                shingle_sets.lengths,
                centroid_sets.lengths,
                rowwise_intersection_sizes(shingle_sets, centroid_sets),
            )
            yield batch.select(output_cols).filter(is_close)

    joined_df = lookup(
        bloom_filtered_lookup(texts_df, members, "row_key"), centroids, "block"
    )
    # Sets much smaller than the centroid cannot be close. Pruning them ensures no row's centroid is much longer than its text.
    candidates_df = joined_df.where(
        f"100 * n_shingles >= {similarity.percent}L * size(centre)"
    )
    clique_df = candidates_df.select(*output_cols, "text", "centre").mapInArrow(
        filter_near_centroid, joined_df.select(output_cols).schema
    )
    return clique_df.distinct()


def _compute_centroids(sample_df: DataFrame, similarity: JaccardRule) -> DataFrame:
    def compute_block_centroid(block_sample: pa.Table) -> pa.Table:
        shingle_sets = RaggedArray.stack(
            [
                similarity.sets(batch["text"])
                for batch in slices(block_sample.to_batches())
            ]
        )
        shingles, counts = np.unique(shingle_sets.values, return_counts=True)
        return pa.table(
            {
                "block": block_sample["block"][:1],
                "centre": [shingles[2 * counts > len(shingle_sets)].view(np.int64)],
            }
        )

    deduplicated_df = sample_df.select("block", "node", "text").dropDuplicates(["node"])
    return deduplicated_df.groupBy("block").applyInArrow(
        compute_block_centroid, "block bigint, centre array<bigint>"
    )


def find_isolated_members(
    texts_df: DataFrame, members: StagedTable, similarity: JaccardRule
) -> DataFrame:
    """Return the block and node of each set that shares too few shingles with other members to match a set of equal size.

    No two of these sets match, regardless of size: their intersection is at most the mean of their shared
    shingle counts, while a match needs the mean of their required overlaps.
    """

    def compute_shingle_node_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingle_sets = similarity.sets(batch["text"])
            postings = pa.table(
                {
                    "shingle": shingle_sets.values.view("int64"),
                    "node": batch["node"].take(shingle_sets.owners),
                }
            )
            node_ranges = postings.group_by("shingle", use_threads=False).aggregate(
                [("node", "min"), ("node", "max")]
            )
            yield from node_ranges.select(
                ["shingle", "node_min", "node_max"]
            ).to_batches()

    member_texts_df = bloom_filtered_lookup(
        texts_df, members.select("row_key", "node"), "row_key"
    ).select("node", "text")
    node_ranges_df = member_texts_df.mapInArrow(
        compute_shingle_node_ranges, "shingle bigint, node_min bigint, node_max bigint"
    )
    unshared_df = aggregate(
        node_ranges_df, ["shingle"], node="min(node_min)", last="max(node_max)"
    ).where("node = last")
    unshared_counts_df = aggregate(unshared_df, ["node"], n_private="count(1)")
    node_stats_df = lookup(
        unshared_counts_df, members.select("block", "node", "n_shingles"), "node"
    )
    below_min_overlap = f"{100 + similarity.percent} * (n_shingles - n_private) < {2 * similarity.percent} * n_shingles"
    return node_stats_df.where(below_min_overlap).select("block", "node")
