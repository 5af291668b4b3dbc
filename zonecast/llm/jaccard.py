"""Exact n-gram Jaccard self-join, computed as a blocked sparse product of the document-shingle matrix with itself.

1. A single scan fingerprints every shingle set to collapse exact duplicates, and finds common shingles.
2. Prefix filtering counts overlaps over each row's rarest shingles and prunes pairs below the bound
   for their set sizes. The remaining candidates split the matrix into independent blocks.
   A long column (posting list) is never expanded into pairs. It only connects rows that have too
   few short columns to be filtered on those alone.
3. Each block is split into panels of bounded size. A task multiplies two panels over all their
   shingles and returns match counts and a spanning forest instead of pairs.

An oversized block is first multiplied with a single row, its centre. Sets close to the centre are
guaranteed to match each other, so they are counted without being compared. When only components are
needed, the block is compared with one of its own panels, and the sets this connects are not compared
again. Either way, a large cluster of near duplicates takes linear time. So does a large group of
pages from one template, because sets with too many unique shingles are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.llm.components import connected_components
from zonecast.llm.incidence import SHINGLE_BITS, JaccardRule, fingerprints
from zonecast.llm.ragged import RaggedArray, concat_ranges, run_start_mask
from zonecast.llm.staging import (
    ROW_KEY,
    StagingArea,
    StagedTable,
    with_row_key,
    checkpoint_table,
    lookup,
    bloom_filtered_lookup,
    staging,
)
from zonecast.llm.texts import (
    CLEAN_TEXT_EXPR,
    ddl_to_arrow_schema,
    make_record_batch,
    slices,
)
from zonecast.llm.tiles import PANEL_ROWS, BlockProduct
from zonecast.storage.scratch import materialize

MAX_EXPANDED_COLUMN_SIZE = 16
MAX_COMMON_SHINGLES = 1 << 21
"""Maximum number of common shingles to broadcast. They only affect processing order, never the result."""

_COUNT_BUFFER_SIZE = 1 << 22
_SET_STRUCT = struct_of("set_key", "set_check", "n_shingles")


def jaccard_join(
    documents: DataFrame,
    similarity: JaccardRule = JaccardRule(),
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest ID in the connected component) and n_links per input row.

    ``n_links`` counts the other rows that a row matches, including exact duplicates. There are no
    false positives or negatives, barring collisions of the 60-bit shingle hashes. A text with fewer
    words than the shingle width has one shingle. A null text or one without words has none and never
    matches. IDs are only labels, so they may be duplicated or null; component_id is null if every ID
    in the component is. Texts may be any length. Other columns are ignored, and empty input gives an
    empty result.
    """
    with staging(documents.sparkSession) as stage:
        clustered_docs = _cluster_documents(
            documents, similarity, panel_rows, stage, count_links=True
        )
        return materialize(
            clustered_docs.selectExpr(
                "row_key.doc_id",
                "n_shingles",
                "first.doc_id AS component_id",
                "n_links",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardRule = JaccardRule(),
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`jaccard_join` component, preserving all columns.

    Texts without words are deduplicated only when both ID and text are identical.
    """
    with staging(documents.sparkSession) as stage:
        clustered_docs = _cluster_documents(
            documents, similarity, panel_rows, stage, count_links=False
        )
        key_stats = aggregate(
            clustered_docs,
            ["row_key"],
            is_first="any(row_key = first)",
            times="count(1)",
        )
        duplicate_keys = checkpoint_table(
            key_stats.where("NOT is_first OR times > 1"),
            a_first_repeats="any(is_first)",
        )
    flagged_docs = bloom_filtered_lookup(
        with_row_key(documents), duplicate_keys, "row_key", "left"
    )
    deduplicated = flagged_docs.where("is_first IS NULL")
    if duplicate_keys.figures["a_first_repeats"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.where("is_first").dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")


def _cluster_documents(
    documents: DataFrame,
    similarity: JaccardRule,
    panel_rows: int,
    stage: StagingArea,
    count_links: bool,
) -> DataFrame:
    """Return row_key, n_shingles, ``first`` (the component's representative row key) and optionally n_links per row."""
    texts = documents.selectExpr(f"{ROW_KEY} AS row_key", CLEAN_TEXT_EXPR)
    scan_output = stage(_fingerprint_documents(texts, similarity)).rows
    doc_fingerprints = project(
        scan_output.where("shingle IS NULL"),
        "row_key",
        "n_shingles",
        shingle_set=_SET_STRUCT,
    )
    first_row_expr = (
        "min(named_struct('unnamed', row_key.doc_id IS NULL, 'row_key', row_key))"
    )
    distinct_sets = aggregate(
        doc_fingerprints.where("n_shingles > 0"),
        ["shingle_set"],
        first=first_row_expr,
        copies="count(1)",
    )
    sets = stage(derive(distinct_sets, node="monotonically_increasing_id()"))

    frequency_classes = _build_frequency_classes(
        scan_output.where("shingle IS NOT NULL"), stage
    )
    blocks = _add_root_nodes(
        connected_components(
            _candidate_edges(texts, similarity, frequency_classes), stage
        ),
        stage,
    )
    set_metadata = project(
        sets.rows,
        "first.row_key",
        "node",
        "copies",
        "shingle_set.*",
        settled="false",
        aloof="false",
    )
    block_members = lookup(
        set_metadata, blocks.select(set_key="node", block="root"), "set_key"
    )
    block_product = BlockProduct(texts, similarity, panel_rows, stage, sets.count)
    block_links = stage(
        block_product.all_links(block_members)
        if count_links
        else block_product.spanning_links(block_members)
    )

    components = connected_components(
        project(block_links.rows, a="node", b="root"), stage
    )
    link_counts = aggregate(block_links.rows, ["node"], links="sum(links)")
    node_roots = derive(
        lookup(link_counts, components, "node", "left"), root="coalesce(root, node)"
    )
    linked_sets = stage(
        lookup(sets.rows, stage(node_roots, at_most=block_links.count), "node"),
        at_most=sets.count,
    )
    representatives = stage(
        aggregate(linked_sets.rows, ["root"], reached="min(first)"),
        at_most=linked_sets.count,
    )
    unlinked_duplicates = lookup(
        sets.rows.where("copies > 1"), linked_sets.select("node"), "node", "left_anti"
    )
    clustered_sets = lookup(linked_sets.rows, representatives, "root").unionByName(
        unlinked_duplicates, allowMissingColumns=True
    )
    assignments = project(
        clustered_sets,
        "shingle_set",
        first="coalesce(reached, first).row_key",
        n_links="copies - 1 + coalesce(links, 0)",
    )
    clustered_docs = lookup(
        doc_fingerprints, stage(assignments, at_most=sets.count), "shingle_set", "left"
    )
    count_columns = {"n_links": "coalesce(n_links, 0)"} if count_links else {}
    return project(
        clustered_docs,
        "row_key",
        "n_shingles",
        first="coalesce(first, row_key)",
        **count_columns,
    )


def _add_root_nodes(components: StagedTable, stage: StagingArea) -> StagedTable:
    roots = project(components.rows, "root", node="root").distinct()
    return stage(components.rows.unionByName(roots), at_most=components.count)


def _fingerprint_documents(texts: DataFrame, similarity: JaccardRule) -> DataFrame:
    """Return a row per document with its set size and hashes, plus a row per shingle in three or more buffered sets."""
    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, n_shingles bigint, set_key bigint, set_check bigint, shingle bigint, n_sets bigint"
    arrow_schema = ddl_to_arrow_schema(schema)

    def count_repeated_shingles(shingle_sets: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(shingle_sets)
        hashes.sort()
        repeated_hashes, excess_counts = np.unique(
            hashes[2:][hashes[2:] == hashes[:-2]], return_counts=True
        )
        return make_record_batch(
            arrow_schema,
            shingle=repeated_hashes.view(np.int64),
            n_sets=excess_counts + 2,
        )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_sets, buffer_size = {}, 0
        for batch in slices(batches):
            sets = similarity.sets(batch["text"])
            keys = fingerprints(sets)
            checksums = fingerprints(sets, salt=1)
            yield make_record_batch(
                arrow_schema,
                row_key=batch["row_key"],
                n_shingles=sets.lengths,
                set_key=keys,
                set_check=checksums,
            )
            buffered_sets.update(zip(keys.tolist(), sets))
            buffer_size += len(sets.values) + len(sets)
            if buffer_size >= _COUNT_BUFFER_SIZE:
                yield count_repeated_shingles(list(buffered_sets.values()))
                buffered_sets, buffer_size = {}, 0
        if buffered_sets:
            yield count_repeated_shingles(list(buffered_sets.values()))

    return texts.mapInArrow(fingerprint_batches, schema)


def _build_frequency_classes(
    shingle_counts: DataFrame, stage: StagingArea
) -> np.ndarray:
    """Build a hash table of frequency classes from 0 (rare) to 15, each four times as frequent as the previous one."""
    totals = aggregate(shingle_counts, ["shingle"], n_sets="sum(n_sets)").where(
        f"n_sets > {MAX_EXPANDED_COLUMN_SIZE}"
    )
    level_expr = (
        f"tinyint(least(15, 1 + floor(log(4, n_sets / {MAX_EXPANDED_COLUMN_SIZE}))))"
    )
    count_exprs = {str(level): f"count_if(level >= {level})" for level in range(1, 17)}
    common_shingles = stage(project(totals, "shingle", level=level_expr), **count_exprs)
    min_level = next(
        level
        for level in count_exprs
        if common_shingles.figures[level] <= MAX_COMMON_SHINGLES
    )
    top_shingles = common_shingles.rows.where(f"level >= {min_level}").toArrow()
    classes = np.zeros(16 << len(top_shingles).bit_length(), np.uint8)
    np.maximum.at(
        classes,
        top_shingles["shingle"].to_numpy() & (len(classes) - 1),
        top_shingles["level"].to_numpy().view(np.uint8),
    )
    return classes


def _prefix_entries(
    texts: DataFrame, similarity: JaccardRule, frequency_classes: np.ndarray
) -> DataFrame:
    """Return the matrix entries of each set's prefix. Common shingles are salted with the set key to avoid skew."""
    schema = "column bigint, common boolean, set_key bigint, size int"
    arrow_schema = ddl_to_arrow_schema(schema)
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(frequency_classes)

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_table = broadcast_classes.value
        seen_keys = np.empty(0, np.int64)
        for batch in slices(batches):
            sets = similarity.sets(batch["text"])
            keys, row_indices = np.unique(fingerprints(sets), return_index=True)
            is_new = ~np.isin(keys, seen_keys, assume_unique=True)
            keys, sets, seen_keys = (
                keys[is_new],
                sets.take(row_indices[is_new]),
                np.append(seen_keys[-20_000:], keys[is_new]),
            )
            levels = class_table[
                sets.values.view(np.int64) & (len(class_table) - 1)
            ].astype(np.uint64)
            sorted_sets = RaggedArray(
                sets.values | (levels << SHINGLE_BITS), sets.offsets
            ).sorted()
            prefixes = sorted_sets.heads(similarity.prefix_length(sets.lengths))
            set_indices = prefixes.owners
            is_common = prefixes.values >> SHINGLE_BITS > 0
            column = prefixes.values.view(np.int64) ^ (keys[set_indices] * is_common)
            yield make_record_batch(
                arrow_schema,
                column=column,
                common=is_common,
                set_key=keys[set_indices],
                size=sets.lengths[set_indices],
            )

    return texts.select("text").mapInArrow(extract_prefixes, schema)


def _rebatch_by_column(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rebatch entries sorted by matrix column so that no column spans two batches, and drop duplicate entries."""
    carryover = None
    for batch in batches:
        fields = [field.to_numpy(zero_copy_only=False) for field in batch.columns]
        fields = (
            [np.concatenate(parts) for parts in zip(carryover, fields)]
            if carryover
            else fields
        )
        is_first = run_start_mask(fields[0]) | run_start_mask(fields[2])
        fields = [field[is_first] for field in fields]
        last_column_start = np.searchsorted(fields[0], fields[0][-1])
        carryover = [field[last_column_start:] for field in fields]
        yield [field[:last_column_start] for field in fields]
    if carryover:
        yield carryover


def _candidate_edges(
    texts: DataFrame, similarity: JaccardRule, frequency_classes: np.ndarray
) -> DataFrame:
    """Return edges over set keys and long columns such that any two matching sets are connected."""
    schema = "set_key bigint, partner bigint, long_column bigint, needed bigint"
    arrow_schema = ddl_to_arrow_schema(schema)

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for column, is_common, key, size in _rebatch_by_column(batches):
            size = size.astype(np.int64)
            run_lengths = np.diff(
                np.flatnonzero(run_start_mask(column)), append=len(column)
            )
            column_size = np.repeat(run_lengths, run_lengths)
            is_long = is_common | (column_size > MAX_EXPANDED_COLUMN_SIZE)
            unsalted_column = (column ^ (key * is_common))[is_long]
            min_count = similarity.allowance(size[is_long]) + 1
            yield make_record_batch(
                arrow_schema,
                set_key=key[is_long],
                long_column=unsalted_column,
                needed=min_count,
            )

            pair_counts = (column_size - 1 - concat_ranges(0, run_lengths)) * ~is_long
            left = np.repeat(np.arange(len(key)), pair_counts)
            right = concat_ranges(np.arange(1, len(key) + 1), pair_counts)
            passes_size_filter = similarity.least_overlap(
                size[left], size[right]
            ) <= np.minimum(size[left], size[right])
            left = left[passes_size_filter]
            right = right[passes_size_filter]
            min_count = similarity.least_prefix_overlap(size[left], size[right])
            yield make_record_batch(
                arrow_schema, set_key=key[left], partner=key[right], needed=min_count
            )

    entries = _prefix_entries(texts, similarity, frequency_classes)
    sorted_entries = entries.repartition("column").sortWithinPartitions(
        "column", "set_key"
    )
    overlaps = aggregate(
        sorted_entries.mapInArrow(generate_candidates, schema),
        ["set_key", "partner"],
        enough="count(1) >= min(needed)",
        long_columns="collect_list(long_column)",
    ).where("enough")
    # Duplicates in a large cluster connect the same columns, so most of their edges are identical.
    return project(
        overlaps,
        a="coalesce(partner, array_min(long_columns))",
        b="explode(array_append(long_columns, set_key))",
    )
