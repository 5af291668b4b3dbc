"""Benchmark decontamination: find short benchmark items in long documents using only Spark SQL functions.

Jaccard sketches do not work here because an item is a tiny fraction of its document. Instead, the
two sides are sketched asymmetrically with the same hash function. Items are grouped into
power-of-two size classes and keep their k smallest shingle hashes, with k set per class. A document
keeps all hashes up to the largest sketch hash of any class whose items it is long enough to contain.

k exceeds the number of shingles a contained item may be missing, so every such item shares at least
one hash with its document and there are no false negatives. Candidates are then verified against
the shingle text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    prevent_inlining,
    project,
)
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
from zonecast.storage.scratch import materialize

_WORDS_EXPR = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{M}\\p{N}]+', 0)"
)
_SHINGLES_EXPR = (
    "array_distinct(transform(sequence(1, greatest(size(words) - width + 1, 1)),"
    " position -> array_join(slice(words, position, width), ' ')))"
)
# Hash matches required beyond the first. This filters out most candidates caused by common phrases.
_SKETCH_MARGIN = 1


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` of the item's distinct ``width``-word shingles.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line
    breaks. An item with fewer than ``width`` words must appear as a whole phrase.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def may_lack(self, size_expr: str) -> str:
        """Return SQL for the maximum number of an item's shingles that a matching document may be missing."""
        return f"int(bigint({size_expr}) * {100 - self.percent} div 100)"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return one row per (document row, contained item): doc_id, item_id, n_shingles, n_shared and containment.

    ``n_shingles`` is the item's distinct shingle count. Null texts and texts without words never
    match, on either side. IDs may be null or duplicated; duplicate benchmark rows count once.
    Texts may be any length and contain any number of items. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    with staging(documents.sparkSession) as stage:
        matches = _find_matches(documents, benchmark, rule, stage)
        columns = ("row_key.doc_id", "item_id", "n_shingles", "n_shared")
        return materialize(
            project(matches, *columns, containment="n_shared / n_shingles")
        )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Return the rows of ``documents`` that contain no benchmark item, preserving all columns."""
    with staging(documents.sparkSession) as stage:
        matched_keys = (
            _find_matches(documents, benchmark, rule, stage)
            .select("row_key")
            .distinct()
        )
        contaminated_keys = checkpoint_table(matched_keys)
    return bloom_filtered_lookup(
        with_row_key(documents), contaminated_keys, "row_key", "left_anti"
    ).select("document.*")


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    stage: StagingArea,
) -> DataFrame:
    texts = project(documents, "text", row_key=ROW_KEY)
    items = stage(_sketch_items(benchmark, rule))
    # Safe to collect: there are at most 32 size classes, plus at most ``width`` shorter widths.
    size_classes = aggregate(
        items.rows,
        ["width", "size_class"],
        cutoff="max(array_max(sketch))",
        least_words=f"min(n_shingles - {rule.may_lack('n_shingles')} + width - 1)",
    ).collect()
    inverted_index = stage(
        project(items.rows, "item", "needed", hash="explode(sketch)")
    )
    hash_matches = bloom_filtered_lookup(
        _sketch_documents(texts, size_classes, rule), inverted_index, "hash"
    )
    candidates = aggregate(
        hash_matches, ["row_key", "item", "needed"], hashes="collect_set(hash)"
    ).where("size(hashes) >= needed")
    return _verify_candidates(
        texts, stage(candidates.select("row_key", "item")), items, rule, stage
    )


def _word_windows_expr(rule: ContainmentRule) -> str:
    """Return SQL for the sliding window starting at each word, null-padded at the end. Hashing skips the nulls."""
    return f"arrays_zip({', '.join(f'slice(words, {offset + 1}, size(words))' for offset in range(rule.width))})"


def _sketch_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    items = project(
        benchmark.select("item_id", "text").distinct(),
        "item_id",
        words=prevent_inlining(_WORDS_EXPR),
    )
    items = derive(
        items.where("size(words) > 0"), width=f"least(size(words), {rule.width})"
    )
    items = derive(items, shingles=_SHINGLES_EXPR, item="monotonically_increasing_id()")
    items = derive(
        items, n_shingles="size(shingles)", size_class="int(ceil(log2(size(shingles))))"
    )
    hashes_expr = f"transform(slice({_word_windows_expr(rule)}, 1, size(words) - width + 1), shingle -> xxhash64(shingle))"
    sketch_size_expr = (
        f"{rule.may_lack('shiftleft(1L, size_class)')} + {1 + _SKETCH_MARGIN}"
    )
    items = derive(
        items,
        sketch=f"slice(sort_array(array_distinct({hashes_expr})), 1, {sketch_size_expr})",
    )
    return derive(items, needed=f"size(sketch) - {rule.may_lack('n_shingles')}").drop(
        "words"
    )


def _sketch_documents(
    texts: DataFrame, size_classes: list[Row], rule: ContainmentRule
) -> DataFrame:
    cutoff_exprs = (
        f"if(size(words) >= {size_class.least_words}, {size_class.cutoff}L, NULL)"
        for size_class in size_classes
    )
    word_columns = [f"word{position}" for position in range(rule.width)]
    tokenized = derive(
        project(texts, "row_key", words=prevent_inlining(_WORDS_EXPR)),
        cutoff=f"array_max({array_of(['bigint(NULL)', *cutoff_exprs])})",
    )
    windows = tokenized.selectExpr(
        "row_key",
        "cutoff",
        f"inline({_word_windows_expr(rule)}) AS ({', '.join(word_columns)})",
    )
    widths = sorted({size_class.width for size_class in size_classes} | {rule.width})
    hash_exprs = [f"xxhash64({', '.join(word_columns[:width])})" for width in widths]
    window_hashes = project(
        windows,
        "row_key",
        "cutoff",
        hash=f"explode({array_of(hash_exprs)})" if hash_exprs[1:] else hash_exprs[0],
    )
    return window_hashes.where("hash <= cutoff").drop("cutoff")


def _verify_candidates(
    texts: DataFrame,
    candidates: StagedTable,
    items: StagedTable,
    rule: ContainmentRule,
    stage: StagingArea,
) -> DataFrame:
    """Count the shingles shared by each candidate (document, item) pair and keep pairs that meet the threshold.

    Documents are not re-shingled for each candidate item, and a phrase shared by many items adds no extra pairs.
    """
    candidate_items = lookup(
        candidates.rows,
        items.select("item", "item_id", "width", "n_shingles", "shingles"),
        "item",
    )
    widths = stage(
        candidate_items.select("row_key", "width").distinct(), at_most=candidates.count
    )
    candidate_docs = stage(
        derive(
            bloom_filtered_lookup(texts, widths, "row_key"),
            suspect="monotonically_increasing_id()",
        )
    )
    item_shingles = project(
        candidate_items,
        "row_key",
        "item",
        "item_id",
        "n_shingles",
        shingle="explode(shingles)",
    )

    tokenized = project(
        candidate_docs.rows,
        "row_key",
        "suspect",
        "width",
        words=prevent_inlining(_WORDS_EXPR),
    )
    doc_shingles = project(
        tokenized, "row_key", "suspect", shingle=f"explode({_SHINGLES_EXPR})"
    )
    filtered_shingles = bloom_filtered_lookup(
        doc_shingles, stage(item_shingles.select("shingle").distinct()), "shingle"
    )
    shingle_matches = filtered_shingles.join(
        item_shingles.hint("merge"), ["row_key", "shingle"]
    )
    overlap_counts = aggregate(
        shingle_matches,
        ["row_key", "suspect", "item", "item_id", "n_shingles"],
        n_shared="count(1)",
    )
    return derive(overlap_counts, n_shingles="bigint(n_shingles)").where(
        f"100 * n_shared >= {rule.percent} * n_shingles"
    )
