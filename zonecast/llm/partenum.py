"""Find all word pairs at edit distance one using PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

A word's bag (multiset) of letters is a binary vector with dimensions such as "first e" and "second e".
An edit flips one or two dimensions. The dimensions are split into parts, and for each pair of parts a
bag gets a signature that hashes all the remaining parts. Bags within Hamming distance two must share
a signature, so an equi-join finds them all.

Anagrams share a bag, so their signatures are computed once. Successive occurrences of a letter fall in
different parts, so the number of bags per signature is bounded by the alphabet size rather than the
corpus size. Each verified bag pair identifies the removed and added letters. Word pairs are verified
by applying that edit, which avoids a cross join between the anagrams of both bags.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    prevent_inlining,
    project,
)
from zonecast.llm.staging import StagingArea, StagedTable, lookup

_LETTERS_TEMPLATE = "regexp_extract_all({}, '(?s).', 0)"
# A dimension packs a code point into the high 32 bits and its occurrence number into the low 32 bits.
_DIMENSIONS_EXPR = (
    f"flatten(transform(array_distinct({_LETTERS_TEMPLATE.format('bag')}), letter -> transform("
    "sequence(1, length(bag) - length(replace(bag, letter))), nth -> shiftleft(bigint(ascii(letter)), 32) + nth)))"
)
_OCCURRENCE_TEMPLATE = f"({{}} & {(1 << 32) - 1})"
_SIGNATURES_PER_TASK = 1_000_000
# Comparing two words costs about as much as trying this many edits.
_EDITS_PER_COMPARISON = 8


def find_near_pairs(
    words: StagedTable, num_parts: int, stage: StagingArea
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as word, n, other and other_n.

    ``words`` must contain distinct, non-empty ``word`` values with their counts ``n``. Increasing
    ``num_parts`` gives more signatures per bag and fewer false positives without changing the result.
    """
    word_bags = stage(
        derive(
            words.rows,
            bag=f"array_join(sort_array({_LETTERS_TEMPLATE.format('word')}), '')",
        )
    )
    anagram_counts = aggregate(word_bags.rows, ["bag"], anagrams="count(1)")
    bags = stage(
        derive(
            anagram_counts, vector=_DIMENSIONS_EXPR, id="monotonically_increasing_id()"
        )
    )
    edits = stage(
        _verify_bag_pairs(stage(find_candidate_bag_pairs(bags, num_parts)), bags)
    )
    return _verify_word_pairs(word_bags, edits, stage)


def find_candidate_bag_pairs(bags: StagedTable, num_parts: int) -> DataFrame:
    """Return ``id`` and ``other_id`` for bags sharing a signature. The other bag is the same size or one letter smaller."""
    part_pairs = list(combinations(range(num_parts), 2))
    part_expr = f"pmod(shiftright(dimension, 32) + {_OCCURRENCE_TEMPLATE.format('dimension')}, {num_parts})"
    projections = {
        f"part{part}": _xor_aggregate(
            f"if({part_expr} = {part}, xxhash64(dimension), 0L)"
        )
        for part in range(num_parts)
    }
    parallelism = bags.rows.sparkSession.sparkContext.defaultParallelism
    projected = project(
        bags.rows.repartition(
            max(parallelism, bags.count * len(part_pairs) // _SIGNATURES_PER_TASK), "id"
        ),
        "id",
        letters="size(vector)",
        # XOR-folding to 64 bits never increases Hamming distance and prunes most false positives in the join.
        folded=_xor_aggregate("shiftleft(1L, int(xxhash64(dimension) & 63))"),
        **projections,
    )
    signature_exprs = (
        f"xxhash64({index}, {', '.join(name for part, name in enumerate(projections) if part not in excluded_parts)})"
        for index, excluded_parts in enumerate(part_pairs)
    )
    signatures = project(
        projected,
        "id",
        "letters",
        "folded",
        signature=f"explode({array_of(signature_exprs)})",
    )
    joined = signatures.alias("a").join(
        signatures.alias("b").hint("merge"), "signature"
    )
    ordered_pairs = joined.where(
        "a.letters = b.letters + 1 OR a.letters = b.letters AND a.id < b.id"
    )
    return project(
        ordered_pairs.where("bit_count(a.folded ^ b.folded) <= 2"),
        id="a.id",
        other_id="b.id",
    ).distinct()


def _xor_aggregate(term: str) -> str:
    return f"aggregate(vector, 0L, (bits, dimension) -> bits ^ {term})"


def _verify_bag_pairs(candidates: StagedTable, bags: StagedTable) -> DataFrame:
    """Return pairs within Hamming distance two, with the removed letter (``leaves``) and any added letter (``enters``)."""
    other_bags = bags.select(
        other_id="id", other_bag="bag", other_vector="vector", other_anagrams="anagrams"
    )
    pairs = lookup(lookup(candidates.rows, bags, "id"), other_bags, "other_id")
    verified = derive(
        pairs, lost=prevent_inlining("array_except(vector, other_vector)")
    ).where("size(lost) = 1")
    added_dimension = "get(array_except(other_vector, vector), 0)"
    return project(
        verified,
        "bag",
        "other_bag",
        leaves="substr(bag, int(array_position(vector, lost[0])), 1)",
        enters=f"coalesce(substr(other_bag, int(array_position(other_vector, {added_dimension})), 1), '')",
        many_places=f"{_OCCURRENCE_TEMPLATE.format('lost[0]')} > {_EDITS_PER_COMPARISON} * other_anagrams",
    )


def _verify_word_pairs(
    word_bags: StagedTable, edits: StagedTable, stage: StagingArea
) -> DataFrame:
    """Apply each bag's edits to its words and keep the results that match a word in the other bag.

    An edit is normally tried at every occurrence of the removed letter. If a long word has far more
    occurrences than the other bag has words, it is tried only at the first mismatch with each of those words.
    """
    letters = _LETTERS_TEMPLATE.format("word")
    other_letters = _LETTERS_TEMPLATE.format("other")
    word_edits = lookup(word_bags.rows, edits, "bag")
    all_occurrences = derive(
        word_edits.where("NOT many_places").selectExpr(
            "*", f"posexplode({letters}) AS (place, letter)"
        ),
        place="place + 1",
    ).where("letter = leaves")
    first_mismatches = derive(
        lookup(
            stage(word_edits.where("many_places")).rows,
            word_bags.select(other_bag="bag", other="word"),
            "other_bag",
        ),
        place=f"int(array_position(zip_with({letters}, {other_letters}, (own, theirs) -> own <=> theirs), false))",
    )
    occurrence_pairs, mismatch_pairs = (
        project(positions, "word", "n", other="overlay(word, enters, place, 1)")
        for positions in (all_occurrences, first_mismatches)
    )
    return lookup(
        occurrence_pairs.union(mismatch_pairs),
        word_bags.select(other="word", other_n="n"),
        "other",
    ).distinct()
