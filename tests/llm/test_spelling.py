"""Tests for spelling variants against an all-pairs reference. The words and their typos are synthetic test data."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tests.helpers import assert_rows_equal, frame, records, collect_tuples
from tests.llm import plain
from tests.llm.samples import corpus, with_conflicting_columns
from zonecast.llm.spelling import (
    VariantConfig,
    correct_spelling,
    group_variants,
    extract_words,
)


def make_words_df(spark, counts):
    return frame(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    ).repartition(3)


def test_groups_match_all_pairs_reference(spark, either_join):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("aké漢🙂\n", [6, 4, 2, 1, 1, 1], k=rng.randint(1, 7)))
        for _ in range(900)
    }
    counts = {word: rng.choice([1, 2, 2, 2, 4, 4, 8, 20, 50]) for word in sorted(words)}
    config = VariantConfig(min_length=1, min_count=2, dominance=2)
    assert_rows_equal(
        group_variants(make_words_df(spark, counts), config),
        plain.spelling_groups(counts, 1, 2, 2),
    )


@pytest.mark.parametrize("parts", [3, 16])
def test_anagram_grouping_is_independent_of_part_count(spark, parts):
    counts = {
        "".join(word): 5
        for letters in ("listen", "listed", "lister")
        for word in permutations(letters)
    }
    counts |= {"listen": 30, "glisten": 200}
    assert_rows_equal(
        group_variants(make_words_df(spark, counts), VariantConfig(parts=parts)),
        plain.spelling_groups(counts),
    )


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "colour": 700,
        "colours": 140,
        "coloured": 700,
        "collours": 28,
        "collourz": 5,
        "tables": 5,
    }
    counts |= {"cables": 25, "fables": 25, "sables": 4, "table": 900, "tabels": 500}
    groups = {
        row["word"]: row
        for row in records(group_variants(make_words_df(spark, counts)))
    }
    assert (groups["collourz"]["form"], groups["collourz"]["root"]) == (
        "collours",
        "colour",
    )
    assert groups["tables"] == {
        "word": "tables",
        "form": "cables",
        "root": "cables",
        "n": 5,
        "n_near": 2,
        "form_n": 25,
    }
    assert (
        groups["tabels"]["n_near"],
        groups["tabels"]["form"],
        groups["tabels"]["root"],
    ) == (0, None, "tabels")
    assert "sables" not in groups and "table" not in groups


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(2).choices("acgt", k=100_000))
    with_deletion = word[:70_000] + word[70_001:]
    with_substitution = word[:99_000] + "x" + word[99_001:]
    counts = {
        word: 25,
        with_deletion: 5,
        with_substitution: 5,
        word[::-1]: 5,
        None: 9,
        "": 9,
    }
    groups_df = group_variants(
        with_conflicting_columns(make_words_df(spark, counts)).selectExpr(
            "*", "1 AS n", "1 AS bag"
        )
    )
    assert_rows_equal(groups_df, plain.spelling_groups(counts))
    assert groups_df.where("root != word").count() == 2


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLE d'Été×2 naïve_ŠKODA"), (2, None), (None, "a"), (None, "a")]
    expected = [(1, word) for word in ("École", "d", "Été×", "naïve", "koda")] + [
        (None, "a")
    ] * 2
    assert Counter(collect_tuples(extract_words(corpus(spark, rows)))) == Counter(
        expected
    )
    assert collect_tuples(extract_words(corpus(spark, rows), 5), "word") == [
        ("naïve",),
        ("École",),
    ]


def test_grouping_handles_edge_case_rows_and_empty_corpus(odd, nothing):
    counts = Counter(word for (word,) in collect_tuples(extract_words(odd), "word"))
    assert counts["x" * 300_000] == 1
    assert_rows_equal(group_variants(extract_words(odd)), plain.spelling_groups(counts))
    assert group_variants(extract_words(nothing)).isEmpty()


def test_correction_replaces_whole_words_and_preserves_case(spark, either_join):
    pairs = [
        ("colur", "colour"),
        ("colur", "dolur"),
        ("colour", "colour"),
        ("naïv", "naïve"),
        (None, "x"),
        ("a", None),
    ]
    groups_df = frame(spark, "word string, root string", pairs)
    rows = [
        (1, "🙂 Colur, COLUR_colurs a NAïV"),
        (1, "colour"),
        (None, "colur"),
        (None, "colur"),
        (2, None),
        (3, ""),
    ]
    corrected_rows = correct_spelling(
        frame(spark, "doc_id bigint, text string", rows), groups_df
    ).collect()
    expected_corrections = (
        (2, "Colur", "Colour"),
        (9, "COLUR", "COLOUR"),
        (24, "NAïV", "NAïVE"),
    )
    assert Counter(
        (doc_id, text, *map(tuple, corrections))
        for doc_id, text, corrections in corrected_rows
    ) == {
        (1, "🙂 Colour, COLOUR_colurs a NAïVE", *expected_corrections): 1,
        (1, "colour"): 1,
        (None, "colour", (0, "colur", "colour")): 2,
        (2, None): 1,
        (3, ""): 1,
    }


def test_correction_preserves_edge_case_rows_and_columns(spark, odd, nothing):
    long_word = "x" * 300_000
    groups_df = frame(spark, "word string, root string", [(long_word, "y")])
    documents_df = odd.selectExpr("*", "1 AS variants", "1 AS corrected")
    corrected_df = correct_spelling(
        documents_df.selectExpr("*", "1 AS corrections"), groups_df
    ).drop("corrections")
    expected = [
        row | {"text": row["text"] and row["text"].replace(long_word, "y")}
        for row in records(documents_df)
    ]
    assert_rows_equal(corrected_df, expected)
    assert correct_spelling(nothing, groups_df).isEmpty()


def test_rejects_config_that_allows_variant_cycles():
    with pytest.raises(ValueError):
        VariantConfig(dominance=1)
