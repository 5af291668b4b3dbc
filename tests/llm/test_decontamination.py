"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re
from collections import Counter

import pytest

from tests.helpers import frame, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    shingle_set,
)
from zonecast.llm.decontamination import (
    ContainmentRule,
    decontaminate,
    find_contamination,
)
from zonecast.llm.tables import SCHEMAS

COLUMNS = ("doc_id", "item_id", "n_shingles", "n_shared")
EDGE_CASE_ITEMS = [
    (1, None),
    (2, " ?! "),
    *[(3, "Two, words.")] * 2,
    (3, "not there"),
    (None, " ".join(generate_text(2, 80).split()[10:30])),
    (5, " ".join(generate_text(1, 120_000).split()[-4000:])),
]


def benchmark(spark, items):
    return frame(spark, SCHEMAS["benchmark"], items).selectExpr(
        "*", "1 AS words", "2 AS item"
    )


def brute_force_contamination(rows, items, rule):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    matches = Counter()
    for item_id, item in set(items):
        width = min(rule.width, len(tokenize(item)))
        item_shingles = shingle_set(tokenize(item), width)
        for doc_id, text, *_ in rows if item_shingles else []:
            n_shared = len(item_shingles & shingle_set(tokenize(text), width))
            if 100 * n_shared >= rule.percent * len(item_shingles):
                matches[doc_id, item_id, len(item_shingles), n_shared] += 1
    return matches


@pytest.mark.parametrize("rule", [ContainmentRule(), ContainmentRule(3, 50)])
def test_matches_brute_force_on_full_edited_and_partial_items(spark, either_join, rule):
    items = [
        (n, generate_text(900 + n, length))
        for n, length in enumerate([3, 5, 6, 9, 14, 20, 21, 37, 70, 200])
    ]
    rows = []
    for n in range(150):
        item = items[n % len(items)][1]
        truncated = " ".join(item.split()[: len(item.split()) * (40 + n // 3) // 100])
        variant = [
            item.upper().replace(" ", ",\n"),
            replace_random_words(item, n, 1),
            truncated,
        ][n % 3]
        rows.append(
            (
                n,
                f"{generate_text(n, n % 7 * 100)} {variant} {generate_text(n + 300, n % 4 * 50)}",
            )
        )
    expected = brute_force_contamination(rows, items, rule)

    assert 60 < len(expected) < 150
    matches_df = find_contamination(corpus(spark, rows), benchmark(spark, items), rule)
    assert Counter(collect_tuples(matches_df, *COLUMNS)) == expected


def test_containment_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    docs_df = corpus(spark, [(n, " ".join(words[:n])) for n in (11, 12)])
    assert collect_tuples(
        find_contamination(docs_df, benchmark(spark, [(1, " ".join(words))]))
    ) == [(12, 1, 10, 8, 0.8)]


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (n, " ".join(f"q{n}w{position}" for position in range(12)))
        for n in range(10_000)
    ]
    matches_df = find_contamination(
        corpus(spark, [(1, "\n".join(text for _, text in items))]),
        benchmark(spark, items),
    )
    assert collect_tuples(matches_df, *COLUMNS) == [(1, n, 8, 8) for n in range(10_000)]


def test_handles_edge_case_documents_and_items(spark, odd, either_join):
    matches_df = find_contamination(odd, benchmark(spark, EDGE_CASE_ITEMS))
    assert Counter(collect_tuples(matches_df, *COLUMNS)) == brute_force_contamination(
        EDGE_CASE_ROWS, EDGE_CASE_ITEMS, ContainmentRule()
    )

    clean_df = decontaminate(odd, benchmark(spark, EDGE_CASE_ITEMS))
    assert clean_df.columns == odd.columns
    expected_ids = [1, 2, 3, 4, 7, 8, 10, 11, None, None, -(2**63), 2**63 - 1]
    assert Counter(collect_tuples(clean_df, "doc_id", "row_key")) == Counter(
        (doc_id, "extra") for doc_id in expected_ids
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark, odd, nothing):
    assert find_contamination(nothing, benchmark(spark, EDGE_CASE_ITEMS)).isEmpty()
    assert decontaminate(odd, benchmark(spark, [])).count() == len(EDGE_CASE_ROWS)
