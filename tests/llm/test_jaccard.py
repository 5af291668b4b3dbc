"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    shingle_set,
    split_words,
)
from zonecast.llm import incidence, jaccard, tiles
from zonecast.llm.incidence import JaccardRule
from zonecast.llm.jaccard import drop_near_duplicates, jaccard_join
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets


def brute_force_jaccard_join(rows, similarity):
    sets = [
        shingle_set(
            split_words((text or "").encode().lower().decode()), similarity.width
        )
        for _, text, *_ in rows
    ]
    neighbors = [
        {
            j
            for j, b in enumerate(sets)
            if a and i != j and 100 * len(a & b) >= similarity.percent * len(a | b)
        }
        for i, a in enumerate(sets)
    ]
    expected = Counter()
    for i, row in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        expected[row[0], len(sets[i]), component_id, len(neighbors[i])] += 1
    return expected


@pytest.fixture(scope="module")
def crowded():
    """Return corpus rows with heavy overlap.

    Includes a large near-duplicate cluster, exact duplicates, a chain of incremental edits, increasingly
    long prefixes of one text, and many texts that share a passage.
    """
    base = generate_text(1, 150)
    passage = generate_text(2, 90)
    words = generate_text(3, 260).split()
    chain = [generate_text(4, 130)]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], 500 + step, 1))
    texts = (
        [replace_random_words(base, seed, seed % 5) for seed in range(110)]
        + chain
        + [replace_random_words(base, 1, 1).upper()] * 4
    )
    texts += [" ".join(words[:length]) for length in range(1, 260, 4)]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(40)] + [
        generate_text(200 + n, 5 * n) for n in range(30)
    ]
    texts += [
        replace_random_words(generate_text(200 + n, 5 * n), n, 1) for n in range(1, 30)
    ]
    return [(n * 7919 % 1009, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "panel_rows"),
    [(JaccardRule(3, 90), 8), (JaccardRule(5, 80), 1024), (JaccardRule(2, 50), 16)],
)
def test_components_and_edge_counts_match_brute_force(
    spark, crowded, similarity, panel_rows
):
    actual = collect_tuples(
        jaccard_join(corpus(spark, crowded), similarity, panel_rows)
    )
    assert Counter(actual) == brute_force_jaccard_join(crowded, similarity)


def test_result_does_not_depend_on_common_shingle_detection(
    spark, crowded, monkeypatch, setting, either_join
):
    monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    assert Counter(
        collect_tuples(jaccard_join(corpus(spark, crowded), panel_rows=32))
    ) == brute_force_jaccard_join(crowded, JaccardRule())


def test_skipping_already_connected_pairs_does_not_change_result(spark, crowded):
    similarity = JaccardRule(3, 88)
    component_ids = {
        (component_id,)
        for _, _, component_id, _ in brute_force_jaccard_join(crowded, similarity)
    }
    assert collect_tuples(
        drop_near_duplicates(corpus(spark, crowded), similarity, panel_rows=2), "doc_id"
    ) == sorted(component_ids)


@pytest.fixture
def shipped(monkeypatch):
    """Record how many texts each block product sends to its tiles."""
    counts = []
    original_multiply = tiles.BlockProduct._multiply
    monkeypatch.setattr(
        tiles.BlockProduct,
        "_multiply",
        lambda self, df: counts.append(df.count()) or original_multiply(self, df),
    )
    return counts


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, shipped):
    rows = [(n, replace_random_words(generate_text(1, 150), n, 1)) for n in range(2000)]
    assert collect_tuples(
        drop_near_duplicates(corpus(spark, rows), panel_rows=20), "doc_id"
    ) == [(0,)]
    assert sum(shipped) < 4 * len(rows)


def test_counts_edges_in_large_cluster_without_all_pairs_comparison(spark, shipped):
    base = generate_text(1, 150)
    outliers = [(n, replace_random_words(base, n, 2 + n % 3)) for n in range(800, 809)]
    rows = (
        [(n, replace_random_words(base, n % 700, 1)) for n in range(800)]
        + outliers
        + [(5, replace_random_words(base, 5, 1))]
    )
    assert Counter(
        collect_tuples(jaccard_join(corpus(spark, rows), panel_rows=20))
    ) == brute_force_jaccard_join(rows, JaccardRule())
    assert sum(shipped) < 2 * len(rows)


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, shipped
):
    def make_page(n, n_unique_words):
        return n, " ".join(
            [
                generate_text(1, 104),
                *(f"page{n}word{position}" for position in range(n_unique_words)),
            ]
        )

    rows = [make_page(n, 13 + n % 9) for n in range(300)] + [
        make_page(300, 11),
        make_page(301, 12),
    ]
    expected = brute_force_jaccard_join(rows, JaccardRule())
    assert (
        Counter(collect_tuples(jaccard_join(corpus(spark, rows), panel_rows=10)))
        == expected
    )
    component_ids = sorted({(component_id,) for _, _, component_id, _ in expected})
    assert (
        collect_tuples(
            drop_near_duplicates(corpus(spark, rows), panel_rows=10), "doc_id"
        )
        == component_ids
    )
    assert 1 < len(component_ids) < 250 and sum(shipped) < 5 * len(rows)


@pytest.mark.parametrize("percent", [1, 34, 50, 60, 80, 100])
def test_sets_close_to_same_centre_meet_similarity_threshold(percent):
    similarity = JaccardRule(percent=percent)
    subsets = np.arange(1, 1 << 11)

    def popcount(bits):
        return np.bitwise_count(bits).astype(int)

    for centre in (1 << np.arange(12)) - 1:
        close = subsets[
            similarity.is_close(
                popcount(subsets), popcount(centre), popcount(subsets & centre)
            )
        ]
        assert np.all(
            100 * popcount(close & close[:, None])
            >= percent * popcount(close | close[:, None])
        )
        assert (centre in close) == (centre > 0)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (1, " ".join(words[:10])),
        (2, " ".join(words[:9])),
        (3, " ".join(words[11:])),
        (4, " ".join(words[12:])),
    ]
    components_df = jaccard_join(corpus(spark, rows), JaccardRule(1, 90))
    assert collect_tuples(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_edge_case_rows_match_brute_force(odd):
    assert Counter(collect_tuples(jaccard_join(odd))) == brute_force_jaccard_join(
        EDGE_CASE_ROWS, JaccardRule()
    )


def test_keeps_one_row_per_component_and_preserves_columns(odd, either_join):
    deduped_df = drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    expected = [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 11, None, None, -(2**63)]
    assert Counter(collect_tuples(deduped_df, "doc_id", "repeated")) == Counter(
        (doc_id, "extra") for doc_id in expected
    )


def test_empty_corpus_has_no_components(nothing):
    assert jaccard_join(nothing).isEmpty() and drop_near_duplicates(nothing).isEmpty()


@given(st.integers(1, 100))
@settings(deadline=None, database=None)
def test_prefix_filter_requires_overlap_for_all_feasible_set_sizes(percent):
    similarity = JaccardRule(percent=percent)
    sizes = np.arange(1, 300)
    a, b = np.meshgrid(sizes, sizes)
    feasible = similarity.least_overlap(a, b) <= np.minimum(a, b)
    assert similarity.least_prefix_overlap(a, b)[feasible].min() >= 1


def test_incidence_product_sums_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(incidence, "_DENSE_COLUMNS", 16)
    monkeypatch.setattr(incidence, "_PAIRS_AT_ONCE", 100)
    dense = np.random.default_rng(0).random((90, 120)) < np.linspace(0, 1, 120)
    left, right = (
        RaggedArray(np.nonzero(part)[1], lengths_to_offsets(part.sum(axis=1)))
        for part in (dense[:40], dense[40:])
    )
    assert np.array_equal(
        incidence.incidence_product(left, right), dense[:40].astype(int) @ dense[40:].T
    )
