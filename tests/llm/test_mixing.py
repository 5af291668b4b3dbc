"""Tests for source mixing: exact targets, totals within half a document of the target, and unbiased sampling."""

from collections import Counter

import pandas as pd
import pytest

from tests.helpers import frame, records, collect_tuples
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, corpus, split_words
from zonecast.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
    source_targets,
)
from zonecast.operators.sizing import MAX_GROUP_ROWS

DEFAULT_RECIPE = MixConfig(cyclic_weights([5, 2, 1]))


def compute_targets(spark, sizes, config):
    sources_df = frame(spark, "source string, source_size bigint", sizes.items())
    return dict(collect_tuples(source_targets(sources_df, config), "source", "target"))


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Weights 5, 2, 1, 5. Capping B and null leaves 990 for weights 2 and 1, which in turn caps source "a".
    actual = compute_targets(
        spark, {"B": 10, "a": 110, "é": 900, None: 0}, DEFAULT_RECIPE
    )
    assert actual == pytest.approx({"B": 30, "a": 330, "é": 660, None: 0})


def test_targets_with_name_weights_size_weights_and_budget_above_all_caps(spark):
    sizes = {"a": 100, "b": 400, None: 900}
    assert compute_targets(
        spark, sizes, MixConfig(weights_by_name({"a": 1, "b": 3}), share=0.5)
    ) == {"a": 175, "b": 525, None: 0}
    assert compute_targets(spark, sizes, MixConfig("sqrt(source_size)", share=0.6)) == {
        "a": 140,
        "b": 280,
        None: 420,
    }
    assert compute_targets(spark, sizes, MixConfig("1", share=9, max_copies=2)) == {
        "a": 200,
        "b": 800,
        None: 1800,
    }


def test_high_cardinality_source_targets_match_iterative_redistribution(spark, setting):
    setting(MAX_GROUP_ROWS, 30_000)
    sizes = {f"host{n}": n * n % 1009 * (n % 7) for n in range(200_000)} | {None: 50}
    expected = plain.source_targets(sizes, [5, 2, 1], 3)
    actual = compute_targets(spark, sizes, DEFAULT_RECIPE)
    assert (
        actual.keys() == expected.keys()
        and max(abs(actual[name] - expected[name]) for name in sizes) < 1e-6
    )


def test_rounding_matches_pivotal_sampling_distribution(spark):
    # Every source has the same five documents, so the sources are 3,000 independent draws.
    sizes, num_draws = [9, 7, 4, 3, 1], 3000
    rows = [
        (5 * n + i, "w " * size, None, f"s{n}")
        for n in range(num_draws)
        for i, size in enumerate(sizes)
    ]
    copies = [
        c
        for _, c in sorted(
            collect_tuples(
                plan_mix(corpus(spark, rows), MixConfig("1", share=0.375)),
                "doc_id",
                "copies",
            )
        )
    ]
    observed = Counter(zip(*[iter(copies)] * 5))
    probabilities = plain.pivotal_sample_probabilities(sizes, 0.375)
    assert observed.keys() <= probabilities.keys()
    assert all(
        abs(observed[outcome] - num_draws * p) < 4 * (num_draws * p) ** 0.5
        for outcome, p in probabilities.items()
    )


def test_deep_sampling_tree_meets_targets_without_size_bias(spark, either_join):
    rows = [
        (n, "w " * (40 if n % 7 == 0 else 1 + n % 5), None, "hot" if n % 4 else "cold")
        for n in range(4000)
    ]
    config = MixConfig(weights_by_name({"hot": 2, "cold": 3}), fan_in=16)
    plan_pdf = pd.DataFrame(records(plan_mix(corpus(spark, rows), config)))

    for _, source_group in plan_pdf.groupby("source"):
        rate = source_group.target.iloc[0] / source_group.source_size.iloc[0]
        assert abs(source_group.taken.sum() - source_group.target.iloc[0]) <= 20
        assert set(source_group.copies) == {int(rate), int(rate) + 1}
        for _, size_group in source_group.groupby("size"):
            assert size_group.copies.mean() == pytest.approx(
                rate, abs=2 / len(size_group) ** 0.5
            )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, "w " * (1 + n % 9), None, f"s{n % 3}") for n in range(600)]
    plan = collect_tuples(plan_mix(corpus(spark, rows), DEFAULT_RECIPE))
    assert (
        collect_tuples(
            plan_mix(corpus(spark, rows[::-1]).repartition(7), DEFAULT_RECIPE)
        )
        == plan
    )
    assert (
        collect_tuples(
            plan_mix(corpus(spark, rows), MixConfig(DEFAULT_RECIPE.weight, seed=1))
        )
        != plan
    )


def test_edge_case_rows_are_planned_and_replicated_with_all_columns(odd):
    plan = records(plan_mix(odd, DEFAULT_RECIPE))
    mixed_df = mix_sources(odd, DEFAULT_RECIPE)
    expected_sizes = Counter(
        (doc_id, source, len(split_words(text)))
        for doc_id, text, _, source in EDGE_CASE_ROWS
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in plan)
        == expected_sizes
    )
    assert all(0 <= row["copies"] <= 3 * bool(row["size"]) for row in plan)

    assert mixed_df.columns == odd.columns
    planned_counts = Counter(
        (row["doc_id"], row["source"], "extra")
        for row in plan
        for _ in range(row["copies"])
    )
    assert (
        Counter(collect_tuples(mixed_df, "doc_id", "source", "copies"))
        == planned_counts
    )


def test_empty_corpus_returns_empty_mix(nothing):
    assert (
        plan_mix(nothing, DEFAULT_RECIPE).isEmpty()
        and mix_sources(nothing, DEFAULT_RECIPE).isEmpty()
    )
