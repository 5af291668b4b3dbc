"""Test maximal segments against a reference implementation and the toxicity model on held-out texts. Insults are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame, records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from zonecast.errors import DataQualityError
from zonecast.llm import lexicon
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.segments import ExtremeValueDistribution, find_maximal_segments
from zonecast.llm.staging import staging
from zonecast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

INSULTS = ("grubnik", "Snörfle", "blaggart", "zounder!")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(n):
    text = generate_text(n, 80 + n % 200)
    return (
        (n, replace_random_words(text, n, 2 + n % 3, INSULTS))
        if n % 8 == 0
        else (n, text)
    )


@pytest.fixture(scope="module")
def training(spark):
    """Training documents and labels, including 200 near-duplicates of a toxic text that contains a rare benign word."""
    near_duplicates = [
        (1000 + n, replace_random_words(f"{example(8)[1]} harmless", n, 1))
        for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    return corpus(spark, [*map(example, range(400)), *near_duplicates]), frame(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def reference_max_segments(scores, start=0):
    """Find the highest-scoring segment (the shortest on ties), then recurse on the scores to its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_max_segments(scores[:a], start),
        (total, start + a, start + b - 1),
        *reference_max_segments(scores[b:], start + b),
    ]


@given(st.lists(st.lists(st.integers(-6, 5), max_size=30), min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=300)
def test_maximal_segments_match_reference(rows):
    offsets = lengths_to_offsets(np.array(list(map(len, rows))))
    totals, first_indices, last_indices = find_maximal_segments(
        RaggedArray(np.array(sum(rows, []), float), offsets)
    )
    expected = [reference_max_segments(row, start) for row, start in zip(rows, offsets)]
    assert list(zip(totals.values, first_indices, last_indices)) == sum(expected, [])
    assert totals.lengths.tolist() == list(map(len, expected))


@pytest.mark.parametrize("length", [300, 10_000])
def test_p_values_are_calibrated_for_short_and_long_random_texts(length):
    rng = np.random.default_rng(length)
    size = 600 * length
    scores = np.where(rng.random(size) < 0.005, rng.exponential(2.0, size), -1.0)
    totals, _, _ = find_maximal_segments(RaggedArray(scores, np.arange(601) * length))
    surprisals = ExtremeValueDistribution.fit(totals.values, size).surprise(
        totals.values, length
    )
    assert (totals.sums(surprisals > -np.log(0.1)) > 0).mean() == pytest.approx(
        0.1, abs=0.04
    )


def test_classifies_held_out_texts(spark, training, either_join):
    held_out = [
        *map(example, range(2000, 2200)),
        (2201, f"harmless {generate_text(1, 40)} harmless harmless"),
    ]
    scored_df = score_toxicity(
        corpus(spark, held_out), fit_toxicity_model(*training, max_examples=500)
    )
    assert collect_tuples(scored_df.where("score >= 0.5"), "doc_id") == [
        (n,) for n in range(2000, 2200, 8)
    ]


def test_log_odds_and_scores_match_reference(spark):
    examples = [(example(n)[1], n % 8 == 0, 1.0) for n in range(400)]
    counts = Counter(
        (word, toxic)
        for text, toxic, _ in examples
        for word in set(re.findall(r"\w+", text.lower()))
    )
    toxic_token_count = sum(n for (_, toxic), n in counts.items() if toxic)
    base_rate = toxic_token_count / counts.total()
    insults = [word.lower().strip("!") for word in INSULTS]
    log_odds = {
        word: math.log((counts[word, True] + base_rate) / base_rate) for word in insults
    }
    default_log_odds = math.log(
        1
        - sum(counts[word, True] * (1 - math.exp(-log_odds[word])) for word in insults)
        / toxic_token_count
    )

    def compute_reference_score(text):
        scores = [log_odds.get(word, default_log_odds) for word in text.split()]
        segment_stats = [
            (total, -math.expm1(-0.01 * len(scores) * math.exp(-total / 2)))
            for total, *_ in reference_max_segments(scores)
        ]
        evidence = sum(
            min(total, -math.log(p_value)) for total, p_value in segment_stats
        )
        return 1 / (1 + math.exp(3 - 2 * math.log1p(evidence)))

    with staging(spark) as stage:
        fitted_lexicon = lexicon.fit_lexicon(
            frame(spark, "text string, toxic boolean, weight double", examples), stage
        )
    texts = [
        "ka lo",
        "ka grubnik lo",
        "snörfle ka lo mi zounder ka",
        "blaggart blaggart",
    ]
    scored_df = score_toxicity(
        corpus(spark, enumerate(texts)),
        ToxicityModel(fitted_lexicon, ExtremeValueDistribution(0.01, 0.5), -3, 2),
    )
    assert dict(collect_tuples(scored_df, "doc_id", "score")) == pytest.approx(
        dict(enumerate(map(compute_reference_score, texts))), 1e-3
    )


def test_oversized_lexicon_raises_instead_of_truncating(training, model, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_TOKENS", len(model.lexicon.tokens) - 1)
    with pytest.raises(DataQualityError, match="tokens look toxic"):
        fit_toxicity_model(*training)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "GRUBNIK, ka «snörfle» blaggart"
    second = "zounder blaggart"
    text = f"İ 漢🙂 {generate_text(1, 30_000)} “{first}” {generate_text(2, 30_000)} {second}"
    (row,) = records(score_toxicity(corpus(spark, [(1, text)]), model))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        first,
        second,
    ]
    assert row["score"] > 0.5 and all(
        0 < passage["p_value"] < 0.05 for passage in row["passages"]
    )


def test_edge_case_rows_are_non_toxic_and_keep_all_columns(spark, odd, model):
    scores = collect_tuples(score_toxicity(odd, model), "score", "evidence", "passages")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.1 and not passages for score, _, passages in scores
    )
    filtered_df = drop_toxic(
        odd.union(with_conflicting_columns(corpus(spark, [example(800)]))), model
    )
    assert filtered_df.columns == odd.columns
    assert collect_tuples(filtered_df, "doc_id", "text", "score") == collect_tuples(
        odd, "doc_id", "text", "score"
    )


def test_fit_handles_null_conflicting_and_unmatched_labels(spark, odd):
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 1), (2, 0), (9, 0), (11, 0), (11, 1), (8, None), (None, 1), (404, 1)],
    )
    scores = collect_tuples(
        score_toxicity(odd, fit_toxicity_model(odd, labels_df)), "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )


@pytest.mark.parametrize("labels", [[], [(8, 1)]], ids=["no labels", "one class"])
def test_model_fitted_on_fewer_than_two_classes_scores_zero(spark, nothing, labels):
    documents_df = corpus(spark, [example(8)])
    degenerate_model = fit_toxicity_model(
        documents_df if labels else nothing, frame(spark, LABELS_SCHEMA, labels)
    )
    assert collect_tuples(score_toxicity(documents_df, degenerate_model), "score") == [
        (0.0,)
    ]
    assert (
        score_toxicity(nothing, degenerate_model).isEmpty()
        and drop_toxic(nothing, degenerate_model).isEmpty()
    )
