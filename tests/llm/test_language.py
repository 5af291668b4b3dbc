"""Tests for language identification against reference naive Bayes implementations and held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, corpus, generate_text
from zonecast.errors import DataQualityError
from zonecast.llm import language
from zonecast.llm.language import NgramFeatures, fit_language_model, identify_languages

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:6], "zhu", "ön", "wy", "qa"),
    "cc": ("до", "ми", "ра", "ст"),
}
EXAMPLES = [
    (n, generate_text(n, 60, syllables), lang)
    for n, (lang, syllables) in enumerate([*LANGUAGES.items()] * 8)
][:-1]


def test_predicts_language_of_held_out_texts(spark):
    model = fit_language_model(corpus(spark, EXAMPLES))
    held_out = [
        (n, generate_text(100 + n, 15, syllables).upper(), lang)
        for n, (lang, syllables) in enumerate([*LANGUAGES.items()] * 20)
    ]
    predicted_df = identify_languages(corpus(spark, held_out), model)
    assert collect_tuples(predicted_df, "doc_id", "lang_pred") == [
        row[::2] for row in held_out
    ]


def test_scores_match_dense_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language, "_SCORED_CELLS", 12)
    monkeypatch.setattr(language, "_OPEN_COUNTERS", 1)
    features = NgramFeatures(longest=3, bits=12)

    def vectorize(text):
        return sum(
            np.bincount(buckets.values, minlength=4096)
            for buckets in features.buckets(pa.array([text]))
        )

    counts = np.array(
        [
            sum(vectorize(text) for _, text, label in EXAMPLES if label == lang)
            for lang in LANGUAGES
        ]
    )
    log_probs = np.log(
        (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    texts = ["ka", "mi, lo", "t", "sa ми"]
    joint_scores = np.exp(np.array([log_probs @ vectorize(text) for text in texts])) * [
        8,
        8,
        7,
    ]

    scored_df = identify_languages(
        corpus(spark, enumerate(texts)),
        fit_language_model(corpus(spark, EXAMPLES), features),
    )
    _, predicted_langs, scores = zip(*collect_tuples(scored_df))
    assert list(predicted_langs) == [
        list(LANGUAGES)[best] for best in joint_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        joint_scores.max(axis=1) / joint_scores.sum(axis=1), rel=1e-4
    )


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    def extract_ngrams(text):
        normalized = re.sub(r"[\x00-\x60\x7b-\x7f]+", " ", f" {text.lower()} ")
        return [
            (normalized + "\0")[start : start + size]
            for size in (1, 2)
            for start in range(len(normalized))
        ]

    def compute_joint_score(text, lang):
        lang_examples = [example for _, example, label in EXAMPLES if label == lang]
        counts = Counter(
            ngram for example in lang_examples for ngram in extract_ngrams(example)
        )
        likelihoods = (
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**20)
            for ngram in extract_ngrams(text)
            if ngram in vocabulary
        )
        return len(lang_examples) * math.prod(likelihoods)

    vocabulary = {ngram for _, text, _ in EXAMPLES for ngram in extract_ngrams(text)}
    texts = ["Ka", "mi, 12 lo", "t", "sa ми", "j"]
    model = fit_language_model(
        corpus(spark, EXAMPLES), NgramFeatures(longest=2, bits=20)
    )
    for doc_id, predicted_lang, score in collect_tuples(
        identify_languages(corpus(spark, enumerate(texts)), model)
    ):
        joint_scores = {
            lang: compute_joint_score(texts[doc_id], lang) for lang in LANGUAGES
        }
        assert predicted_lang == max(
            joint_scores, key=joint_scores.get
        ) and score == pytest.approx(
            joint_scores[predicted_lang] / sum(joint_scores.values()), 1e-4
        )


def test_only_texts_without_letters_are_undetermined(odd):
    predictions = collect_tuples(identify_languages(odd, fit_language_model(odd)))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    } == {(n, 0) for n in (1, 2, 3, 7, None)}
    assert all(
        0.5 <= score <= 1 and lang in ("xx", "yy")
        for _, lang, score in predictions
        if lang != "und"
    )


def test_breaks_ties_alphabetically(spark):
    documents_df = corpus(spark, [(1, "same", "b"), (2, "same", "a")])
    assert collect_tuples(
        identify_languages(documents_df, fit_language_model(documents_df))
    ) == [(1, "a", 0.5), (2, "a", 0.5)]


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark, nothing):
    model = fit_language_model(nothing)
    assert identify_languages(nothing, model).isEmpty()
    assert collect_tuples(identify_languages(corpus(spark, [(1, "word")]), model)) == [
        (1, "und", 0.0)
    ]


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(DataQualityError):
        fit_language_model(corpus(spark, EXAMPLES), NgramFeatures(bits=24))
