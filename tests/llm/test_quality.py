"""Tests for quality metrics against a reference implementation, and for outlier bounds on prose and junk text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    load_reference_encoder,
    generate_text,
    split_words,
)
from zonecast.llm.quality import QualityRules, evaluate_quality, measure_quality
from zonecast.llm.tables import load_vocabulary

ETHIOPIC = ("ሀለ", "መ", "ሰረ", "ቀ", "በተ", "ነ", "ከወ", "ዘ", "የደ", "ገ")


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [load_vocabulary(spark, "piece_bpe_32k.model")]


def reference_quality_metrics(text, ids):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    blocks = [ids[: start + 128][-128:] for start in range(0, len(ids), 128)]
    entropies = [
        (
            -sum(
                n / len(block) * math.log(n / len(block), len(block))
                for n in Counter(block).values()
            )
            if block[1:]
            else 1
        )
        for block in blocks
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
        "chars_per_token": len(text) / max(len(ids), 1),
        "byte_fallback_share": sum(3 <= token < 259 for token in ids)
        / max(len(ids), 1),
        "token_entropy": sum(entropies) / max(len(entropies), 1),
    }


def test_metrics_match_reference(spark, vocabularies):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A ",
        "é",
        "\n",
        "\r\n",
        " ",
        "<#",
        "\x0b",
        "\xa0",
        "ሀ",
    ]
    texts = (
        [row[1] for row in EDGE_CASE_ROWS]
        + ["".join(rng.choices(fragments, k=n % 70)) for n in range(300)]
        + ["a a a a"]
    )
    encode = load_reference_encoder("piece_bpe_32k.model")
    expected = [
        {"doc_id": n, **reference_quality_metrics(text or "", encode(text or ""))}
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        measure_quality(corpus(spark, enumerate(texts)), vocabularies).drop(
            "lang", "script"
        ),
        expected,
    )


def test_outlier_bounds_are_computed_per_language_or_script(
    spark, vocabularies, either_join
):
    baseline_rows = [(0, generate_text(n, 200), "xx") for n in range(30)] + [
        (0, generate_text(n, 200, ETHIOPIC), "am") for n in range(30)
    ]
    # The low-quality texts are synthetic test data.
    cases = {
        (generate_text(50, 200).upper().replace(" ", "!! "), "xx"): False,
        (generate_text(51, 200, ETHIOPIC), "xx"): False,
        (generate_text(51, 200, ETHIOPIC), None): True,
        (generate_text(52, 200), "rare"): True,
        (generate_text(52, 200).replace(" ", " | | "), "rare"): False,
        (generate_text(53, 200, "αβγδεζηθικ").replace(" ", "### "), None): True,
        (generate_text(54, 49), "xx"): False,
        (" ".join([generate_text(55, 100)] * 2), "xx"): False,
    }
    quality_df = evaluate_quality(
        corpus(spark, baseline_rows + [(n, *case) for n, case in enumerate(cases, 1)]),
        vocabularies,
    )
    assert [is_kept for _, is_kept in collect_tuples(quality_df, "doc_id", "kept")] == [
        True
    ] * len(baseline_rows) + list(cases.values())


def test_base_thresholds_are_inclusive(spark, vocabularies):
    def make_text(num_unique, num_repeated):
        return " ".join([f"w{n}" for n in range(num_unique)] + ["again"] * num_repeated)

    rows = enumerate(
        [make_text(50, 0), make_text(49, 0), make_text(25, 25), make_text(25, 26)]
    )
    quality_df = evaluate_quality(corpus(spark, rows), vocabularies)
    assert dict(collect_tuples(quality_df, "doc_id", "base_failed")) == {
        0: False,
        1: True,
        2: False,
        3: True,
    }


def test_evaluates_every_edge_case_row(odd, vocabularies):
    results = records(evaluate_quality(odd, vocabularies, QualityRules(min_group=2)))
    expected = Counter(
        (doc_id, len(split_words(text)) >= 50) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], row["kept"]) for row in results) == expected


def test_empty_corpus_returns_empty_result(nothing, vocabularies):
    assert evaluate_quality(nothing, vocabularies).isEmpty()


def test_filter_matches_reference_iqr_bounds(spark, vocabularies):
    def make_mixed_script_text(n):
        return f"{generate_text(n, 60)} {generate_text(n, n % 50 * (n % 3), ETHIOPIC)} {'ka ' * (n % 23)}"

    rows = [
        (
            n,
            make_mixed_script_text(n) if n % 10 else generate_text(n, 20),
            "aa" if n % 4 else "bb",
        )
        for n in range(300)
    ]
    quality_pdf = evaluate_quality(
        corpus(spark, rows), vocabularies, QualityRules(sigmas=1.1)
    ).toPandas()
    expected_mask = ~quality_pdf.base_failed
    for metric, min_margin in {
        "chars_per_token": 0.4,
        "byte_fallback_share": 0.05,
        "token_entropy": 0.06,
    }.items():
        for lang, lang_group in quality_pdf[~quality_pdf.base_failed].groupby("lang"):
            q1, median, q3 = np.quantile(lang_group[metric].round(3), [0.25, 0.5, 0.75])
            margin = max(1.1 * (q3 - q1) / 1.349, min_margin)
            expected_mask &= (quality_pdf.lang != lang) | quality_pdf[metric].between(
                median - margin, median + margin
            )
    assert (
        list(quality_pdf.kept) == list(expected_mask)
        and 100 < expected_mask.sum() < 260
    )
