"""Document quality filters based on count heuristics, followed by fertility metrics from public tokenizers.

All-caps text, symbol runs and encoding errors need far more tokens per character than prose, or trigger
byte fallback. Repetitive text and lists use few distinct tokens. Typical values vary by language, so
each language's acceptance bands are computed from its own documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonecast.functions.expressions import (
    aggregate,
    array_of,
    derive,
    project,
    struct_of,
    text,
)
from zonecast.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from zonecast.llm.staging import lookup, staging
from zonecast.llm.texts import NON_NEWLINE, Spans, to_code_points, map_texts, shingles
from zonecast.llm.vocabulary import Vocabulary
from zonecast.storage.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
ENTROPY_WINDOW = 128
"""Entropy is averaged over windows of at most this many tokens to make it independent of text length."""

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum tolerance around each metric's median, even when a language's documents have very low variance.
MIN_BAND_HALF_WIDTH = {
    "chars_per_token": 0.4,
    "byte_fallback_share": 0.05,
    "token_entropy": 0.06,
}
_IQR_IN_SIGMAS = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text must have at least ``min_words`` words, with at most ``max_repeat_percent`` percent in repeated trigrams.
    Each fertility metric must then be within ``sigmas`` robust standard deviations of the language's
    median. A language with fewer than ``min_group`` qualifying texts falls back to its script's bands.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    sigmas: float = 5.0
    min_group: int = 20


def measure_quality(
    documents: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Return doc_id, lang, the dominant script, ``COUNT_COLUMNS`` and three fertility metrics for each input row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in trigrams that occur more than once in the text.
    Fertility metrics are averaged across the vocabularies. ``token_entropy`` ranges from 0 (a single
    repeated token) to 1 (all tokens in each window are distinct).
    """
    script_names, script_lookup = _build_script_table()

    def compute_metrics(texts: pa.StringArray) -> dict:
        code_points = to_code_points(texts)
        fertility = np.mean(
            [
                _compute_fertility_metrics(vocabulary, texts)
                for vocabulary in vocabularies
            ],
            axis=0,
        )
        return {
            "script": script_names[
                _detect_dominant_scripts(code_points, script_lookup)
            ],
            **_compute_text_stats(texts),
            **dict(zip(MIN_BAND_HALF_WIDTH, fertility)),
        }

    output_fields = [
        "script string",
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in MIN_BAND_HALF_WIDTH),
    ]
    return map_texts(
        documents,
        ["doc_id", "lang"],
        compute_metrics,
        ", ".join(output_fields),
        slice_bytes=2 << 20,
    )


def fertility_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a map from metric to lower and upper bounds for each ``cohort`` (``lang:<name>`` or ``script:<name>``).

    Cohorts with fewer than ``rules.min_group`` rows are omitted. Quartiles are exact over all values rounded
    to three decimals. They are computed from value counts, so a cohort of any size needs only a few thousand rows.
    """
    cohorts = project(
        metrics,
        *MIN_BAND_HALF_WIDTH,
        cohort="explode(array('lang:' || lang, 'script:' || script))",
    ).dropna()
    values = cohorts.unpivot("cohort", list(MIN_BAND_HALF_WIDTH), "measure", "value")
    value_counts = aggregate(
        derive(values, value="round(value, 3)"),
        ["cohort", "measure", "value"],
        n="count(1)",
    )
    quartiles = aggregate(
        value_counts,
        ["cohort", "measure"],
        n="sum(n)",
        q="percentile(value, array(0.25, 0.5, 0.75), n)",
    )
    min_half_widths = ", ".join(
        f"{text(name)}, {half_width}D"
        for name, half_width in MIN_BAND_HALF_WIDTH.items()
    )
    half_width = f"greatest({rules.sigmas / _IQR_IN_SIGMAS}D * (q[2] - q[0]), map({min_half_widths})[measure])"
    band = struct_of(low=f"q[1] - {half_width}", high=f"q[1] + {half_width}")
    eligible_cohorts = quartiles.where(f"n >= {rules.min_group}")
    return aggregate(
        eligible_cohorts,
        ["cohort"],
        bands=f"map_from_entries(collect_list(struct(measure, {band})))",
    )


def evaluate_quality(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the :func:`measure_quality` columns plus base_failed, out_of_band (metric names) and kept for each row.

    Bands are inclusive and are computed from all rows that pass the base rules, including duplicates.
    Null text is treated as empty: its metrics are 0 and it fails the base rules. Null or rare languages
    fall back to script bands; if the script is also rare, only the base rules apply. Texts are never
    truncated. Other input columns are ignored, and empty input gives empty output.
    """
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    with staging(documents.sparkSession) as stage:
        metrics = stage(
            derive(
                measure_quality(documents, vocabularies), base_failed=base_failed_expr
            )
        ).rows
        bands, with_bands = (
            stage(fertility_bands(metrics.where("NOT base_failed"), rules)),
            metrics,
        )
        for cohort_col in ("lang", "script"):
            cohort_bands = bands.select("cohort", **{f"by_{cohort_col}": "bands"})
            with_bands = lookup(
                derive(with_bands, cohort=f"'{cohort_col}:' || {cohort_col}"),
                cohort_bands,
                "cohort",
                "left",
            )
        outlier_exprs = (
            f"if({name} NOT BETWEEN bands.{name}.low AND bands.{name}.high, {text(name)}, NULL)"
            for name in MIN_BAND_HALF_WIDTH
        )
        with_bands = derive(with_bands, bands="coalesce(by_lang, by_script)")
        flagged = project(
            with_bands,
            *metrics.columns,
            out_of_band=f"array_compact({array_of(outlier_exprs)})",
        )
        return materialize(
            derive(flagged, kept="NOT base_failed AND size(out_of_band) = 0")
        )


def _compute_text_stats(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = Spans.find(texts)
    lines = Spans.find(texts, NON_NEWLINE)
    encoded = words.encoded
    word_starts = words.starts.values
    whitespace_counts = encoded.lengths - words.starts.sums(words.lengths)
    start_word_idx, end_word_idx = (
        np.searchsorted(word_starts, lines.starts.values + offset)
        for offset in (0, lines.lengths)
    )
    nonblank_lines = lines.hashes().where(end_word_idx > start_word_idx)
    return {
        "n_words": words.starts.lengths,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": encoded.sums(
            np.isin(np.arange(256), list(SYMBOLS))[encoded.values]
        ),
        "n_dup_lines": nonblank_lines.lengths - nonblank_lines.distinct().lengths,
        "n_repeat_words": _count_repeated_words(words.hashes()),
    }


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = shingles(word_hashes, REPEAT_NGRAM_SIZE)
    keys = ngrams.values ^ splitmix64(ngrams.owners.view(np.uint64))
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[~run_start_mask(sorted_keys)])
    ).to_numpy(zero_copy_only=False)
    repeat_starts = concat_ranges(word_hashes.offsets[:-1], ngrams.lengths)[is_repeated]
    in_repeated_ngram = np.zeros(len(word_hashes.values), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return word_hashes.sums(in_repeated_ngram)


def _compute_fertility_metrics(
    vocabulary: Vocabulary, texts: pa.StringArray
) -> list[np.ndarray]:
    ids = vocabulary.encoder.encode(texts)
    token_counts = np.maximum(ids.lengths, 1)
    fallback_counts = ids.sums(vocabulary.encoder.fragments[ids.values])
    return [
        pc.utf8_length(texts).to_numpy() / token_counts,
        fallback_counts / token_counts,
        _mean_window_entropy(ids),
    ]


def _mean_window_entropy(ids: RaggedArray) -> np.ndarray:
    """Return each text's mean window entropy, normalized to [0, 1]. The last two windows may overlap."""
    window_counts = -(-ids.lengths // ENTROPY_WINDOW)
    window_sizes = RaggedArray(
        np.repeat(np.minimum(ids.lengths, ENTROPY_WINDOW), window_counts),
        lengths_to_offsets(window_counts),
    )
    starts = np.repeat(
        ids.offsets[:-1], window_counts
    ) + ENTROPY_WINDOW * concat_ranges(0, window_counts)
    starts = np.minimum(
        starts, np.repeat(ids.offsets[1:], window_counts) - window_sizes.values
    )
    padded = np.concatenate(
        [ids.values.view(np.int32), np.zeros(ENTROPY_WINDOW, np.int32)]
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, ENTROPY_WINDOW)[starts]
    # Pad short texts with distinct values, which contribute zero to the sum of n log n over token counts.
    positions = np.arange(ENTROPY_WINDOW, dtype=np.int32)
    windows = np.sort(
        np.where(positions < window_sizes.values[:, None], windows, ~positions), axis=1
    )
    is_run_start = run_start_mask(windows.ravel())
    is_run_start[::ENTROPY_WINDOW] = True
    run_starts = np.flatnonzero(is_run_start)
    frequencies = np.arange(1, ENTROPY_WINDOW + 1)
    terms = (frequencies * np.log(frequencies))[
        np.diff(run_starts, append=windows.size) - 1
    ]
    entropy_deficit = np.bincount(run_starts // ENTROPY_WINDOW, terms, len(windows))
    max_entropy = window_sizes.values * np.log(np.maximum(window_sizes.values, 2))
    return window_sizes.sums(
        1 - entropy_deficit / max_entropy, np.float64
    ) / np.maximum(window_counts, 1)


def _build_script_table() -> tuple[np.ndarray, np.ndarray]:
    """Return script names (None at index 0) and the script index of each Basic Multilingual Plane code point.

    A letter's script is the first word of its Unicode name.
    """
    bmp_chars = map(chr, range(1 << 16))
    labels = [
        unicodedata.name(char, "").partition(" ")[0] if char.isalpha() else ""
        for char in bmp_chars
    ]
    script_names, script_ids = np.unique(labels, return_inverse=True)
    return np.array([None, *script_names[1:].tolist()], object), script_ids.astype(
        np.uint8
    )


def _detect_dominant_scripts(
    code_points: RaggedArray, script_lookup: np.ndarray
) -> np.ndarray:
    scripts = RaggedArray(
        script_lookup.take(code_points.values, mode="clip"), code_points.offsets
    )
    return np.array(
        [
            np.bincount(script_ids[script_ids > 0], minlength=1).argmax()
            for script_ids in scripts
        ],
        int,
    )
