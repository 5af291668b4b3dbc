"""Toxicity lexicon: per-token log-odds of toxic versus clean documents, with Dirichlet priors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import aggregate, derive, project
from zonecast.llm.ragged import RaggedArray, splitmix64
from zonecast.llm.staging import StagingArea, lookup
from zonecast.llm.texts import ALPHANUMERIC, Spans, slices

STEM_BYTES = 5
MAX_TOKENS = 1 << 22
"""Maximum lexicon size, as it is broadcast at 32 bytes per token. Exceeding it raises an error instead of truncating."""

# A token packs the stem hash into the high bits and the full word hash into the low bits.
_WORD_HASH_BITS = 32
# The prior is a mixture of neutral tokens, equally common in both classes, and a few almost exclusively toxic ones.
_TOXIC_TOKEN_SHARE = 0.002
_TOXIC_TOKEN_PURITY = 0.9
_PRIOR_DOCUMENTS = 1.0
_MIN_SCORE = 0.25


def words(texts: pa.StringArray) -> Spans:
    """Split texts into lowercased runs of letters and digits, preserving character positions."""
    return Spans.find(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")),
        ALPHANUMERIC,
    )


def tokens(spans: Spans) -> RaggedArray:
    """Return each word's token hash as a signed integer."""
    stem_hashes = splitmix64(spans.hashes(STEM_BYTES).values) << _WORD_HASH_BITS
    return RaggedArray(
        (stem_hashes | (spans.hashes().values >> (64 - _WORD_HASH_BITS))).view(
            np.int64
        ),
        spans.starts.offsets,
    )


@dataclass(frozen=True)
class Lexicon:
    """``tokens`` in ascending order, three rows of ``scores``, and a ``background`` score for all other tokens.

    Row 0 is fitted on all examples. Rows 1 and 2 are leave-one-out scores that exclude, respectively, one
    clean or one toxic document containing the token, so training examples can be scored as if unseen.
    """

    tokens: np.ndarray
    scores: np.ndarray
    background: float


def fit_lexicon(examples: DataFrame, stage: StagingArea) -> Lexicon:
    """Fit a lexicon on ``text``, ``toxic`` (boolean) and ``weight``. A document counts once per distinct token."""
    counts = stage(_document_counts(examples), toxic="sum(toxic)", clean="sum(clean)")
    toxic_total = counts.figures["toxic"]
    clean_total = counts.figures["clean"]
    if not toxic_total or not clean_total:
        return Lexicon(np.empty(0, np.int64), np.empty((3, 0)), -1.0)
    base_rate = toxic_total / (toxic_total + clean_total)

    stemmed = derive(counts.rows, stem=f"shiftright(token, {_WORD_HASH_BITS})")
    stem_counts = aggregate(
        stemmed, ["stem"], stem_toxic="sum(toxic)", stem_clean="sum(clean)"
    )
    candidate_stems = stage(
        stem_counts.where(f"stem_toxic > {base_rate!r}D * (stem_toxic + stem_clean)"),
        at_most=counts.count,
    )
    token_stats = lookup(stemmed.where("toxic > 0"), candidate_stems, "stem", "left")
    token_stats = derive(
        token_stats,
        kin_toxic="greatest(stem_toxic - toxic, 0)",
        kin_clean="greatest(stem_clean - clean, 0)",
    )
    scored_tokens = project(
        derive(token_stats, prior=_stem_prior(base_rate)),
        "token",
        "toxic",
        score=_log_odds("toxic", "clean", base_rate),
        without_clean=_log_odds("toxic", "greatest(clean - 1, 0)", base_rate),
        without_toxic=_log_odds("greatest(toxic - 1, 0)", "clean", base_rate),
    )
    toxic_tokens = stage(
        scored_tokens.where(f"without_clean >= {_MIN_SCORE}"), at_most=counts.count
    )
    if toxic_tokens.count > MAX_TOKENS:
        raise DataQualityError(
            f"{toxic_tokens.count} tokens look toxic, over {MAX_TOKENS}; learn from fewer examples"
        )
    table = toxic_tokens.rows.toArrow().sort_by("token")

    scores = np.array(
        [table[name].to_numpy() for name in ("score", "without_clean", "without_toxic")]
    )
    # Neutral tokens share the toxic class's probability mass that toxic tokens do not account for.
    toxic_token_mass = table["toxic"].to_numpy() @ -np.expm1(-np.maximum(scores[0], 0))
    background = math.log1p(-min(max(toxic_token_mass / toxic_total, 0.01), 0.5))
    return Lexicon(
        table["token"].to_numpy(),
        np.where(scores >= _MIN_SCORE, scores, background),
        background,
    )


def _document_counts(examples: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_tokens = RaggedArray.stack(
                [tokens(words(chunk["text"])).distinct() for chunk in slices([batch])]
            )
            encoded_tokens = pa.array(doc_tokens.values).dictionary_encode()
            weight, is_toxic = batch["weight"].to_numpy(), batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    encoded_tokens.indices.to_numpy(),
                    np.repeat(weight * class_mask, doc_tokens.lengths),
                ).astype(np.float64)
                for class_mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "token": encoded_tokens.dictionary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )

    schema = "token bigint, toxic double, clean double"
    partial_sums = examples.select("text", "toxic", "weight").mapInArrow(
        count_tokens, schema
    )
    return aggregate(partial_sums, ["token"], toxic="sum(toxic)", clean="sum(clean)")


def _log_likelihood_ratio(toxic: str, clean: str, rate: str, base: float) -> str:
    """Return SQL for the log-likelihood ratio of the counts under the toxic ``rate`` versus the base rate."""
    return f"({toxic} * ln({rate} / {base!r}D) + {clean} * ln((1 - {rate}) / {1 - base!r}D))"


def _posterior(prior: str, log_ratio: str) -> str:
    return f"(1 / (1 + (1 - {prior}) / {prior} * exp(-{log_ratio})))"


def _stem_prior(base: float) -> str:
    """Return SQL for the prior probability that a token is toxic, estimated from other words with the same stem."""
    rate = f"((kin_toxic + {base!r}D) / (kin_toxic + kin_clean + 1))"
    stem_posterior = _posterior(
        f"{_TOXIC_TOKEN_SHARE}D",
        _log_likelihood_ratio("kin_toxic", "kin_clean", rate, base),
    )
    return f"greatest({stem_posterior} * ({rate} - {base!r}D) / {1 - base!r}D, {_TOXIC_TOKEN_SHARE}D)"


def _log_odds(toxic: str, clean: str, base: float) -> str:
    """Return SQL for a token's expected log-odds: its Dirichlet posterior log-odds times the probability it is toxic."""
    purity = f"{base + (1 - base) * _TOXIC_TOKEN_PURITY!r}D"
    odds = f"({toxic} + {_PRIOR_DOCUMENTS * base!r}D) / ({clean} + {_PRIOR_DOCUMENTS * (1 - base)!r}D)"
    return f"{_posterior('prior', _log_likelihood_ratio(toxic, clean, purity, base))} * ln({odds} * {(1 - base) / base!r}D)"
