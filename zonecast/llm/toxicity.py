"""Toxicity scoring by maximum-scoring segment search.

Each token is scored by its log-odds of appearing in a toxic document. A linear scan finds all maximal
segments of those scores, so a short passage is not diluted by a long surrounding text. An
extreme-value distribution, fitted to the clean examples, converts each segment's total to a p-value
adjusted for text length. A document's evidence is the summed surprisal of its significant
passages, which Platt scaling converts to a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonecast.functions.expressions import aggregate, derive, project
from zonecast.llm.lexicon import Lexicon, fit_lexicon, tokens, words
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets, splitmix64
from zonecast.llm.segments import (
    ExtremeValueDistribution,
    fit_platt_scaling,
    sigmoid,
    find_maximal_segments,
)
from zonecast.llm.staging import StagingArea, StagedTable, lookup, staging
from zonecast.llm.texts import CLEAN_TEXT_EXPR, Spans, map_texts, shingles, slices

MAX_EXAMPLES = 400_000
SIGNIFICANCE_LEVEL = 0.05
_NUM_MINHASHES = 5
_SCORES_SCHEMA = "score double, evidence double, passages array<struct<start: int, end: int, score: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the distribution of segment scores in clean text, and the Platt scaling coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Labelled ids are downsampled by hash to at most ``max_examples``. Null labels and labels with no
    matching document are ignored, and an id with conflicting labels is toxic. Exact and near duplicates share
    the weight of one example. Unless both classes contain words, the model flags nothing as toxic.
    """
    spark = documents.sparkSession
    with staging(spark) as stage:
        valid_labels_df = aggregate(
            labels.where("doc_id IS NOT NULL"), ["doc_id"], toxic="max(int(toxic)) > 0"
        ).dropna()
        texts_df = documents.selectExpr("doc_id", CLEAN_TEXT_EXPR)
        labelled = stage(
            lookup(
                texts_df.select("doc_id"), stage(valid_labels_df), "doc_id"
            ).distinct()
        )
        sampled = _sample_by_hash(labelled, max_examples, stage)
        examples_df = lookup(
            texts_df,
            stage(_weights(lookup(texts_df, sampled, "doc_id"), stage)),
            "doc_id",
        )
        lexicon = fit_lexicon(examples_df, stage)
        if not len(lexicon.tokens):
            return ToxicityModel(
                lexicon, ExtremeValueDistribution(1.0, 1.0), -np.inf, 0.0
            )
        scored_df = aggregate(
            _score_leave_one_out(examples_df, lexicon),
            ["doc_id"],
            found="max(struct(toxic, n_tokens, totals))",
        )
        # Sum the totals as decimals so the fitted distribution does not depend on summation order.
        stat_exprs = {
            "n_segments": "size(totals)",
            "total": "cast(aggregate(totals, 0D, (sum, total) -> sum + total) AS decimal(28, 12))",
            "n_tokens": "n_tokens",
        }
        sum_exprs = {
            name: f"double(sum(if(toxic, 0, {expr})))"
            for name, expr in stat_exprs.items()
        }
        segments = stage(scored_df.select("doc_id", "found.*"), **sum_exprs)
        null_dist = ExtremeValueDistribution.from_sums(
            **{name: segments.figures[name] for name in sum_exprs}
        )
        table = (
            _aggregate_example_evidence(segments.rows, null_dist)
            .toArrow()
            .sort_by("doc_id")
        )
    return ToxicityModel(
        lexicon,
        null_dist,
        *fit_platt_scaling(
            np.log1p(table["evidence"].to_numpy()), table["toxic"].to_numpy()
        ),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each input row's ``passthrough_cols``, score (0 to 1), evidence and significant passages.

    Each passage has zero-based start (inclusive) and end (exclusive) character offsets,
    its summed log-odds and its p-value. Null and empty texts have zero evidence and score the same as
    any text with no toxic terms. Texts are never truncated, and empty input gives empty output. An output
    column replaces a passthrough column of the same name. No shuffle is required.
    """
    return map_texts(
        documents,
        passthrough_cols,
        _make_document_scorer(documents.sparkSession, model),
        _SCORES_SCHEMA,
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, preserving all columns."""
    score_documents = _make_document_scorer(documents.sparkSession, model)
    input_df = documents.selectExpr("struct(*) AS document", CLEAN_TEXT_EXPR)

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.select(["document"]).filter(
                score_documents(batch["text"])["score"] < threshold
            )

    return input_df.mapInArrow(
        filter_partition, input_df.select("document").schema
    ).select("document.*")


def _sample_by_hash(
    labelled: StagedTable, sample_size: int, stage: StagingArea
) -> StagedTable:
    """Return the ``sample_size`` ids with the smallest hashes. A prefilter limits the sort to about twice that many."""
    if labelled.count <= sample_size:
        return labelled
    hashed_df = derive(
        labelled.rows,
        draw=f"shiftrightunsigned(xxhash64(doc_id), 1) / {float(1 << 63)!r}D",
    )
    candidates_df = hashed_df.where(
        f"draw < {(2 * sample_size + 50) / labelled.count!r}D"
    )
    return stage(
        candidates_df.orderBy("draw", "doc_id").limit(sample_size).drop("draw")
    )


def _weights(examples_df: DataFrame, stage: StagingArea) -> DataFrame:
    """Return each id's label and weight: the inverse of its near-duplicate count (median MinHash frequency).

    Without weighting, every rare word in a heavily duplicated toxic text would look toxic. Weights are
    multiples of a power of two, so their sums do not depend on summation order.
    """

    def compute_minhashes(texts: pa.StringArray) -> dict:
        hashes = shingles(Spans.find(texts).hashes(), 3)
        non_empty = hashes.lengths > 0
        signatures = np.zeros((len(texts), _NUM_MINHASHES), np.uint64)
        for seed in range(_NUM_MINHASHES):
            signatures[non_empty, seed] = np.minimum.reduceat(
                splitmix64(hashes.values + seed), hashes.offsets[:-1][non_empty]
            )
        return {
            "minhashes": _to_list_array(
                np.arange(len(texts) + 1) * _NUM_MINHASHES,
                signatures.ravel().view(np.int64),
            )
        }

    signatures_df = map_texts(
        examples_df, ["doc_id", "toxic"], compute_minhashes, "minhashes array<bigint>"
    )
    minhashes = stage(
        project(signatures_df, "doc_id", "toxic", minhash="explode(minhashes)")
    )
    duplicates = stage(
        aggregate(minhashes.rows, ["minhash"], copies="count(1)").where("copies > 1"),
        at_most=minhashes.count,
    )
    weight_expr = "ceil(1048576 / median(coalesce(copies, 1))) / 1048576D"
    return aggregate(
        lookup(minhashes.rows, duplicates, "minhash", "left"),
        ["doc_id", "toxic"],
        weight=weight_expr,
    )


def _make_token_scorer(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[Spans, np.ndarray], RaggedArray]:
    """Broadcast the lexicon and return a function that scores each text's words using the given lexicon row."""
    lexicon_bc = spark.sparkContext.broadcast((lexicon.tokens, lexicon.scores))
    default_score = lexicon.background

    def score_tokens(spans: Spans, row_indices: np.ndarray) -> RaggedArray:
        (vocab, score_table), doc_tokens = lexicon_bc.value, tokens(spans)
        indices = np.searchsorted(vocab, doc_tokens.values)
        hits = np.flatnonzero(
            (np.append(vocab, 0)[indices] == doc_tokens.values) & (indices < len(vocab))
        )
        scores = np.full(len(doc_tokens.values), default_score)
        scores[hits] = score_table[
            row_indices[np.searchsorted(doc_tokens.offsets, hits, side="right") - 1],
            indices[hits],
        ]
        return RaggedArray(scores, doc_tokens.offsets)

    return score_tokens


def _score_leave_one_out(examples_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each example's segment totals from leave-one-out token scores."""
    score_tokens = _make_token_scorer(examples_df.sparkSession, lexicon)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = score_tokens(
                words(batch["text"]), 1 + batch["toxic"].to_numpy(zero_copy_only=False)
            )
            totals, _, _ = find_maximal_segments(scores)
            segment_cols = {
                "n_tokens": scores.lengths,
                "totals": _to_list_array(totals.offsets, totals.values),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **segment_cols}
            )

    input_df = project(examples_df, "toxic", "text", doc_id="bigint(doc_id)")
    return input_df.mapInArrow(
        score_partition,
        "doc_id bigint, toxic boolean, n_tokens bigint, totals array<double>",
    )


def _aggregate_example_evidence(
    segments_df: DataFrame, null_dist: ExtremeValueDistribution
) -> DataFrame:
    """Reduce each example's segment totals to a single evidence value."""

    def compute_partition_evidence(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals_col = batch["totals"]
            totals = RaggedArray(
                totals_col.flatten().to_numpy(),
                lengths_to_offsets(totals_col.value_lengths().to_numpy()),
            )
            evidence = _compute_evidence(
                _compute_surprisals(null_dist, totals, batch["n_tokens"].to_numpy())
            )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "evidence", pa.array(evidence)
            )

    return segments_df.mapInArrow(
        compute_partition_evidence, "doc_id bigint, toxic boolean, evidence double"
    )


def _compute_surprisals(
    null_dist: ExtremeValueDistribution, totals: RaggedArray, n_tokens: np.ndarray
) -> RaggedArray:
    """Return each segment's surprisal, capped at its log-odds no matter how rare segments are in clean text."""
    return RaggedArray(
        np.minimum(
            null_dist.surprise(totals.values, n_tokens[totals.owners]), totals.values
        ),
        totals.offsets,
    )


def _compute_evidence(surprisals: RaggedArray) -> np.ndarray:
    """Sum the surprisals of each text's significant segments, falling back to the maximum if none is significant."""
    max_surprisals = np.zeros(len(surprisals))
    np.maximum.at(max_surprisals, surprisals.owners, surprisals.values)
    significant = surprisals.values * (surprisals.values >= -np.log(SIGNIFICANCE_LEVEL))
    return np.maximum(surprisals.sums(significant, np.float64), max_surprisals)


def _make_document_scorer(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[pa.StringArray], dict]:
    score_tokens = _make_token_scorer(spark, model.lexicon)
    null_dist = model.law
    intercept = model.intercept
    slope = model.slope

    def score_documents(texts: pa.StringArray) -> dict:
        spans = words(texts)
        scores = score_tokens(spans, np.zeros(len(texts), int))
        totals, first_idx, last_idx = find_maximal_segments(scores)
        surprisals = _compute_surprisals(null_dist, totals, scores.lengths)
        evidence = _compute_evidence(surprisals)

        is_significant = surprisals.values >= -np.log(SIGNIFICANCE_LEVEL)
        passages = surprisals.where(is_significant)
        first_idx = first_idx[is_significant]
        last_idx = last_idx[is_significant]
        byte_bounds = (
            spans.starts.values[first_idx],
            spans.starts.values[last_idx] + spans.lengths[last_idx],
        )
        fields = [
            *(
                spans.characters_before(bound, passages.owners).astype(np.int32)
                for bound in byte_bounds
            )
        ]
        fields += [totals.values[is_significant], np.exp(-passages.values)]
        records = pa.StructArray.from_arrays(
            fields, ["start", "end", "score", "p_value"]
        )
        probabilities = sigmoid(intercept + slope * np.log1p(evidence))
        return {
            "score": probabilities,
            "evidence": evidence,
            "passages": _to_list_array(passages.offsets, records),
        }

    return score_documents


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
