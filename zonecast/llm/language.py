"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import aggregate
from zonecast.llm.ragged import RaggedArray
from zonecast.llm.texts import (
    CLEAN_TEXT_EXPR,
    ddl_to_arrow_schema,
    make_record_batch,
    to_code_points,
    map_texts,
    slices,
)

UNDETERMINED_LANG = "und"
MAX_MATRIX_CELLS = 1 << 25
_OPEN_COUNTERS = 16
_SCORED_CELLS = 1 << 21
_SPACE_CODE_POINT = ord(" ")
_ASCII_NON_LETTER = np.array(
    [not chr(code_point).isalpha() for code_point in range(128)] + [False]
)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of lengths 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def buckets(self, texts: pa.StringArray) -> Iterator[RaggedArray]:
        """For each n-gram length, yield the hash bucket of the n-gram starting at each character of each text.

        Texts are lowercased, and each run of ASCII non-letters is collapsed to one space.
        """
        code_points = to_code_points(
            pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
        )
        is_separator = _ASCII_NON_LETTER[np.minimum(code_points.values, 128)]
        keep_mask = ~is_separator
        keep_mask[1:] |= ~is_separator[:-1]
        keep_mask[code_points.offsets[:-1]] = True
        code_points = RaggedArray(
            np.where(is_separator, np.uint32(_SPACE_CODE_POINT), code_points.values),
            code_points.offsets,
        ).where(keep_mask)
        hashes = np.zeros(len(code_points.values), np.uint32)
        next_chars = code_points.values
        for _ in range(self.longest):
            hashes = ((hashes ^ (hashes >> 15)) + next_chars) * np.uint32(0x9E3779B1)
            yield RaggedArray(hashes >> (32 - self.bits), code_points.offsets)
            next_chars = np.roll(next_chars, -1)
            next_chars[code_points.offsets[1:] - 1] = 0


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities per bucket and language."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    examples: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using labelled rows with at least one letter. Duplicate rows all count.

    N-gram counts are pre-aggregated in each task before the shuffle, and at most one total per language
    and bucket is collected. That matrix size is checked against ``MAX_MATRIX_CELLS`` first.
    """
    labelled = examples.where("lang IS NOT NULL")
    n_buckets = 1 << features.bits
    if labelled.select("lang").distinct().count() * n_buckets > MAX_MATRIX_CELLS:
        raise DataQualityError(
            f"{features.bits} bits allow {MAX_MATRIX_CELLS // n_buckets} languages; use fewer bits"
        )
    schema = "lang string, bucket int, n bigint"
    arrow_schema = ddl_to_arrow_schema(schema)

    def flush_counters(counters: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counters:
            language, counts = counters.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            yield make_record_batch(
                arrow_schema,
                bucket=nonzero_buckets,
                n=counts[nonzero_buckets],
                lang=pa.repeat(language, len(nonzero_buckets)),
            )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One extra bucket holds the document count.
        counters = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for batch in slices(
            batch.filter(_has_letter(batch["text"])).sort_by("lang")
            for batch in batches
        ):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counters[language][n_buckets] += len(texts)
                for buckets in features.buckets(texts):
                    counters[language] += np.bincount(
                        buckets.values, minlength=n_buckets + 1
                    )
                if len(counters) > _OPEN_COUNTERS:
                    yield from flush_counters(counters)
        yield from flush_counters(counters)

    partial_sums = labelled.selectExpr(
        "string(lang) AS lang", CLEAN_TEXT_EXPR
    ).mapInArrow(count_ngrams, schema)
    totals = aggregate(partial_sums, ["lang", "bucket"], n="sum(n)").toArrow()
    languages = totals["lang"].unique().sort()
    counts = np.zeros((n_buckets + 1, len(languages)))
    counts[
        totals["bucket"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["n"].to_numpy()
    ngram_counts = counts[:n_buckets]
    doc_counts = counts[n_buckets]
    log_probs = np.log(
        (ngram_counts + smoothing) / (ngram_counts.sum(axis=0) + smoothing * n_buckets)
    ).astype(np.float32)
    # Ignore n-grams unseen in every language; they would otherwise favour the one with the least training text.
    log_probs[~ngram_counts.any(axis=1)] = 0
    return LanguageModel(
        features,
        tuple(languages.to_pylist()),
        np.log(doc_counts / doc_counts.sum()),
        log_probs,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns``, lang_pred and score (that language's posterior probability) per input row.

    Null texts, texts without letters, and all texts under a model fitted on no examples get ``und``
    with score 0. Ties go to the first language in code point order. Texts are never truncated, and
    empty input gives an empty result. An output column replaces a passthrough column of the same name.
    No shuffle is required.
    """
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    features = model.features
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED_LANG], object)

    def predict(texts: pa.StringArray) -> dict:
        if not len(log_priors):
            return {
                "lang_pred": np.repeat(labels, len(texts)),
                "score": np.zeros(len(texts)),
            }
        log_joint = log_priors + sum(
            _sparse_product(buckets, broadcast_log_probs.value)
            for buckets in features.buckets(texts)
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        return {
            "lang_pred": labels[np.where(has_letter, log_joint.argmax(axis=1), -1)],
            "score": posterior * has_letter,
        }

    return map_texts(
        documents, passthrough_columns, predict, "lang_pred string, score double"
    )


def _has_letter(texts: pa.StringArray) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")


def _sparse_product(buckets: RaggedArray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the per-document bucket counts by ``matrix``, in chunks to bound memory use."""
    product = np.zeros((len(buckets), matrix.shape[1]))
    chunk_size = max(_SCORED_CELLS // matrix.shape[1], 1)
    for start in range(0, len(buckets.values), chunk_size):
        values = buckets.values[start : start + chunk_size]
        chunk = RaggedArray(values, np.clip(buckets.offsets - start, 0, len(values)))
        product += chunk.sums(matrix.take(values, axis=0), np.float64)
    return product
