"""Corpus operators with their default settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    pieces,
    quality,
    sharding,
    token_files,
    toxicity,
)
from zonecast.llm.incidence import JaccardRule
from zonecast.llm.piece_model import SentencePieceModel
from zonecast.llm.tables import (
    load_vocabulary,
    read_corpus_table,
    resolve_tokenizer_path,
)
from zonecast.storage.scratch import new_scratch_folder

STANDARD_MIX = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), share=1.0, max_copies=3
)
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def _fold_predicate(fold: int, n_folds: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds} <=> {fold}"


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and flagging the rest as ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_predicate(1, 3)
    model = language.fit_language_model(documents.where(f"NOT ({held_out})"))
    return language.identify_languages(
        documents, model, ["doc_id", f"{held_out} AS held_out"]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 90% on 3-word shingles."""
    return jaccard.jaccard_join(
        read_corpus_table(spark, data_dir, "documents"),
        JaccardRule(width=3, percent=90),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(spark, "word_bpe_49k.json")
    files = token_files.write_token_files(
        documents, new_scratch_folder(spark).path, vocabulary, end_id=2
    )
    return files.read(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating duplicate texts."""
    assignments = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"),
        sharding.ShardingConfig(shards=8),
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokenizer fertility and quality filter result."""
    vocabularies = [load_vocabulary(spark, name) for name in FERTILITY_VOCABULARIES]
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), vocabularies
    )
    return evaluated.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        *quality.MIN_BAND_HALF_WIDTH,
        "out_of_band",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training without the labels of a ``held_out`` fifth."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_predicate(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT ({held_out})")
    model = toxicity.fit_toxicity_model(documents, labels)
    scored = toxicity.score_toxicity(
        documents, model, ["doc_id", f"{held_out} AS held_out"]
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "evidence",
        "passages",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the matched item and its containment score."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the SHA-256 digests of its token ids and decoded text."""
    model = SentencePieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    return pieces.round_trip(
        read_corpus_table(spark, data_dir, "documents"), model
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
