"""Pipeline that turns raw documents into training shards.

    python corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full
output of the previous stage. All stages but the last preserve the columns of ``docs``, including any extra ones.
Every stage handles texts of any length without truncation, accepts nulls in any column, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm import decontamination, jaccard, mixing, sharding, toxicity
from zonecast.llm.incidence import JaccardRule
from zonecast.llm.queries import STANDARD_MIX
from zonecast.llm.staging import staging
from zonecast.llm.tables import read_corpus_table
from zonecast.session import build_session
from zonecast.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags.

    Null and empty texts are kept. Nothing is dropped if a class is missing from the labels.
    Duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (Jaccard >= 80% on five-word shingles).

    The row with the smallest id is kept, with null ids ordered last. Texts without words never match
    other texts, but rows with the same id and text are still deduplicated.
    """
    return jaccard.drop_near_duplicates(docs, JaccardRule(width=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, including their duplicates. Texts without words never match."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled copies keep their doc_id.

    A null source is treated as its own source. Texts without words are dropped, and duplicate rows are
    sampled the same number of times.
    """
    return mixing.mix_sources(docs, STANDARD_MIX)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of eight shards and a slot within it, overwriting any columns of the same names.

    Null texts are treated as empty, and each duplicate row gets its own slot.
    """
    return sharding.shard_documents(docs, sharding.ShardingConfig(shards=8))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging(spark) as write_staged:
        for _, stage in STAGES[:-1]:
            docs = write_staged(stage(spark, docs, sf_dir)).rows
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write a folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
