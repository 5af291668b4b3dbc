"""Loaders for the corpus tables in a data directory and their tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import MissingInputError
from zonecast.llm.vocabulary import Vocabulary
from zonecast.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which is expected to contain at least the columns listed in ``SCHEMAS``."""
    location = Folder(spark, str(data_dir)) / f"{name}.parquet"
    if not location.exists():
        raise MissingInputError(f"table {name} not found at {location.path}")
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if folder is None:
        raise MissingInputError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return Path(folder) / file_name


def load_vocabulary(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Vocabulary:
    """Load the vocabulary from the tokenizer file located by :func:`resolve_tokenizer_path`."""
    return Vocabulary.load(spark, resolve_tokenizer_path(file_name, folder))
