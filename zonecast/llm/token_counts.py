"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch only has to count the documents that changed: an insert adds its
counts, a delete subtracts them, and a revision does both. The corpus is never rescanned.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from zonecast.errors import DataQualityError
from zonecast.functions.expressions import (
    aggregate,
    project,
    struct_of,
    text,
    explode_structs,
)
from zonecast.llm.texts import map_texts
from zonecast.llm.vocabulary import ENCODING_BYTES, Vocabulary
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows
from zonecast.storage.versions import Version, VersionStore

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count tokens per input row and vocabulary, returning doc_id, source, lang, tokenizer (version) and n_tokens.

    A null or empty text counts as a document with zero tokens, and rows are not deduplicated. Counts match the
    tokenizer's own for texts of any length. Other columns are ignored, and empty input produces empty output.
    """

    def count_batch(texts: pa.StringArray) -> dict:
        return {
            f"n{index}": vocab.encoder.encode(texts).lengths
            for index, vocab in enumerate(vocabularies)
        }

    counts_ddl = ", ".join(f"n{index} bigint" for index in range(len(vocabularies)))
    with_counts = map_texts(
        documents, ["doc_id", "source", "lang"], count_batch, counts_ddl, ENCODING_BYTES
    )
    counts = (
        struct_of(tokenizer=text(vocab.version), n_tokens=f"n{index}")
        for index, vocab in enumerate(vocabularies)
    )
    return with_counts.selectExpr("doc_id", "source", "lang", explode_structs(*counts))


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas that add these documents' counts to the totals."""
    return project(
        counts, *GROUP, n_documents="1L", n_tokens="bigint(coalesce(n_tokens, 0))"
    )


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas that subtract these documents' counts from the totals."""
    return project(
        inserted(counts), *GROUP, n_documents="-n_documents", n_tokens="-n_tokens"
    )


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace ``before`` with ``after``. A document's source or language may also change."""
    return deletion_deltas(before).unionByName(inserted(after))


class TokenLedger:
    """Persistent token totals, to which each named batch of deltas is applied exactly once.

    A commit writes the new totals as a separate version and then publishes a single manifest, which also
    lists the applied batches. A run that fails before publishing has no visible effect, and a retry after
    publishing is skipped. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(Folder(spark, str(path)))

    def totals(self) -> DataFrame:
        """Return n_documents and n_tokens per non-empty (source, lang, tokenizer) group. Null forms its own group."""
        return self._totals_of(self._versions.current())

    def rollup(self) -> DataFrame:
        """Return the totals and subtotals for each tokenizer. ``level`` names each row's grouping columns."""
        return self._spark.sql(
            """
            SELECT tokenizer, source, lang,
                   element_at(array('source, lang', 'source', 'lang', 'all'), 1 + 2 * grouping(source) + grouping(lang))
                       AS level,
                   sum(n_documents) AS n_documents, sum(n_tokens) AS n_tokens
            FROM {totals} GROUP BY tokenizer, CUBE (source, lang)
            """,
            totals=self.totals(),
        )

    def commit(self, batch_name: str, deltas: DataFrame, sequence: int = 0) -> bool:
        """Apply a batch of deltas idempotently. Return True if it was applied, or False if it was already committed.

        To write many batches, reuse one ``batch_name`` with an increasing ``sequence``; only the highest is
        stored. The whole batch is rejected if it subtracts more than any group contains.
        """
        base = self._versions.current()
        applied = base.manifest["batches"] if base else {}
        if batch_name in applied and sequence <= applied[batch_name]:
            return False
        new_totals = aggregate(
            self._totals_of(base).unionByName(deltas),
            GROUP,
            n_documents="sum(n_documents)",
            n_tokens="sum(n_tokens)",
        )
        next_version = self._versions.next_number()
        metrics = write_rows(
            new_totals.where("n_documents != 0 OR n_tokens != 0"),
            self._versions.folder(next_version).path,
            impossible="count_if(n_documents <= 0 OR n_tokens < 0)",
        )
        if metrics["impossible"]:
            raise DataQualityError(
                f"batch {batch_name} deletes what {metrics['impossible']} groups do not hold"
            )
        self._versions.publish_after(
            base, next_version, {"batches": {**applied, batch_name: sequence}}
        )
        return True

    def follow(self, deltas: DataFrame, name: str) -> DataStreamWriter:
        """Return a stream writer that commits each micro-batch of ``deltas``. It can be started with any trigger."""
        writer = deltas.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.commit(name, batch_df, batch_id)
        )
        return writer.option(
            "checkpointLocation", (self._versions.root / "streams" / name).path
        )

    def _totals_of(self, version: Version | None) -> DataFrame:
        return read_rows(
            self._spark, [version.folder.path] if version else [], TOTALS_SCHEMA
        )
