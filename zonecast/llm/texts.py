"""Vectorized extraction of words, shingles and characters from Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    splitmix64,
)

CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(text), '') AS text"
"""Sanitizes the ``text`` column for executor code: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""

SLICE_BYTES = 1 << 20

# Lookup tables of the UTF-8 bytes that can be part of a word, a line, and an alphanumeric run, respectively.
NON_SPACE = np.array(
    [not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256)]
)
NON_NEWLINE = np.arange(256) != 0x0A
ALPHANUMERIC = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of ``text`` to bound task memory usage."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            # The session may be configured to send strings with 64-bit offsets, which this module does not support.
            texts = batch["text"][row_slice].cast(pa.string())
            yield batch[row_slice].set_column(
                batch.schema.get_field_index("text"), "text", texts
            )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_record_batch(schema: pa.Schema, /, **columns: Any) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the schema's remaining columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def map_texts(
    documents: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[pa.StringArray], Mapping[str, Any]],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``passthrough_cols`` plus the columns that ``func`` computes from its text.

    ``added_ddl`` is the schema of the computed columns, which replace any passthrough columns of the same name.
    """
    df, added_schema = documents.selectExpr(
        *passthrough_cols, CLEAN_TEXT_EXPR
    ), StructType.fromDDL(added_ddl)
    names_by_alias = {f"_{index}": name for index, name in enumerate(df.columns[:-1])}
    retained = {
        alias: name
        for alias, name in names_by_alias.items()
        if name.lower() not in added_schema.names
    }
    df = df.toDF(*names_by_alias, "text").select(*retained, "text")
    schema = StructType([*df.drop("text").schema, *added_schema])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, slice_bytes):
            yield make_record_batch(
                arrow_schema,
                **{alias: batch[alias] for alias in retained},
                **func(batch["text"]),
            )

    return df.mapInArrow(process_partition, schema).toDF(
        *retained.values(), *added_schema.names
    )


def to_utf8_bytes(texts: pa.StringArray) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_code_points(texts: pa.StringArray) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32 = to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@dataclass(frozen=True)
class Spans:
    """Non-empty spans of each text, stored as byte offsets into the batch and byte lengths."""

    encoded: RaggedArray
    starts: RaggedArray
    lengths: np.ndarray

    @staticmethod
    def find(texts: pa.StringArray, byte_class: np.ndarray = NON_SPACE) -> Spans:
        """Find the maximal runs of bytes that match the ``byte_class`` lookup table."""
        encoded = to_utf8_bytes(texts)
        in_span = byte_class[encoded.values]
        continues = np.zeros(len(in_span) + 1, bool)
        continues[1:-1] = in_span[1:] & in_span[:-1]
        continues[encoded.offsets] = False
        starts = np.flatnonzero(in_span & ~continues[:-1])
        ends = np.flatnonzero(in_span & ~continues[1:])
        return Spans(
            encoded,
            RaggedArray(starts, np.searchsorted(starts, encoded.offsets)),
            ends + 1 - starts,
        )

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in the batch to character offsets within the texts at ``text_indices``."""
        continuation = np.flatnonzero(self.encoded.values & 0xC0 == 0x80)
        starts = self.encoded.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuation, positions)
                - np.searchsorted(continuation, starts)
            )
        )

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Compute a 64-bit hash of each span, or of its first ``prefix_bytes`` bytes, reading eight bytes at a time."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        padded = np.concatenate([self.encoded.values, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(padded) - 8, "<u8", padded, strides=1)
        counts = (lengths + 7) >> 3
        offsets = 8 * concat_ranges(0, counts)
        remaining = np.repeat(lengths, counts) - offsets
        chunks = (
            u64_view[np.repeat(self.starts.values, counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        mixed = splitmix64(
            splitmix64(chunks) + remaining.view(np.uint64) * ODD_MULTIPLIER
        )
        prefix_sums = np.cumulative_sum(mixed, include_initial=True)
        return RaggedArray(
            np.diff(prefix_sums[lengths_to_offsets(counts)]), self.starts.offsets
        )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` words. A shorter text yields one shingle of all its words; an empty text, none."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= ODD_MULTIPLIER
        window_hashes ^= window_hashes >> 29
        window_hashes += padded[shift : shift + len(window_hashes)]
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    return RaggedArray(
        splitmix64(window_hashes[concat_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )
