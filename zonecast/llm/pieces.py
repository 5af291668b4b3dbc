"""Encode and decode a corpus with output identical to the SentencePiece library's.

The model is broadcast, tasks process a few megabytes at a time, and no shuffle is required. Executors
need only NumPy and Arrow. See :mod:`zonecast.llm.merges` for the merge algorithm.

Every function returns one row per input row, so duplicates are preserved and empty input gives empty
output. Texts and words may be of any length. Only the input columns in ``passthrough_cols`` are kept,
and an output column replaces any passthrough column with the same name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.llm.piece_model import SentencePieceModel
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_weight
from zonecast.llm.texts import map_texts

_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_IDS = 1 << 20


def encode_texts(
    documents: DataFrame,
    model: SentencePieceModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` as token ``ids``, without truncation, BOS or EOS. Null or empty text gives an empty array."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.StringArray) -> dict:
        return {"ids": _to_list_array(broadcast_model.value.encode(texts))}

    return map_texts(
        documents, passthrough_cols, encode, "ids array<int>", _ENCODE_BATCH_BYTES
    )


def encode_with_spans(
    documents: DataFrame,
    model: SentencePieceModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``ids`` from :func:`encode_texts` with each token's code point offsets in ``starts`` and ``ends``.

    Spans are contiguous, so an annotated text range can be converted to a token mask. A byte-fallback
    character is assigned to its last byte token; the preceding byte tokens get empty spans.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.StringArray) -> dict:
        ids = broadcast_model.value.encode(texts)
        return dict(
            zip(
                ("ids", "starts", "ends"),
                map(_to_list_array, (ids, *broadcast_model.value.spans(ids))),
            )
        )

    return map_texts(
        documents,
        passthrough_cols,
        encode,
        "ids array<int>, starts array<int>, ends array<int>",
        _ENCODE_BATCH_BYTES,
    )


def decode_ids(
    encoded: DataFrame,
    model: SentencePieceModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each ``ids`` array to ``text``. The ids need not come from :func:`encode_texts`.

    Null arrays are treated as empty, and null ids are skipped. An out-of-range id fails the job.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    ids_df = encoded.selectExpr(
        *passthrough_cols,
        "cast(coalesce(array_compact(ids), array()) AS array<int>) AS _ids",
    ).drop("text")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["_ids"].value_lengths().to_numpy()
            for row_slice in slice_by_weight(lengths, _DECODE_BATCH_IDS):
                ids = RaggedArray(
                    batch["_ids"][row_slice].flatten().to_numpy(),
                    lengths_to_offsets(lengths[row_slice]),
                )
                yield batch[row_slice].drop_columns("_ids").append_column(
                    "text", broadcast_model.value.decode(ids)
                )

    return ids_df.mapInArrow(
        decode, ids_df.drop("_ids").selectExpr("*", "string(NULL) AS text").schema
    )


def round_trip(
    documents: DataFrame,
    model: SentencePieceModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``ids`` from :func:`encode_texts` and the text ``decoded`` from them in a single pass.

    The result shows each text as a model will see it: null becomes an empty string and U+2581 becomes a space.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_and_decode(texts: pa.StringArray) -> dict:
        ids = broadcast_model.value.encode(texts)
        return {
            "ids": _to_list_array(ids),
            "decoded": broadcast_model.value.decode(ids),
        }

    return map_texts(
        documents,
        passthrough_cols,
        encode_and_decode,
        "ids array<int>, decoded string",
        _ENCODE_BATCH_BYTES,
    )


def _to_list_array(ids: RaggedArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values)
