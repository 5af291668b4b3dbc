"""A SentencePiece BPE model backed by NumPy lookup tables for batch encoding and decoding."""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from zonecast.llm.merges import MergeTable
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.texts import to_code_points, to_utf8_bytes

MAX_MODEL_BYTES = 16 << 20
"""Model file size limit (about a million pieces), since the model is broadcast to every executor."""

SPACE_MARK = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE model with byte fallback and no text normalization, as used by most open language models."""

    merges: MergeTable
    dummy_prefix: bool
    _character_ids: dict[str, int]
    _byte_ids: list[int]
    _types: np.ndarray
    _surfaces: pa.BinaryArray

    @staticmethod
    def load(path: str | os.PathLike) -> SentencePieceModel:
        """Load a ``.model`` file. Raise ValueError if it is too large or its token ids cannot be reproduced exactly."""
        if Path(path).stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(f"{path} has more than {MAX_MODEL_BYTES} bytes")
        model = _parse_proto_fields(Path(path).read_bytes())
        trainer, normalizer, denormalizer = (
            _merge_proto_fields(*model[n])
            for n in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [_merge_proto_fields(piece) for piece in model[_PIECES]]
        texts = [piece[_TEXT].decode() for piece in pieces]
        types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
        unsupported = {
            "is no BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "drops spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "marks spaces in another way": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": set(types)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        }
        if any(unsupported.values()):
            raise ValueError(
                f"{path} {' and '.join(reason for reason, applies in unsupported.items() if applies)}"
            )

        piece_to_id = {text: piece_id for piece_id, text in enumerate(texts)}
        normal_pieces = {
            text: piece_id
            for text, piece_id in piece_to_id.items()
            if types[piece_id] == _NORMAL
        }
        dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
        special_surfaces = {
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            _CONTROL: b"",
        }

        def to_surface(text: str, piece_type: int) -> bytes:
            return (
                bytes.fromhex(text[3:5])
                if piece_type == _BYTE
                else special_surfaces.get(
                    piece_type, text.replace(SPACE_MARK, " ").encode()
                )
            )

        # The second half of the surface table holds the start-of-text forms, with any dummy prefix stripped.
        unprefixed_texts = [
            text.removeprefix(SPACE_MARK * dummy_prefix) for text in texts
        ]
        return SentencePieceModel(
            MergeTable.of(
                normal_pieces,
                [
                    struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
                    for piece in pieces
                ],
            ),
            dummy_prefix,
            {
                text: piece_id
                for text, piece_id in normal_pieces.items()
                if len(text) == 1
            },
            [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
            np.array(types, np.uint8),
            pa.array(
                list(map(to_surface, texts + unprefixed_texts, types * 2)), pa.binary()
            ),
        )

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Encode each text as token ids, without BOS or EOS. Words are deduplicated per batch before merging."""
        escaped = self._marked(to_code_points(texts))
        word_offsets = self.merges.word_bounds(escaped)
        buffers = [
            None,
            pa.py_buffer(word_offsets * escaped.values.itemsize),
            pa.py_buffer(escaped.values),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()
        unique_indices = np.empty(len(words.dictionary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        ids = self._ids_of(
            self.merges.apply(
                RaggedArray(escaped.values, word_offsets).take(unique_indices)
            )
        ).take(word_ids)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, escaped.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        """Decode each row of ids to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        vocab_size = len(self._types)
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < vocab_size
        ):
            raise ValueError(f"ids must be from 0 to {vocab_size - 1}")
        is_control = self._types[ids.values] == _CONTROL
        surface_ids = ids.where(~is_control)
        surface_ids.values[
            surface_ids.offsets[:-1][surface_ids.lengths > 0]
        ] += vocab_size
        token_bytes = to_utf8_bytes(self._surfaces.take(surface_ids.values))
        # A character cannot span a control token, so decode the segments between control tokens separately.
        control_positions = np.flatnonzero(is_control)
        split_points = np.union1d(
            surface_ids.offsets, control_positions - np.arange(len(control_positions))
        )
        segments = to_utf8_bytes(
            pa.array(
                map(
                    _decode_utf8_lossy,
                    RaggedArray(token_bytes.values, token_bytes.offsets[split_points]),
                ),
                pa.string(),
            )
        )
        offsets = segments.offsets[
            np.searchsorted(split_points, surface_ids.offsets)
        ].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(ids), pa.py_buffer(offsets), pa.py_buffer(segments.values)
        )

    def spans(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the start and end code point offsets of each token produced by :meth:`encode`.

        A byte-fallback character is assigned to its last byte token; the preceding byte tokens get empty spans.
        """
        first_positions = ids.offsets[:-1][ids.lengths > 0]
        surface_ids = ids.values.copy()
        surface_ids[first_positions] += len(self._types)
        token_bytes = to_utf8_bytes(self._surfaces.take(surface_ids))
        is_char_end = np.append(token_bytes.values & 0xC0 != 0x80, True)[1:]
        char_offsets = np.append(0, np.cumsum(is_char_end))[token_bytes.offsets]
        text_starts = np.repeat(char_offsets[ids.offsets[:-1]], ids.lengths)
        return RaggedArray(char_offsets[:-1] - text_starts, ids.offsets), RaggedArray(
            char_offsets[1:] - text_starts, ids.offsets
        )

    def _marked(self, texts: RaggedArray) -> RaggedArray:
        needs_prefix = (texts.lengths > 0) & self.dummy_prefix
        values = np.insert(texts.values, texts.offsets[:-1][needs_prefix], ord(" "))
        values[values == ord(" ")] = ord(SPACE_MARK)
        return RaggedArray(values, lengths_to_offsets(texts.lengths + needs_prefix))

    def _ids_of(self, words: RaggedArray) -> RaggedArray:
        """Convert symbols to token ids, using byte fallback for unmerged characters that are not in the vocabulary."""

        def symbol_to_ids(symbol: int) -> list[int]:
            if symbol < self.merges.boundary:
                return [symbol]
            character = chr(symbol - self.merges.boundary - 1)
            if character in self._character_ids:
                return [self._character_ids[character]]
            return [self._byte_ids[byte] for byte in character.encode()]

        symbols = pa.array(words.values).dictionary_encode()
        id_lists = list(map(symbol_to_ids, symbols.dictionary.to_pylist()))
        table = RaggedArray(
            np.fromiter(chain(*id_lists), np.int32),
            lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)),
        )
        ids = table.take(symbols.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[words.offsets])


def _decode_utf8_lossy(encoded: np.ndarray) -> str:
    try:
        return str(encoded, "utf-8")
    except UnicodeDecodeError:
        # errors="replace" would emit a single U+FFFD for a truncated multi-byte sequence instead of one per byte.
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            str(encoded, "utf-8", "surrogateescape"),
        )


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into a list of values per field number: ints for varints, bytes otherwise."""
    stream, fields = iter(message), defaultdict(list)
    while tag := _read_varint(stream):
        field_number, wire_type = divmod(tag, 8)
        size_or_value = _FIXED_SIZES.get(wire_type) or _read_varint(stream)
        fields[field_number].append(
            size_or_value
            if wire_type == _VARINT
            else bytes(islice(stream, size_or_value))
        )
    return fields


def _merge_proto_fields(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(b"".join(messages)).items()
    }


def _read_varint(stream: Iterator[int]) -> int:
    value = 0
    for position, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * position
        if byte < 0x80:
            break
    return value
