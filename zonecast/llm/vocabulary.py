"""A common interface to public tokenizers, fast enough for whole corpora.

Most words in a batch have been seen before. Texts are therefore split at boundaries that no token can
span, and only pieces missing from the worker's cache are passed to the tokenizer backend.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.texts import to_utf8_bytes

# The pre-tokenisation pattern that byte-level BPE rank files expect.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_PIECES = 700_000
MAX_CACHED_PIECE_LENGTH = 64
ENCODING_BYTES = 4 << 20
"""Bytes of text to encode per batch. Larger batches contain more duplicate pieces."""

# Python treats four separators as whitespace that Unicode, and therefore the split pattern, does not.
_LONG_WHITESPACE_RE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{1000,}+(?=.)")

# Byte classes. _UNSURE covers control characters and the first or last byte of a character that may be whitespace.
_OTHER, _LETTER, _MARK, _SEPARATOR, _UNSURE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_BYTE_CLASSES[list(b'.,!?;:)"#$%&*')] = _MARK
_BYTE_CLASSES[list(b" \n")] = _SEPARATOR

_PROBE_TEXT = 'It\'s a Test, e.g. of cuts!\nÉté  ΟΔΟΣ 12.5%\n\n\tx = f(y); www.Example.com 漢字 \u0301a "end".'
_REPLACEMENT_CHAR = "\ufffd"


@dataclass(frozen=True)
class _TokenizerBackend:
    """The operations and metadata that the encoder needs from a tokenizer library."""

    encode: Callable[[list[str]], RaggedArray]
    size: int
    is_fragment: Callable[[int], bool]
    special: tuple[str, ...] = ()
    leading_space: bool = False
    ends_word: np.ndarray | None = None


def _load_hf_tokenizer(content: bytes) -> _TokenizerBackend:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, decoders

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    decoder = tokenizer.decoder or decoders.ByteLevel()
    tokens = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return _TokenizerBackend(
        lambda texts: _to_ragged(
            [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        ),
        len(tokens),
        lambda token_id: _REPLACEMENT_CHAR in decoder.decode([tokens[token_id]]),
        special=tuple(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ),
        ends_word=(
            np.array([token.endswith(suffix) for token in tokens]) if suffix else None
        ),
    )


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    if model.decode(model.encode("\0 ")) != "\0 ":
        return _TokenizerBackend(
            lambda texts: _to_ragged(model.encode(texts, num_threads=1)),
            len(model),
            model.is_byte,
        )
    # The model prepends a space to its input, which is correct for a full text but not for its pieces.
    # To omit that space, prefix each piece with a sentinel that never merges, then drop the prefix tokens.
    prefix_len = len(model.encode("\0"))
    return _TokenizerBackend(
        lambda texts: _to_ragged(
            [
                ids[prefix_len:]
                for ids in model.encode(["\0" + text for text in texts], num_threads=1)
            ]
        ),
        len(model),
        model.is_byte,
        leading_space=prefix_len > 1,
    )


def _load_tiktoken(content: bytes) -> _TokenizerBackend:
    from tiktoken import Encoding

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    # The pattern's lookahead overflows tiktoken's stack on very long whitespace runs. To avoid this, split the text
    # where the pattern would, before the run's last character, and match trailing whitespace without the lookahead.
    pattern = RANK_FILE_PATTERN.replace(r"|\s+(?!\S)", r"|\s++$|\s+(?!\S)")
    encoding = Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if len(text) <= MAX_CACHED_PIECE_LENGTH:
            return encoding.encode_ordinary(text)
        split_points = [
            0,
            *(match.end() - 1 for match in _LONG_WHITESPACE_RE.finditer(text)),
            len(text),
        ]
        return [
            token_id
            for start, end in pairwise(split_points)
            for token_id in encoding.encode_ordinary(text[start:end])
        ]

    return _TokenizerBackend(
        lambda texts: _to_ragged(list(map(encode, texts))),
        encoding.n_vocab,
        lambda token_id: _REPLACEMENT_CHAR in encoding.decode([token_id]),
    )


_LOADERS_BY_SUFFIX = {
    ".json": _load_hf_tokenizer,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}


class Encoder:
    """Encodes batches of texts. Each fast path is enabled only if it leaves a probe text's token ids unchanged."""

    def __init__(self, backend: _TokenizerBackend):
        self._library = backend
        self._known: dict[str, bytes] = {}
        expected_ids, lowercase_ids = backend.encode(
            [_PROBE_TEXT, _PROBE_TEXT.encode().lower().decode()]
        )
        self._ignores_case = np.array_equal(expected_ids, lowercase_ids)
        self._can_cut = np.array_equal(
            expected_ids, self._encode_pieces(pa.array([_PROBE_TEXT])).values
        )

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return self._library.size

    @cached_property
    def fragments(self) -> np.ndarray:
        """Boolean mask of the token ids that represent raw bytes rather than in-vocabulary characters."""
        return np.fromiter(
            map(self._library.is_fragment, range(self.size)), bool, self.size
        )

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Return each text's token ids, without truncating or adding special tokens."""
        if self._library.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        if not self._can_cut or self._may_hold_special(texts):
            return self._library.encode(texts.to_pylist())
        return self._encode_pieces(
            pc.ascii_lower(texts) if self._ignores_case else texts
        )

    def _may_hold_special(self, texts: pa.StringArray) -> bool:
        lowercase_bytes = (
            to_utf8_bytes(texts).values.tobytes().lower()
            if self._library.special
            else b""
        )
        return any(
            token.encode().lower() in lowercase_bytes for token in self._library.special
        )

    def _encode_pieces(self, texts: pa.StringArray) -> RaggedArray:
        text_bytes = to_utf8_bytes(texts)
        split_points = _find_split_points(text_bytes)
        buffers = [
            None,
            pa.py_buffer(split_points.astype(np.int32)),
            pa.py_buffer(text_bytes.values),
        ]
        pieces = pa.Array.from_buffers(
            pa.string(), len(split_points) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_points, text_bytes.offsets)]
        )

    def _ids_of(self, pieces: list[str]) -> RaggedArray:
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_entries = self._learn([pieces[index] for index in cache_misses])
        for index in cache_misses:
            packed_ids[index] = new_entries[pieces[index]]
        self._known.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        if len(self._known) > REMEMBERED_PIECES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            for _ in range(len(self._known) - REMEMBERED_PIECES * 7 // 8):
                self._known.popitem()
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return RaggedArray(
            np.frombuffer(b"".join(packed_ids), np.uint32), lengths_to_offsets(lengths)
        )

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode uncached pieces. If tokens have end-of-word markers, encode alphabetic words in bulk and split on those."""
        ids_by_piece = {}
        if self._library.ends_word is not None:
            words = [piece for piece in pieces if piece.lstrip(" \n").isalpha()]
            ids = self._library.encode(list(map(" ".join, batched(words, 256)))).values
            word_ends = np.flatnonzero(self._library.ends_word[ids]) + 1
            if len(word_ends) == len(words):
                ids_by_piece = dict(
                    zip(
                        words, _rows_to_bytes(RaggedArray(ids, np.append(0, word_ends)))
                    )
                )
        remaining = [piece for piece in pieces if piece not in ids_by_piece]
        ids_by_piece.update(
            zip(remaining, _rows_to_bytes(self._library.encode(remaining)))
        )
        return ids_by_piece


def _find_split_points(text_bytes: RaggedArray) -> np.ndarray:
    """Return the byte offsets of text boundaries, single spaces or newlines, and punctuation after a letter."""
    classes = _BYTE_CLASSES[text_bytes.values]
    lead_offsets = np.flatnonzero(classes == _UNSURE)
    classes[
        lead_offsets + np.searchsorted([0x7F, 0xDF], text_bytes.values[lead_offsets])
    ] = _UNSURE
    is_non_space = classes < _SEPARATOR
    is_split = np.zeros(len(classes) + 1, bool)
    is_split[1:-1] = (classes[1:] == _MARK) & (classes[:-1] == _LETTER)
    is_split[1:-2] |= (
        (classes[1:-1] == _SEPARATOR) & is_non_space[:-2] & is_non_space[2:]
    )
    is_split[text_bytes.offsets] = True
    return np.flatnonzero(is_split)


def _to_ragged(rows: list[list[int]]) -> RaggedArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return RaggedArray(
        np.fromiter(chain.from_iterable(rows), np.uint32, offsets[-1]), offsets
    )


def _rows_to_bytes(rows: RaggedArray) -> list[bytes]:
    data = rows.values.tobytes()
    return [data[start:end] for start, end in pairwise((4 * rows.offsets).tolist())]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file of a few megabytes, broadcast to the executors.

    ``version`` is the file name plus a prefix of its SHA-256, so it changes whenever the file does.
    """

    version: str
    _suffix: str
    _shared: Broadcast

    @staticmethod
    def load(spark: SparkSession, path: str | os.PathLike) -> Vocabulary:
        """Read a ``tokenizers`` (.json), SentencePiece (.model) or tiktoken (.tiktoken) file."""
        file = Path(path)
        if file.suffix not in _LOADERS_BY_SUFFIX:
            raise ValueError(f"{file.name} is none of {', '.join(_LOADERS_BY_SUFFIX)}")
        content = file.read_bytes()
        version = f"{file.name}@{hashlib.sha256(content).hexdigest()[:8]}"
        return Vocabulary(
            version, file.suffix, spark.sparkContext.broadcast({"content": content})
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, cached in the broadcast value so that a worker reuses it across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(
                _LOADERS_BY_SUFFIX[self._suffix](state["content"])
            )
        return state["encoder"]
