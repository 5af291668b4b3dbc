"""Read and write token files in Zstandard's seekable format.

    data frame ... data frame | skippable frame: document index | skippable frame: seek table

Each data frame is compressed independently and contains a run of little-endian token ids, so plain
``zstd -d`` yields the ids of all documents in order. The seek table stores each frame's compressed
size, decompressed size and checksum. The index stores each document's id and token count.
Together they let a reader locate the frames that contain a document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from zonecast.errors import DataQualityError
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets

FRAME_BYTES = 1 << 17

# Magic numbers, checksum flag and record layouts of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER, _FOOTER = "<II", "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)

# Document index layout: a checksum of the remaining bytes, the bytes per token id, and one record per document.
_INDEX_MAGIC = 0x184D2A50
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<u4")]
)


class CorruptTokenFile(DataQualityError):
    """Raised when a token file is truncated or fails a checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


class TokenWriter:
    """Appends documents to a stream, buffering at most one frame of token ids."""

    def __init__(
        self,
        stream: BinaryIO,
        id_bytes: int,
        frame_bytes: int = FRAME_BYTES,
        level: int = 3,
    ):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = b""
        self._frames = []
        self._index = bytearray([id_bytes])
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Int64Array, tokens: RaggedArray) -> None:
        """Append one document per row."""
        records = np.empty(len(tokens), _INDEX_ENTRY_DTYPE)
        records["doc_id"], records["n_tokens"] = (
            doc_ids.fill_null(0).to_numpy(),
            tokens.lengths,
        )
        records["unnamed"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._index += records.tobytes()
        self.n_documents += len(tokens)
        self.n_tokens += len(tokens.values)
        data = self._pending + tokens.values.astype(f"<u{self._id_bytes}").tobytes()
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_frame(data[start : start + self._frame_bytes])
        self._pending = data[aligned_size:]

    def finish(self) -> None:
        """Flush the last frame, then write the index and the seek table."""
        if self._pending:
            self._write_frame(self._pending)
        index_frame = _pack_skippable_frame(
            _INDEX_MAGIC, _checksum(self._index).to_bytes(4, "little") + self._index
        )
        seek_entries = np.array(
            [*self._frames, (len(index_frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = struct.pack(
            _FOOTER, len(seek_entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            index_frame
            + _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_entries.tobytes() + footer)
        )

    def _write_frame(self, data: bytes) -> None:
        compressed = self._compressor.compress(data)
        self._stream.write(compressed)
        self._frames.append((len(compressed), len(data), _checksum(data)))


class TokenReader:
    """Random-access reader for the documents in a seekable stream. Opening it reads only the index and seek table."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._size = stream.seek(0, 2)
        footer_offset = self._size - struct.calcsize(_FOOTER)
        n_frames, _, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, self._size - footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or not n_frames:
            raise CorruptTokenFile("the file does not end with a seek table")
        table_bytes = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_bytes, table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._stored_at = lengths_to_offsets(self._frames["compressed"])
        self._content_at = lengths_to_offsets(self._frames["decompressed"])

        index = self._stored(n_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER) :]
        if _checksum(index[4:]).to_bytes(4, "little") != index[:4]:
            raise CorruptTokenFile("the document index fails its checksum")
        self._dtype = np.dtype(f"<u{index[4]}")
        records = np.frombuffer(index[5:], _INDEX_ENTRY_DTYPE)
        self.doc_ids = pa.array(
            records["doc_id"].copy(), mask=records["unnamed"].copy()
        )
        self.starts = lengths_to_offsets(records["n_tokens"])

    def positions_of(self, doc_ids: Iterable[int]) -> np.ndarray:
        """Return the positions of the given ids in the document index, in ascending order."""
        is_requested = np.isin(
            self.doc_ids.fill_null(0).to_numpy(), np.fromiter(doc_ids, np.int64)
        )
        return np.flatnonzero(
            is_requested & self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        )

    def documents(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids at each position, reading only the required frames (once each if positions ascend)."""
        starts, ends = (
            self.starts[positions + shift] * self._dtype.itemsize for shift in (0, 1)
        )
        first_frames = np.searchsorted(self._content_at, starts, side="right") - 1
        cached_frame, content = None, b""
        for start, end, frame in zip(
            starts.tolist(), ends.tolist(), first_frames.tolist()
        ):
            chunks = []
            while start < end:
                if frame != cached_frame:
                    cached_frame = frame
                    content = self._decompressed(frame)
                offset = int(self._content_at[frame])
                chunks.append(content[start - offset : end - offset])
                start, frame = offset + len(content), frame + 1
            yield np.frombuffer(b"".join(chunks), self._dtype)

    def _decompressed(self, frame: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"frame {frame} cannot be decompressed") from error
        if (len(content), _checksum(content)) != self._frames[frame].item()[1:]:
            raise CorruptTokenFile(f"frame {frame} fails its checksum")
        return content

    def _stored(self, frame: int) -> bytes:
        return self._read(
            int(self._stored_at[frame]), int(self._frames["compressed"][frame])
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0 or offset + length > self._size:
            raise CorruptTokenFile("the file is shorter than its seek table says")
        self._stream.seek(offset)
        return self._stream.read(length)
