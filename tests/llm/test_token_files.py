"""Tests for token files: exact round trips, selective reads, and corruption detection."""

import io
import shutil
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.helpers import frame, records
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    load_reference_encoder,
    generate_text,
)
from zonecast.errors import MissingInputError, WriteConflictError
from zonecast.llm import token_files
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.seekable import CorruptTokenFile, TokenReader, TokenWriter
from zonecast.llm.tables import load_vocabulary
from zonecast.llm.token_files import TokenFiles, write_token_files

LENGTHS = np.array([3, 0, 500, 1, 64, 64, 200, 7])
TOKENS = RaggedArray(
    np.random.default_rng(0).integers(0, 1 << 20, LENGTHS.sum()),
    lengths_to_offsets(LENGTHS),
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, "word_bpe_49k.json")


@pytest.fixture
def file_bytes():
    writer = TokenWriter(stream := io.BytesIO(), id_bytes=4, frame_bytes=256)
    for row_indices in (np.arange(3), np.arange(3, 8)):
        writer.add(pa.array(10 * row_indices), TOKENS.take(row_indices))
    writer.finish()
    return bytearray(stream.getvalue())


def collect_sorted_by_start(df):
    return sorted(records(df), key=lambda row: row["start"])


def test_file_is_valid_zstandard_and_supports_random_access(file_bytes):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(file_bytes), read_across_frames=True)
        .read()
    )
    assert decompressed == TOKENS.values.astype("<u4").tobytes()
    positions = np.array([7, 2, 1, 0, 5, 4, 3, 6])
    actual = TokenReader(io.BytesIO(file_bytes)).documents(positions)
    assert [ids.tolist() for ids in actual] == [
        ids.tolist() for ids in TOKENS.take(positions)
    ]


def test_corrupt_frame_affects_only_its_documents(file_bytes):
    # Flip one bit to simulate corruption.
    file_bytes[60] ^= 1
    reader = TokenReader(io.BytesIO(file_bytes))
    assert [
        ids.tolist() for ids in reader.documents(reader.positions_of([60, 99]))
    ] == [list(TOKENS)[6].tolist()]
    with pytest.raises(CorruptTokenFile):
        list(reader.documents(reader.positions_of([20])))


@pytest.mark.parametrize("kept", [slice(-3), slice(5), slice(40, None)])
def test_rejects_truncated_file(file_bytes, kept):
    with pytest.raises(CorruptTokenFile):
        TokenReader(io.BytesIO(file_bytes[kept]))


def test_edge_case_round_trip_matches_reference_tokenizer(odd, vocabulary, tmp_path):
    files = write_token_files(
        odd, tmp_path / "with space é", vocabulary, end_id=2, frame_bytes=1000
    )
    actual = collect_sorted_by_start(files.read())
    encode = load_reference_encoder("word_bpe_49k.json")

    expected = Counter(
        (doc_id, (*encode(text or ""), 2)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda n: (n is None, n or 0)
    )
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )
    packed_ids = [
        row["ids"] for row in collect_sorted_by_start(files.read(packed=True))
    ]
    assert packed_ids == [np.array(row["ids"], "<u4").tobytes() for row in actual]


def test_read_by_doc_id_prunes_unneeded_files(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ENCODING_BYTES", 200)
    rows = [(n, generate_text(n, 20)) for n in range(60)] + [
        (7, generate_text(n, 20)) for n in range(30)
    ]
    files = write_token_files(
        corpus(spark, rows), tmp_path, vocabulary, end_id=70_000, file_tokens=300
    )
    all_documents = collect_sorted_by_start(files.read())
    manifest = collect_sorted_by_start(files.manifest)
    assert (
        len(manifest) > 8
        and len(all_documents) == len(rows)
        and {row["ids"][-1] for row in all_documents} == {70_000}
    )

    # Simulate an orphan file from a lost task, and corrupt a file that this read does not need.
    shutil.copy(
        tmp_path / "data" / manifest[0]["file"],
        tmp_path / "data" / "000000-0000-lost.zst",
    )
    (tmp_path / "data" / manifest[-1]["file"]).write_bytes(b"")
    requested_ids_df = frame(
        spark, "doc_id int", [(0,), (7,), (7,), (31,), (-4,), (600,), (None,)]
    )
    assert collect_sorted_by_start(
        TokenFiles(spark, tmp_path).read(requested_ids_df)
    ) == [row for row in all_documents if row["doc_id"] in (0, 7, 31)]


def test_writes_empty_corpus_and_rejects_overwrite(
    spark, nothing, vocabulary, tmp_path
):
    with pytest.raises(MissingInputError):
        TokenFiles(spark, tmp_path)
    files = write_token_files(nothing, tmp_path, vocabulary, end_id=2)
    assert (
        files.read().isEmpty() and files.read(spark.range(3).toDF("doc_id")).isEmpty()
    )
    with pytest.raises(WriteConflictError):
        write_token_files(nothing, tmp_path, vocabulary, end_id=2)
