"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import frame, collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from zonecast.llm import merges
from zonecast.llm.piece_model import SentencePieceModel
from zonecast.llm.pieces import decode_ids, encode_texts, encode_with_spans, round_trip
from zonecast.llm.ragged import RaggedArray, lengths_to_offsets
from zonecast.llm.tables import resolve_tokenizer_path

FRAGMENTS = [
    *"aetZé.=-ß1 \n\t\r\x00\xa0▁\ufffd\u0301漢🙂\U0010ffff",
    "   ",
    " " * 17,
    " the",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    max_size=5,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def assert_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(["sliced off", *texts])[1:])
    expected = [library.encode(text) for text in texts]
    assert [row.tolist() for row in ids] == expected
    assert model.decode(ids).to_pylist() == [library.decode(row) for row in expected]


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model_file(path, scores, normalizer=b"\x20\x00", model_type=2):
    """Write a synthetic SentencePiece model with byte fallback and the given pieces."""
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = field(2, bytes([0x18, model_type, 0x98, 0x02, 0x01]))
    path.write_bytes(
        b"".join(field(1, entry) for entry in entries)
        + trainer_spec
        + field(3, normalizer)
    )
    return path


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=500)
def test_encode_matches_sentencepiece(model, library, texts):
    assert_matches_sentencepiece(model, library, texts)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [0, 1, 2, 35, 68, 132, 153, 172, 198, 229, 243, 259, 272, 28705]
            )
        )
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_decode_matches_sentencepiece(model, library, rows):
    ids = RaggedArray(
        np.array(sum(rows, []), np.int32),
        lengths_to_offsets(np.array([len(row) for row in rows], np.int64)),
    )
    assert model.decode(ids).to_pylist() == [library.decode(row) for row in rows]


def test_very_long_words_are_encoded_exactly(model, library):
    genome = "".join(random.Random(1).choices("acgt", k=100_000))
    repetitive_texts = [
        unit * (200_000 // len(unit)) + "end"
        for unit in (" ", "x", "=", "ab", "the", "-" * 7 + "+")
    ]
    assert_matches_sentencepiece(
        model,
        library,
        [genome, generate_text(1, 20_000).replace(" ", ""), "▁ ß", *repetitive_texts],
    )


@pytest.mark.parametrize("seed", range(30))
def test_tied_and_unsorted_scores_with_small_merge_windows(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(merges, "WINDOW", 9)
    monkeypatch.setattr(merges, "OVERLAP", 3)
    rng = random.Random(seed)
    pieces = [
        "a",
        "▁",
        *("".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(60)),
    ]
    path = write_model_file(
        tmp_path / "toy.model",
        {p: -rng.randrange(8) for p in pieces},
        bytes([0x20, 0, 0x18, seed % 2]),
    )
    texts = [
        "".join(rng.choices(["a", "b", " ", "ab" * 9, "a" * 20], k=rng.randrange(30)))
        for _ in range(20)
    ]
    assert_matches_sentencepiece(
        SentencePieceModel.load(path),
        SentencePieceProcessor(model_file=str(path)),
        texts,
    )


@pytest.mark.parametrize(
    ("options", "reason"),
    [({"model_type": 1}, "no BPE"), ({"normalizer": b""}, "drops spaces")],
)
def test_rejects_unsupported_model(tmp_path, options, reason):
    with pytest.raises(ValueError, match=reason):
        SentencePieceModel.load(
            write_model_file(tmp_path / "other.model", {"a": 0}, **options)
        )


def test_edge_case_rows_round_trip(odd, model, library):
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    encoded_df = encode_texts(
        odd.selectExpr("*", "1 AS ids"), model, ["doc_id", "ids", "text"]
    )
    assert encoded_df.columns == ["doc_id", "text", "ids"]
    assert Counter(
        collect_tuples(decode_ids(encoded_df, model, ["doc_id", "text"]))
    ) == Counter(texts)
    actual = Counter(
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in collect_tuples(round_trip(odd, model))
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text)), text) for doc_id, text in texts
    )


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, model, nothing):
    schema = "doc_id bigint, ids array<bigint>"
    ids_df = frame(spark, schema, [(1, None), (2, []), (3, [None, 1, 272, None, 2])])
    assert collect_tuples(decode_ids(ids_df, model)) == [(1, ""), (2, ""), (3, "the")]
    assert decode_ids(encode_texts(nothing, model), model).isEmpty()
    with pytest.raises(Exception, match="ids must be from 0 to 31999"):
        decode_ids(frame(spark, schema, [(1, [32000])]), model).collect()


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_spans_match_sentencepiece(model, library, texts):
    starts, ends = model.spans(model.encode(pa.array(texts, pa.string())))
    actual = [
        list(zip(row_starts.tolist(), row_ends.tolist()))
        for row_starts, row_ends in zip(starts, ends)
    ]
    assert actual == [
        library.encode_as_offset_mapping(text)["offsets"] for text in texts
    ]


def test_spans_cover_edge_case_rows_without_gaps(model, odd, nothing):
    rows = encode_with_spans(odd, model, ["text AS original"]).toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert [*row["starts"], len(row["original"] or "")] == [0, *row["ends"]]
        assert len(row["ids"]) == len(row["ends"])
    assert encode_with_spans(nothing, model).isEmpty()
