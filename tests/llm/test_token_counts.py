"""Tests for token totals: each batch is applied exactly once, and the totals match a full recount."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.helpers import arrow_table, frame, collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, load_reference_encoder
from zonecast.errors import DataQualityError
from zonecast.llm.tables import load_vocabulary
from zonecast.llm.token_counts import (
    TOTALS_SCHEMA,
    TokenLedger,
    count_tokens,
    deletion_deltas,
    inserted,
    revision_deltas,
)
from zonecast.storage.versions import VersionStore


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, tmp_path / "ledger")


@pytest.fixture
def counts(spark):
    return lambda *rows: frame(
        spark, "source string, lang string, tokenizer string, n_tokens bigint", rows
    )


def test_edge_case_totals_match_reference_tokenizers(spark, ledger, odd):
    tokenizer_names = ["piece_bpe_32k.model", "byte_bpe_50k.json"]
    vocabularies = [load_vocabulary(spark, name) for name in tokenizer_names]
    document_counts = Counter()
    token_counts = Counter()
    for name, vocabulary in zip(tokenizer_names, vocabularies):
        encode = load_reference_encoder(name)
        for _, text, lang, source in EDGE_CASE_ROWS:
            document_counts[source, lang, vocabulary.version] += 1
            token_counts[source, lang, vocabulary.version] += len(encode(text or ""))

    ledger.commit("all", inserted(count_tokens(odd, vocabularies)))
    assert set(collect_tuples(ledger.totals())) == {
        (*group, n, token_counts[group]) for group, n in document_counts.items()
    }


def test_inserts_deletes_and_revisions_apply_exactly_once(ledger, counts):
    batches = {
        "load": inserted(
            counts(
                ("web", "en", "v1", 10), ("web", "en", "v1", 5), (None, None, "v1", 7)
            )
        ),
        "takedown": deletion_deltas(counts((None, None, "v1", 7))),
        "relabel": revision_deltas(
            counts(("web", "en", "v1", 5)),
            counts(("web", None, "v1", 6), ("web", None, "v2", None)),
        ),
    }
    assert [
        ledger.commit(name, batches[name]) for name in [*batches, "load", "relabel"]
    ] == [True] * 3 + [False] * 2
    assert set(collect_tuples(ledger.totals())) == {
        ("web", "en", "v1", 1, 10),
        ("web", None, "v1", 1, 6),
        ("web", None, "v2", 1, 0),
    }
    subtotals_df = ledger.rollup().where("tokenizer = 'v1' AND lang IS NULL")
    assert dict(collect_tuples(subtotals_df, "level", "n_tokens")) == {
        "source, lang": 6,
        "source": 16,
        "lang": 6,
        "all": 16,
    }


def test_commit_failure_before_publish_leaves_totals_unchanged(
    ledger, counts, monkeypatch
):
    batch_df = inserted(counts(("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionStore, "publish", lambda *_: 1 / 0)
        ledger.commit("load", batch_df)
    assert ledger.totals().isEmpty()
    assert ledger.commit("load", batch_df) and collect_tuples(
        ledger.totals(), "n_tokens"
    ) == [(10,)]


def test_rejects_entire_batch_when_totals_would_go_negative(ledger, counts):
    ledger.commit("load", inserted(counts(("web", "en", "v1", 10))))
    with pytest.raises(DataQualityError):
        ledger.commit(
            "wrong",
            revision_deltas(
                counts(("web", "en", "v1", 11)), counts(("news", "en", "v1", 3))
            ),
        )
    assert collect_tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_streaming_batch_replay_is_idempotent(spark, ledger, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()

    def run_stream():
        changes_df = spark.readStream.schema(TOTALS_SCHEMA).parquet(str(landing_dir))
        ledger.follow(changes_df, "crawler").trigger(
            availableNow=True
        ).start().awaitTermination()

    for batch_id in range(2):
        pq.write_table(
            arrow_table(TOTALS_SCHEMA, [("web", "en", "v1", 1, 4)]),
            landing_dir / f"{batch_id}.parquet",
        )
        run_stream()
    for name in ("1", ".1.crc"):
        (tmp_path / "ledger/streams/crawler/commits" / name).unlink()
    run_stream()
    assert collect_tuples(ledger.totals()) == [("web", "en", "v1", 2, 8)]


def test_empty_batch_leaves_totals_unchanged(spark, ledger, nothing):
    assert ledger.commit(
        "none",
        inserted(
            count_tokens(nothing, [load_vocabulary(spark, "piece_bpe_32k.model")])
        ),
    )
    assert ledger.totals().isEmpty()
