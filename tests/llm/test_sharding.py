"""Tests for sharding: balanced sizes, few cross-shard edges, and contiguous slots."""

import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import Row

from tests.helpers import frame, records, collect_tuples
from tests.llm.samples import EDGE_CASE_ROWS, corpus, generate_text
from zonecast.llm import sharding
from zonecast.llm.sharding import (
    ShardingConfig,
    assign_shards,
    approve_moves,
    shard_documents,
    write_shards,
)
from zonecast.llm.staging import MAX_BROADCAST_ROWS
from zonecast.operators.sizing import MAX_GROUP_ROWS


def assert_contiguous_slots(assignments_pdf):
    for _, shard in assignments_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_splits_only_groups_exceeding_shard_capacity(spark, either_join):
    rows = [
        (
            n,
            (
                generate_text(0, 30)
                if n % 3 == 0
                else generate_text(n % 1100, 10 + n % 1100 % 40)
            ),
        )
        for n in range(2400)
    ]
    assignments_pdf = pd.DataFrame(records(assign_shards(corpus(spark, rows))))

    sizes = assignments_pdf.groupby("shard")["size"].sum()
    shards_per_text = assignments_pdf.groupby("text_crc32").shard.nunique()
    assert len(sizes) == 8 and sizes.max() <= 1.02 * sizes.mean() + 1
    assert list(shards_per_text[shards_per_text > 1].index) == [
        zlib.crc32(generate_text(0, 30).encode())
    ]
    assert_contiguous_slots(assignments_pdf)


@pytest.mark.parametrize(
    ("texts", "copies"),
    [
        ([f"text {n:03}" for n in range(100)], 40),
        ([generate_text(n, 20 + n % 30) for n in range(100)], 40),
        ([generate_text(n, 20) for n in range(1000)], 10),
        ([f"text {n:03}" for n in range(11)], 400),
    ],
    ids=["equal groups", "uneven groups", "small groups", "huge groups"],
)
def test_duplicate_group_splits_are_comparable_to_sequential_packing(
    spark, texts, copies
):
    assignments_pdf = assign_shards(
        corpus(spark, list(enumerate(texts * copies)))
    ).toPandas()
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and (sizes / sizes.mean()).between(0.98, 1.02).all()

    baseline_pdf = assignments_pdf.sort_values("text_crc32")
    baseline_pdf["shard"] = (baseline_pdf["size"].cumsum() - 1) * 8 // sizes.sum()
    actual_splits, baseline_splits = (
        (pdf.groupby("text_crc32").shard.nunique() > 1).sum()
        for pdf in (assignments_pdf, baseline_pdf)
    )
    assert actual_splits <= baseline_splits + 1


def test_warns_when_not_converged_within_max_rounds(spark, caplog):
    documents_df = corpus(spark, [(n, generate_text(n // 2, 5)) for n in range(100)])
    for max_rounds, expected_warnings in ((30, 0), (1, 1)):
        assign_shards(documents_df, ShardingConfig(shards=2, max_rounds=max_rounds))
        assert caplog.text.count("still moving") == expected_warnings


def test_label_propagation_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(1)
    edges = [(n, n - n % 20 + rng.randrange(20)) for n in range(800) for _ in range(3)]
    edges_df = frame(
        spark, "doc_id bigint, other_id bigint", [*edges, (1, None), (2, 10**9)]
    )
    documents_df = corpus(spark, [(n, generate_text(n, 20)) for n in range(1000)])
    assignments_pdf = pd.DataFrame(
        records(assign_shards(documents_df, ShardingConfig(shards=4), edges_df))
    ).set_index("doc_id")

    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert 0.98 * sizes.mean() <= sizes.min() and sizes.max() <= 1.02 * sizes.mean()
    assert sum(
        assignments_pdf.shard[a] != assignments_pdf.shard[b] for a, b in edges
    ) < 0.15 * len(edges)


def test_heavily_duplicated_rows_are_balanced_independently_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_REPEATS_PER_TASK", 50)
    rows = [(1, "same text")] * 420 + [(n, generate_text(n, 2)) for n in range(100)]
    first_df, second_df = (
        assign_shards(corpus(spark, rows).repartition(n), ShardingConfig(shards=3))
        for n in (2, 7)
    )
    assert collect_tuples(first_df) == collect_tuples(second_df)
    sizes = pd.DataFrame(records(first_df)).groupby("shard")["size"].sum()
    assert first_df.count() == 520 and sizes.max() <= 1.02 * sizes.mean()


def test_swaps_need_no_spare_capacity_and_lowest_gain_move_is_rejected():
    MoveRequest = Row("shard", "wish", "gain", "size")
    requests = [
        MoveRequest(0, 1, 2, 30),
        MoveRequest(1, 0, 0, 30),
        MoveRequest(2, 1, 1, 10),
    ]
    approved, loads = approve_moves(requests, [100, 100, 100], capacity=105)
    assert set(approved) == set(requests[:2]) and loads == [100, 100, 100]


def test_assigns_slot_to_every_edge_case_row(odd):
    assignments_df = assign_shards(odd)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert (
        Counter(collect_tuples(assignments_df, "doc_id", "size", "text_crc32"))
        == expected
    )
    assert_contiguous_slots(pd.DataFrame(records(assignments_df)))


def test_write_shards_preserves_all_rows_and_columns(spark, odd, tmp_path):
    write_shards(shard_documents(odd), tmp_path / "shards")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.columns) == set(odd.columns)
    assert Counter(
        collect_tuples(written_df, "doc_id", "text", "lang", "source")
    ) == Counter(EDGE_CASE_ROWS)
    assert_contiguous_slots(pd.DataFrame(records(written_df.select("shard", "slot"))))


def test_texts_are_shuffled_once_when_broadcast_is_disabled(spark, setting, capsys):
    setting(MAX_BROADCAST_ROWS, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, generate_text(n, 10)) for n in range(50)]
    sharded_df = shard_documents(corpus(spark, rows))
    sharded_df.explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    assert (
        sum("first#" in exchange or "document#" in exchange for exchange in exchanges)
        == 1
    )
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == Counter(rows)


def test_heavily_duplicated_row_is_distributed_across_tasks(spark, setting):
    setting(MAX_GROUP_ROWS, 50)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    rows = [(1, "same text")] * 600 + [(n, generate_text(n, 10)) for n in range(50)]
    sharded_df = shard_documents(
        corpus(spark, rows), ShardingConfig(shards=3, max_rounds=1)
    )
    assignments_pdf = pd.DataFrame(
        records(sharded_df.selectExpr("*", "spark_partition_id() AS task"))
    )
    assert Counter(zip(assignments_pdf.doc_id, assignments_pdf.text)) == Counter(rows)
    assert assignments_pdf.task.value_counts().max() < 400
    assert_contiguous_slots(assignments_pdf)


def test_empty_corpus_has_no_shards(nothing):
    assert assign_shards(nothing).isEmpty() and shard_documents(nothing).isEmpty()
