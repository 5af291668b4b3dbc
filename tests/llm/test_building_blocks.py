"""Test text batching, tokenizers, joins and connected components against reference implementations."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame, records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    load_reference_encoder,
    generate_text,
    shingle_set,
    split_words,
)
from zonecast.llm import staging as staging_module
from zonecast.llm import vocabulary
from zonecast.llm.components import connected_components
from zonecast.llm.ordering import running_totals
from zonecast.llm.staging import (
    MAX_BROADCAST_ROWS,
    lookup,
    bloom_filtered_lookup,
    staging,
)
from zonecast.llm.tables import load_vocabulary
from zonecast.llm.texts import Spans, to_code_points, map_texts, shingles, slices
from zonecast.operators.sizing import MAX_GROUP_ROWS

FRAGMENTS = [
    *"aAbZé.,!?#'sßİΣ1_ \n\t\r\x00\x1c\x85\xa0\u2003\u2581\u0301漢🙂",
    *["  ", " the", "The", "'ll", "abcdefgh", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>"],
]
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_match_iff_shingles_match(texts, width):
    batch = pa.array(["sliced off", *texts])[1:]
    hashed = [
        set(row.tolist())
        for row in shingles(Spans.find(batch).hashes(), width).distinct()
    ]
    reference = [shingle_set(split_words(text), width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]
    assert ["".join(map(chr, row)) for row in to_code_points(batch)] == texts


def test_slices_preserve_row_boundaries_and_order():
    batch = pa.record_batch({"text": ["", "aaaa", "b", "c" * 20, "", "dd"]})
    parts = [part["text"].to_pylist() for part in slices([batch[:0], batch], limit=5)]
    assert parts == [["", "aaaa", "b"], ["c" * 20], ["", "dd"]]


@pytest.mark.parametrize("wide_offsets", [False, True])
def test_invalid_utf8_is_decoded_with_replacement_characters(
    spark, setting, wide_offsets
):
    setting("spark.sql.execution.arrow.useLargeVarTypes", wide_offsets)
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    result = map_texts(
        invalid_df,
        [],
        lambda texts: {"seen": list(map(list, to_code_points(texts)))},
        "seen array<int>",
    )
    assert collect_tuples(result) == [(list(map(ord, "a\ufffdb")),)]


@pytest.mark.parametrize(
    "name",
    ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model", *RANK_FILES],
)
def test_piecewise_encoding_matches_whole_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(vocabulary, "REMEMBERED_PIECES", 50)
    encoder = load_vocabulary(spark, name).encoder
    reference = load_reference_encoder(name)

    def assert_ids_match(texts):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["cut", *texts])[1:])
        ] == list(map(reference, texts))

    settings(deadline=None, database=None, max_examples=400)(
        given(TEXTS | st.tuples(st.text()))(assert_ids_match)
    )()
    assert_ids_match([text for _, text, *_ in EDGE_CASE_ROWS if text])
    assert_ids_match(
        [
            "▁ ß",
            *(
                a + space + b
                for a in FRAGMENTS[:-3]
                for b in FRAGMENTS[:-3]
                for space in " \n"
            ),
        ]
    )
    assert_ids_match(
        [
            generate_text(1, 40_000).replace(" ", separator)
            for separator in ("\t", "\r\n", "")
        ]
    )
    assert_ids_match(
        [
            f"a{blank * 3000}{end}"
            for blank in (" ", "\n", "\xa0 ", "\x1c")
            for end in ("b", "\x1f", "\nb", "")
        ]
    )


def test_encodes_whitespace_run_too_long_for_tiktoken(spark):
    (ids,) = load_vocabulary(spark, RANK_FILES[0]).encoder.encode(
        pa.array(["a" + " " * 1_200_000 + "b"])
    )
    first_id, space_id, last_id = load_reference_encoder(RANK_FILES[0])("a  b")
    assert ids.tolist() == [first_id, *[space_id] * 1_199_999, last_id]


def test_range_partitioned_running_totals_match_global_window(spark, setting):
    setting(MAX_GROUP_ROWS, 70)
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "id * id % 11 AS amount"
    )
    expected = df.selectExpr("*", "sum(amount) OVER (ORDER BY key, -id) AS total")
    with staging(spark) as stage:
        assert collect_tuples(
            running_totals(stage(df), ["key", "-id"], stage, total="amount")
        ) == collect_tuples(expected)


def test_map_texts_output_overwrites_passthrough_column(spark):
    df = spark.sql("SELECT 1 AS doc_id, 'abc' AS text, 'old' AS Score")
    scored_df = map_texts(df, ["*"], lambda texts: {"score": [0.5]}, "score double")
    assert records(scored_df) == [{"doc_id": 1, "text": "abc", "score": 0.5}]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError):
        load_vocabulary(spark, "README.md")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, either_join, how):
    df = spark.range(60, numPartitions=6).selectExpr(
        "id", "int(if(id < 40, 1, nullif(id % 5, 4))) AS key"
    )
    lookup_df = frame(
        spark,
        "key bigint, value string",
        [(1, "hot"), (1, "again"), (2, "cold"), (None, "unmatched")],
    )
    expected = collect_tuples(df.join(lookup_df, "key", how))
    with staging(spark) as stage:
        staged = stage(lookup_df)
        assert collect_tuples(lookup(df, staged, "key", how)) == expected
        assert collect_tuples(bloom_filtered_lookup(df, staged, "key", how)) == expected


def test_skewed_join_key_is_spread_across_partitions(spark, setting):
    setting(MAX_BROADCAST_ROWS, -1)
    setting(MAX_GROUP_ROWS, 1000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(48_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with staging(spark) as stage:
        joined = lookup(skewed_df, stage(spark.range(48_000).toDF("key")), "key")
        sizes = [
            n
            for _, n in collect_tuples(
                joined.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
    assert sum(sizes) == 48_000 and max(sizes) < 12_000


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(
    spark, setting, monkeypatch
):
    setting(MAX_BROADCAST_ROWS, 1000)
    monkeypatch.setattr(staging_module, "lookup", lambda df, *_: df)
    df = spark.range(2_000_000).toDF("key")
    with staging(spark) as stage:
        filtered_df = bloom_filtered_lookup(df, stage(df.where("key % 4 = 0")), "key")
        matches, false_positives = filtered_df.selectExpr(
            "count_if(key % 4 = 0)", "count_if(key % 4 != 0)"
        ).first()
    assert matches == 500_000 and false_positives < 100


def test_connected_components_of_long_path_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(-500, 500), 200)
    path = nodes[:100]
    star = sorted(nodes[100:190])
    cycle = nodes[190:]
    edges = [
        *zip(path, path[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with staging(spark) as stage:
        actual = dict(
            collect_tuples(
                connected_components(
                    frame(spark, "a bigint, b bigint", edges * 2), stage
                ).rows
            )
        )
    assert actual == {
        node: min(group)
        for group in (path, star, cycle)
        for node in group
        if node != min(group)
    }
