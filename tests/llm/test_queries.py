"""Tests for the corpus queries and pipeline on the provided tables."""

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import arrow_table, assert_rows_equal, records, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    load_reference_encoder,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from zonecast.llm import queries, queries_sql
from zonecast.llm.tables import SCHEMAS, read_corpus_table, resolve_tokenizer_path


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def texts_by_id(spark, data_dir):
    return dict(
        collect_tuples(
            read_corpus_table(spark, data_dir, "documents").fillna(""), "doc_id", "text"
        )
    )


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        (queries.source_mix, queries_sql.SOURCE_MIX_FIGURES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS_FIGURES),
    ],
    ids=["near duplicates", "leaks", "mix", "quality"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_corpus_sql(data_dir, sql)
    assert_rows_equal(query(spark, data_dir).select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("query", "truth", "rows", "right", "least"),
    [
        (
            queries.predicted_languages,
            "documents",
            "held_out",
            "lang_pred = lang",
            0.99,
        ),
        (queries.toxicity_scores, "labels", "held_out", "predicted = toxic", 0.97),
        (
            queries.quality_verdicts,
            "labels",
            "NOT base_failed",
            "int(kept) = quality",
            0.97,
        ),
    ],
)
def test_accuracy_on_held_out_labels(spark, data_dir, query, truth, rows, right, least):
    labeled_df = (
        query(spark, data_dir)
        .where(rows)
        .join(read_corpus_table(spark, data_dir, truth), "doc_id")
    )
    assert labeled_df.selectExpr(f"avg(int({right}))").first()[0] >= least


def test_token_digests_have_contiguous_offsets_and_match_reference(spark, data_dir):
    digests = sorted(
        records(queries.token_file_digests(spark, data_dir)),
        key=lambda row: row["doc_id"],
    )
    assert (
        len(digests) == read_corpus_table(spark, data_dir, "documents").count()
        and digests[0]["start"] == 0
    )
    assert all(
        a["start"] + a["n_tokens"] == b["start"] for a, b in zip(digests, digests[1:])
    )
    encode = load_reference_encoder("word_bpe_49k.json")
    texts = texts_by_id(spark, data_dir)
    for row in digests:
        ids = [*encode(texts[row["doc_id"]]), 2]
        assert (row["n_tokens"], row["ids_crc32"]) == (
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )


def test_sentencepiece_digests_match_library(spark, data_dir):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    expected = set()
    for doc_id, text in texts_by_id(spark, data_dir).items():
        ids = processor.encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), processor.decode(ids))
        )
        expected.add((doc_id, len(ids), *digests))
    assert (
        set(collect_tuples(queries.sentencepiece_digests(spark, data_dir))) == expected
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    assignments_pdf = queries.shard_assignment(spark, data_dir).toPandas()
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.01 * sizes.min()
    assert assignments_pdf.groupby("text_crc32").shard.nunique().max() == 1


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The toxic word and the benchmark item are synthetic test data.
    benchmark_item = generate_text(900, 30)
    shared_passage = generate_text(901, 60)
    clean = {
        n: f"{generate_text(n, 120)} {shared_passage * (n % 2)}"
        for n in range(100, 300)
    }
    toxic = {
        n: replace_random_words(generate_text(n, 120), n, 3, ["grubnik"])
        for n in range(300, 340)
    }
    duplicates = {400: clean[100], 401: replace_random_words(clean[101], 1, 2)}
    contaminated = {500: f"{generate_text(500, 400)} {benchmark_item}"}
    texts = clean | toxic | duplicates | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", f"s{n % 3}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, 1, int(n in toxic)) for n in range(150, 330)],
        benchmark=[(1, benchmark_item)],
    )
    documents_df, stage_counts = read_corpus_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage(spark, documents_df, data_dir).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(documents_df, "doc_id"))
        )

    assert stage_counts[:3] == [
        Counter(list(expected))
        for expected in (clean | duplicates | contaminated, clean | contaminated, clean)
    ]
    source_counts = Counter(doc_id % 3 for doc_id in stage_counts[3].elements())
    assert [source_counts[source] / len(clean) for source in range(3)] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.03
    )
    assert stage_counts[4] == stage_counts[3]
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), documents_df)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    assert set(collect_tuples(result_df, "doc_id", "text", "lang", "source")) <= set(
        rows
    ) and result_df.isEmpty() == (not rows)


def test_each_stage_retains_expected_edge_case_rows(spark, tmp_path):
    # The toxic word and the benchmark item are synthetic test data.
    clean = [(n, generate_text(n, 40), "xx", "a") for n in range(100, 160)]
    toxic = [
        (n, replace_random_words(generate_text(n, 40), n, 3, ["grubnik"]), None, None)
        for n in range(200, 220)
    ]
    data_dir = write_corpus(
        tmp_path,
        labels=[(row[0], None, int(row in toxic)) for row in clean + toxic]
        + [(None, 1, 1), (4, 1, None)],
        benchmark=[
            (None, None),
            (1, ""),
            (2, " ".join(generate_text(3, 80).split()[20:50])),
        ],
    )
    documents_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS + clean + toxic)
    )
    stage_counts = []
    columns = set(documents_df.columns)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, data_dir).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        stage_counts.append(
            Counter(collect_tuples(documents_df, "doc_id", "text", "lang", "source"))
        )
        assert set(documents_df.columns) == columns and set(
            collect_tuples(documents_df, "score", "copies", "node")
        ) == {("extra",) * 3}

    duplicates = [
        (6, "two words", "xx", None),
        (None, generate_text(2, 80), "xx", "b"),
        (2**63 - 1, generate_text(5, 70), "xx", "c"),
    ]
    assert stage_counts[0] == Counter(EDGE_CASE_ROWS + clean)
    assert stage_counts[1] == stage_counts[0] - Counter(
        duplicates + [(11, generate_text(2, 80), "xx", "a")] * 2
    )
    assert stage_counts[2] == stage_counts[1] - Counter(
        [(11, generate_text(3, 80), "xx", "a")]
    )
    # Source "a" has nearly all the words. It is slightly downsampled, while the others are upsampled to their caps.
    non_blank_rows = [row for row in stage_counts[2] if (row[1] or "").strip()]
    assert {row: n for row, n in stage_counts[3].items() if row[3] != "a"} == {
        row: 3 for row in non_blank_rows if row[3] != "a"
    }
    assert (
        all(
            n == 1 and row in non_blank_rows
            for row, n in stage_counts[3].items()
            if row[3] == "a"
        )
        and EDGE_CASE_ROWS[8] in stage_counts[3]
    )
    assert stage_counts[4] == stage_counts[3]
