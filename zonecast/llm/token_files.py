"""Tokenised corpora stored as seekable Zstandard files, sorted by ascending doc_id.

    <path>/data/<range>-<number>-<attempt>.zst     token files (see :mod:`zonecast.llm.seekable`)
    <path>/manifest-<run>/                         Parquet: each file's id range, counts and starting token offset
    <path>/corpus.json                             manifest name and tokenizer version; written last

Each task attempt writes to unique file names, and the manifest lists only files from attempts that
Spark accepted. At worst, lost executors and aborted runs therefore leave orphan files.
Executors access the path through ``pyarrow.fs``.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import DataQualityError, MissingInputError, WriteConflictError
from zonecast.functions.expressions import aggregate, project
from zonecast.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)
from zonecast.llm.seekable import FRAME_BYTES, TokenReader, TokenWriter
from zonecast.llm.staging import staging
from zonecast.llm.texts import (
    CLEAN_TEXT_EXPR,
    ddl_to_arrow_schema,
    make_record_batch,
    slices,
)
from zonecast.llm.vocabulary import ENCODING_BYTES, Vocabulary
from zonecast.operators.sizing import shuffle_partitions
from zonecast.storage.folders import Folder
from zonecast.storage.formats import read_rows, write_rows

METADATA_FILE = "corpus.json"
TOKENS_PER_FILE = 1 << 28
_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
MAX_ROUTED_FILES = 1 << 19
"""Lookups by doc_id broadcast one row per file. This many full files hold 140 trillion tokens."""
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    file_tokens: int = TOKENS_PER_FILE,
) -> TokenFiles:
    """Tokenise each row's text, append ``end_id``, and write the token ids to a path with no existing corpus.

    Null text is treated as empty and encodes to just ``end_id``. Rows with duplicate doc_ids are all written,
    ordered by text hash, and null doc_ids sort last. Other columns are ignored. Token ids take two bytes if
    the vocabulary fits, otherwise four. The writer rolls over to a new file after ``file_tokens`` tokens.
    Texts are never truncated, and empty input produces a corpus that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    folder = Folder(documents.sparkSession, str(path))
    if (folder / METADATA_FILE).exists():
        raise WriteConflictError(f"{folder.path} already holds token files")
    data_uri = (folder / "data").create().uri_for_tasks()
    schema = f"part int, number int, {_MANIFEST_SCHEMA}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(data_uri)
        partition_id = TaskContext.get().partitionId()
        encoder = vocabulary.encoder
        chunks = slices(batches, ENCODING_BYTES)
        id_bytes = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        for file_index, first_batch in enumerate(chunks):
            name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.zst"
            last_id = None
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                writer = TokenWriter(stream, id_bytes, frame_bytes)
                for batch in itertools.chain([first_batch], chunks):
                    ids = encoder.encode(batch["text"])
                    ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
                    writer.add(
                        batch["doc_id"],
                        RaggedArray(ids_with_eos, lengths_to_offsets(ids.lengths + 1)),
                    )
                    last_id = pc.coalesce(
                        pc.max(batch["doc_id"]), pa.scalar(last_id, pa.int64())
                    ).as_py()
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            row = (
                partition_id,
                file_index,
                name,
                first_batch["doc_id"][0].as_py(),
                last_id,
                writer.n_documents,
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    # Use the input partition id as the last sort key, so heavily duplicated rows span several ranges and avoid skew.
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", CLEAN_TEXT_EXPR, "spark_partition_id() AS origin"
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.col("text_hash"), F.col("origin")
    sorted_df = (
        texts_df.withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest_name = f"manifest-{uuid.uuid4().hex[:12]}"
    with staging(spark) as stage:
        files_df = stage(
            sorted_df.select("doc_id", "text").mapInArrow(write_partition, schema)
        ).rows
        start_expr = "sum(n_tokens) OVER (ORDER BY part, number) - n_tokens"
        write_rows(
            project(files_df, *files_df.columns[2:], start=start_expr),
            (folder / manifest_name).path,
        )
    folder.write_json(
        METADATA_FILE,
        {"manifest": manifest_name, "tokenizer": vocabulary.version, "end_id": end_id},
    )
    return TokenFiles(spark, folder.path)


class TokenFiles:
    """A stored corpus. ``manifest`` has one row per file; ``tokenizer`` and ``end_id`` record how it was encoded."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, str(path))
        metadata = folder.read_json(METADATA_FILE)
        if metadata is None:
            raise MissingInputError(f"no token files at {path}")
        self.tokenizer = metadata["tokenizer"]
        self.end_id = metadata["end_id"]
        self.manifest = read_rows(
            spark,
            [(folder / metadata["manifest"]).path],
            f"{_MANIFEST_SCHEMA}, start bigint",
        )
        self._location = (folder / "data").uri_for_tasks()

    def read(self, wanted: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Return one row per document: doc_id, start (its token offset in the corpus), n_tokens and ids.

        If ``wanted`` is given, only documents matching its ``doc_id`` values are returned, and only
        their frames are decompressed; unknown and null ids are ignored. ``ids`` is an array of int or,
        if ``packed``, a binary value of little-endian unsigned 32-bit integers.
        """
        if wanted is None:
            requests_df = project(
                self.manifest, "file", "start", doc_ids="cast(NULL AS array<bigint>)"
            )
        else:
            requests_df = aggregate(
                self._route(wanted), ["file", "start"], doc_ids="collect_set(doc_id)"
            )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        arrow_schema = ddl_to_arrow_schema(schema)
        data_uri = self._location

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = pyarrow.fs.FileSystem.from_uri(data_uri)
            for request in (row for batch in batches for row in batch.to_pylist()):
                with file_system.open_input_file(f"{root}/{request['file']}") as stream:
                    reader, doc_ids = TokenReader(stream), request["doc_ids"]
                    positions = (
                        np.arange(len(reader.doc_ids))
                        if doc_ids is None
                        else reader.positions_of(doc_ids)
                    )
                    lengths = np.diff(reader.starts)[positions]
                    for chunk in slice_by_weight(lengths, _TOKENS_PER_BATCH):
                        ids = np.concatenate(
                            list(reader.documents(positions[chunk])), dtype="<u4"
                        )
                        yield make_record_batch(
                            arrow_schema,
                            doc_id=reader.doc_ids.take(positions[chunk]),
                            start=request["start"] + reader.starts[positions[chunk]],
                            n_tokens=lengths[chunk],
                            ids=_build_id_column(
                                RaggedArray(ids, lengths_to_offsets(lengths[chunk])),
                                packed,
                            ),
                        )

        return requests_df.repartition(
            shuffle_partitions(requests_df.sparkSession)
        ).mapInArrow(read_partition, schema)

    def _route(self, wanted: DataFrame) -> DataFrame:
        """Map each requested doc_id to the files whose id range contains it. Broadcasts one row per file."""
        ranges_df = self.manifest.where("first_id IS NOT NULL")
        if ranges_df.count() > MAX_ROUTED_FILES:
            raise DataQualityError(
                f"single documents can be read from at most {MAX_ROUTED_FILES} token files"
            )
        ranges = ranges_df.toArrow().sort_by("start").combine_chunks()
        ranges_bc = wanted.sparkSession.sparkContext.broadcast(ranges)

        def route_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_ids, last_ids = (
                ranges_bc.value[name].to_numpy() for name in ("first_id", "last_id")
            )
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                start_indices = np.searchsorted(last_ids, doc_ids)
                counts = (
                    np.searchsorted(first_ids, doc_ids, side="right") - start_indices
                )
                matches = ranges_bc.value.select(["file", "start"]).take(
                    concat_ranges(start_indices, counts)
                )
                yield from matches.append_column(
                    "doc_id", pa.array(np.repeat(doc_ids, counts))
                ).to_batches()

        doc_ids_df = project(wanted, doc_id="bigint(doc_id)").dropna()
        return doc_ids_df.mapInArrow(
            route_partition, "file string, start bigint, doc_id bigint"
        )


def _build_id_column(ids: RaggedArray, packed: bool) -> pa.Array:
    offsets = ids.offsets.astype(np.int32)
    if packed:
        return pa.Array.from_buffers(
            pa.binary(),
            len(ids),
            [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.values)],
        )
    return pa.ListArray.from_arrays(offsets, ids.values.view(np.int32))
