"""Read and write a corpus as compact binary files of token ids, sorted by ascending ``doc_id``.

Token ids are replaced by their frequency rank in the corpus, so that the 256 most frequent take one byte, and encoded
with Stream VByte. A folder contains ``_index.json`` and the token files, each with this little-endian layout:

    header      "SVB1", u32 part, u64 tokens in the part's earlier files, u32 documents, u32 tokens
    documents   i64 doc_id, u8 whether the id is null, u32 tokens; for each document
    control     one byte per four tokens
    data        one to four bytes per token
    a line feed

A part is the range partition written by one task. ``_index.json`` lists ``ids_by_rank`` and the token offsets
``part_starts``, and is written last. Files go through Spark's text writer, which passes bytes through unchanged and
names them ``.txt``. This works on any file system Spark supports, and failed or retried tasks leave no orphan files.
"""

import json
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, isnull, when, xxhash64
from tokenizers import Tokenizer

from motorlake.llm import vbyte
from motorlake.llm.batches import (
    binary_array,
    byte_buffer,
    chunk_slices,
    chunks,
    offsets,
)
from motorlake.llm.corpus import select_id_and_text
from motorlake.llm.tokenising import token_id_dtype, token_ids
from motorlake.session import materialize
from motorlake.sources.folders import Folder

INDEX_FILE = "_index.json"
MAGIC = b"SVB1"
HEADER_FORMAT = "<4sIQII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("tokens", "<u4")])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    tokens_per_file: int = 4 << 20,
) -> None:
    """Tokenise each text without truncation, append ``end_id``, and write the ids to a folder that must not exist yet.

    A null or empty text yields only ``end_id``. Null ids sort first, and duplicate rows are preserved. Rows with the
    same ``doc_id`` are ordered by a hash of their tokens, and spread over several tasks if the key is skewed. A file
    exceeds ``tokens_per_file`` only when it holds a single longer document.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = token_id_dtype(tokenizer, end_id)
    ids = token_ids(spark, col("text"), tokenizer, end_id)
    tokens = materialize(
        select_id_and_text(docs).select("doc_id", ids.alias("ids")), "token-ids", "zstd"
    )
    ids_by_rank = _ids_by_frequency(
        tokens, dtype, 1 + max(end_id, *tokenizer.get_vocab().values())
    )
    rank_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in chunk_slices(
                batch["ids"], tokens_per_file * dtype.itemsize
            ):
                data, byte_offsets = byte_buffer(batch["ids"][row_slice])
                ranks = rank_by_id.take(data.view(dtype))
                lengths = np.diff(byte_offsets) // dtype.itemsize
                yield _file_row(
                    _encode_file(
                        partition_id,
                        tokens_written,
                        batch["doc_id"][row_slice],
                        lengths,
                        ranks,
                    ),
                    partition_id,
                    tokens_written,
                )
                tokens_written += len(ranks)
        yield _file_row(None, partition_id, tokens_written)

    sorted_tokens = _range_partition_by_id(tokens)
    files = sorted_tokens.mapInArrow(
        encode_partition, "content binary, part bigint, written bigint"
    )
    observation = Observation()
    # Each partition ends with a null-content sentinel row holding its token count, so only one pair per task is collected.
    files = files.observe(
        observation,
        collect_set(when(isnull("content"), array("part", "written"))).alias("parts"),
    )
    contents = files.filter("content IS NOT NULL").select(col("content").cast("string"))
    contents.write.options(maxRecordsPerFile=1, compression="none").text(path)

    part_sizes = dict(sorted(map(tuple, observation.get["parts"])))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    Folder(spark, path).write_text(
        INDEX_FILE,
        json.dumps({"ids_by_rank": ids_by_rank.tolist(), "part_starts": part_starts}),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds the tokenizer's ids as little-endian unsigned 32-bit integers.
    """
    index = spark.sparkContext.broadcast(
        json.loads(Folder(spark, path).read_text(INDEX_FILE))
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield decode_file(content.as_py(), index.value)

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter("length > 0")
        .select("content")
    )
    return files.mapInArrow(
        decode_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def decode_file(content: bytes, index: dict) -> pa.RecordBatch:
    """Decode one file's documents using its folder's index. A data loader can call this without a Spark session."""
    magic, partition_id, token_offset, num_docs, num_tokens = struct.unpack_from(
        HEADER_FORMAT, content
    )
    if magic != MAGIC:
        raise ValueError("This is not a token file")
    documents = np.frombuffer(content, DOCUMENT_DTYPE, num_docs, HEADER_BYTES)
    control_start = HEADER_BYTES + documents.nbytes
    data_start = control_start + vbyte.control_size(num_tokens)
    ranks = vbyte.decode(
        content[control_start:data_start], content[data_start:-1], num_tokens
    )
    doc_offsets = offsets(documents["tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["unnamed"].copy()
            ),
            "start": index["part_starts"][str(partition_id)]
            + token_offset
            + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": binary_array(
                np.array(index["ids_by_rank"], "<u4").take(ranks), doc_offsets
            ),
        }
    )


def _range_partition_by_id(materialized_df: DataFrame) -> DataFrame:
    """Range-partition and sort rows. Duplicates are salted by file path and row index, which are stable on retry."""
    metadata = materialized_df.metadataColumn("_metadata")
    tiebreakers = {
        "digest": xxhash64("ids"),
        "origin": F.hash(metadata["file_path"], metadata["row_index"]),
    }
    partitioned = materialized_df.withColumns(tiebreakers).repartitionByRange(
        "doc_id", *tiebreakers
    )
    return partitioned.sortWithinPartitions("doc_id", "digest").drop(*tiebreakers)


def _ids_by_frequency(
    tokens: DataFrame, dtype: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Return the token ids that occur, sorted by descending frequency and then by id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for data, _ in map(byte_buffer, chunks(batch["ids"])):
                counts += np.bincount(data.view(dtype), minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _encode_file(
    partition_id: int,
    token_offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ranks: np.ndarray,
) -> bytes:
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["unnamed"], documents["tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        lengths,
    )
    header = struct.pack(
        HEADER_FORMAT, MAGIC, partition_id, token_offset, len(documents), len(ranks)
    )
    return b"".join([header, documents.tobytes(), *vbyte.encode(ranks)])


def _file_row(
    content: bytes | None, partition_id: int, tokens_written: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "content": pa.array([content], pa.binary()),
            "part": [partition_id],
            "written": [tokens_written],
        }
    )
