"""Tests for tokenisation, variable-byte encoding and token files."""

import json
import os
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from motorlake import session
from motorlake.llm import queries, tokenising, vbyte
from motorlake.llm.token_files import (
    INDEX_FILE,
    decode_file,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, generate_edge_case_texts, read_rows
from tests.support import collect_sorted_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *"aZs't.!1 \n\t\r\x1c\x7f\x85\xa0  　éà×ʹЖς漢😀́",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def library_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255])
    with pytest.raises(ValueError, match="do not match"):
        vbyte.decode(control, data[:-1], 5)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_vbyte_round_trip_preserves_uint32_values(numbers):
    assert (
        vbyte.decode(*vbyte.encode(np.array(numbers, np.uint32)), len(numbers)).tolist()
        == numbers
    )


@settings(database=None, deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piece_encoding_matches_full_text_encoding(texts):
    ids, offsets = tokenising.PieceEncoder(TOKENIZER).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piece_caching_and_eviction_do_not_affect_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenising, "REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / name))
    encoder = tokenising.PieceEncoder(tokenizer)
    for _, text in generate_edge_case_texts()[-30:]:
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(
            text, tokenizer
        )


def test_token_stream_matches_reference_tokenizer(spark, tables):
    encoded_docs = [
        (doc_id, [*library_ids(text), 0])
        for doc_id, text in read_rows(tables, "documents", "doc_id", "text")
    ]
    stream = collect_sorted_tuples(
        queries.token_stream(spark, tables), "start", "doc_id", "n_tokens", "ids_crc32"
    )
    starts, doc_ids, sizes, checksums = zip(*sorted(stream))
    expected = [
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in encoded_docs
    ]
    assert Counter(zip(doc_ids, sizes, checksums)) == Counter(expected)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert list(starts) == list(accumulate(sizes[:-1], initial=0))


def test_files_from_multiple_tasks_form_one_stream_in_filename_order(
    spark, small_data, tmp_path
):
    docs = queries.read_table(spark, small_data, "documents")
    output_dir = tmp_path / "token files"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, str(output_dir), TOKENIZER_FILE, end_id=70_000, tokens_per_file=5000
        )
    expected_tokens = [
        token
        for _, text in collect_sorted_tuples(docs, "doc_id", "text")
        for token in [*library_ids(text), 70_000]
    ]

    index = json.loads((output_dir / INDEX_FILE).read_text())
    files = sorted(output_dir.glob("part-*"))
    decoded = pa.Table.from_batches(
        [decode_file(path.read_bytes(), index) for path in files]
    )
    assert len(index["part_starts"]) == 8 and len(files) > 16
    assert (
        np.frombuffer(b"".join(decoded["ids"].to_pylist()), "<u4").tolist()
        == expected_tokens
    )
    assert decoded["start"].to_pylist() == list(
        accumulate(decoded["n_tokens"].to_pylist()[:-1], initial=0)
    )
    assert collect_sorted_tuples(
        read_token_files(spark, str(output_dir))
    ) == collect_sorted_tuples(decoded)

    counts = Counter(expected_tokens)
    assert index["ids_by_rank"] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert sum(path.stat().st_size for path in files) < 1.6 * len(expected_tokens)


def test_heavily_duplicated_row_is_spread_across_tasks_in_order(spark, tmp_path):
    rows = [(n, "text") if n % 4 == 0 else (401, "a repeated row") for n in range(800)]
    output_dir = tmp_path / "tokens"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), str(output_dir), TOKENIZER_FILE)
    index = json.loads((output_dir / INDEX_FILE).read_text())
    parts = [
        decode_file(path.read_bytes(), index)
        for path in sorted(output_dir.glob("part-*"))
    ]
    assert pa.Table.from_batches(parts)["doc_id"].to_pylist() == sorted(
        doc_id for doc_id, _ in rows
    )
    assert max(map(len, parts)) < len(rows) / 5


def test_write_raises_when_output_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "text")]), str(tmp_path), TOKENIZER_FILE
        )
