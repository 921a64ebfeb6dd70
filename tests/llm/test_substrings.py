"""Tests for substring deduplication (removal of repeated passages)."""

import math
from collections import Counter
from functools import partial
from itertools import starmap
from operator import length_hint

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from motorlake.llm import queries, substrings
from motorlake.llm.substrings import (
    CELLS,
    FIRSTS,
    CountMinSketch,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_edge_case_texts,
    generate_text,
    read_rows,
)
from tests.support import create_arrow_table, get_executed_plan, collect_sorted_tuples


def test_repeated_passages_query_matches_brute_force(spark, tables):
    expected = brute_force.find_repeated_passages(
        read_rows(tables, "documents", "doc_id", "text")
    )
    assert collect_multiset(queries.repeated_passages(spark, tables)) == Counter(
        expected
    )
    assert any(0 < removed < total for _, total, removed, _ in expected)


@pytest.mark.parametrize("counters_per_window", [0, 8])
def test_saturated_sketch_and_small_blocks_do_not_affect_result(
    spark, counters_per_window
):
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)} {generate_text(0, 12) if n % 3 == 0 else ''} {generate_text(n % 50, 8)}",
        )
        for n in range(300)
    ]
    options = {
        "counters_per_window": counters_per_window,
        "block_bytes": 1500,
        "shard_bytes": 4000,
    }
    deduplicated_rows = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), window_words=4, **options)
    )
    digests = [
        (*counts, brute_force.sha256_hex(" ".join(cleaned_text.split())))
        for *counts, cleaned_text in deduplicated_rows
    ]
    assert digests == brute_force.find_repeated_passages(rows, 4)


@pytest.mark.parametrize(
    "rows",
    [generate_edge_case_texts(), [(n, "x" * 9000) for n in range(40)]],
    ids=["odd", "no windows"],
)
def test_two_stage_shuffle_does_not_affect_result(spark, rows):
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows),
        block_bytes=40_000,
        shard_bytes=25_000,
        relay_below=math.inf,
    )
    digests = [
        (
            *counts,
            brute_force.sha256_hex(" ".join(brute_force.split_words(cleaned_text))),
        )
        for *counts, cleaned_text in collect_sorted_tuples(deduplicated_df)
    ]
    assert Counter(digests) == Counter(brute_force.find_repeated_passages(rows))
    assert get_executed_plan(deduplicated_df).count("repack(") == 4


def test_matches_windows_on_original_text_and_preserves_line_breaks(spark):
    rows = [(1, "a b c a b c"), (2, "x\ny a b\nc d e\n"), (3, "c d e z")]
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), window_words=3)
    ) == [
        (1, 6, 0, "a b c a b c"),
        (2, 7, 3, "x\ny d e\n"),
        (3, 4, 3, "z"),
    ]


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    rng = np.random.default_rng(0)
    cells = rng.integers(-(2**31), 2**31, 50_000).astype(np.int32)
    cells = np.concatenate([cells, cells[:500]])
    _, inverse_indices, true_counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    sketch = CountMinSketch(depth=3, width=4 * len(cells))
    for chunk in np.array_split(cells, 3):
        sketch.add(chunk, np.ones(len(chunk)))
    estimates = sketch.estimate(cells)
    assert (estimates >= true_counts[inverse_indices]).all()
    assert 0 < (estimates[true_counts[inverse_indices] == 1] > 1).mean() < 0.02


def test_window_shared_by_all_blocks_is_processed_incrementally(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PORTION_BYTES", 1)

    def measure_backlog(transform, schema, rows):
        input_batches = iter(create_arrow_table(schema, rows).to_batches(1))
        output_count = 0
        backlog_sizes = []
        for output_batch in transform(input_batches):
            backlog_sizes.append(len(rows) - length_hint(input_batches) - output_count)
            output_count += len(output_batch)
        return max(backlog_sizes), output_count

    find_repeated_cells = partial(
        substrings._find_repeated_cells, merged=CountMinSketch(3, 100)
    )
    assert measure_backlog(
        find_repeated_cells,
        f"{CELLS}, count array<byte>",
        [(n, 0, [7], [1]) for n in range(200)],
    ) == (2, 200)
    candidates = [(n, 0, [7], [8], [n * 37 % 200], [False]) for n in range(200, 0, -1)]
    assert measure_backlog(
        substrings._find_first_occurrences,
        f"{FIRSTS}, shared array<boolean>",
        candidates,
    ) == (2, 199)


@pytest.mark.parametrize("portion_bytes", [1, 500])
def test_chunked_shard_reads_do_not_affect_result(monkeypatch, portion_bytes):
    monkeypatch.setattr(substrings, "PORTION_BYTES", portion_bytes)
    rows = [
        (
            n,
            f"{generate_text(n, n % 9)} {generate_text(0, 12) if n % 3 == 0 else ''} {generate_text(n % 50, 8)}",
        )
        for n in range(300)
    ]
    docs = pa.Table.from_pylist(
        [{"block": -n % 20, "doc_id": n, "text": text, "copies": 1} for n, text in rows]
    )
    blocks = [docs.filter(pc.field("block") == n) for n in range(20)]
    processor = substrings._BlockProcessor(4, shards=1)

    def cogroup_by_block(batches):
        shard_results = pa.Table.from_batches(batches)
        return [
            (block, shard_results.filter(pc.field("block") == n))
            for n, block in enumerate(blocks)
        ]

    sketches = pa.concat_tables(map(processor.sketch, blocks)).to_batches()
    repeated = cogroup_by_block(
        substrings._find_repeated_cells(sketches, CountMinSketch(3, 10_000))
    )
    candidates = pa.concat_tables(starmap(processor.candidates, repeated)).to_batches()
    deduplicated_rows = collect_sorted_tuples(
        pa.concat_tables(
            starmap(
                processor.cut,
                cogroup_by_block(substrings._find_first_occurrences(candidates)),
            )
        )
    )
    digests = [
        (*counts, brute_force.sha256_hex(" ".join(cleaned_text.split())))
        for *counts, cleaned_text, _ in deduplicated_rows
    ]
    assert digests == brute_force.find_repeated_passages(rows, 4)


def test_three_passes_reuse_one_text_shuffle_without_broadcast(spark, small_data):
    plan = get_executed_plan(queries.repeated_passages(spark, small_data))
    assert (
        plan.count("FileScan") == 1
        and plan.count("ReusedExchange") == 2
        and "Broadcast" not in plan
    )
