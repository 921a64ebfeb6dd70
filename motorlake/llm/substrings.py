"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows occur once, and grouping them all would shuffle several times the size of the corpus. Instead:

1. Each block of documents sketches its windows, and the sketches are merged by adding their counters (Cormode and
   Muthukrishnan, 2005). The sketch never underestimates, so a window with an estimate of one is certainly unique.
2. Only windows estimated at two or more are grouped exactly, to find the first document that contains each.
3. Each block removes the words of the windows that appear in an earlier document.

A fixed-size sketch would saturate and filter nothing out, so this one is sharded by window hash, and the number of
shards grows with the corpus. It is never collected or broadcast: the task that merges a shard sends each block its
repeated cells. Data shuffled between blocks and shards is packed into rows of arrays; see ``exchange``.

A block emits each distinct window once, however often it occurs there. A passage present in every block still yields
one entry per block, so shards are processed in chunks, and resolved entries are emitted and released after each chunk.

A window is identified by its shard and 96 further hash bits. The probability of any collision between different
windows in 100 TB of text is below one in a billion.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from motorlake.llm.batches import (
    extend_hash,
    offsets,
    segment_ids_from_lengths,
    split_words,
    encode_utf8,
)
from motorlake.llm.corpus import (
    DocumentBlocks,
    explode_copies,
    repartition_round_robin,
    compute_num_partitions,
    get_total_text_bytes,
)
from motorlake.llm.exchange import BLOCK, SHARD, Exchange

FINGERPRINT = ["shard", "cell", "check"]
CELLS = "block int, shard int, cell array<int>"
FIRSTS = f"{CELLS}, check array<bigint>, first array<bigint>"
RESULT = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, copies bigint"
)

AFTER_ALL_IDS = np.iinfo(np.int64).max
WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
# The sketch is sized before any words are counted. Shorter words only raise the prefilter's false positive rate.
TYPICAL_WORD_BYTES = 6
PORTION_BYTES = 16 << 20
DIRECT = Exchange()


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    sketch_depth: int = 3,
    counters_per_window: float = 4,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 12 << 20,
    relay_below: float = 2,
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every row. Kept words retain their trailing
    whitespace. Windows are matched on the original input, and repeats within one document or among rows with the same
    id are kept. Null ids sort last. A null text is treated as empty, and a text shorter than a window is unchanged.

    The other parameters affect only performance. The sketch has ``sketch_depth`` rows of ``counters_per_window``
    counters per window. A task holds about ``block_bytes`` of text, or the sketch of ``shard_bytes`` of text, at a
    time. When a block has fewer than ``relay_below`` windows per shard, the shuffle is routed through relays.
    """
    total_bytes = get_total_text_bytes(docs)
    num_blocks = compute_num_partitions(docs, total_bytes, block_bytes)
    num_shards = compute_num_partitions(docs, total_bytes, shard_bytes)
    windows_per_shard = total_bytes / num_shards / TYPICAL_WORD_BYTES
    exchange = (
        Exchange(math.isqrt(num_shards))
        if windows_per_shard / num_blocks < relay_below
        else DIRECT
    )
    blocks = DocumentBlocks(docs, num_blocks)
    processor = _BlockProcessor(window_words, num_shards, exchange)

    def merge_sketches(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeated_cells(
            shard,
            CountMinSketch(sketch_depth, int(counters_per_window * windows_per_shard)),
            exchange,
        )

    def resolve_candidates(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_first_occurrences(shard, exchange)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_round_robin(
            exchange.relay(df, BLOCK, SHARD), SHARD, num_shards
        ).groupBy(SHARD)

    def cogroup_with_blocks(df: DataFrame) -> PandasCogroupedOps:
        return blocks.each_with(exchange.relay(df, SHARD, BLOCK))

    # Wrap methods in lambdas: Spark counts parameters to decide whether to pass the grouping key, and would count self.
    sketches = blocks.each().applyInArrow(
        lambda block: processor.sketch(block),
        exchange.schema(f"{CELLS}, count array<byte>"),
    )
    repeated_cells = group_by_shard(sketches).applyInArrow(
        merge_sketches, exchange.schema(CELLS)
    )
    candidates = cogroup_with_blocks(repeated_cells).applyInArrow(
        lambda block, cells: processor.candidates(block, cells),
        exchange.schema(f"{FIRSTS}, shared array<boolean>"),
    )
    first_occurrences = group_by_shard(candidates).applyInArrow(
        resolve_candidates, exchange.schema(FIRSTS)
    )
    return explode_copies(
        cogroup_with_blocks(first_occurrences).applyInArrow(
            lambda block, occurrences: processor.cut(block, occurrences), RESULT
        )
    )


class CountMinSketch:
    """A count-min sketch over 32-bit hash keys (cells), with ``depth`` rows of ``width`` counters."""

    def __init__(self, depth: int, width: int):
        self._counters = np.zeros((depth, max(width, 1)), np.int32)

    def add(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """Add each cell's count to one counter in every row."""
        for row, columns in self._places(cells):
            np.add.at(row, columns, counts.astype(np.int32))

    def estimate(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's minimum counter, which is never below its true count."""
        estimates = np.full(len(cells), np.iinfo(np.int32).max, np.int32)
        for row, columns in self._places(cells):
            np.minimum(estimates, row[columns], out=estimates)
        return estimates

    def _places(self, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = np.zeros(len(cells), np.uint64)
        for row in self._counters:
            hashes = extend_hash(hashes, cells.view(np.uint32))
            yield row, (hashes % np.uint64(len(row))).view(np.int64)


@dataclass(frozen=True)
class _BlockProcessor:
    """The per-block stages of substring deduplication: sketching, candidate selection and removal."""

    window_words: int
    shards: int
    exchange: Exchange = DIRECT

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build a block's sparse sketch: its cells, each mapping to one counter per row, with counts capped at two."""
        windows, _ = self._windows(block)
        cell_keys = windows["shard"].to_numpy().astype(np.int64) << 32 | windows[
            "cell"
        ].to_numpy().view(np.uint32)
        cell_keys, counts = np.unique(cell_keys, return_counts=True)
        cells = {
            "shard": (cell_keys >> 32).astype(np.int32),
            "cell": cell_keys.astype(np.int32),
        }
        return self._sent_by(
            block, pa.table(cells | {"count": np.minimum(counts, 2).astype(np.int8)})
        )

    def candidates(self, block: pa.Table, repeated_cells: pa.Table) -> pa.Table:
        """Return a block's distinct windows in repeated cells.

        ``first`` is the window's smallest ``doc_id`` in the block, and ``shared`` is true if other ids there have it.
        """
        windows, _ = self._windows(block)
        cells = self.exchange.unpack(repeated_cells, SHARD)
        matched = windows.join(
            cells, ["shard", "cell"], join_type="left semi", use_threads=False
        )
        id_ranges = matched.group_by(FINGERPRINT, use_threads=False).aggregate(
            [("doc_id", "min"), ("doc_id", "max")]
        )
        min_id = id_ranges["doc_id_min"]
        max_id = id_ranges["doc_id_max"]
        candidates = (
            id_ranges.select(FINGERPRINT)
            .append_column("first", min_id)
            .append_column("shared", pc.less(min_id, max_id))
        )
        return self._sent_by(block, candidates.sort_by("shard"))

    def cut(self, block: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        """Remove the words of every window whose entry in ``first_occurrences`` points to an earlier document."""
        windows, word_counts = self._windows(block)
        matched = windows.join(
            self.exchange.unpack(first_occurrences, SHARD),
            FINGERPRINT,
            join_type="inner",
            use_threads=False,
        )
        starts = (
            matched["start"]
            .filter(pc.less(matched["first"], matched["doc_id"]))
            .to_numpy()
        )
        doc_offsets = offsets(word_counts)
        keep_mask = np.ones(doc_offsets[-1], bool)
        for step in range(self.window_words):
            keep_mask[starts + step] = False
        removed_counts = np.diff(offsets(~keep_mask)[doc_offsets])
        texts = block["text"].to_pylist()
        for row in np.flatnonzero(removed_counts):
            doc_mask = keep_mask[doc_offsets[row] : doc_offsets[row + 1]].tolist()
            texts[row] = "".join(compress(WORD_AND_SPACE.findall(texts[row]), doc_mask))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": word_counts.astype(np.int64),
                "n_removed": removed_counts,
                "kept_text": pa.array(texts, pa.string()),
                "copies": block["copies"],
            }
        )

    def _sent_by(self, block: pa.Table, entries: pa.Table) -> pa.Table:
        return self.exchange.pack(
            entries.add_column(0, BLOCK, pa.repeat(block[BLOCK][0], len(entries))),
            SHARD,
        )

    def _windows(self, block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return each window's fingerprint, ``doc_id`` and starting word offset, and each document's word count."""
        words = split_words(block["text"].combine_chunks())
        doc_indices = segment_ids_from_lengths(words.lengths)
        num_positions = max(len(doc_indices) - self.window_words + 1, 0)
        starts = np.flatnonzero(
            doc_indices[:num_positions] == doc_indices[self.window_words - 1 :]
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, encode_utf8(words.distinct))), "<u8"
        )
        word_hashes = digests.reshape(-1, 2).take(words.codes, axis=0)
        window_hashes = np.zeros((num_positions, 2), np.uint64)
        for step in range(self.window_words):
            window_hashes = extend_hash(
                window_hashes, word_hashes[step : step + num_positions]
            )
        cell_hashes = window_hashes[starts, 0]
        check_hashes = window_hashes[starts, 1]
        windows = {
            "shard": ((cell_hashes >> np.uint64(32)) % np.uint64(self.shards)).astype(
                np.int32
            ),
            "cell": cell_hashes.astype(np.int32),
            "check": check_hashes.view(np.int64),
            "doc_id": block["doc_id"]
            .fill_null(AFTER_ALL_IDS)
            .to_numpy()[doc_indices[starts]],
            "start": starts,
        }
        return pa.table(windows), words.lengths


def _find_repeated_cells(
    sketches: Iterator[pa.RecordBatch],
    merged: CountMinSketch,
    exchange: Exchange = DIRECT,
) -> Iterator[pa.RecordBatch]:
    """Merge one shard of all blocks' sketches, and emit each block's cells with an estimated count of two or more.

    Estimates never decrease, so only cells still estimated at one are carried over to the next chunk.
    """
    pending = []
    for chunk in _iter_shard_chunks(sketches, exchange):
        merged.add(chunk["cell"].to_numpy(), chunk["count"].to_numpy())
        cells = pa.concat_tables([*pending, chunk.drop_columns("count")])
        is_repeated = merged.estimate(cells["cell"].to_numpy()) >= 2
        yield from exchange.pack(cells.filter(is_repeated), BLOCK).to_batches()
        pending = [cells.filter(~is_repeated)]


def _find_first_occurrences(
    candidates: Iterator[pa.RecordBatch], exchange: Exchange = DIRECT
) -> Iterator[pa.RecordBatch]:
    """Group a shard's candidates by fingerprint, and emit each window's first id to the blocks with a later occurrence.

    Any earlier document causes the same removal as the very first, so only the entries with the smallest id so far are
    carried over to the next chunk.
    """
    pending = []
    for chunk in _iter_shard_chunks(candidates, exchange):
        windows = pa.concat_tables([*pending, chunk])
        min_ids = windows.group_by(FINGERPRINT, use_threads=False).aggregate(
            [("first", "min")]
        )
        windows = windows.join(
            min_ids, FINGERPRINT, join_type="inner", use_threads=False
        )
        is_later = pc.less(windows["first_min"], windows["first"])
        first_occurrences = windows.select(["block", *FINGERPRINT]).append_column(
            "first", windows["first_min"]
        )
        yield from exchange.pack(
            first_occurrences.filter(pc.or_(is_later, windows["shared"])).sort_by(
                BLOCK
            ),
            BLOCK,
        ).to_batches()
        pending = [windows.select(chunk.column_names).filter(pc.invert(is_later))]


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch], exchange: Exchange
) -> Iterator[pa.Table]:
    """Yield a shard's rows as unpacked tables, flushing whenever ``PORTION_BYTES`` have been buffered."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PORTION_BYTES:
            yield exchange.unpack(pa.Table.from_batches(buffer), BLOCK)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield exchange.unpack(pa.Table.from_batches(buffer), BLOCK)
