"""Benchmark decontamination: an Aho-Corasick automaton finds all benchmark n-grams (windows) in one pass over a text.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and text is split on every
non-alphanumeric ASCII character. Each word is encoded for the automaton as a single character, one byte of its hash.
A short item is stored as one pattern. A longer one is split into patterns of just over half a window, so that every
window contains a pattern and each word is stored about once. Candidate windows around a match are verified against a
128-bit digest of their words, then mapped back to offsets in the original text.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from motorlake.llm.batches import chunk_slices, segment_ids_from_lengths, encode_utf8
from motorlake.llm.corpus import document_join_key, get_total_text_bytes
from motorlake.session import materialize

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
BYTE_NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": RANGES_TYPE,
        "runs": RANGES_TYPE,
    }
)
# An automaton and its digests take about ten times the memory of the items' text.
AUTOMATON_TEXT_BYTES = 16 << 20
DIGEST_DTYPE = np.dtype("S16")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 13,
    contaminated_percent: int = 5,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Find benchmark items in each row of ``docs``, returning the original row as the struct column ``document``.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and an answer. A window is ``window_words``
    consecutive words of a field, or the whole field if it is shorter. A document word is a hit if it lies within an
    occurrence of any window. The other output columns are ``n_words``, ``n_hit``, ``item_ids`` (sorted, distinct
    strings), ``spans`` (hit ranges as code point offsets into the original text) and ``contaminated``, which is true
    if there is at least one hit and at least ``contaminated_percent`` percent of the words are hits.

    Duplicate rows and rows with a null id are scanned like any other. A null text or field has no words. An item with
    a null id produces hits but is omitted from ``item_ids``. A benchmark larger than ``automaton_text_bytes`` is
    sharded across several automata that are broadcast one at a time, which costs one scan per shard and gives the
    same result.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    num_shards = max(1, math.ceil(get_total_text_bytes(items) / automaton_text_bytes))

    def broadcast_matcher(shard: int) -> Broadcast:
        shard_df = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).where("text != ''")
        return sc.broadcast(_Matcher(shard_df.distinct().collect(), window_words))

    keyed_df = docs.select(
        struct("*").alias("document"), document_join_key().alias("identity")
    )
    text = col("document.text")
    null_results = lit(None).cast(from_arrow_type(pa.list_(MATCH_RESULT_TYPE)))
    shard_hits = []
    for shard in range(1, num_shards):
        matcher = broadcast_matcher(shard)
        matches = keyed_df.select(
            "identity", _scan(matcher, text, null_results).alias("found")
        ).where("found.n_hit > 0")
        shard_hits.append(materialize(matches, "benchmark-hits"))
        matcher.destroy()
    if shard_hits:
        hits_df = (
            reduce(DataFrame.union, shard_hits)
            .groupBy("identity")
            .agg(collect_set("found").alias("earlier"))
        )
        keyed_df = keyed_df.join(hits_df, "identity", "left")

    matches = _scan(
        broadcast_matcher(0), text, col("earlier") if shard_hits else null_results
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= contaminated_percent * col("n_words")
    )
    scanned_df = (
        keyed_df.select("document", matches.alias("found"))
        .select("document", "found.*")
        .drop("runs")
    )
    return scanned_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with the same options, and return the rest unchanged."""
    return (
        find_contamination(docs, benchmark, **options)
        .where("NOT contaminated")
        .select("document.*")
    )


class _Matcher:
    """An Aho-Corasick automaton over benchmark items, plus their sorted window digests, each with its item's index."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window_words: int):
        self._window_words = window_words
        self._piece_words = window_words // 2 + 1
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._item_ids = []
        digests = []
        for item_id, text in items:
            if words := _tokenize(text.encode()):
                for pattern in self._pieces(_hash_words_to_chars(words)):
                    self._automaton.add_word(pattern)
                starts = range(max(len(words) - window_words, 0) + 1)
                digests.append(
                    b"".join(
                        {
                            _hash_window(words[start : start + window_words])
                            for start in starts
                        }
                    )
                )
                self._item_ids.append(item_id)
        self._automaton.make_automaton()
        all_digests = np.frombuffer(b"".join(digests), DIGEST_DTYPE)
        order = np.argsort(all_digests)
        counts = np.fromiter(map(len, digests), np.int64) // DIGEST_DTYPE.itemsize
        self._digests = all_digests[order]
        self._holders = segment_ids_from_lengths(counts)[order]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the word ranges that match a window of a benchmark item, and the ids of the matched items."""
        ranges = list(set(self._around_matches(words))) if self._item_ids else []
        if not ranges:
            return [], set()
        digests = np.frombuffer(
            b"".join(_hash_window(words[start:end]) for start, end in ranges),
            DIGEST_DTYPE,
        )
        lows, highs = (
            self._digests.searchsorted(digests, side) for side in ("left", "right")
        )
        item_indices = set().union(
            *(self._holders[low:high].tolist() for low, high in set(zip(lows, highs)))
        )
        return list(compress(ranges, lows < highs)), {
            self._item_ids[index] for index in item_indices
        }

    def _pieces(self, word_hashes: str) -> list[str]:
        if len(word_hashes) < self._window_words:
            return [word_hashes]
        size = self._piece_words
        stride = self._window_words - self._piece_words + 1
        return [
            word_hashes[start : start + size]
            for start in range(0, len(word_hashes) - size + 1, stride)
        ]

    def _around_matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield candidate word ranges.

        These are each automaton match, which may be a whole short item, and every window that contains a match of
        ``_piece_words`` words.
        """
        for last_index, size in self._automaton.iter(_hash_words_to_chars(words)):
            start, end = last_index + 1 - size, last_index + 1
            yield start, end
            if size == self._piece_words:
                for window_start in range(
                    max(end - self._window_words, 0),
                    min(start, len(words) - self._window_words) + 1,
                ):
                    yield window_start, window_start + self._window_words


def _scan(matcher: Broadcast, text: Column, prior_results: Column) -> Column:
    """Return a ``MATCH_RESULT_TYPE`` column with each text's matches, merged with the results of other shards.

    ``runs`` holds the same ranges as ``spans``, as word offsets.
    """

    @arrow_udf(from_arrow_type(MATCH_RESULT_TYPE))
    def scan_for_items(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
        results = [
            _compute_match_result(text, prior or [], matcher.value)
            for chunk_slice in chunk_slices(texts)
            for text, prior in zip(
                encode_utf8(texts[chunk_slice]), prior_batch[chunk_slice].to_pylist()
            )
        ]
        return pa.array(results, MATCH_RESULT_TYPE)

    # Mark the UDF as nondeterministic, or Spark inlines it into any filter on its result and evaluates it twice.
    return scan_for_items.asNondeterministic()(text, prior_results)


def _compute_match_result(
    text: bytes, prior_results: list[dict], matcher: _Matcher
) -> dict:
    words = _tokenize(text)
    ranges, item_ids = matcher.find(words)
    for result in prior_results:
        ranges += [(run["start"], run["end"]) for run in result["runs"]]
        item_ids.update(result["item_ids"])
    runs = list(_merge_ranges(ranges))
    word_spans = (
        [match.span() for match in WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if runs
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in runs),
        "item_ids": sorted(item_ids - {None}),
        "spans": [
            (word_spans[start][0], word_spans[end - 1][1]) for start, end in runs
        ],
        "runs": runs,
    }


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(BYTE_NORMALISATION_TABLE).split()


def _hash_words_to_chars(words: list[bytes]) -> str:
    return (
        np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        .astype(np.uint8)
        .tobytes()
        .decode("latin-1")
    )


def _hash_window(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


def _merge_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and yield them in sorted order."""
    low = high = None
    for start, end in sorted(ranges):
        if high is not None and start > high:
            yield low, high
            low = None
        low, high = (start, end) if low is None else (low, max(high, end))
    if low is not None:
        yield low, high
