"""Score documents with a hidden Markov language model and an add-one smoothed unigram baseline.

A document's tokens are its ASCII-lowercased words followed by one end token. A hidden state emits a symbol: the end
token, a word seen at least four times, or a frequency bucket of rarer words. Within a bucket, a word's probability is
proportional to its exact count, and an unseen word has a count of one. Only the most frequent words are broadcast. The
counts and emissions of the rest stay in DataFrames that grow with the corpus, and are looked up with joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    length,
    lit,
    monotonically_increasing_id,
)

from motorlake.llm.batches import (
    TokenizedTexts,
    binary_array,
    chunks,
    offsets,
    segment_ids_from_lengths,
    split_words,
)
from motorlake.llm.corpus import (
    DocumentBlocks,
    explode_copies,
    compute_num_partitions,
    get_total_text_bytes,
)
from motorlake.llm.emissions import SequenceGroups, sharded_baum_welch
from motorlake.llm.markov import SYMBOL, baum_welch
from motorlake.session import settings, materialize, staged

# Symbol 0 is the end token, and a rare word's symbol is the bit length of its count. The frequent (broadcast) words
# come next, followed by the words with sharded emissions.
END_SYMBOL = 0
FIRST_FREQUENT_SYMBOL = 64
# Below this count a word's emission probabilities would be mostly noise. A power of two aligns with a bucket boundary.
MIN_FREQUENT_WORD_COUNT = 4
BLOCK_BYTES = 8 << 20
ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, within_symbols double, symbols binary"
# Every iteration is materialized, so Spark does not need to keep shuffle files from earlier ones.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Vocabulary:
    """Word counts and corpus totals for the training documents.

    ``counts`` has each ``word``, its ``count`` and a fallback ``symbol``, and ``frequent`` holds the most frequent words.
    ``symbol_counts`` covers the end token, the frequency buckets and the frequent words. ``tabled`` has the ``symbol``
    and ``count`` of all other words that are common enough to have their own emission probabilities.
    """

    counts: DataFrame
    frequent: pa.Table
    symbol_counts: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int
    tabled: DataFrame


def score_likelihood(
    docs: DataFrame,
    training: Column,
    states: int = 8,
    iterations: int = 4,
    frequent_words: int = 16_000,
) -> DataFrame:
    """Train on the rows whose ``doc_id`` matches the ``training`` predicate, then score every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, the log10 probabilities ``base_score`` (unigram) and ``score``, and
    ``train_tokens``. Duplicate rows are each counted and returned. A null or empty text has only the end token. With no
    training rows, ``base_score`` is 0. A model of more than ``frequent_words`` words is sharded in a DataFrame.
    """
    with settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        vocabulary = build_vocabulary(docs.filter(training), frequent_words)
        if vocabulary.tabled.isEmpty():
            encoded_df = materialize(encode(docs, vocabulary), "symbols", "zstd")
            model = baum_welch(
                encoded_df.filter(training),
                vocabulary.symbol_counts,
                states,
                iterations,
            )
            scored_df = encoded_df.withColumn(
                "log_likelihood", model.log_likelihood(col("symbols"))
            )
        else:
            with staged(encode(docs, vocabulary), "zstd") as encoded_df:
                groups = SequenceGroups(
                    encoded_df, encoded_df.agg(F.sum("n_tokens")).first()[0]
                )
            model = sharded_baum_welch(
                groups,
                training,
                vocabulary.symbol_counts,
                vocabulary.tabled,
                states,
                iterations,
            )
            scored_df = model.with_likelihood(groups)
    score = (col("log_likelihood") + col("within_symbols")).alias("score")
    train_tokens = lit(vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scored_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", score, train_tokens
    )


def build_vocabulary(docs: DataFrame, frequent_words: int) -> Vocabulary:
    """Count all words and collect at most the top ``frequent_words`` to the driver, breaking ties lexicographically."""
    partial_df = docs.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts_df = partial_df.groupBy("word").agg(F.sum("count").alias("count"))
    fallback_symbol = (
        FIRST_FREQUENT_SYMBOL + frequent_words + monotonically_increasing_id()
    )
    counts_df = materialize(
        counts_df.withColumn("symbol", fallback_symbol), "vocabulary", "zstd"
    )
    common_df = counts_df.filter(col("count") >= MIN_FREQUENT_WORD_COUNT)
    top_df = (
        common_df.select("word", "count")
        .orderBy(desc("count"), "word")
        .limit(frequent_words)
    )
    sharded_df = materialize(
        common_df.join(broadcast(top_df), "word", "left_anti").select(
            "symbol", "count"
        ),
        "tabled-words",
    )
    frequent = top_df.toArrow()
    num_docs = docs.count()

    bucket_counts = np.zeros(FIRST_FREQUENT_SYMBOL, np.int64)
    num_distinct = int(num_docs > 0)
    bucket_counts[END_SYMBOL] = num_docs
    for bucket, num_tokens, num_words in (
        counts_df.groupBy(length(F.bin("count")))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        bucket_counts[bucket] = num_tokens
        num_distinct += num_words
    num_tokens = int(bucket_counts.sum())
    frequent_counts = frequent["count"].to_numpy()
    bucket_counts[_frequency_bucket(MIN_FREQUENT_WORD_COUNT) :] = 0
    bucket_counts[_frequency_bucket(0)] += 1
    symbol_counts = np.concatenate([np.maximum(bucket_counts, 1), frequent_counts])
    return Vocabulary(
        counts_df,
        frequent,
        symbol_counts,
        num_docs,
        num_tokens,
        num_distinct,
        sharded_df,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents as ``symbols``, with unigram statistics and the log10 probability of the words given the symbols."""
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.frequent, vocabulary.symbol_counts)
    )
    end_token_count = vocabulary.documents
    denominator = vocabulary.tokens + vocabulary.distinct_tokens + 1

    def find_infrequent_words(block: pa.Table) -> pa.Table:
        frequent, _ = vocab_broadcast.value
        words = _tokenize(block["text"].combine_chunks()).distinct
        words = words.filter(pc.invert(pc.is_in(words, frequent["word"])))
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(words)), "word": words}
        )

    def encode_block(block: pa.Table, infrequent: pa.Table) -> pa.Table:
        frequent, symbol_counts = vocab_broadcast.value
        words = _tokenize(block["text"].combine_chunks())
        known_words = pa.chunked_array(
            [*frequent["word"].chunks, *infrequent["word"].chunks], words.distinct.type
        )
        positions = np.asarray(
            pc.index_in(words.distinct, known_words).fill_null(len(known_words))
        )
        counts = np.concatenate(
            [frequent["count"].to_numpy(), infrequent["count"].to_numpy(), [0]]
        )[positions]
        word_symbols = np.concatenate(
            [
                FIRST_FREQUENT_SYMBOL + np.arange(len(frequent)),
                infrequent["symbol"].to_numpy(),
                [0],
            ]
        )[positions]
        is_rare = counts < MIN_FREQUENT_WORD_COUNT
        symbols = np.where(is_rare, _frequency_bucket(counts), word_symbols)
        word_probs = np.append(
            np.where(
                is_rare,
                np.maximum(counts, 1) / symbol_counts[_frequency_bucket(counts)],
                1,
            ),
            1,
        )

        counts = np.append(counts, end_token_count)
        symbols = np.append(symbols, END_SYMBOL).astype(SYMBOL)
        token_ids = np.insert(
            words.codes, np.cumsum(words.lengths), len(words.distinct)
        )
        lengths = words.lengths.astype(np.int64) + 1
        text_ids = segment_ids_from_lengths(lengths)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "n_known": np.bincount(text_ids, (counts > 0)[token_ids]).astype(
                    np.int64
                ),
                "base_score": np.bincount(
                    text_ids, np.log10((counts + 1) / denominator)[token_ids]
                ),
                "within_symbols": np.bincount(
                    text_ids, np.log10(word_probs)[token_ids]
                ),
                "symbols": binary_array(symbols[token_ids], offsets(lengths)),
                "copies": block["copies"],
            }
        )

    blocks = DocumentBlocks(
        docs, compute_num_partitions(docs, get_total_text_bytes(docs), BLOCK_BYTES)
    )
    # Words are deduplicated per block and frequent words are excluded, so this join has no hot keys.
    lookup_df = (
        blocks.each()
        .applyInArrow(find_infrequent_words, "block int, word string")
        .join(vocabulary.counts, "word")
    )
    return explode_copies(
        blocks.each_with(lookup_df).applyInArrow(
            encode_block, f"{ENCODED_SCHEMA}, copies bigint"
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in map(_tokenize, chunks(batch["text"], BLOCK_BYTES)):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def _frequency_bucket(count: np.ndarray | int) -> np.ndarray:
    return np.frexp(np.maximum(count, 1))[1]
