"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., "HeLI", 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean over its longest character n-grams seen in any language. Prediction takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from motorlake.llm.batches import (
    chunks,
    extend_hash,
    hash_texts,
    offsets,
    segment_ids_from_lengths,
    split_words,
)
from motorlake.operators.joins import splittable_join
from motorlake.operators.selection import uniform_hash
from motorlake.session import create_local_df

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"
MAX_NGRAM_SIZE = 4
WHOLE_WORD = 0
# The log frequency assigned to a feature that never occurs in a language's training sample.
UNSEEN_LOG_FREQUENCY = np.log(1e-8)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: its languages and a broadcast sparse table of log frequencies by feature and language."""

    languages: tuple[str, ...]
    frequencies: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the probability of that language under a uniform prior.

        Ties are broken by language name. A text that is null or has no letters gets ``und`` and 0, as does every text
        if the model has no languages.
        """
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        frequencies = self.frequencies
        num_languages = len(self.languages)

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), num_languages)
            scores = np.zeros(len(texts))
            if num_languages:
                model = _FrequencyTable(num_languages, *frequencies.value)
                has_letters = np.asarray(
                    pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
                )
                logits = np.concatenate(
                    [model.score_texts(chunk) for chunk in chunks(texts)]
                )[has_letters]
                label_ids[has_letters] = logits.argmax(axis=1)
                scores[has_letters] = 1 / np.exp(
                    logits - logits.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels[label_ids], pa.string()), scores],
                ["lang_pred", "score"],
            )

        return predict_language(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and null ids."""
        return docs.select("doc_id", self.predict(col("text")).alias("found")).select(
            "doc_id", "found.*"
        )


def fit_language_identifier(
    examples: DataFrame, max_examples: int = 20_000, max_example_bytes: int = 32 << 20
) -> LanguageIdentifier:
    """Fit a model on rows of ``text`` and ``lang``. Rows where either is null, or with no letters, are ignored.

    Training uses at most ``max_examples`` distinct, untruncated texts totalling at most ``max_example_bytes``, sampled
    by hash and roughly balanced across languages. This bounds the size of the broadcast model, which keeps every word
    and n-gram in the sample.
    """
    sample_df = _sample_balanced_examples(examples, max_examples, max_example_bytes)
    partial_df = sample_df.mapInArrow(
        _count_features, "lang string, size int, feature bigint, count bigint"
    )
    totals = (
        partial_df.groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("feature")
    )

    languages = pc.unique(totals["lang"]).sort()
    language_ids = np.asarray(pc.index_in(totals["lang"], languages))
    counts = totals["count"].to_numpy()
    group_ids = language_ids * (MAX_NGRAM_SIZE + 1) + totals["size"].to_numpy()
    gains = (
        np.log(counts / np.bincount(group_ids, counts)[group_ids])
        - UNSEEN_LOG_FREQUENCY
    )
    features, entry_counts = np.unique(totals["feature"].to_numpy(), return_counts=True)
    table = (features, offsets(entry_counts), language_ids, gains.astype(np.float32))
    return LanguageIdentifier(
        tuple(languages.to_pylist()),
        examples.sparkSession.sparkContext.broadcast(table),
    )


def _sample_balanced_examples(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    valid_df = examples.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    valid_df = valid_df.select("lang", "text", xxhash64("lang", "text").alias("digest"))
    sizes_df = valid_df.select(
        "lang", "digest", octet_length("text").alias("bytes")
    ).distinct()
    # A uniform hash times the language's row count approximates the text's rank in a random ordering of that language.
    rank = uniform_hash(0, "digest") * col("count")
    candidates_df = (
        splittable_join(sizes_df, examples.groupBy("lang").count(), "lang")
        .orderBy(rank, "digest")
        .limit(max_rows)
    )

    selected, remaining_bytes = [], max_bytes
    for digest, size in candidates_df.select("digest", "bytes").collect():
        if size <= remaining_bytes:
            selected.append([digest])
            remaining_bytes -= size
    selected_df = broadcast(
        create_local_df(examples.sparkSession, selected, "digest bigint")
    )
    return valid_df.join(selected_df, "digest").select("lang", "text").distinct()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in chunks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                tokens = split_words(texts)
                words, token_ids = _extract_letter_runs(tokens.distinct)
                word_counts = np.bincount(tokens.codes)[token_ids]
                for ngram_size in range(WHOLE_WORD, MAX_NGRAM_SIZE + 1):
                    features, word_ids = _hash_features(words, ngram_size)
                    features, feature_ids = np.unique(features, return_inverse=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(features)),
                            "size": np.full(len(features), ngram_size, np.int32),
                            "feature": features,
                            "count": np.bincount(
                                feature_ids, word_counts[word_ids]
                            ).astype(np.int64),
                        }
                    )


def _extract_letter_runs(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters in the tokens, and the index of each run's source token."""
    runs = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(tokens), WORD_SEPARATOR_PATTERN, " "),
        " ",
    )
    non_empty = pc.not_equal(runs.flatten(), "")
    return runs.flatten().filter(non_empty), np.asarray(
        pc.list_parent_indices(runs).filter(non_empty)
    )


def _hash_features(words: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of whole words or of space-padded words' n-grams, and the index of each hash's source word."""
    if ngram_size == WHOLE_WORD:
        return hash_texts(words, xxhash.xxh3_64_intdigest).view(np.int64), np.arange(
            len(words)
        )
    word_ids = segment_ids_from_lengths(np.asarray(pc.utf8_length(words)) + 2)
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        hashes = extend_hash(hashes, code_points[shift : shift + num_ngrams])
    in_word = (
        word_ids[:num_ngrams] == word_ids[ngram_size - 1 :]
        if ngram_size > 1
        else code_points[:num_ngrams] != ord(" ")
    )
    return hashes[in_word].view(np.int64), word_ids[:num_ngrams][in_word]


@dataclass(frozen=True)
class _FrequencyTable:
    """A sparse feature-by-language matrix in CSR layout.

    ``features`` is sorted, and ``edges`` holds each feature's offsets into ``language`` and ``gain``. A gain is a log
    frequency minus ``UNSEEN_LOG_FREQUENCY``.
    """

    languages: int
    features: np.ndarray
    edges: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        tokens = split_words(texts)
        words, token_ids = _extract_letter_runs(tokens.distinct)
        text_ids = segment_ids_from_lengths(tokens.lengths)
        token_scores = (
            np.bincount(token_ids, scores, len(tokens.distinct))
            for scores in self._score_words(words).T
        )
        return np.column_stack(
            [
                np.bincount(text_ids, scores[tokens.codes], len(texts))
                for scores in token_scores
            ]
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), self.languages))
        unscored = np.arange(len(words))
        for ngram_size in (WHOLE_WORD, *range(MAX_NGRAM_SIZE, 0, -1)):
            sums, num_known = self._look_up(
                *_hash_features(words.take(unscored), ngram_size), len(unscored)
            )
            scores[unscored] = sums / np.maximum(num_known, 1)[:, None]
            unscored = unscored[num_known == 0]
        return scores

    def _look_up(
        self, features: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's summed feature gains per language, and its number of known features."""
        positions = np.minimum(
            np.searchsorted(self.features, features), len(self.features) - 1
        )
        is_known = self.features[positions] == features
        positions = positions[is_known]
        word_ids = word_ids[is_known]
        sizes = self.edges[positions + 1] - self.edges[positions]
        entry_ids = np.arange(sizes.sum()) + np.repeat(
            self.edges[positions] - offsets(sizes)[:-1], sizes
        )
        flat_indices = (
            np.repeat(word_ids.astype(np.int64), sizes) * self.languages
            + self.language[entry_ids]
        )
        sums = np.bincount(
            flat_indices, self.gain[entry_ids], num_words * self.languages
        ).reshape(num_words, self.languages)
        return sums, np.bincount(word_ids, minlength=num_words)
