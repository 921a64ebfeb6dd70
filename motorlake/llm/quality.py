"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic space.

Each word produces three terms: its spelling, its shape, and the distance to its previous occurrence. Spelling captures
the topic; the other two detect all-caps text, symbol noise and keyword stuffing regardless of vocabulary. Latent
semantic analysis (Deerwester et al., 1990) reduces the weighted counts to a few dimensions. Scoring takes a single pass
over the corpus and needs no shuffle.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from motorlake.llm.batches import (
    byte_buffer,
    chunks,
    hash_texts,
    segment_ids_from_lengths,
    split_words,
)
from motorlake.llm.corpus import select_id_and_text
from motorlake.operators.joins import splittable_join

ACCEPTANCE_THRESHOLD = 0.5

# Word shape encodes the classes of the first byte and last two bytes. Lowercase and non-ASCII bytes are class 0.
BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".,", string.punctuation)
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (n for n, members in enumerate(BYTE_CLASSES, 1) if chr(byte) in members), 0
        )
        for byte in range(256)
    ]
)
NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1
# Inclusive bucket upper bounds for the distance, in words, to the previous occurrence of the same word.
RECURRENCE_BUCKET_EDGES = np.array([1, 2, 4, 8, 16, 32, 64])
NUM_SPELLING_TERMS = 512
NUM_SHAPE_TERMS = NUM_BYTE_CLASSES**3
NUM_TERMS = NUM_SPELLING_TERMS + NUM_SHAPE_TERMS + len(RECURRENCE_BUCKET_EDGES) + 1

TEXTS_PER_BLOCK = 128
# Similarities within this tolerance are ties, so rounding error in a matrix product cannot affect neighbour selection.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted k-NN classifier. ``examples`` broadcasts the LSA projection, the example unit vectors and the labels."""

    examples: Broadcast
    neighbours: int

    def score(self, text: Column) -> Column:
        """Return the similarity-weighted mean label of each text's nearest examples, between 0 and 1.

        Examples tied with the k-th neighbour are included. A text with no similar examples, such as a null or empty
        one, gets the mean label of all examples. If there are no examples, every text scores 0.5.
        """
        examples = self.examples
        neighbours = self.neighbours

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            projection, vectors, labels = examples.value
            scores = []
            for chunk in chunks(texts):
                latent = _l2_normalize(np.sqrt(term_counts(chunk)) @ projection)
                for start in range(0, len(latent), TEXTS_PER_BLOCK):
                    scores.append(
                        _knn_vote(
                            latent[start : start + TEXTS_PER_BLOCK] @ vectors.T,
                            labels,
                            neighbours,
                        )
                    )
            return pa.array(np.concatenate(scores))

        return quality_score(text)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 or 0) for every row, including duplicates and null ids."""
        scored = docs.select("doc_id", self.score(col("text")).alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose score meets the acceptance threshold, preserving all columns."""
        return docs.filter(self.score(col("text")) >= ACCEPTANCE_THRESHOLD)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityClassifier:
    """Fit a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` distinct texts are sampled by hash, which limits the collected and broadcast data to that
    many fixed-length vectors. Duplicate texts are merged into one example with their mean label. Null labels and labels
    with no matching document are ignored.
    """
    texts = select_id_and_text(docs).withColumn("digest", xxhash64("text"))
    targets = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("double")
    ).filter("quality IN (0, 1)")
    labelled = splittable_join(texts.drop("text"), targets, "doc_id")
    selected = (
        labelled.groupBy("digest")
        .agg(avg("quality").alias("label"))
        .orderBy("digest")
        .limit(max_examples)
    )

    @arrow_udf("array<int>")
    def count_terms(batch: pa.Array) -> pa.Array:
        counts = np.concatenate(
            [term_counts(chunk).astype(np.int32).ravel() for chunk in chunks(batch)]
        )
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * NUM_TERMS, counts)

    sample = (
        texts.join(broadcast(selected), "digest")
        .select("digest", "label", "text")
        .distinct()
    )
    table = (
        sample.select("digest", "label", count_terms("text").alias("counts"))
        .toArrow()
        .sort_by("digest")
    )
    counts = np.asarray(pc.list_flatten(table["counts"])).reshape(-1, NUM_TERMS)
    projection, vectors = _fit_lsa(counts, dimensions)
    examples = docs.sparkSession.sparkContext.broadcast(
        (projection, vectors, table["label"].to_numpy())
    )
    return QualityClassifier(examples, neighbours)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with one row per text and ``NUM_TERMS`` columns."""
    words = split_words(texts)
    text_ids = segment_ids_from_lengths(words.lengths)
    spelling_ids = (
        hash_texts(pc.utf8_lower(words.distinct), zlib.crc32) % NUM_SPELLING_TERMS
    ).astype(np.int64)
    term_ids = (
        spelling_ids[words.codes],
        NUM_SPELLING_TERMS + _word_shape_codes(words.distinct)[words.codes],
        NUM_SPELLING_TERMS
        + NUM_SHAPE_TERMS
        + _term_frequency_bins(words.codes, text_ids),
    )
    offsets = text_ids.astype(np.int64) * NUM_TERMS
    return sum(
        np.bincount(offsets + ids, minlength=len(texts) * NUM_TERMS) for ids in term_ids
    ).reshape(-1, NUM_TERMS)


def _word_shape_codes(words: pa.Array) -> np.ndarray:
    data, offsets = byte_buffer(words)
    first, last = offsets[:-1], offsets[1:] - 1
    classes = [
        BYTE_CLASS_LOOKUP[data[position]]
        for position in (first, np.maximum(first, last - 1), last)
    ]
    return np.ravel_multi_index(classes, (NUM_BYTE_CLASSES,) * 3)


def _term_frequency_bins(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(codes, kind="stable")
    prev_pos, next_pos = order[:-1], order[1:]
    is_repeat = (codes[prev_pos] == codes[next_pos]) & (
        text_ids[prev_pos] == text_ids[next_pos]
    )
    buckets = np.full(len(codes), len(RECURRENCE_BUCKET_EDGES))
    buckets[next_pos[is_repeat]] = np.searchsorted(
        RECURRENCE_BUCKET_EDGES, (next_pos - prev_pos)[is_repeat]
    )
    return buckets


def _fit_lsa(counts: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection of square-root counts onto the top TF-IDF singular vectors, and the projected examples."""
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _l2_normalize(np.sqrt(counts) * idf)
    eigenvalues, components = np.linalg.eigh(tfidf.T @ tfidf)
    components = components[:, eigenvalues > TIE_TOLERANCE][:, -dimensions:]
    return idf[:, None] * components, _l2_normalize(tfidf @ components)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _knn_vote(
    similarity: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    n_texts, n_examples = similarity.shape
    if not n_examples:
        return np.full(n_texts, ACCEPTANCE_THRESHOLD)
    kth = max(n_examples - neighbours, 0)
    min_similarity = np.maximum(
        np.partition(similarity, kth, axis=1)[:, kth] - TIE_TOLERANCE, TIE_TOLERANCE
    )
    rows, cols = np.divmod(
        np.flatnonzero(similarity >= min_similarity[:, None]), n_examples
    )
    weights = similarity[rows, cols]
    positive = np.bincount(rows, weights * labels[cols], n_texts)
    total = np.bincount(rows, weights, n_texts)
    return np.divide(
        positive, total, out=np.full(n_texts, labels.mean()), where=total > 0
    )
