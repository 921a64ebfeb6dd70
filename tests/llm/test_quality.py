"""Tests for the quality classifier. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from motorlake.llm import queries
from motorlake.llm.quality import fit_quality_classifier, term_counts
from tests.llm import brute_force
from tests.llm.corpora import (
    SCHEMAS,
    collect_multiset,
    documents,
    generate_edge_case_texts,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

ROWS = [
    (
        n,
        (
            generate_text(n, 80)
            if n % 4
            else generate_text(n, 80).upper().replace(" ", "!! ")
        ),
    )
    for n in range(100, 180)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in ROWS]


def fit(spark, rows=ROWS, labels=LABELS, **options):
    return fit_quality_classifier(
        documents(spark, rows), create_df(spark, SCHEMAS["labels"], labels), **options
    )


def test_held_out_recall_is_high_for_both_classes(spark, medium_data):
    labels = dict(read_rows(medium_data, "labels", "doc_id", "quality"))
    scored_rows = collect_sorted_tuples(queries.quality_scores(spark, medium_data))
    assert len(scored_rows) == len(read_rows(medium_data, "documents", "doc_id"))
    assert all(
        held_out == brute_force.in_fold(doc_id, 1, 3)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ brute_force.in_fold(doc_id, 1, 3)) for doc_id, label in LABELS
    ]
    original_dir, flipped_dir = (
        write_tables(tmp_path_factory.mktemp("in"), documents=ROWS, labels=labels)
        for labels in (LABELS, flipped_labels)
    )
    assert_same_rows(
        queries.quality_scores(spark, original_dir),
        queries.quality_scores(spark, flipped_dir),
    )


def test_score_matches_exact_weighted_knn_vote(spark):
    classifier = fit(
        spark, labels=[(doc_id, doc_id % 3 % 2) for doc_id, _ in ROWS], neighbours=5
    )
    projection, vectors, labels = classifier.examples.value
    unseen_rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(300)]
    for (_, text), (_, score, _) in zip(
        unseen_rows,
        collect_sorted_tuples(classifier.classify(documents(spark, unseen_rows))),
        strict=True,
    ):
        latent = np.sqrt(term_counts(pa.array([text])))[0] @ projection
        similarities = vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(similarities)[-5:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=similarities[nearest])
        )


def test_training_sample_is_capped_and_deduplicated(spark):
    duplicates = [(doc_id, "the same text") for doc_id in range(40)]
    assert len(fit(spark, max_examples=25).examples.value[2]) == 25
    assert list(
        fit(
            spark, duplicates, [(doc_id, int(doc_id < 10)) for doc_id in range(40)]
        ).examples.value[2]
    ) == [0.25]


def test_vote_includes_examples_tied_with_kth_neighbour(spark):
    whitespace_variants = [(1, "a b"), (2, "a  b"), (3, "a\tb"), (4, "a\nb")]
    classifier = fit(
        spark, whitespace_variants, [(1, 1), (2, 0), (3, 0), (4, 0)], neighbours=1
    )
    assert collect_sorted_tuples(
        classifier.classify(documents(spark, whitespace_variants[:1]))
    ) == [(1, pytest.approx(0.25), 0)]


def test_scores_edge_case_rows_and_preserves_accepted_rows(spark):
    docs = documents(spark, generate_edge_case_texts() + ROWS)
    classifier = fit(
        spark, labels=[*LABELS, LABELS[0], (None, 1), (101, None), (999, 0)]
    )
    scored_df = classifier.classify(docs)
    assert collect_multiset(scored_df, "doc_id") == collect_multiset(docs, "doc_id")
    assert (
        collect_sorted_tuples(scored_df.filter("doc_id IN (1, 2, 3)"), "score")
        == [(0.75,)] * 3
    )

    accepted_df = classifier.keep_accepted(docs)
    assert accepted_df.schema == docs.schema
    is_labelled = col("doc_id").between(100, 180)
    assert_same_rows(
        accepted_df.filter(is_labelled),
        docs.filter(is_labelled).filter("doc_id % 4 > 0"),
    )


def test_accepts_all_documents_without_training_labels(spark):
    score = fit(spark, labels=[]).score(col("text"))
    assert set(
        collect_sorted_tuples(
            documents(spark, generate_edge_case_texts()).select(score)
        )
    ) == {(0.5,)}
