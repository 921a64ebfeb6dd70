"""Tests for saving and loading classifiers and indexes. Low-quality texts are synthetic."""

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from motorlake.llm import saved
from motorlake.llm.language import fit_language_identifier
from motorlake.llm.neighbours import build_index
from motorlake.llm.quality import fit_quality_classifier
from tests.llm.corpora import (
    SCHEMAS,
    SYLLABLES,
    documents,
    generate_edge_case_texts,
    generate_text,
)
from tests.support import assert_same_rows, get_input_files, create_df


@pytest.mark.parametrize("examples", [0, 30])
def test_quality_classifier_round_trip_preserves_scores(spark, tmp_path, examples):
    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_text(n, 40).upper())
        for n in range(examples)
    ]
    labels_df = create_df(
        spark, SCHEMAS["labels"], [(n, n % 2) for n in range(examples)]
    )
    model = fit_quality_classifier(documents(spark, rows), labels_df, neighbours=20)
    docs = documents(spark, generate_edge_case_texts())
    saved.save_quality_classifier(spark, model, str(tmp_path))
    with pytest.raises(Py4JJavaError, match="already exists"):
        saved.save_quality_classifier(spark, model, str(tmp_path))
    assert_same_rows(
        saved.load_quality_classifier(spark, str(tmp_path)).classify(docs),
        model.classify(docs),
    )


@pytest.mark.parametrize("languages", [[], list(SYLLABLES)])
def test_language_identifier_round_trip_preserves_predictions(
    spark, tmp_path, languages
):
    rows = [
        (n, generate_text(n, 200, lang), lang, "src0")
        for n, lang in enumerate(languages)
    ]
    model = fit_language_identifier(documents(spark, rows))
    docs = documents(spark, generate_edge_case_texts())
    saved.save_language_identifier(spark, model, str(tmp_path))
    assert_same_rows(
        saved.load_language_identifier(spark, str(tmp_path)).identify(docs),
        model.identify(docs),
    )


def test_loaded_index_reads_from_save_path_and_returns_same_results(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).standard_normal((200, 8)).tolist()))
    vectors_df = create_df(spark, SCHEMAS["embeddings"], rows)
    original_index = build_index(vectors_df, neighbours=3, cell_vectors=50)
    saved.save_index(spark, original_index, str(tmp_path))
    loaded_index = saved.load_index(spark, str(tmp_path))
    assert all(
        path.is_relative_to(tmp_path) for path in get_input_files(loaded_index.vectors)
    )
    assert_same_rows(loaded_index.search(vectors_df), original_index.search(vectors_df))


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="projection-index"):
        saved.load_index(spark, str(tmp_path))
