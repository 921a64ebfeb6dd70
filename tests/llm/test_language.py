"""Tests for language identification."""

import math

import pytest

from motorlake.llm import queries
from motorlake.llm.language import UNSEEN_LOG_FREQUENCY, fit_language_identifier
from tests.llm import brute_force
from tests.llm.corpora import (
    SYLLABLES,
    collect_multiset,
    documents,
    generate_edge_case_texts,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import collect_sorted_tuples


def predict_languages(spark, examples, texts, **options):
    identifier = fit_language_identifier(
        documents(spark, [(0, *example) for example in examples]), **options
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            identifier.identify(documents(spark, list(enumerate(texts))))
        )
    ]


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = dict(read_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = collect_sorted_tuples(queries.document_languages(spark, medium_data))
    assert [row[:2] for row in predictions] == [
        (n, brute_force.in_fold(n, 2, 4)) for n in sorted(labels)
    ]
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 20), "secret" if brute_force.in_fold(n, 2, 4) else "en")
        for n in range(30)
    ]
    predictions = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert set(collect_sorted_tuples(predictions, "lang_pred")) == {("en",)}


def test_known_words_are_scored_by_word_frequency_not_character_ngrams(spark):
    examples = [("abab zz zz zz", "one"), ("ababa babab zz", "two")]
    assert predict_languages(spark, examples, ["ABAB!", "zz", "zz, zz"]) == [
        ("one", pytest.approx(1 / (1 + 4 * math.exp(UNSEEN_LOG_FREQUENCY)))),
        ("one", pytest.approx((3 / 4) / (3 / 4 + 1 / 3), rel=1e-5)),
        ("one", pytest.approx((3 / 4) ** 2 / ((3 / 4) ** 2 + (1 / 3) ** 2), rel=1e-5)),
    ]


def test_unseen_words_back_off_to_longest_known_ngram(spark):
    examples = [("qwxyzq", "long"), ("awa axa aya aza", "short")]
    predictions = predict_languages(
        spark, examples, ["kwxyzk", "kwkxkak", "kqk", "kkk"]
    )
    assert [lang for lang, _ in predictions] == [
        "long",
        "short",
        "long",
        "long",
    ] and predictions[-1][1] == 0.5


def test_sample_limits_preserve_rare_languages(spark):
    examples = [(generate_text(n, 40), "en") for n in range(300)] + [
        (generate_text(0, 40, "de"), "de"),
        (generate_text(0, 40, "el"), "el"),
    ]
    texts = [generate_text(999, 30, lang) for lang in SYLLABLES]
    predictions = predict_languages(
        spark,
        [*examples, ("x" * 9000, "en")],
        texts,
        max_examples=12,
        max_example_bytes=5000,
    )
    assert [lang for lang, _ in predictions] == list(SYLLABLES)


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark):
    examples = [("word", "en"), (None, "xx"), ("123", "yy"), ("other", None)]
    texts = [None, "", " 12 !? 😀", "́", "漢"]
    assert predict_languages(spark, examples, texts) == [("und", 0.0)] * 4 + [
        ("en", 1.0)
    ]
    assert predict_languages(spark, examples[1:], texts) == [("und", 0.0)] * 5


def test_every_edge_case_row_gets_a_prediction(spark):
    docs = documents(spark, [(*row, "en") for row in generate_edge_case_texts()])
    assert collect_multiset(
        fit_language_identifier(docs).identify(docs), "doc_id"
    ) == collect_multiset(docs, "doc_id")
