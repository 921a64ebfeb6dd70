"""Tests for the hidden Markov language model and its unigram baseline."""

import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from motorlake.llm import markov, queries
from motorlake.llm.emissions import SequenceGroups, sharded_baum_welch
from motorlake.llm.likelihood import build_vocabulary, encode, score_likelihood
from motorlake.llm.markov import SYMBOL, HiddenMarkovModel, baum_welch
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, read_rows
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    evaluate_column_function,
    create_df,
    collect_sorted_tuples,
)

BASELINE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double"
MODEL = HiddenMarkovModel(
    start=np.array([0.3, 0.7]),
    transition=np.array([[0.8, 0.2], [0.45, 0.55]]),
    emission=np.array([[0.5, 0.1], [0.4, 0.3], [0.1, 0.6]]),
)
SEQUENCES = [[2], [0, 1, 2, 2, 0, 1], [1, 1, 0], [2, 0, 0], [0]]


@pytest.fixture(params=[1, 2, 4, 100])
def segments(request, monkeypatch):
    monkeypatch.setattr(markov, "SEGMENT_SYMBOLS", request.param)


def pack_sequence(sequence):
    return np.array(sequence, SYMBOL).tobytes()


def create_sequences_df(spark, sequences):
    return create_df(
        spark, "symbols binary", [(pack_sequence(sequence),) for sequence in sequences]
    ).coalesce(2)


def enumerate_state_paths(sequence):
    """Yield every hidden state path with its joint probability."""
    for states in product(range(2), repeat=len(sequence)):
        transition_probability = math.prod(
            MODEL.transition[state_pair] for state_pair in pairwise(states)
        )
        yield states, MODEL.start[states[0]] * transition_probability * MODEL.emission[
            sequence, states
        ].prod()


def test_unigram_baseline_matches_brute_force(spark, tables):
    expected = brute_force.compute_unigram_scores(
        read_rows(tables, "documents", "doc_id", "text")
    )
    scored = queries.document_likelihoods(spark, tables).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), create_arrow_table(BASELINE_SCHEMA, expected)
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())
    held_out = scored.filter(scored["held_out"]).to_pandas()
    assert held_out["score"].sum() > held_out["base_score"].sum()


def test_forward_algorithm_sums_over_all_paths(spark, segments):
    scored = create_sequences_df(spark, SEQUENCES).select(
        "symbols", MODEL.log_likelihood(col("symbols"))
    )
    expected = {
        pack_sequence(sequence): pytest.approx(
            math.log10(sum(dict(enumerate_state_paths(sequence)).values()))
        )
        for sequence in SEQUENCES
    }
    assert dict(collect_sorted_tuples(scored)) == expected


def test_scaling_prevents_underflow_on_long_sequences(spark):
    tied_emissions_model = HiddenMarkovModel(
        MODEL.start, MODEL.transition, np.array([[0.1, 0.1], [0.9, 0.9]])
    )
    assert evaluate_column_function(
        spark,
        tied_emissions_model.log_likelihood,
        "binary",
        [pack_sequence([0] * 10**6)],
    ) == [pytest.approx(-(10**6))]


def test_expected_counts_across_partitions_match_path_enumeration(spark, segments):
    expected = np.zeros((6, 2))
    for sequence in SEQUENCES:
        likelihood = sum(dict(enumerate_state_paths(sequence)).values())
        for states, probability in enumerate_state_paths(sequence):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(3 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected, (row_indices, [*states, *states]), probability / likelihood
            )
    assert MODEL.expected_counts(
        create_sequences_df(spark, SEQUENCES)
    ) == pytest.approx(expected)


def test_each_iteration_increases_training_likelihood(spark):
    rng = np.random.default_rng(0)
    sequences = create_sequences_df(
        spark, [rng.integers(0, 4, 200) + 3 * (i % 2) for i in range(40)]
    )
    models = [
        baum_welch(sequences, np.ones(7), states=2, iterations=num_iterations)
        for num_iterations in range(4)
    ]
    log_likelihoods = list(
        sequences.select(
            *(F.sum(model.log_likelihood(col("symbols"))) for model in models)
        ).first()
    )
    assert log_likelihoods == sorted(set(log_likelihoods))


def test_word_probabilities_sum_to_one_per_symbol(spark):
    text = generate_text(0, 3000)
    vocabulary = build_vocabulary(documents(spark, [(0, text)]), frequent_words=5)
    single_word_docs = documents(spark, list(enumerate({*text.split(), "unseen"})))
    probability_sums = (
        encode(single_word_docs, vocabulary)
        .groupBy("symbols")
        .agg(F.sum(F.pow(10, "within_symbols")).alias("share"))
    )
    assert len(vocabulary.frequent) == 5
    assert {
        round(total, 9) for total, in collect_sorted_tuples(probability_sums, "share")
    } == {1.0}


def test_word_order_affects_hmm_score_but_not_baseline(spark):
    english = generate_text(1, 40).split()
    greek = generate_text(1, 40, "el").split()
    rows = [(n, generate_text(n, 200, "en" if n % 2 else "el")) for n in range(60)]
    rows += [
        (-1, " ".join(english + greek)),
        (-2, " ".join(sum(zip(english, greek), ()))),
    ]
    scored = score_likelihood(documents(spark, rows), col("doc_id") >= 0).where(
        "doc_id < 0"
    )
    interleaved, concatenated = collect_sorted_tuples(
        scored, "doc_id", "base_score", "score"
    )
    assert (
        concatenated[1] == pytest.approx(interleaved[1])
        and concatenated[2] > interleaved[2] + 10
    )


def test_infrequent_words_have_separate_emission_probabilities(spark):
    texts = [
        "the cat " * 20 + "purrs" + " the cat" * 20,
        "der hund " * 20 + "bellt" + " der hund" * 20,
    ]
    rows = list(enumerate(texts * 10))
    rows += [(-1, "the cat " * 5 + "purrs"), (-2, "the cat " * 5 + "bellt")]
    scored = score_likelihood(
        documents(spark, rows), col("doc_id") >= 0, frequent_words=4
    ).where("doc_id < 0")
    mixed_language, single_language = collect_sorted_tuples(
        scored, "doc_id", "base_score", "score"
    )
    assert (
        single_language[1] == pytest.approx(mixed_language[1])
        and single_language[2] > mixed_language[2] + 1
    )


def test_sharded_model_matches_in_memory_model(spark):
    sequences = create_sequences_df(spark, SEQUENCES).withColumn(
        "key", F.hex("symbols")
    )
    is_training = length("key") > 16
    groups = SequenceGroups(sequences, 14)
    empty_counts_df = create_df(spark, "symbol bigint, count double", [])
    sharded_model = sharded_baum_welch(
        groups, is_training, np.ones(3), empty_counts_df, states=2, iterations=2
    )
    in_memory_model = baum_welch(
        sequences.where(is_training), np.ones(3), states=2, iterations=2
    )
    expected = dict(
        collect_sorted_tuples(
            sequences.select("key", in_memory_model.log_likelihood(col("symbols")))
        )
    )
    assert dict(
        collect_sorted_tuples(sharded_model.with_likelihood(groups))
    ) == pytest.approx(expected)


def test_expected_counts_emits_one_compact_row_per_group_and_shard(spark):
    num_symbols = 5000
    sequences = create_sequences_df(spark, [range(num_symbols)] * 3)
    groups = SequenceGroups(sequences, 3 * num_symbols)
    empty_counts_df = create_df(spark, "symbol bigint, count double", [])
    model = sharded_baum_welch(
        groups, lit(True), np.ones(num_symbols), empty_counts_df, states=8, iterations=0
    )
    packed_counts = model.expected_counts(groups, lit(True)).toArrow()
    assert (
        len(packed_counts) <= 3 * spark.sparkContext.defaultParallelism
        and packed_counts.nbytes < 3 * num_symbols * 40
    )


def test_handles_empty_training_set(spark):
    scored = score_likelihood(
        documents(spark, [(1, "a b"), (2, None)]), col("doc_id") < 0, iterations=1
    )
    assert collect_sorted_tuples(
        scored, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
