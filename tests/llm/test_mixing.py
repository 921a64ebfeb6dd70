"""Tests for weighted sampling of corpus sources."""

import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, posexplode, sign, xxhash64

from motorlake.llm import mixing, queries
from motorlake.llm.mixing import MixtureConfig, leaf_budgets, sample_mixture
from motorlake.operators.selection import uniform_hash
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_edge_case_texts,
    read_rows,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
)

LEAF_SOURCES = [
    ("web", "en", "crawl", 1000),
    ("web", "en", "forum", 20),
    ("web", "de", "netz", 1000),
    ("books", "en", "novels", 100),
    ("books", None, "scans", 50),
]
# Skewed input: a third of the rows come from one source.
ROWS = [
    (
        n,
        "word " * (1 + n * 7 % 23),
        "en" if n % 5 else "de",
        f"s{n % 4}" if n % 3 else "hot",
    )
    for n in range(900)
]


def compute_budgets(spark, **options):
    leaves_df = create_df(
        spark,
        "domain string, lang string, source string, available bigint",
        LEAF_SOURCES,
    )
    budget_by_source = dict(
        collect_sorted_tuples(
            leaf_budgets(leaves_df, MixtureConfig(**options)), "source", "budget"
        )
    )
    return [budget_by_source[source] for _, _, source, _ in LEAF_SOURCES]


def collect_samples(docs, config):
    return collect_multiset(
        sample_mixture(docs, config).select("document.doc_id", "epoch")
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {
                "total_tokens": 80,
                "domain_weights": {"web": 3},
                "language_weights": {"de": 2},
            },
            [10, 10, 40, 10, 10],
        ),
        ({"total_tokens": 200}, [30, 20, 50, 50, 50]),
        ({"total_tokens": 280}, [50, 20, 70, 90, 50]),
        ({"total_tokens": 1000}, [405, 20, 425, 100, 50]),
        ({"total_tokens": 1000, "max_epochs": 3}, [215, 60, 275, 300, 150]),
        ({"total_tokens": 10**15}, [1000, 20, 1000, 100, 50]),
        ({"total_tokens": 200, "source_weights": {"crawl": 0}}, [0, 20, 80, 50, 50]),
        ({"total_tokens": 0}, [0] * 5),
    ],
    ids=[
        "weights",
        "to sibling",
        "to language",
        "to domain",
        "epochs",
        "all short",
        "zero weight",
        "no budget",
    ],
)
def test_budget_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, options, expected
):
    assert compute_budgets(spark, **options) == expected


def test_rounded_budgets_sum_to_total_tokens(spark):
    assert (
        sum(
            compute_budgets(
                spark,
                total_tokens=101,
                domain_weights={"web": 0.7},
                source_weights={"crawl": 1 / 3},
            )
        )
        == 101
    )


def test_each_leaf_samples_full_epochs_then_a_partial_epoch(spark):
    docs = documents(spark, ROWS)
    config = MixtureConfig(language_weights={"en": 2}, max_epochs=3, seed=5)
    sized_df = docs.withColumn("size", length("text") / 5).withColumn(
        "domain", lit("general")
    )
    leaves_df = sized_df.groupBy(*mixing.LEVELS).agg(
        F.sum("size").cast("bigint").alias("available")
    )
    sort_keys = [
        uniform_hash(5, lit(epoch), xxhash64("doc_id", "text")) for epoch in range(3)
    ]
    candidates = collect_sorted_tuples(
        sized_df.select(
            "lang", "source", posexplode(array(*sort_keys)), "doc_id", "size"
        )
    )

    remaining_budget = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            leaf_budgets(leaves_df, config), "lang", "source", "budget"
        )
    }
    expected = Counter()
    for lang, source, epoch, _, doc_id, size in sorted(candidates):
        if remaining_budget[lang, source] > 0:
            remaining_budget[lang, source] -= size
            expected[doc_id, epoch] += 1
    assert collect_samples(docs, config) == expected
    assert {epoch for _, epoch in expected} >= {0, 1} and len(
        {doc_id for doc_id, _ in expected}
    ) < len(ROWS)


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = documents(spark, ROWS)
    config = MixtureConfig(total_tokens=3000)
    baseline = collect_samples(docs, config)
    assert collect_samples(docs, replace(config, seed=1)) != baseline
    monkeypatch.setattr(mixing, "BROADCAST_LEAVES", 0)
    assert (
        collect_samples(documents(spark, ROWS[::-1]).repartition(7), config) == baseline
    )


def test_edge_case_rows_are_sampled_unchanged_without_python_udfs(spark):
    docs = documents(spark, generate_edge_case_texts())
    sampled_df = sample_mixture(docs, MixtureConfig()).select("document.*")
    assert_same_rows(
        sampled_df,
        documents(
            spark,
            [
                row
                for row in generate_edge_case_texts()
                if brute_force.split_words(row[1])
            ],
        ),
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(sampled_df)
    )


def test_accepts_custom_token_count_column(spark):
    sampled_df = sample_mixture(
        documents(spark, ROWS[:1] + ROWS[15::15]),
        MixtureConfig(total_tokens=95),
        sign("doc_id") * 10,
    )
    assert collect_multiset(sampled_df, "n_tokens") == {(10,): 10}


def test_training_mix_meets_domain_weights(spark, medium_data):
    total_tokens = sum(
        len(brute_force.split_words(text))
        for text, in read_rows(medium_data, "documents", "text")
    )
    shares = defaultdict(float)
    for domain, n_tokens in collect_sorted_tuples(
        queries.training_mix(spark, medium_data), "domain", "n_tokens"
    ):
        shares[domain] += n_tokens / total_tokens
    for domain, weight in queries.TRAINING_MIXTURE.domain_weights.items():
        assert weight - 1e-4 <= shares[domain] <= 1.2 * weight


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(source_weights={"a": -1})
