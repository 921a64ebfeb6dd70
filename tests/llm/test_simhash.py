"""Tests for SimHash fingerprints and near-duplicate clustering."""

import random
from collections import Counter, defaultdict

import pytest

from motorlake.llm import queries
from motorlake.llm.simhash import near_duplicate_edges, drop_near_duplicates
from motorlake.operators.components import connected_components
from motorlake.session import settings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_edge_case_texts,
    read_rows,
)
from tests.support import get_executed_plan, create_df, collect_sorted_tuples


def create_fingerprints_df(spark, fingerprints):
    return create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def test_near_duplicates_query_matches_brute_force(spark, tables):
    expected = brute_force.near_duplicates(
        read_rows(tables, "documents", "doc_id", "text")
    )
    assert collect_multiset(queries.near_duplicates(spark, tables)) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "crowd_size"), [(0, 32), (1, 1), (2, 1), (2, 6), (2, 1000), (3, 6)]
)
def test_block_and_midpoint_edges_match_brute_force_clusters(
    spark, distance, crowd_size
):
    rng = random.Random(distance)
    fingerprints = [flip_bits(rng.getrandbits(64), []) for _ in range(12)]
    while len(fingerprints) < 300:
        fingerprints.append(
            flip_bits(
                rng.choice(fingerprints), rng.sample(range(64), rng.randint(1, 4))
            )
        )

    clusters = defaultdict(set)
    edges_df = near_duplicate_edges(
        create_fingerprints_df(spark, set(fingerprints)), distance, crowd_size
    )
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        clusters[component].add(node)
    expected = {
        cluster
        for cluster in brute_force.group_by_hamming_distance(
            set(fingerprints), distance
        )
        if len(cluster) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


def test_edge_count_stays_linear_for_skewed_bucket(spark):
    fingerprints = range(2**12)
    edges_df = near_duplicate_edges(create_fingerprints_df(spark, fingerprints), 2)
    assert edges_df.count() < 100 * len(fingerprints)
    assert collect_multiset(connected_components(edges_df), "component") == {
        (0,): len(fingerprints)
    }


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            *generate_edge_case_texts(),
            (4, "One", "en", "later"),
            (4, "One", "de", "later"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    representatives = {
        (fingerprint, canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force.near_duplicates(
            generate_edge_case_texts()
        )
        if doc_id == canonical_id
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (canonical_id,) for _, canonical_id in representatives
    )
    assert collect_sorted_tuples(
        deduplicated_df.filter("doc_id = 4"), "lang", "identity"
    ) == [("de", "extra")]


def test_deduplication_shuffles_texts_once(spark, small_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_near_duplicates(queries.read_table(spark, small_data, "documents"))
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_rejects_excessive_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_edges(create_fingerprints_df(spark, []), 9)
