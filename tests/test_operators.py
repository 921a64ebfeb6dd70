"""Test the generic operators against brute-force results and their algebraic properties."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from motorlake.operators import components
from motorlake.operators.aggregate import find_blended_keys, keyed_max
from motorlake.operators.cleanse import drop_blank_rows
from motorlake.operators.documents import split_into_chunks
from motorlake.operators.history import event_history
from motorlake.operators.joins import find_orphan_rows, splittable_join
from motorlake.operators.quality import union_all
from motorlake.operators.quantiles import (
    Percentile,
    approximate_percentiles,
    exact_percentiles,
)
from motorlake.operators.selection import sample_rows, limit_per_tier
from motorlake.session import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
)


def test_nan_is_not_blank(spark):
    df = create_df(
        spark,
        "a double, b string, origin int",
        [(math.nan, None, 1), (None, "", 2), (None, None, 3)],
    )
    assert collect_sorted_tuples(drop_blank_rows(df, ignore=["origin"]), "origin") == [
        (1,),
        (2,),
    ]


def test_incremental_keyed_max_matches_full_aggregation(spark):
    rng = Random(0)
    rows = [
        (rng.randrange(20), rng.choice([None, "Z", "a", "￠", "🚗"]), rng.random())
        for _ in range(60)
    ]
    first_df, second_df, full_df = (
        create_df(spark, "id int, a string, b double", subset)
        for subset in (rows[:40], rows[20:], rows)
    )
    assert_same_rows(
        keyed_max(keyed_max(second_df, "id").union(keyed_max(first_df, "id")), "id"),
        keyed_max(full_df, "id"),
    )


def test_find_blended_keys_returns_only_keys_whose_maxima_match_no_row(spark):
    blended_rows = [(1, 1, None), (1, None, 1), (1, None, 1)]
    rows = [
        *blended_rows,
        (2, 1, 1),
        (2, 1, None),
        (3, None, None),
        (4, None, 1),
        (4, None, 2),
    ]
    assert collect_sorted_tuples(
        find_blended_keys(create_df(spark, "id int, a int, b int", rows), "id")
    ) == [(1, 3, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("kind", "keys"),
    [("bigint", [0, -1, -(2**63), 2**63 - 1]), ("string", ["", "a", "A", "é"])],
)
def test_splittable_join_matches_standard_join(spark, kind, keys, how):
    left_df = create_df(
        spark,
        f"id {kind}, a int",
        [(key, n) for n, key in enumerate([*keys, *keys, None])],
    )
    right_df = create_df(
        spark,
        f"id {kind}, b int",
        [(key, n) for n, key in enumerate([*keys[1:], keys[1], None])],
    )
    assert_same_rows(
        splittable_join(left_df, right_df, "id", how=how),
        left_df.join(right_df, "id", how),
    )


def test_find_orphan_rows_preserves_duplicates(spark):
    child_df, parent_df = (
        create_df(spark, "id int", [(n,) for n in ids])
        for ids in ([1, 2, 2, None], [1, 1, None])
    )
    assert collect_sorted_tuples(find_orphan_rows(child_df, parent_df, "id")) == [
        (2,),
        (2,),
        (None,),
    ]


@pytest.mark.parametrize("share", [0.01, 0.5, 0.95, 1])
def test_exact_percentiles_match_nearest_rank_in_sorted_list(spark, share):
    rng = Random(0)
    generators = {
        "long_tail": lambda: rng.lognormvariate(8, 2),
        "mostly_equal": lambda: rng.choice(
            [7.0] * 30 + [0.0, -0.0, 9.0, None, math.nan]
        ),
        "crowded": lambda: 1e6 + rng.randrange(1000) * 2**-32,
        "extreme": lambda: rng.choice([-1, 1])
        * rng.choice([math.inf, 10 ** rng.uniform(-320, 308)]),
    }
    rows = [tuple(generate() for generate in generators.values()) for _ in range(2000)]
    df = create_df(spark, ", ".join(f"{name} double" for name in generators), rows)
    percentiles = exact_percentiles(
        df.withColumn("empty", lit(None).cast("double")), [*generators, "empty"], share
    )

    assert percentiles["empty"] == Percentile(None, 0, 0)
    for name, column in zip(generators, zip(*rows)):
        values = sorted(
            value for value in column if value is not None and not math.isnan(value)
        )
        expected = values[-(-int(share * 100) * len(values) // 100) - 1]
        assert percentiles[name] == Percentile(
            expected, len(values), sum(value > expected for value in values)
        )


def test_approximate_percentile_rank_error_is_within_tolerance(spark):
    row_count = 300_007
    ranks_df = spark.range(row_count).select(
        (col("id") * 7919 % row_count + 1).cast("double").alias("rank")
    )
    [(_, value_count, value)] = collect_sorted_tuples(
        approximate_percentiles(ranks_df, ["rank"], 0.95)
    )
    assert value_count == row_count
    assert (
        value.is_integer()
        and abs(value - math.ceil(0.95 * row_count)) <= row_count / 10_000
    )


def test_limit_per_tier_keeps_first_rows_of_configured_tiers(spark):
    df = create_df(
        spark,
        "tier string, n int",
        [(tier, n) for tier in ("a", "b", "other", None) for n in (3, 1, 2)],
    )
    assert collect_sorted_tuples(
        limit_per_tier(df, "tier", {"a": 2, "b": 1, "absent": 5}, ["n"])
    ) == [("a", 1), ("a", 2), ("b", 1)]


def test_large_limit_does_not_shuffle_entire_tier_to_one_partition(spark):
    df = spark.range(60_000, numPartitions=4).select(
        lit("a").alias("tier"), (col("id") % 30_000).alias("n")
    )
    limited_df = limit_per_tier(materialize(df, "tiers"), "tier", {"a": 1001}, ["n"])
    assert collect_sorted_tuples(limited_df) == [("a", n) for n in range(1001)]
    assert re.search(
        r"hashpartitioning\(tier#\d+, \w+#",
        re.findall("Exchange .*", get_executed_plan(limited_df))[-1],
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(500).select((col("id") % 200).alias("n"))
    assert collect_sorted_tuples(sample_rows(df, 5, seed=1)) == collect_sorted_tuples(
        sample_rows(df.repartition(3), 5, seed=1)
    )
    assert collect_sorted_tuples(sample_rows(df, 5, seed=1)) != collect_sorted_tuples(
        sample_rows(df, 5, seed=2)
    )
    assert_same_rows(sample_rows(df, 600, seed=1), df)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(3000).select(when(col("id") >= 1000, col("id")).alias("n"))
    sample_counts = Counter(
        collect_sorted_tuples(
            union_all(sample_rows(df, 300, seed) for seed in range(5))
        )
    )
    assert sample_counts.total() == 1500
    assert sample_counts[(None,)] == pytest.approx(500, abs=60)


def test_chunks_preserve_all_words_in_order(spark):
    rng = Random(0)
    fragments = ["word", "É.", "🚗", "\u200b", " ", "  ", "\n", "\xa0", "\u3000"]
    texts = [
        None,
        "",
        " \n",
        *("".join(rng.choices(fragments, k=size)) for size in (1, 9, 900, 200_000)),
    ]
    chunks = collect_sorted_tuples(
        split_into_chunks(
            create_df(spark, "id int, text string", list(enumerate(texts))),
            "id",
            "text",
        )
    )

    expected = []
    for document_id, words in enumerate((text or "").split() for text in texts):
        word_chunks = [
            words[start : start + 200] for start in range(0, len(words), 200)
        ]
        expected += [
            (document_id, chunk_index, " ".join(chunk), len(chunk))
            for chunk_index, chunk in enumerate(word_chunks)
        ]
    assert chunks == expected


@pytest.mark.parametrize("window_limit", [0, 100, 1000])
def test_event_history_matches_brute_force_with_skewed_owner_and_day(
    spark, monkeypatch, window_limit
):
    monkeypatch.setattr(
        "motorlake.operators.history.MAX_EVENTS_PER_WINDOW", window_limit
    )
    rng = Random(0)
    ids = [*rng.sample(range(-1000, 1000), 300), 2**63 - 1, 2**63 - 2]
    days = [
        date(2024, 1, 1) + timedelta(offset)
        for offset in [0, 1, 30, 31, 32, 200, *[31] * 6]
    ]
    events = [
        (n, rng.choice([1] * 9 + [2, 3, n]), rng.choice(days), rng.randrange(9) / 4)
        for n in ids
    ]

    expected = []
    for event_id, owner, day, _ in events:
        prior_events = [
            event
            for event in events
            if event[1] == owner and (event[2], event[0]) < (day, event_id)
        ]
        recent_amounts = [
            event[3] for event in prior_events if 1 <= (day - event[2]).days <= 30
        ]
        days_since_previous = min(
            ((day - event[2]).days for event in prior_events), default=None
        )
        expected.append(
            (
                event_id,
                len(prior_events) + 1,
                days_since_previous,
                len(recent_amounts),
                sum(recent_amounts),
            )
        )

    history_df = event_history(
        create_df(
            spark, "event_id bigint, owner bigint, day date, amount double", events
        ),
        30,
    )
    assert sorted(
        collect_sorted_tuples(history_df.drop("owner", "day", "amount"))
    ) == sorted(expected)


@pytest.mark.parametrize("within_tasks", [True, False])
def test_connected_components_handles_long_chains_and_hubs(
    spark, monkeypatch, within_tasks
):
    if not within_tasks:
        # Simulate a large graph, where chains rarely lie within one partition and the star passes do all the merging.
        monkeypatch.setattr(components, "_contract_blocks", lambda batches: batches)
    rng = Random(0)
    nodes = rng.sample(range(-5000, 5000), 600)
    chain = nodes[:300]
    hub = nodes[300:590]
    cycle = nodes[590:597]
    pair = nodes[597:599]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [
        tuple(pair),
        tuple(reversed(pair)),
        (nodes[599], nodes[599]),
        (nodes[599], None),
    ]

    components_df = components.connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component))
        for component in (chain, hub, cycle, pair)
        for node in component
    )
