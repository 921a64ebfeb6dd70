"""Tests for partition sizes and shuffle counts with large tables or skewed keys."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from motorlake.insurance import audits, claims
from motorlake.insurance.feeds import CARS
from motorlake.jobs import bronze, withdrawal
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators import joins
from motorlake.operators.aggregate import keyed_max
from motorlake.operators.quality import expectation_metrics
from motorlake.session import settings
from motorlake.sources import ingest, tables
from motorlake.sources.landing import LandingZone
from motorlake.streaming import join
from motorlake.streaming.runner import drain
from motorlake.streaming.sinks import upsert_sink
from tests.support import get_executed_plan, write_landing_files, collect_sorted_tuples
from tests.test_execution import (
    NUM_ROWS,
    generate_raw_df,
    get_max_partition_share,
    generate_skewed_df,
)

# Broadcast joins are disabled, and no key is large enough to trigger AQE skew splitting.
NO_SKEW_SPLIT_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("motorlake.session.MOST_TASK_ROWS", NUM_ROWS // 20)
    with settings(spark, NO_SKEW_SPLIT_CONF):
        yield


def test_upsert_uses_single_shuffle_with_bounded_partition_size(
    spark, warehouse, small_tasks, monkeypatch
):
    table = warehouse.gold("merged")
    calls = []
    original_by_range = tables._by_range

    def spy_by_range(df, keys, bounds, gather):
        calls.append((get_max_partition_share(df), gather))
        return original_by_range(df, keys, bounds, gather)

    monkeypatch.setattr(tables, "_by_range", spy_by_range)
    combine = partial(keyed_max, key="key", instead={"copies": F.sum("copies")})
    skewed_df = generate_skewed_df(spark).withColumn("copies", lit(1).cast("bigint"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        upsert_sink(table, "key", combine)(skewed_df, 0)
    [(max_partition_share, repartitioned)] = calls
    assert max_partition_share < 0.1 and not repartitioned
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        combine(skewed_df)
    )


def join_streams(warehouse, sink):
    join_keys = {"left": "key", "right": "id"}.items()
    inputs = [
        join.JoinInput(warehouse.bronze(side).stream(), key, warehouse.state(side))
        for side, key in join_keys
    ]
    join.run_stream_join(*inputs, sink)


def test_stream_join_balances_large_batches_and_emits_each_match_once(
    spark, warehouse, small_tasks, monkeypatch
):
    monkeypatch.setattr(join, "MOST_TASK_ROWS", NUM_ROWS // 20)
    left = warehouse.bronze("left")
    right = warehouse.bronze("right")
    joined_rows = []
    plans = []
    max_partition_shares = []

    def sink(joined_df, _):
        joined_rows.extend(collect_sorted_tuples(joined_df))
        plans.append(get_executed_plan(joined_df))
        max_partition_shares.append(get_max_partition_share(joined_df))

    for start, ids_df in (
        (0, spark.range(1, 2 * NUM_ROWS, 2)),
        (NUM_ROWS, spark.range(0, 2 * NUM_ROWS, 5)),
    ):
        left.append(generate_skewed_df(spark, start))
        right.append(ids_df.union(spark.range(2, 5)))
        join_streams(warehouse, sink)
    assert (
        max(max_partition_shares) < 0.1 and "Exchange hashpartitioning" not in plans[0]
    )
    assert sorted(joined_rows) == sorted(
        collect_sorted_tuples(left.read().join(right.read().toDF("key"), "key"))
    )


@pytest.mark.parametrize(
    ("words", "candidates"), [(1, NUM_ROWS), (joins.SIEVE_WORDS, NUM_ROWS // 100)]
)
def test_withdrawal_shuffles_only_prefiltered_rows_and_returns_exact_results(
    spark, small_tasks, monkeypatch, words, candidates
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(NUM_ROWS, numPartitions=4)
    keys_df = spark.range(0, NUM_ROWS, 100)
    updated_df = withdrawal._replace_rows_for_keys(
        df, keys_df, lambda affected_df: affected_df.filter("id % 200 = 0")
    )
    remaining_rows = collect_sorted_tuples(
        updated_df.withColumn("task", spark_partition_id())
    )
    assert sorted(key for key, _ in remaining_rows) == [
        key for key in range(NUM_ROWS) if key % 200 != 100
    ]
    assert (
        sum(partition_id < 4 for _, partition_id in remaining_rows)
        == NUM_ROWS - candidates
    )


def generate_skewed_claims(spark):
    """Return raw claims and matching raw policies, with a third of the claims referencing the same policy."""
    row_id = col("id")
    policy_id = when(row_id % 3 == 0, 1).otherwise(row_id)
    raw_claims = generate_raw_df(
        spark,
        "raw_claims",
        claimid=row_id.cast("string"),
        policyid=policy_id.cast("string"),
    )
    return raw_claims, generate_raw_df(spark, "raw_policies", policy_number=row_id)


def test_skewed_claims_join_balances_partitions_and_matches_duplicate_policies(
    spark, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "SLICE_ROWS", 200)
    raw_claims, raw_policies = generate_skewed_claims(spark)
    cleaned_df = claims.clean(
        raw_claims, raw_policies.union(raw_policies.filter("policy_number = 1"))
    )
    assert get_max_partition_share(cleaned_df) < 0.1
    expected = {
        claim_id: 2 if claim_id % 3 == 0 or claim_id == 1 else 1
        for claim_id in range(NUM_ROWS)
    }
    assert (
        dict(collect_sorted_tuples(cleaned_df.groupBy("claimid").count())) == expected
    )


def test_small_files_are_packed_into_few_partitions_in_untuned_session(
    spark, monkeypatch, tmp_path
):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    write_landing_files(
        tmp_path / "landing",
        {f"cars_{car_id}.csv": f"car_id\n{car_id}\n" for car_id in range(200)},
    )

    def record_partition_count(batch_df, _):
        partition_counts.append(batch_df.rdd.getNumPartitions())

    monkeypatch.setattr(
        ingest,
        "drain",
        lambda stream, checkpoint, _: drain(stream, checkpoint, record_partition_count),
    )
    original_conf = session.conf.getAll
    bronze.load_feed(
        Warehouse(session, str(tmp_path / "tables")),
        LandingZone(str(tmp_path / "landing")),
        CARS,
    )
    assert (
        0 < sum(partition_counts) <= max(4, spark.sparkContext.defaultParallelism)
        and session.conf.getAll == original_conf
    )


def test_stream_join_skips_state_rows_with_keys_absent_from_batch(
    spark, warehouse, monkeypatch
):
    left_input_counts, output_counts = [], []

    def count_and_join(left, right, **kwargs):
        left_input_counts.append(left.count())
        return joins.splittable_join(left, right, **kwargs)

    warehouse.bronze("left").append(spark.range(NUM_ROWS).toDF("key"))
    for ids_df in (spark.range(1), spark.range(0, NUM_ROWS, 100)):
        warehouse.bronze("right").append(ids_df)
        join_streams(
            warehouse, lambda batch_df, _: output_counts.append(batch_df.count())
        )
        monkeypatch.setattr(join, "splittable_join", count_and_join)
    assert (
        output_counts == [1, NUM_ROWS // 100]
        and sum(left_input_counts) == NUM_ROWS // 100
    )


def test_find_orphan_claims_avoids_sort(spark, small_tasks):
    raw_claims, raw_policies = generate_skewed_claims(spark)
    orphans_df = audits.find_orphan_claims(
        raw_claims, raw_policies.filter("policy_number != 2")
    )
    assert "Sort" not in get_executed_plan(orphans_df)
    assert collect_sorted_tuples(orphans_df, "claimid", "reason") == [("2", "unknown")]


def test_expectation_metrics_avoids_sort(spark, small_tasks):
    metrics_df = expectation_metrics(
        claims.conform(*generate_skewed_claims(spark)), claims.RULES.expectations
    )
    assert "Sort" not in get_executed_plan(metrics_df)
    assert set(collect_sorted_tuples(metrics_df, "checked_rows")) == {(NUM_ROWS,)}


def test_stream_static_claims_join_uses_shuffled_hash_join_without_sort(
    spark, warehouse, small_tasks
):
    (raw_claims, raw_policies), table = generate_skewed_claims(spark), warehouse.bronze(
        "claims"
    )
    table.append(raw_claims.limit(100))
    writer = claims.clean(table.stream(), raw_policies).writeStream.format("noop")
    query = (
        writer.option("checkpointLocation", table.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
