"""Query execution: column pruning, predicate pushdown, shuffles, and skew from a key holding a third of all rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from motorlake.insurance import audits, cars, claims, marts
from motorlake.insurance.dimensions import (
    DIM_CARS,
    DIM_CUSTOMERS,
    DIM_POLICY,
    FACT_CLAIMS,
)
from motorlake.insurance.feeds import CARS
from motorlake.jobs import silver
from motorlake.operators import quality
from motorlake.plans import catalog, cleaning
from motorlake.plans.inputs import open_tables
from motorlake.session import settings
from motorlake.sources.tables import Table
from motorlake.streaming.join import JoinInput, run_stream_join
from motorlake.streaming.sinks import deduplicating_sink
from tests.support import LOAD_TIMESTAMP, VALID_ROWS, get_executed_plan, get_input_files

# Simulate a cluster at test scale: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NUM_ROWS = 60_000


def get_query_plan(spark, data_dir, query_name):
    return get_executed_plan(catalog.discover_queries()[query_name](spark, data_dir))


def generate_raw_df(spark, table_name, **overrides):
    """Generate valid raw rows, overriding the given columns with expressions over the row number ``id``."""
    defaults = {
        **VALID_ROWS[table_name],
        "file_path": "a.csv",
        "load_timestamp": LOAD_TIMESTAMP,
    }
    columns = {column: lit(value) for column, value in defaults.items()} | overrides
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(columns).drop("id")


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_skewed_policy_customer_and_car_keys_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "motorlake.operators.history.MAX_EVENTS_PER_WINDOW", NUM_ROWS // 32
    )
    row_id = col("id")
    skewed_key = when(row_id % 3 == 0, 1).otherwise(row_id)
    raw_claims = generate_raw_df(
        spark,
        "raw_claims",
        claimid=row_id.cast("string"),
        policyid=skewed_key.cast("string"),
    )
    raw_policies = generate_raw_df(
        spark,
        "raw_policies",
        policy_number=row_id,
        customer_id=skewed_key,
        car_id=skewed_key,
    )
    raw_cars = generate_raw_df(
        spark, "raw_cars", car_id=skewed_key, km_driven=F.hash(row_id)
    )
    raw_customers = generate_raw_df(
        spark, "raw_customers", customer_id=row_id, hh_insurance=lit(0), car_loan=lit(0)
    )

    clean_claims_df = claims.clean(raw_claims, raw_policies)
    denormalized_df = marts.claims_star(
        FACT_CLAIMS.merge(clean_claims_df),
        DIM_POLICY.merge(raw_policies),
        DIM_CUSTOMERS.merge(raw_customers),
        DIM_CARS.merge(raw_cars),
    )
    with settings(spark, CLUSTER_CONF):
        naive_join_df = raw_cars.join(raw_cars.groupBy("car_id").count(), "car_id")
        assert get_max_partition_share(naive_join_df) > 0.3
        assert get_max_partition_share(clean_claims_df) < 0.1
        assert get_max_partition_share(denormalized_df) < 0.1
        assert get_max_partition_share(audits.find_duplicate_cars(raw_cars)) < 0.2
        assert (
            get_max_partition_share(marts.compute_repeat_claim_metrics(clean_claims_df))
            < 0.1
        )
        shared_car_policies_df = raw_policies.withColumn(
            "customer_id", xxhash64("policy_number")
        )
        assert (
            get_max_partition_share(
                marts.find_shared_car_groups(clean_claims_df, shared_car_policies_df)
            )
            < 0.3
        )


def get_max_file_share(table):
    row_counts = [
        pq.read_metadata(path).num_rows for path in get_input_files(table.read())
    ]
    return max(row_counts) / sum(row_counts)


def generate_skewed_df(spark, start=0):
    key = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    return spark.range(start, start + NUM_ROWS, numPartitions=16).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_stream_join_spreads_skewed_key_across_partitions_and_files(spark, warehouse):
    left = warehouse.bronze("left")
    right = warehouse.bronze("right")
    partition_shares = []
    left.append(generate_skewed_df(spark))
    right.append(spark.range(NUM_ROWS))
    with settings(spark, CLUSTER_CONF):
        run_stream_join(
            JoinInput(left.stream(), "key", warehouse.state("left")),
            JoinInput(right.stream(), "id", warehouse.state("right")),
            lambda joined_df, _: partition_shares.append(
                get_max_partition_share(joined_df)
            ),
        )
    assert (
        max(partition_shares) < 0.1
        and get_max_file_share(warehouse.state("left")) < 0.1
    )


def test_deduplicating_sink_spreads_skewed_key_across_partitions_and_files(
    spark, warehouse, monkeypatch
):
    table = warehouse.silver("distinct")
    partition_shares = []
    original_append = Table.append

    def measure_and_append(self, rows, *args, **kwargs):
        partition_shares.append(get_max_partition_share(rows))
        original_append(self, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "append", measure_and_append)
    with settings(spark, CLUSTER_CONF):
        for batch_id in range(2):
            deduplicating_sink(table, "key")(
                generate_skewed_df(spark, batch_id * NUM_ROWS // 2), batch_id
            )
    assert (
        table.read().count() == 1.5 * NUM_ROWS
        and max(partition_shares) < 0.1
        and get_max_file_share(table) < 0.1
    )


def test_claim_issue_stream_prunes_columns_and_pushes_down_filters(
    spark, small_data, monkeypatch
):
    plans, original_drain = [], silver.drain

    def explain_and_drain(stream, checkpoint, sink):
        writer = stream.writeStream.format("noop").option(
            "checkpointLocation", f"{checkpoint}-plan"
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))
        original_drain(stream, checkpoint, sink)

    monkeypatch.setattr(silver, "drain", explain_and_drain)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        cleaning.issues_claims(spark, small_data)
    [(pushed_filters, read_schema)] = re.findall(
        r"PushedFilters: (.*), ReadSchema: (\S+)", plans[0]
    )
    assert "EqualTo(claimid,NULL)" in pushed_filters and read_schema.count(":") == 7


def test_queries_preserve_session_config(spark, small_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    cleaning.issues_cars(session, small_data).count()
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("operator", [quality.quarantine, quality.issue_log])
def test_quality_rules_use_single_scan_without_shuffle(spark, small_data, operator):
    plan = get_executed_plan(
        operator(open_tables(spark, small_data).raw(CARS), cars.RULES)
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_report_prunes_columns_and_pushes_down_filters(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_query_plan(spark, small_data, "kpi_policy_portfolio")
    [read_schema] = re.findall(r"ReadSchema: (\S+)", plan)
    assert (
        "policy_annual_premium" in read_schema
        and "policy_state" not in read_schema
        and "file_path" not in read_schema
    )
    assert "LessThanOrEqual(policy_bind_date,2025-01-01)" in plan


@pytest.mark.parametrize(
    "name",
    ["rescued_values", "schema_drift_history", "model_reply_text", "chunk_documents"],
)
def test_parsing_and_scoring_avoid_python_udfs_and_cross_joins(spark, small_data, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_query_plan(spark, small_data, name),
    )


def test_claim_kpis_avoid_sort_aggregate(spark, small_data):
    assert "SortAggregate" not in get_query_plan(
        spark, small_data, "kpi_claims_performance"
    )


def test_exact_search_shuffles_only_top_k_per_partition(spark, small_data):
    downstream_plan, upstream_plan = get_query_plan(
        spark, small_data, "nearest_chunks"
    ).split("MapInArrow")
    assert downstream_plan.count("Exchange") == 1 and "Exchange" not in upstream_plan
