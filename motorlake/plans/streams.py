"""Backfills of the streaming jobs.

An extract is replayed in three increments, stopping the query after each. Warehouse tables are streamed as stored.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, lower

from motorlake.functions.columns import explode_rows
from motorlake.insurance import audits, cars, claims, customers
from motorlake.insurance.dimensions import DIM_CUSTOMERS
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, FEEDS, POLICIES, SALES
from motorlake.jobs import gold, monitoring, silver
from motorlake.jobs.backfill import Backfill, compute_period_boundaries
from motorlake.jobs.silver import CLEAN, ISSUES, QUARANTINE
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import union_all
from motorlake.plans.inputs import START_OF_2024, ExtractTables, open_tables

DELIVERIES = 3


def stream_quality_fanout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan the car stream out to its clean, quarantine and issue tables, and count rows per target and source file."""
    backfill = _create_backfill(
        spark, output, cars=open_tables(spark, data_dir).deliveries(CARS)
    )
    sinks = backfill.run(
        silver.check_feed,
        CARS,
        cars.RULES,
        backfill.streams["cars"],
        CLEAN,
        QUARANTINE,
        ISSUES,
    )
    targets = (
        lit("clean"),
        concat(lit("quarantine_"), lower("validation_action")),
        lit("issues"),
    )
    df = union_all(
        table.read().select(name.alias("target"), "file_path")
        for table, name in zip(sinks, targets)
    )
    return df.groupBy("target", "file_path").agg(count("*").alias("row_count"))


def stream_claims_policy_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the claim and policy streams, emitting each claim once its policy has arrived, however late."""
    tables = open_tables(spark, data_dir)
    backfill = _create_backfill(
        spark,
        output,
        claims=tables.deliveries(CLAIMS).select(
            "claimid", "policyid", "load_timestamp"
        ),
        policies=tables.deliveries(POLICIES).select(
            "policy_number", "policy_bind_date", "load_timestamp"
        ),
    )
    return backfill.run(
        monitoring.match_claims,
        backfill.streams["claims"],
        backfill.streams["policies"],
    ).read()


def stream_customer_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the customer stream into the customer dimension, tracking the source record count for each row."""
    backfill = _create_backfill(
        spark, output, customers=open_tables(spark, data_dir).deliveries(CUSTOMERS)
    )
    clean_customers = customers.clean(backfill.streams["customers"])
    return backfill.run(
        gold.maintain_tracked_dimension, DIM_CUSTOMERS, clean_customers
    ).read()


def stream_sales_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate listings in the sales stream, however far apart the duplicates arrive."""
    backfill = _create_backfill(
        spark, output, sales=open_tables(spark, data_dir).deliveries(SALES)
    )
    return (
        backfill.run(monitoring.deduplicate_listings, backfill.streams["sales"])
        .read()
        .drop("inserted_at")
    )


def stream_issue_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the five issue streams and maintain daily counts per rule."""
    tables = open_tables(spark, data_dir)
    backfill = _create_backfill(spark, output, **_issue_inputs(tables))
    issues = audits.union_issue_logs(
        audits.build_issue_logs(backfill.streams, tables.run_date)
    )
    return backfill.run(monitoring.count_issues, issues).read()


def stream_issues_capped(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    caps: Mapping[str, int] = audits.ISSUE_LIMITS,
) -> DataFrame:
    """Union the five issue streams, capping total claim and customer issues, and count the stored issues per table."""
    tables = open_tables(spark, data_dir)
    backfill = _create_backfill(spark, output, **_issue_inputs(tables))
    log = backfill.run(
        silver.combine_issues,
        audits.build_issue_logs(backfill.streams, tables.run_date),
        caps,
    ).read()
    table_names = [
        rule_set.table_name
        for rule_set in audits.get_rules_by_feed(tables.run_date).values()
    ]
    counts = [(lit(name), count_if(col("table_name") == name)) for name in table_names]
    return log.agg(explode_rows(counts, "table_name", "stored_count"))


def stream_claim_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    live_from: datetime = START_OF_2024,
) -> DataFrame:
    """Compute outlier thresholds from claims loaded before ``live_from``, and alert on each later HIGH claim."""
    tables = open_tables(spark, data_dir)
    raw_claims = tables.raw(CLAIMS)
    raw_policies = tables.raw(POLICIES)
    is_live = col("load_timestamp") >= live_from
    historical_claims = claims.clean(raw_claims.filter(~is_live), raw_policies)
    backfill = _create_backfill(
        spark, output, claims=tables.deliveries(CLAIMS).filter(is_live)
    )
    live_claims = claims.clean(
        backfill.streams["claims"], raw_policies, carry=("load_timestamp",)
    )
    return backfill.run(
        monitoring.raise_claim_alerts, live_claims, historical_claims
    ).read()


def _create_backfill(
    spark: SparkSession, output: str | None, **inputs: DataFrame
) -> Backfill:
    tables = [df for df in inputs.values() if not df.isStreaming]
    return Backfill(
        Warehouse.at(spark, output),
        inputs,
        compute_period_boundaries(tables, DELIVERIES) if tables else [],
    )


def _issue_inputs(tables: ExtractTables) -> dict[str, DataFrame]:
    """Return the five raw tables. Claims, by far the largest, is pruned to issue-rule and lineage columns."""
    rule_columns = [rule.column.lower() for rule in claims.RULES.issues]
    raw_dfs = {feed.name: tables.deliveries(feed) for feed in FEEDS}
    return raw_dfs | {
        CLAIMS.name: raw_dfs[CLAIMS.name].select(
            *rule_columns, "file_path", "load_timestamp"
        )
    }
