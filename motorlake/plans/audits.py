"""Data quality reports for the source feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motorlake.insurance import audits, claims, customers
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, POLICIES, SALES
from motorlake.jobs import silver
from motorlake.jobs.backfill import Backfill
from motorlake.jobs.refresh import refresh_silver
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import expectation_metrics
from motorlake.plans.inputs import MIDDLE_OF_2024, START_OF_2024, open_tables
from motorlake.sources.landing import Feed


def expectations_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conformed customer rows that fail each expectation."""
    conformed_df = customers.conform(open_tables(spark, data_dir).raw(CUSTOMERS))
    return expectation_metrics(conformed_df, customers.RULES.expectations)


def expectations_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the car rows that fail each expectation."""
    return _raw_expectation_metrics(spark, data_dir, CARS)


def expectations_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the policy rows that fail each expectation."""
    return _raw_expectation_metrics(spark, data_dir, POLICIES)


def expectations_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing rows that fail each expectation."""
    return _raw_expectation_metrics(spark, data_dir, SALES)


def expectations_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined claim-policy rows that fail each expectation."""
    tables = open_tables(spark, data_dir)
    return expectation_metrics(
        claims.conform(tables.raw(CLAIMS), tables.raw(POLICIES)),
        claims.RULES.expectations,
    )


def expectation_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[datetime] = (START_OF_2024, MIDDLE_OF_2024),
) -> DataFrame:
    """Backfill silver in batches by load time and return each rule's failure rate trend from the recorded metrics."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    backfill = Backfill(warehouse, tables.all_raw(), cut_offs)
    for batch_index in range(
        silver.count_recorded_refreshes(warehouse), backfill.deliveries
    ):
        backfill.release(batch_index)
        refresh_silver(warehouse, backfill.streams, tables.run_date, audits=())
        silver.record_expectations(warehouse)
    return audits.compute_expectation_trend(
        warehouse.gold("expectation_history").read()
    )


def issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of rows and the number of files affected by each issue rule."""
    tables = open_tables(spark, data_dir)
    return audits.compute_issue_rates(tables.all_raw(), tables.run_date)


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantine and issue counts per source file, to trace bad data to its producer."""
    tables = open_tables(spark, data_dir)
    return audits.build_file_scorecard(tables.all_raw(), tables.run_date)


def quality_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by destination: silver, quarantine, the issue log, or none of them."""
    tables = open_tables(spark, data_dir)
    return audits.reconcile_row_counts(tables.all_raw(), tables.run_date)


def orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies that reference a car or customer missing from the raw data."""
    tables = open_tables(spark, data_dir)
    return audits.find_orphan_policies(
        tables.raw(POLICIES), tables.raw(CARS), tables.raw(CUSTOMERS)
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims excluded from silver because they have no matching policy."""
    tables = open_tables(spark, data_dir)
    return audits.find_orphan_claims(tables.raw(CLAIMS), tables.raw(POLICIES))


def duplicate_car_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw car rows with a duplicate ID."""
    return audits.find_duplicate_cars(open_tables(spark, data_dir).raw(CARS))


def blended_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows that were merged from conflicting source records and match none of them."""
    tables = open_tables(spark, data_dir)
    return audits.find_blended_rows(
        {feed.name: tables.silver(feed) for feed in (CUSTOMERS, CARS, POLICIES)}
    )


def _raw_expectation_metrics(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return expectation_metrics(tables.raw(feed), tables.rules(feed).expectations)
