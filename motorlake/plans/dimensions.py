"""Gold dimension and fact queries. Those that maintain a table clean and merge only new raw rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motorlake.insurance import audits, cars, customers, policies, sales
from motorlake.insurance.dimensions import DIM_CARS, DIM_CUSTOMERS, DIM_POLICY
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, FEEDS, POLICIES, SALES
from motorlake.jobs import gold
from motorlake.jobs.refresh import refresh_gold, refresh_silver
from motorlake.jobs.warehouse import Warehouse
from motorlake.jobs.withdrawal import withdraw
from motorlake.plans.inputs import MIDDLE_OF_2024, open_tables


def dim_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per customer, merged from all of that customer's clean records."""
    clean_df = customers.clean(open_tables(spark, data_dir).stream(CUSTOMERS))
    return gold.maintain_dimension(
        Warehouse.at(spark, output), DIM_CUSTOMERS, clean_df
    ).read()


def dim_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per car, merged from all of its clean records."""
    clean_df = cars.clean(open_tables(spark, data_dir).stream(CARS))
    return gold.maintain_dimension(
        Warehouse.at(spark, output), DIM_CARS, clean_df
    ).read()


def dim_policy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per policy, merged from all of its clean records."""
    tables = open_tables(spark, data_dir)
    clean_df = policies.clean(tables.stream(POLICIES), tables.run_date)
    return gold.maintain_dimension(
        Warehouse.at(spark, output), DIM_POLICY, clean_df
    ).read()


def fact_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per claim, merging duplicates caused by resent claims and repeated policy records."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    return gold.maintain_fact_claims(
        warehouse, tables.stream(CLAIMS), tables.stream(POLICIES)
    ).read()


def fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated clean listings with date keys, sold status and days to sell."""
    clean_df = sales.clean(open_tables(spark, data_dir).stream(SALES))
    return (
        gold.maintain_fact_sales(Warehouse.at(spark, output), clean_df)
        .read()
        .drop(gold.INSERT_TIMESTAMP_COLUMN)
    )


def merge_policy_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivered_from: datetime = MIDDLE_OF_2024,
) -> DataFrame:
    """Write the policy dimension as of ``delivered_from``, upsert the rows loaded since, and return the changes."""
    clean_df = open_tables(spark, data_dir).silver(POLICIES)
    warehouse = Warehouse.at(spark, output)
    is_incremental = col("load_timestamp") >= delivered_from
    gold.merge_dimension_batch(warehouse, DIM_POLICY, clean_df.filter(~is_incremental))
    return gold.merge_dimension_batch(
        warehouse, DIM_POLICY, clean_df.filter(is_incremental)
    )


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Write the clean and gold tables, roll back rows from bad source files, and return every changed gold key.

    ``files`` lists the files to roll back, with ``entity`` and ``file_path`` columns. It defaults to the files whose
    drop ratio is more than twice that of their feed.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    refresh_silver(
        warehouse,
        {feed.name: tables.stream(feed) for feed in FEEDS},
        tables.run_date,
        audits=(),
    )
    refresh_gold(warehouse)
    if files is None:
        files = audits.find_bad_files(
            audits.build_file_scorecard(tables.all_raw(), tables.run_date)
        )
    return withdraw(warehouse, files)


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each policy at daily grain, with each version's validity period."""
    return DIM_POLICY.history(open_tables(spark, data_dir).silver(POLICIES))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the date keys in the sales fact table."""
    return sales.build_date_dimension(
        sales.compute_sale_measures(open_tables(spark, data_dir).silver(SALES))
    )
