"""Ingestion and pre-load profiling queries over ``landing_files``, an archive of the landing zone."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when

from motorlake.functions.columns import lookup_value
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, FEEDS, POLICIES, SALES
from motorlake.jobs.bronze import (
    get_inferred_field_types,
    load_and_type_feed,
    load_feed,
)
from motorlake.jobs.refresh import refresh, get_row_counts
from motorlake.jobs.warehouse import Warehouse
from motorlake.models import EchoModel, TextModel
from motorlake.operators.quality import union_all
from motorlake.plans.inputs import MIDDLE_OF_2024, open_tables
from motorlake.session import run_concurrently
from motorlake.sources import profile
from motorlake.sources.landing import Feed, LandingZone, restore_files, route_files
from motorlake.sources.records import build_drift_view, extract_new_field_values


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: TextModel = EchoModel(),
    second_drop_from: datetime = MIDDLE_OF_2024,
) -> DataFrame:
    """Rebuild all bronze, silver and gold tables from the archive in two batches and return row counts after each.

    All streams stop after the first batch, so the second refresh relies only on persisted state. Row counts are saved
    when a batch completes, and a rerun with the same ``output`` skips completed batches.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    is_second_batch = col("modified_at") >= second_drop_from
    count_dfs = []
    for batch_filter, count_column in (
        (~is_second_batch, "rows_after_first"),
        (is_second_batch, "rows_after_second"),
    ):
        counts_table = warehouse.state(count_column)
        if not counts_table.exists():
            refresh(
                warehouse,
                _restore_landing_zone(
                    tables.table("landing_files").filter(batch_filter), warehouse
                ),
                model,
                tables.run_date,
            )
            counts_table.replace(
                get_row_counts(warehouse).withColumnRenamed("row_count", count_column)
            )
        count_dfs.append(counts_table.read())
    return count_dfs[0].join(count_dfs[1], ["dataset", "layer"])


def ingest_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the customer CSV files into bronze. Header aliases remain separate columns until silver."""
    return _ingest(spark, data_dir, output, CUSTOMERS)


def ingest_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the car CSV files into bronze."""
    return _ingest(spark, data_dir, output, CARS)


def ingest_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the policy CSV files into bronze."""
    return _ingest(spark, data_dir, output, POLICIES)


def ingest_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the listing CSV files into bronze, dropping blank rows."""
    return _ingest(spark, data_dir, output, SALES)


def ingest_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON claim files into bronze. Every column is a string, so there are no type mismatches."""
    return _ingest(spark, data_dir, output, CLAIMS).drop("misfits")


def typed_new_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all feeds and return the values of each undeclared field, cast to the type inferred from all its values."""
    warehouse = Warehouse.at(spark, output)
    landing = _restore_landing_zone(_read_landing_archive(spark, data_dir), warehouse)
    type_col = col("inferred_type")

    def load_new_field_values(feed: Feed) -> DataFrame:
        values_df = extract_new_field_values(
            load_and_type_feed(warehouse, landing, feed).read(), feed
        )
        inferred_type = lookup_value(
            get_inferred_field_types(warehouse, feed), col("field")
        )
        return values_df.select(
            lit(feed.keyword).alias("feed"), "*", inferred_type.alias("inferred_type")
        )

    typed_columns = {
        f"{name}_value": when(type_col == name, col("raw_value").cast(name))
        for name in profile.CANDIDATE_TYPES
    }
    return union_all(
        run_concurrently(
            spark, [partial(load_new_field_values, feed) for feed in FEEDS]
        )
    ).withColumns(typed_columns)


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feeds each file is routed to, including files that match no feed."""
    routed_df = route_files(_read_landing_archive(spark, data_dir), FEEDS)
    size_bytes = octet_length("content").cast("bigint")
    return routed_df.select(
        "file_path", "feed", size_bytes.alias("size_bytes"), "modified_at"
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every CSV column from all its values, with match counts for each candidate type."""
    return profile.infer_types(_read_landing_archive(spark, data_dir), FEEDS)


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each field first appeared in its feed and how many files are missing it."""
    return profile.drift_history(_read_landing_archive(spark, data_dir), FEEDS)


def rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV values that do not match their column type, by file and line, so the data provider can fix them."""
    return profile.find_rescued_values(_read_landing_archive(spark, data_dir), FEEDS)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a new name, causing their records to be loaded twice."""
    return profile.find_duplicate_files(_read_landing_archive(spark, data_dir), FEEDS)


def _read_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).table("landing_files")


def _restore_landing_zone(archive_df: DataFrame, warehouse: Warehouse) -> LandingZone:
    return restore_files(archive_df, f"{warehouse.root}/landing")


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse.at(spark, output)
    landing = _restore_landing_zone(
        _read_landing_archive(spark, data_dir).filter(feed.picks_up(col("file_path"))),
        warehouse,
    )
    return build_drift_view(load_feed(warehouse, landing, feed).read(), feed)
