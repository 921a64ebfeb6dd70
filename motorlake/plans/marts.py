"""Analytical reports built on the dimension and fact tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motorlake.insurance import marts, prices
from motorlake.insurance.dimensions import (
    DIM_CARS,
    DIM_CUSTOMERS,
    DIM_POLICY,
    FACT_CLAIMS,
    Dimension,
)
from motorlake.jobs import learning
from motorlake.jobs.warehouse import Warehouse
from motorlake.plans.inputs import MIDDLE_OF_2024, open_tables


def claims_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize claims into one wide table with their policy, customer and car attributes."""
    return marts.claims_star(
        *_read_gold_tables(
            spark, data_dir, FACT_CLAIMS, DIM_POLICY, DIM_CUSTOMERS, DIM_CARS
        )
    )


def claims_performance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim KPIs by customer region and month."""
    return marts.aggregate_claims_by_region(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS, DIM_POLICY, DIM_CUSTOMERS)
    )


def loss_ratio_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of accepted claim amounts to premiums, by state and coverage limit."""
    return marts.compute_loss_ratios(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS, DIM_POLICY)
    )


def claim_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged, processed and open claims by incident state and day."""
    return marts.compute_daily_backlog(*_read_gold_tables(spark, data_dir, FACT_CLAIMS))


def claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the claim development triangle for reserving: decisions and payments by incident month and lag."""
    return marts.build_claim_development_triangle(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS)
    )


def repeat_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, compute metrics on recent prior claims against the same policy."""
    return marts.compute_repeat_claim_metrics(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS)
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize policies, cars, premiums and claims in one row per customer."""
    return marts.build_customer_overview(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS, DIM_POLICY, DIM_CUSTOMERS)
    )


def shared_car_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers who insured the same cars, as leads on organised fraud."""
    return marts.find_shared_car_groups(
        *_read_gold_tables(spark, data_dir, FACT_CLAIMS, DIM_POLICY)
    )


def sales_by_model_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sell-through rate, days to sell and selling price by car model and region."""
    tables = open_tables(spark, data_dir)
    return marts.aggregate_sales_by_model(tables.fact_sales(), tables.gold(DIM_CARS))


def unsold_listing_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsold listings with their age in days as of the run date."""
    tables = open_tables(spark, data_dir)
    return marts.find_unsold_listings(
        tables.fact_sales(), tables.gold(DIM_CARS), tables.run_date
    )


def listing_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sold_before: date = MIDDLE_OF_2024.date(),
) -> DataFrame:
    """Train and save a price model on sales before ``sold_before``, then predict prices for all other listings."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    listings = tables.fact_sales()
    cars = tables.reusable(tables.gold(DIM_CARS))
    is_past_sale = prices.is_past_sale(sold_before)
    learning.train_price_model(warehouse, listings.filter(is_past_sale), cars)
    predictions = learning.score_prices(
        warehouse, prices.select_listings_to_price(listings, is_past_sale), cars
    )
    return predictions.select("sales_id", "listed_price", "predicted_price")


def _read_gold_tables(
    spark: SparkSession, data_dir: str, *wanted: Dimension
) -> list[DataFrame]:
    return list(map(open_tables(spark, data_dir).gold, wanted))
