"""Data marts for analysts, built on the gold dimension and fact tables.

Fleet policies, fleet owners and placeholder car IDs can cause heavy data skew. Facts are therefore either
pre-aggregated by key before joining to a dimension, or joined in a way that allows hot keys to be split.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    months_between,
    percentile,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from motorlake.functions.columns import explode_rows
from motorlake.functions.conditions import flag
from motorlake.functions.dates import date_of_key
from motorlake.functions.money import percent
from motorlake.insurance.claims import claim_amount, is_rejected, payout
from motorlake.operators.components import connected_components
from motorlake.operators.history import event_history
from motorlake.operators.joins import splittable_join

REPEAT_CLAIM_WINDOW_DAYS = 30


def claims_star(
    claims: DataFrame, policies: DataFrame, customers: DataFrame, cars: DataFrame
) -> DataFrame:
    """Join each claim to its policy, customer and car. Policies are enriched first so claims are shuffled only once."""
    enriched_policies = policies.select(
        "policy_number", "policy_csl", "policy_annual_premium", "customer_id", "car_id"
    )
    enriched_policies = splittable_join(
        enriched_policies,
        customers.select("customer_id", "region", "job"),
        "customer_id",
        how="left",
    )
    enriched_policies = splittable_join(
        enriched_policies, cars.select("car_id", "model", "fuel"), "car_id", how="left"
    )
    amount = claim_amount().alias("claim_amount")
    facts = claims.select(
        "claimid",
        "policyid",
        "incident_date",
        "incident_severity",
        "claim_rejected",
        amount,
    )
    return splittable_join(
        facts, enriched_policies, "policyid", "policy_number", "left"
    )


def aggregate_claims_by_region(
    claims: DataFrame, policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate claim KPIs by customer region and month logged. Unmatched claims get the region Unknown."""
    policy_regions = splittable_join(policies, customers, "customer_id").select(
        "policy_number", "region"
    )
    rejected_count = count_if(is_rejected())
    return (
        splittable_join(claims, policy_regions, "policyid", "policy_number", "left")
        .fillna("Unknown", ["region"])
        .groupBy("region", trunc("claim_logged_on", "month").alias("logged_month"))
        .agg(
            count("*").alias("total_claims"),
            rejected_count.alias("rejected_claims"),
            percent(rejected_count, count("*")).alias("rejection_rate_pct"),
            avg("claim_processed_in_days").alias("avg_days_to_decision"),
            F.sum(payout()).alias("total_payout"),
        )
    )


def compute_loss_ratios(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the ratio of accepted claim amounts to premiums, by state and combined single limit."""
    total_premium = col("total_premium")
    return (
        _join_claim_totals(policies, claims.filter(~is_rejected()))
        .groupBy("policy_state", "policy_csl")
        .agg(
            count("*").alias("policy_count"),
            F.sum("policy_annual_premium").alias("total_premium"),
            _sum_or_zero("claims").alias("accepted_claims"),
            _sum_or_zero("amount").alias("accepted_amount"),
        )
        .withColumn(
            "loss_ratio",
            when(total_premium > 0, col("accepted_amount") / total_premium),
        )
    )


def compute_daily_backlog(claims: DataFrame) -> DataFrame:
    """Count logged, processed and open claims by incident state, for each day with activity.

    The open count is a running sum of daily totals, so each state's window partition has one row per day, not per claim.
    """
    logged_on = col("claim_logged_on")
    processed_on = col("claim_processed_on")
    backlog_delta = flag(processed_on.isNull() | (processed_on > logged_on))
    events = [
        (logged_on, lit(True), backlog_delta),
        (processed_on, lit(False), -backlog_delta),
    ]
    return (
        claims.select(
            "incident_state",
            explode_rows(events, "activity_date", "is_logging", "change"),
        )
        .filter("activity_date IS NOT NULL")
        .groupBy("incident_state", "activity_date")
        .agg(
            count_if("is_logging").alias("logged_count"),
            count_if(~col("is_logging")).alias("processed_count"),
            F.sum("change").alias("change"),
        )
        .withColumn(
            "open_count",
            F.sum("change").over(
                Window.partitionBy("incident_state").orderBy("activity_date")
            ),
        )
        .drop("change")
    )


def build_claim_development_triangle(claims: DataFrame) -> DataFrame:
    """Build the run-off triangle for reserving: decided claims by incident month and lag in calendar months.

    ``decided_share`` is the cumulative share of the month's claims decided by that lag. Its denominator includes open claims.
    """
    incident_month = trunc("incident_date", "month")
    lag_months = months_between(
        trunc("claim_processed_on", "month"), incident_month
    ).cast("int")
    month_window = Window.partitionBy("incident_month")
    cumulative_window = month_window.orderBy(asc_nulls_last("months_later"))
    return (
        claims.groupBy(
            incident_month.alias("incident_month"), lag_months.alias("months_later")
        )
        .agg(
            count("*").alias("decided_claims"),
            _sum_or_zero(when(~is_rejected(), claim_amount())).alias("accepted_amount"),
        )
        .withColumn(
            "cumulative_amount", F.sum("accepted_amount").over(cumulative_window)
        )
        .withColumn(
            "decided_share",
            F.sum("decided_claims").over(cumulative_window)
            / F.sum("decided_claims").over(month_window),
        )
        .filter("months_later IS NOT NULL")
    )


def compute_repeat_claim_metrics(claims: DataFrame) -> DataFrame:
    """Compute each claim's sequence number within its policy, gap since the previous claim and prior 30-day totals."""
    events = claims.select("claimid", "policyid", "incident_date", claim_amount())
    history = event_history(
        events.toDF("event_id", "owner", "day", "amount"), REPEAT_CLAIM_WINDOW_DAYS
    )
    return history.drop("amount").withColumnsRenamed(
        {
            "event_id": "claimid",
            "owner": "policyid",
            "day": "incident_date",
            "event_no": "claim_no",
            "prior_events": f"prior_claims_{REPEAT_CLAIM_WINDOW_DAYS}d",
            "prior_amount": f"prior_amount_{REPEAT_CLAIM_WINDOW_DAYS}d",
        }
    )


def build_customer_overview(
    claims: DataFrame, policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per customer with policy, car, premium and claim totals."""
    agg_exprs = {
        "policy_count": count("*"),
        "car_count": count_distinct("car_id"),
        "total_premium": F.sum("policy_annual_premium"),
        "claim_count": F.sum("claims"),
        "rejected_count": F.sum("rejected"),
        "claimed_amount": F.sum("amount"),
    }
    customer_totals = (
        _join_claim_totals(policies, claims)
        .groupBy("customer_id")
        .agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            F.max("latest").alias("last_incident_date"),
        )
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "region",
        *(zeroifnull(name).alias(name) for name in agg_exprs),
        "last_incident_date",
    )


def aggregate_sales_by_model(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Compute sell-through rate, average price and median days to sell, by car model and region.

    Grouping sets aggregate each group by listing and by days to sell in a single pass. The exact median is computed
    from the per-day frequencies, whose cardinality is bounded by the date range.
    """
    group_cols = ["model", "region"]
    is_sold = col("is_sold")
    sale_price = when(
        is_sold & (col("net_selling_price") > 0), col("net_selling_price")
    )
    totals = (
        splittable_join(sales, cars.select("car_id", "model"), "car_id", how="left")
        .withColumn(
            "days", when(is_sold & (col("days_to_sell") >= 0), col("days_to_sell"))
        )
        .groupingSets(
            [[*group_cols, "sales_id"], [*group_cols, "days"]],
            *group_cols,
            "sales_id",
            "days",
        )
        .agg(
            count_if(is_sold).alias("sold_rows"),
            F.sum(sale_price).alias("takings"),
            count(sale_price).alias("prices"),
        )
    )

    def get_listing_total(col_name: str) -> Column:
        return when(isnotnull("sales_id"), col(col_name))

    sold_count = count_if(get_listing_total("sold_rows") > 0)
    return totals.groupBy(*group_cols).agg(
        count("sales_id").alias("listing_count"),
        sold_count.alias("sold_count"),
        (sold_count / count("sales_id")).alias("sell_through"),
        try_divide(
            F.sum(get_listing_total("takings")), F.sum(get_listing_total("prices"))
        ).alias("avg_price"),
        percentile("days", 0.5, col("sold_rows")).alias("median_days_to_sell"),
    )


def find_unsold_listings(
    sales: DataFrame, cars: DataFrame, run_date: date
) -> DataFrame:
    """Return deduplicated listings that have no row marked as sold, with days listed as of ``run_date``."""
    listings = sales.groupBy("sales_id").agg(
        F.max("is_sold").alias("sold"),
        F.max("car_id").alias("car_id"),
        F.max("region").alias("region"),
        F.max("original_selling_price").alias("asking_price"),
        date_of_key(F.min("ad_placed_date_key")).alias("listed_on"),
    )
    unsold_df = splittable_join(
        listings.filter("NOT sold"),
        cars.select("car_id", "model"),
        "car_id",
        how="left",
    )
    days_listed = datediff(lit(run_date), "listed_on").alias("days_listed")
    return unsold_df.select(
        "sales_id",
        "car_id",
        "model",
        "region",
        "asking_price",
        "listed_on",
        days_listed,
    )


def find_shared_car_groups(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Group customers who insured the same cars into connected components, and attach each group's totals.

    Each policyholder is linked only to the car's lowest customer ID, so a car with n policyholders yields n - 1 edges.
    """
    customer_id_bounds = policies.groupBy("car_id").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    edges = splittable_join(
        policies, customer_id_bounds.filter("first < last"), "car_id"
    ).select("customer_id", "first")
    members = connected_components(edges).toDF("customer_id", "group_id")
    group_totals = (
        _join_claim_totals(splittable_join(policies, members, "customer_id"), claims)
        .groupBy("group_id")
        .agg(
            count_distinct("customer_id").alias("group_size"),
            count("*").alias("group_policies"),
            _sum_or_zero("claims").alias("group_claims"),
        )
    )
    return splittable_join(members, group_totals, "group_id")


def _join_claim_totals(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join claim totals to policies, null if no claims. Both sides have one row per policy, so there is no skew."""
    claim_totals = claims.groupBy(col("policyid").alias("policy_number")).agg(
        count("*").alias("claims"),
        count_if(is_rejected()).alias("rejected"),
        F.sum(claim_amount()).alias("amount"),
        F.max("incident_date").alias("latest"),
    )
    return policies.join(claim_totals, "policy_number", "left")


def _sum_or_zero(column: str | Column) -> Column:
    return zeroifnull(F.sum(column))
