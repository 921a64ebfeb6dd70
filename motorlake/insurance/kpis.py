"""The ten business KPIs, computed with a single aggregation over each of three gold tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, to_json

from motorlake.functions.columns import explode_rows
from motorlake.functions.money import money_mean, money_sum, percent
from motorlake.insurance.claims import payout
from motorlake.operators.quality import union_all


@dataclass(frozen=True)
class Kpi:
    """A KPI definition. ``payload`` lists its metric columns, result first; ``angle`` is the focus of its summary."""

    title: str
    payload: Sequence[str]
    description: str
    angle: str


POLICY_KPIS = (
    Kpi(
        "Total Active Policies",
        ["total_policies"],
        "Number of valid policies",
        "the size of the book",
    ),
    Kpi(
        "Average Annual Premium",
        ["avg_premium", "policy_count"],
        "Mean yearly premium per policy",
        "pricing",
    ),
    Kpi(
        "Total Premium Revenue",
        ["total_premium_revenue", "policy_count"],
        "Yearly premiums of all valid policies, added up",
        "the income that is there to meet claims",
    ),
)
CLAIM_KPIS = (
    Kpi(
        "Total Claims Filed",
        ["total_claims"],
        "Number of distinct valid claims",
        "the claims team's workload",
    ),
    Kpi(
        "Claim Rejection Rate",
        ["rejection_rate_pct", "rejected_claims", "total_claims"],
        "Rejected claims per hundred claims",
        "customers' trust and the handling of claims",
    ),
    Kpi(
        "Average Claim Processing Time",
        ["avg_processing_days", "claims_processed"],
        "Mean days to process a claim, net of twice the delay in reporting it",
        "the speed of service",
    ),
    Kpi(
        "Total Claim Payout Amount",
        ["total_payout", "claim_count"],
        "Injury, property and vehicle amounts of the claims that state all three, rejected or not",
        "reserves and profit",
    ),
)
CUSTOMER_KPIS = (
    Kpi(
        "Total Active Customers",
        ["total_customers"],
        "Number of valid customers",
        "the reach of the business",
    ),
    Kpi(
        "Average Customer Balance",
        ["avg_balance", "customer_count"],
        "Mean account balance per customer",
        "how well off the customers are",
    ),
    Kpi(
        "Customer Default Rate",
        ["default_rate_pct", "customers_in_default", "total_customers"],
        "Customers in default per hundred customers",
        "the risk of unpaid premiums",
    ),
)


def compute_policy_metrics(dim_policy: DataFrame) -> DataFrame:
    """Return a single row with the portfolio's policy count, average premium and total premium."""
    policy_count = count("*")
    premium = col("policy_annual_premium")
    return dim_policy.agg(
        policy_count.alias("total_policies"),
        money_mean(premium).alias("avg_premium"),
        money_sum(premium).alias("total_premium_revenue"),
        policy_count.alias("policy_count"),
    )


def compute_claim_metrics(
    fact_claims: DataFrame,
    processing_days_col: str = "days_to_process_claim",
    rejected_value: str = "Y",
) -> DataFrame:
    """Return a single row with claim volume, rejections, processing time and payout.

    Set ``processing_days_col`` to ``claim_processed_in_days`` for the unadjusted time from logging to processing.
    ``rejected_value`` is the ``claim_rejected`` value that counts as a rejection.
    """
    claim_count = count("*")
    rejected_count = count_if(col("claim_rejected") == rejected_value)
    return fact_claims.agg(
        claim_count.alias("total_claims"),
        rejected_count.alias("rejected_claims"),
        F.round(percent(rejected_count, claim_count), 2).alias("rejection_rate_pct"),
        count(processing_days_col).alias("claims_processed"),
        F.round(avg(processing_days_col), 2).alias("avg_processing_days"),
        money_sum(payout()).alias("total_payout"),
        claim_count.alias("claim_count"),
    )


def compute_customer_metrics(dim_customers: DataFrame) -> DataFrame:
    """Return a single row with customer count, average balance and defaults. ``default_flag`` is summed unvalidated."""
    customer_count = count("*")
    default_count = F.sum("default_flag")
    return dim_customers.agg(
        customer_count.alias("total_customers"),
        money_mean(col("balance")).alias("avg_balance"),
        customer_count.alias("customer_count"),
        default_count.alias("customers_in_default"),
        F.round(percent(default_count, customer_count), 2).alias("default_rate_pct"),
    )


def build_kpi_table(
    dim_policy: DataFrame, fact_claims: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Return one row per KPI with its domain, title, result, JSON payload, description and summary focus."""
    domains = (
        ("Policy Portfolio", compute_policy_metrics(dim_policy), POLICY_KPIS),
        ("Claims Performance", compute_claim_metrics(fact_claims), CLAIM_KPIS),
        ("Customer Profile", compute_customer_metrics(dim_customers), CUSTOMER_KPIS),
    )
    columns = ("summary_title", "kpi_result", "kpi_data_json", "description", "angle")
    return union_all(
        metrics_df.select(
            lit(domain).alias("domain_name"),
            explode_rows(map(_build_kpi_row, kpis), *columns),
        )
        for domain, metrics_df, kpis in domains
    )


def _build_kpi_row(kpi: Kpi) -> tuple[Column, ...]:
    description = lit(kpi.description)
    payload = to_json(
        struct(*kpi.payload, description.alias("description")),
        {"ignoreNullFields": "false"},
    )
    return (
        lit(kpi.title),
        col(kpi.payload[0]).cast("double"),
        payload,
        description,
        lit(kpi.angle),
    )
