"""KPI queries, with model-generated KPI summaries and explanations of data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motorlake.functions.json_text import reply_text
from motorlake.insurance import audits, kpis
from motorlake.insurance.dimensions import DIM_CUSTOMERS, DIM_POLICY, FACT_CLAIMS
from motorlake.jobs import gold
from motorlake.jobs.warehouse import Warehouse
from motorlake.models import EchoModel, TextModel
from motorlake.plans.inputs import open_tables


def kpi_policy_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy count, average premium and total premium."""
    return kpis.compute_policy_metrics(open_tables(spark, data_dir).gold(DIM_POLICY))


def kpi_claims_performance(
    spark: SparkSession, data_dir: str, rejected_value: str = "Y"
) -> DataFrame:
    """Return the claim count, rejection rate, average processing time and total payout."""
    return kpis.compute_claim_metrics(
        open_tables(spark, data_dir).gold(FACT_CLAIMS), rejected_value=rejected_value
    )


def kpi_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, average balance and default rate."""
    return kpis.compute_customer_metrics(
        open_tables(spark, data_dir).gold(DIM_CUSTOMERS)
    )


def business_insights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: TextModel = EchoModel(),
) -> DataFrame:
    """Publish the ten KPIs, each with a JSON payload and an executive summary."""
    gold_dfs = map(
        open_tables(spark, data_dir).gold, (DIM_POLICY, FACT_CLAIMS, DIM_CUSTOMERS)
    )
    insights_table = gold.publish_insights(
        Warehouse.at(spark, output), *gold_dfs, model
    )
    return insights_table.read().drop("generation_error", "generation_timestamp")


def issue_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: TextModel = EchoModel(),
) -> DataFrame:
    """Generate a non-technical explanation for each data quality issue, skipping those already explained."""
    warehouse = Warehouse.at(spark, output)
    issue_streams = open_tables(spark, data_dir).issue_streams(
        warehouse, gold.get_issue_batch_bytes(spark)
    )
    explanations_df = gold.explain_new_issues(
        warehouse, audits.union_issue_logs(issue_streams), model
    )
    return explanations_df.drop("issue_id", "generation_error", "generated_timestamp")


def model_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text from stored model replies, which may be plain text or JSON."""
    replies_df = open_tables(spark, data_dir).table("model_replies")
    return replies_df.select("reply_id", reply_text(col("reply")).alias("reply_text"))
