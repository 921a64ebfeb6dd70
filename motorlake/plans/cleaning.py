"""Silver layer queries: clean tables, quarantine tables and issue logs. Persisted tables are loaded incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from motorlake.insurance import audits, claims
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, POLICIES, SALES
from motorlake.jobs import silver
from motorlake.jobs.silver import CLEAN, ISSUES, QUARANTINE
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import quarantine
from motorlake.plans.inputs import open_tables
from motorlake.sources.landing import Feed

# Persisted but dropped from query results: these columns vary between runs or repeat static rule text on every row.
STORED_ONLY = ("quarantine_timestamp", "issue_id", "business_context", "suggested_fix")


def clean_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid customers, with header variants merged, region names expanded and swapped fields corrected."""
    return _run_quality_check(spark, data_dir, output, CUSTOMERS, CLEAN)


def clean_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cars with an ID, a name, a positive odometer reading and a known fuel type."""
    return _run_quality_check(spark, data_dir, output, CARS, CLEAN)


def clean_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return policies bound on or before the run date that have a number, limit, premium, car ID and customer ID."""
    return _run_quality_check(spark, data_dir, output, POLICIES, CLEAN)


def clean_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return listings with an ID, a car ID and a valid region."""
    return _run_quality_check(spark, data_dir, output, SALES, CLEAN)


def clean_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid claims with typed columns, fraud flags and dates derived from their policy.

    A claim stays pending until its policy arrives.
    """
    tables = open_tables(spark, data_dir)
    output_table = silver.clean_claims(
        Warehouse.at(spark, output), tables.stream(CLAIMS), tables.stream(POLICIES)
    )
    return output_table.read().select(*claims.SILVER_COLUMNS)


def claim_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fraud flags for every raw claim, including claims excluded from silver."""
    return claims.compute_fraud_flags(open_tables(spark, data_dir).raw(CLAIMS))


def quarantine_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw customers with an invalid ID, region, state or balance (DROP), or suspect personal details (WARN)."""
    return _run_quality_check(spark, data_dir, output, CUSTOMERS, QUARANTINE)


def quarantine_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw cars with an invalid ID, name or fuel type (DROP), or suspect technical specs (WARN)."""
    return _run_quality_check(spark, data_dir, output, CARS, QUARANTINE)


def quarantine_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw policies with an invalid ID, bind date or premium (DROP), or suspect coverage or state (WARN)."""
    return _run_quality_check(spark, data_dir, output, POLICIES, QUARANTINE)


def quarantine_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw listings with an invalid ID, price or region (DROP), or that are unsold or look suspect (WARN)."""
    return _run_quality_check(spark, data_dir, output, SALES, QUARANTINE)


def quarantine_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw claims with a missing ID or date, or an invalid rejection flag (DROP)."""
    return _run_quality_check(spark, data_dir, output, CLAIMS, QUARANTINE)


def quarantine_claims_with_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that would be quarantined if the WARN rules for categories and counts also applied."""
    return quarantine(
        open_tables(spark, data_dir).raw(CLAIMS), claims.RULES_WITH_WARNINGS
    ).drop(*STORED_ONLY)


def issues_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one issue per raw customer and failed check on ID, region, state or balance."""
    return _run_quality_check(spark, data_dir, output, CUSTOMERS, ISSUES)


def issues_cars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one issue per raw car and failed check on ID, name, odometer reading or fuel type."""
    return _run_quality_check(spark, data_dir, output, CARS, ISSUES)


def issues_policies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one issue per raw policy and failed check on policy number, bind date, premium or limit."""
    return _run_quality_check(spark, data_dir, output, POLICIES, ISSUES)


def issues_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one issue per raw listing and failed check on ID, price, region or car ID."""
    return _run_quality_check(spark, data_dir, output, SALES, ISSUES)


def issues_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one issue per raw claim and failed check on IDs, dates or rejection flag."""
    return _run_quality_check(spark, data_dir, output, CLAIMS, ISSUES)


def issues_combined(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the issue logs of all five feeds. The persisted log keeps the original issue IDs."""
    warehouse = Warehouse.at(spark, output)
    issue_streams = open_tables(spark, data_dir).issue_streams(warehouse)
    return silver.combine_issues(warehouse, issue_streams).read().drop(*STORED_ONLY)


def issues_capped(
    spark: SparkSession, data_dir: str, caps: Mapping[str, int] = audits.ISSUE_LIMITS
) -> DataFrame:
    """Return the combined issue log with only the earliest claim and customer issues, to limit LLM input size."""
    tables = open_tables(spark, data_dir)
    return audits.union_issue_logs(
        audits.build_issue_logs(tables.all_raw(), tables.run_date), caps
    ).drop(*STORED_ONLY)


def _run_quality_check(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed, kind: str
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    [output_table] = silver.check_feed(
        Warehouse.at(spark, output), feed, tables.rules(feed), tables.stream(feed), kind
    )
    return output_table.read().drop(*STORED_ONLY)
