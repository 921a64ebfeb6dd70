"""Data quality reports across all feeds. ``raw_by_feed`` maps each feed name to its bronze DataFrame."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lag,
    lit,
    try_divide,
    when,
)

from motorlake.functions.conditions import holds
from motorlake.functions.dates import utc_date
from motorlake.insurance import cars, claims, customers, policies, sales
from motorlake.insurance.dimensions import DIM_CARS, DIM_CUSTOMERS, DIM_POLICY
from motorlake.operators import quality
from motorlake.operators.aggregate import find_blended_keys
from motorlake.operators.cleanse import coalesce_aliases
from motorlake.operators.joins import find_orphan_rows, splittable_join
from motorlake.operators.quality import RuleSet, union_all
from motorlake.operators.selection import limit_rows
from motorlake.session import materialize

DataFramesByName = Mapping[str, DataFrame]

# Per-feed issue limits for when the log is truncated for an LLM, and the sort order that decides which are kept.
ISSUE_LIMITS = {"claims": 5, "customers": 5}
ISSUE_SORT_COLUMNS = (
    "file_loaded_date",
    "file_path",
    "column_name",
    "record_id",
    "issue_value",
)

RULE_COLUMNS = ("table_name", "column_name", "rule_name")
AUDIT_FLAG_COLUMNS = ("quarantined_drop", "quarantined_warn", "has_issue")


def get_rules_by_feed(run_date: date) -> dict[str, RuleSet]:
    """Return each feed's rule set, keyed by feed name."""
    return {
        "customers": customers.RULES,
        "cars": cars.RULES,
        "policies": policies.rules(run_date),
        "sales": sales.RULES,
        "claims": claims.RULES,
    }


def build_issue_logs(
    raw_by_feed: DataFramesByName, run_date: date
) -> dict[str, DataFrame]:
    """Build each feed's issue log from batch or streaming input."""
    return {
        feed: quality.issue_log(raw_by_feed[feed], rule_set)
        for feed, rule_set in get_rules_by_feed(run_date).items()
    }


def union_issue_logs(
    logs: DataFramesByName, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Union the batch or streaming issue logs of all feeds. A feed in ``limits`` keeps only its first N issues."""
    limits = limits or {}
    return union_all(
        limit_rows(log, limits[feed], ISSUE_SORT_COLUMNS) if feed in limits else log
        for feed, log in logs.items()
    )


def to_issue_count_rows(issues: DataFrame) -> DataFrame:
    """Map each issue to a count of 1 for its rule and UTC load date. Supports batch and streaming input."""
    loaded_at = col("file_loaded_date")
    issue_count = lit(1).cast("bigint").alias("issue_count")
    return issues.select(
        utc_date(loaded_at).alias("load_date"),
        *RULE_COLUMNS,
        issue_count,
        loaded_at.alias("last_loaded"),
    )


def daily_issue_counts(sightings: DataFrame) -> DataFrame:
    """Sum issue counts per rule and day, from ``to_issue_count_rows`` output or previously aggregated counts."""
    return sightings.groupBy("load_date", *RULE_COLUMNS).agg(
        F.sum("issue_count").alias("issue_count"),
        F.max("last_loaded").alias("last_loaded"),
    )


def compute_expectation_trend(history: DataFrame) -> DataFrame:
    """Return the counts for each expectation and refresh, with its ``failure_rate`` and ``previous_rate``."""
    counts = history.select(
        "refresh_no", "entity", "rule_name", "action", "checked_rows", "failed_rows"
    )
    rates = counts.withColumn("failure_rate", try_divide("failed_rows", "checked_rows"))
    rule_window = Window.partitionBy("entity", "rule_name").orderBy("refresh_no")
    return rates.withColumn("previous_rate", lag("failure_rate").over(rule_window))


def compute_issue_rates(raw_by_feed: DataFramesByName, run_date: date) -> DataFrame:
    """For each violated rule, compute the fraction of its feed's rows and the number of files affected."""
    return union_all(
        quality.issue_rates(raw_by_feed[feed], rule_set)
        for feed, rule_set in get_rules_by_feed(run_date).items()
    )


def build_file_scorecard(raw_by_feed: DataFramesByName, run_date: date) -> DataFrame:
    """Return quarantine and issue counts for each source file, along with its feed's overall drop ratio."""
    file_metrics = union_all(
        quality.file_quality_metrics(raw_by_feed[feed], rule_set).select(
            lit(feed).alias("entity"), "*"
        )
        for feed, rule_set in get_rules_by_feed(run_date).items()
    )
    file_metrics = materialize(file_metrics, "file-scores")
    drop_ratio = F.sum("drop_count") / F.sum("row_count")
    feed_drop_ratios = file_metrics.groupBy("entity").agg(
        drop_ratio.alias("entity_drop_ratio")
    )
    return file_metrics.join(broadcast(feed_drop_ratios), "entity")


def find_bad_files(scorecard: DataFrame, multiplier: int = 2) -> DataFrame:
    """Return ``entity`` and ``file_path`` where the drop ratio exceeds ``multiplier`` times the feed's, compared exactly."""
    total_exprs = [
        F.sum(name).cast("decimal(19, 0)").alias(f"all_{name}")
        for name in ("drop_count", "row_count")
    ]
    feed_totals = broadcast(scorecard.groupBy("entity").agg(*total_exprs))
    exceeds_threshold = col("drop_count") * col("all_row_count") > multiplier * col(
        "row_count"
    ) * col("all_drop_count")
    return (
        scorecard.join(feed_totals, "entity")
        .filter(exceeds_threshold)
        .select("entity", "file_path")
    )


def reconcile_row_counts(raw_by_feed: DataFramesByName, run_date: date) -> DataFrame:
    """Count each feed's raw rows by outcome. Rows with all four flags false were silently dropped."""
    flagged_dfs = []
    for feed, rule_set in get_rules_by_feed(run_date).items():
        df = quality.with_audit_flags(raw_by_feed[feed], rule_set)
        if feed == "customers":
            df = customers.conform(df, carry=AUDIT_FLAG_COLUMNS)
        elif feed == "claims":
            df = _conform_with_earliest_bind_date(df, raw_by_feed["policies"])
        in_silver = holds(quality.passes_drop_expectations(rule_set.expectations))
        flagged_dfs.append(
            df.select(
                lit(feed).alias("entity"),
                in_silver.alias("in_silver"),
                *AUDIT_FLAG_COLUMNS,
            )
        )
    return (
        union_all(flagged_dfs)
        .groupBy("entity", "in_silver", *AUDIT_FLAG_COLUMNS)
        .agg(count("*").alias("row_count"))
    )


def _conform_with_earliest_bind_date(
    raw_claims: DataFrame, raw_policies: DataFrame
) -> DataFrame:
    """Return each claim once, dated from its policy's earliest bind date. If that yields invalid dates, all would."""
    earliest_bind_dates = raw_policies.groupBy("policy_number").agg(
        F.min("policy_bind_date").alias("policy_bind_date")
    )
    joined = splittable_join(
        claims.parse(raw_claims, AUDIT_FLAG_COLUMNS),
        earliest_bind_dates,
        "policyid",
        "policy_number",
        "left",
    )
    return claims.add_dates(joined, AUDIT_FLAG_COLUMNS)


def find_orphan_policies(
    raw_policies: DataFrame, raw_cars: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Return one row per policy row and foreign key that matches no raw car or customer, valid or not."""
    parents = {
        "car_id": raw_cars,
        "customer_id": coalesce_aliases(raw_customers, customers.COLUMN_ALIASES),
    }
    return union_all(
        find_orphan_rows(
            raw_policies.filter(isnotnull(foreign_key)), parent, foreign_key
        ).select(
            "policy_number",
            lit(foreign_key).alias("column_name"),
            col(foreign_key).alias("missing_id"),
            "file_path",
            "load_timestamp",
        )
        for foreign_key, parent in parents.items()
    )


def find_orphan_claims(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Return raw claims that match no policy row, with the reason: a missing, unreadable or unknown policy id."""
    keyed_claims = raw_claims.withColumn("policy_number", claims.policy_number())
    reason = (
        when(isnotnull("policy_number"), "unknown")
        .when(col("policyid") != "NULL", "unreadable")
        .otherwise("missing")
    )
    orphans = find_orphan_rows(keyed_claims, raw_policies, "policy_number")
    return orphans.select(
        "claimid", "policyid", reason.alias("reason"), "file_path", "load_timestamp"
    )


def find_duplicate_cars(raw_cars: DataFrame) -> DataFrame:
    """Return all raw car rows with a duplicate id. A ``version_count`` of 1 means the same record was resent."""
    return quality.find_duplicate_keys(
        raw_cars, DIM_CARS.key, DIM_CARS.columns[1:]
    ).select(
        "car_id",
        "name",
        "km_driven",
        "file_path",
        "load_timestamp",
        "row_count",
        "version_count",
    )


def find_blended_rows(silver_by_feed: DataFramesByName) -> DataFrame:
    """Find dimension rows that were merged from conflicting source records and match none of them."""
    return union_all(
        find_blended_keys(
            dimension.project(silver_by_feed[dimension.feed.name]), dimension.key
        ).select(
            lit(dimension.name).alias("dimension"),
            col(dimension.key).alias("key_value"),
            col("row_count").alias("source_rows"),
            "version_count",
        )
        for dimension in (DIM_CUSTOMERS, DIM_CARS, DIM_POLICY)
    )
