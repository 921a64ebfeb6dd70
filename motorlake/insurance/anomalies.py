"""Anomaly scoring of silver claims, using six weighted rules to prioritize investigations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, datediff, desc

from motorlake.functions.conditions import any_of
from motorlake.insurance.claims import (
    FRAUD_FLAG_CONDITIONS,
    LARGE_INJURY_THRESHOLD,
    VERY_LARGE_INJURY_THRESHOLD,
    claim_amount,
)
from motorlake.operators import scoring
from motorlake.operators.quantiles import approximate_percentiles, exact_percentiles
from motorlake.operators.scoring import ScoreRule
from motorlake.operators.selection import sample_rows, limit_per_tier
from motorlake.session import create_local_df

Thresholds = Mapping[str, float | None]

# An amount is an outlier if it exceeds this quantile of its column.
OUTLIER_QUANTILE = 0.95
OUTLIER_AMOUNT_COLUMNS = (
    "injury_amount",
    "vehicle_damage_amount",
    "property_damage_amount",
)

# Severities for which a large injury claim is suspicious, and the maximum expected delay in reporting an incident.
LOW_DAMAGE_SEVERITIES = ("Trivial Damage", "Minor Damage")
REPORTING_DELAY_THRESHOLD_DAYS = 10

SEVERITY_MISMATCH_CONDITION = f"incident_severity IN {LOW_DAMAGE_SEVERITIES} AND injury_amount > {VERY_LARGE_INJURY_THRESHOLD}"
NO_BODILY_INJURY_CONDITION = (
    f"bodily_injuries = 0 AND injury_amount > {LARGE_INJURY_THRESHOLD}"
)
OUTLIER_CONDITIONS = {
    amount: f"{amount} > {amount}_threshold" for amount in OUTLIER_AMOUNT_COLUMNS
}

SCORE_RULES = (
    ScoreRule(
        "injury_outlier", "High Injury Outlier", 25, OUTLIER_CONDITIONS["injury_amount"]
    ),
    ScoreRule(
        "vehicle_outlier",
        "High Vehicle Damage",
        20,
        OUTLIER_CONDITIONS["vehicle_damage_amount"],
    ),
    ScoreRule(
        "property_outlier",
        "High Property Damage",
        15,
        OUTLIER_CONDITIONS["property_damage_amount"],
    ),
    ScoreRule(
        "severity_mismatch", "Severity Mismatch", 15, SEVERITY_MISMATCH_CONDITION
    ),
    ScoreRule(
        "zero_injury_conflict", "Zero Injury Conflict", 15, NO_BODILY_INJURY_CONDITION
    ),
    ScoreRule(
        "delay_conflict",
        "Delay Conflict",
        15,
        f"delay_days > {REPORTING_DELAY_THRESHOLD_DAYS}",
    ),
)

# Minimum score for each priority, and the number of claims per priority that get an investigation brief.
PRIORITY_MIN_SCORES = {"HIGH": 60, "MEDIUM": 30, "LOW": 0}
CASE_LIMITS_BY_PRIORITY = {"HIGH": 2, "MEDIUM": 2, "LOW": 1}

# Silver claim columns required by scoring and its reports.
SCORED_COLUMNS = (
    "claimid",
    "policyid",
    "incident_type",
    "incident_severity",
    "incident_date",
    "claim_logged_on",
    "bodily_injuries",
    *OUTLIER_AMOUNT_COLUMNS,
)
CASE_COLUMNS = (
    "claimid",
    "claim_amount",
    "incident_severity",
    "incident_type",
    "anomaly_score",
    "priority",
    "triggered_rules",
)
CASE_TIE_BREAKERS = (
    "claimid",
    "claim_amount",
    "triggered_rules",
    "incident_severity",
    "incident_type",
)


def compute_outlier_thresholds(claims: DataFrame) -> Thresholds:
    """Compute the exact 95th percentile of each amount column."""
    return {
        name: stats.value
        for name, stats in exact_percentiles(
            claims, OUTLIER_AMOUNT_COLUMNS, OUTLIER_QUANTILE
        ).items()
    }


def build_threshold_report(claims: DataFrame) -> DataFrame:
    """Return one row per amount column with its value count, exact ``p95``, and count of values above ``p95``."""
    percentiles = exact_percentiles(claims, OUTLIER_AMOUNT_COLUMNS, OUTLIER_QUANTILE)
    rows = [
        (name, stats.value_count, stats.value, stats.above_count)
        for name, stats in percentiles.items()
    ]
    schema = "amount_name string, value_count bigint, p95 double, above_count bigint"
    return create_local_df(claims.sparkSession, rows, schema)


def build_approx_threshold_report(claims: DataFrame) -> DataFrame:
    """Return one row per amount column with an approximate ``p95``, whose relative rank error is below 1/10,000."""
    return approximate_percentiles(
        claims, OUTLIER_AMOUNT_COLUMNS, OUTLIER_QUANTILE
    ).toDF("amount_name", "value_count", "p95")


def add_claim_features(claims: DataFrame) -> DataFrame:
    """Add ``claim_amount`` and ``delay_days``, the number of days from the incident until the claim was logged."""
    delay_days = datediff("claim_logged_on", "incident_date")
    return claims.withColumns(
        {"claim_amount": claim_amount(), "delay_days": delay_days}
    )


def score_claims(claims: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """Add the features, a flag per rule, ``anomaly_score``, ``triggered_rules`` and ``priority``.

    Thresholds are computed from ``claims`` by default. Pass them explicitly to score a streaming DataFrame.
    """
    features = scoring.with_thresholds(
        add_claim_features(claims), thresholds or compute_outlier_thresholds(claims)
    )
    scored_claims = scoring.anomaly_score(
        scoring.with_rule_flags(features, SCORE_RULES), SCORE_RULES
    )
    return scoring.with_priority_tier(
        scoring.triggered_rules(scored_claims, SCORE_RULES), PRIORITY_MIN_SCORES
    )


def build_score_report(scored_claims: DataFrame) -> DataFrame:
    """Select the columns shown to investigators for each scored claim."""
    return scored_claims.select(
        "claimid", "policyid", "claim_amount", "delay_days", *CASE_COLUMNS[2:]
    )


def filter_flagged_claims(scored_claims: DataFrame) -> DataFrame:
    """Return the investigation cases: claims that triggered at least one rule."""
    return scored_claims.filter("anomaly_score > 0").select(*CASE_COLUMNS)


def select_top_cases(
    scored_claims: DataFrame, limits: Mapping[str, int] = CASE_LIMITS_BY_PRIORITY
) -> DataFrame:
    """Return the highest-scoring distinct cases for each priority."""
    sort_order = [desc("anomaly_score"), *CASE_TIE_BREAKERS]
    return limit_per_tier(
        filter_flagged_claims(scored_claims), "priority", limits, sort_order
    )


def sample_cases(scored_claims: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Randomly sample cases, regardless of priority, to spot-check the rules."""
    return sample_rows(filter_flagged_claims(scored_claims), sample_size, seed)


def summarize_triggered_rules(scored_claims: DataFrame) -> DataFrame:
    """Aggregate row and claim counts, total amount and fraud-flagged count per combination of triggered rules."""
    return scored_claims.groupBy("triggered_rules", "anomaly_score", "priority").agg(
        count("*").alias("row_count"),
        count_distinct("claimid").alias("claim_count"),
        F.sum("claim_amount").alias("total_amount"),
        count_if(any_of(f"{name} = 1" for name in FRAUD_FLAG_CONDITIONS)).alias(
            "fraud_flagged_count"
        ),
    )
