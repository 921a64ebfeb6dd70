"""DuckDB reference SQL for anomaly scoring, run against views named after the raw tables."""

from motorlake.plans.cleaning_sql import CLEAN_CLAIMS, CLEAN_CLAIMS_WITH_LINEAGE


def scored_claims(baseline_filter: str = "true") -> str:
    """Build SQL that scores every clean claim against the percentiles of the claims matching ``baseline_filter``."""

    def exceeds_p95(column: str) -> str:
        return f"{column} > (SELECT quantile_disc({column}, 0.95) FROM claims WHERE {baseline_filter})"

    return f"""
WITH claims AS ({CLEAN_CLAIMS_WITH_LINEAGE}),
tested AS (
    SELECT *, (claim_logged_on - incident_date)::INT AS delay_days, [
        ({exceeds_p95("injury_amount")}, 'High Injury Outlier', 25),
        ({exceeds_p95("vehicle_damage_amount")}, 'High Vehicle Damage', 20),
        ({exceeds_p95("property_damage_amount")}, 'High Property Damage', 15),
        (injury_amount > 20000 AND incident_severity IN ('Trivial Damage', 'Minor Damage'), 'Severity Mismatch', 15),
        (injury_amount > 15000 AND bodily_injuries = 0, 'Zero Injury Conflict', 15),
        (claim_logged_in_days > 10, 'Delay Conflict', 15)
    ]::STRUCT(fires BOOLEAN, label VARCHAR, weight INT)[] AS rules
    FROM claims
)
SELECT *,
    coalesce(injury_amount, 0) + coalesce(property_damage_amount, 0) + coalesce(vehicle_damage_amount, 0)
        AS claim_amount,
    coalesce(list_sum([rule.weight FOR rule IN rules IF rule.fires]), 0)::INT AS anomaly_score,
    CASE WHEN anomaly_score >= 60 THEN 'HIGH' WHEN anomaly_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS priority,
    coalesce(array_to_string([rule.label FOR rule IN rules IF rule.fires], ', '), '') AS triggered_rules
FROM tested
"""


CLAIM_ANOMALY_SCORES = f"""
SELECT claimid, policyid, claim_amount, delay_days, incident_severity, incident_type, anomaly_score, priority,
    triggered_rules
FROM ({scored_claims()})
"""

CLAIM_THRESHOLDS = f"WITH claims AS ({CLEAN_CLAIMS})" + " UNION ALL ".join(
    f"""
SELECT '{column}' AS amount_name, count({column}) AS value_count, quantile_disc({column}, 0.95) AS p95,
    count(*) FILTER ({column} > (SELECT quantile_disc({column}, 0.95) FROM claims)) AS above_count
FROM claims"""
    for column in ("injury_amount", "vehicle_damage_amount", "property_damage_amount")
)

ANOMALY_RULE_SUMMARY = f"""
SELECT triggered_rules, anomaly_score, priority, count(*) AS row_count, count(DISTINCT claimid) AS claim_count,
    fsum(claim_amount) AS total_amount,
    sum(greatest(
        flag_high_amount_no_report, flag_theft_no_authority, flag_damage_severity_mismatch, flag_no_witness_high_claim
    ))::BIGINT AS fraud_flagged_count
FROM ({scored_claims()})
GROUP BY ALL
"""

BRIEFED_CASES = f"""
FROM (SELECT DISTINCT * EXCLUDE (policyid, delay_days) FROM ({CLAIM_ANOMALY_SCORES}) WHERE anomaly_score > 0)
QUALIFY if(priority = 'LOW', 1, 2) >= row_number() OVER (
    PARTITION BY priority
    ORDER BY anomaly_score DESC, claimid, claim_amount, triggered_rules, incident_severity NULLS FIRST,
        incident_type NULLS FIRST
)
"""
