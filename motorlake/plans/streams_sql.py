"""Expected final results of the streaming jobs, as batch DuckDB SQL over views named after the raw tables."""

from motorlake.plans import cleaning_sql as silver
from motorlake.plans.anomalies_sql import scored_claims

STREAM_QUALITY_FANOUT = f"""
SELECT target, file_path, count(*) AS row_count
FROM (
    SELECT 'clean' AS target, file_path FROM ({silver.CLEAN_CARS})
    UNION ALL SELECT 'quarantine_' || lower(validation_action), file_path FROM ({silver.QUARANTINE_CARS})
    UNION ALL SELECT 'issues', file_path FROM ({silver.ISSUES_CARS})
)
GROUP BY ALL
"""

STREAM_CLAIMS_POLICY_JOIN = f"""
SELECT claimid, policy_number, policy_bind_date, claim.load_timestamp AS claim_loaded,
    raw_policies.load_timestamp AS policy_loaded, greatest(claim_loaded, policy_loaded) AS matched_at,
    policy_loaded > claim_loaded AS policy_was_late
FROM ({silver.READ_CLAIMS}) AS claim JOIN raw_policies USING (policy_number)
"""

STREAM_CUSTOMER_UPSERTS = f"""
SELECT customer_id, max(COLUMNS(* EXCLUDE (customer_id, file_path, load_timestamp))), count(*) AS source_rows,
    min(load_timestamp) AS first_loaded, max(load_timestamp) AS last_loaded
FROM ({silver.CLEAN_CUSTOMERS})
GROUP BY customer_id
"""

STREAM_SALES_DISTINCT = (
    "SELECT DISTINCT * EXCLUDE (rescued_data, file_path, load_timestamp) FROM raw_sales"
)

STREAM_ISSUE_COUNTS = f"""
SELECT make_timestamp(epoch_us(file_loaded_date))::DATE AS load_date, table_name, column_name, rule_name,
    count(*) AS issue_count, max(file_loaded_date) AS last_loaded
FROM ({silver.ISSUES_COMBINED})
GROUP BY ALL
"""

STREAM_ISSUES_CAPPED = f"""
SELECT table_name, count(rule_name) AS stored_count
FROM (SELECT 'bronze.' || unnest(['customers', 'cars', 'policy', 'sales', 'claims']) AS table_name)
LEFT JOIN ({silver.ISSUES_CAPPED}) USING (table_name)
GROUP BY ALL
"""

HISTORY_FILTER = "load_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'"

STREAM_CLAIM_ALERTS = f"""
SELECT claimid, policyid, claim_amount, anomaly_score, triggered_rules, load_timestamp AS claim_loaded
FROM ({scored_claims(HISTORY_FILTER)})
WHERE anomaly_score >= 60 AND NOT {HISTORY_FILTER}
"""
