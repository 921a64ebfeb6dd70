"""DuckDB SQL for the KPIs and model reply text extraction. The queries read views named after the input tables."""

from motorlake.plans.dimensions_sql import DIM_CUSTOMERS, DIM_POLICY, FACT_CLAIMS

KPI_POLICY_PORTFOLIO = f"""
SELECT count(*) AS total_policies, round(avg(premium), 2) AS avg_premium,
    round(sum(premium), 2)::DOUBLE AS total_premium_revenue, count(*) AS policy_count
FROM (SELECT policy_annual_premium::DECIMAL(28, 8) AS premium FROM ({DIM_POLICY}))
"""

KPI_CLAIMS_PERFORMANCE = f"""
SELECT count(*) AS total_claims, count(*) FILTER (claim_rejected = 'Y') AS rejected_claims,
    round(100 * rejected_claims / nullif(total_claims, 0), 2) AS rejection_rate_pct,
    count(days_to_process_claim) AS claims_processed, round(avg(days_to_process_claim), 2) AS avg_processing_days,
    round(fsum(injury_amount + property_damage_amount + vehicle_damage_amount), 2) AS total_payout,
    total_claims AS claim_count
FROM ({FACT_CLAIMS})
"""

KPI_CUSTOMER_PROFILE = f"""
SELECT count(*) AS total_customers, round(favg(balance), 2) AS avg_balance, total_customers AS customer_count,
    sum(default_flag)::BIGINT AS customers_in_default,
    round(100 * customers_in_default / total_customers, 2) AS default_rate_pct
FROM ({DIM_CUSTOMERS})
"""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

MODEL_REPLY_TEXT = f"""
WITH parsed AS (SELECT reply_id, CASE WHEN json_valid(reply) THEN reply::JSON END AS document FROM model_replies),
blocks AS (
    SELECT reply_id, json_type(document) = 'ARRAY' AS listed, unnest(parts) AS block, generate_subscripts(parts, 1) AS n
    FROM (SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document]) AS parts FROM parsed)
),
texts AS (
    SELECT reply_id,
        first(coalesce(text, '') ORDER BY n) FILTER (listed AND (block ->> 'type') = 'text') AS marked,
        string_agg(text, chr(10) ORDER BY n) AS joined
    FROM (SELECT *, if(json_type(block, 'text') = 'NULL', 'null', block ->> 'text') AS text FROM blocks)
    GROUP BY reply_id
)
SELECT reply_id,
    regexp_replace(coalesce(marked, joined, reply, ''), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS reply_text
FROM model_replies LEFT JOIN texts USING (reply_id)
"""
