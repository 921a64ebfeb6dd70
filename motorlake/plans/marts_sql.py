"""DuckDB SQL equivalents of the analytical reports, over views named after the raw tables."""

from motorlake.plans.dimensions_sql import (
    DIM_CARS,
    DIM_CUSTOMERS,
    DIM_POLICY,
    FACT_CLAIMS,
    FACT_SALES,
)

CLAIMS_WITH_AMOUNT = f"""
SELECT *, coalesce(list_sum([injury_amount, property_damage_amount, vehicle_damage_amount]), 0) AS claim_amount
FROM ({FACT_CLAIMS})
"""

ENRICHED_CLAIMS = f"""
FROM ({CLAIMS_WITH_AMOUNT})
LEFT JOIN ({DIM_POLICY}) ON policyid = policy_number
LEFT JOIN ({DIM_CUSTOMERS}) USING (customer_id)
"""

CLAIMS_STAR = f"""
SELECT claimid, policyid, incident_date, incident_severity, claim_rejected, claim_amount, policy_csl,
    policy_annual_premium, customer_id, car_id, region, job, model, fuel
FROM ({ENRICHED_CLAIMS}) LEFT JOIN ({DIM_CARS}) USING (car_id)
"""

CLAIMS_PERFORMANCE_BY_REGION = f"""
SELECT coalesce(region, 'Unknown') AS region, date_trunc('month', claim_logged_on)::DATE AS logged_month,
    count(*) AS total_claims, count(*) FILTER (claim_rejected = 'Y') AS rejected_claims,
    100 * rejected_claims / total_claims AS rejection_rate_pct, avg(claim_processed_in_days) AS avg_days_to_decision,
    fsum(injury_amount + property_damage_amount + vehicle_damage_amount) AS total_payout
FROM ({ENRICHED_CLAIMS})
GROUP BY 1, 2
"""

LOSS_RATIO_BY_COVERAGE = f"""
WITH policies AS ({DIM_POLICY})
SELECT policy_state, policy_csl, count(premium) AS policy_count, fsum(premium) AS total_premium,
    count(loss) AS accepted_claims, coalesce(fsum(loss), 0) AS accepted_amount,
    CASE WHEN total_premium > 0 THEN accepted_amount / total_premium END AS loss_ratio
FROM (
    SELECT policy_state, policy_csl, policy_annual_premium AS premium FROM policies
    UNION ALL BY NAME
    SELECT policy_state, policy_csl, claim_amount AS loss
    FROM ({CLAIMS_WITH_AMOUNT}) JOIN policies ON policyid = policy_number
    WHERE claim_rejected = 'N'
)
GROUP BY policy_state, policy_csl
"""

CLAIM_BACKLOG_DAILY = f"""
WITH claims AS ({FACT_CLAIMS}),
days AS (SELECT DISTINCT incident_state, unnest([claim_logged_on, claim_processed_on]) AS activity_date FROM claims)
SELECT days.incident_state, activity_date,
    count(*) FILTER (claim_logged_on = activity_date) AS logged_count,
    count(*) FILTER (claim_processed_on = activity_date) AS processed_count,
    count(*) FILTER (claim_logged_on <= activity_date AND (claim_processed_on > activity_date) IS NOT FALSE)
        AS open_count
FROM days JOIN claims ON days.incident_state IS NOT DISTINCT FROM claims.incident_state
WHERE activity_date NOTNULL
GROUP BY ALL
"""

CLAIM_DEVELOPMENT = f"""
WITH claims AS (
    SELECT date_trunc('month', incident_date)::DATE AS incident_month,
        date_diff('month', incident_date, claim_processed_on)::INT AS age,
        if(claim_rejected = 'N', claim_amount, 0) AS paid
    FROM ({CLAIMS_WITH_AMOUNT})
)
SELECT incident_month, months_later, count(*) FILTER (age = months_later) AS decided_claims,
    fsum(paid) FILTER (age = months_later) AS accepted_amount,
    fsum(paid) FILTER (age <= months_later) AS cumulative_amount,
    count(*) FILTER (age <= months_later) / count(*) AS decided_share
FROM claims JOIN (SELECT DISTINCT incident_month, age AS months_later FROM claims WHERE age NOTNULL)
    USING (incident_month)
GROUP BY ALL
"""

REPEAT_CLAIMS = f"""
SELECT claimid, policyid, incident_date, row_number() OVER in_order AS claim_no,
    (incident_date - lag(incident_date) OVER in_order)::INT AS days_since_previous,
    count(*) OVER recent AS prior_claims_30d, coalesce(sum(claim_amount) OVER recent, 0) AS prior_amount_30d
FROM ({CLAIMS_WITH_AMOUNT})
WINDOW in_order AS (PARTITION BY policyid ORDER BY incident_date, claimid),
    recent AS (
        PARTITION BY policyid ORDER BY incident_date
        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
"""

CUSTOMER_OVERVIEW = f"""
WITH held AS (FROM ({DIM_CUSTOMERS}) LEFT JOIN ({DIM_POLICY}) USING (customer_id))
FROM (
    SELECT customer_id, region, count(policy_number) AS policy_count, count(DISTINCT car_id) AS car_count,
        coalesce(fsum(policy_annual_premium), 0) AS total_premium
    FROM held GROUP BY ALL
) JOIN (
    SELECT customer_id, count(claimid) AS claim_count, count(*) FILTER (claim_rejected = 'Y') AS rejected_count,
        coalesce(fsum(claim_amount), 0) AS claimed_amount, max(incident_date) AS last_incident_date
    FROM held LEFT JOIN ({CLAIMS_WITH_AMOUNT}) ON policyid = policy_number GROUP BY ALL
) USING (customer_id)
"""

SHARED_CAR_GROUPS = f"""
WITH RECURSIVE policies AS ({DIM_POLICY}),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM policies AS one JOIN policies AS other USING (car_id)
    WHERE one.customer_id <> other.customer_id
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM links
    UNION SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
),
members AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
FROM members JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT policy_number) AS group_policies,
        count(claimid) AS group_claims
    FROM members JOIN policies USING (customer_id) LEFT JOIN ({FACT_CLAIMS}) ON policyid = policy_number
    GROUP BY ALL
) USING (group_id)
"""

SALES_BY_MODEL_AND_REGION = f"""
SELECT model, region, count(DISTINCT sales_id) AS listing_count,
    count(DISTINCT sales_id) FILTER (is_sold) AS sold_count, sold_count / listing_count AS sell_through,
    avg(net_selling_price) FILTER (is_sold AND net_selling_price > 0) AS avg_price,
    median(days_to_sell::DOUBLE) FILTER (is_sold AND days_to_sell >= 0) AS median_days_to_sell
FROM ({FACT_SALES}) LEFT JOIN ({DIM_CARS}) USING (car_id)
GROUP BY model, region
"""

UNSOLD_LISTING_AGEING = f"""
SELECT sales_id, car_id, model, region, asking_price, listed_on, (DATE '2025-01-01' - listed_on)::INT AS days_listed
FROM (
    SELECT sales_id, max(car_id) AS car_id, max(region) AS region, max(original_selling_price) AS asking_price,
        strptime(lpad(min(ad_placed_date_key)::VARCHAR, 8, '0'), '%Y%m%d')::DATE AS listed_on
    FROM ({FACT_SALES}) GROUP BY sales_id HAVING NOT bool_or(is_sold)
) LEFT JOIN ({DIM_CARS}) USING (car_id)
"""
