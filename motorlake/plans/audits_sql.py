"""DuckDB reference SQL for the data quality reports, run against views named after the raw tables."""

from motorlake.plans import cleaning_sql as silver
from motorlake.plans import dimensions_sql as gold


def _expectation_metrics_sql(
    source_sql: str, drop: dict[str, str], warn: dict[str, str]
) -> str:
    count_queries = [
        f"SELECT '{name}' AS rule_name, '{action}' AS action, count(*) AS checked_rows, "
        f"count(*) FILTER (({condition}) IS NOT TRUE) AS failed_rows FROM checked"
        for action, rules in (("drop", drop), ("warn", warn))
        for name, condition in rules.items()
    ]
    return f"WITH checked AS ({source_sql}) " + " UNION ALL ".join(count_queries)


EXPECTATIONS_CUSTOMERS = _expectation_metrics_sql(
    silver.CONFORMED_CUSTOMERS,
    drop={
        "valid_customer_id": "customer_id NOTNULL",
        "valid_region": f"region IN {silver.REGIONS}",
        "valid_state": "state NOTNULL",
        "valid_balance": "balance >= 0",
    },
    warn={
        "valid_city": "city NOTNULL",
        "valid_education": f"education IN {silver.EDUCATION_LEVELS}",
        "valid_marital": f"marital_status IN {silver.MARITAL_STATUSES}",
        "valid_default_flag": "default_flag BETWEEN 0 AND 1",
        "valid_hhinsurance_flag": "hh_insurance BETWEEN 0 AND 1",
        "valid_carloan_flag": "car_loan BETWEEN 0 AND 1",
    },
)

EXPECTATIONS_CARS = _expectation_metrics_sql(
    "FROM raw_cars",
    drop={
        "valid_car_id": "car_id NOTNULL",
        "valid_car_name": "name NOTNULL",
        "valid_km": "km_driven > 0",
        "valid_fuel": f"fuel IN {silver.FUELS}",
    },
    warn={
        "valid_transmission": "transmission NOTNULL",
        "valid_mileage_format": "regexp_matches(mileage, '(?is)kmpl|km.*kg')",
        "valid_engine_format": "regexp_matches(engine, '(?i)cc')",
        "valid_power_format": "regexp_matches(max_power, '(?i)bhp')",
    },
)

EXPECTATIONS_POLICIES = _expectation_metrics_sql(
    "FROM raw_policies",
    drop={
        "valid_policy_number": "policy_number NOTNULL",
        "valid_bind_date": "policy_bind_date <= DATE '2025-01-01'",
        "valid_csl_not_null": "policy_csl NOTNULL",
        "valid_premium": "policy_annual_premium NOTNULL",
        "valid_car_id": "car_id NOTNULL",
        "valid_customer_id": "customer_id NOTNULL",
    },
    warn={
        "valid_state": "policy_state NOTNULL",
        "valid_csl": f"policy_csl IN {silver.SINGLE_LIMITS}",
        "valid_deductible": "policy_deductable IN (500, 1000, 2000)",
        "valid_umbrella": "umbrella_limit >= 0",
        "valid_umbrella_csl": "umbrella_limit <= 5000000 OR policy_csl <> '100/300'",
    },
)

EXPECTATIONS_SALES = _expectation_metrics_sql(
    "FROM raw_sales",
    drop={
        "valid_sales_id": "sales_id NOTNULL",
        "valid_car_id": "car_id NOTNULL",
        "valid_region": f"region IN {silver.REGIONS}",
    },
    warn={
        "valid_ad_placed_on": f"ad_placed_on SIMILAR TO '{silver.TIME_SHAPE}'",
        "valid_sold_on_format": "sold_on <> 'NULL'",
        "valid_selling_price": "original_selling_price NOTNULL",
        "valid_state": "state <> 'NULL'",
        "valid_city": "city <> 'NULL'",
        "valid_seller_type": f"seller_type IN {silver.SELLER_TYPES}",
        "valid_owner": f"owner IN {silver.OWNERS}",
    },
)

EXPECTATIONS_CLAIMS = _expectation_metrics_sql(
    silver.CONFORMED_CLAIMS,
    drop={
        "valid_claim_id": "claimid NOTNULL",
        "valid_policy_id": "policyid NOTNULL",
        "valid_incident_date": "incident_date NOTNULL",
        "valid_claim_logged_date": "claim_logged_on NOTNULL",
        "valid_claim_rejected": "claim_rejected IN ('Y', 'N')",
    },
    warn={
        "valid_incident_type": f"incident_type IN {silver.INCIDENT_TYPES}",
        "valid_collision_type": f"collision_type IN {silver.COLLISION_TYPES}",
        "valid_incident_severity": f"incident_severity IN {silver.SEVERITIES}",
        "valid_authorities_contacted": f"authorities_contacted IN {silver.AUTHORITIES}",
        "valid_police_report": "police_report_available NOTNULL",
        "valid_property_damage": "property_damage NOTNULL",
        "valid_vehicles_involved": "number_of_vehicles_involved >= 0",
        "valid_bodily_injuries": "bodily_injuries > 0",
        "valid_witnesses": "witnesses > 0",
    },
)

AUDIT_TABLES = {
    "customers": (silver.QUARANTINE_CUSTOMERS, silver.ISSUES_CUSTOMERS),
    "cars": (silver.QUARANTINE_CARS, silver.ISSUES_CARS),
    "policies": (silver.QUARANTINE_POLICIES, silver.ISSUES_POLICIES),
    "sales": (silver.QUARANTINE_SALES, silver.ISSUES_SALES),
    "claims": (silver.QUARANTINE_CLAIMS, silver.ISSUES_CLAIMS),
}

ISSUE_RATES = " UNION ALL ".join(f"""
SELECT table_name, column_name, rule_name, issue_count, (SELECT count(*) FROM raw_{entity}) AS source_rows,
    issue_count / (SELECT count(*) FROM raw_{entity}) AS affected_ratio, file_count, first_seen, last_seen
FROM (
    SELECT table_name, column_name, rule_name, count(*) AS issue_count, count(DISTINCT file_path) AS file_count,
        min(file_loaded_date) AS first_seen, max(file_loaded_date) AS last_seen
    FROM ({issues_sql}) GROUP BY ALL
)""" for entity, (_, issues_sql) in AUDIT_TABLES.items())

FILE_QUALITY_SCORECARD = " UNION ALL ".join(f"""
SELECT '{entity}' AS entity, *, drop_count / row_count AS drop_ratio,
    sum(drop_count) OVER () / sum(row_count) OVER () AS entity_drop_ratio
FROM (
    SELECT file_path, max(load_timestamp) AS loaded_at, count(*) FILTER (kind = 'row') AS row_count,
        count(*) FILTER (kind = 'DROP') AS drop_count, count(*) FILTER (kind = 'WARN') AS warn_count,
        count(*) FILTER (kind = 'issue') AS issue_count
    FROM (
        SELECT file_path, load_timestamp, 'row' AS kind FROM raw_{entity}
        UNION ALL SELECT file_path, load_timestamp, validation_action FROM ({quarantine_sql})
        UNION ALL SELECT file_path, file_loaded_date, 'issue' FROM ({issues_sql})
    )
    GROUP BY file_path
)""" for entity, (quarantine_sql, issues_sql) in AUDIT_TABLES.items())


def _reconciliation_sql(entity: str, clean_sql: str) -> str:
    """Build SQL that replaces ``file_path`` with a unique row ID to trace each raw row into the derived tables."""
    quarantine_sql, issues_sql = AUDIT_TABLES[entity]
    return f"""(
WITH raw_{entity} AS MATERIALIZED (SELECT * REPLACE ((row_number() OVER ())::VARCHAR AS file_path) FROM raw_{entity})
SELECT *, count(*) AS row_count
FROM (
    SELECT '{entity}' AS entity,
        file_path IN (SELECT file_path FROM ({clean_sql})) AS in_silver,
        file_path IN (SELECT file_path FROM ({quarantine_sql}) WHERE validation_action = 'DROP') AS quarantined_drop,
        file_path IN (SELECT file_path FROM ({quarantine_sql}) WHERE validation_action = 'WARN') AS quarantined_warn,
        file_path IN (SELECT file_path FROM ({issues_sql})) AS has_issue
    FROM raw_{entity}
)
GROUP BY ALL
)"""


QUALITY_RECONCILIATION = " UNION ALL ".join(
    [
        _reconciliation_sql("customers", silver.CLEAN_CUSTOMERS),
        _reconciliation_sql("cars", silver.CLEAN_CARS),
        _reconciliation_sql("policies", silver.CLEAN_POLICIES),
        _reconciliation_sql("sales", silver.CLEAN_SALES),
        _reconciliation_sql("claims", silver.CLEAN_CLAIMS_WITH_LINEAGE),
    ]
)

ORPHAN_POLICIES = f"""
SELECT policy_number, column_name, missing_id, file_path, load_timestamp
FROM raw_policies UNPIVOT (missing_id FOR column_name IN (car_id, customer_id))
ANTI JOIN (
    SELECT 'car_id' AS column_name, car_id AS missing_id FROM raw_cars
    UNION SELECT 'customer_id', id FROM ({silver.SENT_CUSTOMERS})
) USING (column_name, missing_id)
"""

ORPHAN_CLAIMS = f"""
SELECT claimid, policyid,
    if(policy_number NOTNULL, 'unknown', if(policyid <> 'NULL', 'unreadable', 'missing')) AS reason,
    file_path, load_timestamp
FROM ({silver.READ_CLAIMS}) ANTI JOIN raw_policies USING (policy_number)
"""

DUPLICATE_CAR_IDS = """
SELECT car_id, name, km_driven, file_path, load_timestamp, count(*) OVER same_id AS row_count,
    count(DISTINCT (name, km_driven, fuel, transmission, mileage, engine, max_power, torque, seats, model))
        OVER same_id AS version_count
FROM raw_cars
WHERE car_id NOTNULL
WINDOW same_id AS (PARTITION BY car_id)
QUALIFY row_count > 1
"""

BLENDED_DIMENSION_ROWS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS dimension, {key} AS key_value, count(*) AS source_rows, count(DISTINCT record) AS version_count
FROM ({records_sql}) AS record SEMI JOIN (({dimension_sql}) EXCEPT ({records_sql})) USING ({key})
GROUP BY ALL"""
    for name, key, records_sql, dimension_sql in [
        ("dim_customers", "customer_id", gold.CUSTOMER_RECORDS, gold.DIM_CUSTOMERS),
        ("dim_cars", "car_id", gold.CAR_RECORDS, gold.DIM_CARS),
        ("dim_policy", "policy_number", gold.POLICY_RECORDS, gold.DIM_POLICY),
    ]
)

EXPECTATIONS = {
    "customers": EXPECTATIONS_CUSTOMERS,
    "cars": EXPECTATIONS_CARS,
    "policies": EXPECTATIONS_POLICIES,
    "sales": EXPECTATIONS_SALES,
    "claims": EXPECTATIONS_CLAIMS,
}


def _with_raw_filter(condition: str, query: str) -> str:
    """Wrap ``query`` in CTEs that shadow each raw table with only the rows matching ``condition``."""
    ctes = (
        f"raw_{name} AS (FROM main.raw_{name} WHERE {condition.format(entity=name)})"
        for name in EXPECTATIONS
    )
    return f"WITH {', '.join(ctes)} FROM ({query})"


_CUMULATIVE_COUNTS = " UNION ALL ".join(
    f"SELECT {refresh_no} AS refresh_no, '{entity}' AS entity, * FROM ({_with_raw_filter(load_filter, metrics_sql)})"
    for refresh_no, cut_off in enumerate(
        ("2024-01-01 00:00:00+00", "2024-07-01 00:00:00+00", "infinity"), 1
    )
    for load_filter in [f"load_timestamp < TIMESTAMPTZ '{cut_off}'"]
    for entity, metrics_sql in EXPECTATIONS.items()
)

EXPECTATION_HISTORY = f"""
SELECT *, lag(failure_rate) OVER (PARTITION BY entity, rule_name ORDER BY refresh_no) AS previous_rate
FROM (
    SELECT *, failed_rows / nullif(checked_rows, 0) AS failure_rate
    FROM (
        SELECT * REPLACE (
            checked_rows - lag(checked_rows, 1, 0) OVER by_rule AS checked_rows,
            failed_rows - lag(failed_rows, 1, 0) OVER by_rule AS failed_rows
        )
        FROM ({_CUMULATIVE_COUNTS})
        WINDOW by_rule AS (PARTITION BY entity, rule_name ORDER BY refresh_no)
    )
)
"""


def _withdrawal_changes_sql(dataset: str, key: str, table_sql: str) -> str:
    file_filter = (
        "file_path NOT IN (SELECT file_path FROM withdrawn WHERE entity = '{entity}')"
    )
    rows_by_key = f"SELECT {key} AS key_value, list_sort(list(to_json(t))) AS found FROM ({table_sql}) AS t GROUP BY {key}"
    changed_cols = "[name FOR name IN list_sort(json_keys(was)) IF (was ->> name) IS DISTINCT FROM (now ->> name)]"
    return f"""
SELECT '{dataset}' AS dataset, key_value, if(now ISNULL, 'delete', 'update') AS change_type,
    if(now NOTNULL AND dataset <> 'fact_sales', array_to_string({changed_cols}, ','), NULL) AS changed_columns
FROM (
    SELECT key_value, old.found[1] AS was, new.found[1] AS now
    FROM ({rows_by_key}) AS old LEFT JOIN ({_with_raw_filter(file_filter, rows_by_key)}) AS new USING (key_value)
    WHERE old.found IS DISTINCT FROM new.found
)"""


WITHDRAWAL_CHANGES = f"""
WITH withdrawn AS (
    FROM ({FILE_QUALITY_SCORECARD}) WINDOW feed AS (PARTITION BY entity)
    QUALIFY drop_count * sum(row_count) OVER feed > 2 * row_count * sum(drop_count) OVER feed
)
{_withdrawal_changes_sql("dim_customers", "customer_id", gold.DIM_CUSTOMERS)}
UNION ALL {_withdrawal_changes_sql("dim_cars", "car_id", gold.DIM_CARS)}
UNION ALL {_withdrawal_changes_sql("dim_policy", "policy_number", gold.DIM_POLICY)}
UNION ALL {_withdrawal_changes_sql("fact_claims", "claimid", gold.FACT_CLAIMS)}
UNION ALL {_withdrawal_changes_sql("fact_sales", "sales_id", gold.FACT_SALES)}
"""
