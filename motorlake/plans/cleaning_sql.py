"""DuckDB SQL for the silver tables. The queries read views named after the raw tables."""

# Allowed values for each categorical field, deliberately duplicated here so that mistakes in a rule set are caught.
REGIONS = ("Central", "East", "South", "West")
REGION_CODES = ("Central", "East", "South", "West", "C", "E", "S", "W")
EDUCATION_LEVELS = ("primary", "secondary", "tertiary")
MARITAL_STATUSES = ("married", "single", "divorced")
FUELS = ("Petrol", "Diesel", "CNG", "LPG")
SINGLE_LIMITS = ("100/300", "250/500", "500/1000")
SELLER_TYPES = ("Dealer", "Individual", "Trustmark Dealer")
OWNERS = ("First Owner", "Second Owner", "Third Owner", "Fourth & Above Owner")
INCIDENT_TYPES = (
    "Multi-vehicle Collision",
    "Single Vehicle Collision",
    "Vehicle Theft",
    "Parked Car",
)
COLLISION_TYPES = ("Front Collision", "Rear Collision", "Side Collision")
SEVERITIES = ("Trivial Damage", "Minor Damage", "Major Damage")
AUTHORITIES = ("Police", "Fire", "Ambulance", "Other", "None")
TIME_SHAPE = r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}"


def _parse_number_sql(column: str, kind: str) -> str:
    fraction_pattern = r"(\.\d+)?" if kind == "DOUBLE" else ""
    return rf"try_cast(regexp_extract({column}, '^ *([+-]?\d+{fraction_pattern}) *$', 1) AS {kind})"


def _bind_date_plus_days_sql(days: str) -> str:
    return f"CASE WHEN {days} <= DATE '9999-12-31' - policy_bind_date THEN policy_bind_date + ({days})::INT END"


def _quarantine_sql(table: str, drop: str, warn: str) -> str:
    return f"""
SELECT {table}.*, false AS invalid_data, unnest(list_filter(
    [if({drop}, 'DROP', NULL), if({warn}, 'WARN', NULL)], lambda action: action IS NOT NULL
)) AS validation_action
FROM {table}
"""


def _issues_sql(table_name: str, source: str, checks: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, column_name, rule_name, issue_value, record_id, 1 AS affected_ratio,
    file_path, load_timestamp AS file_loaded_date
FROM {source}, LATERAL (VALUES {checks}) AS finding(broken, column_name, rule_name, issue_value, record_id)
WHERE broken
"""


def _key_value_label_sql(**fields: str) -> str:
    return (
        "concat_ws('|', "
        + ", ".join(
            f"'{k}:' || coalesce({v}::VARCHAR, 'NULL')" for k, v in fields.items()
        )
        + ")"
    )


SENT_CUSTOMERS = """
SELECT coalesce(customerid, customer_id, cust_id) AS id, coalesce(region, reg) AS area,
    coalesce(city, city_in_state) AS town, coalesce(education, edu) AS schooling,
    coalesce(marital_status, marital) AS household, *
FROM raw_customers
"""

CONFORMED_CUSTOMERS = f"""
SELECT id AS customer_id, coalesce(standard, area) AS region, state, town AS city,
    if(swapped, household, schooling) AS education, if(swapped, schooling, household) AS marital_status,
    job, default_flag, balance, hhinsurance AS hh_insurance, carloan AS car_loan, file_path, load_timestamp
FROM (SELECT *, schooling IN {MARITAL_STATUSES} AS swapped FROM ({SENT_CUSTOMERS}))
LEFT JOIN (SELECT unnest(['Central', 'East', 'North', 'South', 'West']) AS standard)
    ON upper(trim(area, ' ')) IN (upper(standard), standard[1])
"""

CLEAN_CUSTOMERS = f"""
FROM ({CONFORMED_CUSTOMERS})
WHERE COLUMNS(['customer_id', 'state']) IS NOT NULL AND balance >= 0 AND region IN {REGIONS}
"""

CLEAN_CARS = f"""
FROM raw_cars
WHERE COLUMNS(['car_id', 'name']) IS NOT NULL AND km_driven > 0 AND fuel IN {FUELS}
"""

CLEAN_POLICIES = """
FROM raw_policies
WHERE COLUMNS(['policy_number', 'policy_csl', 'policy_annual_premium', 'car_id', 'customer_id']) IS NOT NULL
    AND policy_bind_date <= DATE '2025-01-01'
"""

CLEAN_SALES = f"""
FROM raw_sales WHERE COLUMNS(['sales_id', 'car_id']) IS NOT NULL AND region IN {REGIONS}
"""

READ_CLAIMS = f"""
SELECT *,
    {_parse_number_sql("claimid", "BIGINT")} AS claim_number,
    {_parse_number_sql("policyid", "BIGINT")} AS policy_number,
    {_parse_number_sql("injury", "DOUBLE")} AS hurt,
    {_parse_number_sql("witnesses", "INT")} AS onlookers,
    try_cast(regexp_extract(incident_date, '[0-9]+') AS INT)::BIGINT AS i,
    try_cast(regexp_extract(claim_logged_on, '[0-9]+') AS INT)::BIGINT AS l,
    try_cast(regexp_extract(claim_processed_on, '[0-9]+') AS INT)::BIGINT AS p,
    ((hurt > 20000 AND police_report_available <> 'YES') IS TRUE)::INT AS flag_high_amount_no_report,
    ((incident_type = 'Vehicle Theft' AND authorities_contacted = 'None') IS TRUE)::INT AS flag_theft_no_authority,
    ((hurt > 20000 AND incident_severity = 'Minor Damage') IS TRUE)::INT AS flag_damage_severity_mismatch,
    ((hurt > 15000 AND onlookers = 0) IS TRUE)::INT AS flag_no_witness_high_claim,
    (coalesce(claim_processed_on, 'NULL') = 'NULL')::INT AS flag_unprocessed_claim
FROM raw_claims
"""

CLAIM_FRAUD_FLAGS = (
    f"SELECT claimid, policyid, file_path, COLUMNS('^flag_') FROM ({READ_CLAIMS})"
)

CONFORMED_CLAIMS = f"""
SELECT claim_number AS claimid, policy_number AS policyid, incident_state, incident_city, incident_type,
    nullif(collision_type, '?') AS collision_type, incident_severity, authorities_contacted,
    {_parse_number_sql("number_of_vehicles_involved", "INT")} AS number_of_vehicles_involved, claim_rejected,
    i::INT AS incident_happened_in_days, l::INT AS claim_logged_in_days, p::INT AS claim_processed_in_days,
    {_bind_date_plus_days_sql("i")} AS incident_date,
    {_bind_date_plus_days_sql("i + l")} AS claim_logged_on,
    {_bind_date_plus_days_sql("i + l + p")} AS claim_processed_on,
    try_cast(p - 2 * l AS INT) AS days_to_process_claim,
    hurt AS injury_amount,
    {_parse_number_sql("property", "DOUBLE")} AS property_damage_amount,
    {_parse_number_sql("vehicle", "DOUBLE")} AS vehicle_damage_amount,
    {_parse_number_sql("bodily_injuries", "INT")} AS bodily_injuries, onlookers AS witnesses,
    if(police_report_available IN ('YES', 'NO'), police_report_available, NULL) AS police_report_available,
    if(property_damage IN ('YES', 'NO'), property_damage, NULL) AS property_damage,
    COLUMNS('^flag_'), claim.file_path, claim.load_timestamp
FROM ({READ_CLAIMS}) AS claim JOIN raw_policies USING (policy_number)
"""

CLEAN_CLAIMS_WITH_LINEAGE = f"""
FROM ({CONFORMED_CLAIMS})
WHERE COLUMNS(['claimid', 'incident_date', 'claim_logged_on']) IS NOT NULL AND claim_rejected IN ('Y', 'N')
"""

CLEAN_CLAIMS = (
    f"SELECT * EXCLUDE (file_path, load_timestamp) FROM ({CLEAN_CLAIMS_WITH_LINEAGE})"
)

# Validation failure predicates for each feed, as (DROP condition, WARN condition).
CUSTOMER_FAULTS = (
    f"""coalesce(customerid, customer_id, cust_id) IS NULL OR state IS NULL OR (balance >= 0) IS NOT TRUE
    OR coalesce(region, reg) NOT IN {REGION_CODES}""",
    f"""coalesce(city, city_in_state) IS NULL
    OR coalesce(education, edu) NOT IN {EDUCATION_LEVELS}
    OR coalesce(marital_status, marital) NOT IN {MARITAL_STATUSES}
    OR default_flag NOT IN (0, 1) OR hhinsurance NOT IN (0, 1) OR carloan NOT IN (0, 1)""",
)
CAR_FAULTS = (
    f"car_id IS NULL OR name IS NULL OR fuel NOT IN {FUELS}",
    """(km_driven >= 0) IS NOT TRUE OR transmission IS NULL OR NOT (regexp_matches(mileage, '(?is)kmpl|km.*kg')
    AND regexp_matches(engine, '(?i)cc') AND regexp_matches(max_power, '(?i)bhp'))""",
)
POLICY_FAULTS = (
    """policy_number IS NULL OR car_id IS NULL OR customer_id IS NULL
    OR (policy_bind_date <= DATE '2025-01-01' AND policy_annual_premium > 0) IS NOT TRUE""",
    f"""(umbrella_limit >= 0 AND length(policy_state) = 2) IS NOT TRUE
    OR (policy_csl = '100/300' AND umbrella_limit > 5000000) OR policy_csl NOT IN {SINGLE_LIMITS}
    OR policy_deductable NOT IN (500, 1000, 2000)""",
)
SALE_FAULTS = (
    f"""sales_id IS NULL OR car_id IS NULL OR (original_selling_price > 0) IS NOT TRUE
    OR region NOT IN {REGIONS}""",
    f"""'NULL' IN (sold_on, state, city) OR ad_placed_on NOT SIMILAR TO '{TIME_SHAPE}'
    OR seller_type NOT IN {SELLER_TYPES}
    OR owner NOT IN {OWNERS}""",
)
CLAIM_FAULTS = (
    "'NULL' IN (claimid, policyid, incident_date, claim_logged_on) OR claim_rejected NOT IN ('Y', 'N')",
    "false",
)
ODD_CLAIM_DETAILS = f"""
    incident_type NOT IN {INCIDENT_TYPES}
    OR incident_severity NOT IN {SEVERITIES}
    OR authorities_contacted NOT IN {AUTHORITIES}
    OR nullif(collision_type, '?') NOT IN {COLLISION_TYPES}
    OR nullif(police_report_available, '?') NOT IN ('YES', 'NO')
    OR nullif(property_damage, '?') NOT IN ('YES', 'NO')
    OR NOT list_bool_and([
        n SIMILAR TO ' *[+]?[0-9]+ *' FOR n IN [number_of_vehicles_involved, bodily_injuries, witnesses]
    ])
    OR NOT regexp_matches(number_of_vehicles_involved, '[1-9]')
"""

QUARANTINE_CUSTOMERS = _quarantine_sql("raw_customers", *CUSTOMER_FAULTS)
QUARANTINE_CARS = _quarantine_sql("raw_cars", *CAR_FAULTS)
QUARANTINE_POLICIES = _quarantine_sql("raw_policies", *POLICY_FAULTS)
QUARANTINE_SALES = _quarantine_sql("raw_sales", *SALE_FAULTS)
QUARANTINE_CLAIMS = _quarantine_sql("raw_claims", *CLAIM_FAULTS)
QUARANTINE_CLAIMS_WITH_WARNINGS = _quarantine_sql(
    "raw_claims", CLAIM_FAULTS[0], ODD_CLAIM_DETAILS
)

CUSTOMER_FINDINGS = f"""
    (id IS NULL, 'customer_id', 'Missing customer identifier', NULL,
        {_key_value_label_sql(State="state", City="town", File="string_split(file_path, 'landing/')[-1]")}),
    (area NOT IN {REGION_CODES}, 'region', 'Invalid region code', area,
        {_key_value_label_sql(CustomerID="id")}),
    (state IS NULL, 'state', 'Missing state information', NULL, {_key_value_label_sql(CustomerID="id", Region="area")}),
    (balance < 0, 'balance', 'Balance out of valid range', balance::DECIMAL(38, 2)::VARCHAR, {_key_value_label_sql(CustomerID="id")})
"""
CAR_FINDINGS = f"""
    (car_id IS NULL, 'car_id', 'Missing primary key', 'NULL', printf('name=%s|km=%d', name, km_driven)),
    (name IS NULL, 'name', 'Missing car name', 'NULL', {_key_value_label_sql(CarID="car_id", Model="model", Fuel="fuel")}),
    ((km_driven >= 0) IS NOT TRUE, 'km_driven', 'Missing or invalid kilometers driven', km_driven::VARCHAR,
        {_key_value_label_sql(CarID="car_id", Name="name")}),
    (fuel NOT IN {FUELS}, 'fuel', 'Invalid fuel type', fuel,
        {_key_value_label_sql(CarID="car_id", Name="name")})
"""
POLICY_FINDINGS = """
    (policy_number IS NULL, 'policy_number', 'Missing Primary Key', NULL,
        printf('car=%d|customer=%d', car_id, customer_id)),
    (policy_bind_date > DATE '2025-01-01', 'policy_bind_date', 'invalid_date', policy_bind_date::VARCHAR,
        policy_number::VARCHAR),
    (policy_annual_premium <= 0, 'policy_annual_premium', 'invalid_value',
        policy_annual_premium::DECIMAL(38, 2)::VARCHAR, policy_number::VARCHAR),
    (policy_csl IS NULL, 'policy_CSL', 'Policy CSL missing ', NULL, policy_number::VARCHAR)
"""
SALE_FINDINGS = f"""
    (sales_id IS NULL, 'sales_id', 'Missing sales identifier', 'NULL',
        {_key_value_label_sql(CarID="car_id", Region="region", State="state")}),
    ((original_selling_price > 0) IS NOT TRUE, 'original_selling_price', 'Missing or invalid selling price',
        original_selling_price::DECIMAL(38, 2)::VARCHAR, {_key_value_label_sql(SalesID="sales_id", CarID="car_id")}),
    (region NOT IN {REGIONS}, 'Region', 'Invalid region code', region,
        {_key_value_label_sql(SalesID="sales_id", CarID="car_id", State="state")}),
    (car_id IS NULL, 'car_id', 'Missing car identifier', 'NULL',
        {_key_value_label_sql(SalesID="sales_id", Region="region", State="state", City="city")})
"""
CLAIM_FINDINGS = """
    (claimid = 'NULL', 'ClaimID', 'Missing Claim ID', 'NULL',
        printf('ClaimID is %s and incident logged in %s', policyid, regexp_extract(incident_date, '^[^:]*'))),
    (policyid = 'NULL', 'PolicyID', 'Missing Policy ID', claimid,
        printf('ClaimID is %s and incident logged in %s', claimid, regexp_extract(incident_date, '^[^:]*'))),
    (claim_rejected NOT IN ('Y', 'N'), 'Claim_Rejected', 'Invalid rejection flag', claim_rejected, ids),
    (incident_date = 'NULL', 'incident_date', 'Missing incident date', 'NULL', ids),
    (claim_logged_on = 'NULL', 'Claim_Logged_On', 'Missing claim logged date', 'NULL', ids)
"""
LABELLED_CLAIMS = "SELECT *, printf('ClaimID is %s and PolicyID is %s', claimid, policyid) AS ids FROM raw_claims"

ISSUES_CUSTOMERS = _issues_sql(
    "bronze.customers", f"({SENT_CUSTOMERS})", CUSTOMER_FINDINGS
)
ISSUES_CARS = _issues_sql("bronze.cars", "raw_cars", CAR_FINDINGS)
ISSUES_POLICIES = _issues_sql("bronze.policy", "raw_policies", POLICY_FINDINGS)
ISSUES_SALES = _issues_sql("bronze.sales", "raw_sales", SALE_FINDINGS)
ISSUES_CLAIMS = _issues_sql("bronze.claims", f"({LABELLED_CLAIMS})", CLAIM_FINDINGS)

ISSUES_COMBINED = " UNION ALL ".join(
    [ISSUES_CUSTOMERS, ISSUES_CARS, ISSUES_POLICIES, ISSUES_SALES, ISSUES_CLAIMS]
)

ISSUES_CAPPED = f"""
FROM ({ISSUES_COMBINED})
QUALIFY table_name NOT IN ('bronze.claims', 'bronze.customers') OR row_number() OVER (
    PARTITION BY table_name
    ORDER BY file_loaded_date, file_path, column_name, record_id NULLS FIRST, issue_value NULLS FIRST
) <= 5
"""
