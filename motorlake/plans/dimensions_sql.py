"""DuckDB SQL for the dimension and fact tables. The queries read views named after the raw tables."""

from motorlake.plans.cleaning_sql import (
    CLEAN_CARS,
    CLEAN_CLAIMS,
    CLEAN_CUSTOMERS,
    CLEAN_POLICIES,
    CLEAN_SALES,
)


def _merge_by_key_sql(key: str, source_sql: str) -> str:
    return f"SELECT {key}, max(COLUMNS(* EXCLUDE ({key}))) FROM ({source_sql}) GROUP BY {key}"


def _parse_listing_date_sql(column: str) -> str:
    parsed = f"try_strptime({column}, '%d-%m-%Y %H:%M')"
    return f"CASE WHEN strftime({parsed}, '%d-%m-%Y %H:%M') = {column} THEN {parsed}::DATE END"


CUSTOMER_RECORDS = (
    f"SELECT * EXCLUDE (file_path, load_timestamp) FROM ({CLEAN_CUSTOMERS})"
)
CAR_RECORDS = (
    f"SELECT * EXCLUDE (rescued_data, file_path, load_timestamp) FROM ({CLEAN_CARS})"
)
POLICY_RECORDS = f"SELECT * EXCLUDE (rescued_data, file_path, load_timestamp) FROM ({CLEAN_POLICIES})"

DIM_CUSTOMERS = _merge_by_key_sql("customer_id", CUSTOMER_RECORDS)
DIM_CARS = _merge_by_key_sql("car_id", CAR_RECORDS)
DIM_POLICY = _merge_by_key_sql("policy_number", POLICY_RECORDS)
FACT_CLAIMS = _merge_by_key_sql("claimid", CLEAN_CLAIMS)

FACT_SALES = f"""
SELECT DISTINCT sales_id, car_id, region, state, city,
    strftime(listed, '%Y%m%d')::INT AS ad_placed_date_key, strftime(sold, '%Y%m%d')::INT AS sold_date_key,
    seller_type, owner, original_selling_price, original_selling_price AS net_selling_price,
    sold_on IS DISTINCT FROM 'NULL' AS is_sold, (sold - listed)::INT AS days_to_sell
FROM (SELECT *, {_parse_listing_date_sql("ad_placed_on")} AS listed, {_parse_listing_date_sql("sold_on")} AS sold FROM ({CLEAN_SALES}))
"""

DELIVERED = "load_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'"

MERGE_POLICY_CHANGES = f"""
WITH existing AS ({_merge_by_key_sql("policy_number", f"{POLICY_RECORDS} WHERE NOT {DELIVERED}")}),
merged AS ({DIM_POLICY}),
delivery AS (SELECT policy_number, count(*) AS delivered_rows FROM ({CLEAN_POLICIES}) WHERE {DELIVERED} GROUP BY ALL)
SELECT merged.*,
    CASE
        WHEN policy_number NOT IN (SELECT policy_number FROM existing) THEN 'insert'
        WHEN policy_number IN (SELECT policy_number FROM (FROM merged INTERSECT FROM existing)) THEN 'unchanged'
        ELSE 'update'
    END AS change_type,
    delivered_rows
FROM merged JOIN delivery USING (policy_number)
"""

POLICY_HISTORY = f"""
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY valid_from) AS n
    FROM (
        SELECT DISTINCT ON (policy_number, valid_from) * EXCLUDE (rescued_data, file_path, load_timestamp),
            make_timestamp(epoch_us(load_timestamp))::DATE AS valid_from
        FROM ({CLEAN_POLICIES})
        ORDER BY load_timestamp DESC, COLUMNS(*) DESC NULLS LAST
    )
),
changes AS (SELECT * EXCLUDE (valid_from) FROM loads EXCEPT SELECT * EXCLUDE (valid_from, n), n + 1 FROM loads)
SELECT policy_number, (row_number() OVER in_order)::INT AS version_no, * EXCLUDE (policy_number, n),
    lead(valid_from) OVER in_order AS valid_to
FROM loads SEMI JOIN changes USING (policy_number, n)
WINDOW in_order AS (PARTITION BY policy_number ORDER BY n)
"""

DIM_DATE = f"""
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::INT AS year,
    quarter(day)::INT AS quarter, month(day)::INT AS month, week(day)::INT AS iso_week, isodow(day)::INT AS iso_weekday
FROM (SELECT DISTINCT unnest([{_parse_listing_date_sql("ad_placed_on")}, {_parse_listing_date_sql("sold_on")}]) AS day FROM ({CLEAN_SALES}))
WHERE day NOTNULL
"""
