"""Schemas for the five source feeds delivered by branches.

Exports use the literal string NULL for missing values. It is read as an ordinary string, and data quality rules
distinguish it from a real null by quoting it in their SQL: ``'NULL'``.
"""

from motorlake.sources.landing import Feed

# Regions where the insurer operates.
REGIONS = ("Central", "East", "South", "West")

CUSTOMERS = Feed(
    name="customers",
    keyword="customers",
    file_format="csv",
    id_columns=("customerid", "customer_id", "cust_id"),
    columns={
        "customerid": "bigint",
        "customer_id": "bigint",
        "cust_id": "bigint",
        "region": "string",
        "reg": "string",
        "state": "string",
        "city": "string",
        "city_in_state": "string",
        "education": "string",
        "edu": "string",
        "marital_status": "string",
        "marital": "string",
        "job": "string",
        "default_flag": "int",
        "balance": "double",
        "hhinsurance": "int",
        "carloan": "int",
    },
    other_headers={"default_flag": "default"},
)

CARS = Feed(
    name="cars",
    keyword="cars",
    file_format="csv",
    id_columns=("car_id",),
    columns={
        "car_id": "bigint",
        "name": "string",
        "km_driven": "int",
        "fuel": "string",
        "transmission": "string",
        "mileage": "string",
        "engine": "string",
        "max_power": "string",
        "torque": "string",
        "seats": "int",
        "model": "string",
    },
)

POLICIES = Feed(
    name="policies",
    keyword="policy",
    file_format="csv",
    id_columns=("policy_number",),
    columns={
        "policy_number": "bigint",
        "policy_bind_date": "date",
        "policy_state": "string",
        "policy_csl": "string",
        "policy_deductable": "int",
        "policy_annual_premium": "double",
        "umbrella_limit": "int",
        "car_id": "bigint",
        "customer_id": "bigint",
    },
)

SALES = Feed(
    name="sales",
    keyword="sales",
    file_format="csv",
    id_columns=("sales_id",),
    columns={
        "sales_id": "bigint",
        "ad_placed_on": "string",
        "sold_on": "string",
        "original_selling_price": "double",
        "region": "string",
        "state": "string",
        "city": "string",
        "seller_type": "string",
        "owner": "string",
        "car_id": "bigint",
    },
    drops_blank_rows=True,
)

CLAIMS = Feed(
    name="claims",
    keyword="claims",
    file_format="json",
    id_columns=("claimid",),
    columns={
        "claimid": "string",
        "policyid": "string",
        "incident_date": "string",
        "claim_logged_on": "string",
        "claim_processed_on": "string",
        "incident_state": "string",
        "incident_city": "string",
        "incident_type": "string",
        "collision_type": "string",
        "incident_severity": "string",
        "authorities_contacted": "string",
        "police_report_available": "string",
        "property_damage": "string",
        "claim_rejected": "string",
        "injury": "string",
        "property": "string",
        "vehicle": "string",
        "number_of_vehicles_involved": "string",
        "bodily_injuries": "string",
        "witnesses": "string",
    },
)

FEEDS = (CUSTOMERS, CARS, POLICIES, SALES, CLAIMS)
