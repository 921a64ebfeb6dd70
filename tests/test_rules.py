"""Business rule tests with hand-computed expected results. Each case overrides fields of a valid baseline row."""

from datetime import date

import pytest

from motorlake.insurance import (
    anomalies,
    audits,
    cars,
    claims,
    customers,
    kpis,
    policies,
    sales,
)
from motorlake.insurance.dimensions import DIM_CARS, FACT_CLAIMS
from motorlake.operators import quality
from tests.support import create_raw_df, collect_dicts, collect_sorted_tuples

RUN_DATE = date(2025, 1, 1)

# Cases per feed: (field overrides, whether the row reaches silver, quarantine actions, issue log columns).
EXPECTED_OUTCOMES = {
    "customers": [
        ({}, True, [], []),
        ({"region": "W"}, True, [], []),
        ({"region": " east "}, True, ["DROP"], ["region"]),
        ({"region": "N"}, False, ["DROP"], ["region"]),
        ({"region": None}, False, [], []),
        ({"customerid": None, "cust_id": 5}, True, [], []),
        ({"customerid": None}, False, ["DROP"], ["customer_id"]),
        ({"education": "single", "marital_status": "tertiary"}, True, ["WARN"], []),
        ({"state": None, "city": None}, False, ["DROP", "WARN"], ["state"]),
        ({"balance": -1.0}, False, ["DROP"], ["balance"]),
        ({"balance": None}, False, ["DROP"], []),
    ],
    "cars": [
        ({}, True, [], []),
        ({"car_id": None, "name": None}, False, ["DROP"], ["car_id", "name"]),
        ({"km_driven": 0}, False, [], []),
        ({"km_driven": -1}, False, ["WARN"], ["km_driven"]),
        ({"km_driven": None}, False, ["WARN"], ["km_driven"]),
        ({"fuel": "Electric"}, False, ["DROP"], ["fuel"]),
        ({"fuel": None}, False, [], []),
        ({"engine": "1200"}, True, ["WARN"], []),
        ({"engine": None}, True, [], []),
    ],
    "policies": [
        ({"policy_bind_date": RUN_DATE}, True, [], []),
        ({"policy_bind_date": date(2025, 1, 2)}, False, ["DROP"], ["policy_bind_date"]),
        ({"policy_number": None}, False, ["DROP"], ["policy_number"]),
        ({"policy_annual_premium": 0.0}, True, ["DROP"], ["policy_annual_premium"]),
        ({"policy_annual_premium": None}, False, ["DROP"], []),
        ({"policy_csl": None}, False, [], ["policy_CSL"]),
        ({"policy_state": "Ohio"}, True, ["WARN"], []),
        ({"policy_csl": "100/300", "umbrella_limit": 5_000_000}, True, [], []),
        ({"policy_csl": "100/300", "umbrella_limit": 5_000_001}, True, ["WARN"], []),
    ],
    "sales": [
        ({}, True, [], []),
        ({"sales_id": None, "car_id": None}, False, ["DROP"], ["car_id", "sales_id"]),
        ({"original_selling_price": 0.0}, True, ["DROP"], ["original_selling_price"]),
        ({"region": "E"}, False, ["DROP"], ["Region"]),
        ({"sold_on": "NULL"}, True, ["WARN"], []),
        ({"sold_on": None}, True, [], []),
        ({"ad_placed_on": "99-99-9999 99:99"}, True, [], []),
        ({"ad_placed_on": "2021-01-30 23:50"}, True, ["WARN"], []),
    ],
    "claims": [
        ({}, True, [], []),
        ({"claimid": "NULL"}, False, ["DROP"], ["ClaimID"]),
        ({"policyid": "NULL"}, False, ["DROP"], ["PolicyID"]),
        ({"policyid": " 0500 "}, True, [], []),
        ({"policyid": "501"}, False, [], []),
        ({"claim_rejected": "?"}, False, ["DROP"], ["Claim_Rejected"]),
        ({"incident_date": "NULL"}, False, ["DROP"], ["incident_date"]),
        ({"incident_date": None}, False, [], []),
        ({"claim_logged_on": "NULL"}, False, ["DROP"], ["Claim_Logged_On"]),
        (
            {"claim_processed_on": "NULL", "incident_type": "Flood", "witnesses": "-1"},
            True,
            [],
            [],
        ),
    ],
}


def clean_claims(spark, *overrides):
    return claims.clean(
        create_raw_df(spark, "raw_claims", *overrides),
        create_raw_df(spark, "raw_policies", {}),
    )


@pytest.mark.parametrize("feed", EXPECTED_OUTCOMES)
def test_routes_rows_to_silver_quarantine_and_issue_log(spark, feed):
    cases = {
        str(overrides): (overrides, *outcome)
        for overrides, *outcome in EXPECTED_OUTCOMES[feed]
    }
    raw_df = create_raw_df(
        spark,
        f"raw_{feed}",
        *({**case[0], "file_path": label} for label, case in cases.items()),
    )
    clean = {
        "customers": customers.clean,
        "cars": cars.clean,
        "policies": lambda df: policies.clean(df, RUN_DATE),
        "sales": sales.clean,
        "claims": lambda df: claims.clean(
            df, create_raw_df(spark, "raw_policies", {}), carry=("file_path",)
        ),
    }[feed]
    rules = audits.get_rules_by_feed(RUN_DATE)[feed]

    assert collect_sorted_tuples(clean(raw_df), "file_path") == sorted(
        (label,) for label, case in cases.items() if case[1]
    )
    assert collect_sorted_tuples(
        quality.quarantine(raw_df, rules), "file_path", "validation_action"
    ) == sorted((label, action) for label, case in cases.items() for action in case[2])
    assert collect_sorted_tuples(
        quality.issue_log(raw_df, rules), "file_path", "column_name"
    ) == sorted((label, column) for label, case in cases.items() for column in case[3])


def test_identical_violations_get_unique_issue_ids_and_remediation_details(spark):
    issues = collect_dicts(
        quality.issue_log(
            create_raw_df(spark, "raw_cars", *[{"fuel": "Coal"}] * 50), cars.RULES
        )
    )
    assert len({issue["issue_id"] for issue in issues}) == 50
    assert {(issue["issue_value"], issue["record_id"]) for issue in issues} == {
        ("Coal", "CarID:7|Name:Comet LX")
    }
    assert all(issue["business_context"] and issue["suggested_fix"] for issue in issues)


def test_null_expectation_result_counts_as_failure(spark):
    cars_df = create_raw_df(
        spark, "raw_cars", {}, {"fuel": None}, {"fuel": "Coal", "engine": None}
    )
    failure_counts = dict(
        collect_sorted_tuples(
            quality.expectation_metrics(cars_df, cars.RULES.expectations),
            "rule_name",
            "failed_rows",
        )
    )
    assert {name: count for name, count in failure_counts.items() if count} == {
        "valid_fuel": 2,
        "valid_engine_format": 1,
    }


def test_conforms_customers_with_missing_source_columns(spark):
    raw_df = create_raw_df(
        spark,
        "raw_customers",
        {"reg": " c ", "education": "married", "marital_status": None},
    )
    conformed_df = customers.conform(raw_df.drop("region", "cust_id", "edu"))
    columns = ("customer_id", "region", "education", "marital_status")
    assert collect_sorted_tuples(conformed_df, *columns) == [
        (101, "Central", None, "married")
    ]


def test_claim_dates_are_derived_from_policy_bind_date(spark):
    columns = (
        "incident_date",
        "claim_logged_on",
        "claim_processed_on",
        "days_to_process_claim",
    )
    assert collect_sorted_tuples(
        clean_claims(spark, {}, {"claim_processed_on": "NULL"}), *columns
    ) == [
        (date(2020, 1, 21), date(2020, 2, 2), date(2020, 2, 7), -19),
        (date(2020, 1, 21), date(2020, 2, 2), None, None),
    ]


def test_duplicate_policy_fans_out_claims_in_silver_but_not_in_fact_table(spark):
    silver_df = claims.clean(
        create_raw_df(
            spark, "raw_claims", {"claim_processed_on": "NULL"}, {"claim_rejected": "Y"}
        ),
        create_raw_df(
            spark, "raw_policies", {}, {"policy_bind_date": date(2020, 1, 2)}
        ),
    )
    assert silver_df.count() == 4
    columns = (
        "incident_date",
        "claim_processed_on",
        "claim_rejected",
        "flag_unprocessed_claim",
    )
    assert collect_sorted_tuples(FACT_CLAIMS.merge(silver_df), *columns) == [
        (date(2020, 1, 22), date(2020, 2, 8), "Y", 1)
    ]


def test_fraud_flags_are_computed_from_raw_strings(spark):
    unflagged = {"incident_severity": "Major Damage"}
    cases = [
        ({**unflagged, "police_report_available": "?"}, "flag_high_amount_no_report"),
        ({**unflagged, "police_report_available": None}, None),
        (
            {
                **unflagged,
                "incident_type": "Vehicle Theft",
                "authorities_contacted": "None",
            },
            "flag_theft_no_authority",
        ),
        ({"injury": "20000.01"}, "flag_damage_severity_mismatch"),
        ({"injury": "20000"}, None),
        ({"injury": "15001", "witnesses": " 0"}, "flag_no_witness_high_claim"),
        ({**unflagged, "claim_processed_on": None}, "flag_unprocessed_claim"),
    ]
    flagged_rows = collect_dicts(
        claims.compute_fraud_flags(
            create_raw_df(spark, "raw_claims", *(overrides for overrides, _ in cases))
        )
    )
    triggered_flags = [
        [name for name in claims.FLAG_CONDITIONS if row[name]] for row in flagged_rows
    ]
    assert triggered_flags == [[name] if name else [] for _, name in cases]


def test_optional_warning_rules_quarantine_invalid_claim_details(spark):
    raw_df = create_raw_df(
        spark,
        "raw_claims",
        {},
        {"collision_type": "?"},
        {"incident_type": "Flood"},
        {"witnesses": "-1"},
    )
    quarantined_df = quality.quarantine(raw_df, claims.RULES_WITH_WARNINGS)
    assert collect_sorted_tuples(
        quarantined_df, "incident_type", "witnesses", "validation_action"
    ) == [
        ("Flood", "1", "WARN"),
        ("Parked Car", "-1", "WARN"),
    ]


@pytest.mark.parametrize(
    ("thresholds", "score", "priority", "first_label"),
    [
        ((None, None, None), 45, "MEDIUM", "Severity Mismatch"),
        ((21000.0, 3000.0, 500.0), 45, "MEDIUM", "Severity Mismatch"),
        ((21000.0, 3000.0, 499.0), 60, "HIGH", "High Property Damage"),
        ((0.0, 0.0, 0.0), 105, "HIGH", "High Injury Outlier"),
    ],
)
def test_anomaly_score_sums_triggered_rule_weights(
    spark, thresholds, score, priority, first_label
):
    claim_df = clean_claims(spark, {"bodily_injuries": "0"})
    [scored] = collect_dicts(
        anomalies.score_claims(
            claim_df, dict(zip(anomalies.OUTLIER_AMOUNT_COLUMNS, thresholds))
        )
    )
    labels = scored["triggered_rules"].split(", ")
    assert (scored["claim_amount"], scored["anomaly_score"], scored["priority"]) == (
        24500,
        score,
        priority,
    )
    assert labels[0] == first_label
    assert (
        sum(rule.weight for rule in anomalies.SCORE_RULES if rule.label in labels)
        == score
    )


def test_sale_measures(spark):
    listings_df = create_raw_df(
        spark,
        "raw_sales",
        {},
        {"sales_id": 2, "sold_on": "NULL"},
        {"sales_id": 3, "sold_on": None},
    )
    columns = (
        "sales_id",
        "ad_placed_date_key",
        "sold_date_key",
        "days_to_sell",
        "is_sold",
    )
    assert collect_sorted_tuples(
        sales.compute_sale_measures(listings_df), *columns
    ) == [
        (1, 20210130, 20210202, 3, True),
        (2, 20210130, None, None, False),
        (3, 20210130, None, None, True),
    ]
    assert collect_sorted_tuples(
        sales.compute_sale_measures(listings_df, null_is_unsold=True).filter("is_sold"),
        "sales_id",
    ) == [(1,)]


def test_dimension_merge_takes_max_per_column(spark):
    versions_df = create_raw_df(
        spark, "raw_cars", {"engine": "998 CC"}, {"km_driven": 50000, "seats": None}
    )
    assert collect_sorted_tuples(
        DIM_CARS.merge(versions_df), "km_driven", "engine", "seats"
    ) == [(50000, "998 CC", 5)]


def test_claim_metrics(spark):
    facts_df = clean_claims(
        spark, {"claim_rejected": "Y"}, {"injury": "?"}, {"claim_processed_on": "NULL"}
    )
    assert collect_sorted_tuples(kpis.compute_claim_metrics(facts_df)) == [
        (3, 1, 33.33, 2, -19.0, 49000.0, 3)
    ]
    assert collect_sorted_tuples(
        kpis.compute_claim_metrics(facts_df, "claim_processed_in_days"),
        "avg_processing_days",
    ) == [(5.0,)]
    assert collect_sorted_tuples(kpis.compute_claim_metrics(facts_df.limit(0))) == [
        (0, 0, None, 0, None, None, 0)
    ]
