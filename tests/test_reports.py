"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import UTC, date, datetime

import pytest

from motorlake.plans import (
    audits,
    cleaning,
    dimensions,
    insights,
    landing,
    marts,
    retrieval,
)
from tests.support import LOAD_TIMESTAMP, collect_sorted_tuples, write_extract

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3))


def rows(df, *columns):
    collected_rows = collect_sorted_tuples(df, *columns)
    assert len(collected_rows) == len(set(collected_rows))
    return set(collected_rows)


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    landing_files = [
        ("a/cars_1.csv", JANUARY, "Car_ID,seen,ok\n1,2024-02-29,TRUE\n-2,,false"),
        ("b/cars_copy.csv", MARCH, "Car_ID,seen,ok\n1,2024-02-29,TRUE\n-2,,false"),
        ("cars_sales.csv", FEBRUARY, f"car_id,big,none\n1.5,{'9' * 309}"),
        ("cars/Cars.csv", JANUARY, "é"),
        ("claims.json", JANUARY, '{"ClaimID": null}'),
        ("claims_cut.json", MARCH, ""),
    ]
    return write_extract(tmp_path_factory.mktemp("files"), landing_files=landing_files)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    late_file = {"file_path": "late.csv", "load_timestamp": MARCH}
    return write_extract(
        tmp_path_factory.mktemp("dirty"),
        raw_customers=[
            *(
                {"customerid": customer_id, "balance": -1.0}
                for customer_id in range(1, 6)
            ),
            {"customerid": 0, "balance": -1.0, "carloan": 2} | late_file,
            {"region": "e", "city": None},
            {"education": "single", "marital_status": "primary", "default_flag": None},
        ],
        raw_cars=[
            {},
            {"km_driven": 0},
            {"fuel": "Coal"},
            {"fuel": "Coal", "engine": "1200"} | late_file,
        ],
        raw_policies=[
            {},
            {"policy_csl": "100/300", "umbrella_limit": 5_000_001},
            {
                "policy_number": 7,
                "policy_bind_date": date(2025, 1, 2),
                "policy_deductable": 750,
            },
        ],
        raw_sales=[
            {},
            {"sold_on": None, "ad_placed_on": "31-02-2021 99:99"},
            {"region": None, "owner": "Nobody"},
        ],
        raw_claims=[
            {"witnesses": "0", "collision_type": "?"},
            {"claim_rejected": "y"},
            {"policyid": "404"},
        ],
    )


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write two customers, three policies, four claims and five listings. The default claim amount is 24,500."""
    open_listing = {"sold_on": "NULL", "ad_placed_on": "22-12-2024 10:00"}
    return write_extract(
        tmp_path_factory.mktemp("book"),
        raw_customers=[
            {},
            {"balance": 300.0},
            {"customerid": 102, "region": "W", "balance": 0.01, "default_flag": 2},
        ],
        raw_cars=[{}],
        raw_policies=[
            {"policy_annual_premium": 1000.0},
            {
                "policy_number": 501,
                "policy_annual_premium": 400.0,
                "load_timestamp": JANUARY,
            },
            {
                "policy_number": 501,
                "policy_annual_premium": 400.0,
                "load_timestamp": FEBRUARY,
            },
            {
                "policy_number": 501,
                "policy_annual_premium": 300.0,
                "load_timestamp": MARCH,
            },
            {
                "policy_number": 502,
                "policy_annual_premium": 0.0,
                "policy_state": None,
                "customer_id": 999,
            },
        ],
        raw_claims=[
            {"claimid": "1"},
            {"claimid": "1"},
            {
                "claimid": "2",
                "claim_rejected": "Y",
                "claim_processed_on": "40",
                "injury": "100",
            },
            {
                "claimid": "3",
                "claim_processed_on": "NULL",
                "injury": "NULL",
                "claim_logged_on": "1",
            },
            {
                "claimid": "4",
                "policyid": "502",
                "claim_processed_on": "0",
                "incident_state": None,
            },
        ],
        raw_sales=[
            {},
            {"sold_on": "NULL"},
            {
                "sales_id": 2,
                "sold_on": "09-02-2021 12:00",
                "original_selling_price": 5000.0,
            },
            {
                "sales_id": 3,
                "sold_on": "29-01-2021 12:00",
                "original_selling_price": 0.0,
            },
            {"sales_id": 4} | open_listing,
            {"sales_id": 4, "original_selling_price": 16000.0} | open_listing,
            {"sales_id": 5, "car_id": 8, "sold_on": "NULL", "ad_placed_on": "soon"},
        ],
    )


def test_files_are_routed_by_filename_only(spark, files):
    assert rows(landing.route_landing_files(spark, files)) == {
        ("a/cars_1.csv", "cars", 42, JANUARY),
        ("b/cars_copy.csv", "cars", 42, MARCH),
        ("cars_sales.csv", "cars", 329, FEBRUARY),
        ("cars_sales.csv", "sales", 329, FEBRUARY),
        ("cars/Cars.csv", "none", 2, JANUARY),
        ("claims.json", "claims", 17, JANUARY),
        ("claims_cut.json", "claims", 0, MARCH),
    }


def test_type_inference_uses_all_values_regardless_of_length(spark, files):
    assert rows(
        landing.infer_column_types(spark, files).filter("feed = 'cars'").drop("feed")
    ) == {
        ("car_id", 5, 4, 5, 0, 0, "double"),
        ("seen", 2, 0, 0, 2, 0, "date"),
        ("ok", 4, 0, 0, 0, 4, "boolean"),
        ("big", 1, 0, 1, 0, 0, "double"),
        ("none", 0, 0, 0, 0, 0, "string"),
    }


def test_schema_drift_history_and_duplicate_deliveries(spark, files):
    history_df = landing.schema_drift_history(spark, files).filter(
        "feed != 'sales' AND field NOT IN ('ok', 'none')"
    )
    assert rows(history_df) == {
        ("cars", "car_id", "a/cars_1.csv", JANUARY, MARCH, 3, 0, False),
        ("cars", "seen", "a/cars_1.csv", JANUARY, MARCH, 2, 1, False),
        ("cars", "big", "cars_sales.csv", FEBRUARY, FEBRUARY, 1, 2, True),
        ("claims", "claimid", "claims.json", JANUARY, JANUARY, 1, 0, False),
    }
    duplicates = rows(landing.duplicate_deliveries(spark, files))
    assert duplicates == {("cars", "b/cars_copy.csv", MARCH, "a/cars_1.csv", JANUARY)}


@pytest.mark.parametrize(
    ("query", "rules", "checked", "failures"),
    [
        (
            audits.expectations_customers,
            10,
            8,
            {"balance": 6, "city": 1, "default_flag": 1, "carloan_flag": 1},
        ),
        (
            audits.expectations_policies,
            11,
            3,
            {"bind_date": 1, "deductible": 1, "umbrella_csl": 1},
        ),
        (
            audits.expectations_sales,
            10,
            3,
            {"region": 1, "sold_on_format": 1, "owner": 1},
        ),
        (
            audits.expectations_claims,
            14,
            4,
            {"claim_rejected": 2, "collision_type": 2, "witnesses": 2},
        ),
    ],
)
def test_expectations_count_failed_rows_per_rule(
    spark, dirty, query, rules, checked, failures
):
    counts = rows(query(spark, dirty))
    assert len(counts) == rules and {row[2] for row in counts} == {checked}
    assert {
        name.removeprefix("valid_"): failed for name, _, _, failed in counts if failed
    } == failures


def test_issue_limit_keeps_earliest_issues_and_applies_only_to_configured_feeds(
    spark, dirty
):
    issues = collect_sorted_tuples(
        cleaning.issues_capped(spark, dirty), "table_name", "record_id"
    )
    customer_record_ids = [
        record_id for table, record_id in issues if table == "bronze.customers"
    ]
    assert customer_record_ids == [f"CustomerID:{n}" for n in range(1, 6)]
    assert [table for table, _ in issues].count("bronze.cars") == 2


def test_issue_rates_and_file_quality_scorecard(spark, dirty):
    rates_df = (
        audits.issue_rates(spark, dirty)
        .filter("table_name = 'bronze.cars'")
        .drop("table_name", "rule_name")
    )
    assert rows(rates_df) == {("fuel", 2, 4, 0.5, 2, LOAD_TIMESTAMP, MARCH)}
    assert rows(
        audits.file_quality_scorecard(spark, dirty)
        .filter("entity = 'cars'")
        .drop("entity")
    ) == {
        ("/data/landing/a/file.csv", LOAD_TIMESTAMP, 3, 1, 0, 1, 1 / 3, 0.5),
        ("late.csv", MARCH, 1, 1, 1, 1, 1.0, 0.5),
    }


def test_reconciliation_detects_silently_dropped_rows(spark, dirty):
    assert rows(
        audits.quality_reconciliation(spark, dirty).filter(
            "entity IN ('cars', 'claims')"
        )
    ) == {
        ("cars", True, False, False, False, 1),
        ("cars", False, False, False, False, 1),
        ("cars", False, True, False, True, 1),
        ("cars", False, True, True, True, 1),
        ("claims", True, False, False, False, 1),
        ("claims", False, True, False, True, 1),
        ("claims", False, False, False, False, 1),
    }


def test_policy_history_and_date_dimension(spark, book):
    history_df = dimensions.policy_history(spark, book).filter("policy_number = 501")
    assert rows(
        history_df, "version_no", "policy_annual_premium", "valid_from", "valid_to"
    ) == {
        (1, 400.0, JANUARY.date(), MARCH.date()),
        (2, 300.0, MARCH.date(), None),
    }
    date_rows = collect_sorted_tuples(dimensions.dim_date(spark, book))
    assert [row[0] for row in date_rows] == [
        20210129,
        20210130,
        20210202,
        20210209,
        20241222,
    ]
    assert date_rows[-1] == (20241222, date(2024, 12, 22), 2024, 4, 12, 51, 7)


def test_kpis(spark, book):
    assert rows(insights.kpi_policy_portfolio(spark, book)) == {(3, 466.67, 1400.0, 3)}
    assert rows(insights.kpi_customer_profile(spark, book)) == {
        (2, 150.01, 2, 2, 100.0)
    }
    assert rows(
        insights.kpi_claims_performance(spark, book),
        "rejected_claims",
        "rejection_rate_pct",
    ) == {(1, 25.0)}
    assert rows(
        insights.kpi_claims_performance(spark, book, rejected_value="Yes"),
        "rejected_claims",
    ) == {(0,)}


def test_claims_by_region_and_loss_ratios(spark, book):
    assert rows(marts.claims_performance_by_region(spark, book)) == {
        ("East", date(2020, 1, 1), 1, 0, 0.0, None, None),
        ("East", date(2020, 2, 1), 2, 1, 50.0, 22.5, 28100.0),
        ("Unknown", date(2020, 2, 1), 1, 0, 0.0, 0.0, 24500.0),
    }
    assert rows(marts.loss_ratio_by_coverage(spark, book)) == {
        ("OH", "250/500", 2, 1400.0, 2, 28000.0, 20.0),
        (None, "250/500", 1, 0.0, 1, 24500.0, None),
    }


def test_claim_backlog_and_development_triangle(spark, book):
    assert rows(marts.claim_backlog_daily(spark, book)) == {
        ("OH", date(2020, 1, 22), 1, 0, 1),
        ("OH", date(2020, 2, 2), 2, 0, 3),
        ("OH", date(2020, 2, 7), 0, 1, 2),
        ("OH", date(2020, 3, 13), 0, 1, 1),
        (None, date(2020, 2, 2), 1, 1, 0),
    }
    assert rows(marts.claim_development(spark, book)) == {
        (date(2020, 1, 1), 1, 2, 49000.0, 49000.0, 0.5),
        (date(2020, 1, 1), 2, 1, 0.0, 49000.0, 0.75),
    }


def test_customer_overview(spark, book):
    assert rows(marts.customer_overview(spark, book)) == {
        (101, "East", 2, 1, 1400.0, 3, 1, 31600.0, date(2020, 1, 21)),
        (102, "West", 0, 0, 0.0, 0, 0, 0.0, None),
    }


def test_sales_by_model_and_unsold_listings(spark, book):
    assert rows(marts.sales_by_model_and_region(spark, book)) == {
        ("Comet", "East", 4, 3, 0.75, 10000.0, 6.5),
        (None, "East", 1, 0, 0.0, None, None),
    }
    assert rows(marts.unsold_listing_ageing(spark, book)) == {
        (4, 7, "Comet", "East", 16000.0, date(2024, 12, 22), 10),
        (5, 8, None, "East", 15000.0, None, None),
    }


def test_question_figures_aggregate_policies_matching_parsed_filters(spark, tmp_path):
    other_policies = [
        {
            "policy_number": 501,
            "policy_annual_premium": 99.5,
            "policy_state": None,
            "policy_deductable": 500,
        }
    ]
    questions = [
        "How many are there?",
        "POLICY NUMBER 0500 (oh), or policy 501?",
        "Is policy 501 in (OH)?",
        "And policy 7?",
        "250/500 with a $1,000 Deductible",
        "policy 99999999999999999999",
        "\xa0",
    ]
    data_dir = write_extract(
        tmp_path,
        raw_policies=[{}, *other_policies],
        policy_questions=list(enumerate(questions)),
    )
    assert rows(retrieval.policy_question_figures(spark, data_dir)) == {
        (0, None, None, None, None, 2, 650.0, 99.5, 1200.5),
        (1, 500, "OH", None, None, 1, 1200.5, 1200.5, 1200.5),
        (2, 501, "OH", None, None, 0, None, None, None),
        (3, 7, None, None, None, 0, None, None, None),
        (4, None, None, "250/500", 1000, 1, 1200.5, 1200.5, 1200.5),
        (5, None, None, None, None, 0, None, None, None),
    }


def test_history_report_groups_by_normalized_text_and_logs_each_question_once(
    spark, warehouse, tmp_path
):
    zero_vector = [0.0] * 32
    unit_vector = [1.0] + [0.0] * 31
    questions = [
        (1, " Is HAIL\xa0 covered?", zero_vector),
        (2, "is hail covered?", unit_vector),
        (3, None, [2.0] + [0.0] * 31),
    ]
    data_dir = write_extract(
        tmp_path,
        policy_chunks=[(10, 0, "a", zero_vector), (9, 0, "b", unit_vector)],
        policy_questions=questions,
    )
    for _ in range(2):
        assert rows(
            retrieval.question_history_report(
                spark, data_dir, warehouse.root, low_confidence=0.5
            )
        ) == {
            ("is hail covered?", 2, 2, "9,10", 1 / 1.5, 1 / 1.5, 0),
            ("", 1, 1, "9,10", 1 / 3.5, 1 / 3.5, 1),
        }
