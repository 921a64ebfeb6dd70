"""Incremental load cost and correctness: small batches, late-arriving data, reruns, and withdrawn files."""

from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from motorlake.insurance.feeds import CLAIMS
from motorlake.jobs import monitoring, withdrawal
from motorlake.jobs.gold import INSERT_TIMESTAMP_COLUMN, build_explanation_report
from motorlake.plans import (
    audits,
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    insights,
    landing,
)
from motorlake.session import BATCH_BYTES_SETTING, settings
from tests.support import (
    LOAD_TIMESTAMP,
    VALID_ROWS,
    assert_same_rows,
    deliver,
    get_input_files,
    create_df,
    create_raw_table,
    run_sql,
    collect_sorted_tuples,
    write_extract,
)

LATER_LOAD_TIMESTAMP = datetime(2024, 9, 1, tzinfo=UTC)
NUMBERS = range(30_000_000_000, 30_000_060_000)


@pytest.fixture
def data(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def send(tmp_path):
    def deliver_rows(**tables):
        for name, overrides in tables.items():
            deliver(
                tmp_path / "data" / f"{name}.parquet", create_raw_table(name, overrides)
            )

    return deliver_rows


@contextmanager
def unreadable_below(table, key, lowest):
    """Temporarily corrupt files whose keys are all below ``lowest`` and yield the fraction of rows they hold."""
    keys_by_file = {
        path: pq.ParquetFile(path).read([key])[key].to_numpy()
        for path in get_input_files(table.read())
    }
    backups = {
        path: path.read_bytes()
        for path in keys_by_file
        if keys_by_file[path].max() < lowest
    }
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield sum(len(keys_by_file[path]) for path in backups) / sum(
        map(len, keys_by_file.values())
    )
    assert set(backups) <= set(get_input_files(table.read()))
    for path, content in backups.items():
        path.write_bytes(content)


def test_policy_upsert_skips_files_outside_key_range(spark, warehouse, data, send):
    send(raw_policies=[{"policy_number": number} for number in NUMBERS])
    dimensions.dim_policy(spark, data, warehouse.root)
    send(
        raw_policies=[
            {"policy_number": number, "car_id": 8} for number in NUMBERS[-300:]
        ]
    )
    with unreadable_below(
        warehouse.gold("dim_policy"), "policy_number", NUMBERS[-300]
    ) as skipped_fraction:
        merged_df = dimensions.dim_policy(spark, data, warehouse.root)
    assert skipped_fraction > 0.8 and collect_sorted_tuples(
        merged_df.groupBy("car_id").count()
    ) == [(7, len(NUMBERS) - 300), (8, 300)]


def test_small_policy_batch_skips_most_claims_in_join_state(
    spark, warehouse, data, send
):
    send(
        raw_claims=[
            {"claimid": str(number), "policyid": f" 0{number}"} for number in NUMBERS
        ],
        raw_policies=[],
    )
    cleaning.clean_claims(spark, data, warehouse.root)
    send(raw_policies=[{"policy_number": number} for number in NUMBERS[-300:]])
    with unreadable_below(
        warehouse.state("clean_claims_claims"), "policyid", NUMBERS[-300]
    ) as skipped_fraction:
        matched_df = cleaning.clean_claims(spark, data, warehouse.root)
    assert skipped_fraction > 0.8 and collect_sorted_tuples(matched_df, "claimid") == [
        (number,) for number in NUMBERS[-300:]
    ]


def test_sales_deduplication_skips_most_existing_rows(spark, warehouse, data, send):
    send(raw_sales=[{"sales_id": number} for number in NUMBERS])
    dimensions.fact_sales(spark, data, warehouse.root)
    send(raw_sales=[{"sales_id": number + 100} for number in NUMBERS[-300:]])
    with unreadable_below(
        warehouse.gold("fact_sales"), "sales_id", NUMBERS[-300]
    ) as skipped_fraction:
        sales_df = dimensions.fact_sales(spark, data, warehouse.root)
    assert skipped_fraction > 0.8 and sales_df.count() == len(NUMBERS) + 100


def test_initial_load_uses_bounded_batches_without_data_loss(
    spark, warehouse, data, send
):
    for car_id in range(3):
        send(raw_cars=[{"car_id": car_id}])
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert collect_sorted_tuples(
            cleaning.clean_cars(spark, data, warehouse.root), "car_id"
        ) == [(0,), (1,), (2,)]
    assert set(
        collect_sorted_tuples(warehouse.silver("expectations_cars").read(), "batch_id")
    ) == {(0,), (1,), (2,)}


def test_issue_ids_are_consistent_across_logs_and_explanations(
    spark, warehouse, tmp_path
):
    invalid_rows = {
        "raw_cars": [{"fuel": "Coal"}] * 2,
        "raw_claims": [{"claimid": "NULL", "claim_rejected": "?"}],
    }
    data = write_extract(tmp_path / "data", **invalid_rows)
    for query in (
        cleaning.issues_cars,
        cleaning.issues_combined,
        insights.issue_explanations,
    ):
        query(spark, data, warehouse.root)
    issue_ids = collect_sorted_tuples(
        warehouse.silver("issues_cars")
        .read()
        .union(warehouse.silver("issues_claims").read()),
        "issue_id",
    )
    assert len(set(issue_ids)) == 4
    assert (
        collect_sorted_tuples(warehouse.silver("issues_combined").read(), "issue_id")
        == issue_ids
    )
    assert (
        collect_sorted_tuples(build_explanation_report(warehouse), "issue_id")
        == issue_ids
    )


def test_refresh_is_resumable_and_idempotent(spark, warehouse, tmp_path, monkeypatch):
    files = [
        ("cars_1.csv", LOAD_TIMESTAMP, "car_id\n1"),
        ("cars_2.csv", LATER_LOAD_TIMESTAMP, "car_id\n2\n3"),
    ]
    data = write_extract(tmp_path / "data", landing_files=files)
    original_refresh = landing.refresh
    calls = []

    def refresh_and_interrupt_once(*args):
        calls.append(original_refresh(*args))
        if len(calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(landing, "refresh", refresh_and_interrupt_once)
    with pytest.raises(InterruptedError):
        landing.refresh_warehouse(spark, data, warehouse.root)
    resumed_counts = collect_sorted_tuples(
        landing.refresh_warehouse(spark, data, warehouse.root)
    )
    assert (
        len(resumed_counts) == 29 and ("ingest_cars", "bronze", 1, 3) in resumed_counts
    )
    assert (
        collect_sorted_tuples(landing.refresh_warehouse(spark, data, warehouse.root))
        == resumed_counts
    )


def test_claim_with_late_policy_alerts_once_and_empty_run_persists_no_threshold(
    spark, warehouse, data, send
):
    def run_alerts():
        history_df = cleaning.clean_claims(spark, data, warehouse.root)
        stream = withdrawal.read_clean_stream(warehouse, CLAIMS)
        return collect_sorted_tuples(
            monitoring.raise_claim_alerts(warehouse, stream, history_df).read(),
            "claimid",
            "anomaly_score",
        )

    assert run_alerts() == []
    send(
        raw_claims=[
            {},
            {"claimid": "10", "policyid": "501", "injury": "90000", "vehicle": "9000"},
        ],
        raw_policies=[{}],
    )
    assert run_alerts() == []
    send(raw_policies=[{"policy_number": 501}])
    assert run_alerts() == run_alerts() == [(10, 75)]


def test_expectations_are_counted_in_the_refresh_that_completes_a_row(
    spark, warehouse, tmp_path
):
    late_row = {"load_timestamp": LATER_LOAD_TIMESTAMP}
    tables = {
        "raw_cars": [{}, {"fuel": "Coal"}, late_row],
        "raw_claims": [{"witnesses": "0"}],
        "raw_policies": [late_row] * 2,
    }
    data = write_extract(tmp_path / "data", **tables)
    history_df = audits.expectation_history(spark, data, warehouse.root)
    metrics = {
        (refresh_number, rule): tuple(counts)
        for refresh_number, _, rule, _, *counts in collect_sorted_tuples(history_df)
    }
    assert history_df.count() == 159
    fuel_metrics = [
        metrics[refresh_number, "valid_fuel"] for refresh_number in (1, 2, 3)
    ]
    assert fuel_metrics == [(2, 1, 0.5, None), (0, 0, None, 0.5), (1, 0, 0, None)]
    assert [
        metrics[refresh_number, "valid_witnesses"][:2] for refresh_number in (1, 2, 3)
    ] == [(0, 0), (0, 0), (2, 2)]
    assert_same_rows(
        audits.expectation_history(spark, data, warehouse.root), history_df
    )


def test_withdrawn_files_remain_excluded_after_interruption_and_later_loads(
    spark, warehouse, tmp_path, send, monkeypatch
):
    valid_rows = {name: [{}] for name in VALID_ROWS}
    valid_rows["raw_claims"].append({"claimid": "10", "policyid": "501"})
    bad_rows = {
        "raw_customers": [{}],
        "raw_cars": [{"seats": 9, "km_driven": 99_000}, {"car_id": 8}],
        "raw_policies": [{"policy_number": 501}],
        "raw_sales": [{"city": "Akron"}, {"sales_id": 2}],
        "raw_claims": [{"claim_rejected": "Y"}, {"claimid": "11", "policyid": "502"}],
    }
    bad_rows = {
        name: [row | {"file_path": "bad"} for row in rows]
        for name, rows in bad_rows.items()
    }
    withdrawn_files_df = create_df(
        spark,
        "entity string, file_path string",
        [(name.removeprefix("raw_"), "bad") for name in bad_rows],
    )
    send(**valid_rows)
    send(**bad_rows)

    def run_withdrawal():
        return set(
            collect_sorted_tuples(
                dimensions.withdraw_deliveries(
                    spark, str(tmp_path / "data"), warehouse.root, withdrawn_files_df
                )
            )
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(withdrawal, "_purge", interrupt)
        run_withdrawal()
    expected_report = {
        ("dim_cars", 7, "update", "km_driven,seats"),
        ("dim_cars", 8, "delete", None),
        ("dim_policy", 501, "delete", None),
        ("fact_claims", 9, "update", "claim_rejected"),
        ("fact_claims", 10, "delete", None),
        ("fact_sales", 1, "update", None),
        ("fact_sales", 2, "delete", None),
    }
    assert run_withdrawal() == expected_report

    later_rows = {
        "raw_policies": [{"policy_number": 502}],
        "raw_claims": [{"claimid": "12", "policyid": "501"}, {"claimid": "13"}],
    }
    send(**later_rows, raw_cars=bad_rows["raw_cars"])
    assert run_withdrawal() == expected_report
    reference_data = write_extract(
        tmp_path / "fresh",
        **{name: rows + later_rows.get(name, []) for name, rows in valid_rows.items()},
    )
    for name in (
        "dim_customers",
        "dim_cars",
        "dim_policy",
        "fact_claims",
        "fact_sales",
    ):
        expected = run_sql(reference_data, getattr(dimensions_sql, name.upper()))
        assert_same_rows(
            warehouse.gold(name).read().drop(INSERT_TIMESTAMP_COLUMN), expected
        )
    for name in (
        "clean_customers",
        "clean_cars",
        "clean_policies",
        "clean_claims",
        "clean_sales",
    ):
        expected = run_sql(reference_data, getattr(cleaning_sql, name.upper()))
        assert_same_rows(
            warehouse.silver(name).read().select(*expected.column_names), expected
        )
