"""Test that incremental jobs match the batch result regardless of failure point or how the input is batched."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from motorlake.insurance import audits, cars, claims, customers
from motorlake.insurance.dimensions import DIM_CUSTOMERS, DIM_POLICY
from motorlake.insurance.feeds import CARS, CLAIMS, CUSTOMERS, FEEDS, POLICIES, SALES
from motorlake.jobs import gold, monitoring, silver
from motorlake.jobs.bronze import load_feed
from motorlake.plans import (
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    streams,
    streams_sql,
)
from motorlake.plans.audits_sql import EXPECTATIONS_CARS, EXPECTATIONS_CLAIMS
from motorlake.plans.inputs import open_tables
from motorlake.sources.folders import Folder
from motorlake.sources.landing import LandingZone
from tests.support import (
    LOAD_TIMESTAMP,
    assert_same_rows,
    deliver,
    write_landing_files,
    create_raw_df,
    create_raw_table,
    run_sql,
    collect_sorted_tuples,
)

# The second delivery contains a late-arriving policy for an earlier claim and resends a row for every feed.
FIRST_DELIVERY = {
    "raw_customers": [{}, {"customerid": 102}, *[{"balance": -1.0}] * 3],
    "raw_cars": [{}, {"fuel": "Coal", "engine": "1200"}],
    "raw_policies": [{}],
    "raw_sales": [{"sold_on": "NULL", "city": None}, {"sales_id": None}],
    "raw_claims": [{}, {"claimid": "10", "policyid": "501"}, {"claim_rejected": "?"}],
}
SECOND_DELIVERY = {
    "raw_customers": [{"balance": 900.0, "job": "baker"}, *[{"balance": -1.0}] * 3],
    "raw_cars": [{}, {"km_driven": -1}],
    "raw_policies": [{"policy_number": 501}, {"policy_bind_date": date(2020, 2, 1)}],
    "raw_sales": [{"sold_on": "NULL", "city": None}, {"sales_id": None}, {}],
    "raw_claims": [{"claim_rejected": "Y"}, {"claimid": "11", "policyid": "502"}],
}
MAX_RESTARTS = 20


@dataclass
class RestartHarness:
    """Harness that adds deliveries to a data folder and runs a job with failures injected at every write."""

    folder: str
    deliver: Callable[[dict], None]
    run_with_stops: Callable[[Callable], object]

    def play(self, job):
        """Run the job after each delivery and once more with no new data, then return the final result."""
        for delivery in (FIRST_DELIVERY, SECOND_DELIVERY, {}):
            self.deliver(delivery)
            result = self.run_with_stops(job)
        return result


@pytest.fixture
def feeds(tmp_path, monkeypatch):
    original_publish = Folder.publish
    injected_failures = set()

    def fail_once(*failure_point):
        if failure_point not in injected_failures:
            injected_failures.add(failure_point)
            raise InterruptedError("stopped by the test")

    def publish_with_failures(folder, draft, name):
        fail_once(folder.path, name, "before")
        original_publish(folder, draft, name)
        fail_once(folder.path, name, "after")

    def run_with_failures(job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish", publish_with_failures)
            for _ in range(MAX_RESTARTS):
                try:
                    return job()
                except (InterruptedError, StreamingQueryException) as error:
                    if "stopped by the test" not in str(error):
                        raise
        pytest.fail("The job makes no progress")

    def write_delivery(delivery):
        for name, overrides in delivery.items():
            deliver(
                tmp_path / "data" / f"{name}.parquet", create_raw_table(name, overrides)
            )

    return RestartHarness(str(tmp_path / "data"), write_delivery, run_with_failures)


def issue_streams(spark, data_dir):
    tables = open_tables(spark, data_dir)
    return audits.build_issue_logs(
        {feed.name: tables.stream(feed) for feed in FEEDS}, tables.run_date
    )


def aggregate_metrics(warehouse, feed_name):
    grouped_metrics = (
        warehouse.silver(f"expectations_{feed_name}")
        .read()
        .groupBy("rule_name", "action")
    )
    return grouped_metrics.sum("checked_rows", "failed_rows").toDF(
        "rule_name", "action", "checked_rows", "failed_rows"
    )


def test_claims_join_late_arriving_policies_and_are_counted_once(
    spark, warehouse, feeds
):
    result_df = feeds.play(
        lambda: cleaning.clean_claims(spark, feeds.folder, warehouse.root)
    )
    assert_same_rows(result_df, run_sql(feeds.folder, cleaning_sql.CLEAN_CLAIMS))
    assert collect_sorted_tuples(result_df, "claimid") == [(9,)] * 4 + [(10,)]
    assert_same_rows(
        aggregate_metrics(warehouse, "claims"),
        run_sql(feeds.folder, EXPECTATIONS_CLAIMS),
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.issues_combined, cleaning_sql.ISSUES_COMBINED),
        (dimensions.fact_claims, dimensions_sql.FACT_CLAIMS),
        (dimensions.fact_sales, dimensions_sql.FACT_SALES),
    ],
    ids=["issues_combined", "fact_claims", "fact_sales"],
)
def test_queries_resume_after_restart(spark, warehouse, feeds, query, sql):
    result_df = feeds.play(lambda: query(spark, feeds.folder, warehouse.root))
    assert_same_rows(result_df, run_sql(feeds.folder, sql))


def test_output_tables_of_one_stream_stay_consistent_across_restarts(
    spark, warehouse, feeds
):
    def job():
        raw_df = open_tables(spark, feeds.folder).stream(CARS)
        return silver.check_feed(
            warehouse,
            CARS,
            cars.RULES,
            raw_df,
            silver.CLEAN,
            silver.QUARANTINE,
            silver.ISSUES,
        )

    reference_queries = (
        cleaning_sql.CLEAN_CARS,
        cleaning_sql.QUARANTINE_CARS,
        cleaning_sql.ISSUES_CARS,
    )
    for table, sql in zip(feeds.play(job), reference_queries):
        assert_same_rows(
            table.read().drop(*cleaning.STORED_ONLY), run_sql(feeds.folder, sql)
        )
    assert_same_rows(
        aggregate_metrics(warehouse, "cars"), run_sql(feeds.folder, EXPECTATIONS_CARS)
    )

    for single_output_query in (cleaning.clean_cars, cleaning.quarantine_cars):
        with pytest.raises(StreamingQueryException, match="fed by another job"):
            single_output_query(spark, feeds.folder, warehouse.root)


def test_replayed_batch_does_not_double_count_customer_rows(spark, warehouse, feeds):
    def job():
        clean_df = customers.clean(open_tables(spark, feeds.folder).stream(CUSTOMERS))
        return gold.maintain_tracked_dimension(warehouse, DIM_CUSTOMERS, clean_df)

    assert_same_rows(
        feeds.play(job).read(),
        run_sql(feeds.folder, streams_sql.STREAM_CUSTOMER_UPSERTS),
    )


def test_listing_deduplication_state_persists_across_restarts(spark, warehouse, feeds):
    tables = open_tables(spark, feeds.folder)
    output_table = feeds.play(
        lambda: monitoring.deduplicate_listings(warehouse, tables.stream(SALES))
    )
    assert_same_rows(
        output_table.read().drop("inserted_at"),
        run_sql(feeds.folder, streams_sql.STREAM_SALES_DISTINCT),
    )


def test_issue_counts_persist_across_restarts(spark, warehouse, feeds):
    issues_df = audits.union_issue_logs(issue_streams(spark, feeds.folder))
    output_table = feeds.play(lambda: monitoring.count_issues(warehouse, issues_df))
    assert_same_rows(
        output_table.read(), run_sql(feeds.folder, streams_sql.STREAM_ISSUE_COUNTS)
    )


def test_restart_does_not_reset_issue_limits(spark, warehouse, feeds):
    output_table = feeds.play(
        lambda: silver.combine_issues(
            warehouse, issue_streams(spark, feeds.folder), audits.ISSUE_LIMITS
        )
    )
    counts = dict(
        collect_sorted_tuples(output_table.read().groupBy("table_name").count())
    )
    assert counts == {
        "bronze.customers": 5,
        "bronze.cars": 2,
        "bronze.sales": 2,
        "bronze.claims": 1,
    }


def test_backfill_resumes_from_interrupted_delivery(spark, warehouse, feeds):
    feeds.deliver(
        {
            "raw_customers": [
                {"load_timestamp": LOAD_TIMESTAMP + timedelta(days)}
                for days in range(3)
            ]
        }
    )
    result_df = feeds.run_with_stops(
        lambda: streams.stream_customer_upserts(spark, feeds.folder, warehouse.root)
    )
    assert collect_sorted_tuples(result_df, "customer_id", "source_rows") == [(101, 3)]
    assert (
        len(Folder(spark, f"{warehouse.root}/inbox/customers").names())
        > streams.DELIVERIES
    )


@pytest.mark.parametrize(
    ("feed", "content"), [(CARS, "name,new_%d\nx,y"), (CLAIMS, '{"new_%d": 1}')]
)
def test_load_feed_ingests_each_file_exactly_once(
    warehouse, feeds, tmp_path, feed, content
):
    for file_index in range(2):
        write_landing_files(
            tmp_path / "landing",
            {f"{feed.keyword}_{file_index}.{feed.file_format}": content % file_index},
        )
        bronze_table = feeds.run_with_stops(
            lambda: load_feed(warehouse, LandingZone(str(tmp_path / "landing")), feed)
        )
    assert collect_sorted_tuples(
        bronze_table.read().selectExpr("count(*)", "count(new_0)", "count(new_1)")
    ) == [(2, 1, 1)]


def test_alert_thresholds_are_not_recomputed_on_later_runs(spark, warehouse, feeds):
    def job():
        tables = open_tables(spark, feeds.folder)
        history_df = claims.clean(tables.raw(CLAIMS), tables.raw(POLICIES))
        clean_df = claims.clean(
            tables.stream(CLAIMS), tables.raw(POLICIES), carry=("load_timestamp",)
        )
        return monitoring.raise_claim_alerts(warehouse, clean_df, history_df)

    feeds.deliver(FIRST_DELIVERY)
    assert feeds.run_with_stops(job).read().isEmpty()
    feeds.deliver({"raw_claims": [{"injury": "21001", "vehicle": "3001"}] * 30})
    assert (
        collect_sorted_tuples(feeds.run_with_stops(job).read(), "anomaly_score")
        == [(75,)] * 30
    )


def test_merge_dimension_batch_is_idempotent(spark, warehouse):
    existing_df = create_raw_df(
        spark,
        "raw_policies",
        {"policy_state": None},
        {"policy_number": 501},
        {"policy_number": 502},
    )
    delivery_df = create_raw_df(
        spark,
        "raw_policies",
        {},
        {},
        {"policy_number": 501, "car_id": 1},
        {"policy_number": 503},
    )
    gold.merge_dimension_batch(warehouse, DIM_POLICY, existing_df)

    report_df = gold.merge_dimension_batch(warehouse, DIM_POLICY, delivery_df)
    replay_report_df = gold.merge_dimension_batch(warehouse, DIM_POLICY, delivery_df)
    columns = ("policy_number", "change_type", "delivered_rows")
    assert collect_sorted_tuples(report_df, *columns) == [
        (500, "update", 2),
        (501, "unchanged", 1),
        (503, "insert", 1),
    ]
    assert (
        collect_sorted_tuples(replay_report_df, "change_type") == [("unchanged",)] * 3
    )
    assert_same_rows(
        warehouse.gold(DIM_POLICY.name).read(),
        DIM_POLICY.merge(existing_df.union(delivery_df)),
    )
