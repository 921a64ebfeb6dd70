"""Orchestrate an end-to-end warehouse refresh, from landing zone files to gold reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from motorlake.insurance.audits import get_rules_by_feed
from motorlake.insurance.dimensions import (
    DIM_CUSTOMERS,
    DIM_POLICY,
    FACT_CLAIMS,
    KEYED_TABLES,
)
from motorlake.insurance.feeds import CLAIMS, FEEDS, POLICIES
from motorlake.jobs import bronze, gold, silver
from motorlake.jobs.silver import CLEAN, ISSUES, QUARANTINE
from motorlake.jobs.warehouse import Warehouse
from motorlake.jobs.withdrawal import read_clean_stream, exclude_withdrawn_raw_rows
from motorlake.models import TextModel
from motorlake.operators.quality import union_all
from motorlake.session import (
    defaults,
    run_concurrently,
    settings,
    small_file_settings,
    create_local_df,
)
from motorlake.sources.landing import LandingZone

# Push counts down to the Parquet footers, and disable AQE so that Spark does not re-plan after each table.
COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.adaptive.enabled": "false",
}


def refresh(
    warehouse: Warehouse, landing: LandingZone, model: TextModel, run_date: date
) -> None:
    """Incrementally update every table from the landing zone.

    Only new files are read. Bronze and silver are appended to, dimensions and facts are merged into, and the KPI and
    brief tables are overwritten. Layers run sequentially, and the jobs within a layer run concurrently.
    """
    with defaults(warehouse.spark, small_file_settings(warehouse.spark)):
        run_concurrently(
            warehouse.spark,
            [
                partial(bronze.load_and_type_feed, warehouse, landing, feed)
                for feed in FEEDS
            ],
        )
        refresh_silver(
            warehouse,
            {feed.name: warehouse.bronze(feed.name).stream() for feed in FEEDS},
            run_date,
        )
        issue_logs = {
            feed.name: warehouse.silver(f"{ISSUES}_{feed.name}").stream()
            for feed in FEEDS
        }
        jobs = [
            refresh_gold,
            partial(silver.combine_issues, logs=issue_logs),
            silver.record_expectations,
        ]
        run_concurrently(warehouse.spark, [partial(job, warehouse) for job in jobs])
        _refresh_reports(warehouse, model)


def get_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return a snapshot of the ``row_count`` and ``layer`` of every ``dataset`` maintained by ``refresh``."""
    with settings(warehouse.spark, COUNT_FROM_FOOTERS):
        counts = union_all(
            df.select(
                lit(name).alias("dataset"),
                lit(layer).alias("layer"),
                F.count("*").alias("row_count"),
            )
            for name, layer, df in _datasets(warehouse)
        )
        # The pushed-down count is null for an empty table.
        rows = [(name, layer, count or 0) for name, layer, count in counts.collect()]
    return create_local_df(
        warehouse.spark, rows, "dataset string, layer string, row_count bigint"
    )


def refresh_silver(
    warehouse: Warehouse,
    streams: Mapping[str, DataFrame],
    run_date: date,
    audits: Sequence[str] = (QUARANTINE, ISSUES),
) -> None:
    """Validate new rows from each feed's raw stream and append to its clean table and the given ``audits`` tables."""
    raw_streams = {
        feed.name: exclude_withdrawn_raw_rows(warehouse, feed, streams[feed.name])
        for feed in FEEDS
    }
    rules_by_feed = get_rules_by_feed(run_date)
    jobs = [
        partial(
            silver.clean_claims,
            warehouse,
            raw_streams[CLAIMS.name],
            raw_streams[POLICIES.name],
        )
    ]
    for feed in FEEDS:
        if outputs := audits if feed is CLAIMS else (CLEAN, *audits):
            jobs.append(
                partial(
                    silver.check_feed,
                    warehouse,
                    feed,
                    rules_by_feed[feed.name],
                    raw_streams[feed.name],
                    *outputs,
                )
            )
    run_concurrently(warehouse.spark, jobs)


def refresh_gold(warehouse: Warehouse) -> None:
    """Merge new rows from the clean silver tables into the dimension and fact tables."""
    clean_streams = {feed.name: read_clean_stream(warehouse, feed) for feed in FEEDS}
    jobs = [
        partial(
            gold.maintain_dimension, warehouse, table, clean_streams[table.feed.name]
        )
        for table in KEYED_TABLES
    ]
    run_concurrently(
        warehouse.spark,
        [*jobs, partial(gold.maintain_fact_sales, warehouse, clean_streams["sales"])],
    )


def _datasets(warehouse: Warehouse) -> list[tuple[str, str, DataFrame]]:
    """Return the name, layer and DataFrame of every table maintained by ``refresh``."""
    silver_names = [
        f"{output}_{feed.name}"
        for feed in FEEDS
        for output in (CLEAN, QUARANTINE, ISSUES)
    ]
    gold_names = [
        *(table.name for table in KEYED_TABLES),
        "fact_sales",
        "business_insights",
        "claim_anomaly_briefs",
    ]
    return [
        *(
            (f"ingest_{feed.name}", "bronze", warehouse.bronze(feed.name).read())
            for feed in FEEDS
        ),
        *(
            (name, "silver", warehouse.silver(name).read())
            for name in (*silver_names, "issues_combined")
        ),
        *((name, "gold", warehouse.gold(name).read()) for name in gold_names),
        ("issue_explanations", "gold", gold.build_explanation_report(warehouse)),
    ]


def _refresh_reports(warehouse: Warehouse, model: TextModel) -> None:
    kpi_inputs = [
        warehouse.gold(table.name).read()
        for table in (DIM_POLICY, FACT_CLAIMS, DIM_CUSTOMERS)
    ]
    issues = warehouse.silver("issues_combined").stream(
        gold.get_issue_batch_bytes(warehouse.spark)
    )
    jobs = [
        partial(gold.publish_insights, warehouse, *kpi_inputs, model),
        partial(
            gold.publish_briefs,
            warehouse,
            warehouse.silver("clean_claims").read(),
            model,
        ),
        partial(gold.explain_new_issues, warehouse, issues, model),
    ]
    run_concurrently(warehouse.spark, jobs)
