"""Build gold dimensions, facts and reports with model-generated explanations from silver data."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from motorlake.insurance import anomalies, claims, kpis, narratives, policies, sales
from motorlake.insurance.dimensions import FACT_CLAIMS, Dimension
from motorlake.jobs.silver import get_claim_history_tables
from motorlake.jobs.warehouse import Warehouse
from motorlake.models import TextModel
from motorlake.operators.aggregate import classify_changes, keyed_max
from motorlake.operators.quality import drop_failing_rows
from motorlake.session import batch_bytes
from motorlake.sources.tables import Table
from motorlake.streaming.join import JoinInput, run_stream_join
from motorlake.streaming.runner import Sink, drain, transforming_sink
from motorlake.streaming.sinks import deduplicating_sink, upsert_sink

INSERT_TIMESTAMP_COLUMN = "dw_insert_timestamp"

# Keep batches and tasks small: an interrupted batch or a task on a lost executor has to repeat its model calls.
ISSUE_BATCH_FRACTION = 1 / 32
ISSUES_PER_TASK = 5_000


def dimension_sink(warehouse: Warehouse, dimension: Dimension) -> Sink:
    """Return a sink that upserts silver rows into ``gold/<dimension>``."""
    return upsert_sink(warehouse.gold(dimension.name), dimension.key, dimension.merge)


def maintain_dimension(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> Table:
    """Upsert new rows from a silver stream into ``gold/<dimension>``."""
    table = warehouse.gold(dimension.name)
    drain(
        dimension.project(silver),
        table.checkpoint,
        dimension_sink(warehouse, dimension),
    )
    return table


def maintain_fact_claims(
    warehouse: Warehouse, raw_claims: DataFrame, raw_policies: DataFrame
) -> Table:
    """Join new claims and policies and upsert the valid rows directly into ``gold/fact_claims``, bypassing silver.

    Duplicates do not affect the max aggregation, so resent policies are deduplicated to avoid join fan-out.
    """
    claim_history, policy_history = get_claim_history_tables(
        warehouse, FACT_CLAIMS.name
    )
    sink = dimension_sink(warehouse, FACT_CLAIMS)
    run_stream_join(
        JoinInput(claims.parse(raw_claims), "policyid", claim_history),
        JoinInput(
            policies.select_bind_dates(raw_policies),
            "policy_number",
            policy_history,
            distinct=True,
        ),
        transforming_sink(
            lambda joined: drop_failing_rows(
                claims.add_dates(joined), claims.RULES.expectations
            ),
            sink,
        ),
    )
    return warehouse.gold(FACT_CLAIMS.name)


def maintain_tracked_dimension(
    warehouse: Warehouse, dimension: Dimension, silver: DataFrame
) -> Table:
    """Upsert into ``gold/<dimension>_tracked``, adding each key's source row count and first and last load times."""
    table = warehouse.gold(f"{dimension.name}_tracked")
    load_timestamp = col("load_timestamp")
    audit_columns = {
        "source_rows": lit(1).cast("bigint"),
        "first_loaded": load_timestamp,
        "last_loaded": load_timestamp,
    }
    updates = silver.withColumns(audit_columns).select(
        *dimension.columns, *audit_columns
    )
    agg_overrides = {
        "source_rows": F.sum("source_rows"),
        "first_loaded": F.min("first_loaded"),
    }
    sink = upsert_sink(
        table,
        dimension.key,
        lambda batch: keyed_max(batch, dimension.key, agg_overrides),
    )
    drain(updates, table.checkpoint, sink)
    return table


def merge_dimension_batch(
    warehouse: Warehouse, dimension: Dimension, batch: DataFrame
) -> DataFrame:
    """Upsert a batch of silver rows into ``gold/<dimension>`` and return a per-key change report."""
    table = warehouse.gold(dimension.name)
    updates = dimension.merge(batch)
    previous_snapshot = table.read() if table.exists() else updates.limit(0)
    table.upsert(updates, dimension.key, dimension.merge)
    return classify_changes(batch, previous_snapshot, table.read(), dimension.key)


def maintain_fact_sales(warehouse: Warehouse, silver: DataFrame) -> Table:
    """Append listings from a silver stream to ``gold/fact_sales``, skipping duplicates of existing rows."""
    table = warehouse.gold("fact_sales")
    drain(
        sales.compute_sale_measures(silver),
        table.checkpoint,
        deduplicating_sink(table, "sales_id", INSERT_TIMESTAMP_COLUMN),
    )
    return table


def publish_insights(
    warehouse: Warehouse,
    dim_policy: DataFrame,
    fact_claims: DataFrame,
    dim_customers: DataFrame,
    model: TextModel,
) -> Table:
    """Overwrite ``gold/business_insights`` with the ten KPIs, each with a model-generated summary."""
    table = warehouse.gold("business_insights")
    table.replace(
        narratives.explain_kpis(
            kpis.build_kpi_table(dim_policy, fact_claims, dim_customers), model
        )
    )
    return table


def publish_briefs(
    warehouse: Warehouse,
    claims: DataFrame,
    model: TextModel,
    quotas: Mapping[str, int] = anomalies.CASE_LIMITS_BY_PRIORITY,
) -> Table:
    """Score all silver claims and overwrite ``gold/claim_anomaly_briefs`` with briefs on the most anomalous."""
    table = warehouse.gold("claim_anomaly_briefs")
    table.replace(
        narratives.explain_anomalies(
            anomalies.select_top_cases(anomalies.score_claims(claims), quotas), model
        )
    )
    return table


def get_issue_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes for explaining issues, a small fraction of the regular batch size."""
    return math.ceil(ISSUE_BATCH_FRACTION * batch_bytes(spark))


def explain_new_issues(
    warehouse: Warehouse, issues: DataFrame, model: TextModel
) -> DataFrame:
    """Generate explanations for issues that have none stored, and return the full report.

    New issues are appended to ``gold/issue_explanations``, including those whose model call failed. Failures from
    previous runs are retried, and successful retries are appended to ``issue_explanations_retried``. ``issues`` should
    be streamed from a persisted log, so that issue IDs are stable, in batches sized by ``get_issue_batch_bytes``.
    """
    first_attempts_table, retries_table = _get_explanation_tables(warehouse)
    if first_attempts_table.exists():
        failed = build_explanation_report(warehouse).filter(~_is_explained())
        if not failed.isEmpty():
            retries_table.append(
                narratives.explain_prompted_issues(
                    _repartition_by_issue_count(failed), model
                ).filter(_is_explained())
            )
    sink = transforming_sink(
        lambda batch: narratives.explain_issues(
            _repartition_by_issue_count(batch), model
        ),
        first_attempts_table.append,
    )
    drain(issues, first_attempts_table.checkpoint, sink)
    return build_explanation_report(warehouse)


def build_explanation_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per issue: its explanation, or the failed attempt if no model call has succeeded yet."""
    first_attempts_table, retries_table = _get_explanation_tables(warehouse)
    if not retries_table.exists():
        return first_attempts_table.read()
    first_attempts = first_attempts_table.read()
    retries = retries_table.read()
    still_failed = first_attempts.filter(~_is_explained()).join(
        retries, "issue_id", "left_anti"
    )
    return (
        first_attempts.filter(_is_explained())
        .unionByName(retries)
        .unionByName(still_failed)
    )


def _repartition_by_issue_count(issues: DataFrame) -> DataFrame:
    """Repartition by row count to avoid skew: issues cluster in a few bad files, and each needs a slow model call."""
    num_issues = issues.count()
    parallelism = issues.sparkSession.sparkContext.defaultParallelism
    return issues.repartition(
        max(math.ceil(num_issues / ISSUES_PER_TASK), min(num_issues, parallelism), 1),
        "issue_id",
    )


def _get_explanation_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    return warehouse.gold("issue_explanations"), warehouse.gold(
        "issue_explanations_retried"
    )


def _is_explained() -> Column:
    return col("generation_status") == narratives.EXPLAINED
