"""Streaming jobs that monitor the feeds: late-arriving policies, duplicate listings, issue counts and claim alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from motorlake.insurance import anomalies, audits, claims
from motorlake.insurance.feeds import CLAIMS, POLICIES, SALES
from motorlake.jobs.silver import get_claim_history_tables
from motorlake.jobs.warehouse import Warehouse
from motorlake.jobs.withdrawal import read_clean_stream
from motorlake.session import create_local_df
from motorlake.sources.tables import Table
from motorlake.streaming.join import JoinInput, run_stream_join
from motorlake.streaming.runner import drain, transforming_sink
from motorlake.streaming.sinks import deduplicating_sink, aggregating_sink


def refresh_monitoring_tables(warehouse: Warehouse) -> None:
    """Update all four monitoring tables. The warehouse must already have been refreshed."""
    raw_claims = warehouse.bronze(CLAIMS.name)
    raw_policies = warehouse.bronze(POLICIES.name)
    match_claims(warehouse, raw_claims.stream(), raw_policies.stream())
    deduplicate_listings(warehouse, warehouse.bronze(SALES.name).stream())
    count_issues(warehouse, warehouse.silver("issues_combined").stream())
    raise_claim_alerts(
        warehouse,
        read_clean_stream(warehouse, CLAIMS),
        warehouse.silver("clean_claims").read(),
    )


def match_claims(
    warehouse: Warehouse, raw_claims: DataFrame, raw_policies: DataFrame
) -> Table:
    """Join claims to policies and append the matches to ``silver/claim_policy_matches``, flagging late policies."""
    table = warehouse.silver("claim_policy_matches")
    claim_history, policy_history = get_claim_history_tables(
        warehouse, "claim_policy_matches"
    )
    load_timestamp = col("load_timestamp")
    policy_number = claims.policy_number().alias("policy_number")
    claim_stream = raw_claims.select(
        "claimid", policy_number, load_timestamp.alias("claim_loaded")
    )
    policy_stream = raw_policies.select(
        "policy_number", "policy_bind_date", load_timestamp.alias("policy_loaded")
    )

    def select_match_columns(joined: DataFrame) -> DataFrame:
        return joined.select(
            "claimid",
            "policy_number",
            "policy_bind_date",
            "claim_loaded",
            "policy_loaded",
            greatest("claim_loaded", "policy_loaded").alias("matched_at"),
            (col("policy_loaded") > col("claim_loaded")).alias("policy_was_late"),
        )

    run_stream_join(
        JoinInput(claim_stream, "policy_number", claim_history),
        JoinInput(policy_stream, "policy_number", policy_history),
        transforming_sink(select_match_columns, table.append),
    )
    return table


def deduplicate_listings(warehouse: Warehouse, raw_sales: DataFrame) -> Table:
    """Append listings to ``silver/distinct_sales``, deduplicating across batches on all non-lineage columns."""
    table = warehouse.silver("distinct_sales")
    drain(
        raw_sales.select(*SALES.columns),
        table.checkpoint,
        deduplicating_sink(table, "sales_id"),
    )
    return table


def count_issues(warehouse: Warehouse, issues: DataFrame) -> Table:
    """Update ``gold/daily_issue_counts``. It has only one row per day and rule, so each batch overwrites it."""
    table = warehouse.gold("daily_issue_counts")
    drain(
        audits.to_issue_count_rows(issues),
        table.checkpoint,
        aggregating_sink(table, audits.daily_issue_counts),
    )
    return table


def raise_claim_alerts(
    warehouse: Warehouse, clean_claims: DataFrame, history: DataFrame
) -> Table:
    """Score a stream of silver claims and append the HIGH priority ones to ``gold/claim_alerts``.

    ``clean_claims`` must include ``load_timestamp``. Each outlier threshold is persisted by the first run that can
    compute it from ``history``, a table of silver claims. Later runs reuse the stored value, so a claim's score does
    not depend on when it is processed.
    """
    table = warehouse.gold("claim_alerts")
    thresholds_table = warehouse.state("claim_alert_thresholds")
    thresholds = (
        dict(thresholds_table.read().dropna().collect())
        if thresholds_table.exists()
        else {}
    )
    if len(thresholds) < len(anomalies.OUTLIER_AMOUNT_COLUMNS):
        thresholds = anomalies.compute_outlier_thresholds(history) | thresholds
        thresholds_table.replace(
            create_local_df(
                warehouse.spark, thresholds.items(), "amount_name string, p95 double"
            )
        )
    scored_claims = anomalies.score_claims(clean_claims, thresholds)
    alerts = (
        scored_claims.filter(
            col("anomaly_score") >= anomalies.PRIORITY_MIN_SCORES["HIGH"]
        )
        .withColumnRenamed("load_timestamp", "claim_loaded")
        .select(
            "claimid",
            "policyid",
            "claim_amount",
            "anomaly_score",
            "triggered_rules",
            "claim_loaded",
        )
    )
    drain(alerts, table.checkpoint, table.append)
    return table
