"""Stream bronze rows into the silver layer's clean tables, quarantine tables and issue logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from motorlake.functions.conditions import flag
from motorlake.insurance import audits, claims, customers, policies
from motorlake.insurance.feeds import CLAIMS, CUSTOMERS, FEEDS
from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import RuleSet, issue_log, quarantine, union_all
from motorlake.sources.landing import Feed
from motorlake.sources.tables import Table
from motorlake.streaming.join import JoinInput, run_stream_join
from motorlake.streaming.runner import (
    INITIAL_BATCH_ID,
    Sink,
    drain,
    fan_out_sink,
    transforming_sink,
)
from motorlake.streaming.sinks import stateful_sink, validated_sink

CLEAN = "clean"
QUARANTINE = "quarantine"
ISSUES = "issues"
AUDITS = {QUARANTINE: quarantine, ISSUES: issue_log}

# Clean claims keep the lineage of both the claim row and the policy row, so that a source file can be withdrawn.
POLICY_FILE = "policy_file_path"
CLAIM_LINEAGE = ("file_path", "load_timestamp")


def check_feed(
    warehouse: Warehouse, feed: Feed, book: RuleSet, raw: DataFrame, *outputs: str
) -> list[Table]:
    """Validate a raw stream and write ``silver/<output>_<feed>`` for each output, keeping those tables in sync.

    Clean claims also require the policy stream, so they are written by ``clean_claims``.
    """
    if feed is CLAIMS and CLEAN in outputs:
        raise ValueError(
            "Claims are cleaned together with their policies, by clean_claims"
        )

    def build_sink(output: str, table: Table) -> Sink:
        if output == CLEAN:
            clean_sink = _build_validated_sink(warehouse, feed, book)
            return (
                transforming_sink(customers.conform, clean_sink)
                if feed is CUSTOMERS
                else clean_sink
            )
        return transforming_sink(
            lambda batch_df: AUDITS[output](batch_df, book), table.append
        )

    tables = [warehouse.silver(f"{output}_{feed.name}") for output in outputs]
    # Each set of outputs has its own checkpoint, so that a smaller set cannot consume rows that a larger one needs.
    checkpoint = f"{tables[0].checkpoint}/{'-'.join(outputs)}"
    # Pushdown only works for operations on the stream, not on its micro-batches. Expectations must count every row.
    if CLEAN in outputs:
        drain(raw, checkpoint, fan_out_sink(*map(build_sink, outputs, tables)))
    elif len(outputs) == 1:
        drain(AUDITS[outputs[0]](raw, book), checkpoint, tables[0].append)
    else:
        invalid_df = raw.filter(book.needs_quarantine() | book.breaks_a_rule())
        drain(invalid_df, checkpoint, fan_out_sink(*map(build_sink, outputs, tables)))
    return tables


def clean_claims(
    warehouse: Warehouse, raw_claims: DataFrame, raw_policies: DataFrame
) -> Table:
    """Join claims to policies and append each valid match to ``silver/clean_claims`` once both rows have arrived."""
    name = f"{CLEAN}_{CLAIMS.name}"
    clean_sink = _build_validated_sink(warehouse, CLAIMS, claims.RULES)
    claims_state, policies_state = get_claim_history_tables(warehouse, name)
    bind_dates_df = policies.select_bind_dates(
        raw_policies, col("file_path").alias(POLICY_FILE)
    )
    run_stream_join(
        JoinInput(claims.parse(raw_claims, CLAIM_LINEAGE), "policyid", claims_state),
        JoinInput(bind_dates_df, "policy_number", policies_state),
        transforming_sink(
            lambda joined_df: claims.add_dates(
                joined_df, (*CLAIM_LINEAGE, POLICY_FILE)
            ),
            clean_sink,
        ),
    )
    return warehouse.silver(name)


def get_claim_history_tables(warehouse: Warehouse, name: str) -> tuple[Table, Table]:
    """Return the claim and policy state tables of the stream-stream join that writes table ``name``."""
    return warehouse.state(f"{name}_claims"), warehouse.state(f"{name}_policies")


def count_recorded_refreshes(warehouse: Warehouse) -> int:
    """Return the number of refreshes recorded in ``gold/expectation_history``."""
    history = warehouse.gold("expectation_history")
    return history.read_newest().first().refresh_no if history.exists() else 0


def record_expectations(warehouse: Warehouse) -> Table:
    """Finalise a refresh by appending the counts of all batches since the last one to ``gold/expectation_history``."""
    history = warehouse.gold("expectation_history")
    refresh_no = count_recorded_refreshes(warehouse) + 1
    last_batch_ids = (
        dict(history.read_newest().select("entity", "last_batch_id").collect())
        if history.exists()
        else {}
    )

    def read_metrics(feed: Feed) -> DataFrame:
        is_new = col("batch_id") > last_batch_ids.get(feed.name, INITIAL_BATCH_ID)
        return (
            _get_metrics_table(warehouse, feed)
            .read()
            .withColumns({"entity": lit(feed.name), "is_new": is_new})
        )

    metrics_by_rule = union_all(map(read_metrics, FEEDS)).groupBy(
        "entity", "rule_name", "action"
    )
    new_totals = [
        F.sum(flag(col("is_new")) * col(name)).alias(name)
        for name in ("checked_rows", "failed_rows")
    ]
    totals = metrics_by_rule.agg(*new_totals, F.max("batch_id").alias("last_batch_id"))
    history.append(totals.select(lit(refresh_no).alias("refresh_no"), "*"))
    return history


def combine_issues(
    warehouse: Warehouse,
    logs: Mapping[str, DataFrame],
    caps: Mapping[str, int] | None = None,
) -> Table:
    """Append each feed's new issues to ``silver/issues_combined``, or to ``issues_capped`` if ``caps`` is given.

    Caps are cumulative across runs, because the stream's checkpoint stores the number of issues already emitted.
    """
    table = warehouse.silver("issues_capped" if caps else "issues_combined")
    drain(
        audits.union_issue_logs(logs, caps),
        table.checkpoint,
        stateful_sink(table, table.append),
    )
    return table


def _build_validated_sink(warehouse: Warehouse, feed: Feed, book: RuleSet) -> Sink:
    return validated_sink(
        warehouse.silver(f"{CLEAN}_{feed.name}"),
        _get_metrics_table(warehouse, feed),
        book.expectations,
    )


def _get_metrics_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.silver(f"expectations_{feed.name}")
