"""Sinks that incrementally update a table. For a plain append or replace, pass the table's own method as the sink.

These feeds accept arbitrarily late rows, so a keyed streaming aggregation or ``dropDuplicates`` could never evict its
state, and would hold a second copy of the table in the state store. The upsert and deduplicating sinks use the target
table itself as the state. They run as ordinary batch jobs, with partial aggregation and adaptive execution.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import current_timestamp, lit

from motorlake.operators.quality import (
    Expectation,
    unpivot_expectation_counts,
    drop_failing_rows,
    expectation_metrics,
    expectation_aggregates,
)
from motorlake.session import cached, create_local_df
from motorlake.sources.keys import KeyStats
from motorlake.sources.tables import Table
from motorlake.streaming.runner import Sink


def validated_sink(
    clean_table: Table, metrics_table: Table, expectations: Sequence[Expectation]
) -> Sink:
    """Append the rows that meet the drop expectations, and record per batch how many rows failed each expectation."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if metrics_table.holds(batch_id):
            return
        if clean_table.holds(batch_id):
            # The previous run was interrupted between the two writes, so recompute the counts in a separate pass.
            metrics_df = expectation_metrics(batch, expectations)
        else:
            observation = Observation()
            clean_table.append(
                drop_failing_rows(
                    batch.observe(observation, *expectation_aggregates(expectations)),
                    expectations,
                ),
                batch_id,
            )
            counts_df = create_local_df(
                batch.sparkSession,
                [observation.get.values()],
                "checked_rows bigint, passed array<bigint>",
            )
            metrics_df = unpivot_expectation_counts(counts_df, expectations)
        audit_columns = {
            "batch_id": lit(batch_id).cast("bigint"),
            "checked_at": current_timestamp(),
        }
        metrics_table.append(metrics_df.withColumns(audit_columns), batch_id)

    return write_batch


def stateful_sink(table: Table, sink: Sink) -> Sink:
    """Wrap the sink of a stateful stream. Replayed batches must still be executed to update the state store."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            batch.write.format("noop").mode("append").save()
        else:
            sink(batch, batch_id)

    return write_batch


def upsert_sink(
    table: Table, key: str, combine: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Upsert each batch by key. ``combine`` reduces rows to one per key, and must accept its own output as input."""
    return lambda batch, batch_id: table.upsert(batch, key, combine, batch_id)


def deduplicating_sink(
    table: Table, key: str, timestamp_column: str = "inserted_at"
) -> Sink:
    """Append distinct rows not already in the table, using null-safe equality, and add an insertion timestamp.

    ``key`` need not be unique. It is only used to prune the stored key ranges that the batch is compared with.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        with cached(batch.distinct()) as new_df:
            key_stats = KeyStats(new_df, key)
            if table.exists():
                existing_df = table.read_near(key, key_stats)
                join_conditions = [
                    new_df[name].eqNullSafe(existing_df[name]) for name in batch.columns
                ]
                new_df = new_df.join(existing_df, join_conditions, "left_anti")
            table.append(
                new_df.withColumn(timestamp_column, current_timestamp()),
                batch_id,
                by=key_stats,
            )

    return write_batch


def aggregating_sink(table: Table, aggregate: Callable[[DataFrame], DataFrame]) -> Sink:
    """Maintain a small table of running totals. ``aggregate`` computes them, and must accept its own output as input."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(
            aggregate(batch.unionByName(table.read()) if table.exists() else batch),
            batch_id,
        )

    return write_batch
