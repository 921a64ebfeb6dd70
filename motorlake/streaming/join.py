"""An inner join of two streams on an integer key, with no time bound.

Spark's built-in stream-stream join would keep both histories in the state store indefinitely, and all rows of a hot key
in one task, since a stateful plan cannot be re-planned. Here each side's history is a table partitioned by key range. A
batch is joined with only the ranges that contain its keys, using joins that adaptive execution can broadcast or split. A
large batch is instead range-partitioned once, for both the history write and the join, with its hot keys spread evenly.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from motorlake.operators.joins import split_by_bloom_filter, splittable_join
from motorlake.session import (
    MOST_TASK_ROWS,
    batch_bytes,
    cached,
    run_concurrently,
    task_count,
)
from motorlake.sources.folders import Folder
from motorlake.sources.keys import MIN_KEY, QUANTILES, KeyStats, find_range_index
from motorlake.sources.tables import Table
from motorlake.streaming.runner import Sink, drain

PART = "_part"


@dataclass(frozen=True)
class JoinInput:
    """One side of the join and its ``history`` table. With ``distinct``, rows are deduplicated within each batch."""

    stream: DataFrame
    key: str
    history: Table
    distinct: bool = False

    def tagged(self, side: str) -> DataFrame:
        """Return the stream with its columns prefixed by ``side`` to avoid name collisions with the other side."""
        return self.stream.toDF(*(f"{side}_{name}" for name in self.stream.columns))

    def rows_in(self, batch: DataFrame, side: str) -> DataFrame:
        """Extract this side's rows from a combined batch, dropping null join keys, which can never match."""
        side_df = batch.select(
            *(col(f"{side}_{name}").alias(name) for name in self.stream.columns)
        )
        side_df = side_df.filter(isnotnull(self.key))
        return side_df.distinct() if self.distinct else side_df

    def earlier(self, key_stats: KeyStats, batch_id: int) -> DataFrame | None:
        """Return rows from earlier batches that may match the keys, or None if there are no keys or no history."""
        if not key_stats.count or not self.history.exists():
            return None
        return (
            self.history.read_near(self.key, key_stats)
            .filter(col("batch_id") < batch_id)
            .drop("batch_id")
        )

    def has_short_history(self) -> bool:
        """Return whether the history is within the batch size limit, and therefore small enough to cache."""
        return Folder(self.history.spark, self.history.path).size() <= batch_bytes(
            self.history.spark
        )

    def remember(
        self, df: DataFrame, key_stats: KeyStats, batch_id: int, gather: bool = True
    ) -> None:
        """Append a batch to the history table."""
        self.history.append(
            df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
            key_stats,
            gather,
        )


def run_stream_join(left: JoinInput, right: JoinInput, sink: Sink) -> None:
    """Write each pair of rows with matching keys to the sink once, in the batch in which the later row arrives.

    The output has the left join key but not the right one. Put the side with fewer and narrower rows on the right.
    """
    join = partial(splittable_join, left_key=left.key, right_key=right.key)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch), ExitStack() as cache_stack:
            new_left = left.rows_in(batch, "left")
            new_right = right.rows_in(batch, "right")
            # Computing these stats materializes the cache. A concurrent job would read and parse the batch again.
            left_stats = KeyStats(new_left, left.key)
            is_large = left_stats.count > MOST_TASK_ROWS
            if is_large:
                # Most steps need only the right rows, and would otherwise each scan the left rows too.
                cache_stack.enter_context(cached(new_right))
            right_stats = KeyStats(new_right, right.key)
            lookups = [
                partial(left.earlier, right_stats, batch_id),
                partial(right.earlier, left_stats, batch_id),
            ]
            old_left, old_right = run_concurrently(spark, lookups)

            all_right = (
                new_right if old_right is None else new_right.unionByName(old_right)
            )
            all_right_stats = right_stats
            if is_large and old_right is not None:
                if right.has_short_history():
                    cache_stack.enter_context(cached(old_right))
                all_right_stats = KeyStats(all_right, right.key)

            writes = [partial(right.remember, new_right, right_stats, batch_id)]
            if is_large and not all_right_stats.crowded:
                partitioned_left, partitioned_right = _copartition_by_range(
                    new_left, left_stats, all_right, all_right_stats
                )
                cache_stack.enter_context(cached(partitioned_left))
                # The history write materializes the cache. Only then does Spark know that the join needs no shuffle.
                left.remember(
                    partitioned_left.drop(PART), left_stats, batch_id, gather=False
                )
                lookup_df = partitioned_right.withColumnRenamed(
                    right.key, left.key
                ).hint("shuffle_hash")
                columns = [*new_left.columns, *all_right.drop(right.key).columns]
                joined_df = partitioned_left.join(lookup_df, [PART, left.key]).select(
                    *columns
                )
            else:
                joined_df = join(new_left, all_right)
                writes.append(partial(left.remember, new_left, left_stats, batch_id))
            if old_left is not None:
                left_candidates, _ = split_by_bloom_filter(
                    old_left, new_right, left.key, right.key
                )
                joined_df = joined_df.unionByName(join(left_candidates, new_right))
            run_concurrently(spark, [partial(sink, joined_df, batch_id), *writes])

    combined_stream = left.tagged("left").unionByName(
        right.tagged("right"), allowMissingColumns=True
    )
    drain(combined_stream, left.history.checkpoint, join_batch)


def _copartition_by_range(
    left: DataFrame, left_stats: KeyStats, right: DataFrame, right_stats: KeyStats
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by key range, with a bounded number of rows from either side in each partition.

    Hot keys on the left are salted across all partitions, and their right rows are replicated to every partition.
    """
    left_tasks, right_tasks = (
        task_count(left.sparkSession, stats.count)
        for stats in (left_stats, right_stats)
    )
    lower_bounds = sorted(
        {MIN_KEY, *left_stats.cuts(left_tasks), *right_stats.cuts(right_tasks)}
    )
    partitions_per_range = 1 + max(left_tasks, right_tasks) // QUANTILES
    num_partitions = len(lower_bounds) * partitions_per_range

    def get_partition_id(key: Column) -> Column:
        return find_range_index(lower_bounds, key) * partitions_per_range + pmod(
            F.hash(key), lit(partitions_per_range)
        )

    salted_partition = pmod(F.hash(*left.columns), lit(num_partitions))
    all_partitions = sequence(lit(0), lit(num_partitions - 1))
    left_partition = when(
        left_stats.column.isin(left_stats.crowded), salted_partition
    ).otherwise(get_partition_id(left_stats.column))
    right_partitions = when(
        right_stats.column.isin(left_stats.crowded), all_partitions
    ).otherwise(array(get_partition_id(right_stats.column)))
    return (
        left.withColumn(PART, left_partition).repartitionById(num_partitions, PART),
        right.withColumn(PART, explode(right_partitions)).repartitionById(
            num_partitions, PART
        ),
    )
