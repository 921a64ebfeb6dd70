"""Shared DataFrame helpers for selecting corpus columns and partitioning a corpus."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from motorlake.session import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Partitions with less text than this are not worth the task overhead.
MIN_PARTITION_BYTES = 128 << 10


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def document_join_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same id or a null id."""
    # Match the type the key has once stored. Any other type would add a cast to the join, and therefore a shuffle.
    return struct("doc_id", xxhash64(coalesce("text", lit("")))).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_partitions(docs: DataFrame, total_bytes: int, target_bytes: int) -> int:
    """Return a partition count that spreads evenly over the tasks, aiming for ``target_bytes`` per partition.

    Small inputs get fewer partitions than there are tasks, to avoid tiny partitions.
    """
    num_tasks = shuffle_partitions(docs.sparkSession)
    if total_bytes >= num_tasks * target_bytes:
        return num_tasks * round(total_bytes / (num_tasks * target_bytes))
    return min(
        num_tasks,
        max(
            total_bytes // MIN_PARTITION_BYTES, math.ceil(total_bytes / target_bytes), 1
        ),
    )


def repartition_round_robin(
    df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning would skew the number of groups per task."""
    return df.repartitionById(
        min(num_groups, shuffle_partitions(df.sparkSession)), group_col
    )


class DocumentBlocks:
    """Documents hashed evenly into numbered blocks, with columns ``block``, ``doc_id``, ``text`` and ``copies``.

    Tasks request and receive corpus-wide statistics per block. Block assignment depends only on the row, so it is
    deterministic across task retries. Duplicate texts are spread across blocks by id, while rows with the same id and
    text are deduplicated and counted in ``copies``. All uses of the blocks within one query reuse a single shuffle.
    """

    def __init__(self, docs: DataFrame, count: int):
        block = pmod(xxhash64("doc_id", "text"), lit(count)).cast("int")
        blocks_df = repartition_round_robin(
            select_id_and_text(docs).withColumn("block", block), "block", count
        )
        self._rows = blocks_df.groupBy("block", "doc_id", "text").agg(
            F.count("*").alias("copies")
        )
        self._count = count

    def each(self) -> GroupedData:
        """Group the documents by block."""
        # Fresh column ids avoid self-join ambiguity when cogrouping with a DataFrame derived from these groups.
        return self._rows.toDF(*self._rows.columns).groupBy("block")

    def each_with(self, other_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup the documents with ``other_df`` on the ``block`` column."""
        return self.each().cogroup(
            repartition_round_robin(other_df, "block", self._count).groupBy("block")
        )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")
