"""Deterministic top-N selection and sampling. Each task keeps only its local top rows, avoiding a global sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnull,
    least,
    lit,
    ln,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from motorlake.session import shuffle_partitions


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows: ascending with nulls first for a batch, by arrival across all runs for a stream."""
    return (df if df.isStreaming else df.orderBy(*order_by)).limit(n)


def limit_per_tier(
    df: DataFrame,
    tier_col: str,
    quotas: Mapping[str, int],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Return the top distinct rows of each tier, up to its quota.

    Tiers have low cardinality, so each is first salted into one bucket per shuffle partition and ranked per bucket.
    The salt is a row hash, so duplicates share a bucket. Only each bucket's top rows are deduplicated and ranked in the
    final per-tier window.
    """
    rank = col("place")
    max_quota = max(quotas.values(), default=0)
    quota = coalesce(
        *(when(col(tier_col) == name, limit) for name, limit in quotas.items()), lit(0)
    )
    salted_window = Window.partitionBy(
        tier_col, pmod(F.hash(*df.columns), lit(shuffle_partitions(df.sparkSession)))
    )
    top_df = df.withColumn(
        "place", dense_rank().over(salted_window.orderBy(*order_by))
    ).filter(rank <= max_quota)
    ranked_df = top_df.distinct().withColumn(
        "place", row_number().over(Window.partitionBy(tier_col).orderBy(*order_by))
    )
    return ranked_df.filter((rank <= max_quota) & (rank <= quota)).drop("place")


def uniform_hash(seed: int, *columns: str | Column) -> Column:
    """Return a pseudorandom number in (0, 1] that depends only on the seed and the column values."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 11) + 1) / 2.0**53


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the rows by row hash, so the result is stable across retries and repartitioning."""
    return df.filter(uniform_hash(seed, *df.columns) <= fraction)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement. The result depends on the seed and data, not on partitioning.

    Each row gets an exponentially distributed arrival time from its hash, and the earliest rows are selected.
    Duplicates would hash to the same time, so they are counted instead, and the first arrivals among m copies are
    generated directly: the inter-arrival times are exponential with rate m, then m - 1, and so on. At most ``n``
    arrivals are generated per distinct row, however many duplicates it has.
    """
    copy_count, one = col("copies"), lit(1)

    def next_arrival_time(time: Column, step: Column) -> Column:
        return time - ln(uniform_hash(seed, "identity", step)) / (copy_count - step + 1)

    # xxhash64 skips nulls, so include null indicators or rows differing only in null position would collide.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"), row_hash.alias("identity"))
        .withColumn("copy", explode(sequence(one, least(copy_count, lit(max(n, 1))))))
        .withColumn(
            "arrival", aggregate(sequence(one, "copy"), lit(0.0), next_arrival_time)
        )
        .orderBy("arrival")
        .limit(n)
        .select(*df.columns)
    )
