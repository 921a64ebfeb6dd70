"""Equi-joins that stay balanced on skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from motorlake.session import shuffle_partitions

SIEVE_WORDS = 1 << 19
SLICE_ROWS = 5_000
# Salt buckets are hash-partitioned, so the load is only balanced if each task gets several.
SLICES_PER_TASK = 8


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on an integer or string key so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A side that was just grouped by the key, such as a dimension, has no shuffle of its own,
    so the hot key would silently go to one task. Joining on a one-to-one encoding of the key satisfies both
    conditions. Spark can still broadcast a small side.

    The result keeps the left key and drops the right key.
    """
    is_integer = isinstance(left.schema[left_key].dataType, IntegralType)

    def encode_key(key: str) -> Column:
        return bitwise_not(key) if is_integer else col(key).cast("binary")

    temp_key = "_right_key"
    while temp_key in left.columns + right.columns:
        temp_key += "_"
    renamed_df = right.withColumnRenamed(right_key or left_key, temp_key)
    return left.join(
        renamed_df, encode_key(left_key) == encode_key(temp_key), how
    ).drop(temp_key)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str, salt_col: str
) -> DataFrame:
    """Join wide rows to a narrow lookup table with few rows per key. The result keeps ``key`` but not ``lookup_key``.

    AQE splits a hot key only once it takes gigabytes in memory, so keys are counted first and hot keys are salted with
    a hash of ``salt_col``. Streams cannot be counted in advance and are not salted. The shuffle hash join keeps only
    one partition of the lookup table in each task's memory and avoids sorting the wide rows.
    """
    if df.isStreaming:
        return splittable_join(df, lookup_df.hint("shuffle_hash"), key, lookup_key)
    salt_counts_df = df.groupBy(key).agg(
        floor(count("*") / SLICE_ROWS).alias("_slices")
    )
    hot_key_salts = greatest(
        "_slices", lit(SLICES_PER_TASK * shuffle_partitions(df.sparkSession))
    )
    hot_keys_df = broadcast(
        salt_counts_df.filter("_slices > 1").withColumn("_slices", hot_key_salts)
    )
    num_salts = coalesce("_slices", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_slice", pmod(xxhash64(salt_col), num_salts)
    )
    replicated_df = lookup_df.withColumnRenamed(lookup_key, key).join(
        hot_keys_df, key, "left"
    )
    replicated_df = replicated_df.withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    joined_df = salted_df.join(replicated_df.hint("shuffle_hash"), [key, "_slice"])
    return joined_df.select(*df.columns, *lookup_df.drop(lookup_key).columns)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, filter_key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose integer key may be in ``keys_df`` and rows where it is not.

    The keys are broadcast as a bounded-size Bloom filter. False positives are rare until there are millions of keys.
    """

    def hash_key(name: str) -> tuple[Column, Column]:
        digest = xxhash64(col(name).cast("bigint"))
        one = lit(1).cast("bigint")
        bit1, bit2, bit3 = (
            call_function("shiftleft", one, F.hash(digest, lit(seed)))
            for seed in range(3)
        )
        return pmod(digest, lit(SIEVE_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    word_index, bitmask = hash_key(filter_key or key)
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    word_index, bitmask = hash_key(key)
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def semi_join_any(df: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Keep rows that match any of ``key_dfs``, in one pass. Each must hold the distinct values of a single column."""
    if len(key_dfs) == 1:
        return splittable_join(df, key_dfs[0], key_dfs[0].columns[0], how="left_semi")
    flag_cols = [f"_listed_{i}" for i in range(len(key_dfs))]
    for keys_df, flag_col in zip(key_dfs, flag_cols):
        df = splittable_join(
            df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns[0], how="left"
        )
    return df.filter(coalesce(*flag_cols)).drop(*flag_cols)


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Return child rows with no matching parent key, including rows with a null key.

    The shuffle hash join holds one partition of the distinct parent keys per task and avoids sorting the child rows.
    """
    parent_key = parent_key or key
    parent_keys_df = parent_df.select(parent_key).distinct().hint("shuffle_hash")
    return splittable_join(child_df, parent_keys_df, key, parent_key, "left_anti")
