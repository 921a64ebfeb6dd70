"""Exact and approximate column percentiles, computed without a global sort."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    signum,
    when,
)

from motorlake.functions.columns import explode_rows
from motorlake.session import cached

# The first histogram is log-scaled, so it needs no min/max bounds. At this many buckets per factor of e, it covers
# every double with under 100,000 buckets. The magnitude cap gives each infinity its own bucket.
COARSE_BUCKETS_PER_UNIT = 64
MAX_LOG_MAGNITUDE = 711
FINE_BUCKETS = 4096

# A single task merges all partial sketches, so their number must not grow with the input size.
MAX_SKETCHES = 10_000


@dataclass(frozen=True)
class Percentile:
    """A column percentile, with the total value count and the count of values strictly above it."""

    value: float | None
    value_count: int
    above_count: int


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], share: float
) -> dict[str, Percentile]:
    """Return each column's smallest value whose cumulative fraction is at least ``share``, ignoring nulls and NaNs.

    Spark's built-in exact percentile collects every distinct value in one task. This instead pre-aggregates counts by
    value, uses a bounded-size histogram to locate the bucket containing the target rank, and subdivides that bucket
    until it holds one distinct value. Monetary amounts take two or three passes over the counts.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    values_df = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("slot", "value")
    ).dropna()
    percentiles = dict.fromkeys(range(len(columns)), Percentile(None, 0, 0))
    totals: dict[int, int] = {}
    offsets = dict.fromkeys(percentiles, 0)
    bucket_exprs = dict.fromkeys(percentiles, _coarse_bucket())

    with cached(
        values_df.groupBy("slot", "value").agg(count("*").alias("weight"))
    ) as counts_df:
        while bucket_exprs:
            histograms, bucket_exprs = _collect_histograms(counts_df, bucket_exprs), {}
            for slot, buckets in histograms.items():
                total = totals.setdefault(
                    slot, sum(bucket.weight for bucket in buckets)
                )
                bucket, offsets[slot] = _find_bucket_by_rank(
                    math.ceil(Fraction(str(share)) * total), buckets, offsets[slot]
                )
                if bucket.low == bucket.high:
                    percentiles[slot] = Percentile(
                        bucket.low, total, total - offsets[slot] - bucket.weight
                    )
                else:
                    bucket_exprs[slot] = _fine_bucket(bucket.low, bucket.high)
    return {column: percentiles[slot] for slot, column in enumerate(columns)}


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], share: float, accuracy: int = 20_000
) -> DataFrame:
    """Estimate percentiles in one pass with bounded-size sketches.

    Returns one row per column with ``name``, ``value_count`` and ``value``. The value occurs in the column, and its
    rank error is at most about ``value_count / accuracy``. Pass materialized data: the input is coalesced to limit the
    number of sketches, which would undo the partition splitting of an upstream skew join.
    """
    estimates = [
        (lit(name), count(name), percentile_approx(name, share, accuracy))
        for name in columns
    ]
    return df.coalesce(MAX_SKETCHES).agg(
        explode_rows(estimates, "name", "value_count", "value")
    )


def _collect_histograms(
    counts_df: DataFrame, bucket_exprs: Mapping[int, Column]
) -> dict[int, list[Row]]:
    """Collect the non-empty buckets per column index, ascending. Values with a null bucket expression are skipped."""
    bucket = coalesce(
        *(when(col("slot") == slot, expr) for slot, expr in bucket_exprs.items())
    )
    buckets_df = (
        counts_df.withColumn("bucket", bucket)
        .filter("bucket IS NOT NULL")
        .groupBy("slot", "bucket")
        .agg(
            F.sum("weight").alias("weight"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms: dict[int, list[Row]] = {}
    for row in sorted(buckets_df.collect()):
        histograms.setdefault(row.slot, []).append(row)
    return histograms


def _find_bucket_by_rank(
    rank: int, buckets: Sequence[Row], offset: int
) -> tuple[Row, int]:
    """Return the bucket containing ``rank`` and the number of values before it, counting from ``offset``."""
    for bucket in buckets:
        if offset + bucket.weight >= rank:
            return bucket, offset
        offset += bucket.weight
    raise RuntimeError("The input changed while its percentile was being computed")


def _coarse_bucket() -> Column:
    magnitude = least(log1p(F.abs("value")), lit(MAX_LOG_MAGNITUDE))
    return floor(signum("value") * magnitude * COARSE_BUCKETS_PER_UNIT)


def _fine_bucket(low: float, high: float) -> Column:
    value = col("value")
    return when(
        value.between(low, high), floor((value - low) / (high - low) * FINE_BUCKETS)
    )
