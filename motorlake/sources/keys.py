"""Bounded-size statistics on the distribution of a batch's integer keys. Null keys are treated as ``MIN_KEY``."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    lit,
    percentile_approx,
    when,
)

from motorlake.functions.columns import array_literal
from motorlake.session import MIN_ROWS_PER_TASK

MIN_KEY = -(2**63)
QUANTILES = 256
SPANS_PER_QUANTILE = 16


class KeyStats:
    """Row count, min, max and approximate quantiles of a key column. Cache the input, as it is scanned twice."""

    def __init__(self, df: DataFrame, name: str):
        self.name = name
        self.column = coalesce(col(name).cast("bigint"), lit(MIN_KEY))
        self._keys = df.select(self.column.alias("key"))
        fractions = array_literal([i / QUANTILES for i in range(QUANTILES)], "double")
        stats_df = self._keys.agg(
            F.count("*"),
            F.min("key"),
            F.max("key"),
            percentile_approx("key", fractions, 1000),
        )
        [(self.count, min_key, max_key, quantiles)] = stats_df.collect()
        self.lowest = min_key or 0
        self.highest = max_key or 0
        self._quantiles = quantiles or []

    def cuts(self, num_ranges: int) -> list[int]:
        """Return split points above the minimum key that give at most ``num_ranges`` ranges of similar row count."""
        indices = (
            {QUANTILES * i // num_ranges for i in range(1, num_ranges)}
            if self.count
            else ()
        )
        return sorted(
            {
                point
                for index in indices
                if self.lowest < (point := self._quantiles[index]) <= self.highest
            }
        )

    @cached_property
    def crowded(self) -> list[int]:
        """Skewed keys: those that span a whole quantile and have enough rows for a dedicated task."""
        occurrences = Counter(self._quantiles).items()
        return [
            key
            for key, count in occurrences
            if (count - 1) * self.count >= QUANTILES * MIN_ROWS_PER_TASK
        ]

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        """Sorted closed intervals, at most a few thousand, that cover all keys and exclude large gaps."""
        if not self.count:
            return []
        starts = [self.lowest, *self.cuts(QUANTILES)]
        widths = [
            max((end - start) / SPANS_PER_QUANTILE, 1)
            for start, end in zip(starts, [*starts[1:], self.highest])
        ]
        offset = col("key").cast("double") - get(
            array_literal(starts, "double"), "quantile"
        )
        bucket = floor(offset / get(array_literal(widths, "double"), "quantile"))
        grouped = self._keys.withColumn(
            "quantile", find_range_index(starts, col("key"))
        ).groupBy("quantile", bucket)
        return sorted(
            (start, end)
            for *_, start, end in grouped.agg(F.min("key"), F.max("key")).collect()
        )

    def may_lie_between(self, lower_bound: Column, upper_bound: Column) -> Column:
        """Return a pruning predicate for whether the closed interval may contain a key. Allows false positives."""
        span_index = find_range_index([start for start, _ in self.spans], upper_bound)
        return (
            get(array_literal([end for _, end in self.spans], "bigint"), span_index)
            >= lower_bound
        )


def range_count(row_count: int) -> int:
    """Return the number of key ranges to use. Range count and size both scale with the square root of ``row_count``."""
    return 1 + math.isqrt(row_count) // 32


def overlapping_ranges(
    starts: Sequence[int], spans: Iterable[tuple[int, int]]
) -> set[int]:
    """Return the lower bounds of the ranges that overlap any span.

    ``starts`` lists the lower bounds of consecutive ranges, beginning with ``MIN_KEY``.
    """
    return {
        start
        for low, high in spans
        for start in starts[bisect_right(starts, low) - 1 : bisect_right(starts, high)]
    }


def find_range_index(boundaries: Sequence[int], key: Column) -> Column:
    """Binary search ascending boundaries for the index of the last one <= ``key``, or -1 if there is none."""
    bounds = array_literal(boundaries, "bigint")
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= key, index + step).otherwise(index)

    return aggregate(array_literal(steps, "int"), lit(-1), advance)
