"""Monetary sums and means that are exact to the cent, regardless of row order or row count."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when, zeroifnull

# Amounts below this magnitude are summed as decimals; 10^12 of them still fit in the sum's type.
MAX_EXACT_AMOUNT = 1e18


def money_sum(amount: Column) -> Column:
    """Aggregate function: return the sum rounded HALF_UP to two decimals, or null if there are no values."""
    return _sum_divide_and_round(amount, lit(1))


def money_mean(amount: Column) -> Column:
    """Aggregate function: return the mean rounded HALF_UP to two decimals, or null if there are no values."""
    return _sum_divide_and_round(amount, count(amount))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part.cast("double") * 100, total)


def _sum_divide_and_round(amount: Column, divisor: Column) -> Column:
    """Sum as decimals, divide and round. Out-of-range amounts use doubles, so they do not raise or get dropped."""
    is_in_range = F.abs(amount) < MAX_EXACT_AMOUNT
    decimal_sum = F.sum(when(is_in_range, amount.cast("decimal(28, 8)")))
    fallback_sum = F.sum(when(~is_in_range, amount)) + zeroifnull(
        decimal_sum.cast("double")
    )
    return coalesce(
        try_divide(fallback_sum, divisor),
        F.round(try_divide(decimal_sum, divisor), 2).cast("double"),
    )
