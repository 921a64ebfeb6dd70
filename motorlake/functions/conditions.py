"""Helpers for boolean column expressions.

Business rules are defined as SQL strings, so they are plain constants that can be printed, stored and compared.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with OR. An empty input evaluates to false."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")


def all_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with AND. An empty input evaluates to true."""
    return expr(" AND ".join(f"({condition})" for condition in conditions) or "true")


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
