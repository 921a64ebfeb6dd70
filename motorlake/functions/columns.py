"""Helpers for column names and literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    from_json,
    inline,
    lit,
    named_struct,
    try_element_at,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name that comes from the data and may contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that Catalyst constant-folds, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_value(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up the key in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), "map<string, string>"), key
    )


def explode_rows(rows: Iterable[Iterable[Column]], *names: str) -> Column:
    """Build a generator expression that emits one row per tuple of values, with the given column names."""
    structs = [
        named_struct(*(arg for pair in zip(map(lit, names), row) for arg in pair))
        for row in rows
    ]
    return inline(array(*structs))
