"""The column-wise merge used to build dimension tables, and audit reports on its results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from motorlake.operators.joins import splittable_join


def keyed_max(
    rows: DataFrame, key: str, instead: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per key, with the maximum non-null value of each other column.

    The merge is commutative, associative and idempotent: row order, batching and duplicates do not affect the result,
    which makes incremental updates safe. ``instead`` overrides the aggregate for specific columns.
    """
    aggregations = {name: F.max(name) for name in rows.columns if name != key} | dict(
        instead or {}
    )
    return rows.groupBy(key).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )


def count_versions(rows: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return each duplicate key's ``row_count``, ``version_count`` (distinct rows) and ``extra_aggs`` over versions.

    Most keys are unique, so they are filtered out using the key column alone before full rows are compared.
    """
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    candidates = splittable_join(rows, duplicate_keys, key, how="left_semi")
    versions = candidates.groupBy(*rows.columns).agg(count("*").alias("copies"))
    return versions.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        *extra_aggs
    )


def find_blended_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys whose ``keyed_max`` row matches none of their input rows, with ``row_count`` and ``version_count``.

    A row that holds every column's maximum is also the maximum row in struct order. Comparing the column-wise maxima
    with the maximum struct is therefore sufficient, and avoids a join back to the input.
    """
    value_columns = [name for name in rows.columns if name != key]
    is_blended = struct(*(F.max(name).alias(name) for name in value_columns)) != F.max(
        struct(*value_columns)
    )
    return (
        count_versions(rows, key, is_blended.alias("blended"))
        .filter("blended")
        .drop("blended")
    )


def classify_changes(
    delivery: DataFrame, before: DataFrame, after: DataFrame, key: str
) -> DataFrame:
    """Return the post-merge row for each key in ``delivery``, with its ``change_type`` and ``delivered_rows`` count."""
    row_struct = struct(*after.columns)
    old_row = col("old_row")
    change_type = (
        when(old_row.isNull(), "insert")
        .when(old_row == row_struct, "unchanged")
        .otherwise("update")
    )
    return (
        delivery.groupBy(key)
        .agg(count("*").alias("delivered_rows"))
        .join(after, key)
        .join(before.select(key, row_struct.alias("old_row")), key, "left")
        .select(*after.columns, change_type.alias("change_type"), "delivered_rows")
    )


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``key_value``, ``change_type`` and ``changed_columns`` for deleted or updated keys. Keys must be unique."""
    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name) for name in sorted(before.columns)
    ]
    row_struct = struct(*before.columns)
    return (
        before.select(key, row_struct.alias("old"))
        .join(after.select(key, row_struct.alias("new")), key, "left")
        .filter(~old.eqNullSafe(new))
        .select(
            col(key).alias("key_value"),
            when(new.isNull(), "delete").otherwise("update").alias("change_type"),
            when(new.isNotNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
