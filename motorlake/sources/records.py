"""Convert untyped records to bronze rows.

A record is a row with two parallel arrays: ``fields``, the lowercase headers or keys from its file, and ``texts``,
their raw values. Values are mapped to columns by name for each row, so files with different headers share one scan.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode_outer,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    nullif,
    sort_array,
    to_json,
    transform,
    when,
)

from motorlake.functions.columns import array_literal, quoted
from motorlake.functions.json_text import as_written, json_objects
from motorlake.functions.parsing import parse_as
from motorlake.functions.text import strip_byte_order_mark
from motorlake.operators.cleanse import drop_blank_rows
from motorlake.sources.landing import LINEAGE_COLUMNS, Feed


def parse_json_documents(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with parsed ``objects``, or null unless it is a complete JSON object or array of objects."""
    return (
        files_df.withColumn("content", strip_byte_order_mark(col("content")))
        .withColumn("objects", json_objects(col("content")))
        .withColumn("objects", when(forall("objects", isnotnull), col("objects")))
        .drop("content")
    )


def parse_json_records(files_df: DataFrame) -> DataFrame:
    """Return one record per JSON object, with its ``file_path``. A file with no objects yields a row with null fields.

    ``readable`` is false for malformed files. No objects are recovered from a truncated file.
    """
    documents_df = parse_json_documents(files_df).withColumn(
        "readable", isnotnull("objects")
    )
    return documents_df.withColumn("object", explode_outer("objects")).select(
        "file_path",
        "readable",
        transform(map_keys("object"), lower).alias("fields"),
        transform(map_values("object"), as_written).alias("texts"),
    )


def get_unknown_fields(known_fields: Iterable[str]) -> Column:
    """Return the distinct fields of a record that are not in ``known_fields``."""
    return array_except("fields", array_literal(known_fields, "string"))


def cast_to_feed_schema(
    df: DataFrame, feed: Feed, extra_cols: Sequence[str] = (), strays: bool = True
) -> DataFrame:
    """Project records to the feed's typed columns, then the extra string columns, ``rescued_data`` and ``file_path``.

    ``rescued_data`` is a JSON object of all type mismatches and values of unknown fields. Pass ``strays=False`` to skip
    the check for unknown fields when every field is known to map to a column. If the feed drops blank rows, a row
    containing only type mismatches is treated as blank.
    """

    def parse_column(name: str, dtype: str) -> Column:
        raw_values = [
            _get_raw_value(header, feed)
            for header, column in feed.headers.items()
            if column == name
        ]
        return coalesce(*(parse_as(value, dtype) for value in raw_values))

    mismatches = _get_type_mismatches(feed)
    unknown_fields = unknown_values = array_literal([], "string")
    if strays:
        unknown_fields = get_unknown_fields([*feed.headers, *extra_cols])
        unknown_values = transform(
            unknown_fields, lambda header: _get_raw_value(header, feed)
        )
    names = concat(array_literal(mismatches, "string"), unknown_fields)
    values = concat(array(*mismatches.values()), unknown_values)
    rescued_json = to_json(
        map_filter(map_from_arrays(names, values), lambda _, value: value.isNotNull())
    )
    columns = {
        **{name: parse_column(name, dtype) for name, dtype in feed.columns.items()},
        **{name: _get_raw_value(name, feed) for name in extra_cols},
        "rescued_data": when(array_max(values).isNotNull(), rescued_json),
        "file_path": col("file_path"),
    }
    # A row with a value in an unknown field is not blank. The marker column uses the only reserved name still free.
    unknown_marker = {"load_timestamp": array_max(unknown_values)}
    # Name the columns after the select so that a header such as "fields" cannot shadow the record's own column.
    typed_df = df.select(*columns.values(), *unknown_marker.values()).toDF(
        *columns, *unknown_marker
    )
    typed_df = (
        drop_blank_rows(typed_df, ignore=["rescued_data", "file_path"])
        if feed.drops_blank_rows
        else typed_df
    )
    return typed_df.drop(*unknown_marker)


def get_extra_columns(bronze_df: DataFrame, feed: Feed) -> list[str]:
    """Return the columns added to a bronze table by schema drift."""
    return [
        name
        for name in bronze_df.columns
        if name not in feed.columns and name not in LINEAGE_COLUMNS
    ]


def build_drift_view(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Project a bronze table to a fixed schema: the declared columns, ``misfits``, ``new_fields`` and ``file_path``.

    ``misfits`` (type mismatches) and ``new_fields`` (undeclared fields) list ``header=value`` entries, sorted by header
    and joined with ``|``, or are null if there are none.
    """

    def format_drift(declared: bool) -> Column:
        entries = F.filter(
            "drift", lambda entry: _is_declared(entry.key, feed) == declared
        )
        formatted = transform(
            entries, lambda entry: concat_ws("=", entry.key, entry.value)
        )
        return nullif(array_join(formatted, "|"), lit(""))

    df = bronze_df.select(
        *feed.columns,
        "file_path",
        sort_array(_get_drift_entries(bronze_df, feed)).alias("drift")
    )
    return df.select(
        *feed.columns,
        format_drift(True).alias("misfits"),
        format_drift(False).alias("new_fields"),
        "file_path"
    )


def extract_new_field_values(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per value of an undeclared field: ``file_path``, ``record_id``, ``field`` and ``raw_value``."""
    df = bronze_df.select(
        "file_path",
        coalesce(*feed.id_columns).cast("string"),
        inline(_get_drift_entries(bronze_df, feed)),
    )
    return df.toDF("file_path", "record_id", "field", "raw_value").filter(
        ~_is_declared(col("field"), feed)
    )


def _get_drift_entries(bronze_df: DataFrame, feed: Feed) -> Column:
    """Return ``key``/``value`` structs for the non-null values in a row's ``rescued_data`` and extra columns."""
    extra_cols = get_extra_columns(bronze_df, feed)
    extra = map_from_arrays(
        array_literal(extra_cols, "string"),
        array(*map(quoted, extra_cols)).cast("array<string>"),
    )
    rescued = coalesce(from_json("rescued_data", "map<string, string>"), create_map())
    return F.filter(
        concat(map_entries(rescued), map_entries(extra)),
        lambda entry: entry.value.isNotNull(),
    )


def _is_declared(header: Column, feed: Feed) -> Column:
    return array_contains(array_literal(feed.headers, "string"), header)


def _get_raw_value(header: str | Column, feed: Feed) -> Column:
    """Return a record's raw value for the first occurrence of ``header``.

    Empty strings become null for CSV, which, unlike JSON, cannot distinguish empty values from missing ones.
    """
    raw_value = get("texts", array_position("fields", header).cast("int") - 1)
    return nullif(raw_value, lit("")) if feed.file_format == "csv" else raw_value


def _get_type_mismatches(feed: Feed) -> dict[str, Column]:
    """Map each header of a non-string column to its raw value if parsing fails, or to null otherwise."""
    dtypes = {header: feed.columns[column] for header, column in feed.headers.items()}
    raw_values = {
        header: _get_raw_value(header, feed)
        for header, dtype in dtypes.items()
        if dtype != "string"
    }
    return {
        header: when(parse_as(value, dtypes[header]).isNull(), value)
        for header, value in raw_values.items()
    }
