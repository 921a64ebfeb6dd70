"""Profile landed files before ingestion: inferred types, type mismatches, duplicate files and schema drift.

The profiling functions take a DataFrame of ``file_path``, ``modified_at`` and ``content``: either an archive table or
the result of ``read_landed_files``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    lower,
    map_keys,
    nullif,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    when,
)

from motorlake.functions.columns import lookup_value
from motorlake.functions.delimited import first_line, split_fields, split_lines
from motorlake.functions.parsing import matches_type_pattern, parse_as
from motorlake.operators.joins import splittable_join
from motorlake.session import materialize
from motorlake.sources.landing import NO_FEED, Feed, LandingZone, route_files
from motorlake.sources.records import parse_json_documents

# Candidate types for a CSV column, narrowest first, each mapped to the column that counts its matching values.
CANDIDATE_TYPES = {
    "bigint": "integer_count",
    "double": "number_count",
    "date": "date_count",
    "boolean": "boolean_count",
}


def read_landed_files(spark: SparkSession, landing: LandingZone) -> DataFrame:
    """Return one row per non-empty file under the landing root."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing.root)
    )
    return files_df.select(
        landing.relative_path(spark, "_metadata.file_path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("content"),
    )


def infer_types(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the type match counts and the narrowest type matching all values, per CSV feed and header."""
    counts_df = (
        _csv_cells(files_df, feeds)
        .groupBy("feed", "field")
        .agg(*type_match_counts("value"))
    )
    return counts_df.withColumn("inferred_type", narrowest_type())


def type_match_counts(column: str) -> list[Column]:
    """Return additive aggregates: ``value_count`` and the number of values matching each of ``CANDIDATE_TYPES``.

    A number of any length counts as a double.
    """

    def matches_type(dtype: str) -> Column:
        return (
            matches_type_pattern(col(column), dtype)
            if dtype == "double"
            else parse_as(col(column), dtype).isNotNull()
        )

    type_counts = [
        count_if(matches_type(dtype)).alias(count_col)
        for dtype, count_col in CANDIDATE_TYPES.items()
    ]
    return [count(column).alias("value_count"), *type_counts]


def narrowest_type() -> Column:
    """Return the narrowest type matching all values, based on the ``type_match_counts`` columns.

    Falls back to string if no type matches or there are no values.
    """
    inferred_type = when(col("value_count") == 0, "string")
    for dtype, count_col in CANDIDATE_TYPES.items():
        inferred_type = inferred_type.when(col(count_col) == col("value_count"), dtype)
    return inferred_type.otherwise("string")


def find_rescued_values(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per CSV value that fails to parse as its column's type, with its feed, file, line and field."""
    expected_types = {
        f"{feed.keyword}/{header}": feed.columns[column]
        for feed in feeds
        for header, column in feed.headers.items()
        if feed.columns[column] != "string"
    }
    typed_headers = sorted({name.partition("/")[2] for name in expected_types})
    mismatch_conditions = [
        when(col("expected_type") == dtype, parse_as(col("raw_value"), dtype).isNull())
        for dtype in sorted(set(expected_types.values()))
    ]
    return (
        _csv_cells(files_df, feeds)
        .filter(col("field").isin(typed_headers) & isnotnull("value"))
        .withColumnRenamed("value", "raw_value")
        .withColumn(
            "expected_type",
            lookup_value(expected_types, concat_ws("/", "feed", "field")),
        )
        .filter(coalesce(*mismatch_conditions))
    )


def drift_history(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per feed and field, with when it was first and last seen and how many files are missing it.

    Files with no fields, such as empty or truncated ones, are excluded.
    """
    file_cols = ["feed", "modified_at", "file_path"]
    csv_df = (
        _filter_feed_files(files_df, feeds, "csv")
        .select(*file_cols, lower(first_line(col("content"))).alias("header"))
        .select(*file_cols, split_fields(col("header")).alias("fields"))
    )
    all_keys = transform(array_distinct(flatten(transform("objects", map_keys))), lower)
    json_df = parse_json_documents(_filter_feed_files(files_df, feeds, "json")).select(
        *file_cols, all_keys.alias("fields")
    )
    # Append a null sentinel field to every file that has fields, so that its group holds the feed-level aggregates.
    fields = when(size("fields") > 0, array_append(array_distinct("fields"), None))
    field_stats_df = (
        csv_df.unionByName(json_df)
        .select(*file_cols, explode(fields).alias("field"))
        .groupBy("feed", "field")
        .agg(
            F.min(struct("modified_at", "file_path")).alias("first"),
            F.max("modified_at").alias("last_seen"),
            count("*").alias("files_with"),
        )
    )
    feed_window = Window.partitionBy("feed")
    return field_stats_df.select(
        "feed",
        "field",
        col("first.file_path").alias("first_file"),
        col("first.modified_at").alias("first_seen"),
        "last_seen",
        "files_with",
        (F.max("files_with").over(feed_window) - col("files_with")).alias(
            "files_without"
        ),
        (F.min("first").over(feed_window) != col("first")).alias("added_later"),
    ).filter("field IS NOT NULL")


def find_duplicate_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per feed and non-empty file that duplicates an earlier ``original_file`` in that feed.

    Ingestion tracks files by name, so a duplicate's records are loaded twice. Only digests are shuffled, not content.
    """
    digests_df = (
        route_files(files_df, feeds)
        .filter((col("feed") != NO_FEED) & (col("content") != ""))
        .select(
            "feed",
            "file_path",
            "modified_at",
            concat("feed", sha2("content", 256)).alias("digest"),
        )
    )
    digests_df = materialize(digests_df, "digests")
    originals_df = digests_df.groupBy("digest").agg(
        F.min(struct("modified_at", "file_path")).alias("original")
    )
    return (
        splittable_join(digests_df, originals_df, "digest")
        .filter("file_path != original.file_path")
        .select(
            "feed",
            "file_path",
            "modified_at",
            col("original.file_path").alias("original_file"),
            col("original.modified_at").alias("original_modified_at"),
        )
    )


def _csv_cells(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Explode CSV files into one row per non-empty line and header.

    Returns ``feed``, ``file_path``, a 1-based ``line_no``, ``field`` and ``value``. The header line is emitted with
    null values so that header-only files still report their fields. As in ingestion, only the first occurrence of a
    duplicate header is used.
    """
    file_cols = ["feed", "file_path"]
    unique_headers = transform(
        "headers", lambda name, i: when(array_position("headers", name) == i + 1, name)
    )
    line_no = col("line_index").cast("bigint") + 1
    raw_values = when(line_no != col("header_no"), split_fields(col("line")))
    return (
        _filter_feed_files(files_df, feeds, "csv")
        .select(*file_cols, split_lines(col("content")).alias("lines"))
        .withColumn("header", get(array_remove("lines", ""), 0))
        .withColumn("header_no", array_position("lines", col("header")))
        .withColumn("headers", split_fields(lower("header")))
        .withColumn("fields", unique_headers)
        .select(
            *file_cols,
            "fields",
            "header_no",
            posexplode_outer("lines").alias("line_index", "line"),
        )
        .filter("line != ''")
        .select(
            *file_cols, line_no.alias("line_no"), "fields", raw_values.alias("texts")
        )
        .select(
            *file_cols,
            "line_no",
            "texts",
            posexplode_outer("fields").alias("place", "field"),
        )
        .filter("field IS NOT NULL")
        .select(
            *file_cols,
            "line_no",
            "field",
            nullif(get("texts", "place"), lit("")).alias("value"),
        )
    )


def _filter_feed_files(
    files_df: DataFrame, feeds: Sequence[Feed], file_format: str
) -> DataFrame:
    matching_feeds = [feed for feed in feeds if feed.file_format == file_format]
    return route_files(files_df, matching_feeds).filter(col("feed") != NO_FEED)
