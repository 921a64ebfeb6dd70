"""Ingest landing zone files into bronze tables and infer types for columns added by schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motorlake.functions.columns import quoted
from motorlake.jobs.warehouse import Warehouse
from motorlake.session import defaults, small_file_settings
from motorlake.sources.ingest import ingest_csv, ingest_json
from motorlake.sources.landing import Feed, LandingZone
from motorlake.sources.profile import narrowest_type, type_match_counts
from motorlake.sources.records import get_extra_columns, extract_new_field_values
from motorlake.sources.tables import Table
from motorlake.streaming.runner import drain, transforming_sink


def load_feed(warehouse: Warehouse, landing: LandingZone, feed: Feed) -> Table:
    """Append the feed's new files to ``bronze/<feed>``. Malformed files are recorded in ``unreadable_<feed>``."""
    bronze = warehouse.bronze(feed.name)
    ingest = ingest_csv if feed.file_format == "csv" else ingest_json
    with defaults(warehouse.spark, small_file_settings(warehouse.spark)):
        ingest(landing, feed, bronze, warehouse.bronze(f"unreadable_{feed.name}"))
    return bronze


def load_and_type_feed(warehouse: Warehouse, landing: LandingZone, feed: Feed) -> Table:
    """Load the feed's new files and record, per undeclared field, how many values match each candidate type."""
    bronze = load_feed(warehouse, landing, feed)
    type_counts_table = _get_field_types_table(warehouse, feed)
    sink = transforming_sink(
        lambda batch: batch.groupBy("field").agg(*type_match_counts("raw_value")),
        type_counts_table.append,
    )
    drain(
        extract_new_field_values(bronze.stream(), feed),
        type_counts_table.checkpoint,
        sink,
    )
    return bronze


def get_inferred_field_types(warehouse: Warehouse, feed: Feed) -> dict[str, str]:
    """Map each undeclared field with at least one value to the narrowest type that fits all its values so far."""
    if not _get_field_types_table(warehouse, feed).exists():
        return {}
    type_counts = _get_field_types_table(warehouse, feed).read()
    totals = type_counts.groupBy("field").agg(
        *(F.sum(name).alias(name) for name in type_counts.columns[1:])
    )
    return dict(totals.select("field", narrowest_type()).collect())


def read_typed_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read the bronze table, casting undeclared columns to their inferred types. The stored strings are unchanged."""
    df = warehouse.bronze(feed.name).read()
    inferred_types = get_inferred_field_types(warehouse, feed)
    column_types = {
        name: inferred_types.get(name, "string") for name in get_extra_columns(df, feed)
    }
    return df.withColumns(
        {
            name: col(quoted(name)).cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def _get_field_types_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.state(f"field_types_{feed.name}")
