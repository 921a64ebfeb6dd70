"""Incremental ingestion of landed CSV and JSON files into a bronze table, with schema evolution.

Files that cannot be parsed as expected are recorded in a separate table, with one of these reasons:

- ``empty``: the file has zero bytes or, for CSV, no line to use as a header;
- ``malformed``: it is not a single complete JSON object or array of objects;
- ``no known header``: its first line names none of the feed's columns, and may be data. Its other lines are loaded.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    current_timestamp,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    when,
)

from motorlake.functions.columns import array_literal
from motorlake.functions.delimited import split_fields, without_carriage_return
from motorlake.operators.joins import splittable_join
from motorlake.session import cached, run_concurrently
from motorlake.sources.folders import Folder
from motorlake.sources.landing import LINEAGE_COLUMNS, Feed, LandingZone
from motorlake.sources.records import (
    get_extra_columns,
    parse_json_records,
    cast_to_feed_schema,
    get_unknown_fields,
)
from motorlake.sources.tables import Table
from motorlake.streaming.runner import INITIAL_BATCH_ID, drain

log = logging.getLogger(__name__)


def ingest_csv(
    landing: LandingZone, feed: Feed, bronze: Table, unreadable: Table
) -> None:
    """Append the feed's new CSV files to the bronze table, mapping values to columns by each file's own header.

    Files are read line by line, so a large file is split across many tasks. Multiline quoted fields are not supported.
    """
    spark = bronze.spark
    lines = (
        landing.new_files(spark, feed)
        .text(landing.root, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("uri"),
            "_metadata.file_block_start",
            without_carriage_return(col("value")).alias("line"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bronze.holds(batch_id) and unreadable.holds(batch_id):
            return
        indexed_lines = batch_df.filter("line != ''").withColumn(
            "row", monotonically_increasing_id()
        )
        first_line = F.min(struct("file_block_start", "row", "line")).alias("first")
        first_lines = (
            indexed_lines.mapInArrow(_header_candidates, indexed_lines.schema)
            .groupBy("uri")
            .agg(first_line)
        )
        headers = first_lines.select(
            "uri",
            landing.relative_path(spark, "uri").alias("file_path"),
            col("first.row").alias("header_row"),
            split_fields(lower("first.line")).alias("fields"),
        )
        reason = when(
            ~arrays_overlap("fields", array_literal(feed.headers, "string")),
            "no known header",
        )
        with cached(batch_df), cached(headers):
            data_lines = splittable_join(indexed_lines, headers, "uri").filter(
                "row != header_row"
            )
            records = data_lines.select(
                "file_path", "fields", split_fields(col("line")).alias("texts")
            )
            _write_batch(
                records,
                headers.withColumn("reason", reason),
                landing,
                feed,
                bronze,
                unreadable,
                batch_id,
            )

    drain(lines, bronze.checkpoint, process_batch)


def ingest_json(
    landing: LandingZone, feed: Feed, bronze: Table, unreadable: Table
) -> None:
    """Append the feed's new JSON files to the bronze table. They are not splittable, so one task parses each file."""
    spark = bronze.spark
    files = (
        landing.new_files(spark, feed)
        .text(landing.root, wholetext=True)
        .select(
            landing.relative_path(spark, "_metadata.file_path").alias("file_path"),
            col("value").alias("content"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bronze.holds(batch_id) and unreadable.holds(batch_id):
            return
        with cached(parse_json_records(batch_df)) as parsed:
            parse_results = parsed.withColumn(
                "reason", when(~col("readable"), "malformed")
            )
            _write_batch(
                parsed.filter("fields IS NOT NULL"),
                parse_results,
                landing,
                feed,
                bronze,
                unreadable,
                batch_id,
            )

    drain(files, bronze.checkpoint, process_batch)


def _header_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that may be headers: the first line of each file split within each Arrow batch."""
    for batch in batches:
        matches_previous = (
            pc.equal(batch[name][1:], batch[name][:-1])
            for name in ("uri", "file_block_start")
        )
        yield batch.filter(np.append(True, pc.invert(pc.and_(*matches_previous))))


def _write_batch(
    records: DataFrame,
    parse_results: DataFrame,
    landing: LandingZone,
    feed: Feed,
    bronze: Table,
    unreadable: Table,
    batch_id: int,
) -> None:
    """Append a micro-batch's records to the bronze table and record its unreadable files.

    ``parse_results`` covers the non-empty files, with ``file_path``, ``fields`` and a nullable failure ``reason``.
    """

    def record_unreadable_files() -> None:
        reasons = parse_results.select("file_path", "reason")
        if batch_id != INITIAL_BATCH_ID:
            batch_files = _list_batch_files(bronze, batch_id).select(
                landing.relative_path(bronze.spark, "path")
            )
            empty_files = batch_files.toDF("file_path").join(
                reasons.distinct(), "file_path", "left_anti"
            )
            reasons = reasons.union(empty_files.withColumn("reason", lit("empty")))
        unreadable.append(_with_load_timestamp(reasons.dropna()), batch_id)

    extras = get_extra_columns(bronze.read(), feed) if bronze.exists() else []
    # Collecting the unknown fields populates the caches. A concurrent job would read and parse the files again.
    unknown = parse_results.select(
        explode(get_unknown_fields([*feed.headers, *extras])).alias("name")
    ).distinct()
    candidates = sorted(row.name for row in unknown.collect())
    append_records = partial(
        _append_records, records, extras, candidates, feed, bronze, batch_id
    )
    run_concurrently(bronze.spark, [record_unreadable_files, append_records])


def _list_batch_files(bronze: Table, batch_id: int) -> DataFrame:
    """Read the ``path`` of each file in a micro-batch from the checkpoint's source log. Scans omit zero-byte files."""
    checkpoint = Folder(bronze.spark, bronze.checkpoint)

    def read_end_offset(batch_number: int) -> int:
        return (
            json.loads(
                checkpoint.read_text(f"offsets/{batch_number}").splitlines()[-1]
            )["logOffset"]
            + 1
        )

    # If the query stops just after listing files, the next batch picks them up and spans several log offsets.
    log_offsets = range(
        read_end_offset(batch_id - 1) if batch_id else 0, read_end_offset(batch_id)
    )
    paths = [
        f"{checkpoint.path}/sources/0/{{{offset},{offset}.compact}}"
        for offset in log_offsets
    ]
    entries = bronze.spark.read.json(paths, "path string, batchId bigint")
    return entries.filter(col("batchId").isin(*log_offsets)).distinct()


def _append_records(
    records: DataFrame,
    extras: list[str],
    candidates: list[str],
    feed: Feed,
    bronze: Table,
    batch_id: int,
) -> None:
    """Append records, keeping previously added columns (``extras``) and adding each non-conflicting candidate."""
    new_columns = _non_conflicting_names(
        candidates, ["", *feed.headers, *extras, *LINEAGE_COLUMNS]
    )
    if new_columns:
        log.info("The %s feed has new columns: %s", feed.name, ", ".join(new_columns))

    typed_df = cast_to_feed_schema(
        records, feed, [*extras, *new_columns], strays=new_columns != candidates
    )
    bronze.append(_with_load_timestamp(typed_df), batch_id)


def _with_load_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("load_timestamp", current_timestamp())


def _non_conflicting_names(
    candidates: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Return the candidates that do not collide with a reserved name or an earlier candidate, ignoring case.

    Values of the rejected candidates go to the rescued data column.
    """
    reserved_keys = set(map(_normalize_case, reserved))
    accepted = {}
    for name in candidates:
        if _normalize_case(name) not in reserved_keys:
            accepted.setdefault(_normalize_case(name), name)
    return list(accepted.values())


def _normalize_case(name: str) -> str:
    """Uppercase a name character by character, as Spark compares names, so that ß and ss stay distinct."""
    return "".join(char.upper() if len(char.upper()) == 1 else char for char in name)
