"""Parquet tables with atomic writes.

Spark's file sink supports neither schema evolution nor row updates, and an interrupted overwrite leaves no readable
data. Each write is therefore staged in a hidden folder and committed by a single rename to ``version=N-<operation>``.
A table's snapshot is its latest overwrite plus later appends, some of which may be superseded by revisions. Merge
targets are instead partitioned by key range, and their snapshot is the latest folder for each range.

A table supports one writer at a time and, like a streaming checkpoint, requires a file system with atomic renames.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, get, isnull, regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from motorlake.functions.columns import array_literal
from motorlake.operators.joins import semi_join_any
from motorlake.session import batch_bytes, cached, task_count
from motorlake.sources.folders import TEMP_PREFIX, Folder, new_temp_name
from motorlake.sources.keys import (
    MIN_KEY,
    KeyStats,
    find_range_index,
    range_count,
    overlapping_ranges,
)

log = logging.getLogger(__name__)

VERSION = "version"
APPEND = "append"
REPLACE = "replace"
REVISE = "revise"
MERGE = "merge"
KEY_FROM, KEY_TO = "key_from", "key_to"
NOTE = "_note.json"
# Thread-local property in which Spark stores the ID of the query writing the batch. The ID is stable across restarts.
STREAM_ID = "sql.streaming.queryId"
# Scanning a version separately short-circuits on the first match, but costs one Spark job per version.
MOST_SEPARATE_SEARCHES = 8


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata committed atomically with each write: the table schema and the last committed micro-batch.

    For a merge target, ``ranges`` pairs each range's lower bound with the version that stores it, or None if empty.
    ``revised`` lists the versions superseded by revisions.
    """

    schema: StructType
    number: int = -1
    stream_id: str | None = None
    batch_id: int | None = None
    ranges: Sequence[tuple[int, str | None]] = ((MIN_KEY, None),)
    rows_merged: int = 0
    revised: Sequence[str] = ()

    def next_version(self, kind: str) -> str:
        """Return the folder name for the next commit."""
        return f"{VERSION}={self.number + 1:010d}-{kind}"

    def range_folders(self) -> dict[int, str]:
        """Map the lower bound of each non-empty range to its partition folder."""
        return {
            start: f"{version}/{KEY_FROM}={start}"
            for start, version in self.ranges
            if version
        }


class Table:
    """A versioned Parquet table. Writes with a ``batch_id`` are idempotent when the micro-batch is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream writing to this table, colocated with the data."""
        return f"{self.path}/_checkpoint"

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self._versions())

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is already committed. Batch IDs are only comparable within one stream."""
        if (
            batch_id is None
            or (metadata := self._note(self._versions())).batch_id is None
        ):
            return False
        if len({metadata.stream_id, self._running_stream()} - {None}) > 1:
            raise RuntimeError(
                f"{self.path} is fed by another job; give this one a warehouse of its own"
            )
        return batch_id <= metadata.batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(*self._content())

    def read_newest(self) -> DataFrame:
        """Read the rows from the latest append."""
        schema, folders = self._content()
        return self._scan(schema, folders[-1:])

    def read_near(self, key: str, keys: KeyStats) -> DataFrame:
        """Read a table range-partitioned on ``key``, pruning partitions that cannot contain any of ``keys``."""
        schema, folders = self._content()
        df = self._scan_with_bounds(schema, folders)
        key_filter = col(key).between(keys.lowest, keys.highest) | isnull(key)
        return df.filter(
            keys.may_lie_between(col(KEY_FROM), col(KEY_TO)) & key_filter
        ).select(*schema.names)

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the rows as originally appended, using the table's current schema."""
        reader = create_file_stream_reader(self.spark, bytes_per_batch).schema(
            self._content()[0]
        )
        return reader.parquet(f"{self.path}/{VERSION}=*-{APPEND}")

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        by: KeyStats | None = None,
        gather: bool = True,
    ) -> None:
        """Append rows, partitioned by key range if ``by`` is given. New columns are null for existing rows.

        Pass ``gather=False`` to avoid a shuffle if the input is already clustered by key range.
        """
        if not self.holds(batch_id):
            metadata = self._note(self._versions())
            metadata = replace(
                metadata, schema=_merge_schemas(metadata.schema, rows.schema)
            )
            self._publish(
                self._draft(_create_writer(rows, by, gather)),
                APPEND,
                metadata,
                batch_id,
            )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with the given rows."""
        if not self.holds(batch_id):
            metadata = replace(self._note(self._versions()), schema=rows.schema)
            self._publish(self._draft(rows.write), REPLACE, metadata, batch_id)

    def revise(
        self,
        lookup_dfs: Sequence[DataFrame],
        filter_fn: Callable[[DataFrame], DataFrame],
        key: str | None,
    ) -> None:
        """Rewrite only the versions that contain a lookup value, keeping the rows returned by ``filter_fn``.

        Each DataFrame in ``lookup_dfs`` lists values of one column. If no version matches, ``filter_fn`` receives an
        empty DataFrame and nothing is written. Pass ``key`` if the table is range-partitioned. Rows then stay in their
        partitions: ``filter_fn`` must preserve both bound columns and should keep rows clustered by key range.
        Revisions are not visible to streaming readers.
        """
        metadata = self._note(self._versions())
        affected = self._writes_having(lookup_dfs)
        df = filter_fn(
            self._scan_with_bounds(metadata.schema, affected)
            if key
            else self._scan(metadata.schema, affected)
        )
        if affected:
            staging_dir = self._draft(
                _create_partitioned_writer(df, [KEY_FROM, KEY_TO], key)
                if key
                else df.write
            )
            self._publish(
                staging_dir,
                REVISE,
                replace(metadata, revised=sorted({*metadata.revised, *affected})),
                None,
            )

    def upsert(
        self,
        changes_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge changes into the table. ``merge_fn`` reduces existing and incoming rows to one row per key.

        A single range shuffle serves both the merge and the write. Skewed keys are pre-aggregated before the shuffle.
        """
        if self.holds(batch_id):
            return
        with cached(changes_df.select(*merge_fn(changes_df).columns)) as source_df:
            keys = KeyStats(source_df, key)
            if keys.crowded:
                is_skewed = keys.column.isin(keys.crowded)
                source_df = source_df.filter(~is_skewed).unionByName(
                    merge_fn(source_df.filter(is_skewed))
                )

            def apply_changes(target_df: DataFrame) -> DataFrame:
                df, count = (
                    (target_df.unionByName(source_df), target_df.count())
                    if self.exists()
                    else (source_df, 0)
                )
                return merge_fn(
                    df.repartitionByRange(
                        task_count(self.spark, count + keys.count), key
                    )
                )

            self.rewrite(keys, apply_changes, batch_id)

    def rewrite(
        self,
        keys: KeyStats,
        transform_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the range partitions that cover ``keys`` by applying ``transform_fn`` to their rows.

        Other partitions are neither read nor written. As the table grows, ranges are split based on the incoming keys.
        The output is not shuffled before writing, so ``transform_fn`` should keep rows clustered by key range.
        """
        versions = self._versions()
        if versions and not versions[-1].endswith(MERGE):
            raise ValueError(f"{self.path} is not kept by key range")
        metadata = self._note(versions)
        ranges, rows_merged = dict(metadata.ranges), metadata.rows_merged + keys.count
        split_points = keys.cuts(1 + range_count(rows_merged) - len(ranges))
        spans = keys.spans if metadata.range_folders() else []
        affected = overlapping_ranges(
            list(ranges), [*spans, *zip(split_points, split_points)]
        )
        df = transform_fn(
            self._scan(
                metadata.schema,
                [
                    name
                    for start, name in metadata.range_folders().items()
                    if start in affected
                ],
            )
        )

        ranges = dict(
            sorted(
                (dict.fromkeys(split_points) | ranges | dict.fromkeys(affected)).items()
            )
        )
        staging_dir = self._draft(
            _by_range(df, keys, {KEY_FROM: list(ranges)}, gather=False)
        )
        written = set(Folder(self.spark, f"{self.path}/{staging_dir}").names())
        version = metadata.next_version(MERGE)
        new_ranges = [
            (start, version if f"{KEY_FROM}={start}" in written else previous)
            for start, previous in ranges.items()
        ]
        metadata = replace(
            metadata, schema=df.schema, ranges=new_ranges, rows_merged=rows_merged
        )
        self._publish(staging_dir, MERGE, metadata, batch_id)

    def unused_paths(self) -> list[str]:
        """List superseded folders and orphaned staging folders. Safe to delete once all readers have caught up."""
        active = set(self._content()[1])
        partly_active = {
            self._versions()[-1],
            *(name.partition("/")[0] for name in active),
        } - active
        candidates = [
            name
            for name in self._folder.names()
            if name.startswith((VERSION, TEMP_PREFIX))
        ]
        for version in partly_active:
            children = Folder(self.spark, f"{self.path}/{version}").names()
            candidates += [
                f"{version}/{name}" for name in children if name.startswith(KEY_FROM)
            ]
        return self._paths(sorted(set(candidates) - active - partly_active))

    def _running_stream(self) -> str | None:
        return self.spark.sparkContext.getLocalProperty(STREAM_ID)

    def _versions(self) -> list[str]:
        return sorted(name for name in self._folder.names() if name.startswith(VERSION))

    def _note(self, versions: Sequence[str]) -> CommitMetadata:
        if not versions:
            return CommitMetadata(StructType())
        raw_metadata = json.loads(self._folder.read_text(f"{versions[-1]}/{NOTE}"))
        return CommitMetadata(
            **raw_metadata | {"schema": StructType.fromJson(raw_metadata["schema"])}
        )

    def _content(self) -> tuple[StructType, list[str]]:
        """Return the schema and data folders of the current snapshot."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        metadata = self._note(versions)
        if versions[-1].endswith(MERGE):
            return metadata.schema, list(metadata.range_folders().values())
        last_overwrite = max(
            (name for name in versions if name.endswith(REPLACE)), default=""
        )
        return metadata.schema, [
            name
            for name in versions
            if name >= last_overwrite and name not in metadata.revised
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/{name}" for name in folders]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*self._paths(folders))
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _scan_with_bounds(
        self, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read range-partitioned appends, including the partition columns that hold each range's bounds."""
        schema = StructType(
            [*schema, *StructType.fromDDL(f"{KEY_FROM} bigint, {KEY_TO} bigint")]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*self._paths(folders)).drop(VERSION)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _writes_having(self, lookup_dfs: Sequence[DataFrame]) -> list[str]:
        """Return the folders of the active versions that contain any lookup value."""
        schema, folders = self._content()
        if len(folders) <= MOST_SEPARATE_SEARCHES:
            return [
                name
                for name in folders
                if not semi_join_any(self._scan(schema, [name]), lookup_dfs).isEmpty()
            ]
        df = self._scan(schema, folders)
        version = regexp_extract(
            df.metadataColumn("_metadata")["file_path"], f".*/({VERSION}=[^/]*)/", 1
        )
        matched_df = semi_join_any(df.withColumn(VERSION, version), lookup_dfs)
        return sorted(
            row[VERSION] for row in matched_df.select(VERSION).distinct().collect()
        )

    def _draft(self, writer: DataFrameWriter) -> str:
        staging_dir = new_temp_name()
        writer.parquet(f"{self.path}/{staging_dir}", compression="zstd")
        return staging_dir

    def _publish(
        self, staging_dir: str, kind: str, note: CommitMetadata, batch_id: int | None
    ) -> None:
        if max(self._versions(), default="") >= note.next_version(""):
            raise FileExistsError(
                f"Another job has written to {self.path} in the meantime"
            )
        version = note.next_version(kind)
        note = replace(note, number=note.number + 1)
        if batch_id is not None:
            note = replace(note, stream_id=self._running_stream(), batch_id=batch_id)
        self._folder.write_text(
            f"{staging_dir}/{NOTE}",
            json.dumps(vars(note) | {"schema": note.schema.jsonValue()}),
        )
        self._folder.publish(staging_dir, version)
        log.info("Wrote %s/%s", self.path, version)


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader with recursive file lookup and a size limit per micro-batch.

    ``maxFileAge`` is raised because, by default, Spark skips files more than a week older than the newest one.
    """
    max_bytes = bytes_per_batch or batch_bytes(spark)
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=max_bytes
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so that joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def _create_writer(
    rows: DataFrame, keys: KeyStats | None, gather: bool = True
) -> DataFrameWriter:
    if keys is None:
        return rows.write
    split_points = keys.cuts(range_count(keys.count))
    bounds = {
        KEY_FROM: [keys.lowest, *split_points],
        KEY_TO: [*(point - 1 for point in split_points), keys.highest],
    }
    return _by_range(rows, keys, bounds, gather)


def _by_range(
    rows: DataFrame, keys: KeyStats, bounds: Mapping[str, Sequence[int]], gather: bool
) -> DataFrameWriter:
    """Create a writer partitioned by key range. ``gather`` shuffles each range to one task, or several if skewed."""
    index = find_range_index(bounds[KEY_FROM], keys.column)
    df = rows.withColumns(
        {
            name: get(array_literal(values, "bigint"), index)
            for name, values in bounds.items()
        }
    )
    df = df.hint("rebalance", KEY_FROM) if gather else df
    return _create_partitioned_writer(df, list(bounds), keys.name)


def _create_partitioned_writer(
    rows: DataFrame, bounds: Sequence[str], key: str
) -> DataFrameWriter:
    return rows.sortWithinPartitions(*bounds, key).write.partitionBy(*bounds)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new incoming columns to the existing schema. Raise ``TypeError`` if a column's type changes."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        existing_type = existing_types.get(field.name.lower())
        if existing_type not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"Column {field.name} is stored as {existing_type}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )
