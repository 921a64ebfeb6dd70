"""Spark session setup, the shared working folder, and helpers to cache or materialize intermediate results."""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
BATCH_BYTES_SETTING = "spark.motorlake.batchBytes"
BATCH_BYTES_PER_TASK = 64 << 20
# Rows per task: sorting the maximum takes about 100 MB, and fewer than the minimum do not justify a separate task.
MOST_TASK_ROWS = 250_000
MIN_ROWS_PER_TASK = 10_000

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_SETTINGS = {
    SHUFFLE_SETTING: str(os.cpu_count()),
    "spark.ui.showConsoleProgress": "false",
    # On a local disk the default manager spawns several processes for each checkpoint file that it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. They affect performance only, not results."""
    builder = SparkSession.builder.appName("motorlake").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return apply_default_settings(
        builder.config(map=dict(overrides or {})).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for these feeds, without overriding values already set on the session."""
    recommended = {
        **small_file_settings(spark),
        # Spark estimates scan size from compressed file size, and would broadcast millions of claims. Scale the
        # estimates to in-memory size, so that they are comparable with adaptive execution's runtime statistics.
        "spark.sql.sources.fileCompressionFactor": "8",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        # The rows of a hot key compress so well that the default, 256 MB, can hold tens of millions of them.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # Otherwise a cached result keeps all its shuffle partitions, however small it is.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    for key, value in recommended.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files.

    Without them, Spark packs only 32 small files into a task and runs one listing task per file.
    """
    num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily size shuffle partitions so that, for up to ``rows`` rows in total, each can be sorted in memory."""
    overrides = {
        SHUFFLE_SETTING: str(max(shuffle_partitions(spark), task_count(spark, rows)))
    }
    with settings(spark, overrides), defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    ):
        yield


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_SETTING))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count for ``rows`` rows that bounds the rows per task and uses the available cores."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / MOST_TASK_ROWS), parallelism, 1)


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which bounds cache size and the work lost on interruption."""
    num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return int(
        spark.conf.get(BATCH_BYTES_SETTING, None) or num_tasks * BATCH_BYTES_PER_TASK
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motorlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_folder(spark)}/motorlake/{label}-{uuid.uuid4().hex}"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. They are sent to the JVM via Arrow, so reads start no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write rows to the shared folder and read them back, truncating lineage in a way that survives executor loss."""
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, compression: str = "snappy") -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the staging folder on exit."""
    spark = rows.sparkSession
    path = new_work_folder(spark, "passing")
    rows.write.parquet(path, mode="errorifexists", compression=compression)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            path
        )
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, wait for all of them, and return their results or raise the first failure."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
