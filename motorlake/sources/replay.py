"""Replay a stored table as a stream of time-partitioned deliveries, to backfill a streaming job incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motorlake.functions.conditions import flag
from motorlake.sources.folders import Folder, new_temp_name
from motorlake.sources.tables import create_file_stream_reader

PENDING_DIR = "_held_back"


class Replay:
    """Stages unmodified rows in one delivery partition per ``load_timestamp`` period until they are released.

    If a replay already exists at the path, it is resumed without reading the input again.
    """

    def __init__(self, df: DataFrame, path: str, period_starts: Sequence[datetime]):
        spark = df.sparkSession
        self._folder = Folder(spark, path)
        if not self._folder.has(PENDING_DIR):
            staging_dir = new_temp_name()
            period_index = sum(
                (flag(col("load_timestamp") >= start) for start in period_starts),
                lit(0),
            )
            writer = df.withColumn("delivery", period_index).write.partitionBy(
                "delivery"
            )
            writer.parquet(f"{path}/{staging_dir}", compression="zstd")
            self._folder.publish(staging_dir, PENDING_DIR)
        self._waiting = set(Folder(spark, f"{path}/{PENDING_DIR}").names())
        self.stream = create_file_stream_reader(spark).schema(df.schema).parquet(path)

    def release(self, delivery: int) -> None:
        """Make one period's partition visible to the stream. Delivery 0 holds rows before the first period start."""
        partition_dir = f"delivery={delivery}"
        if partition_dir in self._waiting:
            self._folder.publish(f"{PENDING_DIR}/{partition_dir}", partition_dir)
            self._waiting.remove(partition_dir)
