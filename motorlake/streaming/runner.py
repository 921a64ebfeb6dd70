"""Helpers for running a stream into sinks until all available data is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from motorlake.session import cached, run_concurrently
from motorlake.sources.tables import create_empty_df

# Takes a batch and its id. A sink must skip ids it has already committed, because Spark replays an interrupted batch.
Sink = Callable[[DataFrame, int], None]

INITIAL_BATCH_ID = -1


def drain(stream: DataFrame, checkpoint: str, sink: Sink) -> None:
    """Write all data that has arrived since the last checkpoint to the sink, then return.

    If there is none, the sink gets an empty batch whose id precedes all others. This ensures that its tables exist with
    the right schema for downstream jobs, even if the feed has never delivered a file.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    processed_batch_ids = []

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        processed_batch_ids.append(batch_id)

    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not processed_batch_ids:
        sink(create_empty_df(stream.sparkSession, stream.schema), INITIAL_BATCH_ID)


def transforming_sink(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Return a sink that applies ``transform`` to each batch before passing it to ``sink``."""
    return lambda batch, batch_id: sink(transform(batch), batch_id)


def fan_out_sink(*sinks: Sink) -> Sink:
    """Return a sink that reads each batch once and writes it to all ``sinks``. The stream advances when all finish."""
    first_sink, *other_sinks = sinks

    def write_to_all(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # The first sink materializes the cache. A concurrent sink would read the batch again.
            first_sink(batch, batch_id)
            run_concurrently(
                batch.sparkSession,
                [partial(sink, batch, batch_id) for sink in other_sinks],
            )

    return write_to_all if other_sinks else first_sink
