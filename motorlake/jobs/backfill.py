"""Backfill a streaming job by replaying historical data one period at a time."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from motorlake.jobs.warehouse import Warehouse
from motorlake.operators.quality import union_all
from motorlake.session import defaults, run_concurrently
from motorlake.sources.replay import Replay

Stored = TypeVar("Stored")

# Let each task keep one file open per period, up to this limit. Otherwise it would first sort all its rows by period.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class Backfill:
    """Replays raw tables as ``streams``, keyed by name, with rows unmodified and one batch per load-time period.

    Inputs that are already streaming are passed through unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Mapping[str, DataFrame],
        period_starts: Sequence[datetime],
    ):
        static_inputs = {name: df for name, df in inputs.items() if not df.isStreaming}
        replay_factories = [
            partial(Replay, df, f"{warehouse.root}/inbox/{name}", period_starts)
            for name, df in static_inputs.items()
        ]
        with defaults(warehouse.spark, CONCURRENT_WRITER_CONF):
            self._replays = run_concurrently(warehouse.spark, replay_factories)
        self.deliveries = len(period_starts) + 1
        self._warehouse = warehouse
        self.streams = {
            **inputs,
            **{
                name: replay.stream
                for name, replay in zip(static_inputs, self._replays)
            },
        }

    def run(self, job: Callable[..., Stored], *args: object) -> Stored:
        """Call ``job(warehouse, *args)`` after releasing each period, and return the last result.

        The job stops after each period and resumes from its checkpoint, as it would in scheduled runs.
        """
        for period_index in range(self.deliveries):
            self.release(period_index)
            result = job(self._warehouse, *args)
        return result

    def release(self, period_index: int) -> None:
        """Make the rows of the given zero-based period available to every replayed stream."""
        for replay in self._replays:
            replay.release(period_index)


def compute_period_boundaries(
    inputs: Iterable[DataFrame], num_periods: int
) -> list[datetime]:
    """Split the inputs' load-time range into ``num_periods`` equal periods and return the boundaries between them."""
    load_times = union_all(
        df.select(unix_seconds("load_timestamp").alias("second")) for df in inputs
    )
    [(min_ts, max_ts)] = (
        load_times.agg(F.min("second"), F.max("second")).fillna(0).collect()
    )
    return [
        datetime.fromtimestamp(min_ts + (max_ts - min_ts) * i // num_periods, UTC)
        for i in range(1, num_periods)
    ]
