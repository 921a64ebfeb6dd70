"""Text generation over batch or streaming DataFrames using a caller-supplied model."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, pandas_udf, when

from motorlake.functions.json_text import reply_text
from motorlake.models import Message, TextModel


@dataclass(frozen=True)
class GenerationRequest:
    """Generation parameters sent with each prompt. ``system``, if set, is sent as a separate system message."""

    max_tokens: int = 300
    temperature: float = 0.3
    system: str | None = None

    def messages(self, prompt: str) -> list[Message]:
        """Build the chat messages for a prompt."""
        system_messages = (
            [{"role": "system", "content": self.system}] if self.system else []
        )
        return [*system_messages, {"role": "user", "content": prompt}]


def generate_text(
    df: DataFrame, model: TextModel, request: GenerationRequest = GenerationRequest()
) -> DataFrame:
    """Run the model on each ``prompt``, adding a plain-text ``reply`` and ``generation_error``; exactly one is null.

    Calls run on the executors. Only the prompt column leaves the JVM, and prompts are deduplicated within each batch.
    A call that exhausts its retries records the error on its row without failing the job. Persist the result, since
    every action calls the model again.
    """

    @pandas_udf("raw string, error string")
    def generate_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(model.parallel_calls) as pool:
            map_fn = pool.map if model.parallel_calls > 1 else map
            for prompts in batches:
                unique_prompts = list(dict.fromkeys(prompts))
                results = dict(
                    zip(
                        unique_prompts,
                        map_fn(
                            lambda prompt: _call_with_retries(model, request, prompt),
                            unique_prompts,
                        ),
                    )
                )
                yield pd.DataFrame(
                    [results[prompt] for prompt in prompts], columns=["raw", "error"]
                )

    error = when(isnull("reply"), coalesce("outcome.error", lit("The reply was empty")))
    return (
        df.withColumn("outcome", generate_udf.asNondeterministic()("prompt"))
        .withColumn("reply", nullif(reply_text(col("outcome.raw")), lit("")))
        .withColumn("generation_error", error)
        .drop("outcome")
    )


def generation_status(
    success_label: str = "completed", failure_label: str = "failed"
) -> Column:
    """Return a status column indicating whether ``generate_text`` produced a reply for the row."""
    return (
        when(isnull("reply"), failure_label)
        .otherwise(success_label)
        .alias("generation_status")
    )


def _call_with_retries(
    model: TextModel, request: GenerationRequest, prompt: str | None
) -> tuple[str | None, str | None]:
    """Call the model, retrying with exponential backoff. Return ``(reply, None)`` or ``(None, last_error)``."""
    if prompt is None:
        return None, "The prompt was null"
    for attempt in range(model.attempts):
        if attempt:
            time.sleep(model.retry_seconds * 2 ** (attempt - 1))
        try:
            return (
                model.reply(
                    request.messages(prompt), request.max_tokens, request.temperature
                ),
                None,
            )
        except Exception as exc:
            last_error = f"{type(exc).__name__}: {exc}"
    return None, last_error
