"""Pluggable interfaces for the text model and sentence encoder, and offline stubs for both.

Instances are pickled and sent to the executors, so open connections and load weights on first use, not in
``__init__``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

Message = dict[str, str]


class TextModel(ABC):
    """A chat model. Each task makes up to ``parallel_calls`` concurrent calls, each tried up to ``attempts`` times."""

    name: str
    parallel_calls: int = 8
    attempts: int = 3
    retry_seconds: float = 1.0

    @abstractmethod
    def reply(
        self, messages: Sequence[Message], max_tokens: int, temperature: float
    ) -> str | None:
        """Reply to ``role``/``content`` messages with plain text or JSON text blocks. Raise if the call fails."""


class SentenceEncoder(ABC):
    """A model that encodes texts as fixed-length embeddings. Change ``name`` whenever the embeddings change."""

    name: str
    dimensions: int

    @abstractmethod
    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of ``dimensions`` finite values per text, independent of the other texts in the batch."""


class EchoModel(TextModel):
    """A deterministic stub that echoes the facts listed in a prompt, so that every job can run offline."""

    name = "offline-stand-in"
    parallel_calls = 1

    def reply(
        self, messages: Sequence[Message], max_tokens: int, temperature: float
    ) -> str:
        facts = [
            line[2:]
            for line in messages[-1]["content"].splitlines()
            if line.startswith("- ")
        ]
        return " ".join(
            f"Stand-in reply, not written by a model. {'; '.join(facts)}".split()[
                :max_tokens
            ]
        )


class HashingEncoder(SentenceEncoder):
    """A deterministic stub that captures lexical rather than semantic similarity.

    Each word's hash is read as a vector of signs, and a text's embedding is the normalised sum of its word vectors.
    Words are weighted by their squared length, so that ids and amounts outweigh stop words such as "in" and "its".
    """

    def __init__(self, dimensions: int = 64):
        if dimensions <= 0 or dimensions % 64:
            raise ValueError(
                f"dimensions must be a positive multiple of 64, not {dimensions}"
            )
        self.name = f"offline-stand-in-hashing-{dimensions}"
        self.dimensions = dimensions

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_lower(pa.array(texts, pa.large_string()))
        )
        words = pc.utf8_trim(word_lists.flatten(), ".,;:!?()\"'").dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = [
            pd.util.hash_array(vocabulary, hash_key=f"{seed:016d}")
            for seed in range(self.dimensions // 64)
        ]
        signs = (
            np.unpackbits(np.column_stack(hashes).view(np.uint8), axis=1).astype(
                np.int8
            )
            * 2
            - 1
        )
        weights = (
            np.minimum(pc.utf8_length(words.dictionary).to_numpy(), 11) ** 2
        ).astype(np.int8)

        word_vectors = (signs * weights[:, None])[words.indices.to_numpy()]
        vectors_per_text = np.split(word_vectors, word_lists.offsets.to_numpy()[1:-1])
        sums = np.array(
            [vectors.sum(axis=0, dtype=np.int32) for vectors in vectors_per_text],
            dtype=np.float64,
        )
        sums[~sums.any(axis=1), 0] = 1
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)
