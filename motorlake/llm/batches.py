"""Shared executor-side helpers that split Arrow batches into size-bounded chunks and tokenize them into NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds Python worker memory, since intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 4 << 20


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of a string or binary array, each within ``max_bytes`` unless one value is larger."""
    for chunk_slice in chunk_slices(values, max_bytes):
        yield values[chunk_slice]


def chunk_slices(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield the index slice of each chunk that ``chunks`` produces."""
    byte_offsets = offsets(np.asarray(pc.binary_length(values).fill_null(0)))
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 ``bytes`` objects, treating nulls as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value ``offsets`` of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def binary_array(data: np.ndarray, segment_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``, as delimited by ``segment_offsets``."""
    buffers = [
        None,
        pa.py_buffer(segment_offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(segment_offsets) - 1, buffers
    ).cast(pa.binary())


def hash_texts(texts: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
    """Hash each text to an unsigned 64-bit integer."""
    return np.fromiter(map(hash_fn, encode_utf8(texts)), np.uint64, len(texts))


def extend_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each sequence's 64-bit hash state and return the new hashes."""
    state = state + values
    state *= np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(29)
    return state


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the ``distinct`` vocabulary, an index into it per word, and a word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode them, so expensive work can run once per distinct word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        np.asarray(encoded.indices),
        np.asarray(pc.list_value_length(word_lists).fill_null(0)),
    )
