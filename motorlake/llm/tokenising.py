"""Cached tokenisation with a ``tokenizers`` file: the same ids as encoding whole texts, several times faster.

A byte-level BPE tokenizer pre-tokenises a text with a fixed regex and never merges across the splits. Texts are
therefore split into pieces at boundaries where that regex is guaranteed to split, and each task caches the ids of
each distinct piece. A single-word piece needs no further pre-tokenisation and goes straight to the BPE merge step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, pre_tokenizers

from motorlake.llm.batches import binary_array, byte_buffer, chunks, encode_utf8

BYTES = np.arange(256)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_OTHER_ASCII = (BYTES < 0x80) & ~IS_LETTER
IS_VISIBLE_ASCII = (BYTES > 0x20) & (BYTES < 0x7F)
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
STARTS_NO_SPACE = (BYTES > 0x20) & ~np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek and Cyrillic characters that all Unicode versions classify as letters.
SINGLE_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+\z"
# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the other bytes to code points from U+0100.
INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
SPELLING_OF_BYTE = [
    256 + INVISIBLE_BYTES.index(byte) if byte in INVISIBLE_BYTES else byte
    for byte in range(256)
]

REMEMBERED_BYTES = 32 << 20


def token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Return the narrowest little-endian dtype, 16 or 32 bits, that fits every token id."""
    return np.dtype(
        "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def token_ids(
    spark: SparkSession, text: Column, tokenizer: Tokenizer, end_id: int
) -> Column:
    """Tokenise a whole text and append ``end_id``, packing the ids into one binary value of ``token_id_dtype``.

    No other special tokens are added, and a null text is treated as empty. The tokenizer is broadcast, so executors do
    not need its file.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    dtype = token_id_dtype(tokenizer, end_id)

    @arrow_udf("binary")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for texts in batches:
            for ids, token_offsets in map(encoder.encode, chunks(texts.fill_null(""))):
                yield binary_array(
                    np.insert(ids.astype(dtype), token_offsets[1:], end_id),
                    token_offsets + np.arange(len(token_offsets)),
                )

    return tokenise(text)


class PieceEncoder:
    """Encodes texts piece by piece with a bounded cache. Falls back to whole texts if splitting is not safe."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._may_cut = (
            uses_byte_level_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._tokenizer = tokenizer
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts, and each text's start offset plus the final end."""
        if self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = byte_buffer(texts)
        piece_offsets = self._cuts(texts, data, text_offsets)
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, binary_array(data, piece_offsets)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_library(self._pieces[num_cached:].cast(pa.string()))]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return (
            np.asarray(ids.values),
            np.asarray(ids.offsets)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        tokenise_word = self._tokenizer.model.tokenize
        ids = []
        token_offsets = [0]
        single_word_mask = (
            np.asarray(pc.match_substring_regex(pieces, SINGLE_WORD)) & self._may_cut
        )
        for piece, is_single_word in zip(
            encode_utf8(pieces), single_word_mask.tolist()
        ):
            if is_single_word:
                ids += [
                    token.id
                    for token in tokenise_word(
                        piece.decode("latin-1").translate(SPELLING_OF_BYTE)
                    )
                ]
            else:
                ids += self._tokenizer.encode(
                    piece.decode(), add_special_tokens=False
                ).ids
            token_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(token_offsets, np.int32), np.array(ids, np.uint32)
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return split offsets: before a word's leading space, after an ASCII letter run and after a single newline."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            positions = np.flatnonzero(IS_OTHER_ASCII.take(data[1:-1])) + 1
            is_interior = np.ones(len(data) + 1, bool)
            is_interior[text_offsets] = False
            previous_bytes = data[positions - 1]
            current_bytes = data[positions]
            precedes_word = (
                STARTS_NO_SPACE[data[positions + 1]] & is_interior[positions + 1]
            )
            is_boundary[
                positions[
                    IS_LETTER[previous_bytes]
                    | (current_bytes == ord(" ")) & precedes_word
                ]
            ] = True
            is_boundary[
                positions[
                    (current_bytes == ord("\n"))
                    & IS_VISIBLE_ASCII[previous_bytes]
                    & precedes_word
                ]
                + 1
            ] = True
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)
