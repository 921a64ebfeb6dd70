"""Text templating, chunking and embedding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
)

from motorlake.functions.text import fill_template, is_not_blank, collapse_whitespace
from motorlake.models import SentenceEncoder

CHUNK_WORDS = 200


def render_template(
    df: DataFrame, output_col: str, template: str, if_null: str = "unknown"
) -> DataFrame:
    """Add a non-null string column by filling each ``{name}`` placeholder from that column. Doubles use 2 decimals."""
    return df.withColumn(output_col, fill_template(template, dict(df.dtypes), if_null))


def split_into_chunks(
    df: DataFrame, key: str, text_col: str, chunk_size: int = CHUNK_WORDS
) -> DataFrame:
    """Split each text into chunks of up to ``chunk_size`` words.

    Returns the key, a zero-based ``chunk_no``, ``chunk`` and ``word_count``. Null or blank text yields no rows. The
    regex matches whole chunks to avoid building an array of every word.
    """
    if chunk_size < 1:
        raise ValueError(f"size must be at least 1, not {chunk_size}")
    chunks = regexp_extract_all(
        collapse_whitespace(col(text_col)),
        lit(f"[^ ]++(?: [^ ]++){{0,{chunk_size - 1}}}+"),
        0,
    )
    num_spaces = octet_length("chunk") - octet_length(replace("chunk", lit(" ")))
    return df.select(key, posexplode(chunks).alias("chunk_no", "chunk")).withColumn(
        "word_count", num_spaces + 1
    )


def embed_text(df: DataFrame, text_col: str, encoder: SentenceEncoder) -> DataFrame:
    """Drop rows with blank text and add an ``embedding`` column. Each task reuses one encoder for all its batches."""

    @arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = np.asarray(encoder.encode(texts.to_pylist()), dtype=np.float32)
            if (
                vectors.shape != (len(texts), encoder.dimensions)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"{encoder.name} must give {encoder.dimensions} finite numbers per text"
                )
            yield pa.FixedSizeListArray.from_arrays(
                vectors.ravel(), encoder.dimensions
            ).cast(pa.list_(pa.float32()))

    return df.filter(is_not_blank(col(text_col))).withColumn(
        "embedding", encode(text_col)
    )
