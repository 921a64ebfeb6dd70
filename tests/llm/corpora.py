"""Small test corpora. All texts, names, addresses and numbers in them are synthetic."""

import random
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df, collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = {
    "en": ["th", "er", "ing", "on", "sh", "ly"],
    "de": ["sch", "ung", "ä", "keit", "ß", "pf"],
    "el": ["αλ", "ος", "μη", "πε", "ρι"],
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "score predicted found digest identity row copy copies block count fingerprint component_id leader document "
    "n_words n_hit contaminated spans mentions terms kept_text ids start domain epoch n_tokens leaf ticket weight"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate pseudo-words from one language's syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) edge cases: nulls, blanks, duplicate texts, rows and ids, multibyte characters, long texts."""
    shared_text = generate_text(1, 60)
    other_text = generate_text(2, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two  WORDS\n"),
        (-6, "É é \x1c\x85 😀 \x00 İΣ 漢字 it's <|endoftext|>  \n\n x"),
        (7, shared_text),
        (7, shared_text),
        (8, shared_text.upper()),
        (
            9,
            f"  {generate_text(3, 30)}\t{shared_text.replace(' ', '  ')} {generate_text(4, 30)}\n",
        ),
        (10, other_text),
        (10, f"{other_text} {generate_text(5, 20)}"),
        (None, shared_text),
        (None, generate_text(6, 50)),
        (None, None),
        (11, "spam " * 500),
        (12, "x" * 200_000),
        (2**62, f"{generate_text(7, 60_000)} {other_text}"),
        *((20 + i, generate_text(100 + i, 5 + 7 * i, "de")) for i in range(30)),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    docs = create_df(spark, SCHEMAS["documents"], rows).repartition(3)
    return docs.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("extra")))


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(collect_sorted_tuples(df, *columns))
