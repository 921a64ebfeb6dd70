"""Named queries that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality),
``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding). Queries that fit a model hold out
one fold of the documents and flag it in the output, so that accuracy can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from motorlake.llm.contamination import find_contamination
from motorlake.llm.corpus import in_fold
from motorlake.llm.language import fit_language_identifier
from motorlake.llm.likelihood import score_likelihood
from motorlake.llm.mixing import MixtureConfig, sample_mixture
from motorlake.llm.neighbours import build_index
from motorlake.llm.quality import QualityClassifier, fit_quality_classifier
from motorlake.llm.simhash import near_duplicate_groups
from motorlake.llm.substrings import remove_repeated_passages
from motorlake.llm.token_files import read_token_files, write_token_files
from motorlake.session import new_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUERY_SAMPLE_INTERVAL = 100

# The budget equals the corpus token count. Curated sources and low-resource languages are upsampled up to two epochs.
TRAINING_MIXTURE = MixtureConfig(
    domains={
        f"src{number}": "books" if number < 16 else "academic"
        for number in range(12, 20)
    },
    default_domain="web",
    domain_weights={"web": 0.5, "books": 0.3, "academic": 0.2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    max_epochs=2,
    seed=17,
)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by a weighted vote of its nearest labelled neighbours."""
    docs = read_table(spark, folder, "documents")
    scored = quality_classifier(docs, folder).classify(docs)
    return scored.select(
        "doc_id", _in_holdout_fold().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector in the full table, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors, neighbours=10).search(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document from its text."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-grams repeated from an earlier document, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=13
    )
    normalized_text = trim(regexp_replace("kept_text", r"[\x09-\x0D]\s*|\x20\s+", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log10 probability of each document under a hidden Markov model and a unigram baseline."""
    held_out = in_fold(2, 7)
    scored = score_likelihood(
        read_table(spark, folder, "documents"), training=~held_out
    )
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and token id checksum."""
    return export_tokens(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, the count and hash of its matched items, and a contamination flag."""
    overlap = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    sampled = sample_mixture(read_table(spark, folder, "documents"), TRAINING_MIXTURE)
    return sampled.select(
        "document.doc_id",
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        "n_tokens",
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Fit a quality classifier on ``docs`` using the folder's labels, excluding the held-out fold."""
    return fit_quality_classifier(
        docs,
        read_table(docs.sparkSession, folder, "labels").filter(~_in_holdout_fold()),
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each stored document.

    ``output`` defaults to a new subfolder of the shared work folder, and ``tokenizer_dir`` to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = docs.sparkSession
    output = output or new_work_folder(spark, "token-files")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output, tokenizer_file, end_id=0)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_holdout_fold() -> Column:
    return in_fold(1, 3)
