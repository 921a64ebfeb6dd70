"""Turn raw documents into training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the input tables directory. All stages except the last
return unmodified input rows and preserve the input schema. An empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER TOKENS_FOLDER [--work FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from motorlake.llm import queries
from motorlake.llm.contamination import drop_contaminated
from motorlake.llm.mixing import sample_mixture
from motorlake.llm.simhash import drop_near_duplicates
from motorlake.session import build_session, materialize, new_work_folder
from motorlake.sources.folders import Folder, new_temp_name

INPUT_NOTE = "_input.txt"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and empty texts get the majority label."""
    return queries.quality_classifier(docs, sf_dir).keep_accepted(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap benchmark items by 5% or more. Texts with no words are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by mixture weight, with one row per epoch sampled. Texts with no words are excluded."""
    return sample_mixture(docs, queries.TRAINING_MIXTURE).select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token files and return each row's location and checksum, read back from those files."""
    return queries.export_tokens(docs, output)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run the stages over the documents in ``sf_dir``, each reading the previous stage's checkpoint.

    Once complete, a stage's output is published under its name in ``work``, which defaults to a new directory in the
    shared folder. Rerunning with the same ``work`` skips completed stages, so the input must not change between runs.
    The token files are written on every run, and ``output`` must not already exist.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = _open_checkpoint_folder(
        spark, work or new_work_folder(spark, "pipeline"), sf_dir
    )
    for name, stage in STAGES[:-1]:
        if not checkpoints.has(name):
            temp_name = new_temp_name()
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoints.path}/{temp_name}")
            checkpoints.publish(temp_name, name)
        docs = spark.read.schema(docs.schema).parquet(f"{checkpoints.path}/{name}")
    name, export = STAGES[-1]
    return materialize(export(spark, docs, sf_dir, output), name)


def _open_checkpoint_folder(spark: SparkSession, work: str, tables: str) -> Folder:
    """Open the stage checkpoint folder, raising if it was created for a different input directory."""
    folder = Folder(spark, work)
    input_path = Folder(spark, tables).qualified()
    if not folder.has(INPUT_NOTE):
        folder.write_text(INPUT_NOTE, input_path)
    if (recorded_path := folder.read_text(INPUT_NOTE)) != input_path:
        raise ValueError(
            f"{work} holds the stages of {recorded_path}, not of {input_path}"
        )
    return folder


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token files")
    parser.add_argument(
        "--work",
        help="a shared folder for the stages; give it again to carry on after a stop",
    )
    arguments = parser.parse_args()
    written = run(build_session(), arguments.tables, arguments.output, arguments.work)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
