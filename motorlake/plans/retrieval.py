"""Vector search and question answering over policy documents."""

from pyspark.sql import DataFrame, SparkSession

from motorlake.insurance import figures, questions
from motorlake.insurance.dimensions import DIM_POLICY
from motorlake.jobs import retrieval
from motorlake.jobs.warehouse import Warehouse
from motorlake.models import EchoModel, HashingEncoder, SentenceEncoder, TextModel
from motorlake.operators.documents import split_into_chunks
from motorlake.operators.vectors import filter_valid_vectors
from motorlake.plans.inputs import open_tables
from motorlake.session import materialize

# Dimensionality of the embeddings in policy_chunks and policy_questions.
STORED_DIMENSIONS = 32


def render_policy_documents(
    spark: SparkSession, data_dir: str, template: str = questions.POLICY_TEMPLATE
) -> DataFrame:
    """Render each policy as a text document using the template."""
    return questions.policy_documents(
        open_tables(spark, data_dir).gold(DIM_POLICY), template
    )


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into chunks of up to 200 words."""
    return split_into_chunks(
        open_tables(spark, data_dir).table("documents"), "doc_id", "text"
    )


def build_policy_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: SentenceEncoder = HashingEncoder(),
) -> DataFrame:
    """Build and store a search index of chunks and embeddings from the policy dimension."""
    policies = open_tables(spark, data_dir).gold(DIM_POLICY)
    return (
        retrieval.index_policies(Warehouse.at(spark, output), policies, encoder)
        .read()
        .drop("encoder")
    )


def ask_policy_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: SentenceEncoder = HashingEncoder(),
) -> DataFrame:
    """Index the policies, then embed, answer and log every non-blank question."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, output)
    retrieval.index_policies(warehouse, tables.gold(DIM_POLICY), encoder)
    return retrieval.ask(warehouse, tables.table("policy_questions"), encoder)


def nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest chunks per question by exact search over the stored embeddings."""
    return questions.CHUNK_SEARCH.run(
        _read_questions(spark, data_dir), _read_chunks(spark, data_dir)
    )


def nearest_chunks_approx(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Find five approximate nearest chunks per question by probing the closest index cells.

    The stored index is rebuilt only if the chunks change.
    """
    warehouse = Warehouse.at(spark, output)
    retrieval.build_cell_index(warehouse, _read_chunks(spark, data_dir), seed)
    return retrieval.search_cell_index(warehouse, _read_questions(spark, data_dir))


def answer_questions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and log an answer with citations and a confidence score for each question, using the stored embeddings."""
    return retrieval.answer_and_log(
        Warehouse.at(spark, output),
        _read_questions(spark, data_dir),
        _read_chunks(spark, data_dir),
    )


def question_history_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    low_confidence: float = 0.8,
) -> DataFrame:
    """Answer and log new questions, then report repeated questions and inconsistent or low-confidence answers."""
    warehouse = Warehouse.at(spark, output)
    all_questions = _read_questions(spark, data_dir)
    history = warehouse.gold("question_history")
    unanswered = (
        all_questions.join(history.read(), "question_id", "left_anti")
        if history.exists()
        else all_questions
    )
    retrieval.answer_and_log(warehouse, unanswered, _read_chunks(spark, data_dir))
    return questions.summarize_question_history(history.read(), low_confidence)


def policy_question_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer lookup, count and average questions with exact aggregates over the full policy dimension."""
    tables = open_tables(spark, data_dir)
    return figures.compute_question_metrics(
        tables.table("policy_questions"), tables.gold(DIM_POLICY)
    )


def generated_policy_answers(
    spark: SparkSession, data_dir: str, model: TextModel = EchoModel()
) -> DataFrame:
    """Generate an answer to each question from its nearest chunks, and validate the model's citations."""
    contexts = questions.retrieve_context(
        _read_questions(spark, data_dir), _read_chunks(spark, data_dir)
    )
    return materialize(questions.generate_answers(contexts, model), "answers")


def cluster_policy_chunks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cells: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Assign chunks to stable clusters by embedding similarity, and store the centroids."""
    vectors = _read_chunks(spark, data_dir).drop("chunk")
    return retrieval.cluster_chunks(
        Warehouse.at(spark, output), vectors, cells, seed
    ).drop("embedding")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        open_tables(spark, data_dir).table("policy_questions"), STORED_DIMENSIONS
    )


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        open_tables(spark, data_dir).table("policy_chunks"), STORED_DIMENSIONS
    )
