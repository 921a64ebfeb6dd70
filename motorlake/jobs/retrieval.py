"""Build and query persisted vector indexes, and log answered questions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, size, xxhash64

from motorlake.insurance import questions
from motorlake.jobs.warehouse import Warehouse
from motorlake.models import SentenceEncoder
from motorlake.operators.cells import Cells, assign_cells, fit_cells, probe_cells
from motorlake.operators.documents import embed_text
from motorlake.operators.neighbours import KnnSearch
from motorlake.sources.tables import Table

# Search only needs cells that fit the data, so clustering can stop before it fully converges.
INDEX_CONVERGENCE_TOLERANCE = 0.1
# Centroids are sent to every task. This caps them at 128 MB, enough for 270 billion 32-dimensional vectors.
MAX_CENTROID_VALUES = 1 << 24


def index_policies(
    warehouse: Warehouse, dim_policy: DataFrame, encoder: SentenceEncoder
) -> Table:
    """Overwrite ``gold/policy_index`` with all policies' chunks and embeddings, encoding only those that changed."""
    table = warehouse.gold("policy_index")
    previous_index = (
        table.read().filter(col("encoder") == encoder.name).drop("encoder")
        if table.exists()
        else None
    )
    index = questions.build_policy_index(dim_policy, encoder, earlier=previous_index)
    table.replace(index.withColumn("encoder", lit(encoder.name)))
    return table


def ask(
    warehouse: Warehouse, questions_df: DataFrame, encoder: SentenceEncoder
) -> DataFrame:
    """Answer and log (``question_id``, ``question``) rows. The policy index must have been built by ``encoder``."""
    index = warehouse.gold("policy_index").read()
    if not index.filter(col("encoder") != encoder.name).isEmpty():
        raise ValueError(
            f"The policy index was not built by {encoder.name}; build it again first"
        )
    embedded_df = embed_text(
        questions_df.select("question_id", "question"), "question", encoder
    )
    return answer_and_log(warehouse, embedded_df, index)


def answer_and_log(
    warehouse: Warehouse, questions_df: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Answer already embedded questions, append them to ``gold/question_history``, and return the new rows."""
    history = warehouse.gold("question_history")
    answers = questions.build_extractive_answers(
        questions.retrieve_context(questions_df, chunks)
    )
    history.append(answers.withColumn("asked_at", current_timestamp()))
    return history.read_newest().drop("asked_at")


def cluster_chunks(
    warehouse: Warehouse, chunks: DataFrame, num_cells: int, seed: int
) -> DataFrame:
    """Fit cells until convergence, write them to ``gold/chunk_cells``, and assign each chunk to its cell."""
    cells = fit_cells(chunks, num_cells, seed)
    warehouse.gold("chunk_cells").replace(cells.to_frame(warehouse.spark))
    return assign_cells(chunks, cells)


def build_cell_index(warehouse: Warehouse, chunks: DataFrame, seed: int) -> None:
    """Write all chunk embeddings sorted by cell, so that a search reads only the cells it probes.

    The number of cells is the square root of the vector count, and they are fitted on all vectors. If the existing
    index was built from the same vectors and seed, the rebuild is skipped and the call costs one scan.
    """
    index_table = warehouse.gold("cell_index")
    cells_table = warehouse.gold("cell_index_cells")
    vectors = chunks.select(*questions.CHUNK_SEARCH.item_keys, "embedding")
    checksum = F.sum(xxhash64(lit(seed), *vectors.columns).cast("decimal(38, 0)"))
    [(num_vectors, dimensions, checksum)] = vectors.agg(
        count("*"), F.max(size("embedding")), checksum
    ).collect()
    fingerprint = lit(f"{num_vectors}:{checksum}")

    def is_up_to_date(table: Table) -> bool:
        return (
            table.exists()
            and not table.read()
            .limit(1)
            .filter(col("built_from") == fingerprint)
            .isEmpty()
        )

    if is_up_to_date(index_table) and is_up_to_date(cells_table):
        return
    num_cells = min(math.isqrt(num_vectors), MAX_CENTROID_VALUES // (dimensions or 1))
    cells = fit_cells(vectors, num_cells, seed, INDEX_CONVERGENCE_TOLERANCE)
    assigned_df = (
        assign_cells(vectors, cells)
        .drop("distance")
        .withColumn("built_from", fingerprint)
    )
    index_table.replace(
        assigned_df.hint("rebalance", "cell").sortWithinPartitions("cell")
    )
    cells_table.replace(
        cells.to_frame(warehouse.spark).withColumn("built_from", fingerprint)
    )


def search_cell_index(
    warehouse: Warehouse, queries: DataFrame, search: KnnSearch = questions.CHUNK_SEARCH
) -> DataFrame:
    """Return each question's approximate nearest chunks, with exact distances, by probing only nearby cells."""
    cells = Cells.from_frame(warehouse.gold("cell_index_cells").read())
    return search.run_in_cells(
        probe_cells(queries, cells, search.count), warehouse.gold("cell_index").read()
    )
