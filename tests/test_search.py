"""Tests for vector search, clustering and question answering, using brute-force NumPy results as the reference."""

from dataclasses import replace

import numpy as np
import pytest

from motorlake.insurance import questions
from motorlake.insurance.questions import CHUNK_SEARCH
from motorlake.jobs import retrieval
from motorlake.models import HashingEncoder
from motorlake.operators import cells
from motorlake.operators.cells import CentroidIndex, Cells, fit_cells
from motorlake.operators.documents import embed_text
from motorlake.plans import retrieval as queries
from motorlake.plans.inputs import SCHEMAS
from motorlake.plans.retrieval_sql import NEAREST_CHUNKS, RENDER_POLICY_DOCUMENTS
from motorlake.session import settings
from tests.support import (
    create_df,
    create_raw_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_extract,
)


def generate_clustered_vectors(count, seed):
    """Generate unit vectors clustered around fixed centroids. Every third vector is a duplicate of the first."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 32))
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(
        scale=0.4, size=(count, 32)
    )
    vectors[::3] = centroids[0]
    return (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(np.float64)
    )


def create_chunks_df(spark, vectors):
    return create_df(
        spark,
        SCHEMAS["policy_chunks"],
        [(n // 2, n % 2, f"text {n}", v) for n, v in enumerate(vectors)],
    )


def create_questions_df(spark, vectors):
    return create_df(
        spark,
        SCHEMAS["policy_questions"],
        [(n, f"question {n}", v) for n, v in enumerate(vectors)],
    )


def pairwise_squared_distances(left, right):
    return ((left[:, None] - right) ** 2).sum(axis=2)


SEARCH_STRATEGIES = {
    "broadcast": CHUNK_SEARCH,
    "tiles": replace(CHUNK_SEARCH, broadcast_queries=3, tile_rows=25),
}


@pytest.mark.parametrize("item_count", [0, 3, 200])
@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_exact_search_equals_brute_force(spark, way, item_count):
    query_vectors = generate_clustered_vectors(40, seed=1)
    item_vectors = generate_clustered_vectors(item_count, seed=2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        hits = collect_sorted_tuples(
            SEARCH_STRATEGIES[way].run(
                create_questions_df(spark, query_vectors),
                create_chunks_df(spark, item_vectors).repartition(3),
            )
        )

    assert hits == [
        (
            question_id,
            rank,
            item_idx // 2,
            item_idx % 2,
            pytest.approx(distances[item_idx], rel=1e-12, abs=0),
        )
        for question_id, distances in enumerate(
            pairwise_squared_distances(query_vectors, item_vectors)
        )
        for rank, item_idx in enumerate(
            np.argsort(distances, kind="stable")[:5], start=1
        )
    ]


@pytest.mark.parametrize("item_count", [3, 2000])
@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_approximate_search_has_high_recall(spark, warehouse, way, item_count):
    query_vectors = generate_clustered_vectors(60, seed=1)
    item_vectors = generate_clustered_vectors(item_count, seed=2)
    retrieval.build_cell_index(warehouse, create_chunks_df(spark, item_vectors), seed=0)
    hits = collect_sorted_tuples(
        retrieval.search_cell_index(
            warehouse, create_questions_df(spark, query_vectors), SEARCH_STRATEGIES[way]
        )
    )

    exact_distances = pairwise_squared_distances(query_vectors, item_vectors)
    k = min(5, item_count)
    assert (
        len(
            {
                (question_id, policy_number, chunk_no)
                for question_id, _, policy_number, chunk_no, _ in hits
            }
        )
        == len(hits)
        == 60 * k
    )
    assert [hit[4] for hit in hits] == pytest.approx(
        [exact_distances[hit[0], hit[2] * 2 + hit[3]] for hit in hits]
    )
    assert (
        np.mean(
            [hit[4] <= np.sort(exact_distances[hit[0]])[k - 1] + 1e-9 for hit in hits]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_chunks_approx,
        queries.answer_questions,
        queries.ask_policy_questions,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(
        spark,
        write_extract(tmp_path, policy_questions=[(1, "Any policy?", [1.0] * 32)]),
    ).isEmpty()


def test_broadcast_and_tiled_search_return_same_contexts(spark):
    questions_df = create_questions_df(spark, generate_clustered_vectors(10, seed=1))
    chunks_df = create_chunks_df(spark, generate_clustered_vectors(60, seed=2))
    broadcast_contexts, tiled_contexts = (
        collect_sorted_tuples(
            questions.retrieve_context(questions_df, chunks_df, search)
        )
        for search in SEARCH_STRATEGIES.values()
    )
    assert len(tiled_contexts) == 10 and tiled_contexts == broadcast_contexts


def test_approximate_search_recall_on_sample_data(spark, medium_data):
    kth_distances = {
        hit[0]: hit[4]
        for hit in collect_sorted_tuples(run_sql(medium_data, NEAREST_CHUNKS))
        if hit[1] == 5
    }
    hits = collect_sorted_tuples(queries.nearest_chunks_approx(spark, medium_data))
    assert len(hits) == 5 * len(kth_distances)
    assert np.mean([hit[4] <= kth_distances[hit[0]] + 1e-9 for hit in hits]) >= 0.95


def test_cell_index_scales_with_chunk_count_and_is_reused_when_unchanged(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(cells, "FLAT_CELLS", 20)
    item_vectors = generate_clustered_vectors(3600, seed=4)
    query_vectors = generate_clustered_vectors(30, seed=5)

    def build_index(num_chunks):
        retrieval.build_cell_index(
            warehouse, create_chunks_df(spark, item_vectors[:num_chunks]), seed=0
        )
        stored_cells = Cells.from_frame(warehouse.gold("cell_index_cells").read())
        return (
            len(stored_cells.sizes),
            stored_cells.sizes.sum(),
            set(warehouse.gold("cell_index").read().inputFiles()),
        )

    small_build = build_index(100)
    large_build = build_index(3600)
    repeat_build = build_index(3600)
    assert (small_build[:2], large_build[:2]) == (
        (10, 100),
        (60, 3600),
    ) and repeat_build == large_build
    kth_distances = np.sort(
        pairwise_squared_distances(query_vectors, item_vectors), axis=1
    )[:, 4]
    hits = collect_sorted_tuples(
        retrieval.search_cell_index(
            warehouse, create_questions_df(spark, query_vectors)
        )
    )
    assert (
        len(hits) == 150
        and np.mean([hit[4] <= kth_distances[hit[0]] + 1e-9 for hit in hits]) >= 0.9
    )


def test_two_level_centroid_index_has_high_recall():
    centroids = np.unique(generate_clustered_vectors(3000, seed=6), axis=0)
    vectors = generate_clustered_vectors(600, seed=7)
    assert (
        np.mean(
            CentroidIndex(centroids).nearest(vectors)[0]
            == pairwise_squared_distances(vectors, centroids).argmin(axis=1)
        )
        > 0.85
    )


def test_fit_cells_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_cells(
            create_chunks_df(spark, generate_clustered_vectors(900, seed=3)),
            24,
            seed=0,
            unsettled=0,
            max_passes=2,
        )


def test_clusters_are_deterministic_non_empty_and_centred_on_member_means(
    spark, warehouse
):
    vectors = generate_clustered_vectors(900, seed=3)
    assignments = collect_sorted_tuples(
        retrieval.cluster_chunks(
            warehouse, create_chunks_df(spark, vectors), 24, seed=0
        ).drop("embedding")
    )
    cell_ids = np.array([row[3] for row in assignments])
    distances = np.array([row[4] for row in assignments])

    assert set(cell_ids) == set(range(24)) and len(set(cell_ids[::3])) == 1
    centroids = np.array(
        [vectors[cell_ids == cell_id].mean(axis=0) for cell_id in range(24)]
    )
    assert Cells.from_frame(
        warehouse.gold("chunk_cells").read()
    ).centres == pytest.approx(centroids)
    assert distances == pytest.approx(
        ((vectors - centroids[cell_ids]) ** 2).sum(axis=1)
    )
    assert (
        np.mean(
            pairwise_squared_distances(vectors, centroids).argmin(axis=1) == cell_ids
        )
        >= 0.98
    )

    reclustered_df = retrieval.cluster_chunks(
        warehouse, create_chunks_df(spark, vectors).repartition(5), 24, seed=0
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            reclustered_df, "policy_number", "chunk_no", "cell"
        )
    ] == list(cell_ids)


def test_clustering_drops_invalid_vectors_and_handles_small_input(spark, tmp_path):
    vectors = [[1.0] * 32, [1.0] * 32, [2.0] * 32, None, [1.0], [float("nan")] * 32]
    data_dir = write_extract(
        tmp_path,
        policy_chunks=[(n, 0, "text", vector) for n, vector in enumerate(vectors)],
    )
    assignments = collect_sorted_tuples(queries.cluster_policy_chunks(spark, data_dir))
    assert [(row[0], row[3]) for row in assignments] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert assignments[0][2] == assignments[1][2] != assignments[2][2]


def test_answers_include_citations_and_excerpt_and_are_appended_to_history(
    spark, warehouse
):
    passages = [
        (9, 0, "é" * 199, [0.0]),
        (3, 0, "b", [1.0]),
        (9, 1, "c", [-1.0]),
        (4, 0, "d", [2.0]),
    ]
    chunks_df = create_df(
        spark,
        SCHEMAS["policy_chunks"],
        [*passages, (5, 0, "e", [2.0]), (6, 0, "tied but later", [2.0])],
    )
    for _ in range(2):
        answers = collect_sorted_tuples(
            retrieval.answer_and_log(
                warehouse, create_questions_df(spark, [[0.0]]), chunks_df
            )
        )
        expected_answer = f"Answer based on policies [9, 3, 4, 5]: {'é' * 199}\n..."
        assert answers == [(0, "question 0", 5, "9,3,4,5", expected_answer, 1 / 3)]
    assert (
        len(
            set(
                collect_sorted_tuples(
                    warehouse.gold("question_history").read(), "asked_at"
                )
            )
        )
        == 2
    )


def test_policy_index_has_unique_unit_embedding_per_document(spark, small_data):
    index = queries.build_policy_index(spark, small_data).toArrow()
    documents = collect_sorted_tuples(run_sql(small_data, RENDER_POLICY_DOCUMENTS))
    assert collect_sorted_tuples(index, "policy_number", "chunk") == [
        (policy_number, " ".join(text.split())) for policy_number, text in documents
    ]

    vectors = np.array(index["embedding"].to_pylist())
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)
    assert len(np.unique(vectors, axis=0)) == len(vectors)
    assert vectors[7] == pytest.approx(
        HashingEncoder().encode([index["chunk"][7].as_py()])[0], abs=1e-6
    )


def test_policy_named_in_question_ranks_first(spark, tmp_path):
    policy_numbers = range(30_000_000_100, 30_000_000_140)
    question = "What does policy 30000000123 cost?"
    question_rows = [(1, question), (2, question), (3, None), (4, "\xa0")]
    data_dir = write_extract(
        tmp_path,
        raw_policies=[{"policy_number": n} for n in policy_numbers],
        policy_questions=question_rows,
    )
    first, second = collect_dicts(
        queries.ask_policy_questions(spark, data_dir).orderBy("question_id")
    )

    assert first | {"question_id": 2} == second
    assert first["hit_count"] == 5 and first["source_policies"].startswith(
        "30000000123,"
    )
    assert "]: Policy 30000000123 was bound on 2020-01-01" in first["answer"]
    assert 0 < first["confidence_score"] < 1


def test_long_policy_document_is_split_into_chunks(spark):
    policies_df = create_df(
        spark, "policy_number bigint, terms string", [(1, "word " * 450)]
    )
    index_df = questions.build_policy_index(
        policies_df, HashingEncoder(), template="{terms}"
    )
    assert [
        len(chunk.split())
        for _, chunk in collect_sorted_tuples(index_df, "chunk_no", "chunk")
    ] == [200, 200, 50]


class NegatedEncoder(HashingEncoder):
    """Encoder that keeps its parent's model name but negates the embeddings, so tests can detect re-encoded chunks."""

    def encode(self, texts):
        return -super().encode(texts)


def test_reindexing_encodes_only_new_or_changed_chunks(spark, warehouse):
    def build_index(encoder, *policies):
        index_table = retrieval.index_policies(
            warehouse, create_raw_df(spark, "raw_policies", *policies), encoder
        )
        return collect_sorted_tuples(
            index_table.read(), "policy_number", "chunk", "embedding"
        )

    build_index(
        HashingEncoder(),
        {"policy_number": 1},
        {"policy_number": 2},
        {"policy_number": 3},
    )
    reindexed_rows = build_index(
        NegatedEncoder(),
        {"policy_number": 1},
        {"policy_number": 2, "car_id": 8},
        {"policy_number": 4},
    )
    embedding_reused = [
        (policy_number, HashingEncoder().encode([chunk])[0] @ vector > 0)
        for policy_number, chunk, vector in reindexed_rows
    ]
    assert embedding_reused == [(1, True), (2, False), (4, False)]

    assert [
        len(vector)
        for _, _, vector in build_index(HashingEncoder(128), {"policy_number": 1})
    ] == [128]
    with pytest.raises(ValueError, match="was not built by"):
        retrieval.ask(warehouse, create_questions_df(spark, []), HashingEncoder())


class WrongDimensionEncoder(HashingEncoder):
    def encode(self, texts):
        return np.zeros((len(texts), 3))


def test_embed_text_raises_on_dimension_mismatch(spark):
    with pytest.raises(Exception, match="must give 64 finite numbers"):
        embed_text(
            create_df(spark, "text string", [("a",)]), "text", WrongDimensionEncoder()
        ).collect()
