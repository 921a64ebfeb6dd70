"""Input table fixtures for comparing the corpus queries with their brute-force reference implementations."""

import pytest

from tests.llm.corpora import generate_edge_case_texts, generate_text, write_tables


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    benchmark_items = [
        (10, generate_text(1, 30)),
        *[(9, generate_text(1, 20))] * 2,
        (3, "Two, words!"),
        (4, None),
        (5, "?!"),
        (6, "É é"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=generate_edge_case_texts(),
        benchmark=benchmark_items,
    )


@pytest.fixture(params=["odd_tables", "medium_data"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
