"""Tests for the corpus pipeline, from documents to token files. Low-quality documents are synthetic."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from motorlake.llm import queries
from motorlake.session import materialize
from tests.llm.corpora import (
    collect_multiset,
    documents,
    generate_edge_case_texts,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def run_stages(spark, docs, data_dir):
    """Run the stages in order and return their outputs, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100), "en", "src0" if n % 10 else "src12")
        for n in range(100)
    ]
    low_quality = [
        (n, generate_text(n, 100).replace(" ", "### "), "en", "src0")
        for n in range(100, 140)
    ]
    near_duplicate = (200, clean[7][1].replace(" ", "  "), "en", "src0")
    contaminated = (201, generate_text(500, 100), "en", "src0")
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(0, 140, 2)]
    benchmark_items = [(1, generate_text(500, 20))]
    data_dir = write_tables(
        tmp_path,
        documents=[*clean, *low_quality, near_duplicate, contaminated],
        labels=labels,
        benchmark=benchmark_items,
    )

    results = run_stages(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    ids = {
        name: [doc_id for doc_id, in collect_sorted_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids["quality"] == [*range(100), 200, 201]
    assert ids["near_duplicates"] == [*range(100), 201]
    assert ids["decontamination"] == [*range(100)]
    assert len(ids["mixing"]) == 100 and all(
        ids["mixing"].count(doc_id) == 2 for doc_id in range(0, 100, 10)
    )
    assert ids["token_output"] == ids["mixing"]
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens")),
        results["token_output"],
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, odd_tables, monkeypatch
):
    data_dir = write_tables(tmp_path, documents=[(n, "text") for n in range(6)])
    work_dir = str(tmp_path / "work")
    stage_calls = []

    def run_with_filters(**conditions):
        def make_filter_stage(name):
            return lambda spark, docs, *_: stage_calls.append(name) or docs.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in conditions],
        )
        return corpus_pipeline.run(spark, data_dir, work=work_dir)

    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters(
            first="doc_id > 0",
            second="assert_true(doc_id < 4, 'stopped') IS NULL",
            last="true",
        )
    assert collect_sorted_tuples(
        run_with_filters(first="doc_id > 0", second="doc_id < 3", last="true"), "doc_id"
    ) == [(1,), (2,)]
    assert stage_calls == ["first", "second", "second", "last"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, odd_tables, work=work_dir)


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, odd_tables):
    docs = documents(spark, generate_edge_case_texts())
    *filtered_dfs, tokens_df = run_stages(spark, docs, odd_tables).values()
    assert all(
        df.dtypes == docs.dtypes
        and set(collect_multiset(df)) <= set(collect_multiset(docs))
        for df in filtered_dfs
    )
    assert (
        collect_multiset(tokens_df, "doc_id")
        == collect_multiset(filtered_dfs[-1], "doc_id")
        != {}
    )
