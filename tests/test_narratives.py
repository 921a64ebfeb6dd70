"""Test text generation jobs using fake models and synthetic responses."""

import json
import re
import uuid
from pathlib import Path

import pytest

from motorlake.insurance import cars
from motorlake.jobs import gold
from motorlake.models import TextModel
from motorlake.operators.generation import generate_text
from motorlake.operators.quality import issue_log
from motorlake.plans import cleaning_sql, insights, retrieval, retrieval_sql
from motorlake.plans.inputs import SCHEMAS
from motorlake.plans.insights_sql import (
    KPI_CLAIMS_PERFORMANCE,
    KPI_CUSTOMER_PROFILE,
    KPI_POLICY_PORTFOLIO,
)
from motorlake.sources.tables import create_file_stream_reader
from tests.support import (
    deliver,
    create_df,
    create_raw_table,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


class RecordingModel(TextModel):
    """Fake model that logs each call to a file, returns JSON blocks, and fails on prompts containing ``fails_on``."""

    name = "recording"
    retry_seconds = 0

    def __init__(self, folder, fails_on=None):
        self.folder = Path(folder)
        self.fails_on = fails_on
        self.folder.mkdir()

    def reply(self, messages, max_tokens, temperature):
        call = {
            "messages": messages,
            "max_tokens": max_tokens,
            "temperature": temperature,
        }
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call))
        if self.fails_on and self.fails_on in messages[-1]["content"]:
            raise TimeoutError("no answer")
        return '[{"type": "text", "text": " Noted. "}]'

    @property
    def calls(self):
        return [json.loads(path.read_text()) for path in self.folder.iterdir()]


@pytest.fixture
def model(tmp_path):
    return RecordingModel(tmp_path / "calls", fails_on="Coal")


def test_generate_text_deduplicates_prompts_and_records_errors_per_row(spark, model):
    prompts_df = create_df(
        spark, "prompt string", [("a",), ("a",), ("Coal",), (None,)]
    ).coalesce(1)
    assert set(collect_sorted_tuples(generate_text(prompts_df, model))) == {
        ("a", "Noted.", None),
        ("Coal", None, "TimeoutError: no answer"),
        (None, None, "The prompt was null"),
    }
    assert len(model.calls) == 1 + model.attempts


def test_every_issue_is_explained_with_its_details_in_the_prompt(spark, small_data):
    report = insights.issue_explanations(spark, small_data).toArrow()
    issues = run_sql(small_data, cleaning_sql.ISSUES_COMBINED)
    assert collect_sorted_tuples(
        report, "rule_name", "affected_records", "issue_file_path", "file_loaded_date"
    ) == collect_sorted_tuples(
        issues, "rule_name", "record_id", "file_path", "file_loaded_date"
    )
    for row in report.to_pylist():
        assert all(
            (row[name] or "") in row["prompt"]
            for name in ("table_name", "rule_name", "affected_records")
        )
        assert (
            row["issue_ai_explanation"]
            and row["generation_status"] == "Success"
            and "." not in row["table_name"]
        )


def test_rerun_calls_model_only_for_unexplained_issues(
    spark, warehouse, tmp_path, model
):
    def deliver_and_explain(text_model, *fuels):
        deliver(
            tmp_path / "cars",
            create_raw_table("raw_cars", [{"fuel": fuel} for fuel in fuels]),
        )
        raw_stream = (
            create_file_stream_reader(spark)
            .schema(SCHEMAS["raw_cars"])
            .parquet(str(tmp_path / "cars"))
        )
        report_df = gold.explain_new_issues(
            warehouse, issue_log(raw_stream, cars.RULES), text_model
        )
        return [
            status
            for (status,) in collect_sorted_tuples(report_df, "generation_status")
        ]

    assert deliver_and_explain(model, "Coal", "Wood") == ["Failed", "Success"]
    assert deliver_and_explain(model) == ["Failed", "Success"]

    healthy_model = RecordingModel(tmp_path / "later")
    assert (
        deliver_and_explain(healthy_model, "Peat")
        == deliver_and_explain(healthy_model)
        == ["Success"] * 3
    )
    assert len(healthy_model.calls) == 2 and "Wood" not in str(healthy_model.calls)
    assert {
        (call["max_tokens"], call["temperature"]) for call in healthy_model.calls
    } == {(300, 0.3)}


def test_each_kpi_is_summarized_once_and_published_even_if_generation_fails(
    spark, small_data, tmp_path
):
    model = RecordingModel(tmp_path / "calls", fails_on="Total Claims Filed")
    published_kpis = collect_dicts(
        insights.business_insights(spark, small_data, model=model)
    )
    expected_metrics = {}
    for sql in (KPI_POLICY_PORTFOLIO, KPI_CLAIMS_PERFORMANCE, KPI_CUSTOMER_PROFILE):
        expected_metrics |= run_sql(small_data, sql).to_pylist()[0]

    actual_metrics = {}
    for kpi in published_kpis:
        payload = json.loads(kpi["kpi_data_json"])
        assert payload.pop("description") and kpi["kpi_result"] == next(
            iter(payload.values())
        )
        expected = (
            (None, "failed")
            if kpi["summary_title"] == "Total Claims Filed"
            else ("Noted.", "completed")
        )
        assert (kpi["ai_executive_summary"], kpi["generation_status"]) == expected
        actual_metrics |= payload
    assert actual_metrics == expected_metrics
    assert len(published_kpis) == 10 and len(model.calls) == 9 + model.attempts


class EchoModel(TextModel):
    """Fake model that returns the first 100 characters of the prompt."""

    name = "quoting"

    def reply(self, messages, max_tokens, temperature):
        return messages[-1]["content"][:100]


def test_generated_answers_are_checked_for_citations(spark, small_data, model):
    reference_answers = run_sql(
        small_data,
        f"FROM ({retrieval_sql.ANSWER_QUESTIONS}) WHERE regexp_matches(question, '\\w')",
    )
    cited_answers = retrieval.generated_policy_answers(
        spark, small_data, EchoModel()
    ).toArrow()
    assert collect_sorted_tuples(
        cited_answers, "question_id", "source_policies"
    ) == collect_sorted_tuples(reference_answers, "question_id", "source_policies")
    for row in cited_answers.to_pylist():
        assert row["cites_sources"] and row["question"] in row["prompt"]
        policy_numbers = re.findall(r"^\[Policy (\d+)\] ", row["prompt"], re.MULTILINE)
        assert (
            len(policy_numbers) == row["hit_count"]
            and ",".join(dict.fromkeys(policy_numbers)) == row["source_policies"]
        )

    uncited_answers_df = retrieval.generated_policy_answers(spark, small_data, model)
    assert set(
        collect_sorted_tuples(uncited_answers_df, "answer", "cites_sources")
    ) == {("Noted.", False)}
