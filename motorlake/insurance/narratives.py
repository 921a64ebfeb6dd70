"""LLM-generated text for data quality issues, anomalous claims and KPIs. Failed calls keep their row and record the error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, split, substring_index

from motorlake.insurance.anomalies import CASE_COLUMNS
from motorlake.models import TextModel
from motorlake.operators.documents import render_template
from motorlake.operators.generation import (
    GenerationRequest,
    generate_text,
    generation_status,
)
from motorlake.operators.scoring import LABEL_SEPARATOR

ISSUE_REQUEST = GenerationRequest(max_tokens=300, temperature=0.3)
ISSUE_PROMPT = """A check on incoming data has flagged a record.
- Feed: {table_name}
- Column: {column_name}
- Check: {rule_name}
- Value: {issue_value}
- Record: {affected_records}
- Impact: {business_context}
In one short paragraph of everyday language, tell a manager what is wrong, why it may have happened, and what is at \
risk until it is put right."""

INVESTIGATOR_SYSTEM_PROMPT = "You brief the people who investigate motor insurance claims. Stick to the facts that you are given."
BRIEF_REQUEST = GenerationRequest(max_tokens=400, temperature=0.3)
SPOT_CHECK_REQUEST = GenerationRequest(
    max_tokens=300, temperature=0.3, system=INVESTIGATOR_SYSTEM_PROMPT
)
CASE_PROMPT = """This motor insurance claim stands out from the rest.
- Claim: {claimid}
- Amount claimed: {claim_amount}
- Incident: {incident_type}
- Damage: {incident_severity}
- Signals: {triggered_rules}
- Score: {anomaly_score}
In two or three plain sentences, give an investigator the reasons to doubt it, the risks of paying it, and the actions \
to take next. Describe what was observed, without naming the signals or rules."""

KPI_REQUEST = GenerationRequest(max_tokens=300, temperature=0.3)
KPI_PROMPT = """A motor insurer's board pack needs a caption for one figure.
- Figure: {summary_title}
- Value: {kpi_result}
- Meaning: {description}
In three or four sentences, with no heading and no jargon, say what it shows about {angle}."""

EXPLAINED, NOT_EXPLAINED = "Success", "Failed"
ISSUE_COLUMNS = (
    "issue_id",
    "table_name",
    "column_name",
    "rule_name",
    "affected_records",
    "issue_file_path",
    "file_loaded_date",
    "prompt",
)


def explain_issues(issues: DataFrame, model: TextModel) -> DataFrame:
    """Generate a non-technical explanation for each data quality issue in a batch or streaming DataFrame."""
    prompt_inputs_df = issues.withColumn(
        "table_name", substring_index("table_name", ".", -1)
    ).withColumnsRenamed(
        {"record_id": "affected_records", "file_path": "issue_file_path"}
    )
    return explain_prompted_issues(
        render_template(prompt_inputs_df, "prompt", ISSUE_PROMPT, if_null="(none)"),
        model,
    )


def explain_prompted_issues(prompts_df: DataFrame, model: TextModel) -> DataFrame:
    """Generate explanations for issues that already have a rendered prompt, such as when retrying failed report rows."""
    return generate_text(
        prompts_df.select(*ISSUE_COLUMNS), model, ISSUE_REQUEST
    ).select(
        *ISSUE_COLUMNS,
        col("reply").alias("issue_ai_explanation"),
        lit(model.name).alias("model_name"),
        generation_status(EXPLAINED, NOT_EXPLAINED),
        "generation_error",
        current_timestamp().alias("generated_timestamp"),
    )


def explain_anomalies(cases: DataFrame, model: TextModel) -> DataFrame:
    """Generate an investigation brief for each case. The ``triggered_rules`` column is returned as an array of labels."""
    return _generate_briefs(cases, model, BRIEF_REQUEST).withColumns(
        {
            "triggered_rules": split("triggered_rules", LABEL_SEPARATOR),
            "model_used": lit(model.name),
            "generated_timestamp": current_timestamp(),
        }
    )


def investigate_claims(cases: DataFrame, model: TextModel) -> DataFrame:
    """Generate a shorter brief for each case, using a chat request with a system prompt that sets the model's role."""
    return _generate_briefs(cases, model, SPOT_CHECK_REQUEST)


def explain_kpis(kpis: DataFrame, model: TextModel) -> DataFrame:
    """Add an executive summary to each row of the KPI table."""
    return generate_text(
        render_template(kpis, "prompt", KPI_PROMPT), model, KPI_REQUEST
    ).select(
        "domain_name",
        "summary_title",
        "kpi_result",
        "kpi_data_json",
        col("reply").alias("ai_executive_summary"),
        lit(model.name).alias("model_name"),
        generation_status(),
        "generation_error",
        current_timestamp().alias("generation_timestamp"),
    )


def _generate_briefs(
    cases: DataFrame, model: TextModel, request: GenerationRequest
) -> DataFrame:
    return generate_text(
        render_template(cases, "prompt", CASE_PROMPT), model, request
    ).select(
        *CASE_COLUMNS,
        "prompt",
        col("reply").alias("ai_investigation_brief"),
        "generation_error",
    )
