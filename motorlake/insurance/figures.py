"""Exact metrics for count, average and single-policy questions, which a few retrieved passages cannot answer."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    to_json,
    translate,
    upper,
    when,
)

from motorlake.functions.text import is_not_blank
from motorlake.operators.joins import splittable_join

# Filters that can be extracted from a question, as policy column -> (regex, data type).
FILTER_PATTERNS = {
    "policy_number": (r"(?i)policy (?:number )?([0-9]+)", "bigint"),
    "policy_state": (r"\(([A-Za-z]{2})\)", "string"),
    "policy_csl": (r"(?<![0-9])([0-9]++/[0-9]+)", "string"),
    "policy_deductable": (
        r"(?i)(?<![0-9])(?<![0-9],)([0-9]++(?:,[0-9]++)*+) deductible",
        "bigint",
    ),
}
SEGMENT_COLUMNS = ("policy_state", "policy_csl", "policy_deductable")
METRIC_COLUMNS = ("policy_count", "avg_premium", "min_premium", "max_premium")


def compute_question_metrics(questions: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Return each non-blank question's filters, with the count and premium metrics of policies matching all of them.

    To avoid join fan-out, a question with a policy number is joined directly to that policy. Every other question is
    joined to a single row of a pre-aggregated cube over state, limit and deductible.
    """
    filters_df = parse_question_filters(questions)
    premium = col("policy_annual_premium")

    policies = dim_policy.select(
        "policy_number", struct(*SEGMENT_COLUMNS, premium).alias("policy")
    )
    matches_filters = reduce(
        and_,
        (
            isnull(name) | (col(name) == col(f"policy.{name}"))
            for name in SEGMENT_COLUMNS
        ),
    )
    policy_premium = col("policy.policy_annual_premium")
    policy_metrics = struct(
        lit(1).cast("bigint"), policy_premium, policy_premium, policy_premium
    )
    by_policy_df = splittable_join(
        filters_df.filter("policy_number IS NOT NULL"),
        policies,
        "policy_number",
        how="left",
    )
    by_policy_df = by_policy_df.select(
        *filters_df.columns,
        when(isnotnull("policy") & matches_filters, policy_metrics).alias("figures"),
    )

    preaggregated_df = dim_policy.groupBy(*SEGMENT_COLUMNS).agg(
        count("*"), F.sum(premium), F.min(premium), F.max(premium)
    )
    agg_exprs = (
        F.sum("policies"),
        F.sum("total") / F.sum("policies"),
        F.min("least"),
        F.max("greatest"),
    )
    segment_metrics = struct(
        *(expr.alias(name) for expr, name in zip(agg_exprs, METRIC_COLUMNS))
    )
    # A null in the cube means "any value", so exclude groups where the source column itself is null.
    is_segment = reduce(
        and_, (isnotnull(name) | (grouping(name) == 1) for name in SEGMENT_COLUMNS)
    )
    segments = (
        preaggregated_df.toDF(
            *SEGMENT_COLUMNS, "policies", "total", "least", "greatest"
        )
        .cube(*SEGMENT_COLUMNS)
        .agg(segment_metrics.alias("figures"), is_segment.alias("is_segment"))
        .filter("is_segment")
        .select(_segment_key(), "figures")
    )
    by_segment_df = filters_df.filter("policy_number IS NULL").select(
        "*", _segment_key()
    )
    by_segment_df = splittable_join(
        by_segment_df, segments, "segment", how="left"
    ).drop("segment")

    metrics_df = by_segment_df.union(by_policy_df).withColumn(
        "figures", when(~col("overflows"), col("figures"))
    )
    return metrics_df.select("question_id", *FILTER_PATTERNS, "figures.*").fillna(
        0, "policy_count"
    )


def parse_question_filters(questions: DataFrame) -> DataFrame:
    """Extract each question's filters, null if absent. ``overflows`` flags a number too large to match any policy."""
    filter_cols, overflows = [], lit(False)
    for name, (pattern, data_type) in FILTER_PATTERNS.items():
        raw_value = nullif(
            upper(translate(regexp_extract("question", pattern, 1), ",", "")), lit("")
        )
        filter_cols.append(raw_value.try_cast(data_type).alias(name))
        overflows |= raw_value.isNotNull() & raw_value.try_cast(data_type).isNull()
    return questions.filter(is_not_blank(col("question"))).select(
        "question_id", *filter_cols, overflows.alias("overflows")
    )


def _segment_key() -> Column:
    return to_json(struct(*SEGMENT_COLUMNS)).alias("segment")
