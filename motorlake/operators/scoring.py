"""Weighted rule scoring for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from motorlake.functions.conditions import flag

LABEL_SEPARATOR = ", "


@dataclass(frozen=True)
class ScoreRule:
    """A SQL condition that adds its weight to a row's score when true. ``name`` is the rule's flag column."""

    name: str
    label: str
    weight: int
    condition: str


def with_thresholds(df: DataFrame, thresholds: Mapping[str, float | None]) -> DataFrame:
    """Add a ``<column>_threshold`` column per threshold for use in rule conditions. Literals avoid a join."""
    return df.withColumns(
        {
            f"{name}_threshold": lit(value).cast("double")
            for name, value in thresholds.items()
        }
    )


def with_rule_flags(df: DataFrame, rules: Sequence[ScoreRule]) -> DataFrame:
    """Add one 0/1 flag column per rule. A condition that evaluates to null yields 0."""
    return df.withColumns({rule.name: flag(expr(rule.condition)) for rule in rules})


def anomaly_score(flagged_df: DataFrame, rules: Sequence[ScoreRule]) -> DataFrame:
    """Add ``anomaly_score``, the total weight of the rules flagged by ``with_rule_flags``."""
    return flagged_df.withColumn(
        "anomaly_score", sum(col(rule.name) * rule.weight for rule in rules)
    )


def triggered_rules(flagged_df: DataFrame, rules: Sequence[ScoreRule]) -> DataFrame:
    """Add ``triggered_rules``, the labels of the flagged rules in rule order, or an empty string if there are none."""
    labels = [when(col(rule.name) == 1, rule.label) for rule in rules]
    return flagged_df.withColumn("triggered_rules", concat_ws(LABEL_SEPARATOR, *labels))


def with_priority_tier(
    scored_df: DataFrame, min_scores: Mapping[str, int]
) -> DataFrame:
    """Add ``priority``, the highest tier whose minimum score the row meets."""
    score = col("anomaly_score")
    cases = [
        when(score >= min_scores[tier], tier)
        for tier in sorted(min_scores, key=min_scores.get, reverse=True)
    ]
    return scored_df.withColumn("priority", coalesce(*cases))
