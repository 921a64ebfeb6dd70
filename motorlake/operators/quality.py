"""Data quality expectations, quarantine and issue logging.

Rules are declared as row-level SQL conditions. Each operator scans its input once regardless of the number of rules,
and the row-level operators support both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    get,
    lit,
    posexplode,
    uuid,
    when,
)

from motorlake.functions.columns import array_literal, explode_rows
from motorlake.functions.conditions import all_of, any_of, holds
from motorlake.functions.text import fill_template
from motorlake.operators.aggregate import count_versions
from motorlake.operators.joins import splittable_join

DROP, WARN = "drop", "warn"


@dataclass(frozen=True)
class Expectation:
    """A constraint on cleaned rows. False and null both fail; ``action`` controls whether failing rows are dropped."""

    name: str
    action: str
    condition: str


@dataclass(frozen=True)
class IssueRule:
    """A data quality rule for raw rows, with its business impact and suggested fix.

    ``condition`` is true when the rule is violated. ``value`` and ``record_id`` are ``fill_template`` templates for the
    offending value and a human-readable record identifier.
    """

    column: str
    name: str
    condition: str
    value: str
    record_id: str
    impact: str
    fix: str


@dataclass(frozen=True)
class RuleSet:
    """The rules for one feed. The three groups are independent: a row may be both kept and quarantined, or neither.

    Expectations apply to cleaned rows; quarantine conditions and issue rules apply to raw rows. A quarantine action is
    triggered by any of its conditions. ``terms`` defines named SQL expressions that issue templates can use as columns.
    """

    table_name: str
    expectations: Sequence[Expectation]
    quarantine: Mapping[str, Sequence[str]]
    issues: Sequence[IssueRule]
    terms: Mapping[str, str] = field(default_factory=dict)

    def quarantined(self, action: str) -> Column:
        """Return a non-null flag for whether the raw row is quarantined with ``action``."""
        return holds(any_of(self.quarantine.get(action, ())))

    def needs_quarantine(self) -> Column:
        """Return a predicate for raw rows quarantined with any action. Supports predicate pushdown."""
        return any_of(
            condition
            for conditions in self.quarantine.values()
            for condition in conditions
        )

    def breaks_a_rule(self) -> Column:
        """Return a predicate for raw rows that violate at least one issue rule. Supports predicate pushdown."""
        return any_of(rule.condition for rule in self.issues)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def passes_drop_expectations(expectations: Iterable[Expectation]) -> Column:
    """Return a predicate for rows that meet every drop expectation."""
    return all_of(rule.condition for rule in expectations if rule.action == DROP)


def drop_failing_rows(df: DataFrame, expectations: Iterable[Expectation]) -> DataFrame:
    """Keep the rows that meet every drop expectation."""
    return df.filter(passes_drop_expectations(expectations))


def expectation_aggregates(expectations: Iterable[Expectation]) -> list[Column]:
    """Return aggregate expressions for ``checked_rows`` and ``passed``, an array of pass counts per expectation."""
    pass_counts = array(*(count_if(F.expr(rule.condition)) for rule in expectations))
    return [count("*").alias("checked_rows"), pass_counts.alias("passed")]


def unpivot_expectation_counts(
    counts_df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Unpivot the single-row result of ``expectation_aggregates`` into one row per expectation."""
    return counts_df.select(
        "checked_rows", posexplode("passed").alias("rule_no", "passed_rows")
    ).select(
        _lookup_by_rule_no(rule.name for rule in expectations).alias("rule_name"),
        _lookup_by_rule_no(rule.action for rule in expectations).alias("action"),
        "checked_rows",
        (col("checked_rows") - col("passed_rows")).alias("failed_rows"),
    )


def expectation_metrics(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row per expectation with ``rule_name``, ``action``, ``checked_rows`` and ``failed_rows``."""
    return unpivot_expectation_counts(
        df.agg(*expectation_aggregates(expectations)), expectations
    )


def quarantine(raw: DataFrame, book: RuleSet) -> DataFrame:
    """Return each offending raw row once per applicable action, with a quarantine timestamp."""
    actions = array(
        *(when(book.quarantined(action), action.upper()) for action in book.quarantine)
    )
    return (
        raw.filter(book.needs_quarantine())
        .withColumns(
            {"quarantine_timestamp": current_timestamp(), "invalid_data": lit(False)}
        )
        .withColumn("validation_action", explode(actions))
        .filter("validation_action IS NOT NULL")
    )


def issue_log(raw: DataFrame, book: RuleSet) -> DataFrame:
    """Return one issue record, with a unique id, per raw row and violated rule."""
    invalid_df = raw.filter(book.breaks_a_rule()).withColumns(
        {name: F.expr(expr) for name, expr in book.terms.items()}
    )
    dtypes = dict(invalid_df.dtypes)
    violations = [
        when(
            F.expr(rule.condition),
            array(
                fill_template(rule.value, dtypes), fill_template(rule.record_id, dtypes)
            ),
        )
        for rule in book.issues
    ]
    return (
        invalid_df.select(
            "file_path",
            "load_timestamp",
            posexplode(array(*violations)).alias("rule_no", "finding"),
        )
        .filter("finding IS NOT NULL")
        .select(
            uuid().alias("issue_id"),
            *_rule_metadata_columns(book),
            get("finding", 0).alias("issue_value"),
            get("finding", 1).alias("record_id"),
            lit(1).alias("affected_ratio"),
            _lookup_by_rule_no(rule.impact for rule in book.issues).alias(
                "business_context"
            ),
            _lookup_by_rule_no(rule.fix for rule in book.issues).alias("suggested_fix"),
            "file_path",
            col("load_timestamp").alias("file_loaded_date"),
        )
    )


def issue_rates(raw: DataFrame, book: RuleSet) -> DataFrame:
    """Return one row per violated rule with its violation rate, affected file count, and first and last seen times."""
    violation_timestamps = [
        when(F.expr(rule.condition), col("load_timestamp")) for rule in book.issues
    ]
    per_file_df = raw.groupBy("file_path").agg(
        count("*").alias("row_count"),
        explode_rows(
            (
                (lit(rule_no), count(ts), F.min(ts), F.max(ts))
                for rule_no, ts in enumerate(violation_timestamps)
            ),
            *("rule_no", "issues", "earliest", "latest"),
        ),
    )
    per_rule_df = per_file_df.groupBy("rule_no").agg(
        F.sum("issues").alias("issue_count"),
        F.sum("row_count").alias("source_rows"),
        (F.sum("issues") / F.sum("row_count")).alias("affected_ratio"),
        count("earliest").alias("file_count"),
        F.min("earliest").alias("first_seen"),
        F.max("latest").alias("last_seen"),
    )
    return (
        per_rule_df.filter("issue_count > 0")
        .select(*_rule_metadata_columns(book), "*")
        .drop("rule_no")
    )


def file_quality_metrics(raw: DataFrame, book: RuleSet) -> DataFrame:
    """Return one row per source file with its row count, quarantine counts by action, and issue count."""
    drop_count = count_if(book.quarantined(DROP))
    return raw.groupBy("file_path").agg(
        F.max("load_timestamp").alias("loaded_at"),
        count("*").alias("row_count"),
        drop_count.alias("drop_count"),
        count_if(book.quarantined(WARN)).alias("warn_count"),
        sum(count_if(F.expr(rule.condition)) for rule in book.issues).alias(
            "issue_count"
        ),
        (drop_count / count("*")).alias("drop_ratio"),
    )


def with_audit_flags(raw: DataFrame, book: RuleSet) -> DataFrame:
    """Add the ``quarantined_drop``, ``quarantined_warn`` and ``has_issue`` audit flags to each raw row."""
    return raw.withColumns(
        {
            "quarantined_drop": book.quarantined(DROP),
            "quarantined_warn": book.quarantined(WARN),
            "has_issue": holds(book.breaks_a_rule()),
        }
    )


def find_duplicate_keys(
    df: DataFrame, key: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return rows with a duplicated non-null key, adding the key's ``row_count`` and distinct ``version_count``.

    Counts are aggregated and joined back, since a window by key would send all rows of a placeholder id to one task.
    """
    return splittable_join(
        df, count_versions(df.select(key, *attribute_cols), key), key
    )


def _lookup_by_rule_no(values: Iterable[str]) -> Column:
    """Given one value per rule, return the value at the row's ``rule_no``."""
    return get(array_literal(values, "string"), "rule_no")


def _rule_metadata_columns(book: RuleSet) -> list[Column]:
    return [
        lit(book.table_name).alias("table_name"),
        _lookup_by_rule_no(rule.column for rule in book.issues).alias("column_name"),
        _lookup_by_rule_no(rule.name for rule in book.issues).alias("rule_name"),
    ]
