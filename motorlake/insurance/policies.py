"""Data quality rules and cleaning for policies, evaluated as of a run date."""

from datetime import date

from pyspark.sql import Column, DataFrame

from motorlake.operators.quality import (
    DROP,
    WARN,
    Expectation,
    IssueRule,
    RuleSet,
    drop_failing_rows,
)

# Valid coverage options: combined single limits (CSL) in ascending order, deductibles, and the maximum umbrella limit
# allowed with the lowest CSL.
COMBINED_SINGLE_LIMITS = ("100/300", "250/500", "500/1000")
DEDUCTIBLES = (500, 1000, 2000)
MAX_UMBRELLA_FOR_LOWEST_CSL = 5_000_000

EXCESSIVE_UMBRELLA_CONDITION = f"umbrella_limit > {MAX_UMBRELLA_FOR_LOWEST_CSL} AND policy_csl = '{COMBINED_SINGLE_LIMITS[0]}'"
INVALID_PREMIUM_CONDITION = "policy_annual_premium <= 0"
REQUIRED_FIELDS = (
    "policy_number",
    "policy_bind_date",
    "policy_annual_premium",
    "car_id",
    "customer_id",
)


def rules(run_date: date) -> RuleSet:
    """Return the policy rule set for ``run_date``. A later bind date is treated as a data entry error."""
    future_bind_date_condition = f"policy_bind_date > DATE '{run_date}'"
    return RuleSet(
        table_name="bronze.policy",
        expectations=(
            Expectation("valid_policy_number", DROP, "policy_number IS NOT NULL"),
            Expectation("valid_bind_date", DROP, f"NOT {future_bind_date_condition}"),
            Expectation("valid_csl_not_null", DROP, "policy_csl IS NOT NULL"),
            Expectation("valid_premium", DROP, "policy_annual_premium IS NOT NULL"),
            Expectation("valid_car_id", DROP, "car_id IS NOT NULL"),
            Expectation("valid_customer_id", DROP, "customer_id IS NOT NULL"),
            Expectation("valid_state", WARN, "policy_state IS NOT NULL"),
            Expectation("valid_csl", WARN, f"policy_csl IN {COMBINED_SINGLE_LIMITS}"),
            Expectation(
                "valid_deductible", WARN, f"policy_deductable IN {DEDUCTIBLES}"
            ),
            Expectation("valid_umbrella", WARN, "umbrella_limit >= 0"),
            Expectation(
                "valid_umbrella_csl", WARN, f"NOT ({EXCESSIVE_UMBRELLA_CONDITION})"
            ),
        ),
        quarantine={
            DROP: (
                *(f"{column} IS NULL" for column in REQUIRED_FIELDS),
                future_bind_date_condition,
                INVALID_PREMIUM_CONDITION,
            ),
            WARN: (
                "policy_state IS NULL",
                "char_length(policy_state) != 2",
                f"policy_csl NOT IN {COMBINED_SINGLE_LIMITS}",
                f"policy_deductable NOT IN {DEDUCTIBLES}",
                "umbrella_limit IS NULL",
                "umbrella_limit < 0",
                EXCESSIVE_UMBRELLA_CONDITION,
            ),
        },
        issues=(
            IssueRule(
                column="policy_number",
                name="Missing Primary Key",
                condition="policy_number IS NULL",
                value="{policy_number}",
                record_id="car={car_id}|customer={customer_id}",
                impact="The premium is missing from revenue, and claims on this policy find nothing to attach to.",
                fix="Find the number on the policy schedule and send the record again.",
            ),
            IssueRule(
                column="policy_bind_date",
                name="invalid_date",
                condition=future_bind_date_condition,
                value="{policy_bind_date}",
                record_id="{policy_number}",
                impact="The policy is left out of the portfolio, and its claims are dated in the future.",
                fix="Correct the start of cover, or send the policy again once cover has begun.",
            ),
            IssueRule(
                column="policy_annual_premium",
                name="invalid_value",
                condition=INVALID_PREMIUM_CONDITION,
                value="{policy_annual_premium}",
                record_id="{policy_number}",
                impact="The policy counts as cover that earns nothing, which lowers revenue and raises loss ratios.",
                fix="Send the premium that was quoted; refunds do not belong in this column.",
            ),
            IssueRule(
                column="policy_CSL",
                name="Policy CSL missing ",
                condition="policy_csl IS NULL",
                value="{policy_csl}",
                record_id="{policy_number}",
                impact="The most that the insurer could have to pay is unknown, so the policy is left out.",
                fix="Copy the combined single limit from the policy schedule.",
            ),
        ),
    )


def clean(raw: DataFrame, run_date: date) -> DataFrame:
    """Return the silver policies: rows that pass every DROP expectation, unmodified."""
    return drop_failing_rows(raw, rules(run_date).expectations)


def select_bind_dates(raw: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the policy number and bind date for the claims join, plus ``extra_columns``. Invalid rows are kept."""
    return raw.select("policy_number", "policy_bind_date", *extra_columns)
