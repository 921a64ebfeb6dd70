"""Claims cleaning: type casting, date derivation, fraud flags and data quality rules.

Raw claims have no usable dates. The three date fields hold malformed day offsets, such as ``20:00.0``: from the policy
bind date to the incident, from the incident to logging, and from logging to processing. Cleaning a claim therefore
requires a join to its policy. ``parse`` runs before that join, and ``add_dates`` runs after it.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from motorlake.functions.conditions import flag
from motorlake.functions.parsing import parse_as
from motorlake.insurance import policies
from motorlake.operators.cleanse import (
    cast_columns,
    derive_dates_from_offsets,
    extract_offsets,
    nullify_sentinels,
    nullify_out_of_domain,
)
from motorlake.operators.joins import lookup_join
from motorlake.operators.quality import (
    DROP,
    WARN,
    Expectation,
    IssueRule,
    RuleSet,
    drop_failing_rows,
)

# Allowed values for the categorical columns, and the placeholder for unknown values.
YES_NO_VALUES = ("YES", "NO")
ALLOWED_VALUES = {
    "incident_type": (
        "Multi-vehicle Collision",
        "Single Vehicle Collision",
        "Vehicle Theft",
        "Parked Car",
    ),
    "collision_type": ("Front Collision", "Rear Collision", "Side Collision"),
    "incident_severity": ("Trivial Damage", "Minor Damage", "Major Damage"),
    "authorities_contacted": ("Police", "Fire", "Ambulance", "Other", "None"),
    "police_report_available": YES_NO_VALUES,
    "property_damage": YES_NO_VALUES,
    "claim_rejected": ("Y", "N"),
}
UNKNOWN_PLACEHOLDER = "?"

# Injury amounts above which a claim needs corroboration.
LARGE_INJURY_THRESHOLD = 15_000
VERY_LARGE_INJURY_THRESHOLD = 20_000

NUMERIC_COLUMN_TYPES = {
    "claimid": "bigint",
    "policyid": "bigint",
    "injury": "double",
    "property": "double",
    "vehicle": "double",
    "number_of_vehicles_involved": "int",
    "bodily_injuries": "int",
    "witnesses": "int",
}
AMOUNT_COLUMN_MAPPING = {
    "injury": "injury_amount",
    "property": "property_damage_amount",
    "vehicle": "vehicle_damage_amount",
}
DAY_OFFSET_COLUMNS = {
    "incident_date": "incident_happened_in_days",
    "claim_logged_on": "claim_logged_in_days",
    "claim_processed_on": "claim_processed_in_days",
}

# Flags run after numeric casts but before string cleanup, so a police report of "?" counts as no report; null does not.
FRAUD_FLAG_CONDITIONS = {
    "flag_high_amount_no_report": f"injury > {VERY_LARGE_INJURY_THRESHOLD} AND police_report_available != 'YES'",
    "flag_theft_no_authority": "incident_type = 'Vehicle Theft' AND authorities_contacted = 'None'",
    "flag_damage_severity_mismatch": f"incident_severity = 'Minor Damage' AND injury > {VERY_LARGE_INJURY_THRESHOLD}",
    "flag_no_witness_high_claim": f"witnesses = 0 AND injury > {LARGE_INJURY_THRESHOLD}",
}
FLAG_CONDITIONS = {
    **FRAUD_FLAG_CONDITIONS,
    "flag_unprocessed_claim": "claim_processed_on IS NULL OR claim_processed_on = 'NULL'",
}

SILVER_COLUMNS = (
    "claimid",
    "policyid",
    "incident_state",
    "incident_city",
    "incident_type",
    "collision_type",
    "incident_severity",
    "authorities_contacted",
    "number_of_vehicles_involved",
    "claim_rejected",
    *DAY_OFFSET_COLUMNS.values(),
    *DAY_OFFSET_COLUMNS,
    "days_to_process_claim",
    *AMOUNT_COLUMN_MAPPING.values(),
    "bodily_injuries",
    "witnesses",
    "police_report_available",
    "property_damage",
    *FLAG_CONDITIONS,
)

ALLOWED_VALUE_CONDITIONS = {
    column: f"{column} IN {allowed_values}"
    for column, allowed_values in ALLOWED_VALUES.items()
}
INVALID_DECISION_CONDITION = f"NOT {ALLOWED_VALUE_CONDITIONS['claim_rejected']}"
REQUIRED_FIELDS = ("claimid", "policyid", "incident_date", "claim_logged_on")
CLAIM_POLICY_IDS_TEMPLATE = "ClaimID is {claimid} and PolicyID is {policyid}"

RULES = RuleSet(
    table_name="bronze.claims",
    expectations=(
        Expectation("valid_claim_id", DROP, "claimid IS NOT NULL"),
        Expectation("valid_policy_id", DROP, "policyid IS NOT NULL"),
        Expectation("valid_incident_date", DROP, "incident_date IS NOT NULL"),
        Expectation("valid_claim_logged_date", DROP, "claim_logged_on IS NOT NULL"),
        Expectation(
            "valid_claim_rejected", DROP, ALLOWED_VALUE_CONDITIONS["claim_rejected"]
        ),
        Expectation(
            "valid_incident_type", WARN, ALLOWED_VALUE_CONDITIONS["incident_type"]
        ),
        Expectation(
            "valid_collision_type", WARN, ALLOWED_VALUE_CONDITIONS["collision_type"]
        ),
        Expectation(
            "valid_incident_severity",
            WARN,
            ALLOWED_VALUE_CONDITIONS["incident_severity"],
        ),
        Expectation(
            "valid_authorities_contacted",
            WARN,
            ALLOWED_VALUE_CONDITIONS["authorities_contacted"],
        ),
        Expectation(
            "valid_police_report",
            WARN,
            ALLOWED_VALUE_CONDITIONS["police_report_available"],
        ),
        Expectation(
            "valid_property_damage", WARN, ALLOWED_VALUE_CONDITIONS["property_damage"]
        ),
        Expectation(
            "valid_vehicles_involved", WARN, "number_of_vehicles_involved >= 0"
        ),
        Expectation("valid_bodily_injuries", WARN, "bodily_injuries > 0"),
        Expectation("valid_witnesses", WARN, "witnesses > 0"),
    ),
    quarantine={
        DROP: (
            *(f"{field} = 'NULL'" for field in REQUIRED_FIELDS),
            INVALID_DECISION_CONDITION,
        )
    },
    terms={"incident_day": "substring_index(incident_date, ':', 1)"},
    issues=(
        IssueRule(
            column="ClaimID",
            name="Missing Claim ID",
            condition="claimid = 'NULL'",
            value="{claimid}",
            # Fall back to the policy ID, the only identifier available when the claim ID is missing.
            record_id="ClaimID is {policyid} and incident logged in {incident_day}",
            impact="The claim is in no count or payout total, and a second payment for it would go unnoticed.",
            fix="Look the claim up by policy and day, and send it again with its number.",
        ),
        IssueRule(
            column="PolicyID",
            name="Missing Policy ID",
            condition="policyid = 'NULL'",
            value="{claimid}",
            record_id="ClaimID is {claimid} and incident logged in {incident_day}",
            impact="Nobody can check that the loss was covered, and it is set against no premium.",
            fix="Get the policy number from the claim form and send the claim again.",
        ),
        IssueRule(
            column="Claim_Rejected",
            name="Invalid rejection flag",
            condition=INVALID_DECISION_CONDITION,
            value="{claim_rejected}",
            record_id=CLAIM_POLICY_IDS_TEMPLATE,
            impact="It is unclear whether the claim was accepted, so it is left out of the rejection rate.",
            fix="Export the decision as a capital Y or N.",
        ),
        IssueRule(
            column="incident_date",
            name="Missing incident date",
            condition="incident_date = 'NULL'",
            value="{incident_date}",
            record_id=CLAIM_POLICY_IDS_TEMPLATE,
            impact="The claim cannot be placed in time, so it is neither reported nor scored for anomalies.",
            fix="Ask the claimant for the day of the incident and send the claim again.",
        ),
        IssueRule(
            column="Claim_Logged_On",
            name="Missing claim logged date",
            condition="claim_logged_on = 'NULL'",
            value="{claim_logged_on}",
            record_id=CLAIM_POLICY_IDS_TEMPLATE,
            impact="Late reporting cannot be spotted, and the claim is missing from the backlog.",
            fix="Take the day from the branch's claim register and send the claim again.",
        ),
    ),
)

# Optional rule set that also quarantines claims with an invalid categorical value or count, at WARN severity.
RULES_WITH_WARNINGS = replace(
    RULES,
    quarantine={
        **RULES.quarantine,
        WARN: (
            *(
                f"NOT {ALLOWED_VALUE_CONDITIONS[name]}"
                for name in (
                    "incident_type",
                    "incident_severity",
                    "authorities_contacted",
                )
            ),
            *(
                f"{name} NOT IN {(*ALLOWED_VALUES[name], UNKNOWN_PLACEHOLDER)}"
                for name in (
                    "collision_type",
                    "police_report_available",
                    "property_damage",
                )
            ),
            *(
                rf"{name} NOT RLIKE r'\A *\+?\d+ *\z'"
                for name in ("bodily_injuries", "witnesses")
            ),
            r"number_of_vehicles_involved NOT RLIKE r'\A *\+?0*[1-9]\d* *\z'",
        ),
    },
)


def policy_number() -> Column:
    """Parse a raw claim's ``policyid`` as a policy number, returning null if it is not numeric."""
    return parse_as(col("policyid"), NUMERIC_COLUMN_TYPES["policyid"], padded=True)


def claim_amount() -> Column:
    """Return the sum of a silver claim's three amount columns, treating nulls as 0."""
    return sum(map(zeroifnull, AMOUNT_COLUMN_MAPPING.values()))


def payout() -> Column:
    """Return the sum of a silver claim's three amount columns, or null if any of them is null."""
    return sum(map(col, AMOUNT_COLUMN_MAPPING.values()))


def is_rejected() -> Column:
    """Return whether a silver claim was rejected."""
    return col("claim_rejected") == "Y"


def compute_fraud_flags(raw: DataFrame) -> DataFrame:
    """Return the unparsed IDs and the five flags for every raw claim, including claims that never reach silver."""
    typed_df = cast_columns(
        raw, {name: NUMERIC_COLUMN_TYPES[name] for name in ("injury", "witnesses")}
    )
    return _add_flags(typed_df).select(
        "claimid", "policyid", "file_path", *FLAG_CONDITIONS
    )


def parse(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cast numeric columns, add flags, extract day offsets and nullify invalid values. No rows are dropped."""
    claims = _add_flags(cast_columns(raw, NUMERIC_COLUMN_TYPES))
    claims = extract_offsets(
        claims,
        {offset_col: date_col for date_col, offset_col in DAY_OFFSET_COLUMNS.items()},
    )
    claims = nullify_sentinels(claims, {"collision_type": UNKNOWN_PLACEHOLDER})
    claims = nullify_out_of_domain(
        claims,
        dict.fromkeys(("police_report_available", "property_damage"), YES_NO_VALUES),
    )
    amount_cols = {
        target: col(source) for source, target in AMOUNT_COLUMN_MAPPING.items()
    }
    claims = claims.withColumns(
        {"days_to_process_claim": processing_days(), **amount_cols}
    )
    return claims.select(
        *(name for name in SILVER_COLUMNS if name not in DAY_OFFSET_COLUMNS), *carry
    )


def processing_days() -> Column:
    """Return the published processing time, which subtracts the logging delay twice and can be negative.

    Use ``claim_processed_in_days`` for the unadjusted number of days from logging to processing.
    """
    return (
        col("claim_processed_in_days") - col("claim_logged_in_days").cast("bigint") * 2
    ).try_cast("int")


def add_dates(joined_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Derive the dates of parsed claims from their joined ``policy_bind_date`` and select the silver columns."""
    return derive_dates_from_offsets(
        joined_df, "policy_bind_date", DAY_OFFSET_COLUMNS
    ).select(*SILVER_COLUMNS, *carry)


def conform(
    raw: DataFrame, raw_policies: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Join claims to raw policies and conform them to the silver schema, unvalidated. Duplicate join keys fan out."""
    joined_df = lookup_join(
        parse(raw, carry),
        policies.select_bind_dates(raw_policies),
        "policyid",
        "policy_number",
        "claimid",
    )
    return add_dates(joined_df, carry)


def clean(
    raw: DataFrame, raw_policies: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return the conformed claims that pass every DROP expectation, passing through the raw columns in ``carry``."""
    return drop_failing_rows(conform(raw, raw_policies, carry), RULES.expectations)


def _add_flags(typed_df: DataFrame) -> DataFrame:
    return typed_df.withColumns(
        {name: flag(expr(condition)) for name, condition in FLAG_CONDITIONS.items()}
    )
