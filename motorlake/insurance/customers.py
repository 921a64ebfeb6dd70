"""Customer cleaning: schema normalization across export formats, and data quality rules."""

from pyspark.sql import DataFrame

from motorlake.insurance.feeds import REGIONS
from motorlake.operators.cleanse import (
    coalesce_aliases,
    fix_swapped_columns,
    standardize_codes,
)
from motorlake.operators.quality import (
    DROP,
    WARN,
    Expectation,
    IssueRule,
    RuleSet,
    drop_failing_rows,
)

# Source column names for each canonical column, in order of precedence.
COLUMN_ALIASES = {
    "customer_id": ("customerid", "customer_id", "cust_id"),
    "region": ("region", "reg"),
    "city": ("city", "city_in_state"),
    "education": ("education", "edu"),
    "marital_status": ("marital_status", "marital"),
}

# Allowed values. North is standardized like the other regions but is invalid, as the insurer does not operate there.
EDUCATION_LEVELS = ("primary", "secondary", "tertiary")
MARITAL_STATUSES = ("married", "single", "divorced")
BINARY_FLAG_VALUES = (0, 1)
REGION_CODES = (*REGIONS, *(region[0] for region in REGIONS))
REGION_MAPPING = {
    code: region for region in (*REGIONS, "North") for code in (region, region[0])
}

SILVER_COLUMNS = (
    "customer_id",
    "region",
    "state",
    "city",
    "education",
    "marital_status",
    "job",
    "default_flag",
    "balance",
    "hh_insurance",
    "car_loan",
)

# SQL expressions that return each field's raw value by coalescing its aliases.
RAW_FIELD_EXPRS = {
    field: f"coalesce({', '.join(aliases)})"
    for field, aliases in COLUMN_ALIASES.items()
}

MISSING_ID_CONDITION = f"{RAW_FIELD_EXPRS['customer_id']} IS NULL"
INVALID_REGION_CONDITION = f"{RAW_FIELD_EXPRS['region']} NOT IN {REGION_CODES}"

RULES = RuleSet(
    table_name="bronze.customers",
    expectations=(
        Expectation("valid_customer_id", DROP, "customer_id IS NOT NULL"),
        Expectation("valid_region", DROP, f"region IN {REGIONS}"),
        Expectation("valid_state", DROP, "state IS NOT NULL"),
        Expectation("valid_balance", DROP, "balance >= 0"),
        Expectation("valid_city", WARN, "city IS NOT NULL"),
        Expectation("valid_education", WARN, f"education IN {EDUCATION_LEVELS}"),
        Expectation("valid_marital", WARN, f"marital_status IN {MARITAL_STATUSES}"),
        Expectation(
            "valid_default_flag", WARN, f"default_flag IN {BINARY_FLAG_VALUES}"
        ),
        Expectation(
            "valid_hhinsurance_flag", WARN, f"hh_insurance IN {BINARY_FLAG_VALUES}"
        ),
        Expectation("valid_carloan_flag", WARN, f"car_loan IN {BINARY_FLAG_VALUES}"),
    ),
    quarantine={
        DROP: (
            MISSING_ID_CONDITION,
            INVALID_REGION_CONDITION,
            "state IS NULL",
            "balance IS NULL",
            "balance < 0",
        ),
        WARN: (
            f"{RAW_FIELD_EXPRS['city']} IS NULL",
            f"{RAW_FIELD_EXPRS['education']} NOT IN {EDUCATION_LEVELS}",
            f"{RAW_FIELD_EXPRS['marital_status']} NOT IN {MARITAL_STATUSES}",
            *(
                f"{flag_col} NOT IN {BINARY_FLAG_VALUES}"
                for flag_col in ("default_flag", "hhinsurance", "carloan")
            ),
        ),
    },
    terms={
        "sent_id": RAW_FIELD_EXPRS["customer_id"],
        "sent_region": RAW_FIELD_EXPRS["region"],
        "sent_city": RAW_FIELD_EXPRS["city"],
        "file": "substring_index(file_path, 'landing/', -1)",
    },
    issues=(
        IssueRule(
            column="customer_id",
            name="Missing customer identifier",
            condition=MISSING_ID_CONDITION,
            value="{sent_id}",
            record_id="State:{state:NULL}|City:{sent_city:NULL}|File:{file:NULL}",
            impact="No policy or claim can be traced to this person, so they are absent from every customer report.",
            fix="Ask the branch to send the record again with its customer number.",
        ),
        IssueRule(
            column="region",
            name="Invalid region code",
            condition=INVALID_REGION_CONDITION,
            value="{sent_region}",
            record_id="CustomerID:{sent_id:NULL}",
            impact="Unless the spelling can be repaired, the customer is left out of the regional figures.",
            fix="Export the region as Central, East, South or West, or as its initial.",
        ),
        IssueRule(
            column="state",
            name="Missing state information",
            condition="state IS NULL",
            value="{state}",
            record_id="CustomerID:{sent_id:NULL}|Region:{sent_region:NULL}",
            impact="Nobody can tell which state's rates and rules apply, so the customer is not counted.",
            fix="Fill in the state from the customer's address and send the record again.",
        ),
        IssueRule(
            column="balance",
            name="Balance out of valid range",
            condition="balance < 0",
            value="{balance}",
            record_id="CustomerID:{sent_id:NULL}",
            impact="An overdrawn account is left out, which lifts the average balance and hides money that is owed.",
            fix="Check the balance against the ledger; pass it to collections if it is real.",
        ),
    ),
)


def conform(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conform raw customers to the silver schema: coalesce aliases, standardize regions and fix swapped columns."""
    standardized_df = standardize_codes(
        coalesce_aliases(raw, COLUMN_ALIASES), "region", REGION_MAPPING
    )
    repaired_df = fix_swapped_columns(
        standardized_df, "education", "marital_status", MARITAL_STATUSES
    )
    renamed_df = repaired_df.withColumns(
        {"hh_insurance": repaired_df["hhinsurance"], "car_loan": repaired_df["carloan"]}
    )
    return renamed_df.select(*SILVER_COLUMNS, "file_path", "load_timestamp", *carry)


def clean(raw: DataFrame) -> DataFrame:
    """Return silver customers: the conformed rows that pass every DROP expectation."""
    return drop_failing_rows(conform(raw), RULES.expectations)
