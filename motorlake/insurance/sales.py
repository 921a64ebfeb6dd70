"""Data quality rules and sales fact measures for used-car listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from motorlake.functions.dates import date_key, date_of_key
from motorlake.functions.parsing import day_of_day_first_time
from motorlake.insurance.feeds import REGIONS
from motorlake.operators.quality import (
    DROP,
    WARN,
    Expectation,
    IssueRule,
    RuleSet,
    drop_failing_rows,
)

# Allowed values and the listing timestamp format. The pattern checks format only, so impossible dates still match.
SELLER_TYPES = ("Dealer", "Individual", "Trustmark Dealer")
OWNER_TYPES = ("First Owner", "Second Owner", "Third Owner", "Fourth & Above Owner")
TIMESTAMP_PATTERN = r"\A\d\d-\d\d-\d{4} \d\d:\d\d\z"

VALID_TIMESTAMP_CONDITION = f"ad_placed_on RLIKE r'{TIMESTAMP_PATTERN}'"
INVALID_PRICE_CONDITION = (
    "original_selling_price IS NULL OR original_selling_price <= 0"
)
INVALID_REGION_CONDITION = f"region NOT IN {REGIONS}"

RULES = RuleSet(
    table_name="bronze.sales",
    expectations=(
        Expectation("valid_sales_id", DROP, "sales_id IS NOT NULL"),
        Expectation("valid_car_id", DROP, "car_id IS NOT NULL"),
        Expectation("valid_region", DROP, f"region IN {REGIONS}"),
        Expectation("valid_ad_placed_on", WARN, VALID_TIMESTAMP_CONDITION),
        Expectation("valid_sold_on_format", WARN, "sold_on != 'NULL'"),
        Expectation("valid_selling_price", WARN, "original_selling_price IS NOT NULL"),
        Expectation("valid_state", WARN, "state != 'NULL'"),
        Expectation("valid_city", WARN, "city != 'NULL'"),
        Expectation("valid_seller_type", WARN, f"seller_type IN {SELLER_TYPES}"),
        Expectation("valid_owner", WARN, f"owner IN {OWNER_TYPES}"),
    ),
    quarantine={
        DROP: (
            "sales_id IS NULL",
            "car_id IS NULL",
            INVALID_PRICE_CONDITION,
            INVALID_REGION_CONDITION,
        ),
        WARN: (
            "'NULL' IN (sold_on, state, city)",
            f"NOT {VALID_TIMESTAMP_CONDITION}",
            f"seller_type NOT IN {SELLER_TYPES}",
            f"owner NOT IN {OWNER_TYPES}",
        ),
    },
    issues=(
        IssueRule(
            column="sales_id",
            name="Missing sales identifier",
            condition="sales_id IS NULL",
            value="NULL",
            record_id="CarID:{car_id:NULL}|Region:{region:NULL}|State:{state:NULL}",
            impact="The listing cannot be followed from advert to sale, so it is missing from all sales figures.",
            fix="Send the listing again with the number that it was advertised under.",
        ),
        IssueRule(
            column="original_selling_price",
            name="Missing or invalid selling price",
            condition=INVALID_PRICE_CONDITION,
            value="{original_selling_price}",
            record_id="SalesID:{sales_id:NULL}|CarID:{car_id:NULL}",
            impact="The listing is counted but adds nothing to turnover, so takings per car look too low.",
            fix="Send the asking price as a plain positive number.",
        ),
        IssueRule(
            column="Region",
            name="Invalid region code",
            condition=INVALID_REGION_CONDITION,
            value="{region}",
            record_id="SalesID:{sales_id:NULL}|CarID:{car_id:NULL}|State:{state:NULL}",
            impact="No region gets credit for the listing, and it is left out of the sales figures.",
            fix="Export the region in full as Central, East, South or West.",
        ),
        IssueRule(
            column="car_id",
            name="Missing car identifier",
            condition="car_id IS NULL",
            value="NULL",
            record_id="SalesID:{sales_id:NULL}|Region:{region:NULL}|State:{state:NULL}|City:{city:NULL}",
            impact="Nobody knows which car is on offer, so stock and sales per model are understated.",
            fix="Match the advert to a car in stock and send the listing again with that id.",
        ),
    ),
)


def clean(raw: DataFrame) -> DataFrame:
    """Return the silver listings: rows that pass every DROP expectation, unmodified."""
    return drop_failing_rows(raw, RULES.expectations)


def compute_sale_measures(
    listings: DataFrame, null_is_unsold: bool = False
) -> DataFrame:
    """Project listings to the sales fact schema, deriving date keys, sold status and calendar days to sell.

    Source systems mark an unsold listing with the string "NULL" in ``sold_on``. An actual null therefore counts as
    sold unless ``null_is_unsold`` is set.
    """
    listed_date = col("_listed")
    sold_date = col("_sold")
    return listings.withColumns(
        {
            "_listed": day_of_day_first_time(col("ad_placed_on")),
            "_sold": day_of_day_first_time(col("sold_on")),
        }
    ).select(
        "sales_id",
        "car_id",
        "region",
        "state",
        "city",
        date_key(listed_date).alias("ad_placed_date_key"),
        date_key(sold_date).alias("sold_date_key"),
        "seller_type",
        "owner",
        "original_selling_price",
        col("original_selling_price").alias("net_selling_price"),
        coalesce(col("sold_on") != "NULL", lit(not null_is_unsold)).alias("is_sold"),
        datediff(sold_date, listed_date).alias("days_to_sell"),
    )


def build_date_dimension(fact_sales: DataFrame) -> DataFrame:
    """Build the date dimension for the sales fact, with one row per date on which a car was listed or sold."""
    date_keys = fact_sales.select(
        explode(array("ad_placed_date_key", "sold_date_key")).alias("date_key")
    )
    dates = (
        date_keys.dropna()
        .distinct()
        .withColumn("calendar_date", date_of_key(col("date_key")))
    )
    return dates.withColumns(
        {
            "year": year("calendar_date"),
            "quarter": quarter("calendar_date"),
            "month": month("calendar_date"),
            "iso_week": weekofyear("calendar_date"),
            "iso_weekday": weekday("calendar_date") + 1,
        }
    )
