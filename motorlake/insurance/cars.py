"""Data quality rules and cleaning for the cars feed."""

from pyspark.sql import DataFrame

from motorlake.operators.quality import (
    DROP,
    WARN,
    Expectation,
    IssueRule,
    RuleSet,
    drop_failing_rows,
)

# Valid fuel types, and the unit each measurement must include (units are case-insensitive).
FUEL_TYPES = ("Petrol", "Diesel", "CNG", "LPG")
HAS_UNIT_CONDITIONS = {
    "mileage": "mileage ILIKE ANY ('%kmpl%', '%km%kg%')",
    "engine": "engine ILIKE '%cc%'",
    "max_power": "max_power ILIKE '%bhp%'",
}

INVALID_FUEL_CONDITION = f"fuel NOT IN {FUEL_TYPES}"
INVALID_ODOMETER_CONDITION = "km_driven IS NULL OR km_driven < 0"
CAR_LABEL_TEMPLATE = "CarID:{car_id:NULL}|Name:{name:NULL}"

RULES = RuleSet(
    table_name="bronze.cars",
    expectations=(
        Expectation("valid_car_id", DROP, "car_id IS NOT NULL"),
        Expectation("valid_car_name", DROP, "name IS NOT NULL"),
        Expectation("valid_km", DROP, "km_driven > 0"),
        Expectation("valid_fuel", DROP, f"fuel IN {FUEL_TYPES}"),
        Expectation("valid_transmission", WARN, "transmission IS NOT NULL"),
        Expectation("valid_mileage_format", WARN, HAS_UNIT_CONDITIONS["mileage"]),
        Expectation("valid_engine_format", WARN, HAS_UNIT_CONDITIONS["engine"]),
        Expectation("valid_power_format", WARN, HAS_UNIT_CONDITIONS["max_power"]),
    ),
    quarantine={
        DROP: ("car_id IS NULL", "name IS NULL", INVALID_FUEL_CONDITION),
        WARN: (
            INVALID_ODOMETER_CONDITION,
            "transmission IS NULL",
            *(f"NOT {has_unit}" for has_unit in HAS_UNIT_CONDITIONS.values()),
        ),
    },
    issues=(
        IssueRule(
            column="car_id",
            name="Missing primary key",
            condition="car_id IS NULL",
            value="NULL",
            record_id="name={name}|km={km_driven}",
            impact="Policies and listings have no way to point at this car, so they show no model or fuel.",
            fix="Look the car up in the branch's stock list and send it again with its id.",
        ),
        IssueRule(
            column="name",
            name="Missing car name",
            condition="name IS NULL",
            value="NULL",
            record_id="CarID:{car_id:NULL}|Model:{model:NULL}|Fuel:{fuel:NULL}",
            impact="A car without a name is kept out of the car list, and its sales count towards no model.",
            fix="Add the make, model and trim from the registration papers.",
        ),
        IssueRule(
            column="km_driven",
            name="Missing or invalid kilometers driven",
            condition=INVALID_ODOMETER_CONDITION,
            value="{km_driven}",
            record_id=CAR_LABEL_TEMPLATE,
            impact="The car's wear is unknown, so neither its price nor its premium can be checked.",
            fix="Read the odometer again and send the figure as a positive whole number.",
        ),
        IssueRule(
            column="fuel",
            name="Invalid fuel type",
            condition=INVALID_FUEL_CONDITION,
            value="{fuel}",
            record_id=CAR_LABEL_TEMPLATE,
            impact="The car falls in no rating class and is missing from every breakdown by fuel or model.",
            fix="Export the fuel as exactly Petrol, Diesel, CNG or LPG, or have the new fuel added to the rules.",
        ),
    ),
)


def clean(raw: DataFrame) -> DataFrame:
    """Build silver cars by keeping the rows that pass every drop expectation, unmodified."""
    return drop_failing_rows(raw, RULES.expectations)
