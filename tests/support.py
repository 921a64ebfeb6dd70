"""Shared test helpers for building small inputs, comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorlake.plans.inputs import SCHEMAS

LOAD_TIMESTAMP = datetime(2023, 6, 1, tzinfo=UTC)

# One synthetic row per raw table that passes all validation rules. Tests override only the fields they need.
VALID_ROWS = {
    "raw_customers": {
        "customerid": 101,
        "region": "East",
        "state": "Ohio",
        "city": "Dayton",
        "education": "tertiary",
        "marital_status": "single",
        "job": "clerk",
        "default_flag": 0,
        "balance": 250.0,
        "hhinsurance": 1,
        "carloan": 0,
    },
    "raw_cars": {
        "car_id": 7,
        "name": "Comet LX",
        "km_driven": 42000,
        "fuel": "Diesel",
        "transmission": "Manual",
        "mileage": "18.2 kmpl",
        "engine": "1200 CC",
        "max_power": "80 bhp",
        "torque": "110 Nm",
        "seats": 5,
        "model": "Comet",
    },
    "raw_policies": {
        "policy_number": 500,
        "policy_bind_date": date(2020, 1, 1),
        "policy_state": "OH",
        "policy_csl": "250/500",
        "policy_deductable": 1000,
        "policy_annual_premium": 1200.5,
        "umbrella_limit": 0,
        "car_id": 7,
        "customer_id": 101,
    },
    "raw_sales": {
        "sales_id": 1,
        "ad_placed_on": "30-01-2021 23:50",
        "sold_on": "02-02-2021 00:10",
        "original_selling_price": 15000.0,
        "region": "East",
        "state": "Ohio",
        "city": "Dayton",
        "seller_type": "Dealer",
        "owner": "First Owner",
        "car_id": 7,
    },
    "raw_claims": {
        "claimid": "9",
        "policyid": "500",
        "incident_date": "20:00.0",
        "claim_logged_on": "12:00.0",
        "claim_processed_on": "05:00.0",
        "incident_state": "OH",
        "incident_city": "Dayton",
        "incident_type": "Parked Car",
        "collision_type": "Rear Collision",
        "incident_severity": "Minor Damage",
        "authorities_contacted": "Police",
        "police_report_available": "YES",
        "property_damage": "NO",
        "claim_rejected": "N",
        "injury": "21000",
        "property": "500",
        "vehicle": "3000",
        "number_of_vehicles_involved": "1",
        "bodily_injuries": "1",
        "witnesses": "1",
    },
}


def create_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Create an Arrow table from a DDL schema and tuple or dict rows. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python worker is needed."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_raw_table(table_name: str, overrides: Sequence[dict]) -> pa.Table:
    """Create a raw table with one row per override dict, using ``VALID_ROWS`` for defaults."""
    lineage = {
        "file_path": "/data/landing/a/file.csv",
        "load_timestamp": LOAD_TIMESTAMP,
    }
    return create_arrow_table(
        SCHEMAS[table_name],
        [{**VALID_ROWS[table_name], **lineage, **override} for override in overrides],
    )


def create_raw_df(spark: SparkSession, table_name: str, *overrides: dict) -> DataFrame:
    """Return the result of ``create_raw_table`` as a DataFrame."""
    return spark.createDataFrame(create_raw_table(table_name, overrides))


def write_extract(data_dir: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write one Parquet file per table. Raw table rows override ``VALID_ROWS``, and omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        table = (
            create_raw_table(name, rows)
            if name in VALID_ROWS
            else create_arrow_table(schema, rows)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def deliver(source_dir: Path, table: pa.Table) -> None:
    """Add a Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet"
    )


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> None:
    """Write text files, keyed by relative path, to a landing directory."""
    for relative_path, content in files.items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_bytes(content.encode())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with a view for each table in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorting by floats last to tolerate rounding error."""
    table = _to_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            [value is None for value in row],
            non_float_keys,
            [value for value in row if isinstance(value, float)],
        ]

    return sorted(rows, key=sort_key)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving their order."""
    return df.toArrow().to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    values: Sequence,
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Ignore row order and float rounding error."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} is not {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual_table), collect_sorted_tuples(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of a DataFrame's input files."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
