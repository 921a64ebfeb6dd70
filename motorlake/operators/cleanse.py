"""Row-level cleansing for batch or streaming DataFrames. Catalyst collapses chained calls into one projection."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, trim, upper, when

from motorlake.functions.columns import lookup_value, quoted
from motorlake.functions.conditions import any_of
from motorlake.functions.dates import add_days
from motorlake.functions.parsing import first_number, parse_as


def drop_blank_rows(df: DataFrame, ignore: Collection[str] = ()) -> DataFrame:
    """Drop rows where every column not in ``ignore`` is null. Unlike ``dropna``, this treats NaN as a value."""
    return df.filter(
        any_of(
            f"{quoted(name)} IS NOT NULL" for name in df.columns if name not in ignore
        )
    )


def coalesce_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each column to the first non-null value among its aliases. Aliases missing from the schema are skipped."""
    existing_cols = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: coalesce(
                *(header for header in headers if header.lower() in existing_cols),
                lit(None),
            )
            for name, headers in aliases.items()
        }
    )


def standardize_codes(
    df: DataFrame, column: str, code_map: Mapping[str, str]
) -> DataFrame:
    """Map known variants to their canonical code, ignoring case and surrounding spaces. Other values are unchanged."""
    canonical = lookup_value(
        {variant.upper(): code for variant, code in code_map.items()},
        upper(trim(column)),
    )
    return df.withColumn(column, coalesce(canonical, column))


def fix_swapped_columns(
    df: DataFrame, first: str, second: str, second_domain: Collection[str]
) -> DataFrame:
    """Swap the values of two columns in rows where ``first`` holds a value from ``second_domain``."""
    first_col = col(first)
    second_col = col(second)
    is_swapped = first_col.isin(*second_domain)
    return df.withColumns(
        {
            first: when(is_swapped, second_col).otherwise(first_col),
            second: when(is_swapped, first_col).otherwise(second_col),
        }
    )


def nullify_sentinels(df: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    """Replace each column's missing-value sentinel with null."""
    return df.withColumns(
        {name: nullif(name, lit(sentinel)) for name, sentinel in sentinels.items()}
    )


def nullify_out_of_domain(
    df: DataFrame, domains: Mapping[str, Collection[str]]
) -> DataFrame:
    """Replace values outside each column's allowed domain with null."""
    return df.withColumns(
        {
            name: when(col(name).isin(*domain), col(name))
            for name, domain in domains.items()
        }
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types, ignoring surrounding spaces. Unparseable values become null."""
    return df.withColumns(
        {name: parse_as(col(name), dtype, padded=True) for name, dtype in types.items()}
    )


def extract_offsets(df: DataFrame, source_cols: Mapping[str, str]) -> DataFrame:
    """Set each column to a day offset parsed from the first sequence of digits in its source column."""
    return df.withColumns(
        {
            name: first_number(col(source_col))
            for name, source_col in source_cols.items()
        }
    )


def derive_dates_from_offsets(
    df: DataFrame, base_date_col: str, offset_cols: Mapping[str, str]
) -> DataFrame:
    """Set each date column to the base date plus the cumulative day offsets. Nulls propagate to all later dates."""
    base_date = col(base_date_col)
    offsets = [col(offset_col) for offset_col in offset_cols.values()]
    return df.withColumns(
        {
            name: add_days(base_date, *offsets[: index + 1])
            for index, name in enumerate(offset_cols)
        }
    )
