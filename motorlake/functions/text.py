"""Whitespace handling, value formatting and string templates."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

# Characters with and without the Unicode White_Space property, which includes no-break spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(
        text, f"(?s){NON_WHITESPACE_PATTERN}(?:.*{NON_WHITESPACE_PATTERN})?", 0
    )


def is_not_blank(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(NON_WHITESPACE_PATTERN)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def two_decimals(amount: Column) -> Column:
    """Format an amount with two decimals, rounded HALF_UP, with no exponent or thousands separators."""
    overflow_fallback = when(amount.isNotNull(), format_string("%.2f", amount))
    return coalesce(amount.try_cast("decimal(38, 2)").cast("string"), overflow_fallback)


def fill_template(
    template: str, column_types: Mapping[str, str], null_default: str | None = None
) -> Column:
    """Replace each ``{name}`` with that column, formatted by its type in ``column_types``. Doubles get two decimals.

    A null renders as the default in ``{name:default}``, falling back to ``null_default``. If neither is set, the whole
    result is null. The template is parsed on the driver, so braces in the data are never treated as placeholders.
    """
    parts = []
    for text, name, default, _ in Formatter().parse(template):
        if text:
            parts.append(lit(text))
        if name is not None:
            value = _format_column(name, column_types[name])
            default = default or null_default
            parts.append(value if default is None else coalesce(value, lit(default)))
    return concat(*parts)


def _format_column(name: str, data_type: str) -> Column:
    if data_type == "string":
        return col(name)
    return (
        two_decimals(col(name)) if data_type == "double" else col(name).cast("string")
    )
