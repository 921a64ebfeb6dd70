"""Strict parsers for numbers and dates stored as strings. Invalid input returns null and never raises.

A plain cast is too lenient for these feeds: it accepts ``1e3``, ``NaN``, ``12d`` and ``2024-1``. Every parser
therefore validates the format first.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    regexp_substr,
    substring,
    when,
)

# Regex for the string format that each type accepts.
TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}

# dd-MM-yyyy HH:mm with a valid time of day; the date is validated by the cast.
DAY_FIRST_TIMESTAMP_PATTERN = r"\d\d-\d\d-(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d"


def parse_as(text: Column, data_type: str, padded: bool = False) -> Column:
    """Parse text as a string or a ``TYPE_PATTERNS`` type, null if out of range. ``padded`` allows surrounding spaces."""
    if data_type == "string":
        return text
    is_valid = matches_type_pattern(text, data_type, padded)
    value = text.try_cast(data_type)
    if data_type == "double":
        # Only very long strings can overflow, so check the length first to avoid casting the rest twice.
        is_valid &= (octet_length(text) <= sys.float_info.max_10_exp) | (
            F.abs(value) < math.inf
        )
    return when(is_valid, value)


def matches_type_pattern(text: Column, data_type: str, padded: bool = False) -> Column:
    """Check whether text matches the type's format in ``TYPE_PATTERNS``, without checking its range."""
    return _full_match(
        text, f" *{TYPE_PATTERNS[data_type]} *" if padded else TYPE_PATTERNS[data_type]
    )


def first_number(text: Column) -> Column:
    """Extract the first run of ASCII digits as an int, or null if there is none or it overflows."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def day_of_day_first_time(text: Column) -> Column:
    """Parse the date from a ``dd-MM-yyyy HH:mm`` string. No timestamp is built, so the session time zone has no effect."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(
        _full_match(text, DAY_FIRST_TIMESTAMP_PATTERN), iso_date.try_cast("date")
    )


def _full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")
