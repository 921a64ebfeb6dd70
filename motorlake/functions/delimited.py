"""Parsing of CSV text whose schema is not known in advance.

``from_csv`` and the CSV reader apply a single schema to all rows by position, so they cannot handle files with
different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from motorlake.functions.text import strip_byte_order_mark

# Matches a comma followed by a field that is either fully double-quoted or runs to the next comma.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# Matches the first non-empty line.
FIRST_LINE_PATTERN = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)\r?(?:\n|\z)"


def first_line(content: Column) -> Column:
    """Return the first non-empty line of a file, or null, without splitting the rest of the file."""
    return nullif(regexp_extract(content, FIRST_LINE_PATTERN, 1), lit(""))


def split_lines(content: Column) -> Column:
    """Split a file into lines, keeping empty lines and removing the byte-order mark and line endings."""
    return transform(
        split(strip_byte_order_mark(content), "\n"), without_carriage_return
    )


def without_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Lines without quotes take a fast path that skips the regex."""
    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN), 1), _unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)
