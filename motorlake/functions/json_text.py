"""Strict parsing of JSON documents whose keys are not known in advance.

``from_json`` can parse an object as a map of strings, but has two limitations that this module works around: it ignores
anything after the first value, and it reformats numbers, so 4090.50 becomes 4090.5 and 12345678.9 gains an exponent.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_contains_key,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from motorlake.functions.text import strip

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
OBJECT_TYPE = "map<string, string>"

OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
ARRAY_START_PATTERN = r"\A[ \t\r\n]*\["

# A Unicode noncharacter, reserved for internal use, so it should not occur in source data.
NUMBER_MARKER = "\ufdd0"
# Captures everything up to the next number outside a string literal, then the number itself.
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)'
MARKED_NUMBER_PATTERN = f'"?{NUMBER_MARKER}([^{NUMBER_MARKER}]+){NUMBER_MARKER}"?'


def json_objects(document: Column) -> Column:
    """Parse a JSON object or array of objects into an array of maps. Return null for any other input.

    Strings are unescaped, nested values become compact JSON, and a JSON null becomes null, even in place of an object.
    Pass every value read from a map through ``as_written``.
    """
    is_object = document.rlike(OBJECT_START_PATTERN)
    as_array = when(is_object, concat(lit("["), document, lit("]"))).otherwise(document)
    objects = _parse_strict_array(as_array, f"array<{OBJECT_TYPE}>")
    return _evaluate_once(
        objects, lambda parsed: when((size(parsed) == 1) | ~is_object, parsed)
    )


def as_written(value: Column) -> Column:
    """Remove the number markers from a ``json_objects`` value, restoring the original number formatting."""
    return when(
        value.contains(NUMBER_MARKER),
        regexp_replace(value, MARKED_NUMBER_PATTERN, "$1"),
    ).otherwise(value)


def reply_text(reply: Column) -> Column:
    """Extract the text of a model response. The result is stripped and never null.

    For an array of content blocks, use the first block of type ``text``, falling back to the newline-joined ``text`` of
    all blocks. For an object, use its ``text``. Anything else, including malformed or code-fenced JSON, is used as is.
    """
    is_array = reply.rlike(ARRAY_START_PATTERN)

    def has_text(block: Column) -> Column:
        return map_contains_key(block, "text")

    def get_block_text(block: Column) -> Column:
        return when(has_text(block), coalesce(block["text"], lit("null"))).otherwise("")

    def extract_text(blocks: Column) -> Column:
        text_blocks = transform(
            F.filter(blocks, lambda block: block["type"] == "text"), get_block_text
        )
        joined_text = array_join(
            transform(F.filter(blocks, has_text), get_block_text), "\n"
        )
        return coalesce(
            when(is_array, get(text_blocks, 0)),
            when(exists(blocks, has_text), joined_text),
        )

    blocks = coalesce(
        json_objects(reply), when(is_array, _parse_object_elements(reply))
    )
    extracted = when(
        is_array | reply.rlike(OBJECT_START_PATTERN),
        _evaluate_once(_evaluate_once(blocks, extract_text), as_written),
    )
    return strip(coalesce(extracted, reply, lit("")))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it in every branch using it."""
    return transform(array(value), func)[0]


def _parse_strict_array(text: Column, data_type: str) -> Column:
    """Parse text that must be exactly one JSON array, converting its numbers to marker-wrapped strings.

    The text is parsed as the first of two elements, followed by a sentinel. Any trailing content leaves the sentinel
    missing or out of position.
    """
    marked_text = regexp_replace(
        text, NEXT_NUMBER_PATTERN, f'$1"{NUMBER_MARKER}$2{NUMBER_MARKER}"'
    )
    sentinel = json.dumps([{NUMBER_MARKER: None}])
    parsed = from_json(
        concat(lit("["), marked_text, lit(f",{sentinel}]")),
        f"array<{data_type}>",
        STRICT_JSON_OPTIONS,
    )
    expected = from_json(lit(f"[{sentinel}]"), f"array<{data_type}>")[0].cast("string")
    return _evaluate_once(
        parsed,
        lambda pair: when(
            (size(pair) == 2) & (get(pair, 1).cast("string") == expected), pair[0]
        ),
    )


def _parse_object_elements(json_array: Column) -> Column:
    """Parse a JSON array, returning a map for each object element and null for any other element.

    When parsed as a string, an object is indistinguishable from a string containing a serialized object. A second
    parse, with the leading brace of every string masked, tells them apart.
    """

    def parse_objects(compact_json: Column) -> Column:
        elements = from_json(compact_json, "array<string>")
        masked_elements = from_json(
            replace(compact_json, lit('"{'), lit('"_')), "array<string>"
        )
        return zip_with(
            elements,
            masked_elements,
            lambda element, masked: when(
                masked.startswith("{"), from_json(element, OBJECT_TYPE)
            ),
        )

    return _evaluate_once(_parse_strict_array(json_array, "string"), parse_objects)
