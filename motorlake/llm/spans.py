"""Column functions for text spans: finding them by regex, extracting their context and replacing them.

A span is a struct with ``start`` and ``end`` in code points, the end exclusive. Everything runs in the JVM within one
row, in time roughly linear in the text length regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    zip_with,
)

PAGE_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Inside a lambda it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers, doubling the stride at each step."""
    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(
        transform(steps, lambda step: F.pow(2, step).cast("int")), values, scan_step
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a ``value``. Matches must never be empty."""

    def make_span(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            matches,
            let(
                segment_lengths,
                lambda lengths: prefix_scan(lengths, lambda a, b: a + b),
            ),
            make_span,
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_substring_lookup(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Evaluate ``body`` with a function that returns the text between two offsets.

    ``substring`` scans a text from its start on every call, so the text is first split into short pages.
    """

    def evaluate_with_pages(pages: Column) -> Column:
        def get_substring(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            covering_pages = F.slice(
                pages,
                (start / PAGE_SIZE).cast("int") + 1,
                (length / PAGE_SIZE).cast("int") + 2,
            )
            return substring(
                array_join(covering_pages, ""), start % PAGE_SIZE + 1, length
            )

        return body(get_substring)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_SIZE}}}"), 0), evaluate_with_pages
    )


def drop_nested_spans(spans: Column) -> Column:
    """Sort spans and drop those contained in another. Of spans with equal offsets, keep the first in the array."""
    with_sort_keys = transform(
        spans,
        lambda span, i: struct(span["start"], -span["end"], i, span.alias("span")),
    )

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["end"]
                > coalesce(get(running_max_end, i - 1), lit(0)),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), filter_by_max_end)

    return let(sort_array(with_sort_keys)["span"], drop_nested)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span kept by ``drop_nested_spans`` with ``replacement(span, span_text)``."""

    def rewrite(
        sorted_spans: Column, get_substring: Callable[[Column, Column], Column]
    ) -> Column:
        def get_preceding_gap(i: Column, end: Column) -> Column:
            return get_substring(coalesce(get(sorted_spans, i - 1)["end"], lit(0)), end)

        def rewrite_segment(span: Column, i: Column) -> Column:
            return concat(
                get_preceding_gap(i, span["start"]),
                replacement(span, get_substring(span["start"], span["end"])),
            )

        suffix = get_preceding_gap(size(sorted_spans), F.length(text))
        return concat(array_join(transform(sorted_spans, rewrite_segment), ""), suffix)

    return let(
        drop_nested_spans(spans),
        lambda sorted_spans: with_substring_lookup(
            text, lambda get_substring: rewrite(sorted_spans, get_substring)
        ),
    )
