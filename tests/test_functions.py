"""Test column functions against hand-computed values and Python's standard library parsers."""

import csv
import io
import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import get, lit, size

from motorlake.functions.columns import array_literal, lookup_value
from motorlake.functions.dates import add_days, date_key, date_of_key, utc_date
from motorlake.functions.delimited import first_line, split_fields, split_lines
from motorlake.functions.json_text import as_written, json_objects, reply_text
from motorlake.functions.money import money_mean, money_sum
from motorlake.functions.parsing import day_of_day_first_time, first_number, parse_as
from motorlake.functions.text import fill_template, strip, two_decimals
from motorlake.session import settings
from tests.support import evaluate_column_function, create_df, collect_sorted_tuples


def assert_function_outputs(spark, function, input_type, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, input_type, list(cases)),
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "1\n", "", "+", "٣", None],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1e3", "1L"],
        ),
        (
            "double",
            {"-1.50": -1.5, "0" * 400 + "2": 2.0},
            ["1.", ".5", "1e3", "NaN", "12d", "1,200", "9" * 400],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-01", "2024", "0000-01-01", "2024-01-01T"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["t", "1", "yes"]),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, kind, readable, unreadable):
    assert_function_outputs(
        spark,
        lambda text: parse_as(text, kind),
        "string",
        readable | dict.fromkeys(unreadable),
    )


def test_padding_allows_spaces_but_no_other_whitespace(spark):
    assert_function_outputs(
        spark,
        lambda text: parse_as(text, "int", padded=True),
        "string",
        {"  7 ": 7, "\t7": None, "- 7": None},
    )


def test_first_number_extracts_first_digit_sequence(spark):
    assert_function_outputs(
        spark,
        first_number,
        "string",
        {"20:00.0": 20, "-3": 3, "a09b1": 9, "NULL": None, "2147483648": None},
    )


def test_listing_timestamps_must_be_zero_padded_and_valid(spark):
    invalid_values = [
        "29-02-2023 10:00",
        "01-01-2021 24:00",
        "1-01-2021 10:00",
        "01-01-2021",
        "NULL",
    ]
    assert_function_outputs(
        spark,
        day_of_day_first_time,
        "string",
        {"30-01-2021 23:50": date(2021, 1, 30)} | dict.fromkeys(invalid_values),
    )


def test_add_days_returns_null_on_overflow(spark):
    cases = {0: date(9999, 12, 30), 1: date.max, 2: None, 2**31 - 1: None, None: None}
    assert_function_outputs(
        spark, lambda days: add_days(lit(date(9999, 12, 30)), days), "int", cases
    )


def test_date_keys_round_trip(spark):
    keys_by_date = {
        date(2021, 1, 30): 20210130,
        date.min: 10101,
        date.max: 99991231,
        None: None,
    }
    assert_function_outputs(spark, date_key, "date", keys_by_date)
    assert_function_outputs(
        spark, date_of_key, "int", {key: day for day, key in keys_by_date.items()}
    )


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_function_outputs(
            spark,
            utc_date,
            "timestamp",
            {timestamp: timestamp.date() for timestamp in timestamps},
        )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {
        "\xa0\n a\n b\u3000": "a\n b",
        "x": "x",
        " \t": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert_function_outputs(spark, strip, "string", cases)


def test_amounts_are_formatted_with_two_decimals_and_no_exponent(spark):
    cases = {
        1.005: "1.01",
        -0.125: "-0.13",
        12345678.9: "12345678.90",
        1e40: "1" + "0" * 40 + ".00",
        None: None,
    }
    assert_function_outputs(spark, two_decimals, "double", cases)


@pytest.mark.parametrize(
    ("template", "if_null", "expected"),
    [
        ("{a}/{b}", None, None),
        ("{a}/{b:NULL}", None, "{b}/NULL"),
        ("{{{a}}} {b} {c}", "none", "{{b}} none 2.50"),
    ],
)
def test_templates(spark, template, if_null, expected):
    df = create_df(spark, "a string, b int, c double", [("{b}", None, 2.5)])
    assert collect_sorted_tuples(
        df.select(fill_template(template, dict(df.dtypes), if_null))
    ) == [(expected,)]


def test_literals_preserve_quotes_and_backslashes(spark):
    text = 'it\'s "${x}" \\ é🚗'
    assert_function_outputs(
        spark,
        lambda key: lookup_value({text: text}, key),
        "string",
        {text: text, "other": None, None: None},
    )
    assert_function_outputs(
        spark,
        lambda index: get(array_literal([text, None], "string"), index),
        "int",
        {0: text, 1: None},
    )


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1e15, 0.01, -1e15, None], 0.01, 0.0),
        ([1.0, 1.01], 2.01, 1.01),
        ([1e30, 1.0], 1e30, 5e29),
        ([None], None, None),
    ],
)
def test_money_aggregates_have_cent_precision(spark, amounts, total, mean):
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    assert collect_sorted_tuples(
        df.agg(money_sum(df.amount), money_mean(df.amount))
    ) == [(total, mean)]


def test_line_parsing_strips_line_endings_and_bom(spark):
    content = "\ufeff\r\n\na,b\r\n1\r2\n"
    assert_function_outputs(
        spark, split_lines, "string", {content: ["", "", "a,b", "1\r2", ""]}
    )
    assert_function_outputs(
        spark,
        first_line,
        "string",
        {content: "a,b", "\ufeff": None, "\r\n": None, "only": "only"},
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(0)
    rows = [
        ["".join(rng.choices('a ,"é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_column_function(
            spark, split_fields, "string", buffer.getvalue().splitlines()
        )
        == rows
    )


def test_split_fields_treats_unmatched_quote_as_literal(spark):
    assert_function_outputs(
        spark,
        split_fields,
        "string",
        {'15" rims,b': ['15" rims', "b"], '"cut,b': ['"cut', "b"], '"': ['"']},
    )


def first_value(document):
    return as_written(get(json_objects(document), 0)["a"])


def test_json_values_preserve_original_formatting(spark):
    literals = [
        "4090.50",
        "12345678.9",
        "1e3",
        "-0",
        "1" * 40,
        "true",
        '{"b":[1.10,"2.0",null]}',
    ]
    assert_function_outputs(
        spark,
        first_value,
        "string",
        {f'{{"z": "\\"1", "a": {text}}}': text for text in literals},
    )
    assert_function_outputs(
        spark,
        first_value,
        "string",
        {'[{"a": " 1.50\\n"}]': " 1.50\n", '{"a": null}': None, '{"a": ""}': ""},
    )


def test_json_objects_returns_null_for_invalid_documents(spark):
    # Intentionally malformed test inputs.
    invalid_documents = [
        '{"a": 1} x',
        '{"a": 1}, {"a": 1}',
        '[{"a": 1}]]',
        '[{"a": 1}],[]',
        "{'a': 1}",
        '{"a": 01}',
        "{1: 1}",
    ]
    invalid_documents += [
        '{"a": NaN}',
        '[{"a": 1},',
        '[{"a": 1}, 2]',
        '{"a": 1.}',
        '{"a": -}',
        "3",
        "",
        None,
    ]
    assert_function_outputs(
        spark, json_objects, "string", dict.fromkeys(invalid_documents)
    )


def test_multi_megabyte_json_document_is_fully_parsed(spark):
    document = json.dumps(
        [{"a": "x\\" * 100_000}, *[{"a": "b", "c": "d"}] * 100_000, {"a": 1.5}]
    )
    assert evaluate_column_function(
        spark, lambda text: size(json_objects(text)), "string", [document]
    ) == [100_002]


def test_reply_text(spark):
    # Synthetic model responses.
    cases = {
        None: "",
        "\xa0 plain\n": "plain",
        '[{"type": "thought", "text": "a"}, {"type": "text", "text": " b\\u00e9 "}, {"type": "text"}]': "bé",
        '[{"type": "text"}, {"text": "a"}]': "",
        '[{"text": "a"}, {"other": 1}, {"text": 2.50}, {"text": null}]': "a\n2.50\nnull",
        '[1, null, "{\\"text\\": \\"a string\\"}", [{"text": "nested"}], {"text": "{a}"}, {"text": 1e2}]': "{a}\n1e2",
        ' {"type": "x", "text": [1, {"b": "c"}]}\r\n': '[1,{"b":"c"}]',
    }
    passthrough_replies = [
        '{"type": "text"}',
        "[]",
        "[1]",
        '"a"',
        '{"text": "a"} b',
        '[{"text": "a"}, 1] b',
        '[{"text"',
    ]
    assert_function_outputs(
        spark,
        reply_text,
        "string",
        cases | {reply: reply for reply in passthrough_replies},
    )
