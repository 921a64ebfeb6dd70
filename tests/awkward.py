"""A small extract of edge-case values. All of the data is synthetic, and much of it is deliberately malformed."""

import json
import math
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

from motorlake.insurance.feeds import CLAIMS, FEEDS
from motorlake.sources.landing import Feed
from tests.support import VALID_ROWS, write_extract

# Timestamps on both sides of the cutoffs that queries use to split history.
LOAD_TIMES = [
    datetime(2023, 3, 1, tzinfo=UTC),
    datetime(2023, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 6, 30, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
]
FILES = [
    "/data/landing/a/1.csv",
    "/data/landing/A/1.csv",
    "/landing/landing/é 2.csv",
    "elsewhere.csv",
]

ID_COLUMNS = {
    "customerid",
    "customer_id",
    "car_id",
    "policy_number",
    "sales_id",
    "claimid",
    "policyid",
}
EDGE_CASES_BY_TYPE = {
    "string": [
        None,
        "",
        " ",
        "NULL",
        "null",
        "?",
        "it's {x} %s ${y} \\",
        "ﬀ",
        "🚗",
        "a\nb",
        "long " * 300,
    ],
    "bigint": [None, 0, -1, 3, 2**63 - 1, -(2**63)],
    "int": [None, 0, 1, -1, 2, 500, 5_000_000, 5_000_001, 2**31 - 1, -(2**31)],
    "double": [None, 0.0, -0.125, -1234.375, 0.25, 12_345_678.5, -98_765_432.25, 3e12],
}
NUMBER_TEXTS = [
    " 7 ",
    "007",
    "+7",
    "-7",
    "7\t",
    "7\n",
    "7.0",
    "7.",
    ".5",
    "1e1",
    "NaN",
    "7d",
    "٧",
    "1,200",
    "0",
]
COUNT_TEXTS = [*NUMBER_TEXTS, "2147483648", "9223372036854775808"]
AMOUNT_TEXTS = [
    *NUMBER_TEXTS,
    "15000",
    "15000.25",
    "20000",
    "20000.5",
    "90000",
    "400000",
]
DAY_TEXTS = [
    "0",
    "10:00.0",
    "11",
    "-3",
    "x9y8",
    ":",
    "2914000",
    "2147483647",
    "2147483648",
    "0000000000000004",
]
TIME_TEXTS = [
    "29-02-2024 00:00",
    "29-02-2023 10:00",
    "01-01-2021 24:00",
    "1-01-2021 10:00",
    "01-01-2021 10:00\n",
    "2021-01-01 10:00",
    "05-10-1582 10:00",
    "31-12-9999 23:59",
]
REGION_TEXTS = ["West", "W", "w", " east ", "\tEast", "N", "North", "CENTRAL", "South"]
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(["claimid", "policyid"], COUNT_TEXTS),
    **dict.fromkeys(
        ["witnesses", "bodily_injuries", "number_of_vehicles_involved"], COUNT_TEXTS
    ),
    **dict.fromkeys(["injury", "property", "vehicle"], AMOUNT_TEXTS),
    **dict.fromkeys(
        ["incident_date", "claim_logged_on", "claim_processed_on"], DAY_TEXTS
    ),
    **dict.fromkeys(["region", "reg"], REGION_TEXTS),
    **dict.fromkeys(
        ["education", "edu", "marital_status", "marital"],
        ["married", "Married", "primary"],
    ),
    **dict.fromkeys(
        ["mileage", "engine", "max_power"],
        ["9 KMPL", "9 km/\nkg", "9 kg/km", "998 cc", "80 BHP", "9"],
    ),
    "ad_placed_on": TIME_TEXTS,
    "sold_on": [*TIME_TEXTS, *["NULL"] * 30],
    "fuel": ["CNG", "diesel", "Diesel ", "Electric"],
    "policy_bind_date": [
        None,
        date(2025, 1, 1),
        date(2025, 1, 2),
        date(9999, 12, 1),
        date(2024, 6, 15),
    ],
    "policy_state": ["🚗🚗", "O", " OH", "Ohio"],
    "policy_csl": ["100/300", "50/100"],
    "claim_rejected": ["Y", "Y", "Y", "y", "Yes"],
    "incident_type": ["Vehicle Theft"],
    "incident_severity": ["Trivial Damage", "Major Damage"],
    "authorities_contacted": ["None"],
    "police_report_available": ["NO", "yes"],
}
# Some of these collide with the library's internal column names.
NEW_HEADERS = [
    "Colour",
    "unit.price",
    "two words",
    "file_path",
    "fields",
    "texts",
    "validation_action",
]
BAD_DATES = ["2023-02-30", "2023-2-3"]
CSV_TEXTS = [
    "",
    '""',
    " ",
    "NULL",
    '"a, b"',
    '"12"',
    "5.5",
    "-0",
    "+4",
    "99999999999",
    "TRUE",
    *BAD_DATES,
]
MODEL_RESPONSES = [
    None,
    "",
    "\u00a0plain\u2003words\u3000\n",
    ' [{"type": "note", "text": "a"}, {"type": "text", "text": " b\\n\\u00e9 "}] ',
    '[{"text": "a"}, 3, null, "x", {"other": 1}, {"text": 7}]',
    '[{"type": "text"}, {"text": "ignored"}]',
    '{"text": {"nested": [1, true, null]}}',
    '{"Text": "wrong case"}',
    '{"text": "junk follows"} x',
    '```json\n{"text": "fenced"}\n```',
    '[{"type": "text", "text": "cut',
    "[]",
    '"a string"',
]
DOCUMENTS = [
    None,
    "",
    " \u00a0\n",
    "one",
    " a\u2028b\tc ",
    *(" ".join(map(str, range(n))) for n in (200, 201, 401)),
]


def write_edge_case_extract(folder: Path, seed: int = 0) -> str:
    """Write every input table. Ids come from a small range to produce both duplicate and unmatched join keys."""
    rng = Random(seed)
    vectors = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(30)]
    vectors += [
        None,
        [],
        [1.0] * 31,
        *(
            [invalid_value, *[1.0] * 31]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    questions = [
        None,
        " ",
        "Which car does policy 3 cover?",
        "Which car does policy 3 cover?",
    ]
    return write_extract(
        folder,
        **{
            f"raw_{feed.name}": [_generate_raw_row(rng, feed) for _ in range(400)]
            for feed in FEEDS
        },
        landing_files=[
            _generate_landing_file(rng, feed, file_index)
            for feed in FEEDS
            for file_index in range(10)
        ],
        policy_chunks=[
            (n // 3, n % 3, f"🚗 passage {n} " * 9, vectors[n % len(vectors)])
            for n in range(120)
        ],
        policy_questions=[
            (n, questions[n % 4], vector) for n, vector in enumerate(vectors[20:])
        ],
        model_replies=list(enumerate(MODEL_RESPONSES)),
        documents=list(enumerate(DOCUMENTS)),
    )


def _generate_raw_row(rng: Random, feed: Feed) -> dict:
    row = {**VALID_ROWS[f"raw_{feed.name}"], "file_path": rng.choice(FILES)}
    for name, data_type in feed.columns.items():
        if name in ID_COLUMNS and name in row:
            id_value = rng.randrange(300)
            row[name] = str(id_value) if data_type == "string" else id_value
        if rng.random() < 0.2:
            row[name] = rng.choice(
                EDGE_CASES_BY_TYPE.get(data_type, [])
                + EDGE_CASES_BY_COLUMN.get(name, []) * 3
            )
    return row | {"load_timestamp": rng.choice(LOAD_TIMES)}


def _generate_landing_file(
    rng: Random, feed: Feed, file_index: int
) -> tuple[str, datetime, str]:
    folder = rng.choice(
        ["", "a/", "a b/é+%20/", "_hidden/.too/", "day=1/[x]{y}*/", "cars/"]
    )
    prefix = rng.choice(["", "", "_", ".", "cars_", "x:", "車" * 40])
    extension = rng.choice([feed.file_format] * 8 + [feed.file_format.upper(), "txt"])
    rows = [_generate_raw_row(rng, feed) for _ in range(rng.choice([0, 1, 8, 30]))]
    content = (
        _generate_json_content(rng, rows)
        if feed is CLAIMS
        else _generate_csv_content(rng, feed, rows)
    )
    return (
        f"{folder}{prefix}{feed.keyword}_{file_index}.{extension}",
        rng.choice(LOAD_TIMES),
        content if file_index else "",
    )


def _generate_csv_content(rng: Random, feed: Feed, rows: list[dict]) -> str:
    columns = rng.sample(
        [*feed.columns, *NEW_HEADERS], len(feed.columns) + len(NEW_HEADERS) - 3
    )

    def generate_field(value: object) -> str:
        formatted = "" if value is None else str(value).replace("\n", " ")
        return rng.choice(CSV_TEXTS) if rng.random() < 0.1 else formatted

    lines = [
        ",".join(
            rng.choice([str.upper, str.lower])(feed.other_headers.get(name, name))
            for name in columns
        )
    ]
    for row in rows:
        fields = [generate_field(row.get(name, "3")) for name in columns]
        lines.append(
            ",".join(
                rng.choice(
                    [fields] * 8 + [fields[:2], [*fields, "surplus"], [""] * 3, []]
                )
            )
        )
    line_end = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", line_end])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_json_content(rng: Random, rows: list[dict]) -> str:
    records = [
        {
            rng.choice([name, name.upper()]): row[name]
            for name in CLAIMS.columns
            if rng.random() < 0.95
        }
        | rng.choice(
            [
                {},
                {"Adjuster": "x=y|z"},
                {"towed": True, "photos": [1, {"a": "b"}]},
                {"note": None},
            ]
        )
        for row in rows
    ]
    document = json.dumps(
        records[0] if len(records) == 1 else records,
        indent=1,
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice([document] * 8 + [document[:-2], f"{document} junk"])
