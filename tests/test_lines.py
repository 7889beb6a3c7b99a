"""Fuzz tests comparing the line parsers with pure-Python reference parsers.

All input lines and their random corruptions are synthetic test data.
"""

import json
import random
import re
from datetime import date

from tallywash.sources.lines import parse_csv, parse_json
from tallywash.sources.tables import ORDER_JSON_LINES
from tests.building import make_df, make_line_rows

FIELDS = {"id": "bigint", "text": "string", "size": "int", "day": "date"}
BIT_WIDTHS = {"int": 32, "bigint": 64}
MALFORMED = ("malformed", None, None, None, None)

JSON_RECORDS = [
    '{"id": 12, "text": "Pan 12\\" \\\\", "size": -3, "day": "2024-02-29"}',
    '{"text":"~5","size":"5","id":9223372036854775807,"more":{"id":[1,{"a":"}"}]}}',
    '{"d\\u0061y":"2024-01-05","text":7,"size":2147483647,"id":1,"id":null}',
    '{"text":"","id":1.0,"size":[],"day":true,"text":"caf\\u00e9 🎁"}',
]
CSV_RECORDS = [
    "12,Kite,-3,2024-02-29",
    '"9223372036854775807","Roe, ""Ana""\\","2147483647",""',
    ', two\twords ,,"2024-01-05"',
]


def damaged(records, count):
    """Sample `count` lines, each with up to two characters inserted, deleted or replaced."""
    rng, lines = random.Random(1), []
    for line in rng.choices(records, k=count):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", "", *'"""\\,,:{}[]~ \t01-.e\'é'])
            line = line[:position] + inserted + line[position + rng.randrange(2) :]
        lines.append(line)
    return lines


def fit(value, dtype):
    if dtype in BIT_WIDTHS:
        limit = 2 ** (BIT_WIDTHS[dtype] - 1)
        return value if type(value) is int and -limit <= value < limit else None
    if not isinstance(value, str):
        return None
    if dtype == "string":
        return value
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except ValueError:
        return None


def expected_parse_result(raw_values):
    typed = [
        fit(value, dtype)
        for value, dtype in zip(raw_values, FIELDS.values(), strict=True)
    ]
    return (
        "ok" if typed.count(None) == raw_values.count(None) else "bad_value",
        *typed,
    )


def read_json(line):
    try:
        record = json.loads(line)
    except ValueError:
        return MALFORMED
    return (
        expected_parse_result([record.get(name) for name in FIELDS])
        if isinstance(record, dict)
        else MALFORMED
    )


def read_csv(line):
    cells = [""]
    for char in line:
        if char == "," and cells[-1].count('"') % 2 == 0:
            cells.append("")
        else:
            cells[-1] += char
    if len(cells) != len(FIELDS):
        return MALFORMED
    raw_values = []
    for cell, dtype in zip(cells, FIELDS.values(), strict=True):
        text = cell[1:-1].replace('""', '"') if '"' in cell else cell
        if '"' in cell and cell != '"' + text.replace('"', '""') + '"':
            return MALFORMED
        raw_values.append(
            int(text)
            if dtype in BIT_WIDTHS and re.fullmatch(r"-?\d+", text)
            else text or None
        )
    return expected_parse_result(raw_values)


def assert_parser_matches_reference(spark, parser, reference_parser, texts):
    parsed_df = parser(make_df(spark, ORDER_JSON_LINES, make_line_rows(texts)), FIELDS)
    actual = {
        row[0]: row[1:]
        for row in parsed_df.select("line_text", "status", *FIELDS).collect()
    }
    assert actual == {text: reference_parser(text) for text in texts}
    assert {status for status, *_ in actual.values()} == {
        "ok",
        "bad_value",
        "malformed",
    }


def test_json_parser_matches_strict_reference(spark):
    assert_parser_matches_reference(
        spark, parse_json, read_json, damaged(JSON_RECORDS, 20_000)
    )


def test_csv_parser_matches_strict_reference(spark):
    assert_parser_matches_reference(
        spark, parse_csv, read_csv, damaged(CSV_RECORDS, 20_000)
    )


def test_long_values_are_not_truncated(spark):
    text = 'a "long", \\note ' * 20_000
    escaped = text.replace('"', '""')
    for parser, line in [
        (parse_json, json.dumps({"text": text})),
        (parse_csv, f',"{escaped}",,'),
    ]:
        parsed_df = parser(
            make_df(spark, ORDER_JSON_LINES, make_line_rows([line])), FIELDS
        )
        assert parsed_df.select("status", "text").first() == ("ok", text)
