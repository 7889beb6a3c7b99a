"""Test column expressions on hand-picked values."""

import math
import re
from contextlib import suppress
from datetime import date

import pytest

from tallywash.functions.columns import row_hash
from tallywash.functions.dates import iso_date, lenient_date
from tallywash.functions.numbers import finite, percent, rounded_ratio
from tallywash.functions.text import fold, fold_spacing, letters_only, tidy_label

JAN_5 = date(2024, 1, 5)
IMPOSSIBLE_DATES = ["2023-02-29", "2024-13-01", "0000-01-01"]
UNPARSEABLE_DATES = [*IMPOSSIBLE_DATES, "2024-01-05\n", "٢٠٢٤-01-05", "2024", "", None]
MALFORMED_ISO_DATES = [
    "2024-01-5T",
    "+024-01-05",
    " 024-01-05",
    "12024-01-5",
    "2024-01-5\x7f",
]
OTHER_FORMAT_DATES = ["2024-1-5", "2024-01-5 ", "2024/01/05", "20240105", "05/01/2024"]

TEXT_CASES = {
    fold: {" Café ": "café", "\tA": "\ta", "  ": None, "": None, None: None},
    fold_spacing: {"\tAna\xa0 ROE\n": "ana roe", "\xa0": None},
    letters_only: {"* R&D 2": "rd", "42": None},
    tidy_label: {
        " FIELD service ": "Field Service",
        "R&D": "Rd",
        "* fleet": " Fleet",
        "a\tb": "A\tb",
        "Café 24": "Caf ",
        "42": "",
        None: None,
    },
    iso_date: {
        "2024-01-05": JAN_5,
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    | dict.fromkeys(UNPARSEABLE_DATES + MALFORMED_ISO_DATES + OTHER_FORMAT_DATES),
    lenient_date: dict.fromkeys(
        [*OTHER_FORMAT_DATES, "2024-01-05", "2024-01-05 23:59:59"], JAN_5
    )
    | dict.fromkeys(
        [
            *UNPARSEABLE_DATES,
            "2024-01-05 24:00:00",
            "01/31/2024",
            "2024/1/5",
            "20240230",
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = TEXT_CASES[function]
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", function("text")).collect()) == cases


def test_iso_date_matches_strict_parser_after_one_or_two_character_edits(spark):
    def generate_edits(text):
        return {
            text[:n] + char + text[n + 1 :]
            for n in range(10)
            for char in ["", *"09-+ T\té"]
        }

    def parse_strict(text):
        with suppress(ValueError):
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )

    texts = {
        two_edits
        for one_edit in generate_edits("2004-02-19")
        for two_edits in generate_edits(one_edit)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(df.select("text", iso_date("text")).collect()) == {
        t: parse_strict(t) for t in texts
    }


def test_finite_returns_null_for_nan_and_infinities(spark):
    numbers = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    df = spark.createDataFrame([(number,) for number in numbers], "x double").select(
        finite("x")
    )
    assert [row[0] for row in df.collect()] == [1.5, -1e308, None, None, None, None]


def test_ratios_round_half_away_from_zero_without_floating_point_error(spark):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 0),
        (None, 3),
        (2**63 - 1, 2**63 - 1),
        (1, 2000),
    ]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    assert df.select(rounded_ratio("a", "b", 2), percent("a", "b")).collect() == [
        (1.01, 100.5),
        (-1.01, -100.5),
        (None, None),
        (None, None),
        (1.0, 100.0),
        (0.0, 0.1),
    ]


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("x", "")], "a string, b string"
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 3
