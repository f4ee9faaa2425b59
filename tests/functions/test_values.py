"""Tests for strict parsing of numbers, dates and postcodes."""

from datetime import date
from decimal import Decimal

import pytest

from meterlink.functions.values import parse_date, parse_number, parse_postcode
from tests.support.compare import collect_rows
from tests.support.frames import make_df, settings

# Maps each input string to its expected values at scale 3 and scale 0.
VALID_NUMBERS = {
    "9.6": ("9.6", "10"),
    " 2.5 ": ("2.5", "3"),
    "-2.5": ("-2.5", "-3"),
    "+.5": ("0.5", "1"),
    "5.": ("5", "5"),
    "0.4995": ("0.5", "0"),
    "-0.0005": ("-0.001", "0"),
    "1.07E+01": ("10.7", "11"),
    "0.4" + "9" * 60: ("0.5", "0"),
    "0" * 60 + "7": ("7", "7"),
    "1e-999999999": ("0", "0"),
    "0e999999999": ("0", "0"),
    "9" * 20 + ".9999": ("1e20", "1e20"),
    "9" * 20 + "." + "9" * 30: ("1e20", "1e20"),
}
INVALID_NUMBERS = [
    "7,2",
    "9 kW",
    "NaN",
    "Infinity",
    "1_200",
    "1e20",
    "-1e20",
    "1e999999999",
    "5d",
]
INVALID_NUMBERS += ["0x10", ".", "1e", "- 1", "5\n", "\t5", "٣", "", " ", None]


def read(spark, texts, *parse_exprs):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return {
        text: tuple(values)
        for text, *values in collect_rows(df.select("text", *parse_exprs))
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_rounds_once_and_returns_null_for_invalid_input(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = read(
            spark,
            [*VALID_NUMBERS, *INVALID_NUMBERS],
            parse_number("text"),
            parse_number("text", 0),
        )
    expected = {
        text: tuple(map(Decimal, values)) for text, values in VALID_NUMBERS.items()
    }
    assert actual == expected | dict.fromkeys(INVALID_NUMBERS, (None, None))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2020-1-5",
        "05.01.2020",
        "2020-01-05 ",
        "2020",
        None,
    ]
    expected = {day: (date.fromisoformat(day),) for day in valid} | dict.fromkeys(
        invalid, (None,)
    )
    assert read(spark, expected, parse_date("text")) == expected


def test_parse_postcode_requires_exactly_five_digits(spark):
    invalid = ["1067", " 01067", "01067\n", "010678", "٠١٠٦٧", None]
    expected = {"01067": ("01067",)} | dict.fromkeys(invalid, (None,))
    assert read(spark, expected, parse_postcode("text")) == expected
