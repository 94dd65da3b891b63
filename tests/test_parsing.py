"""Test the parsers on synthetic and deliberately malformed values."""

import random
import re
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import parsing
from tallyhouse.functions.dates import end_of_day, utc_day, utc_month
from tallyhouse.functions.money import divide_and_round, to_eur
from tests.support import rows_of, parse_utc

ID_CASES = {
    "7": 7,
    "007": 7,
    "7.0": 7,
    "+7.": 7,
    " 7\t": 7,
    "\u30007 ": 7,
    "1e3": 1000,
    "12.5E1": 125,
    "7000e-3": 7,
    "-0": 0,
    "0e999999999999": 0,
    ".0": 0,
    "0" * 900 + "7": 7,
    "7." + "0" * 900: 7,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "1.5": None,
    "7." + "0" * 900 + "1": None,
    "0." + "9" * 19: None,
    "1e-999999999": None,
    "1e2147483647": None,
    "0x1F": None,
    "7L": None,
    "7,0": None,
    "\x017": None,
    "\u0667": None,
    ".": None,
    "e3": None,
    " ": None,
    "NA": None,
    None: None,
}
NUMBER_CASES = {
    "12": 12.0,
    "+12.": 12.0,
    ".5": 0.5,
    "1e3": 1000.0,
    " -1.25 ": -1.25,
    "1e-999": 0.0,
    "12,50": None,
    "inf": None,
    "NaN": None,
    " NaN ": None,
    "1e999": None,
    "9" * 400: None,
    "1d": None,
    "0x1F": None,
    "": None,
}
TIMESTAMP_CASES = {
    "2026-07-01": "2026-07-01T00:00",
    "2026-07-01 10:00": "2026-07-01T10:00",
    "2026-07-01T10:00+02:00": "2026-07-01T08:00",
    " 2026-07-01T10:00:01.5-18:00\n": "2026-07-02T04:00:01.5",
    "2026-03-08T02:30:00": "2026-03-08T02:30",
    "2026-11-01T01:30:00Z": "2026-11-01T01:30",
    "1582-10-10T00:00:00+00:00": "1582-10-10T00:00",
    "0001-01-01": "0001-01-01T00:00",
    "9999-12-31T23:59:59.999999Z": "9999-12-31T23:59:59.999999",
    "2024-02-29": "2024-02-29T00:00",
    "2026-02-29": None,
    "2026-02-30T00:00:00Z": None,
    "0000-01-01": None,
    "2026-07-01T24:00:00": None,
    "2026-07-01T23:59:60Z": None,
    "2026-07-01T10:00+18:01": None,
    "2026-07-01T10:00+02:60": None,
    "2026-07-01T10:00:00.1234567": None,
    "2026-07-01Z": None,
    "2026-07-01t10:00": None,
    "2026-07": None,
    "12:00:00": None,
    "1782900000": None,
    "now": None,
}


def parsed(spark, parser, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(rows_of(df.select("text", parser(col("text")))))


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_id_is_exact_across_int64_range(spark, any_ansi_mode):
    assert parsed(spark, parsing.parse_id, ID_CASES) == ID_CASES


def test_parse_id_matches_exact_fraction_arithmetic(spark):
    rng = random.Random(1)
    tokens = [
        "0",
        "000",
        "1",
        "5",
        "922337203685477580",
        "7",
        "8",
        ".",
        "e",
        "E-",
        "-",
        "+",
    ]
    inputs = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)}
    inputs = {text for text in inputs if not re.search(r"[eE][+-]?0*[1-9]\d{2}", text)}

    def parse_exact_id(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return None
        value = Fraction(Decimal(text))
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    assert parsed(spark, parsing.parse_id, inputs) == {
        text: parse_exact_id(text) for text in inputs
    }


def test_parse_number_accepts_only_finite_decimal_numbers(spark, any_ansi_mode):
    assert parsed(spark, parsing.parse_number, NUMBER_CASES) == NUMBER_CASES


def test_parse_instant_requires_valid_date_and_defaults_to_utc(spark, any_ansi_mode):
    assert parsed(spark, parsing.parse_instant, TIMESTAMP_CASES) == {
        text: ts and parse_utc(ts) for text, ts in TIMESTAMP_CASES.items()
    }


def test_parse_instant_accepts_custom_formats(spark):
    parser = partial(parsing.parse_instant, formats=["dd.MM.yyyy HH:mm"])
    expected = {
        "01.07.2026 10:30": parse_utc("2026-07-01T10:30"),
        "2026-07-02": parse_utc("2026-07-02"),
        "soon": None,
    }
    assert parsed(spark, parser, expected) == expected


def test_parse_flag_accepts_only_true_or_false(spark):
    expected = {
        "True": True,
        " FALSE ": False,
        "yes": None,
        "t": None,
        "1": None,
        "": None,
    }
    assert parsed(spark, parsing.parse_flag, expected) == expected


def test_text_parsers_trim_unicode_whitespace(spark):
    inputs = [f"{space}Straße İ{space}" for space in parsing.WHITESPACE] + [
        "\u200bx",
        " ",
        " NA ",
    ]
    assert parsed(spark, parsing.parse_upper, inputs) == {
        text: text.strip().upper() for text in inputs
    }
    assert parsed(spark, parsing.parse_lower, inputs) == {
        text: text.strip().lower() for text in inputs
    }


def test_missing_value_tokens_parse_as_null_unless_overridden(spark):
    assert set(parsed(spark, parsing.parse_text, parsing.MISSING_TOKENS).values()) == {
        None
    }
    assert parsed(spark, partial(parsing.parse_upper, tokens=[""]), ["NA", ""]) == {
        "NA": "NA",
        "": None,
    }


@pytest.mark.parametrize(
    "text", ["2026-07-01T00:00", "2026-06-30T23:59:59.999999", "1969-12-31T23:59:59.5"]
)
def test_date_boundaries_use_utc(spark, text):
    ts_col = lit(parse_utc(text))
    [(day, month, day_end)] = rows_of(
        spark.range(1), utc_day(ts_col), utc_month(ts_col), end_of_day(utc_day(ts_col))
    )
    assert (day, month) == (
        parse_utc(text).date(),
        parse_utc(text).date().replace(day=1),
    )
    assert (day_end - parse_utc(day.isoformat())).total_seconds() == 86_400


def test_to_eur_rounds_double_product_half_even(spark):
    amounts_df = spark.range(1, 100_001).select((col("id") / 100).alias("amount"))
    converted = dict(rows_of(amounts_df, "amount", to_eur(col("amount"), lit(0.23))))
    assert (converted[1.5], converted[5.5]) == (Decimal("0.34"), Decimal("1.27"))
    assert converted == {
        amount: Decimal(round(amount * 0.23 * 100)) / 100 for amount in converted
    }


def test_to_eur_raises_or_returns_null_on_overflow(spark, any_ansi_mode):
    amount = (col("id") + 1) * 1e12
    assert rows_of(spark.range(1), to_eur(amount, lit(1.0), strict=False)) == [(None,)]
    with pytest.raises(Exception, match="does not fit"):
        spark.range(1).select(to_eur(amount, lit(1.0))).collect()


def test_division_rounds_once_with_ties_away_from_zero(spark):
    cases = [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("49999999.99", 10**10, "0.00"),
        ("5.00", 0, None),
    ]
    df = spark.createDataFrame(
        [(Decimal(amount), n) for amount, n, _ in cases], "amount decimal(24,2), n long"
    )
    quotients = rows_of(df, divide_and_round(col("amount"), col("n"), 16, 2))
    assert quotients == [(expected and Decimal(expected),) for _, _, expected in cases]
