"""Test parsing of scraped text. The malformed values are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from priceflow.functions import dates, numbers, text
from tests.support import collect_sorted_rows


def assert_parses(spark, parser, expected: dict) -> None:
    input_df = spark.createDataFrame([(raw,) for raw in expected], "written string")
    assert dict(input_df.select("written", parser("written")).collect()) == expected


def test_name_key_trims_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\t\xa0Wire  Rod\u3000\n": "wire  rod",
        "ÖL": "öl",
        " ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert_parses(spark, text.name_key, expected)


def test_compact_names_ignore_spacing_and_hyphens(spark):
    assert_parses(
        spark,
        text.compact_name,
        {"Hot-rolled\xa0 Coil": "hotrolledcoil", "a–b": "a–b", None: None},
    )


def test_only_literal_true_parses_as_true(spark):
    assert_parses(
        spark,
        text.says_true,
        {" TRUE\n": True, "yes": False, "1": False, "": False, None: False},
    )


def test_parses_quoted_prices(spark):
    valid = {
        "1,234.5": "1234.5",
        "1 234": "1234",
        "\xa07\t": "7",
        "-.5": "-0.5",
        "+2.": "2",
        "1E3": "1000",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.00004" + "9" * 60: "1",
        "0" * 60 + "1": "1",
        "1e-999999999": "0",
        "0e999999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [None, "", ".", "-", "nan", "inf", "1_000", "1.5d", "1\xa0234", "１２"]
    invalid += ["1e14", "99999999999999.99995"]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, numbers.quoted_price, expected)


def test_rate_parsing_rejects_commas_and_non_finite_values(spark):
    expected = {" 0.9 ": 0.9, "-1e-3": -0.001} | dict.fromkeys(
        ["1,234.5", "", "1e999", "NaN", "0x10", None]
    )
    assert_parses(spark, numbers.finite_double, expected)


def test_half_even_rounding_uses_exact_decimal_digits(spark):
    rng = random.Random(1)
    inputs = [
        "2.675",
        "0.125",
        "0.1250",
        "0.125" + "0" * 50 + "1",
        "125e-3",
        "0.00125E2",
        "-2.665",
        "7",
        "1e20",
    ]
    inputs += [
        "0.005",
        "0.0051",
        "5e-3",
        "6e-3",
        "9e-4",
        "1e-999999",
        "12500e-5",
        "0.000",
        " 1.015\t",
        "+.995",
    ]
    inputs += [
        f"{rng.randint(-99, 99)}.{rng.randint(0, 9999)}e{rng.randint(-2, 2)}"
        for _ in range(500)
    ]
    expected = {
        number: float(Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for number in inputs
    }
    assert_parses(
        spark,
        lambda column: numbers.parse_decimal_half_even(column, 2),
        expected | {"1e300": 1e300, "1,5": None},
    )


def test_percent_change_rounds_exactly_near_ties(spark):
    pairs = [
        ("200.01", "200"),
        ("199.99", "200"),
        ("20001000000000.0001", "20000000000000.0001"),
        ("9e13", "0.0001"),
    ]
    prices_df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(18,4), b decimal(18,4)",
    )
    for new, old, change in collect_sorted_rows(
        prices_df.select("*", numbers.exact_change_percent(prices_df.a, prices_df.b))
    ):
        exact_bps = (Fraction(new) / Fraction(old) - 1) * 10000
        assert change * 100 == int(abs(exact_bps) + Fraction(1, 2)) * (
            1 if exact_bps > 0 else -1
        )


def test_parses_iso_dates(spark):
    valid = dict.fromkeys(["2024-02-29", "\t2024-02-29 23:59:59 "], date(2024, 2, 29))
    invalid = [
        "2025-02-29",
        "2024-2-29",
        "2024-02-29T01:00:00",
        "2024-02-29 24:00:00",
        "0000-01-01",
        "2024",
        None,
    ]
    assert_parses(spark, dates.iso_date, valid | dict.fromkeys(invalid))


def test_parses_long_form_dates(spark):
    valid = dict.fromkeys(
        ["Friday 7 March 2025", " any\xa007  MARCH 2025 "], date(2025, 3, 7)
    )
    invalid = [
        "7 March 2025",
        "Friday 7 Mar 2025",
        "Friday 31 June 2025",
        "Friday 7 March 25",
        "",
        None,
    ]
    assert_parses(spark, dates.spelled_date, valid | dict.fromkeys(invalid))


def test_parses_month_day_labels(spark):
    valid = {"03-28": "03-28", "( 3-8 )%": "03-08", "02-29": "02-29"}
    assert_parses(
        spark,
        dates.label_month_day,
        valid | dict.fromkeys(["02-30", "13-01", "3", "March", "", "1-2-3"]),
    )


def test_resolves_month_day_across_year_boundary(spark):
    expected = {
        "12-31": date(2024, 12, 31),
        "02-02": date(2025, 2, 2),
        "02-03": None,
        "02-29": None,
        None: None,
    }
    assert_parses(
        spark,
        lambda column: dates.resolve_month_day(
            F.col(column), F.lit(date(2025, 1, 2)), 31
        ),
        expected,
    )


def test_date_range_includes_entire_end_date(spark):
    input_df = spark.createDataFrame(
        [("2025-01-01",), ("2025-01-02 23:59:59",), ("2025-01-03",)], "written string"
    )
    timestamps_df = input_df.selectExpr(
        "written", "cast(written AS timestamp_ntz) AS at"
    )
    in_range_df = timestamps_df.filter(
        dates.in_date_ranges("at", (date(2025, 1, 2), date(2025, 1, 2)))
    )
    assert collect_sorted_rows(in_range_df, "written") == [("2025-01-02 23:59:59",)]
    assert timestamps_df.filter(
        dates.in_date_ranges("at", dates.EMPTY_DATE_RANGE)
    ).isEmpty()
