"""Tests for amounts, tax IDs, periods and formatting on hand-picked and random synthetic values."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from quarterbook.functions import formatting, money, periods
from quarterbook.functions.tax_ids import restore_tax_id
from quarterbook.functions.text import normalize_alphanumeric
from quarterbook.operators.ledger import coerce_amounts, parse_amounts, source_periods
from quarterbook.operators.portals import with_archive_period
from quarterbook.operators.validation import check_tax_ids
from tests import brute_force
from tests.support import assert_rows, make_tax_id

VALUE_COLUMN = "value"


def make_single_column_df(spark, values, data_type="string"):
    return spark.createDataFrame(
        [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    )


def assert_maps(spark, column_fn, expected, data_type="string"):
    df = make_single_column_df(spark, expected, data_type)
    assert_rows(
        df.select(VALUE_COLUMN, column_fn(F.col(VALUE_COLUMN))), expected.items()
    )


def test_parses_brazilian_amounts(spark):
    parseable = {
        "1.000,00": "1000",
        "50,55": "50.55",
        "0,00": "0",
        "1.234.567,89": "1234567.89",
        "-50": "-50",
        "1000.50": "100050",
        " -1,005\t": "-1.01",
        "1,5E+3": "1500",
        "9.999.999.999.999,994": "9999999999999.99",
        "0e999999999999": "0",
        "1e-999999999": "0",
        f"5{'0' * 10_000}e-10000": "5",
        f"-0,{'0' * 99_999}1005E+100000": "-1.01",
        f"{'0' * 1_000_000}7,004{'9' * 1_000_000}": "7",
    }
    unparseable = [
        "",
        "abc",
        "R$ 1,00",
        "1,2,3",
        "NaN",
        "1_000",
        "1e999999999",
        "1\x00",
    ]
    unparseable.append("\N{ARABIC-INDIC DIGIT ONE}")
    expected = [(text, Decimal(amount), "parsed") for text, amount in parseable.items()]
    expected += [(text, 0, "unparseable") for text in unparseable] + [
        (None, None, "missing")
    ]
    assert_rows(
        parse_amounts(
            make_single_column_df(spark, [row[0] for row in expected]), VALUE_COLUMN
        ),
        expected,
    )


def test_random_amounts_match_reference_parser(spark):
    rng = random.Random(1)
    tokens = [
        *"00119945..,,-+eE \t",
        "0" * 20,
        "9" * 13,
        "4" + "9" * 40,
        "e-",
        "\v",
        "\x1f",
    ]
    raw_amounts = {
        "".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(40_000)
    }
    raw_amounts = [
        text for text in raw_amounts if len(text.lower().partition("e")[2]) < 16
    ]
    df = make_single_column_df(spark, raw_amounts)
    assert_rows(
        parse_amounts(df, VALUE_COLUMN).drop("outcome"),
        [(text, brute_force.parse_brazilian_amount(text)) for text in raw_amounts],
    )
    assert_rows(
        coerce_amounts(df.withColumn("amount", F.col(VALUE_COLUMN)), "amount"),
        [(text, brute_force.parse_decimal_amount(text) or 0) for text in raw_amounts],
    )


def test_numeric_amounts_pass_through(spark):
    df = make_single_column_df(spark, [Decimal("1000.50"), None], "decimal(15,2)")
    assert_rows(
        parse_amounts(df, VALUE_COLUMN).select("amount"),
        [(Decimal("1000.50"),), (None,)],
    )
    assert_rows(coerce_amounts(df, VALUE_COLUMN), [(Decimal("1000.50"),), (0,)])


def test_validates_tax_ids(spark):
    valid_ids = [
        "11222333000181",
        "11.222.333/0001-81",
        "01234567000195",
        "10000008000101",
    ]
    invalid_ids = ["11222333000180", "11222333000171", "1234567000195", "N/A", "", None]
    invalid_ids += [digit * 14 for digit in "0123456789"]
    expected = dict.fromkeys(valid_ids, True) | dict.fromkeys(invalid_ids, False)
    assert_rows(
        check_tax_ids(make_single_column_df(spark, expected), VALUE_COLUMN),
        expected.items(),
    )


def test_only_one_pair_of_check_digits_is_valid(spark):
    valid_ids = [
        make_tax_id(number) for number in random.Random(2).sample(range(10**8), 300)
    ]
    variants = [
        f"{tax_id[:12]}{check_digits:02}"
        for tax_id in valid_ids
        for check_digits in range(100)
    ]
    valid_df = check_tax_ids(
        make_single_column_df(spark, variants), VALUE_COLUMN
    ).filter("is_valid")
    assert_rows(valid_df.select(VALUE_COLUMN), [(tax_id,) for tax_id in valid_ids])


def test_restores_tax_ids_read_as_numbers(spark):
    unchanged = [
        None,
        "",
        "N/A",
        "1.00",
        "12\n",
        "123456789012345",
        "01.234.567/0001-95",
    ]
    restored = {"1234567000195.0": "01234567000195", "191": "00000000000191"}
    assert_maps(spark, restore_tax_id, restored | {text: text for text in unchanged})


def test_parses_periods_from_file_names(spark):
    expected = [
        ("1T2025.zip", 2025, 1, 2025, 1, date(2025, 1, 1)),
        ("4T2024.csv", 2024, 4, 2024, 4, date(2024, 10, 1)),
        ("3t2025.csv", 2025, 3, 2025, 0, date(2025, 1, 1)),
        ("7T2025.csv", 2025, 7, 2025, 7, date(2025, 1, 1)),
        ("2T24.zip", 2024, 2, 0, 2, None),
        ("2008_1_Trimestre.zip", 2008, 1, 2008, 0, date(2008, 1, 1)),
        ("3t_24.zip", None, None, 0, 0, None),
        ("1t202.zip", 20202, 1, 0, 0, None),
    ]
    file_names_df = make_single_column_df(spark, [row[0] for row in expected])
    assert_rows(
        source_periods(with_archive_period(file_names_df, VALUE_COLUMN), VALUE_COLUMN),
        expected,
    )


def test_quarter_index_is_consecutive_across_years(spark):
    def next_quarter_start(date_col):
        return periods.quarter_start_from_index(periods.quarter_index(date_col) + 1)

    expected = {
        date(2024, 12, 31): date(2025, 1, 1),
        date(2025, 1, 1): date(2025, 4, 1),
    }
    assert_maps(spark, next_quarter_start, expected, "date")


def test_formats_brazilian_money_and_dates(spark):
    amounts = {
        "1234.5": "1.234,50",
        "0.125": "0,125",
        "-1234567.0005": "-1.234.567,001",
    }
    amounts |= {"-0.0004": "0,00", "999.9995": "1.000,00", "100": "100,00"}
    amounts["12345678901234567890.12"] = "12.345.678.901.234.567.890,12"
    expected = {Decimal(amount): text for amount, text in amounts.items()} | {
        None: "0,00"
    }
    assert_maps(spark, formatting.format_brazilian_money, expected, "decimal(30,4)")
    dates = {date(2025, 4, 1): "01/04/2025", None: "-"}
    assert_maps(spark, formatting.format_brazilian_date, dates, "date")


def test_percentages_avoid_double_rounding(spark):
    expected = [
        (Decimal("0.01"), Decimal(200), 0.01),
        (Decimal("-0.01"), Decimal(200), -0.01),
        (Decimal("99999999999999.99"), Decimal(2 * 10**18), 0.0),
        (Decimal(10**20), Decimal("0.01"), 1e24),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "a decimal(25,2), b decimal(25,2)"
    )
    assert_rows(
        df.select("*", money.rounded_percentage(F.col("a"), F.col("b"))), expected
    )


def test_normalizes_names_to_uppercase_ascii_alphanumerics(spark):
    expected = {
        "São José S/A": "SAOJOSESA",
        "Sa\u0303o 1": "SAO1",
        "Straße ø": "STRASSE",
        "…": "",
    }
    assert_maps(spark, normalize_alphanumeric, expected)
