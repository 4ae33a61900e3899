"""Test scalar expressions on synthetic cell values."""

import math

import pytest

from claimlens.functions import cells, rates, strings
from claimlens.functions.special import log_gamma
from claimlens.functions.sql import double, text
from tests.builders import make_dataframe


def evaluate(spark, expression, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = make_dataframe(spark, schema, rows).selectExpr(expression).collect()
    return {value: result[0] for value, result in zip(inputs, results)}


def assert_evaluates_to(spark, expression, expected, schema="v string"):
    assert evaluate(spark, expression, schema, list(expected)) == expected


def test_parse_flag_ignores_surrounding_whitespace(spark):
    flags = {
        "*": "not_available",
        " **\t": "suppressed_small_cell",
        "\xa0***": "not_required",
        **dict.fromkeys(["N/A", "n/a", "nA"], "not_applicable"),
        **dict.fromkeys(["", "  ", "nan", "NaN", "None"], "blank"),
        **dict.fromkeys([None, "0", "****", "NAN", "none", "$*", "-3", ":"]),
    }
    assert_evaluates_to(spark, cells.parse_flag("v"), flags)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_count_strips_formatting_and_nulls_invalid_values(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    counts = {
        "1,234": 1234,
        "$5": 5,
        "12%": 12,
        "0": 0,
        "-0": 0,
        '" 7 "': 7,
        "1.2e3": 1200,
        ".5": 0.5,
        "9" * 30: 1e30,
    }
    invalid = [
        None,
        "",
        "**",
        "N/A",
        "abc",
        "1d",
        "2f",
        "inf",
        "NaN",
        "0x1p3",
        "1e999",
        "-3",
        "1 2",
        "1.2.3",
        "٣",
    ]
    assert_evaluates_to(spark, cells.parse_count("v"), counts | dict.fromkeys(invalid))


def test_parse_number_accepts_negative_values(spark):
    assert_evaluates_to(
        spark, cells.parse_number("v"), {"-1,200": -1200, "-N/A": None, "-1e999": None}
    )


def test_whole_number_parses_spreadsheet_formatted_ids(spark):
    ids = dict.fromkeys(["400018", " 400018.0\t", "4.00018E5"], 400018) | {
        "9007199254740993.0": 9007199254740993
    }
    invalid = dict.fromkeys(["pending", "4.5", "1,000", "9" * 20, "1e30", " "])
    assert_evaluates_to(spark, cells.whole_number("v"), ids | invalid)


def test_clean_label_capitalizes_after_every_non_letter(spark):
    labels = {
        " silver-PLUS\t": "Silver-Plus",
        "expanded  bronze": "Expanded  Bronze",
        "2éco": "2Éco",
        "\xa0": None,
    }
    assert_evaluates_to(spark, strings.clean_label("v"), labels)


def test_normalizes_codes_and_labels_unless_already_clean(spark):
    assert_evaluates_to(
        spark,
        strings.clean_code("v"),
        {"TX": "TX", "TX\n": "TX", "Tx": "TX", "": None, None: None},
    )
    variants = [
        "Expanded Bronze",
        "Expanded bronze",
        "Expanded BRonze",
        "Expanded Bronze\n",
        "Expanded Bronze ",
    ]
    assert_evaluates_to(
        spark,
        strings.clean_label("v"),
        dict.fromkeys(variants, "Expanded Bronze") | {None: None},
    )


def test_url_host_extracts_lowercase_hostname(spark):
    urls = [
        " HTTPS://WWW.A.example/x",
        "www.a.example:80",
        "http://a.example?b.c",
        "a.example#",
    ]
    hosts = dict.fromkeys(urls, "a.example")
    assert_evaluates_to(
        spark,
        strings.url_host("v"),
        hosts | {"ftp://a.example": "ftp", "www.www.a": "www.a"},
    )


def test_guarded_rate_is_null_below_min_denominator_or_above_one(spark):
    expected = {
        (10, 99): None,
        (10, 100): 0.1,
        (100, 100): 1.0,
        (101, 100): None,
        (None, 100): None,
    }
    assert_evaluates_to(
        spark, rates.guarded_rate("n", "d", 100), expected, "n double, d double"
    )


def test_is_within_tolerance_allows_two_percent_difference(spark):
    expected = {
        (102, 100): True,
        (103, 100): False,
        (0, 0): True,
        (0.02, 0): True,
        (None, 5): None,
        (5, None): None,
    }
    assert_evaluates_to(
        spark, rates.is_within_tolerance("a", "b"), expected, "a double, b double"
    )


def test_log_gamma_is_accurate_across_magnitudes(spark):
    points = [1e-20, 1e-3, 0.5, 1.0, 2.0, 7.3, 1e3, 1e9]
    expected = {x: math.lgamma(x) for x in points}
    assert evaluate(spark, log_gamma("v"), "v double", points) == pytest.approx(
        expected, rel=1e-12, abs=1e-9
    )


def test_sql_literals_round_trip(spark):
    special_chars = 'it\'s a \\n, "quoted"\n${spark.app.name} {x} 100%'
    assert tuple(
        spark.range(1).selectExpr(text(special_chars), double(-1e-12)).first()
    ) == (special_chars, -1e-12)
