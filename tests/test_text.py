"""Tests for scalar conversions. The malformed inputs are synthetic."""

import datetime

from pyspark.sql import functions as F

from courtcast.functions import delimited, text, urls
from tests.support import assert_column_cases


def test_to_number_parses_only_decimal_strings(spark):
    valid_cases = {
        ".500": 0.5,
        "+7": 7.0,
        "1,234": 1234.0,
        " 12\xa0": 12.0,
        "3.": 3.0,
        "-2E2": -200.0,
    }
    invalid_inputs = [
        *"34:12 NaN Infinity 1d 0x1F −3 ٣ .".split(),
        "Did Not Play",
        "1 2",
        "",
        None,
    ]
    assert_column_cases(
        spark, text.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_integer_returns_null_for_non_integers_and_overflow(spark):
    invalid_cases = dict.fromkeys(["9.0", "1e2", "9" * 20, "Forfeit", ""])
    assert_column_cases(
        spark, text.to_integer, {" 1,001 ": 1001, "-3": -3, "+04": 4} | invalid_cases
    )


def test_stat_name_normalizes_headers_to_column_names(spark):
    assert_column_cases(
        spark,
        text.stat_name,
        {"FG%": "fg_pct", "+/-_max": "plus_minus_max", "ORtg": "ortg"},
    )


def test_file_date_returns_null_for_invalid_dates(spark):
    invalid_inputs = [
        "20150229.html",
        "2015102",
        "saved-20151027",
        "2015-10-27",
        "00000101",
        "20151301",
    ]
    cases = {"201602290AAA.html": datetime.date(2016, 2, 29)} | dict.fromkeys(
        invalid_inputs
    )
    assert_column_cases(spark, urls.file_date, cases)


def test_navigation_season_is_parsed_from_second_link(spark):
    cases = {
        "/ /a_b/2016_games.html": 2016,
        "/ 007": 7,
        "/2016_games.html": None,
        "/ 2016.html": None,
    }
    assert_column_cases(
        spark, lambda links: urls.navigation_season(F.split(links, " ")), cases
    )


def test_origin_ends_before_path_query_or_fragment(spark):
    cases = {
        "HTTP://a.example:1/x": "HTTP://a.example:1",
        "x://a?b/c": "x://a",
        "a/b": None,
    }
    assert_column_cases(spark, urls.origin, cases)


def test_split_fields_handles_quoted_fields(spark):
    cases = {
        "a,,": ["a", "", ""],
        ',"a,b","""",c"d,""': ["", "a,b", '"', 'c"d', ""],
        '1,"cut': ["1", "cut"],
    }
    assert_column_cases(spark, delimited.split_fields, cases)
