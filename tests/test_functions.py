"""Tests for scalar parsing and formatting functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barframe.functions.dates import first_date_in, parse_utc_date
from barframe.functions.numbers import finite, parse_double, parse_long
from barframe.functions.sessions import Sessions
from barframe.functions.text import strip, two_decimals
from tests.samples import INFINITY, NAN, evaluate, session_settings


def assert_function_results(spark, function, data_type, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, function(F.col("x")), data_type, list(expected)),
            )
        )
        == expected
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_function_results(
        spark,
        finite,
        "double",
        {
            1.5: 1.5,
            -1e308: -1e308,
            NAN: None,
            INFINITY: None,
            -INFINITY: None,
            None: None,
        },
    )


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        "1.5": 1.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "3.": 3.0,
        "1e3": 1000.0,
        "2.5E-1": 0.25,
    }
    invalid_inputs = [
        "",
        " ",
        "-",
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1f",
        "1d",
        "0x10",
        "1e999",
        "1,5",
        "1\n",
        None,
    ]
    assert_function_results(
        spark, parse_double, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_long_accepts_only_integers_in_64_bit_range(spark):
    valid_cases = {
        "12": 12,
        "9000.0": 9000,
        " 9e3 ": 9000,
        "-1.20e1": -12,
        "1200e-2": 12,
        "0.000": 0,
        "0e999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    }
    invalid_inputs = [
        "0.5",
        "9.5",
        "1.00000000000000000001",
        "9223372036854775808",
        "1e30",
        "1e-999999999",
        "x",
        "",
        None,
    ]
    assert_function_results(
        spark, parse_long, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_parse_utc_date_is_independent_of_session_time_zone(spark, zone):
    jan_1, jan_2, jan_3 = (dt.date(2024, 1, day_of_month) for day_of_month in (1, 2, 3))
    valid_cases = {
        " 2024-01-02 ": jan_2,
        "2024-01-02 23:59:59": jan_2,
        "2024-01-02T00:00:00Z": jan_2,
        "2024-01-02 00:00:00+05:30": jan_1,
        "2024-01-02T20:00:00-05:00": jan_3,
        "1969-12-31T23:00:00Z": dt.date(1969, 12, 31),
    }
    invalid_inputs = [
        "",
        "NaT",
        "today",
        "2024",
        "2025-06-31",
        "2024-01-02 25:00:00",
        "2024-01-02x",
        "0000-01-01",
        None,
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_results(
            spark, parse_utc_date, "string", valid_cases | dict.fromkeys(invalid_inputs)
        )


def test_parses_only_first_date_in_filename(spark):
    expected = {
        "h-2025-06-12 (1).csv": dt.date(2025, 6, 12),
        "2025-02-30_2025-02-03": None,
        "holdings.csv": None,
    }
    assert_function_results(spark, first_date_in, "string", expected)


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    assert_function_results(
        spark,
        strip,
        "string",
        {"\t\u00a0a  b\u2003\n": "a  b", " ": "", "a\nb": "a\nb", None: None},
    )


def test_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        2.675: "2.68",
        -1.005: "-1.01",
        -0.001: "-0.00",
        12e6: "12000000.00",
        7.0: "7.00",
        None: None,
    }
    assert_function_results(spark, two_decimals, "double", expected)


@pytest.mark.parametrize("days", [(), (3, 4, 9), (-700_000, 3, 4, 9, 2_900_000)])
def test_date_maps_to_same_or_next_session_number_despite_outlier_dates(spark, days):
    epoch_days = [
        -710_000,
        -700_000,
        -50_000,
        2,
        3,
        5,
        9,
        10,
        50_000,
        2_900_000,
        2_900_001,
    ]
    session_numbers = evaluate(
        spark,
        Sessions(days).number(F.date_from_unix_date("x")),
        "int",
        [*epoch_days, None],
    )
    assert session_numbers == [
        *(
            sum(session_day < epoch_day for session_day in days)
            for epoch_day in epoch_days
        ),
        len(days),
    ]
