"""Test column expressions against hand-computed results. The malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from railcast.functions.draws import seeded_uniform
from railcast.functions.numbers import (
    double_array_sql,
    parse_double,
    parse_whole_number,
)
from railcast.functions.routes import format_route
from railcast.functions.times import (
    floor_hour,
    minute_of_day,
    parse_date,
    parse_timestamp,
    seconds_between,
    weekday_name,
)
from tests.comparison import get_column_values


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"row_order int, value {data_type}"
    )
    return get_column_values(df.withColumn("result", expression), "result")


def test_parse_date_accepts_only_valid_dates_in_strict_format(spark):
    valid = {
        "05JAN2024": date(2024, 1, 5),
        "5jan2024": date(2024, 1, 5),
        "29Feb2024": date(2024, 2, 29),
    }
    invalid = [
        "29FEB2023",
        "00JAN2024",
        "005JAN2024",
        "05JAN24",
        " 05JAN2024",
        "05JAN2024\n",
        "05XXX2024",
        "",
        None,
    ]
    assert evaluate(spark, parse_date("value"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * 9,
    ]


def test_minute_of_day_returns_whole_minutes_since_midnight(spark):
    time_strings = [
        "6:05:59",
        "06:05:00",
        "23:59:59",
        "0:00:00",
        "24:00:00",
        "7:61:00",
        "08:15",
        "09:30:00 ",
        None,
    ]
    assert evaluate(spark, minute_of_day("value"), time_strings) == [
        365,
        365,
        1439,
        0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(strict_spark):
    stop_df = strict_spark.sql(
        "SELECT '27MAR2022' AS day, '1:59:00' AS leaves, '2:30:30' AS arrives"
    )
    parsed_df = stop_df.withColumns(
        {name: parse_timestamp("day", name) for name in ("leaves", "arrives")}
    )
    row = parsed_df.select(
        "arrives",
        floor_hour("arrives"),
        seconds_between(F.col("leaves"), F.col("arrives")),
    ).first()
    assert tuple(row) == (
        datetime(2022, 3, 27, 2, 30, 30),
        datetime(2022, 3, 27, 2),
        1890,
    )


def test_weekdays_have_full_english_names(spark):
    days = [date(2024, 1, 1), date(2024, 1, 7), None]
    assert evaluate(spark, weekday_name("value"), days, "date") == [
        "Monday",
        "Sunday",
        None,
    ]


def test_format_route_preserves_null_and_empty_stops(spark):
    routes = [["A", None, "B"], ["", "A"], [None]]
    assert evaluate(spark, format_route("value"), routes, "array<string>") == [
        "A->None->B",
        "->A",
        "None",
    ]


def test_integers_are_parsed_without_precision_loss(spark):
    rng = random.Random(1)
    strings = [
        "9007199254740993.0",
        "12.0000000000000000000001",
        "9223372036854775807",
        "-9223372036854775808",
    ]
    strings += ["9223372036854775808", "0.0e99", "+5", ".5e1", "5.", "1200e-2", "1e19"]
    strings += [
        f"{rng.randint(-999, 999)}.{rng.randint(0, 9)}0E{rng.randint(-3, 18)}"
        for _ in range(200)
    ]
    exact_values = map(Fraction, strings)
    expected = [
        int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        for value in exact_values
    ]
    assert evaluate(spark, parse_whole_number(F.col("value")), strings) == expected


def test_numeric_parsers_return_null_for_malformed_strings(spark):
    strings = [
        "1d",
        "inf",
        "NaN",
        "0x1F",
        "７",
        "--1",
        "1e",
        ".",
        "1 2",
        "1e99999999999999999999",
        "1\n",
    ]
    for parse in (parse_double, parse_whole_number):
        assert evaluate(spark, parse(F.col("value")), strings) == [None] * len(strings)


def test_double_literals_are_exact(spark):
    values = [[0.1, -1e-300, 1 / 3], [float("inf"), None, 2.0]]
    assert spark.sql(f"SELECT {double_array_sql(values)}").first()[0] == values


def test_seeded_samples_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(20_000).select(
        *(seeded_uniform(salt, 42, "id").alias(salt) for salt in "ab")
    )
    low, mean, high, correlation = samples_df.selectExpr(
        "min(a)", "avg(a)", "max(a)", "corr(a, b)"
    ).first()
    assert 0 <= low and high < 1
    assert abs(mean - 0.5) < 0.01
    assert abs(correlation) < 0.03
