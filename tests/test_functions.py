"""Edge case tests for row-wise column expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, lit

from tabwright.functions import features, times
from tabwright.functions.columns import (
    equal_width_bin,
    melt_text,
    restore_variable_names,
    sql_number,
)


@pytest.fixture
def evaluate(table):
    def apply(function, values, data_type="string"):
        return [
            row[0]
            for row in table([(value,) for value in values], f"x {data_type}")
            .select(function(col("x")))
            .collect()
        ]

    return apply


def test_parses_12_hour_times(evaluate):
    cases = {
        "12:00:00 AM": 0,
        "12:30:05 pm": 45_005,
        "09:00:00 PM": 75_600,
        "0:00:00 AM": None,
        "1:60:00 AM": None,
    }
    assert evaluate(times.parse_clock, cases) == list(cases.values())


def test_timestamps_parse_as_wall_clock_time_in_dst_gap(evaluate):
    cases = {
        "03/10/2024 02:30:00 AM": dt.datetime(2024, 3, 10, 2, 30),
        "02/30/2024 01:00:00 AM": None,
        "soon": None,
    }
    assert evaluate(times.parse_us_timestamp, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("period", "start"),
    [
        ("hour", (2023, 1, 1, 23)),
        ("week", (2022, 12, 26)),
        ("month", (2023, 1, 1)),
        ("quarter", (2023, 1, 1)),
    ],
)
def test_period_start_truncates_timestamp(evaluate, period, start):
    sunday_night = dt.datetime(2023, 1, 1, 23, 59, 59, 999_999)
    assert evaluate(
        lambda x: times.period_start(x, period), [sunday_night], "timestamp_ntz"
    ) == [dt.datetime(*start)]


def test_days_since_counts_elapsed_days_not_date_boundaries(evaluate):
    start = lit("2024-01-01 23:00:00").cast("timestamp_ntz")
    end_times = [dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 2, 23)]
    assert evaluate(
        lambda x: times.days_since(start, x), end_times, "timestamp_ntz"
    ) == [0, 1]


def test_nulls_propagate(evaluate):
    assert evaluate(
        lambda x: features.clip(x, low=0.0), [-1.0, 2.0, None], "double"
    ) == [0.0, 2.0, None]
    assert evaluate(lambda x: features.map_values(x, {"Y": 1}), ["Y", "y", None]) == [
        1,
        None,
        None,
    ]
    assert evaluate(
        lambda x: equal_width_bin(x, 0.0, 10.0, 5), [0.0, 2.0, 10.0, None], "double"
    ) == [0, 1, 4, None]


def test_numbers_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -1e-300, 5e300, math.inf, None]
    assert list(spark.range(1).selectExpr(*map(sql_number, values)).first()) == values


def test_melt_handles_special_column_names(table):
    df = table(
        [(-0.0, math.nan, True)], "`a.b` double, `it's, ``x``` double, value boolean"
    )
    melted_df = restore_variable_names(melt_text(df, df.columns), df.columns)
    assert dict(melted_df.collect()) == {
        "a.b": "0.0",
        "it's, `x`": None,
        "value": "true",
    }
