"""Time series operators return the same rows regardless of how a series is partitioned into blocks."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tabwright.operators.series import calendar, transforms
from tabwright.operators.series.frame import Series
from tabwright.plans.datasets import traffic_series
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def traffic(spark, folders):
    return traffic_series(spark, folders["odd"]).split().materialized()


@pytest.fixture(scope="module")
def cut_traffic(spark, folders):
    readings_df = spark.read.parquet(f"{folders['odd']}/counter_readings.parquet")
    return Series.of(
        readings_df, ["counter_id"], ["total"], version="reading_id", block_rows=37
    ).split()


@pytest.fixture
def series_of(table):
    def make_series(values, train_fraction, minutes=15):
        rows = [
            (1, dt.datetime(2024, 1, 1) + step * dt.timedelta(minutes=minutes), x)
            for step, x in enumerate(values)
        ]
        return Series.of(
            table(rows, "key int, ts timestamp_ntz, x double"), ["key"], ["x"]
        ).split(train_fraction)

    return make_series


def collect_tagged_values(series: Series) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(series.tagged().select("row_index", "set_tag", "x").collect())
    ]


def test_series_rows_match_when_long_series_lookup_is_too_large_to_broadcast(
    spark, folders, traffic, monkeypatch
):
    monkeypatch.setattr("tabwright.operators.joins._ROW_OVERHEAD_BYTES", 10**9)
    readings_df = spark.read.parquet(f"{folders['odd']}/counter_readings.parquet")
    series = Series.of(
        readings_df, ["counter_id"], ["total"], version="reading_id", block_rows=37
    ).split()
    assert_same_table(series.rows.toArrow(), traffic.rows.toArrow())


def test_window_partitions_are_bounded_by_block_size_plus_overlap(cut_traffic):
    block_sizes_df = (
        cut_traffic.overlapping_blocks(5, 2).groupBy("counter_id", "block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] == 37 + 5 + 2


def test_resample_mean_is_null_for_empty_bucket(series_of):
    hourly = calendar.resample(
        series_of([1, 2], 1, minutes=130).rows, ["key"], ["x"], ["hour"], how="mean"
    )
    assert [value for _, value in collect_tagged_values(hourly)] == [1, None, 2]


def test_standardisation_is_invertible(series_of):
    series = series_of([1, 3, 8], 0.7)
    scalers = transforms.fit_scalers(series)
    scaled = transforms.standardise(series, scalers)
    restored = scaled.beside(scalers).with_columns(
        {"x": transforms.unstandardised(col("x"), "x")}
    )
    assert [value for _, value in collect_tagged_values(scaled)] == [-1, 1, 6]
    assert collect_tagged_values(restored) == collect_tagged_values(series)
