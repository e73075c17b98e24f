"""Tests for forecasters against reference recurrences, on known processes and on series partitioned into blocks."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from tabwright.operators.series.frame import Series
from tabwright.operators.series.stationarity import dickey_fuller, p_value
from tests.brute_force import split
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def processes(spark):
    """Return an ARMA(1, 1) process, a random walk, a noisy seasonal series with period 12 and a short series."""
    noise = np.random.default_rng(5).normal(size=3000)
    arma = np.zeros(3000)
    for t in range(1, 3000):
        arma[t] = 0.7 * arma[t - 1] + noise[t] + 0.4 * noise[t - 1]
    values_by_key = {
        "arma": arma + 10,
        "walk": noise.cumsum(),
        "cycle": np.arange(3000) % 12 + noise,
        "short": noise[:150],
    }
    timestamps = pd.date_range("2024-01-01", periods=3000, freq="15min").astype(str)
    pdfs = [
        pd.DataFrame({"key": key, "ts": timestamps[: len(x)], "x": x, "y": x[::-1]})
        for key, x in values_by_key.items()
    ]
    df = spark.createDataFrame(pd.concat(pdfs)).withColumn(
        "ts", col("ts").cast("timestamp_ntz")
    )
    return Series.of(df, ["key"], ["x", "y"]).split().materialized()


def test_dickey_fuller_flags_only_random_walk_as_non_stationary(processes):
    baseline = dickey_fuller(processes).toArrow()
    assert_same_table(
        dickey_fuller(replace(processes, block_rows=200)).toArrow(), baseline
    )
    assert baseline.to_pandas().query("not stationary").key.tolist() == ["walk"]
    assert [p_value(critical) for critical in (-3.43, -2.86, -2.57)] == pytest.approx(
        [0.01, 0.05, 0.1], abs=0.002
    )
