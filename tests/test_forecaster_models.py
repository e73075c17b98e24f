"""Tests for multivariate ARIMA and saved forecasters and window models against reference loops on synthetic data."""

import json
import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabwright.operators.forecasting.inference import (
    load_network,
    save_network,
    score_with_saved_model,
)
from tabwright.operators.series.frame import Series
from tests.brute_force import split

AR = np.array([[0.6, 0.2], [-0.3, 0.5]])
MA = np.array([[0.4, -0.3], [0.25, 0.2]])


def reference_arima_forecast(values, horizon, d, intercept, ar, ma):
    """Recursively forecast the differenced series from zero initial residuals, then invert the differencing."""
    n_vars = values.shape[1]
    ar, ma, diffs = (
        np.reshape(ar, (-1, n_vars, n_vars)),
        np.reshape(ma, (-1, n_vars, n_vars)),
        list(np.diff(values, d, 0)),
    )
    residuals = [np.zeros(n_vars)] * len(ma)
    n = len(diffs)
    for t in range(len(ar), n + horizon):
        predicted = intercept + sum(
            weights @ diffs[t - lag] for lag, weights in enumerate(ar, 1)
        )
        predicted = predicted + sum(
            weights @ residuals[-lag] for lag, weights in enumerate(ma, 1)
        )
        diffs += [predicted] * (t >= n)
        residuals.append(diffs[t] - predicted)
    forecast = np.array(diffs[n:])
    for diff_order in reversed(range(d)):
        forecast = np.diff(values, diff_order, 0)[-1] + forecast.cumsum(axis=0)
    return forecast[:, 0]


@pytest.fixture(scope="module")
def planted():
    noise = np.random.default_rng(9).normal(size=(6_000, 2))
    values = np.zeros((6_000, 2))
    for t in range(1, len(values)):
        values[t] = [1.0, -2.0] + AR @ values[t - 1] + noise[t] + MA @ noise[t - 1]
    return values


@pytest.fixture(scope="module")
def series(spark, planted):
    timestamps = pd.date_range("2024-01-01", periods=len(planted), freq="15min").astype(
        str
    )
    df = spark.createDataFrame(
        pd.DataFrame(planted, columns=["x", "y"]).assign(key=1, ts=timestamps)
    )
    return Series.of(df, ["key"], ["x", "y"]).split().materialized()


def test_saved_model_loads_once_per_worker_and_matches_reference(
    spark, series, planted, tmp_path
):
    def load_and_log_pid(path):
        with open(tmp_path / "loads", "a") as log:
            print(os.getpid(), file=log)
        return load_network(path)

    hidden_weights, biases, output_weights = (
        np.random.default_rng(1).normal(size=shape) for shape in ((7, 2, 3), 3, (3, 1))
    )
    save_network(
        spark,
        f"{tmp_path}/model.npz",
        [(hidden_weights, biases), (output_weights, [5])],
    )
    scored_df = score_with_saved_model(
        replace(series, block_rows=500),
        f"{tmp_path}/model.npz",
        7,
        load_and_log_pid,
        batch_size=64,
    )
    expected = [
        np.tanh(np.einsum("ij,ijk", planted[t - 7 : t], hidden_weights) + biases)
        @ output_weights
        + 5
        for t in range(7, 6_000)
    ]
    np.testing.assert_allclose(
        scored_df.toPandas().sort_values("ts").prediction, np.ravel(expected)
    )
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids))
