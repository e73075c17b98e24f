"""Brute-force, single-machine reference implementations of computations that SQL cannot express."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

NORMS = {"manhattan": 1, "euclidean": 2, "chebyshev": np.inf}


class TrainTestData(NamedTuple):
    """Train and test features and labels, indexed and sorted by case ID."""

    train: pd.DataFrame
    train_labels: pd.Series
    test: pd.DataFrame
    test_labels: pd.Series

    @classmethod
    def of(cls, df: pd.DataFrame) -> TrainTestData:
        df = df.set_index("case_id").sort_index()
        train, test = (
            df[df.set_tag == tag].drop(columns="set_tag") for tag in ("Train", "Test")
        )
        return cls(
            train.iloc[:, 1:], train.iloc[:, 0], test.iloc[:, 1:], test.iloc[:, 0]
        )

    def scaled(self, method: str) -> TrainTestData:
        if method == "keep":
            return self
        data_range = self.train.max() - self.train.min()
        offset, scale = (
            (self.train.min(), data_range)
            if method == "minmax"
            else (self.train.mean(), self.train.std(ddof=0))
        )
        scale = scale.where(data_range > 0, 1.0)
        return self._replace(
            train=(self.train - offset) / scale, test=(self.test - offset) / scale
        )

    def without(self, columns) -> TrainTestData:
        return self._replace(
            train=self.train.drop(columns=columns), test=self.test.drop(columns=columns)
        )


def nearest(
    queries, candidates, k: int, metric: str = "euclidean", skip_self: bool = False
):
    """Return the indices and distances of each query's k nearest neighbours. ``candidates`` must be sorted by ID."""
    distances = np.linalg.norm(
        np.asarray(queries)[:, None] - np.asarray(candidates), NORMS[metric], axis=2
    )
    if skip_self:
        np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances.round(9), axis=1, kind="stable")[
        :, : min(k, len(candidates) - skip_self)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def predict_knn(data: TrainTestData, k: int, metric: str = "euclidean") -> np.ndarray:
    return (
        data.train_labels.to_numpy()[nearest(data.test, data.train, k, metric)[0]].mean(
            axis=1
        )
        > 0.5
    )


def predict_bayes(
    data: TrainTestData,
    features: pd.DataFrame,
    variant: str,
    smoothing: float | None = None,
) -> np.ndarray:
    joint_log_probs = []
    for label in (0, 1):
        class_df = data.train[data.train_labels == label]
        if variant == "gaussian":
            variance = (
                class_df.var(ddof=0)
                + (smoothing or 1e-9) * data.train.var(ddof=0).max()
            )
            log_probs = -0.5 * (
                np.log(variance) + (features - class_df.mean()) ** 2 / variance
            )
        elif variant == "multinomial":
            counts = class_df.clip(lower=0).sum() + 1
            log_probs = features.clip(lower=0) * np.log(counts / counts.sum())
        else:
            n_positive = (class_df > 0).sum()
            alpha = smoothing or 1.0
            log_probs = np.log(
                (np.where(features > 0, n_positive, len(class_df) - n_positive) + alpha)
                / (len(class_df) + 2 * alpha)
            )
        joint_log_probs.append(
            np.log(len(class_df)) + np.asarray(log_probs).sum(axis=1)
        )
    return joint_log_probs[1] > joint_log_probs[0]


def confusion(y_true, y_pred) -> tuple[int, int, int, int]:
    """Return the confusion matrix counts as ``(tp, fp, fn, tn)``."""
    y_true, y_pred = np.asarray(y_true) == 1, np.asarray(y_pred) == 1
    return tuple(
        int(mask.sum())
        for mask in (
            y_true & y_pred,
            ~y_true & y_pred,
            y_true & ~y_pred,
            ~y_true & ~y_pred,
        )
    )


def balanced_accuracy(tp, fp, fn, tn) -> float:
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def probe_scores(data: TrainTestData) -> list[float]:
    predictions = (predict_bayes(data, data.test, "gaussian"), predict_knn(data, 5))
    return [
        balanced_accuracy(*confusion(data.test_labels, y_pred))
        for y_pred in predictions
    ]


def series_by_counter(
    readings: pd.DataFrame, value_cols=("total",)
) -> dict[int, pd.DataFrame]:
    latest_df = readings.sort_values("reading_id").drop_duplicates(
        ["counter_id", "ts"], keep="last"
    )
    complete_df = (
        latest_df.dropna(subset=list(value_cols)).sort_values("ts").set_index("ts")
    )
    return {
        counter: group[list(value_cols)].astype(float)
        for counter, group in complete_df.groupby("counter_id")
    }


def split(series):
    return series[: len(series) * 9 // 10], series[len(series) * 9 // 10 :]


def r2(actual: np.ndarray, forecast: np.ndarray) -> float:
    return (
        1 - np.mean((actual - forecast) ** 2) / np.var(actual)
        if np.ptp(actual)
        else np.nan
    )


def dickey_fuller(y: np.ndarray) -> tuple[int, float] | None:
    n, differences = len(y), np.diff(y)
    max_lag = min(int(np.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)

    def fit_ols(lags: int, start: int):
        design = np.array(
            [[1, y[t], *differences[t - lags : t]] for t in range(start, n - 1)]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design, differences[start:])
        sse = ((differences[start:] - design @ coefficients) ** 2).sum()
        return design, coefficients, sse if rank == lags + 2 and sse > 1e-12 else None

    sse_by_lag = (
        [fit_ols(lags, max_lag)[2] for lags in range(max_lag + 1)]
        if n >= 10
        else [None]
    )
    if None in sse_by_lag:
        return None
    best_lag = int(
        np.argmin(
            [
                (n - 1 - max_lag) * np.log(value) + 2 * lags
                for lags, value in enumerate(sse_by_lag)
            ]
        )
    )
    design, coefficients, best_sse = fit_ols(best_lag, best_lag)
    return best_lag, coefficients[1] / np.sqrt(
        best_sse / (len(design) - best_lag - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )


def smoothing(
    train: np.ndarray, steps: int, alpha, beta, gamma, season_length: int | None
):
    """Return the one-step SSE and forecast of additive Holt-Winters. The smoothing parameters may be arrays."""
    level = train[:season_length].mean() if season_length else train[0]
    seasonals = list(train[:season_length] - level) if season_length else [0.0]
    trend = sse = 0.0
    for value in train:
        seasonal = seasonals.pop(0)
        expected = level + trend
        sse = sse + (value - expected - seasonal) ** 2
        previous_level, level = (
            level,
            alpha * (value - seasonal) + (1 - alpha) * expected,
        )
        trend = beta * (level - previous_level) + (1 - beta) * trend
        seasonals.append(gamma * (value - expected) + (1 - gamma) * seasonal)
    return sse, np.array(
        [
            level + (step + 1) * trend + seasonals[step % len(seasonals)]
            for step in range(steps)
        ]
    )


def arima_forecast(
    train: np.ndarray, steps: int, d: int, ar, ma, mean: float
) -> np.ndarray:
    values = list(np.diff(train, d) - mean)
    errors = [0.0] * max(len(ar), len(ma))

    def predict(t: int) -> float:
        return sum(a * values[t - i] for i, a in enumerate(ar, 1)) + sum(
            m * errors[-i] for i, m in enumerate(ma, 1)
        )

    for t in range(len(ar), len(values)):
        errors.append(values[t] - predict(t))
    for _ in range(steps):
        values.append(predict(len(values)))
        errors.append(0.0)
    forecast = np.array(values[-steps:]) + mean
    for diff_order in reversed(range(d)):
        forecast = np.diff(train, diff_order)[-1] + forecast.cumsum()
    return forecast


def var_forecast(train: np.ndarray, steps: int, p: int) -> np.ndarray:
    design = np.array([[1, *train[t - p : t].ravel()] for t in range(p, len(train))])
    coefficients = np.linalg.lstsq(design, train[p:])[0]
    history = list(train)
    for _ in range(steps):
        history.append(np.append(1, history[-p:]) @ coefficients)
    return np.array(history[-steps:])[:, 0]


def apply_step(
    train: pd.Series, test: pd.Series, option: str
) -> tuple[pd.Series, pd.Series]:
    if option in ("hour", "day"):
        return tuple(
            part.resample({"hour": "h", "day": "D"}[option]).sum()
            for part in (train, test)
        )
    if option.startswith("diff"):
        return tuple(
            (x.diff().diff() if option == "diff2" else x.diff(int(option[4:]))).dropna()
            for x in (train, test)
        )
    if option.startswith("mean"):
        means = pd.concat([train, test]).rolling(int(option[4:])).mean()
        return means[: len(train)].dropna(), means[len(train) :].dropna()
    return train, test


def simple_forecast_error(train: pd.Series, test: pd.Series) -> float:
    linear_forecast = np.polyval(
        np.polyfit(range(len(train)), train, 1), np.arange(len(test)) + len(train)
    )
    return float(
        ((test - train.iloc[-1]).abs().mean() + (test - linear_forecast).abs().mean())
        / 2
    )
