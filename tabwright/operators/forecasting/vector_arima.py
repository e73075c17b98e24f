"""Vector ARIMA: each variable is regressed on the lagged values and lagged errors of all variables.

As in the univariate case, a long autoregression estimates the errors and a second regression fits each order (Hannan
and Kavalieris 1984). Without moving-average terms, the second stage is ordinary least squares. If variables are
collinear, the minimum-norm solution is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np

from tabwright.operators.forecasting.arima import Arima
from tabwright.operators.forecasting.arima_model import (
    MAX_ROOT,
    Order,
    arima_system,
    side_by_side,
)
from tabwright.operators.forecasting.innovations import (
    MovingAverageForecaster,
    differenced,
    error_transition,
)
from tabwright.operators.forecasting.study import least_squares
from tabwright.operators.forecasting.systems import LinearSystem
from tabwright.operators.series.blocks import (
    Block,
    Blocks,
    Lesson,
    Summary,
    lagged,
    triangular_factor,
    with_constant,
)
from tabwright.operators.series.frame import Series
from tabwright.operators.series.transforms import DAILY_SEASON

_LONG_AR_ORDER = 16


@dataclass(frozen=True)
class VectorArimaModel:
    """Coefficients of a fitted vector ARIMA model.

    ``ar`` and ``ma`` are indexed by (lag - 1, target variable, predictor). Both use the positive sign convention.
    """

    d: int
    intercept: np.ndarray
    ar: np.ndarray
    ma: np.ndarray

    @property
    def lags(self) -> int:
        return self.d + len(self.ar)

    @property
    def memory(self) -> int:
        return len(self.ma)

    def errors(self, values: np.ndarray, initial_errors: np.ndarray) -> np.ndarray:
        """Solve the error recursion for all rows with a vectorised prefix scan (strides 1, 2, 4, ...)."""
        p = len(self.ar)
        n_vars = len(self.intercept)
        differences = np.diff(values, self.d, axis=0)
        ar_predictions = (
            self.intercept
            + lagged(differences, range(1, p + 1), slice(p, None))
            @ side_by_side(self.ar).T
        )
        residuals = differences[p:] - ar_predictions
        if not (self.memory and len(residuals)):
            return np.vstack([initial_errors, residuals])
        states = np.vstack(
            [
                initial_errors.ravel(),
                np.pad(residuals, [(0, 0), (initial_errors.size - n_vars, 0)]),
            ]
        )
        transition = error_transition(self.error_weights())
        stride = 1
        while stride < len(states) and not np.abs(transition).max() < 1e-17:
            states[stride:] += states[:-stride] @ transition.T
            transition = transition @ transition
            stride = 2 * stride
        return np.vstack([initial_errors, states[1:, -n_vars:]])

    def error_weights(self) -> np.ndarray:
        return side_by_side(self.ma[::-1])

    def system(self, values: np.ndarray, errors: np.ndarray) -> LinearSystem:
        return arima_system(self.d, self.intercept, self.ar, self.ma, values, errors)


@dataclass(frozen=True)
class VectorArima(MovingAverageForecaster):
    """Forecaster that fits one model per order to each series with at least ``min_train`` training rows.

    Models are scored on the first variable, and only those with d = 0 have an intercept. ``listed`` optionally
    reorders the variables in the reported coefficients.
    """

    orders: Sequence[Order] = tuple(Arima.grid().orders)
    min_train: int = 2 * DAILY_SEASON
    listed: Sequence[int] | None = None

    schema = "p int, d int, q int, intercept array<double>, ar array<double>, ma array<double>"

    def fit(self, series: Series) -> Blocks:
        eligible_series = series.where(
            f"n_train >= {max(self.min_train, sum(self._widest) + 1)}"
        )
        n_vars = len(series.values)
        return self.learn(
            Blocks.of(eligible_series, self._most_long_lags + sum(self._widest) + 1),
            n_vars,
            Lesson("long_fits", self._measure_long, partial(self._solve_long, n_vars)),
            Lesson("models", self._measure_orders, partial(self._solve_orders, n_vars)),
        )

    def describe(self, block: Block) -> Mapping[int, Mapping[str, Any]]:
        params = {}
        var_indices = list(self.listed or range(block.values.shape[1]))
        for setting_no, order in enumerate(self.orders):
            model = self.model(block, setting_no)
            ar, ma = (
                weights[:, var_indices][:, :, var_indices].ravel()
                for weights in (model.ar, model.ma)
            )
            params[setting_no] = dict(
                zip("pdq", order), intercept=model.intercept[var_indices], ar=ar, ma=ma
            )
        return params

    def model(self, block: Block, setting_no: int) -> VectorArimaModel:
        coefficients = block.fact("models").reshape(
            len(self.orders), -1, block.values.shape[1]
        )
        return self._unpacked(coefficients[setting_no], self.orders[setting_no])

    def _unpacked(self, coefficients: np.ndarray, order: Order) -> VectorArimaModel:
        """Return a model backed by views into ``coefficients``.

        ``coefficients`` has one column per variable and uses the layout of the highest-order regression.
        """
        n_vars = coefficients.shape[1]
        ar, ma = np.split(
            coefficients[1:].reshape(-1, n_vars, n_vars).transpose(0, 2, 1),
            [self._widest.p],
        )
        return VectorArimaModel(order.d, coefficients[0], ar[: order.p], ma[: order.q])

    @property
    def _longest_memory(self) -> int:
        return max(self._widest.q, 1)

    @property
    def _most_long_lags(self) -> int:
        return max(_LONG_AR_ORDER, 2 * (self._widest.p + self._widest.q))

    def _long_rows(self, block: Block, d: int) -> np.ndarray:
        """Build the long autoregression's matrix of constant, lag and target columns. Short series use fewer lags."""
        n_lags = min(self._most_long_lags, block.n_train // (4 * block.values.shape[1]))
        return with_constant(
            lagged(differenced(block.train, d), [*range(1, n_lags + 1), 0])
        )

    def _measure_long(self, block: Block) -> Summary:
        factors = [
            triangular_factor(self._long_rows(block, d)[block.own_train])
            for d in self._differences
        ]
        return Summary(np.array(factors))

    def _solve_long(self, n_vars: int, summary: Summary, n_train: int) -> np.ndarray:
        return np.ravel(
            [
                least_squares(factor[:, :-n_vars], factor[:, -n_vars:])
                for factor in summary.factors
            ]
        )

    def _measure_orders(self, block: Block) -> Summary:
        """Compute each order's triangular factor over all rows where its lags are available.

        Orders with the same d share the expensive factorisation.
        """
        n_vars, reduced = block.values.shape[1], {}
        for d, long_fit in zip(
            self._differences,
            block.fact("long_fits").reshape(len(self._differences), -1, n_vars),
        ):
            inputs, values = np.split(self._long_rows(block, d), [-n_vars], axis=1)
            lagged_values = lagged(values, range(1, self._widest.p + 1))
            lagged_errors = lagged(
                values - inputs @ long_fit, range(1, self._widest.q + 1)
            )
            rows = with_constant(np.hstack([lagged_values, lagged_errors, values]))[
                block.own_train
            ]
            reduced[d] = np.vstack(
                [triangular_factor(rows), rows[~np.isfinite(rows).all(axis=1)]]
            )
        column_masks = (
            (order.d, np.append(self._inputs(order, n_vars), [True] * n_vars))
            for order in self.orders
        )
        return Summary(
            np.array(
                [
                    triangular_factor(np.where(mask, reduced[d], 0.0))
                    for d, mask in column_masks
                ]
            )
        )

    def _inputs(self, order: Order, n_vars: int) -> np.ndarray:
        lag_mask = np.append(
            np.arange(self._widest.p) < order.p, np.arange(self._widest.q) < order.q
        )
        return np.append(order.d == 0, lag_mask.repeat(n_vars))

    def _solve_orders(self, n_vars: int, summary: Summary, n_train: int) -> np.ndarray:
        fits = np.zeros((len(self.orders), summary.factors.shape[1] - n_vars, n_vars))
        for order, factor, coefficients in zip(self.orders, summary.factors, fits):
            input_mask = self._inputs(order, n_vars)
            coefficients[input_mask] = least_squares(
                factor[:, :-n_vars][:, input_mask], factor[:, -n_vars:]
            )
            if order.q and np.isfinite(coefficients).all():
                # Regressing on estimated errors can yield a non-invertible or explosive model.
                model = self._unpacked(coefficients, order)
                model.ma[:] = -_stabilise_weights(-model.ma)
                stable_ar = _stabilise_weights(model.ar)
                if order.d == 0 and factor[0, 0]:
                    model.intercept[:] += (model.ar - stable_ar).sum(axis=0) @ (
                        factor[0, -n_vars:] / factor[0, 0]
                    )
                model.ar[:] = stable_ar
        return fits.ravel()


def _stabilise_weights(weights: np.ndarray) -> np.ndarray:
    """Shrink the lag weights, if needed, so the recursion's largest root is reflected inside the unit circle."""
    radius = (
        np.abs(np.linalg.eigvals(error_transition(-side_by_side(weights[::-1])))).max()
        if len(weights)
        else 0.0
    )
    if radius <= MAX_ROOT:
        return weights
    return (
        weights
        * (min(1 / radius, MAX_ROOT) / radius)
        ** np.arange(1, len(weights) + 1)[:, None, None]
    )
