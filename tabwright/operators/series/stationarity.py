"""Augmented Dickey-Fuller (ADF) test with a constant (Said and Dickey 1984), run on all series in parallel."""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame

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

MIN_VALUES = 10

# MacKinnon (1994): the normal quantile of the p-value as a polynomial in the statistic, lowest power
# first, below and above the switch point. Outside the supported range, the p-value is 0 or 1.
_QUANTILE_BELOW = (2.1659, 1.4412, 0.038269)
_QUANTILE_ABOVE = (1.7339, 0.93202, -0.12745, -0.010368)
_LOWEST, _SWITCH, _HIGHEST = -18.83, -1.61, 2.74
# MacKinnon (2010): critical values as polynomials in 1 / n_rows.
CRITICAL_VALUES = {
    "critical_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10pct": (-2.56677, -1.5384, -2.809),
}
_RESULT_COLUMNS = ("used_lag", "statistic", "p_value", *CRITICAL_VALUES)
_TOLERANCE = 1e-10


def dickey_fuller(series: Series, significance_level: float = 0.05) -> DataFrame:
    """Run the ADF test on each full series.

    Returns ``used_lag`` (selected by AIC), ``statistic``, ``p_value``, the critical values and ``stationary``.
    All are null if the series is too short, or if any candidate regression is singular or a perfect fit.
    """
    blocks = Blocks.of(series.split(1), lambda max_length: _max_lag(max_length) + 1)
    results_df = blocks.learn(Lesson("test", _summarise_block, _solve_adf)).rows.where(
        "block = 0"
    )
    result_exprs = [
        f"nanvl(test[{index}], NULL) AS {name}"
        for index, name in enumerate(_RESULT_COLUMNS)
    ]
    return results_df.selectExpr(*series.keys, "n", *result_exprs).selectExpr(
        *series.keys,
        "n",
        "int(used_lag) AS used_lag",
        *_RESULT_COLUMNS[1:3],
        f"p_value <= {significance_level} AS stationary",
        *CRITICAL_VALUES,
    )


def p_value(statistic: float) -> float:
    """Return the asymptotic p-value of an ADF statistic under the unit-root null hypothesis."""
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > 0)
    quantile = polyval(
        statistic, _QUANTILE_BELOW if statistic <= _SWITCH else _QUANTILE_ABOVE
    )
    return 0.5 * math.erfc(-quantile / math.sqrt(2))


def _max_lag(n: int) -> int:
    return max(min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2), 0)


def _regression_rows(values: np.ndarray, n_lags: int, rows: slice) -> np.ndarray:
    """Build the regression matrix: constant, lagged level, lagged differences, then the response (first difference)."""
    differences = np.diff(values, prepend=np.nan)
    return with_constant(
        np.hstack(
            [
                lagged(values, [1], rows),
                lagged(differences, [*range(1, n_lags + 1), 0], rows),
            ]
        )
    )


def _summarise_block(block: Block) -> Summary:
    """Compute the block's triangular factor for the maximum-lag regression.

    The first block also returns the initial values, which regressions with fewer lags can use.
    """
    values = block.train[:, 0]
    max_lag = _max_lag(block.n)
    factor = triangular_factor(_regression_rows(values, max_lag, block.own_train))
    return Summary(factor[None], values[: max_lag + 1 if block.number == 0 else 0])


def _solve_adf(summary: Summary, n: int) -> np.ndarray:
    factor, max_lag = summary.factors[0], _max_lag(n)
    # Up to sign, each diagonal entry is its column's residual norm after regressing on the preceding columns.
    if (
        n < MIN_VALUES
        or not (
            np.abs(factor.diagonal()) > _TOLERANCE * np.linalg.norm(factor, axis=0)
        ).all()
    ):
        return np.full(len(_RESULT_COLUMNS), np.nan)
    rss = np.cumsum(factor[::-1, -1] ** 2)[::-1][2:]
    used_lag = int(
        np.argmin((n - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1))
    )
    rows = np.vstack(
        [
            factor[:, [*range(used_lag + 2), -1]],
            _regression_rows(summary.sums, used_lag, slice(None)),
        ]
    )
    # With the lagged level as the last regressor, its t-statistic follows from the factor's bottom-right 2x2 block.
    corner = triangular_factor(rows[:, [0, *range(2, used_lag + 2), 1, -1]])[-2:, -2:]
    n_rows = n - 1 - used_lag
    statistic = (
        np.sign(corner[0, 0])
        * corner[0, 1]
        / abs(corner[1, 1])
        * math.sqrt(n_rows - used_lag - 2)
    )
    critical_values = [
        polyval(1 / n_rows, polynomial) for polynomial in CRITICAL_VALUES.values()
    ]
    return np.array([used_lag, statistic, p_value(statistic), *critical_values])
