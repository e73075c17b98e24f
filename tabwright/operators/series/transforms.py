"""Scaling, resampling, differencing, smoothing and windowing of time series. Offsets are in rows, not time.

Resampling, differencing and smoothing each accept multiple options. If the option column is not yet a series
key, every option is applied to every series. Otherwise, each series uses the option given by its key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    make_dt_interval,
    rint,
    stddev_pop,
    transform,
    when,
)

from tabwright.functions.features import map_values
from tabwright.functions.times import SECONDS_PER_UNIT
from tabwright.operators.joins import union_all
from tabwright.operators.sampling import TAG
from tabwright.operators.series.calendar import aggregate_time_buckets
from tabwright.operators.series.frame import IS_TRAIN, INDEX_IN_SET, Series

ORIGINAL = "original"
DAILY_SEASON = 96
# Maps each differencing code to its (order, lag).
DIFFERENCES = {0: (0, 1), 1: (1, 1), 2: (2, 1), DAILY_SEASON: (1, DAILY_SEASON)}


def fit_scalers(series: Series) -> DataFrame:
    """Compute each series' training mean and population standard deviation as ``<value>_mean`` and ``<value>_std``."""
    aggregations = {}
    for name in series.values:
        train_value = when(expr(IS_TRAIN), col(name))
        aggregations |= {
            f"{name}_mean": avg(train_value),
            f"{name}_std": stddev_pop(train_value),
        }
    return series.summarise(aggregations)


def standardised(name: str) -> Column:
    """Return a column's z-score using the joined :func:`fit_scalers` columns; zero standard deviation counts as 1."""
    return (col(name) - col(f"{name}_mean")) / _scale_divisor(name)


def unstandardised(scaled: Column, name: str) -> Column:
    """Invert :func:`standardised` to restore the original scale."""
    return scaled * _scale_divisor(name) + col(f"{name}_mean")


def _scale_divisor(name: str) -> Column:
    return when(col(f"{name}_std") == 0, 1.0).otherwise(col(f"{name}_std"))


def standardise(series: Series, scalers_df: DataFrame) -> Series:
    """Standardise all value columns using the statistics from :func:`fit_scalers`."""
    scaled = series.beside(scalers_df).with_columns(
        {name: standardised(name) for name in series.values}
    )
    return replace(series, rows=scaled.rows.select(*series.rows.columns))


def differenced(
    value_col: str, window: WindowSpec, order: int = 1, lag: int = 1
) -> Column:
    """Difference a column ``order`` times at ``lag``; the first ``order * lag`` rows of each split are null."""
    result = col(value_col)
    for k in range(1, order + 1):
        result += (
            (-1) ** k * math.comb(order, k) * F.lag(value_col, k * lag).over(window)
        )
    return when(expr(INDEX_IN_SET) >= order * lag, result)


def trailing_mean(
    value_col: str, window: WindowSpec, size: int, across_sets: bool = False
) -> Column:
    """Return the moving average of the last ``size`` values, or null until the window is full.

    If ``across_sets`` is true, the windows of test rows can include training rows.
    """
    n_available = expr("row_index" if across_sets else INDEX_IN_SET) + 1
    # Spark recomputes a sliding frame for every row; cumulative sums cost the same for any window size. Sum the
    # integer and fractional parts separately so that a very large value does not cause precision loss in later means.
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    integer_part = rint(value_col)
    cumsums = [
        F.sum(part).over(cumulative_window)
        for part in (integer_part, col(value_col) - integer_part)
    ]
    integer_sum, fractional_sum = (
        cumsum - F.lag(cumsum, size, 0.0).over(window) for cumsum in cumsums
    )
    return when(n_available >= size, (integer_sum + fractional_sum) / size)


def resample_by_grain(series: Series, grains: Sequence[str]) -> Series:
    """Sum each split into the time buckets given by the ``grain`` key; ``original`` leaves a series unchanged."""
    if unknown := set(grains) - {ORIGINAL, *SECONDS_PER_UNIT}:
        raise ValueError(f"Unknown grains {sorted(unknown)}.")
    series = _explode_options(series, "grain", grains)
    columns = [*series.keys, "ts", *series.values, "row_index", "n", "n_train"]
    dfs = []
    if ORIGINAL in grains:
        dfs.append(series.rows.where(col("grain") == ORIGINAL))
    if set(grains) != {ORIGINAL}:
        to_resample_df = series.rows.where(col("grain") != ORIGINAL)
        dfs.append(
            aggregate_time_buckets(
                to_resample_df, series.keys, series.values, ~expr(IS_TRAIN)
            ).rows
        )
    # Filling empty buckets can increase the row count of a sparse series.
    volume = series.volume if set(grains) == {ORIGINAL} else None
    return replace(
        series, rows=union_all([df.select(*columns) for df in dfs]), volume=volume
    )


def difference(series: Series, codes: Sequence[int]) -> Series:
    """Difference each split according to the ``difference`` key (see ``DIFFERENCES``) and drop its warm-up rows."""
    if unknown := set(codes) - set(DIFFERENCES):
        raise ValueError(
            f"A difference must be one of {list(DIFFERENCES)}, not {sorted(unknown)}."
        )
    warmup_rows = {code: math.prod(DIFFERENCES[code]) for code in codes}
    transformed = _windowed_options(
        series,
        "difference",
        warmup_rows,
        lambda name, window, code: differenced(name, window, *DIFFERENCES[code]),
    )
    n_train = "greatest(n_train - _lost, 0)"
    return _renumber_rows(
        transformed.where(f"{INDEX_IN_SET} >= _lost"),
        row_index=f"{INDEX_IN_SET} - _lost + IF({IS_TRAIN}, 0, {n_train})",
        n=f"{n_train} + greatest(n - n_train - _lost, 0)",
        n_train=n_train,
    )


def smooth(series: Series, sizes: Sequence[int]) -> Series:
    """Apply a trailing moving average whose size is given by the ``window`` key.

    The windows of test rows can include training rows. A size of 0 or 1 leaves the values unchanged.
    """
    if any(size < 0 for size in sizes):
        raise ValueError("A smoothing window cannot be negative.")

    def moving_average(name: str, window: WindowSpec, size: int) -> Column:
        return (
            trailing_mean(name, window, size, across_sets=True)
            if size > 1
            else col(name)
        )

    transformed = _windowed_options(
        series, "window", {size: max(size - 1, 0) for size in sizes}, moving_average
    )
    return _renumber_rows(
        transformed.where("row_index >= _lost"),
        row_index="row_index - _lost",
        n="n - _lost",
        n_train="greatest(n_train - _lost, 0)",
    )


def _explode_options(series: Series, key: str, options: Sequence) -> Series:
    if key in series.keys:
        return series
    return replace(
        series,
        rows=series.rows.withColumn(key, explode(lit(list(options)))),
        keys=(*series.keys, key),
    )


def _windowed_options(
    series: Series,
    key: str,
    warmup_rows: dict[int, int],
    build_expr: Callable[[str, WindowSpec, int], Column],
) -> Series:
    """Compute all options in one window pass before exploding; ``_lost`` is each option's warm-up row count."""

    def build_option_arrays(window: WindowSpec) -> dict[str, Column]:
        return {
            name: array(*[build_expr(name, window, option) for option in warmup_rows])
            for name in series.values
        }

    exploded = _explode_options(
        series.with_window(build_option_arrays, max(warmup_rows.values())),
        key,
        list(warmup_rows),
    )
    option_index = map_values(
        col(key), {option: index for index, option in enumerate(warmup_rows)}
    )
    return exploded.with_columns(
        {name: get(name, option_index) for name in series.values}
        | {"_lost": map_values(col(key), warmup_rows)}
    )


def _renumber_rows(series: Series, **expressions: str) -> Series:
    df = series.rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
    return replace(series, rows=df.drop("_lost"))


def with_future_rows(series: Series, horizon: int, step_seconds: int) -> Series:
    """Mark all rows as training data and append ``horizon`` forward-filled test rows to each series."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one step.")
    offset = expr(f"explode(sequence(0, IF(row_index = n - 1, {horizon}, 0)))")
    updates = {
        "ts": col("ts") + make_dt_interval(secs=col("_ahead") * step_seconds),
        "row_index": col("row_index") + col("_ahead"),
        "n": col("n") + horizon,
        "n_train": col("n"),
    }
    return replace(
        series,
        rows=series.rows.withColumn("_ahead", offset)
        .withColumns(updates)
        .drop("_ahead"),
        volume=None,
    )


def with_lags(series: Series, lags: Sequence[int]) -> Series:
    """Add a lagged target column ``lag_<rows>`` for each lag."""
    return series.with_window(
        lambda window: {
            f"lag_{lag}": F.lag(series.target, lag).over(window) for lag in lags
        },
        max(lags),
    )


def with_history(
    series: Series, length: int, variables: Sequence[Column], tasks: int | None = None
) -> Series:
    """Add lookback columns covering the preceding ``length`` rows.

    ``window`` holds their ``variables`` as a flat array, ``window_start`` is the timestamp ``length`` rows earlier,
    and ``previous`` is the target lagged by one row.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        rows = collect_list(array(*variables).cast("array<double>")).over(
            window.rowsBetween(-length, -1)
        )
        lag_cols = {
            "window_start": F.lag("ts", length).over(window),
            "previous": F.lag(series.target).over(window),
        }
        return {"window": flatten(rows), **lag_cols}

    return series.with_window(build_history_columns, length, tasks=tasks)


def supervised_examples(series: Series, length: int) -> DataFrame:
    """Build a sliding-window example for each row with at least ``length`` preceding rows in its split.

    ``lag_values`` holds the preceding target values, ``shifted_values`` the same window shifted forward by one row,
    and ``window_values`` all value columns of the preceding rows. Arrays are ordered oldest first, and
    ``window_start`` is the timestamp of the oldest row.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        rows = collect_list(array(*series.values)).over(window.rowsBetween(-length, -1))
        return {"window_values": rows, "window_start": F.lag("ts", length).over(window)}

    examples_df = (
        series.with_window(build_history_columns, length)
        .tagged()
        .where(f"{INDEX_IN_SET} >= {length}")
    )
    lag_values = transform("window_values", lambda row: row[0])
    return examples_df.select(
        *series.keys,
        "ts",
        "window_start",
        TAG,
        col(series.target).alias("target"),
        lag_values.alias("lag_values"),
        F.slice(array_append(lag_values, col(series.target)), 2, length).alias(
            "shifted_values"
        ),
        "window_values",
    )
