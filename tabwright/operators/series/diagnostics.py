"""Time series diagnostics: autocorrelation, seasonality and train/test drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    collect_list,
    count,
    expr,
    lead,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from tabwright.operators.sampling import TAG
from tabwright.operators.series.frame import IS_TRAIN, INDEX_IN_SET, Series
from tabwright.operators.series.transforms import with_lags


def autocorrelations(series: Series, max_lag: int) -> DataFrame:
    """Compute ``acf`` per ``lag_no`` below the series length, using the full-series mean; null for constant series."""
    value = col(series.target)
    lags = range(max_lag + 1)
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
    centred = series.with_summary({"_mean": mean}).with_columns(
        {series.target: value - col("_mean")}
    )
    sums = with_lags(centred, lags).summarise(
        {"_sums": array(*[F.sum(value * col(f"lag_{lag}")) for lag in lags])}
    )
    by_lag = sums.selectExpr("*", "posexplode_outer(_sums) AS (lag_no, _sum)").where(
        "lag_no < n"
    )
    return by_lag.selectExpr(
        *series.keys, "lag_no", "n", "try_divide(_sum, _sums[0]) AS acf"
    )


def lag_pairs(series: Series, max_lag: int) -> DataFrame:
    """Pair each ``value`` with its ``lagged_value`` for every ``lag_no`` from 1 to ``max_lag``, for lag plots."""
    lags = range(1, max_lag + 1)
    stack_sql = (
        f"stack({max_lag}, "
        + ", ".join(f"{lag}, lag_{lag}" for lag in lags)
        + ") AS (lag_no, lagged_value)"
    )
    pairs = with_lags(series, lags).rows.selectExpr(
        *series.keys, "ts", f"{series.target} AS value", stack_sql
    )
    return pairs.where("lagged_value IS NOT NULL")


def with_mean_and_band(series: Series, decimals: int = 3) -> Series:
    """Add ``series_mean`` and ``band_low``/``band_high``: each value -/+ the rounded population standard deviation."""
    value = col(series.target)
    with_stats = series.with_summary(
        {"series_mean": avg(value), "band_high": bround(stddev_pop(value), decimals)}
    )
    return with_stats.with_columns(
        {"band_low": value - col("band_high"), "band_high": value + col("band_high")}
    )


def decompose(series: Series, period: int) -> DataFrame:
    """Decompose series of at least two periods into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred moving average over one period, with half-weighted endpoints if the period is even.
    """
    series, value, half_window = (
        series.where(f"n >= {2 * period}"),
        col(series.target),
        period // 2,
    )

    def compute_trend_and_phase(window: WindowSpec) -> dict[str, Column]:
        endpoint_sum = F.lag(value, half_window).over(window) + lead(
            value, half_window
        ).over(window)
        total = F.sum(value).over(window.rowsBetween(-half_window, half_window))
        return {
            "trend": (total - endpoint_sum * (0.0 if period % 2 else 0.5)) / period,
            "_phase": col("row_index") % period,
        }

    with_trend = series.with_window(
        compute_trend_and_phase, half_window, half_window
    ).materialized()
    by_phase = with_trend.rows.groupBy(*series.keys, "n", "_phase").agg(
        avg(value - col("trend")).alias("_effect")
    )
    seasonal_effects = by_phase.groupBy(*series.keys, "n").agg(
        sort_array(collect_list(struct("_phase", "_effect")))["_effect"].alias(
            "_effects"
        ),
        avg("_effect").alias("_mean"),
    )
    seasonal = col("_effects")[col("_phase")] - col("_mean")
    return with_trend.beside(seasonal_effects).rows.select(
        *series.keys,
        "ts",
        value.alias("observed"),
        "trend",
        seasonal.alias("seasonal"),
        (value - col("trend") - seasonal).alias("residual"),
    )


def head_tail_by_set(series: Series, n_rows: int) -> DataFrame:
    """Return the first and last ``n_rows`` of each split.

    ``edge`` is ``head`` or ``tail``, and ``place`` is the 1-based position from that edge.
    """
    tail_position = f"IF({IS_TRAIN}, n_train, n) - row_index"
    stack_sql = f"stack(2, 'head', {INDEX_IN_SET} + 1, 'tail', {tail_position}) AS (edge, place)"
    return (
        series.tagged()
        .selectExpr(*series.keys, TAG, stack_sql, "ts", *series.values)
        .where(f"place <= {n_rows}")
    )


def boundary_cycles(series: Series, period: int, max_cycles: int) -> DataFrame:
    """Return the last full train cycles and the first full test cycles, with each row's ``cycle_no`` and ``slot``."""
    row_limit = f"{period} * least({max_cycles}, IF({IS_TRAIN}, n_train, n - n_train) div {period})"
    indexed = series.tagged().withColumn(
        "_place", expr(f"row_index - n_train + IF({IS_TRAIN}, {row_limit}, 0)")
    )
    return indexed.where(f"_place >= 0 AND _place < {row_limit}").selectExpr(
        *series.keys,
        TAG,
        f"int(_place div {period} + 1) AS cycle_no",
        f"int(_place % {period}) AS slot",
        "ts",
        *series.values,
    )


def split_drift(
    series: Series, mean_threshold: float = 0.1, std_threshold: float = 0.2
) -> DataFrame:
    """Summarise each series' splits and flag relative shifts in mean or standard deviation above the thresholds."""
    value = col(series.target)
    is_train = expr(IS_TRAIN)
    splits = {"train": when(is_train, value), "test": when(~is_train, value)}
    aggs = {"n_test": count(splits["test"])}
    for agg_fns in ({"mean": avg, "std": stddev_samp}, {"min": F.min, "max": F.max}):
        aggs |= {
            f"{split}_{name}": fn(values)
            for split, values in splits.items()
            for name, fn in agg_fns.items()
        }
    summary = (
        series.where("n_train >= 2 AND n - n_train >= 2").summarise(aggs).drop("n")
    )
    thresholds = {"mean": mean_threshold, "std": std_threshold}
    shifts = summary.selectExpr(
        "*",
        *[
            f"try_divide(abs(test_{x} - train_{x}), abs(train_{x})) AS {x}_shift"
            for x in thresholds
        ],
    )
    flags = [
        f"coalesce({x}_shift > {limit}D, test_{x} != train_{x}) AS {x}_drift"
        for x, limit in thresholds.items()
    ]
    return shifts.selectExpr("*", *flags)
