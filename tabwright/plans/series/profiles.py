"""Profile each counter's time series, which consists of its current totals ordered by timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators.distributions import Distribution
from tabwright.operators.series import calendar, diagnostics
from tabwright.operators.series.frame import Series
from tabwright.operators.series.stationarity import CRITICAL_VALUES, dickey_fuller
from tabwright.operators.series.transforms import (
    DAILY_SEASON,
    ORIGINAL,
    resample_by_grain,
    with_lags,
)
from tabwright.plans.datasets import (
    COUNTER,
    COUNTS,
    READING_SECONDS,
    TOTAL,
    load_current_readings,
    traffic_series,
)
from tabwright.plans.profiling.distributions import BOX_PLOT_COLUMNS
from tabwright.runtime import materialize
from tabwright.sources.output import Output

COARSE_GRAINS = ("hour", "day")
PERIOD_AGGREGATES = {
    "n": "count",
    "total_sum": "sum",
    "total_min": "min",
    "total_max": "max",
    "total_mean": "avg",
    "total_median": "median",
}


def _load_totals(spark: SparkSession, source: str) -> DataFrame:
    return load_current_readings(spark, source, TOTAL).dropna()


def _load_hourly_series(spark: SparkSession, source: str) -> Series:
    return calendar.resample(
        _load_totals(spark, source), COUNTER, TOTAL, ["hour"]
    ).drop_keys("grain")


def _load_series_at_all_grains(spark: SparkSession, source: str) -> Series:
    return resample_by_grain(
        traffic_series(spark, source), [ORIGINAL, *COARSE_GRAINS]
    ).materialized()


def series_dimensionality(spark: SparkSession, source: str) -> DataFrame:
    """Return the time range, sampling interval and completeness of each series."""
    return calendar.series_coverage(traffic_series(spark, source), READING_SECONDS)


def regularize_series(spark: SparkSession, source: str) -> DataFrame:
    """Align each counter's readings to a fixed 15-minute grid, with nulls for missing intervals."""
    grid = calendar.regularize(
        load_current_readings(spark, source), COUNTER, READING_SECONDS
    )
    return grid.select(*COUNTER, "ts", "observed", *COUNTS)


def series_granularity(
    spark: SparkSession, source: str, *, grains: Sequence[str] = COARSE_GRAINS
) -> DataFrame:
    """Resample each series to the given grains (hourly and daily by default), keeping empty buckets."""
    buckets = calendar.resample(
        _load_totals(spark, source), COUNTER, TOTAL, grains
    ).rows
    metrics = [
        "n_values AS n",
        "total AS total_sum",
        "try_divide(total, n_values) AS total_mean",
    ]
    return buckets.selectExpr(*COUNTER, "grain", "ts AS bucket_start", *metrics)


def calendar_period_means(
    spark: SparkSession,
    source: str,
    *,
    periods: Sequence[str] = ("day", "week", "month"),
    aggregates: Mapping[str, Column | str] = PERIOD_AGGREGATES,
) -> DataFrame:
    """Aggregate each series by calendar period; weeks start on Monday."""
    return calendar.aggregate_periods(
        materialize(_load_totals(spark, source)), COUNTER, "total", periods, aggregates
    )


def series_distribution(
    spark: SparkSession, source: str, *, bins: int = 30
) -> DataFrame:
    """Compute summary, box plot and histogram statistics for each series at its original, hourly and daily grains."""
    totals = materialize(_load_totals(spark, source))
    resampled = calendar.resample(totals, COUNTER, TOTAL, COARSE_GRAINS)
    all_grains = totals.withColumn("grain", lit(ORIGINAL)).unionByName(
        resampled.rows, allowMissingColumns=True
    )
    stats = Distribution.of(all_grains, "total", resampled.keys).box_stats(bins=bins)
    return stats.selectExpr(
        *resampled.keys, *BOX_PLOT_COLUMNS, "iqr_outliers AS n_outliers", "bin_counts"
    )


def kernel_density(spark: SparkSession, source: str, *, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of each counter's totals."""
    return Distribution.of(
        _load_totals(spark, source), "total", COUNTER
    ).kernel_density(points)


def hourly_lags_and_band(
    spark: SparkSession, source: str, *, lags: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Return hourly totals with lagged values, the series mean and a band of one standard deviation.

    The default lags are one hour, one day and one week.
    """
    rows = with_lags(
        diagnostics.with_mean_and_band(
            _load_hourly_series(spark, source).materialized()
        ),
        lags,
    ).rows
    metrics = [*(f"lag_{lag}" for lag in lags), "series_mean", "band_low", "band_high"]
    return rows.selectExpr(
        *COUNTER, "ts AS hour_start", "total AS hour_total", *metrics
    )


def seasonal_decomposition(
    spark: SparkSession, source: str, *, period: int = 24
) -> DataFrame:
    """Decompose each hourly series into trend, daily seasonality and residual."""
    return diagnostics.decompose(
        _load_hourly_series(spark, source), period
    ).withColumnRenamed("ts", "hour_start")


def autocorrelation(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_lag: int = 10,
    max_pair_lag: int = 8,
) -> DataFrame:
    """Compute the autocorrelation of each series at three grains and save the points for lag plots."""
    series = _load_series_at_all_grains(spark, source)
    output = Output.of(spark, output_dir, "autocorrelation")
    output.write({"lag_pairs.parquet": diagnostics.lag_pairs(series, max_pair_lag)})
    return diagnostics.autocorrelations(series, max_lag)


def stationarity_screen(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run a Dickey-Fuller unit root test on each series at three grains to identify which need differencing.

    Critical values are saved but not returned.
    """
    output = Output.of(spark, output_dir, "stationarity_screen")
    return output.keep(
        "tests.parquet", dickey_fuller(_load_series_at_all_grains(spark, source))
    ).drop(*CRITICAL_VALUES)


def split_drift_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the train and test splits of each series and flag drift in level or spread.

    Also save the absolute mean shift, measured in training standard deviations.
    """
    output = Output.of(spark, output_dir, "split_drift_report")
    report = output.keep(
        "drift.parquet", diagnostics.split_drift(traffic_series(spark, source).split())
    )
    mean_shift = "try_divide(abs(test_mean - train_mean), train_std) AS shift_in_std"
    output.write({"shift_in_std.csv": report.selectExpr(*COUNTER, mean_shift)})
    return report


def series_head_tail(spark: SparkSession, source: str, *, n_rows: int = 5) -> DataFrame:
    """Return the first and last values of each series' train and test splits, to inspect the split boundary."""
    return diagnostics.head_tail_by_set(traffic_series(spark, source).split(), n_rows)


def split_boundary_cycles(
    spark: SparkSession, source: str, *, max_cycles: int = 7
) -> DataFrame:
    """Return the daily cycles on both sides of each series' train/test boundary, indexed by cycle and time slot."""
    return diagnostics.boundary_cycles(
        traffic_series(spark, source).split(), DAILY_SEASON, max_cycles
    )
