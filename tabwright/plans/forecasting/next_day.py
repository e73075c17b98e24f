"""Forecasts for the period after each counter's last reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tabwright.functions.columns import position_in
from tabwright.operators.choosing import is_first
from tabwright.operators.forecasting.families import FAMILIES, Contest
from tabwright.operators.series.frame import IS_TRAIN
from tabwright.operators.series.transforms import with_future_rows
from tabwright.plans.datasets import COUNTER, READING_SECONDS, traffic_series
from tabwright.sources.output import Output

_SELECTION_KEYS = (*COUNTER, "family", "setting_no")


def forecast_next_day(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    horizon: int = 96,
) -> DataFrame:
    """Refit each counter's best model on its full series and forecast the next ``horizon`` 15-minute intervals.

    The selected exponential smoothing, ARIMA and SARIMA models that refit successfully are ranked by their R2 on
    the last 10% of the series. If there are none, falls back to a persistence forecast (the last observed value).
    """
    output = Output.of(spark, output_dir, "forecast_next_day")
    series = traffic_series(spark, source).split().materialized()
    arima_series = (
        series.where(col("n_train") >= FAMILIES["sarima"].forecaster.min_train)
        .varying()
        .materialized()
    )
    backtest = Contest.run_apart(
        {"smoothing": series, "arima": arima_series, "sarima": arima_series}
    )
    selected_df = backtest.scores.where("is_pick").selectExpr(
        *_SELECTION_KEYS, f"n + {horizon} AS n", "r2 AS test_r2"
    )

    extended = with_future_rows(series, horizon, READING_SECONDS).materialized()
    refit = Contest.run_apart(
        {
            name: extended.beside(selected_df.where(col("family") == name), "left_semi")
            for name in backtest.studies
        }
    )
    candidates_df = refit.scores.where("status = 'ok'").join(
        selected_df.drop("n"), list(_SELECTION_KEYS)
    )
    is_best = is_first(
        COUNTER, desc("test_r2"), position_in(col("family"), backtest.studies)
    )
    best_df = candidates_df.withColumn("_wins", is_best).where("_wins")
    best_df = output.keep(
        "models.parquet",
        best_df.select(*_SELECTION_KEYS, "n", "setting", "test_r2", "parameters"),
    )

    naive_df = extended.beside(best_df, "left_anti").rows.where(f"NOT {IS_TRAIN}")
    naive_df = naive_df.selectExpr(
        *COUNTER,
        "row_index - n_train + 1 AS step",
        "ts",
        "n_train AS known",
        "total AS forecast",
    )
    modelled_df = refit.forecasts(
        best_df.withColumn("known", col("n") - horizon), ["known", "setting", "test_r2"]
    )
    forecasts_df = modelled_df.unionByName(naive_df, allowMissingColumns=True).fillna(
        "persistence", ["family"]
    )
    model_cols = ["family", "setting", "test_r2"]
    forecasts_df = forecasts_df.selectExpr(
        *COUNTER, "int(step) AS step", "ts", "known AS n", *model_cols, "forecast"
    )
    output.write(
        {
            "failures.parquet": backtest.failures(),
            "refit_failures.parquet": refit.failures(),
        }
    )
    return output.keep("forecasts.parquet", forecasts_df)
