"""Forecasts over each series' full test period (its last 10%), using models fitted per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tabwright.functions.columns import position_in
from tabwright.operators.choosing import is_first
from tabwright.operators.forecasting.arima import Arima
from tabwright.operators.forecasting.autoregression import VectorAutoregression
from tabwright.operators.forecasting.baselines import (
    baseline_names,
    simple_forecasts,
    with_baselines,
    with_one_step,
)
from tabwright.operators.forecasting.errors import forecast_errors
from tabwright.operators.forecasting.families import leads_clearly
from tabwright.operators.forecasting.smoothing import ExponentialSmoothing
from tabwright.operators.forecasting.study import ForecastStudy, has_highest_r2
from tabwright.operators.forecasting.vector_arima import VectorArima
from tabwright.operators.joins import stack
from tabwright.operators.sampling import TAG, TEST
from tabwright.plans.datasets import COUNTER, COUNTS, traffic_series
from tabwright.runtime import map_concurrently, materialize
from tabwright.sources.output import Output

# Alpha values for simple exponential smoothing (the weight of the latest observation).
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def baseline_forecasts(spark: SparkSession, source: str) -> DataFrame:
    """Compute three baselines per series: persistence (last training value), one-step naive and linear trend."""
    forecasts_df = with_one_step(
        with_baselines(traffic_series(spark, source).split())
    ).tagged()
    return forecasts_df.selectExpr(
        *COUNTER,
        "ts",
        TAG,
        "int(row_index) AS row_index",
        "total AS actual",
        "persistence",
        "one_step",
        "linear_trend",
    )


def forecast_leaderboard(
    spark: SparkSession, source: str, *, alphas: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Compute all error metrics for the baseline forecasters and rank them by MAE within each series."""
    errors_df = forecast_errors(
        simple_forecasts(traffic_series(spark, source).split(), alphas),
        [*COUNTER, "model"],
    )
    tiebreaker = position_in(col("model"), baseline_names(alphas))
    rank_window = Window.partitionBy(*COUNTER).orderBy(F.round("mae", 6), tiebreaker)
    return errors_df.withColumn("mae_rank", row_number().over(rank_window))


def exp_smoothing_study(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compare simple, trend and seasonal exponential smoothing at six alphas and save each series' best forecast."""
    study = ForecastStudy.run(
        traffic_series(spark, source).split(), ExponentialSmoothing()
    )
    scores_df = study.scores.withColumn("is_best", leads_clearly(COUNTER))
    scores_df = _save_results(
        study, scores_df, Output.of(spark, output_dir, "exp_smoothing_study")
    )
    return scores_df.select(
        *COUNTER, "model", "alpha_pct", "beta", "gamma", "train_sse", "r2", "is_best"
    )


def arima_study(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    ps: Sequence[int] = (1, 2, 4, 6),
    ds: Sequence[int] = (0, 1, 2),
    qs: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Grid-search ARIMA orders for each series and save the forecast with the highest test R2."""
    study = ForecastStudy.run(
        traffic_series(spark, source).split(), Arima.grid(ps, ds, qs)
    )
    scores_df = study.scores.withColumn(
        "is_best", has_highest_r2(COUNTER, "d", "q", "p")
    )
    return _format_arima_scores(
        _save_results(study, scores_df, Output.of(spark, output_dir, "arima_study"))
    )


def wide_arima_study(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search 72 ARIMA orders with longer lags; select a more complex order only if it clearly improves R2."""
    study = ForecastStudy.run(
        traffic_series(spark, source).split(),
        Arima.grid((1, 2, 3, 5, 7, 10), qs=(1, 3, 5, 7)),
    )
    scores_df = study.scores.withColumn("is_best", leads_clearly(COUNTER))
    return _format_arima_scores(
        _save_results(
            study, scores_df, Output.of(spark, output_dir, "wide_arima_study")
        )
    )


def _format_arima_scores(
    scores_df: DataFrame, parameters: Sequence[str] = ("ar", "ma", "process_mean")
) -> DataFrame:
    param_exprs = [f"IF(status = 'ok', {name}, NULL) AS {name}" for name in parameters]
    return scores_df.selectExpr(
        *COUNTER,
        "p",
        "d",
        "q",
        "n_train",
        "n_test",
        "status",
        *param_exprs,
        "r2",
        "is_best",
    )


def var_study(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    orders: Sequence[int] = VectorAutoregression.orders,
) -> DataFrame:
    """Fit VAR models to the five count columns at several lag orders and save the best forecast of the total."""
    study = ForecastStudy.run(
        traffic_series(spark, source, COUNTS).split(), VectorAutoregression(orders)
    )
    scores_df = study.scores.withColumn(
        "is_best", has_highest_r2(COUNTER, "p", decimals=6)
    )
    scores_df = _save_results(
        study, scores_df, Output.of(spark, output_dir, "var_study")
    )
    return scores_df.select(
        *COUNTER, "p", "n_train", "n_test", "mse", "mae", "r2", "is_best"
    )


def multivariate_arima_study(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    variables: Sequence[str] = COUNTS,
    target: str = COUNTS[0],
    ps: Sequence[int] = (1, 2, 4, 6),
    ds: Sequence[int] = (0, 1, 2),
    qs: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Grid-search vector ARIMA orders for the count columns and save the best forecast of the target.

    ``ar`` and ``ma`` list their coefficients by lag, predicted variable and predictor, in the order of ``variables``.
    """
    if target not in variables:
        raise ValueError(
            f"The target {target!r} is not among the variables {list(variables)}."
        )
    value_cols = list(dict.fromkeys([target, *variables]))
    forecaster = VectorArima(
        Arima.grid(ps, ds, qs).orders,
        listed=[value_cols.index(name) for name in variables],
    )
    study = ForecastStudy.run(
        traffic_series(spark, source, value_cols).split(), forecaster
    )
    scores_df = study.scores.withColumn(
        "is_best", has_highest_r2(COUNTER, "d", "q", "p")
    )
    scores_df = _save_results(
        study, scores_df, Output.of(spark, output_dir, "multivariate_arima_study")
    )
    return _format_arima_scores(scores_df, ("intercept", "ar", "ma"))


def _save_results(
    study: ForecastStudy, scores_df: DataFrame, output: Output
) -> DataFrame:
    """Save each series' best forecast, its training and test errors, and any failed fits."""
    scores_df = materialize(scores_df)
    forecasts_df = output.keep(
        "forecasts.parquet", study.forecasts(scores_df.where("is_best"))
    )
    errors_df = forecast_errors(forecasts_df, [*COUNTER, TAG])
    output.write(
        {
            "errors.csv": errors_df,
            "failures.parquet": scores_df.where("status = 'failed'"),
        }
    )
    return scores_df


def arima_vs_sarima_forecast(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each series' best ARIMA and SARIMA models and return both forecasts, flagging the better one."""
    output = Output.of(spark, output_dir, "arima_vs_sarima_forecast")
    families = {"sarima": Arima.seasonal_grid(), "arima": Arima.grid()}
    eligible_series = (
        traffic_series(spark, source)
        .split()
        .where(f"n_train >= {families['sarima'].min_train}")
    )
    series = eligible_series.varying().materialized()
    fitted_studies = map_concurrently(
        spark, lambda family: ForecastStudy.run(series, family), families.values()
    )
    studies = dict(zip(families, fitted_studies))
    scores_df = output.keep(
        "orders.parquet",
        stack({family: study.scores for family, study in studies.items()}, "family"),
    )
    best_df = scores_df.withColumn(
        "_best", is_first([*COUNTER, "family"], desc("r2"), "setting_no")
    ).where("_best")
    selection_cols = {
        "orders": when(col("status") == "ok", col("orders")),
        "is_winner": has_highest_r2(COUNTER, position_in(col("family"), families)),
    }
    best_df = materialize(best_df.withColumns(selection_cols))
    result_cols = ["mse", "mae", "r2", "is_winner"]
    forecasts = {
        family: study.forecasts(
            best_df.where(col("family") == family), ["orders", *result_cols]
        )
        for family, study in studies.items()
    }
    df = materialize(stack(forecasts, "family").where(col(TAG) == TEST)).selectExpr(
        *COUNTER,
        "family",
        "ts",
        "int(step) AS step",
        "bigint(actual) AS actual",
        "orders",
        "forecast",
        *result_cols,
    )
    output.write(
        {
            "forecasts.parquet": df.where("is_winner"),
            "failures.parquet": scores_df.where("status = 'failed'"),
        }
    )
    return df
