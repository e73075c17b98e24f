"""Forecast series from train and test files written by a preparation job or an external source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, stddev_samp, try_divide, when

from tabwright.functions.columns import position_in
from tabwright.operators.choosing import is_first
from tabwright.operators.forecasting.families import FAMILIES, Contest
from tabwright.operators.forecasting.study import has_highest_r2
from tabwright.operators.series.frame import IS_TRAIN, Series
from tabwright.operators.series.transforms import DAILY_SEASON
from tabwright.plans.datasets import COUNTER, COUNTS
from tabwright.plans.series.preparation import replay_series_recipe
from tabwright.runtime import materialize
from tabwright.sources.files import read_series
from tabwright.sources.output import Output

MIN_TRAIN = 3 * DAILY_SEASON
_DECIMALS = 9


def forecast_prepared_series(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the counter series with the default recipe, then run four model families on the train and test files."""
    output = Output.of(spark, output_dir, "forecast_prepared_series")
    prepared = output.below("prepared")
    replay_series_recipe(spark, source, prepared.folder)
    forecasts = forecast_files(
        spark, prepared.path("train.csv"), prepared.path("test.csv"), output.folder
    )
    return forecasts.withColumn("counter_id", col("counter_id").cast("long"))


def forecast_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str | None = None,
    *,
    keys: Sequence[str] = COUNTER,
    time: str = "ts",
    target: str = COUNTS[0],
    companions: Sequence[str] = COUNTS[1:],
) -> DataFrame:
    """Return each model family's best forecast for every test row; ``is_best`` flags the top family.

    Inputs may be CSV or Parquet. ``companions`` are additional variables for the vector autoregression. A family
    with no selected model has null results. Series with under three days of training rows or a constant train or
    test split are skipped and reported in ``skipped.csv``.
    """
    output = Output.of(spark, output_dir, "forecast_files")
    splits = (
        read_series(spark, path, time, [target, *companions], keys)
        for path in (train_path, test_path)
    )
    all_series = Series.of_sets(*splits, keys, [target, *companions]).materialized()
    profile = materialize(_profile_series(all_series))
    contest = Contest.run(
        all_series.beside(profile.where("reason IS NULL"), "left_semi").materialized()
    )

    candidates = contest.scores.withColumn(
        "_first", is_first([*keys, "family"], desc("is_pick"), "setting_no")
    )
    result_columns = {
        name: when(col("is_pick"), col(name)) for name in ("setting", "mae", "r2")
    }
    is_best = has_highest_r2(keys, position_in(col("family"), FAMILIES))
    selected_models = materialize(
        candidates.where("_first")
        .withColumns(result_columns)
        .withColumn("is_best", is_best)
    )
    forecasts = contest.forecasts(
        selected_models, [*result_columns, "is_pick", "is_best"]
    ).selectExpr(
        *keys,
        "family",
        "ts",
        "int(step) AS step",
        "actual",
        "setting",
        "IF(is_pick, forecast, NULL) AS forecast",
        "mae",
        "r2",
        "is_best",
    )
    forecasts = output.keep("forecasts.parquet", forecasts)
    output.write(
        {
            "best_forecasts.parquet": forecasts.where("is_best").drop("is_best"),
            "failures.parquet": contest.failures(),
            "skipped.csv": profile.where("reason IS NOT NULL").drop("shift_in_std"),
            "mean_shift.csv": profile.select(*keys, "shift_in_std"),
        }
    )
    return forecasts


def _profile_series(series: Series) -> DataFrame:
    """Return each series' skip reason, if any, and its train-to-test mean shift in training standard deviations."""
    train, test = (
        when(expr(predicate), col(series.target))
        for predicate in (IS_TRAIN, f"NOT {IS_TRAIN}")
    )
    const_train, const_test = (
        F.round(F.min(x), _DECIMALS) == F.round(F.max(x), _DECIMALS)
        for x in (train, test)
    )
    is_too_short = expr(f"n_train < {MIN_TRAIN} OR n = n_train")
    reason = when(is_too_short, "too short").when(const_train | const_test, "constant")
    mean_shift = try_divide(avg(test) - avg(train), stddev_samp(train))
    return series.summarise({"reason": reason, "shift_in_std": mean_shift})
