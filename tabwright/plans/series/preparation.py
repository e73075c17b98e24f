"""Preprocess time series for forecasting. The first 90% of each series is the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec

from tabwright.operators.sampling import TAG
from tabwright.operators.series.frame import IS_TRAIN, Series
from tabwright.operators.series.recipes import Recipe, apply_recipes, choose_recipes
from tabwright.operators.series.transforms import (
    DAILY_SEASON,
    ORIGINAL,
    differenced,
    standardise,
    supervised_examples,
    trailing_mean,
    fit_scalers,
)
from tabwright.plans.datasets import COUNTER, COUNTS, traffic_series
from tabwright.sources.output import Output

_RECIPES_SCHEMA = "counter_id long, grain string, difference int, window int"


def difference_and_smooth(spark: SparkSession, source: str) -> DataFrame:
    """Compute differences and trailing means per series, with and without windows crossing the train/test boundary."""

    def build_transforms(window: WindowSpec) -> dict[str, Column]:
        return {
            "diff_1": differenced("total", window),
            "diff_2": differenced("total", window, order=2),
            "diff_96": differenced("total", window, lag=DAILY_SEASON),
            "rolling_96": trailing_mean("total", window, DAILY_SEASON),
            "smooth_25": trailing_mean("total", window, 25, across_sets=True),
            "smooth_50": trailing_mean("total", window, 50, across_sets=True),
        }

    series = traffic_series(spark, source).split()
    transformed = series.with_window(build_transforms, DAILY_SEASON)
    new_columns = [
        name for name in transformed.rows.columns if name not in series.rows.columns
    ]
    return transformed.tagged().select(*COUNTER, "ts", TAG, "total", *new_columns)


def supervised_windows(
    spark: SparkSession,
    source: str,
    *,
    length: int = 4,
    variables: Sequence[str] = COUNTS,
) -> DataFrame:
    """Window each series into supervised learning examples; the first of the ``variables`` is the target."""
    return supervised_examples(
        traffic_series(spark, source, variables).split(), length
    ).drop("window_start")


def series_recipe_tournament(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Select each series' grain, differencing and smoothing, and save the recipes and the transformed series."""
    output = Output.of(spark, output_dir, "series_recipe_tournament")
    result = choose_recipes(
        _standardise_and_save_scalers(traffic_series(spark, source).split(), output)
    )
    output.write(
        {
            "scores.csv": result.scores,
            "recipes.json": result.recipes,
            **_train_test_tables(result.series),
        }
    )
    return result.scores.drop("mse", "r2")


def replay_series_recipe(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    grain: str = ORIGINAL,
    difference: int = 1,
    window: int = 50,
    recipes_path: str | None = None,
) -> DataFrame:
    """Standardise all five count columns, apply a recipe, and save the multivariate series with their scalers.

    To use per-counter recipes, set ``recipes_path`` to the ``recipes.json`` from :func:`series_recipe_tournament`.
    """
    recipe = Recipe(grain, difference, window)
    output = Output.of(spark, output_dir, "replay_series_recipe")
    series = _standardise_and_save_scalers(
        traffic_series(spark, source, COUNTS).split(), output
    )
    if recipes_path:
        series = apply_recipes(
            series, spark.read.json(recipes_path, _RECIPES_SCHEMA)
        ).materialized()
    else:
        series = recipe.apply(series).materialized()
    output.write(_train_test_tables(series))
    return series.tagged().select(*COUNTER, "ts", TAG, *COUNTS)


def _standardise_and_save_scalers(series: Series, output: Output) -> Series:
    return standardise(series, output.keep("scalers.parquet", fit_scalers(series)))


def _train_test_tables(series: Series) -> dict[str, DataFrame]:
    filters = {"train.csv": IS_TRAIN, "test.csv": f"NOT {IS_TRAIN}"}
    return {
        name: series.rows.where(expr).select(*series.keys, "ts", *series.values)
        for name, expr in filters.items()
    }
