"""Fit and save forecasters once, then update them incrementally as readings arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabwright.operators.forecasting.families import Contest
from tabwright.operators.forecasting.saved import FittedForecasters
from tabwright.operators.joins import stack
from tabwright.operators.series.frame import IS_TRAIN
from tabwright.plans.datasets import (
    COUNTER,
    COUNTS,
    READING_SECONDS,
    TOTAL,
    traffic_series,
)
from tabwright.runtime import map_concurrently
from tabwright.sources.output import Output

# Input count columns for each model family.
FAMILY_VALUES = {"smoothing": TOTAL, "arima": TOTAL, "var": COUNTS}


def advance_saved_forecasters(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    horizon: int = 96,
    n_updates: int = 2,
    families: Mapping[str, Sequence[str]] = FAMILY_VALUES,
) -> DataFrame:
    """Save each counter's best forecasters after training, update them with batches of test rows, then forecast.

    Each update loads the previous version and saves a new one under ``models/<family>``, from which
    ``FittedForecasters`` can resume with later readings.
    """
    if n_updates < 1:
        raise ValueError("The Test rows need at least one update.")
    output = Output.of(spark, output_dir, "advance_saved_forecasters")
    load_series = cache(
        lambda columns: traffic_series(spark, source, columns).split().materialized()
    )
    series = {
        family: load_series(tuple(columns)) for family, columns in families.items()
    }
    contest = Contest.run_apart(series)

    def update_and_forecast(family: str) -> DataFrame:
        versions = [
            output.below(f"models/{family}/version_{version}")
            for version in range(n_updates + 1)
        ]
        selected = contest.scores.where((col("family") == family) & col("is_pick"))
        columns = series[family].values
        FittedForecasters.of(
            contest.studies[family], selected, columns, ["setting", "parameters"]
        ).save(versions[0])
        test = series[family].rows.where(f"NOT {IS_TRAIN}")
        batch_id_expr = expr(
            f"(row_index - n_train) * {n_updates} div greatest(n - n_train, 1)"
        )
        for batch_id in range(n_updates):
            readings = test.where(batch_id_expr == batch_id).select(
                *COUNTER, "ts", *columns
            )
            FittedForecasters.load(versions[batch_id]).advance(readings).save(
                versions[batch_id + 1]
            )
        return FittedForecasters.load(versions[-1]).forecast(horizon, READING_SECONDS)

    forecasts = stack(
        dict(zip(series, map_concurrently(spark, update_and_forecast, series))),
        "family",
    )
    output.write({"failures.parquet": contest.failures()})
    output_columns = [
        *COUNTER,
        "family",
        "step",
        "ts",
        "setting",
        "n_fitted",
        "n_added",
        "forecast",
    ]
    return output.keep("forecasts.parquet", forecasts.select(output_columns))
