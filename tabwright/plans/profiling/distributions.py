"""Profile the distributions of numeric variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import float_columns, numeric_columns
from tabwright.operators.distributions import Distribution, fitted_densities
from tabwright.operators.profiling import histograms
from tabwright.plans.datasets import CRASH_INJURIES, raw_variables
from tabwright.runtime import materialize
from tabwright.sources.output import Output
from tabwright.sources.tables import load

BOX_PLOT_COLUMNS = (
    "n",
    "mean",
    "std",
    "min_value",
    "q1",
    "q2",
    "q3",
    "max_value",
    "whisker_low",
    "whisker_high",
)


def profile_distribution(
    spark: SparkSession, source: str, *, dataset: str = "flights"
) -> DataFrame:
    """Compute summary and box plot statistics, with IQR and standard deviation outlier counts, per numeric column."""
    table = raw_variables(spark, source, dataset)
    std_thresholds = {"std2_outliers": 2, "std3_outliers": 3}
    stats = Distribution.of_columns(table, numeric_columns(table)).box_stats(
        std_thresholds
    )
    return stats.select("variable", *BOX_PLOT_COLUMNS, "iqr_outliers", *std_thresholds)


def delay_outliers_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Compute departure delay statistics per origin airport, with IQR and standard deviation outlier counts."""
    flights = load(spark, source, "flights").where("origin IS NOT NULL")
    stats = Distribution.of(flights, "dep_delay", ["origin"]).box_stats(
        {"std_outliers": 2}
    )
    return stats.selectExpr(
        "origin",
        "n_rows AS n_flights",
        "n",
        "mean",
        "std",
        "q1",
        "q3",
        "iqr_outliers",
        "std_outliers",
    )


def numeric_histograms(
    spark: SparkSession, source: str, *, dataset: str = "flights", bins: int = 20
) -> DataFrame:
    """Compute equal-width histograms of every numeric column, as counts and densities."""
    table = raw_variables(spark, source, dataset)
    return histograms(table, numeric_columns(table), bins)


def casualty_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of the heavy-tailed unit and injury counts, with one bin per integer if cardinality is low."""
    return Distribution.of_columns(
        load(spark, source, "crashes"), ["num_units", *CRASH_INJURIES]
    ).integer_histogram()


def fit_distributions(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    dataset: str = "flights",
) -> DataFrame:
    """Compare normal, exponential and log-normal fits of each continuous column, and save their density curves."""
    table = raw_variables(spark, source, dataset)
    output = Output.of(spark, output_dir, "fit_distributions")
    fits = materialize(Distribution.of_columns(table, float_columns(table)).fit())
    output.write({"densities.parquet": fitted_densities(fits, ["variable"])})
    return fits.drop("min_value", "max_value")
