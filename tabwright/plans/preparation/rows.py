"""Row-level preprocessing: sampling, holdout splits, class balancing and outlier handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.columns import name_at, sql_array
from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.operators.balancing import (
    synthetic_cases,
    undersampling_mask,
    with_synthetic_cases,
)
from tabwright.operators.joins import stack
from tabwright.operators.outliers import (
    OUTSIDE,
    REPLACED,
    TRUNCATED,
    Fences,
    Screening,
    capped_zscore_screen,
    isolation_forest_screen,
    zscore_screen,
)
from tabwright.operators.sampling import TAG, folds, holdout, nested_samples
from tabwright.plans.datasets import crash_cases, flight_cases
from tabwright.runtime import materialize, run_concurrently
from tabwright.sources.output import Output
from tabwright.sources.tables import load


def sample_flights(
    spark: SparkSession,
    source: str,
    *,
    sizes: Sequence[int] = (1_000, 100_000, 200_000),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw seeded samples of exact sizes for plotting and for tuning before the full run."""
    flights = load(spark, source, "flights").select(
        "flight_id", "flight_date", "origin", "cancelled"
    )
    return nested_samples(flights, "flight_id", sizes, seed)


def holdouts_and_folds(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the labelled flights using a random 20% holdout, a stratified 30% holdout and five stratified folds."""
    flights = load(spark, source, "flights").select("flight_id", "cancelled").dropna()
    assignments = run_concurrently(
        spark,
        lambda: holdout(flights, "flight_id", 0.2, seed=seed).alias("plain_split"),
        lambda: holdout(flights, "flight_id", 0.3, "cancelled", seed).alias(
            "stratified_split"
        ),
        lambda: folds(flights, "flight_id", 5, "cancelled", seed).alias("fold"),
    )
    return flights.select("*", *assignments)


def undersample_majority(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the flight training set by undersampling the majority class and return a ``kept`` flag per row."""
    data = flight_cases(spark, source)
    keep_mask, minority_size = undersampling_mask(data, seed)
    Output.of(spark, output_dir, "undersample_majority").write(
        {"balanced.parquet": data.keep_train(keep_mask).rows}
    )
    size_column = lit(minority_size).cast("long").alias("minority_size")
    return data.rows.select(
        data.id_column, TAG, data.label, size_column, keep_mask.alias("kept")
    )


def smote_oversample(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the flight training set with SMOTE and return the synthetic minority samples."""
    data = flight_cases(spark, source)
    output = Output.of(spark, output_dir, "smote_oversample")
    synthetic = materialize(synthetic_cases(data, seed=seed))
    output.write({"balanced.parquet": with_synthetic_cases(data, synthetic).rows})
    return synthetic


def zscore_outlier_filter(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Remove training outliers by z-score: the standard rule for flights, the capped rule for flag-heavy crash data."""
    output = Output.of(spark, output_dir, "zscore_outlier_filter")
    flights, crashes = run_concurrently(
        spark,
        lambda: _save_screening(
            zscore_screen(flight_cases(spark, source)),
            output.below("flights"),
            "max_abs_z",
        ),
        lambda: _save_screening(
            capped_zscore_screen(crash_cases(spark, source)),
            output.below("crashes"),
            "max_abs_z",
        ),
    )
    return stack({"flights": flights, "crashes": crashes}, "dataset")


def isolation_forest_filter(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    share: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the flight training rows with an isolation forest and remove the most anomalous fraction (``share``)."""
    screening = isolation_forest_screen(flight_cases(spark, source), share, seed=seed)
    return _save_screening(
        screening,
        Output.of(spark, output_dir, "isolation_forest_filter"),
        "anomaly_score",
    )


def _save_screening(screening: Screening, output: Output, score_name: str) -> DataFrame:
    output.write({"filtered.parquet": screening.filtered().rows})
    output.report("report.json", screening.report())
    return screening.rows.select(
        screening.data.id_column, col("score").alias(score_name), "kept"
    )


def truncate_or_replace_outliers(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    rule: str = "std",
    factor: float = 2.0,
) -> DataFrame:
    """Clip flight outliers to bounds fitted on the training set, or replace them with the median.

    Save both tables and return one row per flight and feature.
    """
    data = flight_cases(spark, source)
    fences = Fences.fit(data, rule, factor)
    tables = {
        "truncated.parquet": fences.truncate(data).rows,
        "replaced.parquet": fences.replace(data).rows,
    }
    Output.of(spark, output_dir, "truncate_or_replace_outliers").write(tables)
    cell_sql = f"struct({OUTSIDE} AS is_outlier, {TRUNCATED} AS truncated_value, {REPLACED} AS replaced_value)"
    cells = data.rows.selectExpr(
        data.id_column,
        TAG,
        f"posexplode({sql_array(fences.formulas(cell_sql).values())})",
    )
    return cells.select(
        data.id_column, name_at(data.features, "pos").alias("feature"), TAG, "col.*"
    )
