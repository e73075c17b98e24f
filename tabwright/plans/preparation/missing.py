"""Drop or impute missing values in the crash reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, broadcast, lit, when

from tabwright.functions.columns import (
    column,
    melt_text,
    restore_variable_names,
    nan_to_null,
    null_count,
    numeric_columns,
)
from tabwright.operators.cleaning import drop_sparse
from tabwright.operators.imputation import Imputer, apply_fills, compute_knn_fills
from tabwright.runtime import materialize, small_table
from tabwright.sources.output import Output
from tabwright.sources.tables import load


def drop_by_completeness(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    column_share: float = 0.1,
    row_share: float = 0.9,
) -> DataFrame:
    """Drop columns, then rows, below the completeness thresholds and return each remaining row's missing fields."""
    crashes = load(spark, source, "crashes")
    output = Output.of(spark, output_dir, "drop_by_completeness")
    filtered = output.keep(
        "kept.parquet", drop_sparse(crashes, column_share, row_share, ids=["crash_id"])
    )
    columns = sorted(filtered.drop("crash_id").columns)
    dropped_columns = sorted(set(crashes.columns) - set(filtered.columns))
    null_columns = array(*[when(column(name).isNull(), name) for name in columns]).cast(
        "array<string>"
    )
    return nan_to_null(filtered).select(
        "crash_id",
        (len(columns) - null_count(columns)).alias("n_present"),
        array_compact(null_columns).alias("still_missing"),
        lit(dropped_columns).cast("array<string>").alias("dropped_columns"),
    )


def impute_by_filling(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Impute with the frequent and constant strategies, save both tables and return both values per missing cell."""
    crashes = load(spark, source, "crashes")
    imputer = Imputer.fit(crashes, crashes.drop("crash_id", "crash_date").columns)
    imputed = {
        f"{strategy}.parquet": imputer.transform(crashes, strategy)
        for strategy in ("frequent", "constant")
    }
    Output.of(spark, output_dir, "impute_by_filling").write(imputed)
    rows = []
    for name, (kind, frequent, constant) in imputer.fills.items():
        suffix = "text" if isinstance(constant, str) else "number"
        rows.append(
            {
                "variable": name,
                "kind": kind,
                f"frequent_{suffix}": frequent,
                f"constant_{suffix}": constant,
            }
        )
    value_schema = "frequent_number double, constant_number double, frequent_text string, constant_text string"
    fill_values = small_table(
        spark, rows, f"variable string, kind string, {value_schema}"
    )
    nulls = restore_variable_names(
        melt_text(crashes, crashes.columns, ["crash_id"]).where("value IS NULL"),
        crashes.columns,
    )
    # The fill values have one row per column, so they are small enough to broadcast.
    return nulls.join(broadcast(fill_values), "variable").select(
        "crash_id", *fill_values.columns
    )


def impute_knn(
    spark: SparkSession, source: str, output_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Impute each missing numeric crash value from the nearest neighbours that have it, and save the imputed table."""
    crashes = load(spark, source, "crashes")
    output = Output.of(spark, output_dir, "impute_knn")
    columns = numeric_columns(crashes, ["crash_id"])
    fill_values = materialize(compute_knn_fills(crashes, "crash_id", columns, k))
    output.write(
        {"filled.parquet": apply_fills(crashes, "crash_id", columns, fill_values)}
    )
    return fill_values
