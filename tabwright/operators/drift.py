"""Data drift detection between a baseline table and a new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from tabwright.functions.columns import melt_text, restore_variable_names
from tabwright.operators.joins import stack
from tabwright.runtime import materialize, small_table

MEAN_LIMIT = 0.1
STD_LIMIT = 0.2


def drift_report(
    old_df: DataFrame,
    new_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return one row of drift metrics per variable, computed over its non-null values.

    ``unseen_share`` is the fraction of new values absent from the old table, and ``share_distance`` is the total
    variation distance. ``drift`` flags numeric variables whose relative change in mean exceeds ``MEAN_LIMIT`` or
    whose relative change in standard deviation exceeds ``STD_LIMIT``. Undefined metrics are null, as are the shift
    metrics of categorical variables. Each table is scanned once, and only its value counts are shuffled.
    """
    columns = [*categorical_cols, *numeric_cols]
    melted = stack(
        {"old": melt_text(old_df, columns), "new": melt_text(new_df, columns)}, "side"
    ).dropna()
    counts = melted.groupBy("variable", "value").agg(
        *_for_old_and_new("count_if(side = '{s}') AS {s}")
    )
    numeric_value = when(
        col("variable") >= len(categorical_cols), col("value").cast("double")
    )
    counts = materialize(
        counts.select("variable", numeric_value.alias("x"), "old", "new")
    )
    moments = _for_old_and_new(
        "sum({s}) AS n_{s}", "try_divide(sum({s} * x), sum({s})) AS mean_{s}"
    )
    totals = counts.groupBy("variable").agg(*moments)
    # The totals have only one row per variable, so they are safe to broadcast.
    metrics = (
        counts.join(broadcast(totals), "variable")
        .groupBy(totals.columns)
        .agg(
            expr("try_divide(sum(IF(old = 0, new, 0)), n_new) AS unseen_share"),
            expr(
                "sum(abs(try_divide(old, n_old) - try_divide(new, n_new))) / 2 AS share_distance"
            ),
            *_for_old_and_new(
                "sqrt(try_divide(sum({s} * pow(x - mean_{s}, 2)), n_{s} - 1)) AS std_{s}"
            ),
        )
    )
    all_variables = small_table(
        old_df.sparkSession, [(i,) for i in range(len(columns))], "variable int"
    )
    report = (
        all_variables.join(metrics, "variable", "left")
        .fillna(0, ["n_old", "n_new"])
        .selectExpr(
            "variable",
            "n_old",
            "n_new",
            "unseen_share",
            "share_distance",
            "abs(try_divide(mean_new - mean_old, mean_old)) AS mean_shift",
            "abs(try_divide(mean_new - mean_old, std_old)) AS shift_in_std",
            "abs(try_divide(std_new - std_old, std_old)) AS std_shift",
        )
    )
    has_drift = (
        (col("mean_shift") > MEAN_LIMIT) | (col("std_shift") > STD_LIMIT)
    ).eqNullSafe(True)
    return restore_variable_names(
        report.withColumn(
            "drift", when(col("variable") >= len(categorical_cols), has_drift)
        ),
        columns,
    )


def _for_old_and_new(*templates: str) -> list[Column]:
    return [
        expr(template.format(s=side))
        for template in templates
        for side in ("old", "new")
    ]
