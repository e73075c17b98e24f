"""Missing value imputation. All rows, columns and non-missing values are preserved."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from tabwright.functions.columns import (
    column,
    finite_or_null,
    melt_text,
    name_at,
    restore_variable_names,
    nan_to_null,
    null_count,
    numeric_columns,
    quoted,
    sql_array,
    sql_number,
)
from tabwright.operators.neighbours.join import knn_join


class FillValues(NamedTuple):
    """A column's kind and its fill value for each strategy: numbers for numeric columns, otherwise strings."""

    kind: str
    frequent: float | str
    constant: float | str


@dataclass(frozen=True)
class Imputer:
    """Imputer that uses the mean or -1 for non-binary numeric columns, and the mode or a placeholder for the rest."""

    fills: Mapping[str, FillValues]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Imputer:
        """Compute fill values for the given numeric, string and boolean columns, skipping all-null columns."""
        numeric_cols = numeric_columns(df)
        n = col("count")
        numeric_value = when(
            col("variable").isin(numeric_cols), col("value").cast("double")
        )
        counts = restore_variable_names(
            melt_text(df, columns).dropna().groupBy("variable", "value").count(),
            columns,
        )
        mode_expr = F.min(struct(-n, numeric_value.alias("number"), "value"))
        summaries = counts.groupBy("variable").agg(
            count("*"), F.sum(numeric_value * n) / F.sum(n), mode_expr
        )
        fills = {}
        for name, n_distinct, mean, mode in summaries.collect():
            if n_distinct == 2:
                fill = (
                    FillValues("binary", mode.number, 0.0)
                    if name in numeric_cols
                    else FillValues("binary", mode.value, "False")
                )
            else:
                fill = (
                    FillValues("numeric", mean, -1.0)
                    if name in numeric_cols
                    else FillValues("symbolic", mode.value, "NA")
                )
            fills[name] = fill
        return cls({name: fills[name] for name in columns if name in fills})

    def transform(self, df: DataFrame, strategy: str) -> DataFrame:
        """Impute using the ``frequent`` or ``constant`` strategy. Mean imputation widens integers to doubles."""
        if strategy not in ("frequent", "constant"):
            raise ValueError(f"Unknown filling strategy {strategy!r}.")
        imputed = {}
        for name, fill in self.fills.items():
            value = lit(getattr(fill, strategy))
            is_mean = strategy == "frequent" and fill.kind == "numeric"
            imputed[name] = coalesce(
                column(name), value if is_mean else value.cast(df.schema[name].dataType)
            )
        return nan_to_null(df).withColumns(imputed)


def compute_knn_fills(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    k: int = 5,
    cell_rows: int | None = None,
) -> DataFrame:
    """Estimate each missing value as the mean of its ``k`` nearest donors (Troyanskaya et al. 2001).

    A donor is a row with a value in that column. If there are none, the column mean is used.
    Returns ``(id_column, variable, n_donors, filled_value)``.
    """
    numeric_df = df.select(
        column(id_column), *[finite_or_null(name).alias(name) for name in columns]
    )
    mean_exprs = [avg(column(name)) for name in columns]
    n_rows, n_missing, *means = numeric_df.agg(
        count("*"), F.sum(null_count(columns)), *mean_exprs
    ).first()
    vector_sql = sql_array(
        f"coalesce({quoted(name)}, {sql_number(math.nan)})" for name in columns
    )
    donors = numeric_df.selectExpr(
        f"{quoted(id_column)} AS id",
        f"{vector_sql} AS vector",
        f"{vector_sql} AS point",
    )
    exploded = numeric_df.where(null_count(columns) > 0).selectExpr(
        f"{quoted(id_column)} AS row_id",
        f"{vector_sql} AS point",
        f"posexplode({vector_sql}) AS (axis, value)",
    )
    # Build one k-NN query per missing value. Infinity marks the coordinate that donors must have.
    queries = exploded.where("isnan(value)").selectExpr(
        "concat(axis, ':', row_id) AS id",
        f"transform(point, (x, i) -> IF(i = axis, {sql_number(math.inf)}, x)) AS vector",
        "row_id",
        "axis",
    )
    neighbours = knn_join(
        queries,
        donors,
        k,
        ["euclidean_with_gaps"],
        sizes=(n_missing or 0, n_rows),
        cell_rows=cell_rows,
    )
    donor_mean = expr(
        "try_divide(aggregate(neighbours, 0D, (total, donor) -> total + donor.point[axis]), size(neighbours))"
    )
    return neighbours.select(
        col("row_id").alias(id_column),
        name_at(columns, "axis").alias("variable"),
        size("neighbours").alias("n_donors"),
        coalesce(donor_mean, expr(sql_array(map(sql_number, means)) + "[axis]")).alias(
            "filled_value"
        ),
    )


def apply_fills(
    df: DataFrame, id_column: str, columns: Sequence[str], fills: DataFrame
) -> DataFrame:
    """Replace missing values with the output of :func:`compute_knn_fills`. Imputed columns become doubles."""
    fills_by_row = fills.groupBy(column(id_column)).agg(
        map_from_entries(collect_list(struct("variable", "filled_value"))).alias(
            "_fills"
        )
    )
    joined = df.join(fills_by_row, id_column, "left")
    imputed = joined.withColumns(
        {name: coalesce(finite_or_null(name), col("_fills")[name]) for name in columns}
    )
    return imputed.select(*map(column, df.columns))
