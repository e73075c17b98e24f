"""Data cleaning operators that drop unusable columns and rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, nullif
from pyspark.sql.types import StringType

from tabwright.functions.columns import (
    all_not_null,
    column,
    columns_of_type,
    float_columns,
    numeric_columns,
    quoted,
    sql_sum,
)
from tabwright.operators.encoding import sorted_codes, with_codes
from tabwright.operators.profiling import id_like_columns, count_non_missing
from tabwright.operators.sampling import exact_share

log = logging.getLogger(__name__)


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the named columns, for example to prevent label leakage. Names not in ``df`` are ignored."""
    return df.select([column(name) for name in df.columns if name not in names])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns in which every value is missing. An empty DataFrame keeps all its columns."""
    n_rows, non_missing_counts = count_non_missing(df)
    return drop_columns(
        df, [name for name, count in non_missing_counts.items() if n_rows and not count]
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    not_nan_predicates = [f"NOT isnan({quoted(name)})" for name in float_columns(df)]
    return df.where(all_not_null(df.columns)).where(
        " AND ".join(["true", *not_nan_predicates])
    )


def drop_id_like_columns(df: DataFrame, by_name: bool = False) -> DataFrame:
    """Drop numeric columns with nearly unique values or, if ``by_name`` is set, with the word ``id`` in their name."""
    flagged_df = id_like_columns(df).where("named_id" if by_name else "nearly_unique")
    return drop_columns(df, [row.variable for row in flagged_df.collect()])


def drop_sparse(
    df: DataFrame,
    column_share: float = 0.1,
    row_share: float = 0.0,
    ids: Collection[str] = (),
) -> DataFrame:
    """Drop columns, then rows, that fall below the completeness thresholds.

    A column must be non-missing in at least ``column_share`` of the rows. A row's non-missing count over the
    retained columns must be at least ``row_share`` of the original column count. The ``ids`` columns are
    always retained and excluded from all counts. Values are not modified.
    """
    n_rows, non_missing_counts = count_non_missing(drop_columns(df, ids))
    retained_cols = [
        name
        for name, count in non_missing_counts.items()
        if count >= exact_share(column_share) * n_rows
    ]
    float_cols = set(float_columns(df))
    non_missing_sql = sql_sum(
        f"int({f'nanvl({quoted(name)}, NULL)' if name in float_cols else quoted(name)} IS NOT NULL)"
        for name in retained_cols
    )
    min_count = math.ceil(exact_share(row_share) * len(non_missing_counts))
    return drop_columns(df, set(non_missing_counts) - set(retained_cols)).where(
        expr(non_missing_sql) >= min_count
    )


def clean_for_classification(df: DataFrame, target: str) -> DataFrame:
    """Drop empty columns and incomplete rows, label-encode a non-numeric target and keep only numeric columns."""
    empty_to_null = {
        name: nullif(column(name), lit("")) for name in columns_of_type(df, StringType)
    }
    clean_df = drop_incomplete_rows(drop_empty_columns(df.withColumns(empty_to_null)))
    if target not in clean_df.columns:
        log.warning("The target column %r is absent.", target)
    elif target not in numeric_columns(clean_df):
        clean_df = with_codes(clean_df, {target: sorted_codes(clean_df, target)})
    return clean_df.select(
        [column(name) for name in df.columns if name in numeric_columns(clean_df)]
    )
