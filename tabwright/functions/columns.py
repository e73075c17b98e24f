"""Helpers for naming, selecting and reshaping columns, and for handling missing values."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    floor,
    from_json,
    lit,
    posexplode,
    try_divide,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Indicator column names can contain spaces, dots and commas."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col(quoted(name))


def sql_number(value: float | None) -> str:
    """Format a double as a SQL expression without loss of precision."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)"
        if math.isfinite(value)
        else f"CAST('{float(value)}' AS DOUBLE)"
    )


def sql_array(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return "array(" + ", ".join(elements) + ")"


def sql_sum(terms: Iterable[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow even with hundreds of terms."""
    terms = list(terms)
    if len(terms) <= 2:
        return "(" + (" + ".join(terms) or "0") + ")"
    middle = len(terms) // 2
    return f"({sql_sum(terms[:middle])} + {sql_sum(terms[middle:])})"


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns with the given Spark types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of integer, decimal and floating-point columns. Booleans are excluded."""
    return columns_of_type(df, NumericType, exclude)


def float_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of float and double columns, which can contain NaN."""
    return columns_of_type(df, (DoubleType, FloatType), exclude)


def categorical_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of string and boolean columns."""
    return columns_of_type(df, (StringType, BooleanType), exclude)


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = f"CAST({quoted(name)} AS DOUBLE)"
    return expr(f"IF(abs({value}) < {sql_number(math.inf)}, {value}, NULL)")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above all numbers and propagate it through sums."""
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns(df)}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite_or_null(name) for name in float_columns(df)})


def null_count(names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(sql_sum(f"int({quoted(name)} IS NULL)" for name in names))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all given columns are non-null, using a predicate that can be pushed down to a Parquet scan."""
    return expr(
        " AND ".join(["true", *(f"{quoted(name)} IS NOT NULL" for name in names)])
    )


def vector(names: Iterable[str]) -> Column:
    """Assemble the given columns into an array of doubles."""
    return expr(sql_array(f"double({quoted(name)})" for name in names))


def equal_width_bin(
    value: Column, low: Column | float, high: Column | float, n_bins: int
) -> Column:
    """Return a value's zero-based bin index in ``low..high``. The last bin is closed; a zero-width range gives null."""
    bin_index = floor(try_divide(n_bins * (value - low), lit(high) - low))
    return when(bin_index >= n_bins, n_bins - 1).otherwise(bin_index).cast("int")


def position_in(value: Column, items: Sequence) -> Column:
    """Return the zero-based index of a value in a short list, or -1 if it is not found."""
    return (array_position(lit(list(items)), value) - 1).cast("int")


def melt_array(
    df: DataFrame, values: Column, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into ``(id_columns..., variable, value)`` rows, so many columns can be processed in one scan.

    ``variable`` is the element's index, which is cheaper to group by than a name. Unlike ``unpivot``,
    this generates code for downstream operators once rather than once per column.
    """
    return df.select(
        *map(column, id_columns), posexplode(values).alias("variable", "value")
    )


def melt_numeric(
    df: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with :func:`melt_array`. Non-finite values become null."""
    return melt_array(df, vector(names), id_columns).withColumn(
        "value", finite_or_null("value")
    )


def melt_text(
    df: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type as strings with :func:`melt_array`. NaN becomes null and -0.0 becomes 0.0."""
    float_names = set(float_columns(df))
    normalised = (
        f"nanvl({quoted(name)}, NULL) + 0" if name in float_names else quoted(name)
        for name in names
    )
    return melt_array(
        df, expr(sql_array(f"string({value})" for value in normalised)), id_columns
    )


def name_at(names: Iterable[str], index_column: str = "variable") -> Column:
    """Look up the entry of ``names`` at the index stored in ``index_column``."""
    return from_json(lit(json.dumps(list(names))), "array<string>")[col(index_column)]


def restore_variable_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the indices produced by :func:`melt_array` with column names. Best applied after aggregation."""
    return df.withColumn("variable", name_at(names))
