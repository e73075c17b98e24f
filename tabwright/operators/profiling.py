"""Data profiling: shape, column statistics and missing values. The scan count is independent of the column count.

With ``by``, each group is profiled independently. The grouping columns are not profiled themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    coalesce,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    try_divide,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tabwright.functions.columns import (
    all_not_null,
    column,
    columns_of_type,
    equal_width_bin,
    finite_or_null,
    melt_numeric,
    melt_text,
    name_at,
    restore_variable_names,
    nan_to_null,
    non_finite_to_null,
    null_count,
    numeric_columns,
    quoted,
    sql_array,
)
from tabwright.functions.text import parse_strictly
from tabwright.functions.times import parse_iso_date, parse_us_timestamp
from tabwright.operators.correlation import group_by_group, runs_by_key
from tabwright.operators.joins import align_join, lookup_join, union_all
from tabwright.operators.sampling import exact_share
from tabwright.runtime import (
    ROWS_PER_TASK,
    materialize,
    small_table,
    spread,
    task_count,
)

# Placeholder strings treated as missing values, compared in upper case.
MISSING_SENTINELS = ("UNKNOWN", "UNABLE TO DETERMINE", "NOT APPLICABLE", "?", "MISSING")
ID_LIKE_SHARE = 0.9

# Sketch sizes for a standard error of 0.8% in distinct counts and a rank error below 0.04% in quantiles.
_HLL_LOG2_BUCKETS, _KLL_ITEMS = 14, 8_192
_SKETCH_GROUPS = 512
_ROW_BUCKETS = 4_096


def count_non_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the per-column count of values that are neither null nor NaN."""
    n_rows, *counts = (
        nan_to_null(df)
        .agg(F.count("*"), *[F.count(column(name)) for name in df.columns])
        .first()
    )
    return n_rows, dict(zip(df.columns, counts))


def physical_types(df: DataFrame) -> dict[str, int]:
    """Count the columns of each Spark data type."""
    return dict(Counter(data_type for _, data_type in df.dtypes))


def shape(df: DataFrame) -> dict[str, int]:
    """Return the row and column counts."""
    return {"rows": df.count(), "columns": len(df.columns)}


def column_ranges(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's finite minimum and maximum per group, as the arrays ``_lows`` and ``_highs``."""
    lows, highs = (
        array(*[agg_fn(finite_or_null(name)) for name in cols])
        for agg_fn in (F.min, F.max)
    )
    return materialize(df.groupBy(*by).agg(lows.alias("_lows"), highs.alias("_highs")))


def _attach_group_ranges(
    df: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    if by:
        return lookup_join(df, ranges, by)
    return df.withColumns(
        {
            name: lit(vals).cast("array<double>")
            for name, vals in ranges.first().asDict().items()
        }
    )


def find_possible_leaks(df: DataFrame, target: str) -> list[str]:
    """Return other columns whose name contains the target's name, which may indicate target leakage."""
    return [
        name for name in df.columns if name != target and target.lower() in name.lower()
    ]


def id_like_columns(
    df: DataFrame, min_distinct_share: float = ID_LIKE_SHARE
) -> DataFrame:
    """Flag likely numeric IDs by exact distinct count (``nearly_unique``) or name (``named_id``), one row per column."""
    distinct_values = melt_text(df, df.columns).dropna().distinct()
    n_rows = df.count()
    n_distinct = Counter(dict(distinct_values.groupBy("variable").count().collect()))
    rows = []
    for i, name in enumerate(df.columns):
        is_numeric = name in numeric_columns(df)
        nearly_unique = (
            is_numeric and n_distinct[i] >= exact_share(min_distinct_share) * n_rows
        )
        named_id = is_numeric and "id" in name.lower().split("_")
        rows.append(
            (
                name,
                n_rows,
                n_distinct[i],
                nearly_unique,
                named_id,
                not (nearly_unique or named_id),
            )
        )
    flags_ddl = "nearly_unique boolean, named_id boolean, kept boolean"
    return small_table(
        df.sparkSession,
        rows,
        f"variable string, n_rows long, n_distinct long, {flags_ddl}",
    )


def variable_profile(
    df: DataFrame, sentinels: Sequence[str] = MISSING_SENTINELS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its inferred kind and its distinct, null and sentinel value counts.

    The kind is the first match among ``binary`` (two values), ``numeric``, ``date`` and ``symbolic``.
    Strings are parsed once per distinct value, not once per row.
    """
    variable = F.col("variable")
    value = F.col("value")
    n = F.col("n")
    cols = df.drop(*by).columns
    counts = restore_variable_names(
        melt_text(df, cols, by)
        .groupBy(*by, variable, value)
        .agg(F.count("*").alias("n")),
        cols,
    )
    if not by:
        counts = counts.union(
            small_table(
                df.sparkSession,
                [(c, None, 0) for c in cols],
                counts.schema.toNullable(),
            )
        )
    date_cols = columns_of_type(df, (DateType, TimestampType, TimestampNTZType))
    is_numeric = (
        variable.isin(numeric_columns(df))
        | parse_strictly(value, DoubleType()).isNotNull()
    )
    is_date = (
        variable.isin(date_cols)
        | parse_us_timestamp(value).isNotNull()
        | parse_iso_date(value).isNotNull()
    )
    kind = (
        when(F.count(value) == 2, "binary")
        .when(bool_and(value.isNull() | is_numeric), "numeric")
        .when(bool_and(value.isNull() | is_date), "date")
        .otherwise("symbolic")
    )
    n_sentinels = F.sum(when(upper(value).isin(*sentinels), n).otherwise(0))
    profile = counts.groupBy(*by, variable).agg(
        kind.alias("kind"),
        F.sum(n).alias("n_rows"),
        F.count(value).alias("n_distinct"),
        F.sum(when(value.isNull(), n)).alias("n_null"),
        when(kind.isin("binary", "symbolic"), n_sentinels)
        .otherwise(0)
        .alias("n_implicit"),
    )
    rank_window = Window.partitionBy(*by, "n_rows").orderBy(
        (F.col("n_null") + F.col("n_implicit")).desc(), variable
    )
    return profile.select(
        *by,
        variable,
        "kind",
        F.count("*")
        .over(Window.partitionBy(*by, "n_rows", "kind"))
        .cast("int")
        .alias("kind_count"),
        "n_rows",
        "n_distinct",
        "n_null",
        "n_implicit",
        row_number().over(rank_window).alias("missing_rank"),
        (F.col("n_distinct") >= ID_LIKE_SHARE * F.col("n_rows")).alias("id_like"),
    )


def value_counts(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), top_n: int | None = None
) -> DataFrame:
    """Count each non-null ``value`` per ``variable``, returning ``n``, ``share`` and the variable's ``n_distinct``.

    ``top_n`` keeps only the most frequent values, ranked in ``rank_no`` with ties broken by ascending string
    order. Spark applies the limit within each task before the final ranking.
    """
    keys = [*by, "variable"]
    values = melt_text(df, cols, by).where(F.col("value").isNotNull())
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*keys).agg(
        F.sum("n").alias("_total"), F.count("*").alias("n_distinct")
    )
    if top_n is not None:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("n"), "value"))
        counts = counts.withColumn("rank_no", rank).where(F.col("rank_no") <= top_n)
    # Without groups, the totals have one row per column and are small enough to broadcast.
    joined = align_join(counts, totals if by else broadcast(totals), keys)
    return (
        restore_variable_names(joined, cols)
        .withColumn("share", F.col("n") / F.col("_total"))
        .drop("_total")
    )


def level_counts(df: DataFrame, levels: Mapping[str, Column]) -> DataFrame:
    """Compute record counts and shares independently for each level of a calendar or hierarchy."""
    counts = value_counts(
        df.select([level.alias(name) for name, level in levels.items()]), list(levels)
    )
    return counts.select(
        F.col("variable").alias("level_name"),
        F.col("value").alias("level_value"),
        "n",
        "share",
    )


def histograms(
    df: DataFrame, cols: Sequence[str], bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histogram counts and densities for each column, including empty bins."""
    ranges = column_ranges(df, cols, by)
    keys = [*by, "variable", "bin_no"]
    low, high = (
        F.col(bounds_col)[F.col("variable")] for bounds_col in ("_lows", "_highs")
    )
    margin = when(low == high, 0.5).otherwise(0.0)
    low, high = low - margin, high + margin
    values = _attach_group_ranges(melt_numeric(df, cols, by), ranges, by)
    counts = (
        values.withColumn("bin_no", equal_width_bin(F.col("value"), low, high, bins))
        .groupBy(*keys)
        .count()
    )
    variables = ranges.withColumn(
        "variable", explode(lit(list(range(len(cols)))))
    ).where(low.isNotNull())
    n = coalesce("count", lit(0))
    width = (high - low) / bins
    bin_low = low + F.col("bin_no") * width
    return align_join(
        variables.withColumn("bin_no", explode(lit(list(range(bins))))), counts, keys
    ).select(
        *by,
        name_at(cols).alias("variable"),
        "bin_no",
        bin_low.alias("bin_low"),
        (bin_low + width).alias("bin_high"),
        n.alias("n"),
        try_divide(n, F.sum(n).over(Window.partitionBy(*by, "variable")) * width).alias(
            "density"
        ),
    )


def pair_sparsity(
    df: DataFrame,
    cols: Sequence[str],
    label: str | None = None,
    bins: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count complete rows per class and 2D grid cell for every column pair, as input for a scatter matrix."""
    cols, label_cols = sorted(cols), [label] if label else []
    clean_df = df.select(
        *[finite_or_null(name).alias(name) for name in cols],
        *map(column, label_cols),
        *by,
    )
    clean_df = clean_df.where(all_not_null([*cols, *label_cols]))
    lows, highs = F.col("_lows"), F.col("_highs")
    bin_exprs = [
        coalesce(equal_width_bin(column(name), lows[i], highs[i], bins), lit(0)).alias(
            f"_bin_{i}"
        )
        for i, name in enumerate(cols)
    ]
    with_ranges = _attach_group_ranges(clean_df, column_ranges(clean_df, cols, by), by)
    counts = _cell_counts(with_ranges, [*by, *label_cols], bin_exprs, bins)
    counts = materialize(counts.withColumn("_pair", expr(f"_cell div {bins**2}")))
    occupancy = counts.groupBy(*by, "_pair").agg(
        (count_distinct("_cell") / bins**2).alias("occupied_share")
    )
    pair_indices = {
        "_x": expr(f"int(_pair div {len(cols)})"),
        "_y": expr(f"int(_pair % {len(cols)})"),
    }
    return (
        align_join(counts, occupancy, [*by, "_pair"])
        .withColumns(pair_indices)
        .select(
            *by,
            name_at(cols, "_x").alias("var_x"),
            name_at(cols, "_y").alias("var_y"),
            expr(f"int(_cell div {bins} % {bins}) AS bin_x"),
            expr(f"int(_cell % {bins}) AS bin_y"),
            *map(column, label_cols),
            "n",
            "occupied_share",
        )
    )


def _cell_counts(
    df: DataFrame, keys: Sequence[str], bin_exprs: Sequence[Column], bins: int
) -> DataFrame:
    """Return ``(keys..., _cell, n)``, where ``_cell`` encodes a column pair and a 2D grid cell as one integer.

    Counts are pre-aggregated per group within each task to avoid exploding every row once per column pair.
    """
    pairs = list(combinations(range(len(bin_exprs)), 2))
    pair_ids = np.array([x * len(bin_exprs) + y for x, y in pairs], np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batches in runs_by_key(batches):
            counts = np.zeros((len(pairs), bins**2), np.int64)
            for batch in group_batches:
                bin_indices = [
                    bin_col.to_numpy().astype(np.intp) for bin_col in batch.columns[2:]
                ]
                for pair_counts, (x, y) in zip(counts, pairs):
                    np.add.at(pair_counts, bin_indices[x] * bins + bin_indices[y], 1)
            pair, cell = counts.nonzero()
            group = batch["group"].take(np.zeros(len(pair), int))
            yield pa.record_batch(
                {
                    "group": group,
                    "_cell": pair_ids[pair] * bins**2 + cell,
                    "n": counts[pair, cell],
                }
            )

    grouped = group_by_group(df, keys, bin_exprs)
    partials = grouped.mapInArrow(
        count_partition,
        StructType(
            [grouped.schema["group"], *StructType.fromDDL("_cell long, n long")]
        ),
    )
    return partials.groupBy(
        *[F.col("group")[name].alias(name) for name in keys], "_cell"
    ).agg(F.sum("n").alias("n"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``.

    Map-side aggregation does not help with mostly distinct rows and would exhaust the scan task's memory. Rows are
    therefore hash-partitioned into fixed-size tasks first, except for buckets skewed by a very frequent row.
    """
    cols = list(map(column, df.columns))
    count_expr = F.count("*").alias("copies")
    hashed = df.withColumn("_hash", xxhash64(*cols))
    bucket = pmod("_hash", lit(_ROW_BUCKETS))
    bucket_sizes = dict(hashed.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    is_skewed = bucket.isin(
        [
            index
            for index, n in bucket_sizes.items()
            if n > n_rows / _ROW_BUCKETS + ROWS_PER_TASK
        ]
    )
    repartitioned = hashed.where(~is_skewed).repartition(
        task_count(df.sparkSession, n_rows), "_hash"
    )
    count_dfs = [
        part.groupBy("_hash", *cols).agg(count_expr)
        for part in (repartitioned, hashed.where(is_skewed))
    ]
    return union_all(count_dfs).drop("_hash")


def missing_by_class(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count missing cells, incomplete rows and duplicate rows per class, ignoring entirely empty columns.

    ``class_lost`` flags classes that would disappear if incomplete rows were dropped.
    """
    non_empty_cols = [
        name for name, count in count_non_missing(df.drop(*by))[1].items() if count
    ]
    distinct_df = distinct_rows(
        nan_to_null(df).select(
            *map(column, dict.fromkeys([*by, *non_empty_cols, label]))
        )
    )
    copies = F.col("copies")
    n_missing = F.col("_gaps")
    n_incomplete = F.sum(when(n_missing > 0, copies).otherwise(0))
    class_value = coalesce(column(label).cast("string"), lit("(none)")).alias(
        "class_value"
    )
    by_class = distinct_df.withColumn("_gaps", null_count(non_empty_cols)).groupBy(
        *by, class_value
    )
    return by_class.agg(
        lit(len(non_empty_cols)).alias("n_columns"),
        F.sum(copies).alias("n_rows"),
        F.sum(copies * n_missing).alias("missing_cells"),
        n_incomplete.alias("incomplete_rows"),
        F.sum(copies - 1).alias("duplicate_rows"),
        (n_incomplete == F.sum(copies)).alias("class_lost"),
    )


def approximate_profile(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for ``numeric_cols`` using HLL and KLL sketches.

    Only sketches are shuffled, and they are merged in two stages so that no single task receives them all.
    """
    sketch_exprs, profile_exprs = [], []
    for i, name in enumerate(df.columns):
        col = quoted(name)
        summary_sql = "array_repeat(double(NULL), 5)"
        sketch_exprs += [
            f"count({col}) AS n{i}",
            f"hll_sketch_agg(IF({col} IS NULL, NULL, xxhash64({col})), {_HLL_LOG2_BUCKETS}) AS hll{i}",
        ]
        if name in numeric_cols:
            sketch_exprs += [
                f"double(min({col})) AS min{i}",
                f"double(max({col})) AS max{i}",
                f"kll_sketch_agg_double(double({col}), {_KLL_ITEMS}) AS kll{i}",
            ]
            quartiles = f"kll_sketch_get_quantile_double(kll_merge_agg_double(kll{i}), array(0.25D, 0.5D, 0.75D))"
            summary_sql = f"IF(sum(n{i}) > 0, concat(array(min(min{i})), {quartiles}, array(max(max{i}))), {summary_sql})"
        profile_exprs.append(
            f"(coalesce(sum(n{i}), 0), hll_sketch_estimate(hll_union_agg(hll{i})), {summary_sql})"
        )
    clean_df = non_finite_to_null(spread(df, df.count())).withColumn(
        "_group", spark_partition_id() % _SKETCH_GROUPS
    )
    merged = (
        clean_df.groupBy("_group")
        .agg(*map(expr, sketch_exprs))
        .agg(expr(f"{sql_array(profile_exprs)} AS profiles"))
    )
    profiles = restore_variable_names(
        merged.selectExpr("posexplode_outer(profiles) AS (variable, profile)"),
        df.columns,
    )
    return profiles.selectExpr(
        "variable",
        "profile.col1 AS n",
        "least(profile.col1, profile.col2) AS approx_distinct",
        *[
            f"profile.col3[{index}] AS {name}"
            for index, name in enumerate(("min_value", "q1", "q2", "q3", "max_value"))
        ],
    )
