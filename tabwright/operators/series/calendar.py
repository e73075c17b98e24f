"""Calendar operations for time series: timestamp assembly, regular grids, resampling and period aggregation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tabwright.functions.columns import alias_columns
from tabwright.functions.features import map_values
from tabwright.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_UNIT,
    add_seconds,
    time_bucket_index,
    bucket_start,
    day_in_month,
    micros_between,
    parse_clock,
    period_start,
    seconds_between,
    integer_divide,
)
from tabwright.operators.distributions import Distribution
from tabwright.operators.ordering import expand_range
from tabwright.operators.series.frame import Series
from tabwright.runtime import materialize

AGGREGATORS = {"sum": F.sum, "mean": avg}


def assemble_timestamps(
    df: DataFrame,
    line_col: str,
    day_col: str,
    time_col: str,
    months: Mapping[int, dt.date],
) -> DataFrame:
    """Add ``ts`` and a ``status`` of ``ok``, ``bad_day`` or ``bad_clock`` to records that have no month field.

    ``months`` maps each month's first line number to its start date; earlier lines belong to the first month.
    """
    start_lines = sorted(months)
    month = lit(months[start_lines[0]])
    for start_line in start_lines[1:]:
        month = when(col(line_col) >= start_line, months[start_line]).otherwise(month)
    parsed = df.withColumns(
        {
            "_date": day_in_month(month, col(day_col)),
            "_seconds": parse_clock(col(time_col)),
        }
    )
    status = F.expr(
        "CASE WHEN _date IS NULL THEN 'bad_day' WHEN _seconds IS NULL THEN 'bad_clock' ELSE 'ok' END"
    )
    ts = add_seconds(col("_date").cast("timestamp_ntz"), col("_seconds"))
    return parsed.withColumns({"status": status, "ts": ts}).drop("_date", "_seconds")


def regularize(df: DataFrame, keys: Sequence[str], step_seconds: int) -> DataFrame:
    """Reindex each series to a regular grid over its time range, flagging rows present in ``df`` as ``observed``."""
    n_steps = (
        integer_divide(seconds_between(F.min("ts"), F.max("ts")), step_seconds) + 1
    )
    bounds = df.groupBy(*keys).agg(F.min("ts").alias("_first"), n_steps.alias("_steps"))
    ts = add_seconds(col("_first"), col("_step") * step_seconds)
    grid = expand_range(bounds, col("_steps"), "_step").select(*keys, ts.alias("ts"))
    return grid.join(
        df.withColumn("observed", lit(True)), [*keys, "ts"], "left"
    ).fillna({"observed": False})


def series_coverage(series: Series, step_seconds: int) -> DataFrame:
    """Report each series' time range, step (if constant) and coverage of a grid starting at its first timestamp."""
    with_start = series.with_summary({"first_ts": F.min("ts")})
    gaps = with_start.with_window(
        lambda window: {"_gap": micros_between(lag("ts").over(window), col("ts"))}, 1
    )
    on_grid = (
        micros_between(col("first_ts"), col("ts")) % (step_seconds * MICROS_PER_SECOND)
        == 0
    )
    aggs = {
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "span_seconds": seconds_between(F.min("ts"), F.max("ts")),
        "step_seconds": F.expr(
            f"IF(n >= 3 AND min(_gap) = max(_gap), min(_gap) div {MICROS_PER_SECOND}, NULL)"
        ),
        "_on_grid": count_if(on_grid),
    }
    summary = gaps.summarise(aggs).withColumn(
        "grid_slots", F.expr(f"span_seconds div {step_seconds} + 1")
    )
    return summary.selectExpr(
        "* EXCEPT (n_train, _on_grid)",
        "grid_slots - _on_grid AS missing_slots",
        "n - _on_grid AS off_grid",
        "100 * (grid_slots - _on_grid) / n AS missing_pct_observed",
        "100 * (grid_slots - _on_grid) / grid_slots AS missing_pct_grid",
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    grains: Sequence[str],
    how: str = "sum",
) -> Series:
    """Resample each series to all ``grains``, adding ``grain`` as the last key. See :func:`aggregate_time_buckets`."""
    if unknown := set(grains) - set(SECONDS_PER_UNIT):
        raise ValueError(
            f"Unknown grains {sorted(unknown)}; choose from {list(SECONDS_PER_UNIT)}."
        )
    exploded = df.withColumn("grain", explode(lit(list(grains))))
    return aggregate_time_buckets(exploded, [*keys, "grain"], values, lit(False), how)


def aggregate_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    is_test: Column,
    how: str = "sum",
) -> Series:
    """Sum or average values in time buckets sized by the ``grain`` key, from each split's first bucket to its last.

    ``n_values`` is the bucket's row count. Empty buckets have a sum of 0 and a null mean. The train and test
    splits are bucketed separately, so the bucket at their boundary may appear in both.
    """
    bucket_seconds = map_values(col("grain"), SECONDS_PER_UNIT)
    bucketed = df.withColumns(
        {"_test": is_test, "_bucket": time_bucket_index(col("ts"), bucket_seconds)}
    )
    value_aggs = [AGGREGATORS[how](name).alias(name) for name in values]
    grouped = bucketed.groupBy(*keys, "_test", "_bucket")
    aggregated = materialize(grouped.agg(count("*").alias("n_values"), *value_aggs))
    train = "IF(_test, NULL, _bucket)"
    test = "IF(_test, _bucket, NULL)"
    n_train, n_test = (
        f"coalesce(max({bucket}) - min({bucket}) + 1, 0)" for bucket in (train, test)
    )
    bound_aggs = {
        "_train": f"min({train})",
        "_test_from": f"min({test})",
        "n_train": n_train,
        "n": f"{n_train} + {n_test}",
    }
    bounds = aggregated.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in bound_aggs.items()]
    )
    grid = expand_range(bounds, col("n"), "row_index").selectExpr(
        *keys,
        "row_index",
        "n",
        "n_train",
        "row_index >= n_train AS _test",
        "row_index + IF(row_index < n_train, _train, _test_from - n_train) AS _bucket",
    )
    zero_fill_cols = ["n_values", *values] if how == "sum" else ["n_values"]
    filled = grid.join(aggregated, [*keys, "_test", "_bucket"], "left").fillna(
        0, zero_fill_cols
    )
    result = filled.withColumn("ts", bucket_start(col("_bucket"), bucket_seconds)).drop(
        "_test", "_bucket"
    )
    return Series(result, tuple(keys), tuple(values))


def aggregate_periods(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    periods: Sequence[str],
    aggs: Mapping[str, Column | str],
) -> DataFrame:
    """Aggregate by calendar period, identified by ``period_kind`` and ``period_start``; empty periods are omitted.

    Each aggregate is a column expression or the name of a SQL function to apply to ``value_col``. ``median``
    is exact and, unlike Spark's built-in, does not collect a period's values in a single task.
    """
    period_structs = [
        struct(
            lit(kind).alias("period_kind"),
            period_start(col("ts"), kind).alias("period_start"),
        )
        for kind in periods
    ]
    exploded = df.select("*", inline(array(*period_structs)))
    group_cols = [*keys, "period_kind", "period_start"]
    medians = {
        name: 0.5
        for name, agg in aggs.items()
        if isinstance(agg, str) and agg == "median"
    }
    native_aggs = {
        name: call_function(agg, col(value_col)) if isinstance(agg, str) else agg
        for name, agg in aggs.items()
        if name not in medians
    }
    result = exploded.groupBy(*group_cols).agg(
        count("*").alias("_rows"), *alias_columns(native_aggs)
    )
    if medians:
        result = result.join(
            Distribution.of(exploded, value_col, group_cols)
            .describe(medians)
            .select(*group_cols, *medians),
            group_cols,
        )
    return result.select(*group_cols, *aggs)
