"""Stateful processing of late, duplicate and corrected counter messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabwright.functions.times import period_start
from tabwright.plans.datasets import COUNTER, COUNTS
from tabwright.streaming.feeds import PERIOD

_STATE_FIELDS = ("micros", "reading_id", "has_total", "total")
_STATE_SCHEMA = ", ".join(f"{name} array<long>" for name in _STATE_FIELDS)
_REVISIONS_SCHEMA = (
    "counter_id long, ts timestamp_ntz, has_total boolean, total long, changed boolean"
)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Stream the latest message and running ``n_versions`` count for each interval updated by a batch."""
    by_interval = messages.dropDuplicates([*COUNTER, "ts", "reading_id"]).groupBy(
        *COUNTER, "ts"
    )
    latest_exprs = [
        max_by(name, "reading_id").alias(name)
        for name in ("reading_id", "received_at", *COUNTS)
    ]
    return _with_day(by_interval.agg(*latest_exprs, count("*").alias("n_versions")))


def hourly_totals(messages: DataFrame) -> DataFrame:
    """Stream the count ``n``, sum and mean of current totals for each counter and hour updated by a batch.

    State for each hour holds its distinct messages: four readings plus any corrections.
    """
    hourly = _with_day(messages).groupBy(
        *COUNTER, PERIOD, period_start(col("ts"), "hour").alias("hour_start")
    )
    hourly = hourly.agg(
        sort_array(collect_set(struct("ts", "reading_id", "total"))).alias("seen")
    )
    latest_totals_sql = "array_compact(filter(seen, (message, place) -> NOT message.ts <=> get(seen, place + 1).ts).total)"
    metrics = {
        "n": size("totals").cast("long"),
        "total_sum": expr("aggregate(totals, 0L, (sum, x) -> sum + x)"),
    }
    metrics_df = hourly.withColumn("totals", expr(latest_totals_sql)).withColumns(
        metrics
    )
    return metrics_df.withColumn("total_mean", try_divide("total_sum", "n")).drop(
        "seen", "totals"
    )


def revised_days(messages: DataFrame) -> DataFrame:
    """Stream the current ``total`` of every interval for each counter and day changed by a batch.

    ``changed`` flags intervals whose total was inserted, updated or retracted. State is keyed by counter and day
    and holds one message per interval, so it stays small per key regardless of message volume.
    """
    total_exprs = ["isnotnull(total) AS has_total", "coalesce(total, 0) AS total"]
    by_day = _with_day(
        messages.selectExpr(*COUNTER, "ts", "reading_id", *total_exprs)
    ).groupBy(*COUNTER, PERIOD)
    updates_df = by_day.applyInPandasWithState(
        _merge_day,
        _REVISIONS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return _with_day(
        updates_df.selectExpr(
            *COUNTER, "ts", "IF(has_total, total, NULL) AS total", "changed"
        )
    )


def _merge_day(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new messages into a day's state and emit all its intervals if any total changed.

    State is a matrix with one row per field in ``_STATE_FIELDS`` and one column per interval, sorted by timestamp.
    """
    previous = merged = np.array(
        state.get if state.exists else [[]] * len(_STATE_FIELDS), np.int64
    )
    for chunk in chunks:
        incoming = [
            chunk["ts"].to_numpy("datetime64[us]"),
            *(chunk[name].to_numpy() for name in _STATE_FIELDS[1:]),
        ]
        merged = np.hstack([[field.astype(np.int64) for field in incoming], merged])
        merged = merged[:, np.lexsort((merged[1], merged[0]))]
        merged = merged[:, np.append(merged[0, 1:] != merged[0, :-1], True)]
    if np.array_equal(merged, previous):
        return
    state.update(tuple(merged.tolist()))
    previous_aligned = np.zeros_like(merged)
    previous_aligned[:, merged[0].searchsorted(previous[0])] = previous
    changed = (merged[2:] != previous_aligned[2:]).any(axis=0)
    if changed.any():
        intervals = {
            "ts": merged[0].astype("datetime64[us]"),
            "has_total": merged[2] > 0,
            "total": merged[3],
        }
        yield pd.DataFrame({"counter_id": key[0], **intervals, "changed": changed})


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(PERIOD, col("ts").cast("date"))
