"""Select the best-scoring setting from a small parameter grid. Each group has one row per setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

MIN_GAIN = 0.001


def select_best_index(
    scores: Sequence[float | None], min_gain: float = MIN_GAIN, baseline: float = 0.0
) -> int | None:
    """Return the index of the last score that improves on the running best by more than ``min_gain``.

    Grids list simpler settings first, so a later setting must improve enough to justify its extra cost. Returns None
    if no score exceeds ``baseline`` by more than ``min_gain``.
    """
    best_index = None
    for index, score in enumerate(scores):
        if score is not None and score - baseline > min_gain:
            best_index, baseline = index, score
    return best_index


def is_best_in_group(
    keys: Sequence[str],
    index_column: str,
    score_column: str,
    min_gain: float = MIN_GAIN,
    baseline: float = 0.0,
) -> Column:
    """Flag the row in each group that :func:`select_best_index` would select, scanning in ``index_column`` order."""
    entry = struct(
        col(index_column).cast("long").alias("place"), col(score_column).alias("score")
    )
    best_entry = aggregate(
        sort_array(collect_list(entry).over(Window.partitionBy(*keys))),
        struct(
            lit(None).cast("long").alias("place"), lit(float(baseline)).alias("score")
        ),
        lambda best, candidate: when(
            candidate["score"] - best["score"] > min_gain, candidate
        ).otherwise(best),
    )
    return best_entry["place"].eqNullSafe(col(index_column))


def is_first(keys: Sequence[str], *order: Column | str) -> Column:
    """Flag the first row in each group when sorted by ``order``."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
