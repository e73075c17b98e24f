"""Ranks, running sums and reductions over groups of any size.

A window function sorts each group in a single task. Here the table is range-partitioned by group and sort
order instead, so a large group spans many partitions; only one subtotal per partition is combined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tabwright.functions.columns import alias_columns
from tabwright.functions.times import integer_divide
from tabwright.operators.joins import align_join
from tabwright.runtime import repartition_for_explode, materialize

RANGE_PARTITION_ID = "_piece"
FAN_IN = 32
_MAX_COLLECTED_PARTS = 8
_SERIAL = "_serial"
_RANGE_CHUNK = 65_536


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, storing the partition id in ``RANGE_PARTITION_ID``.

    Spark picks the boundaries from a sample, so the result is checkpointed to give every reader the same partitions.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_PARTITION_ID, spark_partition_id()
        )
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    position_column: str,
    size_column: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group and, optionally, the group size. ``order_by`` must leave no ties."""
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    rows = materialize(
        ordered.withColumns(
            {
                RANGE_PARTITION_ID: spark_partition_id(),
                _SERIAL: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = rows.groupBy(*keys, RANGE_PARTITION_ID).agg(
        F.min(_SERIAL).alias("_first"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*keys)
    offsets = {
        "_shift": F.sum("_rows").over(group_window.orderBy(RANGE_PARTITION_ID))
        - col("_rows")
        - col("_first")
    }
    if size_column:
        offsets[size_column] = F.sum("_rows").over(group_window)
    numbered = align_join(
        rows,
        partition_stats.select(*keys, RANGE_PARTITION_ID, *alias_columns(offsets)),
        [*keys, RANGE_PARTITION_ID],
    )
    return numbered.withColumn(position_column, col(_SERIAL) + col("_shift")).drop(
        RANGE_PARTITION_ID, _SERIAL, "_shift"
    )


def running_sums(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each group's inclusive ``running_<name>`` and ``total_<name>`` to the output of :func:`range_partition`."""
    partition_window = Window.partitionBy(*keys, RANGE_PARTITION_ID).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(RANGE_PARTITION_ID)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    subtotals = partitioned_df.groupBy(*keys, RANGE_PARTITION_ID).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = {"_pieces": F.count("*").over(group_window.rowsBetween(first, last))}
    sums = {}
    for name, amount in amounts.items():
        before = f"_before_{name}"
        after = f"_after_{name}"
        offsets[before] = F.sum(name).over(group_window.rowsBetween(first, -1))
        offsets[after] = F.sum(name).over(
            Window.partitionBy(*keys)
            .orderBy(desc(RANGE_PARTITION_ID))
            .rowsBetween(first, -1)
        )
        sums[f"running_{name}"] = _null_safe_sum(
            F.sum(amount).over(partition_window.rowsBetween(first, 0)), before
        )
        sums[f"total_{name}"] = _null_safe_sum(
            F.sum(amount).over(partition_window.rowsBetween(first, last)), before, after
        )
    # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
    boundary_offsets = subtotals.select(
        *keys, RANGE_PARTITION_ID, *alias_columns(offsets)
    ).where("_pieces > 1")
    return (
        align_join(
            partitioned_df, broadcast(boundary_offsets), [*keys, RANGE_PARTITION_ID]
        )
        .withColumns(sums)
        .drop(*offsets)
    )


def _null_safe_sum(*terms: Column | str) -> Column:
    return sum(coalesce(term, lit(0)) for term in terms)


def expand_range(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``index_column``. Long ranges are split across tasks."""
    starts = sequence(lit(0).cast("long"), count - 1, lit(_RANGE_CHUNK))
    chunks = df.where(count > 0).withColumn("_start", explode(starts))
    indices = sequence("_start", least(col("_start") + _RANGE_CHUNK, count) - 1)
    return (
        repartition_for_explode(chunks, chunks.columns)
        .withColumn(index_column, explode(indices))
        .drop("_start")
    )


def reduce_parts(
    df: DataFrame,
    keys: Sequence[str],
    n_parts: int,
    combine: Callable[[list[np.ndarray]], np.ndarray],
    *,
    leave: int = 1,
) -> DataFrame:
    """Tree-reduce ``(keys..., part, numbers)`` rows from ``n_parts`` to at most ``leave`` parts per key.

    ``combine`` receives at most ``FAN_IN`` arrays at a time, always in part order, so floating-point
    results are deterministic.
    """

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("_child")
        merged = combine([numbers.values.to_numpy() for numbers in group["numbers"]])
        return (
            group.select([*keys, "part"])
            .slice(0, 1)
            .append_column("numbers", pa.array([merged]))
        )

    df = _cast_parts(df, keys)
    while n_parts > leave:
        parents = df.withColumns(
            {"_child": col("part"), "part": integer_divide(col("part"), FAN_IN)}
        )
        df = parents.groupBy(*keys, "part").applyInArrow(merge, df.schema)
        n_parts = math.ceil(n_parts / FAN_IN)
    return df


def scan_parts(
    df: DataFrame,
    keys: Sequence[str],
    n_parts: int,
    advance: Callable[[np.ndarray, int], np.ndarray],
    span: int = 1,
) -> DataFrame:
    """Compute the prefix scan ``state[i] = advance(state[i - 1], 1) + numbers[i]`` over each key's parts.

    ``advance(state, n)`` must be linear and propagate a state across n parts. Blocks of ``FAN_IN`` parts are reduced,
    the block totals are scanned recursively, and each block is then scanned from its initial state (Blelloch 1990).
    """

    def step(state: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return advance(state, span) + numbers

    def scan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("part")
        states = list(
            accumulate(
                (numbers.values.to_numpy() for numbers in block["numbers"]), step
            )
        )
        return block.select([*keys, "part"]).append_column("numbers", pa.array(states))

    df = _cast_parts(df, keys)
    blocks = df.withColumn("_run", integer_divide(col("part"), FAN_IN))
    if n_parts > FAN_IN:
        n_blocks = math.ceil(n_parts / FAN_IN)
        block_totals = materialize(
            reduce_parts(
                df, keys, n_parts, lambda parts: reduce(step, parts), leave=n_blocks
            )
        )
        initial_states = scan_parts(
            block_totals, keys, n_blocks, advance, span * FAN_IN
        )
        blocks = blocks.unionByName(
            initial_states.withColumns({"_run": col("part") + 1, "part": lit(-1)})
        )
    return (
        blocks.groupBy(*keys, "_run")
        .applyInArrow(scan_block, df.schema)
        .where(col("part") >= 0)
    )


def sum_parts(df: DataFrame, n_parts: int) -> dict[int, np.ndarray]:
    """Sum ``(item, part, numbers)`` rows on the cluster and collect one array per item. Assumes few items."""
    partial_sums = (
        reduce_parts(df, ["item"], n_parts, sum, leave=_MAX_COLLECTED_PARTS)
        .toArrow()
        .sort_by("part")
    )
    totals: dict[int, np.ndarray] = {}
    for item, numbers in zip(partial_sums["item"].to_pylist(), partial_sums["numbers"]):
        totals[item] = totals.get(item, 0) + numbers.values.to_numpy()
    return totals


def _cast_parts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys, col("part").cast("long"), col("numbers").cast("array<double>")
    )
