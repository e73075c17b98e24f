"""A spatial index for exact nearest-neighbour search: a tree of cells stored as one DataFrame per level.

Oversized cells are recursively split into a few dozen children, so cells stay small and the tree gets deeper as the
data grows. Each cell stores the bounding box and bounding ball of its rows. Queries descend level by level through
distributed joins, pruning cells that either bound puts outside their radius. Only the root is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.columns import sql_array
from tabwright.functions.randomness import DEFAULT_SEED, random_below, random_fraction
from tabwright.operators.joins import LookupTable, union_all
from tabwright.operators.neighbours import cells
from tabwright.operators.neighbours.distances import METRICS
from tabwright.runtime import MAX_TASKS, materialize

FAN_OUT = 64
MAX_QUERIES_PER_TASK = 32_768
_MIN_QUERIES_PER_TASK = 512
_SAMPLE_PER_CELL = 64
# Sample-based size estimates are noisy, so only split a cell again if it exceeds the target size by this factor.
_CELL_OVERFLOW_FACTOR = 1.5

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellIndex:
    """A tree of cells. ``levels`` describes each ``child`` of every ``_cell``; ``pool`` maps rows to leaf cells."""

    levels: Sequence[DataFrame]
    pool: DataFrame

    @classmethod
    def of(cls, points_df: DataFrame, cell_rows: int) -> CellIndex:
        """Index a non-empty DataFrame with a unique ``id`` and a ``vector`` into cells of about ``cell_rows`` rows.

        Each cell's splits are fitted on a hash-based sample of a few thousand rows. Bounds are computed from all rows.
        """
        n_rows, n_dims = points_df.selectExpr("count(*)", "max(size(vector))").first()
        df = points_df.withColumns({"_cell": lit(0).cast("long"), "_size": lit(n_rows)})
        levels, leaf_dfs = [], []
        while not levels or not levels[-1].where("NOT is_leaf").isEmpty():
            target_size = greatest(
                col("_size") / FAN_OUT, least(lit(cell_rows), "_size")
            )
            sample_df = df.where(
                random_fraction(f"level {len(levels)}", DEFAULT_SEED, "id")
                * target_size
                < _SAMPLE_PER_CELL
            )
            sample_df = sample_df.select(
                "_cell",
                "id",
                "vector",
                least(target_size, lit(_SAMPLE_PER_CELL)).alias("per_cell"),
            )
            splits_df = sample_df.groupBy("_cell").applyInArrow(
                cells.fit_cuts, cells.SPLITS_SCHEMA
            )
            splits_df = materialize(
                splits_df.withColumn("child", xxhash64("_cell", "place"))
            )
            df = df.select(*points_df.columns, "_cell")
            schema = StructType(
                [*df.schema, *StructType.fromDDL("_child long, _reach array<double>")]
            )
            assigned_df = materialize(
                _cogroup_for_level(len(levels))(df, splits_df, cells.assign, schema)
            )
            level_df = _compute_extents(assigned_df, n_dims).join(
                splits_df.select("child", "place", "centre"), "child"
            )
            # Treat a cell whose sample could not be split as a leaf, since retrying would not split it either.
            is_leaf = (col("n_rows") <= _CELL_OVERFLOW_FACTOR * cell_rows) | (
                col("place") == 0
            )
            levels.append(
                materialize(level_df.withColumn("is_leaf", is_leaf).drop("place"))
            )
            sizes = LookupTable.of(
                levels[-1].selectExpr(
                    "child AS _cell", "n_rows AS _size", "is_leaf AS _ends"
                ),
                ["_cell"],
            )
            df = sizes.join(assigned_df.withColumn("_cell", col("_child")))
            leaf_dfs.append(df.where("_ends").select(*points_df.columns, "_cell"))
            df = df.where("NOT _ends")
        return cls(levels, union_all(leaf_dfs))

    def at_home(self, queries: DataFrame, k: int) -> DataFrame:
        """Assign each query (``id``, ``vector``, ``metric``) the ``_cell`` to search first for ``k`` neighbours."""
        queries = queries.withColumn("_cell", lit(0).cast("long"))
        for depth, level_df in enumerate(self.levels):
            queries = materialize(
                _cogroup_for_level(depth)(
                    queries, level_df, partial(cells.go_home, k=k), queries.schema
                )
            )
        return queries

    def in_reach(self, queries: DataFrame, k: int) -> DataFrame:
        """Pair each query with every leaf ``_cell`` that may contain one of its ``k`` neighbours within ``_radius``."""
        queries = queries.withColumn("_cell", lit(0).cast("long"))
        leaf_dfs = []
        schema = StructType(
            [
                *queries.schema,
                *StructType.fromDDL("_leaves array<long>, _branches array<long>"),
            ]
        )
        for depth, level_df in enumerate(self.levels):
            routed_df = materialize(
                _cogroup_for_level(depth)(
                    queries, level_df, partial(cells.route, k=k), schema
                )
            )
            leaf_dfs.append(
                routed_df.withColumn("_cell", explode("_leaves")).select(
                    queries.columns
                )
            )
            queries = routed_df.withColumn("_cell", explode("_branches")).select(
                queries.columns
            )
        return union_all(leaf_dfs)


def queries_per_task(visitors: DataFrame, n_queries: int) -> int:
    """Return the query count divided by the default parallelism, clamped to the per-task limits."""
    per_core = math.ceil(
        n_queries / visitors.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(per_core, _MIN_QUERIES_PER_TASK), MAX_QUERIES_PER_TASK)


def meet(
    visitors: DataFrame, hosts: DataFrame, function: CogroupFunction, schema: StructType
) -> DataFrame:
    """Cogroup two DataFrames on a salted ``_cell`` key and apply ``function`` to each group.

    Each cell's ``visitors`` rows are salted into bounded buckets, and its few ``hosts`` rows are replicated to each.
    """
    counts_df = materialize(visitors.groupBy("_cell").count())
    n_cells, n_rows = counts_df.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    bucket_size = queries_per_task(visitors, n_rows)
    buckets = LookupTable.of(
        counts_df.select("_cell", ceil(col("count") / bucket_size).alias("_lanes")),
        ["_cell"],
    )
    n_tasks = min(n_cells + n_rows // bucket_size + 1, MAX_TASKS)

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        names = [*df.columns, "_lane"]
        # toDF assigns new column IDs, which avoids ambiguous references when cogrouping a DataFrame with itself.
        salted_df = (
            buckets.join(df).withColumn("_lane", salt).select(names).toDF(*names)
        )
        return salted_df.repartition(n_tasks, "_cell", "_lane").groupBy(
            "_cell", "_lane"
        )

    def apply_to_group(left: pa.Table, right: pa.Table) -> pa.Table:
        return function(left.drop_columns("_lane"), right).cast(
            to_arrow_schema(schema.toNullable())
        )

    salted = group_by_salted_key(
        visitors, random_below(col("_lanes"), "lane", DEFAULT_SEED, "id")
    )
    replicated = group_by_salted_key(hosts, expr("explode(sequence(0L, _lanes - 1))"))
    return salted.cogroup(replicated).applyInArrow(apply_to_group, schema.toNullable())


def _cogroup_at_root(
    visitors: DataFrame, hosts: DataFrame, function: CogroupFunction, schema: StructType
) -> DataFrame:
    """Apply ``function`` at the root cell like :func:`meet`, but without a shuffle.

    At the root, ``hosts`` is derived from a single sample, so it is small enough to collect and send to every task.
    """
    root_table = hosts.toArrow()

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(pa.table(batch), root_table).cast(
                to_arrow_schema(schema.toNullable())
            ).to_batches()

    return visitors.mapInArrow(apply_to_batches, schema.toNullable())


def _cogroup_for_level(
    depth: int,
) -> Callable[[DataFrame, DataFrame, CogroupFunction, StructType], DataFrame]:
    return meet if depth else _cogroup_at_root


def _compute_extents(assigned_df: DataFrame, n_dims: int) -> DataFrame:
    def aggregate_elementwise(agg_func: str, name: str, length: int) -> Column:
        return expr(sql_array(f"{agg_func}({name}[{i}])" for i in range(length)))

    return (
        assigned_df.mapInArrow(cells.extents, cells.EXTENTS_SCHEMA)
        .groupBy("_cell", "child")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            aggregate_elementwise("min", "low", n_dims).alias("low"),
            aggregate_elementwise("max", "high", n_dims).alias("high"),
            aggregate_elementwise("max", "reach", len(METRICS)).alias("reach"),
        )
    )
