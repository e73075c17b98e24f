"""The k-nearest-neighbour join.

The pool is indexed as a tree of cells. Each query first searches its own (home) cell, which bounds the distance to
its k-th neighbour, and then only the cells that the index cannot prune using that bound. A task pairs one cell with
one size-limited salt bucket (lane) of its queries and returns at most k neighbours per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tabwright.functions.arrays import to_matrix
from tabwright.functions.randomness import DEFAULT_SEED, random_below
from tabwright.operators.neighbours.distances import DISTANCES
from tabwright.operators.neighbours.index import (
    CellIndex,
    CogroupFunction,
    queries_per_task,
    meet,
)
from tabwright.operators.neighbours.parcels import pack_batches
from tabwright.operators.neighbours.tasks import search
from tabwright.runtime import (
    MAX_TASKS,
    materialize,
    run_concurrently,
    spread,
    task_count,
)

# A cell's vectors take about 40 MB. Pruning tiles within a task is much cheaper than probing another cell.
CELL_NUMBERS, MAX_CELL_ROWS = 5_000_000, 262_144
# Target number of neighbours (queries times k) per merge task.
MERGED_NEIGHBOURS = 1_000_000
_QUERY_KEYS = ["id", "metric"]


def knn_join(
    queries: DataFrame,
    pool: DataFrame,
    k: int,
    metrics: Sequence[str] = ("euclidean",),
    *,
    exclude_self: bool = False,
    sizes: tuple[int, int] | None = None,
    cell_rows: int | None = None,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Find the ``k`` nearest pool rows for every query under each metric.

    Both sides must have a unique ``id`` and a ``vector``. The result has one row per query and ``metric``, with
    the query's other columns and ``neighbours``: an array, nearest first, of the pool's ``id``, its other
    columns and the ``distance``. Distances are compared at nine decimals, and ties are broken by lowest id.
    ``sizes`` gives the row counts of both sides, if already known, and ``compared`` counts the pairs evaluated.
    """
    if unknown := set(metrics) - set(DISTANCES):
        raise ValueError(f"Unknown metrics {sorted(unknown)}.")
    n_queries, n_pool = sizes or run_concurrently(
        pool.sparkSession, queries.count, pool.count
    )
    query_columns = [*queries.drop("vector").columns, "metric"]
    metric_queries = queries.withColumns(
        {"metric": explode(lit(list(metrics))), "_radius": lit(math.inf)}
    )
    neighbour_schema = pool.select("id", *pool.drop("id", "vector").columns).schema
    knn_search = _KnnSearch(k + 1 if exclude_self else k, neighbour_schema, compared)
    cell_rows = cell_rows or rows_per_cell(pool)
    if n_pool <= cell_rows:
        results = knn_search.in_one_cell(
            metric_queries, n_queries * len(metrics), pool, query_columns
        )
    else:
        pool = materialize(prune_duplicate_vectors(pool, n_pool, knn_search.k))
        index = CellIndex.of(pool, cell_rows)
        results = knn_search.across_cells(
            spread(metric_queries, n_queries),
            n_queries * len(metrics),
            index,
            query_columns,
        )
    neighbours = transform(
        "neighbours", lambda neighbour: neighbour.dropFields("rounded")
    )
    if exclude_self:
        neighbours = F.slice(
            F.filter(neighbours, lambda neighbour: neighbour["id"] != col("id")), 1, k
        )
    return results.select(*query_columns, neighbours.alias("neighbours"))


@dataclass(frozen=True)
class _KnnSearch:
    """Finds each query's ``k`` nearest pool rows, returning the pool columns listed in ``details``."""

    k: int
    details: StructType
    compared: Accumulator | None

    def in_one_cell(
        self, queries: DataFrame, n_queries: int, pool: DataFrame, kept: Sequence[str]
    ) -> DataFrame:
        """Search a small pool by salting the queries evenly and replicating the pool to every salt bucket."""
        packed_pool, unpack = pack_batches(
            pool.withColumn("_cell", lit(0).cast("long"))
        )
        search_fn, schema = self._task(queries, kept, unpack)
        n_salts = max(math.ceil(n_queries / queries_per_task(queries, n_queries)), 1)
        salted = queries.withColumn(
            "_lane", random_below(n_salts, "lane", DEFAULT_SEED, "id").cast("int")
        )
        replicated = packed_pool.withColumn(
            "_lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )

        def search_group(query_rows: pa.Table, packed_batches: pa.Table) -> pa.Table:
            return search_fn(query_rows, packed_batches).cast(to_arrow_schema(schema))

        # Assign new column IDs to avoid ambiguous references in a self-join.
        salted, replicated = (
            side.toDF(*side.columns).repartitionById(n_salts, "_lane")
            for side in (salted, replicated)
        )
        return (
            salted.groupBy("_lane")
            .cogroup(replicated.groupBy("_lane"))
            .applyInArrow(search_group, schema)
        )

    def across_cells(
        self, queries: DataFrame, n_queries: int, index: CellIndex, kept: Sequence[str]
    ) -> DataFrame:
        """Search each query's home cell, then the other cells within its search radius, and merge the results."""
        queries, (packed_pool, unpack) = index.at_home(queries, self.k), pack_batches(
            index.pool
        )
        home_results = materialize(
            meet(
                queries,
                packed_pool,
                *self._task(queries, [*kept, "vector", "_cell"], unpack),
            )
        )
        radius = coalesce(get("neighbours", self.k - 1)["rounded"], lit(math.inf))
        bounded_queries = home_results.select(
            *_QUERY_KEYS, "vector", col("_cell").alias("_home"), radius.alias("_radius")
        )
        probes_df = index.in_reach(bounded_queries, self.k).where("_cell != _home")
        neighbour_lists = meet(
            probes_df, packed_pool, *self._task(probes_df, _QUERY_KEYS, unpack)
        ).where(size("neighbours") > 0)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            parallelism,
            min(math.ceil(n_queries * self.k / MERGED_NEIGHBOURS), MAX_TASKS),
        )
        other_results = _merge_neighbour_lists(
            neighbour_lists.repartition(n_tasks, *_QUERY_KEYS), self.k
        ).withColumnRenamed("neighbours", "_abroad")
        joined = home_results.repartition(n_tasks, *_QUERY_KEYS).join(
            other_results.hint("merge"), _QUERY_KEYS, "left"
        )
        entries = flatten(array_compact(array("neighbours", "_abroad")))
        return joined.withColumn("neighbours", F.slice(sort_array(entries), 1, self.k))

    def _task(
        self,
        queries: DataFrame,
        kept: Sequence[str],
        unpack: Callable[[pa.Table], pa.Table],
    ) -> tuple[CogroupFunction, StructType]:
        """Return a cogroup function that searches a packed cell within each query's ``_radius``, and its schema."""
        entry_schema = StructType(
            [
                StructField("rounded", DoubleType()),
                *self.details,
                StructField("distance", DoubleType()),
            ]
        )
        schema = StructType(
            [
                *queries.select(*kept).schema,
                StructField("neighbours", ArrayType(entry_schema)),
            ]
        ).toNullable()
        search_fn = partial(
            search,
            k=self.k,
            kept=kept,
            details=self.details.names,
            compared=self.compared,
        )
        return (
            lambda query_rows, packed_batches: search_fn(
                query_rows, unpack(packed_batches)
            ),
            schema,
        )


def rows_per_cell(pool: DataFrame) -> int:
    """Return the target number of rows per cell, assuming all vectors have the same dimension."""
    (n_dims,) = pool.select(size("vector")).first() or (1,)
    return min(math.ceil(CELL_NUMBERS / max(n_dims or 1, 1)), MAX_CELL_ROWS)


def prune_duplicate_vectors(pool: DataFrame, n_pool: int, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per vector in each batch, before and after the shuffle that co-locates duplicates.

    This is faster than :func:`limit_duplicate_vectors` but may leave a few extra rows, which exact search tolerates.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([("_hash", "ascending"), ("id", "ascending")])
            points = to_matrix(batch["vector"])
            row_idx = np.arange(len(batch))
            is_duplicate = (
                (points[1:] == points[:-1])
                | (np.isnan(points[1:]) & np.isnan(points[:-1]))
            ).all(axis=1)
            first_idx = np.maximum.accumulate(
                np.where(np.append(False, is_duplicate), 0, row_idx)
            )
            yield batch.filter(row_idx - first_idx < k)

    hashed = pool.withColumn("_hash", xxhash64("vector"))
    shuffled = hashed.mapInArrow(prune_batches, hashed.schema).repartition(
        task_count(pool.sparkSession, n_pool), "_hash"
    )
    return (
        shuffled.sortWithinPartitions("_hash", "id")
        .mapInArrow(prune_batches, hashed.schema)
        .drop("_hash")
    )


def limit_duplicate_vectors(pool: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per vector. Ties break by lowest id, so no other duplicate can be a neighbour."""
    # The hash only speeds up the sort. Spark applies the rank filter before the shuffle too.
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        pool.withColumn("_copy", duplicate_rank).where(col("_copy") <= k).drop("_copy")
    )


def _merge_neighbour_lists(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's ``neighbours`` lists into its ``k`` nearest, omitting queries with no neighbours."""
    entries = neighbour_lists.select(
        *_QUERY_KEYS, explode("neighbours").alias("_entry")
    )
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEYS).orderBy("_entry.rounded", "_entry.id")
    )
    nearest = entries.withColumn("_rank", rank).where(col("_rank") <= k)
    return nearest.groupBy(*_QUERY_KEYS).agg(
        sort_array(collect_list("_entry")).alias("neighbours")
    )
