"""Approximate Euclidean nearest-neighbour join using a hierarchical inverted file (Nistér and Stewénius 2006).

The pool is recursively clustered into cells until every cell is small. A query descends level by level and probes
only its nearest centroids, so the number of candidate rows does not grow with the pool. The index is stored as
one DataFrame per level; no part of it is collected or broadcast in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions.arrays import to_lists, to_matrix
from tabwright.functions.randomness import DEFAULT_SEED, random_below, random_fraction
from tabwright.operators.joins import LookupTable
from tabwright.operators.neighbours.distances import DECIMALS, Euclidean
from tabwright.operators.neighbours.join import limit_duplicate_vectors
from tabwright.runtime import MAX_TASKS, repartition_for_explode, materialize

CELL_ROWS = 128
PROBES = 32
_MAX_CHILDREN = 256
_SAMPLE_PER_CHILD = 32
_CLUSTERING_PASSES = 8
# Cluster sizes are uneven, so add a level only when a cell exceeds the target size by this factor.
_CELL_OVERFLOW_FACTOR = 8
_LANE_ROWS, _TASK_VISITS = 16_384, 65_536
_BATCH_PAIRS = 131_072
_CENTROIDS_SCHEMA = "cell long, parent long, child long, vector array<double>"
_NEAREST_SCHEMA = (
    "nearest array<struct<rounded: double, id: long, cell: long, distance: double>>"
)


@dataclass(frozen=True)
class InvertedFileIndex:
    """A hierarchical index whose ``levels`` hold the ``id`` and centroid ``vector`` of each ``cell``'s children.

    ``rows`` holds the pool rows, assigned to leaf cells. Every table also records the cell's ``parent``, so a query
    can probe cells that share a parent together.
    """

    levels: Sequence[DataFrame]
    rows: DataFrame
    k: int

    @classmethod
    def of(
        cls,
        pool: DataFrame,
        k: int,
        cell_rows: int = CELL_ROWS,
        max_children: int = _MAX_CHILDREN,
    ) -> InvertedFileIndex:
        """Build an index for ``k``-neighbour searches over rows with a unique integer ``id`` and a finite ``vector``.

        Centroids are fitted on a hash-based sample of a few dozen rows per centroid.
        """
        cell_rows, levels = max(cell_rows, k), []
        rows = limit_duplicate_vectors(pool, k).selectExpr(
            "bigint(id) AS id", "vector", "0L AS cell", "0L AS parent"
        )
        rows = materialize(rows)
        while True:
            cell_sizes = LookupTable.of(rows.groupBy("cell").count(), ["cell"])
            if cell_sizes.table.where(
                col("count") > _CELL_OVERFLOW_FACTOR * cell_rows
            ).isEmpty():
                return cls(levels, rows, k)
            with_sizes = cell_sizes.join(rows).withColumn(
                "n", least(ceil(col("count") / cell_rows), lit(max_children))
            )
            sample_key = random_fraction(
                f"level {len(levels)}", DEFAULT_SEED, "id"
            ) * col("count")
            sample = with_sizes.where(sample_key < _SAMPLE_PER_CHILD * col("n"))
            children = sample.groupBy("cell").applyInArrow(
                _fit_centroids, _CENTROIDS_SCHEMA
            )
            children = children.select(
                xxhash64("cell", "child").alias("id"), "vector", "cell", "parent"
            )
            levels.append(materialize(children))
            probes_df = rows.selectExpr(
                "id", "vector", "parent", "array(cell) AS cells"
            )
            assigned = _nearest_in_cells(probes_df, levels[-1], 1, ["id", "vector"])
            rows = materialize(
                assigned.selectExpr(
                    "id", "vector", "nearest[0].id AS cell", "nearest[0].cell AS parent"
                )
            )

    def probed(self, queries: DataFrame, probes: int = PROBES) -> DataFrame:
        """Return one row per query and probed leaf ``cell``."""
        return self._visits(queries, probes).selectExpr(
            "id", "vector", "explode(cells) AS cell"
        )

    def search(self, queries: DataFrame, probes: int = PROBES) -> DataFrame:
        """Return neighbours as ``(id, rank_no, neighbour_id, distance)``. Distances are exact; ties break by id."""
        top_k = _best(
            _nearest_in_cells(self._visits(queries, probes), self.rows, self.k, ["id"]),
            self.k,
        )
        ranked = top_k.selectExpr("id", "posexplode_outer(nearest) AS (place, near)")
        return ranked.selectExpr(
            "id",
            "place + 1 AS rank_no",
            "near.id AS neighbour_id",
            "near.distance AS distance",
        )

    def _visits(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return one row per query and ``parent``, listing the leaf ``cells`` to probe under that parent."""
        queries = queries.selectExpr("bigint(id) AS id", "vector")
        probes_df = queries.selectExpr("*", "0L AS parent", "array(0L) AS cells")
        child_cells_expr = "filter(cells, (cell, place) -> parents[place] = parent)"
        for centroids in self.levels:
            nearest_cells = _best(
                _nearest_in_cells(probes_df, centroids, probes, ["id"]), probes
            )
            nearest_cells = nearest_cells.selectExpr(
                "id", "nearest.id AS cells", "nearest.cell AS parents"
            )
            probes_df = materialize(queries.join(nearest_cells.hint("merge"), "id"))
            probes_df = probes_df.withColumn(
                "parent", explode(array_distinct("parents"))
            )
            probes_df = probes_df.selectExpr(
                "id", "vector", "parent", f"{child_cells_expr} AS cells"
            )
        return probes_df


def _nearest_in_cells(
    probes_df: DataFrame, candidates_df: DataFrame, k: int, kept: list[str]
) -> DataFrame:
    """Return each probe row's ``kept`` columns and a list of the ``nearest`` candidates in its cells.

    Heavily probed parents are salted with a ``lane`` column to limit skew.
    """
    schema = StructType(
        [*probes_df.select(kept).schema, *StructType.fromDDL(_NEAREST_SCHEMA)]
    ).toNullable()

    def search_group(probe_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(probe_rows) or not len(candidates):
            return to_arrow_schema(schema).empty_table()
        return (
            probe_rows.select(kept)
            .append_column("nearest", _build_neighbour_lists(probe_rows, candidates, k))
            .cast(to_arrow_schema(schema))
        )

    def group_by_salted_key(df: DataFrame) -> GroupedData:
        return (
            df.toDF(*df.columns)
            .repartition(n_tasks, "parent", "lane")
            .groupBy("parent", "lane")
        )

    probe_counts = LookupTable.of(probes_df.groupBy("parent").count(), ["parent"])
    n_probe_rows = probe_counts.table.agg(F.sum("count")).first()[0] or 0
    n_tasks = min(
        probes_df.sparkSession.sparkContext.defaultParallelism
        + n_probe_rows // _TASK_VISITS,
        MAX_TASKS,
    )
    n_salts = ceil(col("count") / _LANE_ROWS)
    salted = probe_counts.join(probes_df).withColumn(
        "lane", random_below(n_salts, "lane", DEFAULT_SEED, "id")
    )
    replicated = probe_counts.join(candidates_df).withColumn(
        "lane", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return (
        group_by_salted_key(salted.drop("count"))
        .cogroup(group_by_salted_key(replicated.drop("count")))
        .applyInArrow(search_group, schema)
    )


def _build_neighbour_lists(
    probe_rows: pa.Table, candidates: pa.Table, k: int
) -> pa.ListArray:
    """Return the ``k`` nearest candidates in each probe row's cells."""
    candidates = candidates.sort_by("id")
    cells = probe_rows["cells"].combine_chunks()
    queries = to_matrix(probe_rows["vector"])
    points = to_matrix(candidates["vector"])
    point_cells = candidates["cell"].to_numpy()
    probe_queries = cells.value_parent_indices().to_numpy()
    probe_cells = cells.flatten().to_numpy()
    # Encode (rounded distance, candidate index) as a complex number, which NumPy sorts lexicographically.
    top_k = np.full((len(probe_rows), k), complex(np.inf, len(points)))
    for cell in np.intersect1d(probe_cells, point_cells):
        cell_points = np.flatnonzero(point_cells == cell)
        cell_queries = probe_queries[probe_cells == cell]
        for batch in np.array_split(
            cell_queries,
            min(
                math.ceil(len(cell_queries) * len(cell_points) / _BATCH_PAIRS),
                len(cell_queries),
            ),
        ):
            point_idx = cell_points[
                _top_k_indices(
                    Euclidean().screen(queries[batch], points[cell_points]), k
                )
            ]
            distances = Euclidean().between(
                queries[batch.repeat(point_idx.shape[1])], points[point_idx.ravel()]
            )
            encoded = (
                np.fmin(distances.round(DECIMALS), np.inf).reshape(point_idx.shape)
                + 1j * point_idx
            )
            top_k[batch] = np.sort(
                np.hstack([top_k[batch], encoded]), axis=1, kind="stable"
            )[:, :k]
    query_idx, rank = np.nonzero(top_k.imag < len(points))
    point_idx = top_k.imag[query_idx, rank].astype(int)
    fields = [
        top_k.real[query_idx, rank],
        candidates["id"].to_numpy()[point_idx],
        point_cells[point_idx],
    ]
    fields.append(Euclidean().between(queries[query_idx], points[point_idx]))
    entries = pa.StructArray.from_arrays(fields, ["rounded", "id", "cell", "distance"])
    return pa.ListArray.from_arrays(
        query_idx.searchsorted(np.arange(len(probe_rows) + 1)).astype(np.int32), entries
    )


def _top_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest distances, breaking ties by lowest index."""
    distances, k = np.fmin(distances, np.inf), min(k, distances.shape[1])
    if k == 1:
        return distances.argmin(axis=1)[:, None]
    kth_distance = np.partition(distances, k - 1, axis=1)[:, k - 1, None]
    nearer = distances < kth_distance
    tied = distances == kth_distance
    selected = nearer | tied & (
        tied.cumsum(axis=1) <= k - nearer.sum(axis=1, keepdims=True)
    )
    return selected.nonzero()[1].reshape(-1, k)


def _best(neighbour_lists: DataFrame, k: int) -> DataFrame:
    merged = F.slice(sort_array(flatten(collect_list("nearest"))), 1, k)
    return (
        repartition_for_explode(neighbour_lists, ["id"])
        .groupBy("id")
        .agg(merged.alias("nearest"))
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Run Lloyd's k-means on one cell's sample, dropping empty clusters."""
    points = np.unique(to_matrix(sample["vector"]), axis=0)
    centroids = np.random.default_rng(DEFAULT_SEED).permutation(points)[
        : sample["n"][0].as_py()
    ]
    for _ in range(_CLUSTERING_PASSES):
        assignments = Euclidean().screen(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    children = np.arange(len(centroids))
    cell_columns = {name: sample[name][: len(children)] for name in ("cell", "parent")}
    return pa.table({**cell_columns, "child": children, "vector": to_lists(centroids)})
