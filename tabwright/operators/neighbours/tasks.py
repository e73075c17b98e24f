"""Executor-side functions that process the Arrow batches of a neighbour join."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator

from tabwright.functions.arrays import to_matrix
from tabwright.operators.neighbours.block_search import PointBlock, pair_distances
from tabwright.operators.neighbours.distances import DECIMALS, DISTANCES


def search(
    lane: pa.Table,
    points: pa.Table,
    k: int,
    kept: Sequence[str],
    details: Sequence[str],
    compared: Accumulator | None,
) -> pa.Table:
    """Find up to ``k`` nearest ``points`` for each query in ``lane``.

    Return the queries' ``kept`` columns and a ``neighbours`` array with each neighbour's ``details`` columns.
    """
    if not len(lane) or not len(points):
        empty_idx = np.zeros(0, dtype=int)
        return _with_neighbours(
            lane.select(kept),
            empty_idx,
            points.select(details).take(empty_idx),
            np.zeros(0),
        )
    points = points.sort_by("id")
    block = PointBlock(to_matrix(points["vector"]))
    results = []
    for metric, rows in split_by_metric(lane):
        queries = to_matrix(rows["vector"])
        query_idx, point_idx = block.nearest(
            queries, rows["_radius"].to_numpy(), k, DISTANCES[metric]
        )
        distances = pair_distances(
            DISTANCES[metric], queries, query_idx, block.points, point_idx
        )
        results.append(
            _with_neighbours(
                rows.select(kept),
                query_idx,
                points.select(details).take(point_idx),
                distances,
            )
        )
    if compared is not None:
        compared.add(block.n_compared)
    return pa.concat_tables(results)


def _with_neighbours(
    queries: pa.Table,
    query_idx: np.ndarray,
    neighbours: pa.Table,
    distances: np.ndarray,
) -> pa.Table:
    """Add a ``neighbours`` array to each query. Entries start with their sort keys: rounded distance, then id."""
    fields = [
        np.round(distances, DECIMALS),
        *(values.combine_chunks() for values in neighbours.columns),
        distances,
    ]
    entries = pa.StructArray.from_arrays(
        fields, ["rounded", *neighbours.column_names, "distance"]
    )
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32)
    return queries.append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, entries)
    )


def split_by_metric(rows: pa.Table) -> list[tuple[str, pa.Table]]:
    """Return a ``(metric, rows)`` pair for each distinct metric."""
    metrics = rows["metric"].to_numpy(zero_copy_only=False)
    return [(metric, rows.filter(metrics == metric)) for metric in sorted(set(metrics))]
