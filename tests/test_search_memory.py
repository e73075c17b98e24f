"""Tests for peak memory usage of neighbour search, including with many equidistant points."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tabwright.functions.arrays import to_lists
from tabwright.operators.neighbours.block_search import PointBlock
from tabwright.operators.neighbours.distances import DISTANCES
from tabwright.operators.neighbours.tasks import search


def test_peak_memory_is_bounded_with_tied_distances():
    block = PointBlock(np.vstack([np.eye(200), -np.eye(200)]))
    queries = np.zeros((300, 200))
    tracemalloc.start()
    try:
        _, neighbour_indices = block.nearest(
            queries, np.full(300, np.inf), 2, DISTANCES["euclidean"]
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert neighbour_indices.tolist() == [0, 1] * 300 and peak_bytes < 40 << 20


def test_search_does_not_copy_all_neighbour_vectors_at_once():
    queries, points = np.split(
        np.random.default_rng(0).normal(size=(2_100, 200)), [2_000]
    )
    query_table = pa.table(
        {
            "vector": to_lists(queries),
            "metric": ["euclidean"] * 2_000,
            "_radius": [np.inf] * 2_000,
        }
    )
    point_table = pa.table({"id": np.arange(100), "vector": to_lists(points)})
    tracemalloc.start()
    try:
        result = search(query_table, point_table, 25, ["metric"], ["id"], None)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    distances = [
        neighbour["distance"] for neighbour in result["neighbours"][-1].as_py()
    ]
    np.testing.assert_allclose(
        distances, np.sort(np.linalg.norm(points - queries[-1], axis=1))[:25]
    )
    assert peak_bytes < 40 << 20
