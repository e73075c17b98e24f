"""Tests for the k-nearest-neighbour join and the jobs built on it against brute-force search."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tabwright.operators.neighbours.block_search import PointBlock
from tabwright.operators.neighbours.distances import DISTANCES
from tabwright.operators.neighbours.index import CellIndex
from tabwright.operators.neighbours.inverted_file import InvertedFileIndex
from tabwright.operators.neighbours.join import knn_join
from tests.brute_force import NORMS, nearest


@settings(max_examples=25, deadline=None, derandomize=True)
@given(
    st.integers(1, 3000),
    st.integers(1, 6),
    st.integers(1, 31),
    st.sampled_from(sorted(NORMS)),
    st.booleans(),
)
def test_block_search_finds_exact_neighbours(n, n_dims, k, metric, many_ties):
    rng = np.random.default_rng(n)
    points = (
        rng.integers(3, size=(n + 60, n_dims)) / 3
        if many_ties
        else rng.normal(1e5, 10, size=(n + 60, n_dims))
    )
    queries, pool = points[:60], points[60:]
    _, neighbour_indices = PointBlock(pool).nearest(
        queries, np.full(60, np.inf), k, DISTANCES[metric]
    )
    np.testing.assert_array_equal(
        neighbour_indices.reshape(60, -1), nearest(queries, pool, k, metric)[0]
    )


@pytest.fixture(scope="module")
def points():
    """Return coarse grid points with many distance ties and one outlier. A third are duplicates of one point."""
    values = np.random.default_rng(1).integers(12, size=(600, 3)) / 3
    values[::3], values[1] = 2.0, 1e4
    return values


def create_vector_df(table, points):
    return table(enumerate(points.tolist()), "id long, vector array<double>")


@pytest.mark.parametrize("fan_out", [2, 64], ids=["several levels", "one level"])
def test_knn_join_is_exact_across_cells(table, points, monkeypatch, fan_out):
    monkeypatch.setattr("tabwright.operators.neighbours.index.FAN_OUT", fan_out)
    pool_df = create_vector_df(table, points)
    actual = knn_join(
        pool_df, pool_df, 4, list(NORMS), exclude_self=True, cell_rows=50
    ).collect()
    assert len(actual) == 3 * len(points)
    expected = {
        metric: nearest(points, points, 4, metric, skip_self=True)[0]
        for metric in NORMS
    }
    assert all(
        [neighbour.id for neighbour in row.neighbours]
        == expected[row.metric][row.id].tolist()
        for row in actual
    )


def test_multilevel_index_bounding_boxes_and_balls_contain_their_points(
    table, monkeypatch
):
    monkeypatch.setattr("tabwright.operators.neighbours.index.FAN_OUT", 8)
    points = np.random.default_rng(4).lognormal(size=(4_000, 3))
    index = CellIndex.of(create_vector_df(table, points), cell_rows=64)
    leaves = {
        cell.child: cell
        for level in index.levels
        for cell in level.where("is_leaf").collect()
    }
    ids_by_cell = index.pool.toPandas().groupby("_cell").id
    assert (
        len(index.levels) > 1
        and ids_by_cell.size().sum() == 4_000
        and ids_by_cell.size().max() <= 96
    )
    for cell, cell_points in (
        (leaves[child], points[ids]) for child, ids in ids_by_cell
    ):
        assert (cell.n_rows, cell.low, cell.high) == (
            len(cell_points),
            cell_points.min(axis=0).tolist(),
            cell_points.max(axis=0).tolist(),
        )
        assert cell.reach == pytest.approx(
            [
                np.linalg.norm(cell_points - cell.centre, p, axis=1).max()
                for p in NORMS.values()
            ]
        )

    # Queries with no initial search radius derive one from the bounding balls alone.
    queries_df = create_vector_df(table, points[:100]).selectExpr(
        "*", "'euclidean' AS metric", "double('inf') AS _radius"
    )
    candidates_df = index.in_reach(queries_df, k=5).join(
        index.pool.selectExpr("_cell", "id AS member"), "_cell"
    )
    candidate_pairs = set(
        map(tuple, candidates_df.select("id", "member").toPandas().to_numpy())
    )
    assert candidate_pairs >= {
        (query, neighbour)
        for query, neighbours in enumerate(nearest(points[:100], points, 5)[0])
        for neighbour in neighbours
    }
    assert len(candidate_pairs) < 0.75 * 100 * 4_000


def test_ivf_recall_and_cost_are_stable_at_10x_scale(table):
    candidate_counts = []
    for n_pool in (1_500, 15_000):
        queries, pool = np.split(
            np.random.default_rng(2).normal(size=(100 + n_pool, 6)), [100]
        )
        pool[::3], queries[0] = 0.0, 1e4
        index = InvertedFileIndex.of(
            create_vector_df(table, pool), 5, cell_rows=16, max_children=32
        )
        result_pdf = (
            index.search(create_vector_df(table, queries), probes=12)
            .sort("id", "rank_no")
            .toPandas()
        )
        assert result_pdf.rank_no.tolist() == [1, 2, 3, 4, 5] * 100
        np.testing.assert_allclose(
            result_pdf.distance,
            np.linalg.norm(
                queries[result_pdf.id] - pool[result_pdf.neighbour_id], axis=1
            ),
        )
        assert (
            np.mean(
                result_pdf.distance
                <= nearest(queries, pool, 5)[1][result_pdf.id, -1] + 1e-9
            )
            > 0.9
        )
        candidate_counts.append(
            index.probed(create_vector_df(table, queries), probes=12)
            .join(index.rows, "cell")
            .count()
        )
    assert len(index.levels) > 1 and candidate_counts[1] < 1.5 * candidate_counts[0]


def test_ivf_batches_sibling_cell_probes_into_one_row_per_query(table):
    queries, pool = np.split(np.random.default_rng(3).normal(size=(420, 3)), [20])
    index = InvertedFileIndex.of(create_vector_df(table, pool), 5, cell_rows=16)
    assert [
        len(row.cells)
        for row in index._visits(create_vector_df(table, queries), 12).collect()
    ] == [12] * 20


@pytest.mark.parametrize("n_pool", [0, 2])
def test_ivf_returns_all_points_when_fewer_than_k(table, points, n_pool):
    assert (
        InvertedFileIndex.of(create_vector_df(table, points[:n_pool]), 5)
        .search(create_vector_df(table, points[:3]))
        .count()
        == 3 * n_pool
    )


@pytest.mark.parametrize("n_pool", [0, 2])
def test_knn_join_returns_all_points_when_fewer_than_k(table, points, n_pool):
    actual = knn_join(
        create_vector_df(table, points[:3]), create_vector_df(table, points[:n_pool]), 5
    ).collect()
    assert [len(row.neighbours) for row in actual] == [n_pool] * 3


def expected_fills(pdf: pd.DataFrame) -> list[tuple]:
    imputations = []
    for (row_id, column), is_missing in pdf.isna().stack().items():
        if is_missing:
            squared_diffs = (pdf[pdf[column].notna()] - pdf.loc[row_id]) ** 2
            distances = (
                np.sqrt(pdf.shape[1] * squared_diffs.mean(axis=1)).dropna().round(9)
            )
            donors = pdf[column][distances.sort_values(kind="stable").index[:5]]
            imputations.append(
                (
                    row_id,
                    column,
                    len(donors),
                    (donors if len(donors) else pdf[column]).mean(),
                )
            )
    return imputations
