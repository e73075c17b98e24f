"""Executor-side operations on an index cell: splitting it and routing rows and queries to its children."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tabwright.functions.arrays import to_lists, to_matrix
from tabwright.operators.neighbours.block_search import (
    ROUNDING_UNIT,
    may_be_within_radius,
)
from tabwright.operators.neighbours.distances import DISTANCES, METRICS, ball_bounds
from tabwright.operators.neighbours.regions import (
    Regions,
    bounding_box,
    compute_centroid,
)
from tabwright.operators.neighbours.tasks import split_by_metric
from tabwright.operators.trees import Trees

SPLITS_SCHEMA = "_cell long, place long, feature long, threshold double, children array<long>, depth long, centre array<double>"
EXTENTS_SCHEMA = "_cell long, child long, n_rows long, low array<double>, high array<double>, reach array<double>"


def fit_cuts(sample: pa.Table) -> pa.Table:
    """Fit the split tree for one cell and return one row per node in ``SPLITS_SCHEMA``.

    Each leaf node becomes a child cell, centred on the centroid of its sampled points.
    """
    points = to_matrix(sample.sort_by("id")["vector"])
    regions = Regions.fit(points, sample["per_cell"][0].as_py())
    tree = regions.cuts
    leaf_ids = regions.of_points(points)
    return pa.table(
        {
            "_cell": pa.repeat(sample["_cell"][0], tree.size),
            "place": np.arange(tree.size),
            "feature": tree.feature,
            "threshold": tree.threshold,
            "children": to_lists(tree.children),
            "depth": tree.depth,
            "centre": to_lists(
                np.array(
                    [
                        compute_centroid(points[leaf_ids == node])
                        for node in range(tree.size)
                    ]
                )
            ),
        }
    )


def assign(rows: pa.Table, cuts: pa.Table) -> pa.Table:
    """Assign each row to a ``_child`` and add ``_reach``, its distances to the child's centroid for all ``METRICS``."""
    cuts, points = cuts.sort_by("place"), to_matrix(rows["vector"])
    feature, threshold, depth = (
        cuts[name].to_numpy() for name in ("feature", "threshold", "depth")
    )
    tree = Trees(
        np.zeros(1, int), feature, threshold, to_matrix(cuts["children"]), depth
    )
    centroids = to_matrix(cuts["centre"])
    leaf_ids = Regions(tree, centroids[0]).of_points(points)
    distances = np.column_stack(
        [DISTANCES[metric].between(points, centroids[leaf_ids]) for metric in METRICS]
    )
    return rows.append_column("_child", cuts["child"].take(leaf_ids)).append_column(
        "_reach", to_lists(distances)
    )


def extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each child's row count and bounds per batch in ``EXTENTS_SCHEMA``. As in Spark, NaN sorts highest."""
    for batch in filter(len, batches):
        batch = batch.sort_by("_child")
        children, starts, counts = np.unique(
            batch["_child"].to_numpy(), return_index=True, return_counts=True
        )
        points = to_matrix(batch["vector"]).astype(float, copy=False)
        yield pa.record_batch(
            {
                "_cell": batch["_cell"].take(starts),
                "child": children,
                "n_rows": counts,
                "low": to_lists(np.fmin.reduceat(points, starts)),
                "high": to_lists(np.maximum.reduceat(points, starts)),
                "reach": to_lists(
                    np.maximum.reduceat(to_matrix(batch["_reach"]), starts)
                ),
            }
        )


def go_home(lane: pa.Table, children: pa.Table, k: int) -> pa.Table:
    """Assign each query to the nearest child, preferring those with at least ``k`` rows and no missing values.

    Queries already in a leaf cell are returned unchanged.
    """
    if not len(children):
        return lane
    children, assigned = children.sort_by("child"), []
    too_small = children["n_rows"].to_numpy() < k
    n_missing = np.isnan(to_matrix(children["high"])).sum(axis=1)
    for metric, rows in split_by_metric(lane):
        lower = _distance_bounds(rows, children, metric)[0]
        is_candidate = np.ones(lower.shape, bool)
        for penalty in (np.isinf(lower), too_small, n_missing, lower):
            is_candidate &= penalty == np.where(is_candidate, penalty, np.inf).min(
                axis=1, keepdims=True
            )
        assigned.append(
            _replace_column(
                rows, "_cell", children["child"].take(is_candidate.argmax(axis=1))
            )
        )
    return pa.concat_tables(assigned)


def route(lane: pa.Table, children: pa.Table, k: int) -> pa.Table:
    """Add the child cells within each query's ``_radius`` as ``_leaves`` and ``_branches``.

    The radius is tightened if it fully encloses a child with at least ``k`` rows.
    """
    child_ids = children["child"].to_numpy()
    is_leaf = children["is_leaf"].to_numpy()
    routed = []
    for metric, rows in split_by_metric(lane):
        lower, upper = _distance_bounds(rows, children, metric)
        enclosing_radii = upper.min(
            axis=1, where=children["n_rows"].to_numpy() >= k, initial=np.inf
        )
        radii = np.minimum(rows["_radius"].to_numpy(), enclosing_radii + ROUNDING_UNIT)
        rows = _replace_column(rows, "_radius", pa.array(radii))
        in_range = may_be_within_radius(lower, radii[:, None])
        for name, mask in (
            ("_leaves", in_range & is_leaf),
            ("_branches", in_range & ~is_leaf),
        ):
            offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
            rows = rows.append_column(
                name, pa.ListArray.from_arrays(offsets, child_ids[mask.nonzero()[1]])
            )
        routed.append(rows)
    return pa.concat_tables(routed)


def _distance_bounds(
    rows: pa.Table, children: pa.Table, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance from each query to the rows of each child."""
    queries = to_matrix(rows["vector"])
    distance = DISTANCES[metric]
    boxes = map(bounding_box, to_matrix(children["low"]), to_matrix(children["high"]))
    lower = np.column_stack([distance.to_box(queries, *box) for box in boxes])
    if metric not in METRICS:
        return lower, np.full_like(lower, np.inf)
    centre_distances = np.column_stack(
        [distance.between(queries, centre) for centre in to_matrix(children["centre"])]
    )
    ball_lower, ball_upper = ball_bounds(
        centre_distances, to_matrix(children["reach"])[:, METRICS.index(metric)]
    )
    return np.maximum(lower, ball_lower), ball_upper


def _replace_column(rows: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return rows.set_column(rows.column_names.index(name), name, values)
