"""k-nearest-neighbour search of a bounded block of points for a bounded batch of queries. Runs on executors."""

from __future__ import annotations

import numpy as np

from tabwright.operators.neighbours.distances import DECIMALS, Distance
from tabwright.operators.neighbours.regions import Regions, bounding_box

ROUNDING_UNIT = 10.0**-DECIMALS
_TILE_POINTS = 512
_BATCH_ELEMENTS = 262_144
_BATCH_PAIRS = 512


class PointBlock:
    """A block of points ordered by id and partitioned into tiles. Distance ties are broken by lowest index."""

    def __init__(self, points: np.ndarray):
        self.points, self.n_compared = points, 0
        self.regions = Regions.fit(points, _TILE_POINTS)
        point_tiles = self.regions.of_points(points)
        self.tiles = {
            tile: np.flatnonzero(point_tiles == tile) for tile in np.unique(point_tiles)
        }
        # A heavily duplicated point gets its own tile, where only the first k duplicates need to be searched.
        self.of_copies = {
            tile
            for tile, point_idx in self.tiles.items()
            if _all_equal(points[point_idx])
        }
        self.lows, self.highs = np.empty((2, self.regions.cuts.size, points.shape[1]))
        for node, children in reversed(list(enumerate(self.regions.cuts.children))):
            bounds = (
                [points[self.tiles[node]]] * 2
                if node in self.tiles
                else (self.lows[children], self.highs[children])
            )
            self.lows[node], self.highs[node] = np.fmin.reduce(bounds[0]), bounds[
                1
            ].max(axis=0)

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, k: int, distance: Distance
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and point indices for up to ``k`` nearest points within each query's radius, nearest first.

        Each query searches its own tile first, then prunes subtrees whose bounding box is farther away than its
        current k-th neighbour.
        """
        # Encode (rounded distance, point index) as a complex number, which sorts lexicographically.
        top_k = np.empty((len(queries), k), dtype=complex)
        top_k.real = radii[:, None]
        top_k.imag = len(self.points)
        query_tiles = self.regions.of_queries(queries)
        tiles = {
            tile: point_idx[:k] if tile in self.of_copies else point_idx
            for tile, point_idx in self.tiles.items()
        }
        for tile, point_idx in tiles.items():
            self._improve(
                top_k, queries, np.flatnonzero(query_tiles == tile), point_idx, distance
            )
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, active_idx = stack.pop()
            box = bounding_box(self.lows[node], self.highs[node])
            batches = np.array_split(active_idx, len(active_idx) // _BATCH_PAIRS + 1)
            lower_bound = np.concatenate(
                [
                    distance.to_box(queries.take(batch, axis=0), *box)
                    for batch in batches
                ]
            )
            active_idx = active_idx[
                may_be_within_radius(lower_bound, top_k[active_idx, -1].real)
            ]
            if node in tiles:
                self._improve(
                    top_k,
                    queries,
                    active_idx[query_tiles[active_idx] != node],
                    tiles[node],
                    distance,
                )
            elif len(active_idx):
                stack += [
                    (child, active_idx) for child in self.regions.cuts.children[node]
                ]
        query_idx, rank = np.nonzero(top_k.imag < len(self.points))
        return query_idx, top_k.imag[query_idx, rank].astype(int)

    def _improve(
        self,
        top_k: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        distance: Distance,
    ) -> None:
        """Update ``top_k`` in place with the given points that rank ahead of each query's current k-th neighbour."""
        k, points = top_k.shape[1], self.points[point_idx]
        self.n_compared += len(query_idx) * len(point_idx)
        batch_size = max(_BATCH_ELEMENTS // len(point_idx), 1)
        for start in range(0, len(query_idx), batch_size):
            batch_idx = query_idx[start : start + batch_size]
            batch = queries[batch_idx]
            kth = top_k[batch_idx, -1]
            radius = kth.real.copy()
            unbounded = np.flatnonzero(np.isinf(radius))
            if len(unbounded) and len(point_idx) > k:
                candidates = np.argpartition(
                    distance.screen(batch[unbounded], points), k - 1, axis=1
                )[:, :k]
                exact_distances = pair_distances(
                    distance, batch, unbounded.repeat(k), points, candidates.ravel()
                )
                radius[unbounded] = (
                    exact_distances.reshape(-1, k).max(axis=1) + ROUNDING_UNIT
                )
            mask = distance.within(batch, points, radius + ROUNDING_UNIT)
            if np.count_nonzero(mask) > k * len(batch_idx):
                # A point that can at best tie with the k-th neighbour only qualifies if it has a lower index.
                mask &= (point_idx < kth.imag[:, None]) | distance.within(
                    batch, points, kth.real - 0.4 * ROUNDING_UNIT
                )
            rows, cols = np.divmod(np.flatnonzero(mask), len(point_idx))
            entries = (
                np.round(pair_distances(distance, batch, rows, points, cols), DECIMALS)
                + 1j * point_idx[cols]
            )
            is_better = np.isfinite(entries) & (entries < kth[rows])
            if is_better.any():
                _merge_top_k(top_k, batch_idx[rows[is_better]], entries[is_better])


def pair_distances(
    distance: Distance,
    queries: np.ndarray,
    query_idx: np.ndarray,
    points: np.ndarray,
    point_idx: np.ndarray,
) -> np.ndarray:
    """Compute distances for the given query-point pairs, in batches because each pair copies both vectors."""
    distances = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _BATCH_PAIRS):
        batch = slice(start, start + _BATCH_PAIRS)
        distances[batch] = distance.between(
            queries.take(query_idx[batch], axis=0),
            points.take(point_idx[batch], axis=0),
        )
    return distances


def may_be_within_radius(lower_bound: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Return whether a bounding box at distance ``lower_bound`` may contain a point within ``radius``."""
    return np.isfinite(lower_bound) & (lower_bound <= radius + ROUNDING_UNIT)


def _all_equal(points: np.ndarray) -> bool:
    return np.array_equal(points[1:], points[:-1], equal_nan=True)


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, entries: np.ndarray) -> None:
    """Merge each entry into its query's sorted row of ``top_k``. ``query_idx`` must be in ascending order."""
    rows, starts, counts = np.unique(query_idx, return_index=True, return_counts=True)
    k = top_k.shape[1]
    merged = np.full((len(rows), k + counts.max()), complex(np.inf, np.inf))
    merged[:, :k] = top_k[rows]
    merged[
        np.arange(len(rows)).repeat(counts),
        k + np.arange(len(query_idx)) - starts.repeat(counts),
    ] = entries
    top_k[rows] = np.sort(merged, axis=1, kind="stable")[:, :k]
