"""Vector distance functions, with lower bounds for pruning candidate pairs during a search."""

from __future__ import annotations

import numpy as np

DECIMALS = 9
_RELATIVE_ERROR = 1e-14
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
# Coordinates and radii up to this magnitude can be squared and summed without overflowing float32.
_FLOAT32_SAFE_LIMIT = 1e15


class Distance:
    """Base class for distances that are non-decreasing in each absolute coordinate difference."""

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact row-wise distances between ``a`` and ``b``."""
        raise NotImplementedError

    def screen(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a query-by-point matrix of cheap lower bounds on the exact distances, up to rounding error."""
        raise NotImplementedError

    def within(
        self, queries: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-point mask of all points closer than the query's radius. May include false positives."""
        return self.screen(queries, points) < radii[:, None]

    def to_box(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each query to any point in a bounding box."""
        return self.between(queries, np.minimum(np.maximum(queries, low), high))


class Manhattan(Distance):
    """Manhattan (L1) distance, with lower bounds computed in float32 using |a - b| = a + b - 2 min(a, b)."""

    def between(self, a, b):
        return np.abs(a - b).sum(axis=1)

    def screen(self, queries, points):
        query_sums, point_sums, min_sums = self._terms(queries, points)
        return np.maximum(query_sums[:, None] + point_sums - 2 * min_sums, 0)

    def within(self, queries, points, radii):
        query_sums, point_sums, min_sums = self._terms(queries, points)
        min_sums -= (point_sums / 2).astype(np.float32)
        return min_sums >= -_round_up_to_float32((radii - query_sums) / 2)[:, None]

    @staticmethod
    def _terms(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, ...]:
        queries, points = (
            np.clip(x - points[0], -1e30, 1e30) for x in (queries, points)
        )
        a = queries.astype(np.float32)
        b = points.astype(np.float32)
        low, high = b.min(axis=0), b.max(axis=0)
        # A single matrix product handles all dimensions in which the points have at most two distinct values.
        is_binary = ((b == low) | (b == high)).all(axis=0)
        is_low = (b == low)[:, is_binary]
        bound_minima = [np.minimum(a, bound)[:, is_binary] for bound in (low, high)]
        min_sums = np.hstack(bound_minima) @ np.hstack([is_low, ~is_low]).T.astype(
            np.float32
        )
        buffer = np.empty_like(min_sums)
        for query_coords, point_coords in zip(
            a.T[~is_binary], np.ascontiguousarray(b.T[~is_binary])
        ):
            min_sums += np.minimum(query_coords[:, None], point_coords, out=buffer)
        tolerance = 2 * (points.shape[1] + 3) * _FLOAT32_EPSILON
        query_sums, point_sums = (
            (x - tolerance * np.abs(x)).sum(axis=1) for x in (queries, points)
        )
        return query_sums, point_sums, min_sums


class Chebyshev(Distance):
    """Chebyshev (L-infinity) distance: the largest absolute coordinate difference."""

    def between(self, a, b):
        return np.abs(a - b).max(axis=1)

    def screen(self, queries, points):
        max_diff = np.zeros((len(queries), len(points)))
        diff = np.empty_like(max_diff)
        for query_coords, point_coords in zip(
            queries.T, np.ascontiguousarray(points.T)
        ):
            np.subtract(query_coords[:, None], point_coords, out=diff)
            np.maximum(max_diff, np.abs(diff, out=diff), out=max_diff)
        return max_diff

    def within(self, queries, points, radii):
        """Run a range search over each dimension's sorted values and intersect the results as bitsets."""
        padded_radii = radii[:, None] + _RELATIVE_ERROR * (
            np.abs(queries) + radii[:, None]
        )
        bitmask = np.full((len(queries), (len(points) + 7) // 8), 255, np.uint8)
        for low, high, coords in zip(
            (queries - padded_radii).T,
            (queries + padded_radii).T,
            np.ascontiguousarray(points.T),
        ):
            unique_values = np.unique(coords)
            below = np.packbits(
                coords < np.append(unique_values, np.inf)[:, None], axis=1
            )
            bitmask &= below.take(unique_values.searchsorted(high, "right"), axis=0)
            bitmask &= ~below.take(unique_values.searchsorted(low), axis=0)
        return np.unpackbits(bitmask, axis=1, count=len(points)).view(bool)


class Euclidean(Distance):
    """Euclidean (L2) distance, with lower bounds computed by a single matrix product."""

    def between(self, a, b):
        diff = a - b
        return np.sqrt(np.einsum("ij,ij->i", diff, diff))

    def screen(self, queries, points):
        queries = queries - points[0]
        points = points - points[0]
        # Scale down the squared norms to allow for cancellation error when they are summed with the dot product.
        query_sq_norms, point_sq_norms = (
            (1 - _RELATIVE_ERROR) * (x * x).sum(axis=1) for x in (queries, points)
        )
        left = np.column_stack([-2 * queries, query_sq_norms, np.ones(len(queries))])
        sq_dists = (
            left @ np.column_stack([points, np.ones(len(points)), point_sq_norms]).T
        )
        return np.sqrt(np.maximum(sq_dists, 0, out=sq_dists), out=sq_dists)

    def within(self, queries, points, radii):
        """Compare squared distances in float32, which speeds up the matrix product and avoids square roots."""
        a = queries - points[0]
        b = points - points[0]
        n_dims = points.shape[1]
        shrink_factor = 1 - 2 * (n_dims + 4) * _FLOAT32_EPSILON
        query_sq_norms, point_sq_norms = (
            shrink_factor * np.einsum("ij,ij->i", x, x) for x in (a, b)
        )
        if not query_sq_norms.max() + point_sq_norms.max() < _FLOAT32_SAFE_LIMIT**2:
            return super().within(queries, points, radii)
        left = np.ones((len(a), n_dims + 1), np.float32)
        right = np.empty((len(b), n_dims + 1), np.float32)
        left[:, :n_dims], right[:, :n_dims], right[:, n_dims] = (
            a,
            -2 * b,
            point_sq_norms,
        )
        return (
            left @ right.T
            <= _round_up_to_float32(radii * radii - query_sq_norms)[:, None]
        )


class NanEuclidean(Distance):
    """Euclidean distance over the coordinates present in both rows, rescaled to all dimensions (Dixon 1979).

    Missing coordinates are NaN. A query can mark a coordinate as required by setting it to infinity. Points
    missing that coordinate then have an infinite distance.
    """

    def between(self, a, b):
        shared = np.isfinite(a) & np.isfinite(b)
        diff = np.where(shared, a, 0) - np.where(shared, b, 0)
        excluded = (np.isinf(a) & np.isnan(b)).any(axis=1)
        return self._scaled(
            (diff * diff).sum(axis=1), shared.sum(axis=1), excluded, a.shape[1]
        )

    def screen(self, queries, points):
        query_mask = np.isfinite(queries).astype(float)
        point_mask = np.isfinite(points).astype(float)
        a = np.where(query_mask, queries, 0)
        b = np.where(point_mask, points, 0)
        sq_norms = (a * a) @ point_mask.T + query_mask @ (b * b).T
        sq_dists = (1 - _RELATIVE_ERROR) * sq_norms - 2 * a @ b.T
        excluded = np.isinf(queries).astype(float) @ (1 - point_mask).T > 0
        return self._scaled(
            np.maximum(sq_dists, 0),
            query_mask @ point_mask.T,
            excluded,
            queries.shape[1],
        )

    @staticmethod
    def _scaled(
        sq_dists: np.ndarray, n_shared: np.ndarray, excluded: np.ndarray, n_dims: int
    ) -> np.ndarray:
        return np.where(
            excluded | (n_shared == 0),
            np.inf,
            np.sqrt(n_dims / np.maximum(n_shared, 1) * sq_dists),
        )


DISTANCES = {
    "manhattan": Manhattan(),
    "euclidean": Euclidean(),
    "chebyshev": Chebyshev(),
    "euclidean_with_gaps": NanEuclidean(),
}
# The distances that satisfy the triangle inequality.
METRICS = ("manhattan", "euclidean", "chebyshev")


def _round_up_to_float32(limits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nextafter(limits.astype(np.float32), np.float32(np.inf))


def ball_bounds(
    centre_distance: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance to any point in a ball, using the triangle inequality."""
    tolerance = 100 * _RELATIVE_ERROR * (centre_distance + radius)
    return centre_distance - radius - tolerance, centre_distance + radius + tolerance
