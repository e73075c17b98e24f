"""Spatial partitioning into regions with similar point counts: cells across the cluster, tiles within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabwright.operators.trees import Split, Trees

BoundingBox = tuple[np.ndarray, np.ndarray]

# Fill missing coordinates with an extreme value, so rows missing the same coordinates fall in the same regions.
_FAR_SENTINEL = -1e100
# Approximate sample size for choosing a split. The search is exact whichever split is chosen.
_SPLIT_SAMPLE_ROWS = 1_024


@dataclass(frozen=True)
class Regions:
    """A tree of axis-aligned splits, each at the mean of the coordinate with the largest mean absolute deviation."""

    cuts: Trees
    centre: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, max_points: float) -> Regions:
        """Split until each region holds at most ``max_points`` points or only identical points."""

        def choose_split(rows: np.ndarray, depth: int) -> Split | None:
            if len(rows) <= max_points:
                return None
            sample = rows[:: max(len(rows) // _SPLIT_SAMPLE_ROWS, 1)]
            sample = sample if np.ptp(sample, axis=0).any() else rows
            mean = sample.mean(axis=0)
            axis = np.where(
                np.ptp(sample, axis=0) > 0, np.abs(sample - mean).mean(axis=0), 0
            ).argmax()
            return axis, mean[axis]

        return cls(
            Trees.grow(
                np.where(np.isfinite(points), points, _FAR_SENTINEL), choose_split
            ),
            compute_centroid(points),
        )

    def of_points(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""
        return self.cuts.leaves(np.where(np.isfinite(points), points, _FAR_SENTINEL))[
            :, 0
        ]

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the first region to search for each query.

        Missing coordinates are imputed from the centroid, so the search starts among complete points.
        """
        return self.cuts.leaves(np.where(np.isfinite(queries), queries, self.centre))[
            :, 0
        ]


def compute_centroid(points: np.ndarray) -> np.ndarray:
    """Return the mean of each coordinate's finite values, or 0 if it has none."""
    is_finite = np.isfinite(points)
    return np.where(is_finite, points, 0).sum(axis=0) / np.maximum(
        is_finite.sum(axis=0), 1
    )


def bounding_box(low: np.ndarray, high: np.ndarray) -> BoundingBox:
    """Build a bounding box from minima and maxima computed with NaN as the largest value.

    A coordinate missing from some points is unbounded; one missing from all points stays NaN.
    """
    partly_missing = np.isnan(high) & ~np.isnan(low)
    return np.where(partly_missing, -np.inf, low), np.where(
        partly_missing, np.inf, high
    )
