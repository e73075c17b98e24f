"""Neighbour search prefilters retain every point within the search radius."""

import numpy as np
import pytest

from tabwright.operators.neighbours.distances import DISTANCES, METRICS


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e9, 1e20])
def test_radius_prefilter_has_no_false_negatives_and_few_false_positives(metric, scale):
    rng = np.random.default_rng(0)
    distance = DISTANCES[metric]
    vectors = (
        np.hstack([rng.normal(1e3, 1, (500, 3)), rng.integers(2, size=(500, 3)) / 3])
        * scale
    )
    queries, points = vectors[:200], vectors[200:]
    exact_distances = np.array([distance.between(points, query) for query in queries])
    radii = np.sort(exact_distances)[:, 20] * (1 + 1e-12)
    candidate_mask = distance.within(queries, points, radii)
    assert (
        candidate_mask[exact_distances < radii[:, None]].all()
        and candidate_mask.mean() < 0.1
    )
