"""Tests for flows that share blocks of a large file. All input is synthetic, and some is deliberately malformed."""

import re

import numpy as np
from rowmill.models.kmeans import fit_kmeans_group
from rowmill.operators.sampling import sample
from tests.support.flows import source


def test_kmeans_converges_to_cluster_means_when_skipping_stable_points():
    points = np.random.default_rng(0).normal(size=(20_000, 3)) + 1e6
    centroids = np.array(fit_kmeans_group(points, 7, 1000).centres)
    assignments = (
        np.square(points[:, np.newaxis] - centroids).sum(axis=2).argmin(axis=1)
    )
    assert np.allclose(
        centroids,
        [points[assignments == i].mean(axis=0) for i in range(7)],
        rtol=0,
        atol=1e-7,
    )
