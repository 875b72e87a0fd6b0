"""Tests for models trained independently on each group of rows."""

import numpy as np
import pyarrow as pa
import pytest
from rowmill.models.kmeans import fit_kmeans_group
from rowmill.models.linear import fit_logistic_group
from rowmill.models.tree import fit_tree_group
from tests.support import brute_force


def test_kmeans_group_caps_centres_at_distinct_point_count():
    points = np.array([[1.0, 2.0], [1.0, 2.0], [4.0, 8.0]])
    assert sorted(fit_kmeans_group(points, 5, 10).centres) == [[1, 2], [4, 8]]
    assert fit_kmeans_group(points, 1, 10).centres == [[2, 4]]


def test_logistic_group_minimises_log_loss_regardless_of_feature_scale():
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.normal(size=(400, 2)), np.ones(400)])
    labels = (points @ rng.normal(size=(3, 3)) + rng.gumbel(size=(400, 3))).argmax(
        axis=1
    )
    min_loss = brute_force.log_loss(
        points, labels, brute_force.best_logistic_weights(points, labels, 3)
    )
    scaled = np.column_stack([points * [1e6, 1e-4, 1], points[:, 0], np.zeros(400)])
    weights = np.array(fit_logistic_group(scaled, labels, 3, 100).class_weights)
    assert brute_force.log_loss(scaled, labels, weights) <= min_loss + 1e-6


def test_tree_group_splits_by_gini_impurity():
    points = np.array([[0.0, 1], [0, 2], [0, 3], [0, 5], [0, 7], [0, 9]])
    labels = np.array([0, 0, 0, 1, 1, 2])
    model = fit_tree_group(points, labels)
    assert [(node.node_id, node.threshold) for node in model.nodes if node.feature] == [
        (1, 4),
        (3, 8),
    ]
    assert model.predict_points(points).tolist() == labels.tolist()
    deep_tree = fit_tree_group(np.arange(100.0)[:, np.newaxis], np.arange(100) % 2)
    assert max(node.node_id for node in deep_tree.nodes) < 64
