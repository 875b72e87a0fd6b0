"""Decision tree classifiers for continuous features, trained with Gini impurity."""

import re
from collections import Counter, defaultdict
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowmill.functions.literals import double_sql
from rowmill.models.base import PointModel, validate_feature_count, to_ml_dataset
from rowmill.operators.sampling import DEFAULT_SEED
from rowmill.sources.scratch import cached

MAX_DEPTH = 5


@dataclass(frozen=True)
class Node:
    """Node n routes rows with ``feature <= threshold`` to child 2n and the rest to 2n + 1. Leaves have no feature."""

    node_id: int
    feature: int | None = None
    threshold: float | None = None
    prediction: int | None = None
    n_rows: int | None = None


@dataclass(frozen=True)
class TreeModel(PointModel):
    """Decision tree that predicts the class of the leaf a row reaches from the root (node 1)."""

    nodes: list[Node]

    kind = "decision-tree"

    def prediction(self) -> Column:
        return self._at_leaf("prediction")

    def predict_points(self, points: np.ndarray) -> np.ndarray:
        current_node_ids = np.ones(len(points), int)
        predictions = np.zeros(len(points), int)
        for node in sorted(self.nodes, key=lambda node: node.node_id):
            mask = current_node_ids == node.node_id
            if node.feature is None:
                predictions[mask] = node.prediction
            else:
                current_node_ids[mask] = (
                    2 * node.node_id
                    + 1
                    - (points[mask, node.feature] <= node.threshold)
                )
        return predictions

    def leaf(self) -> Column:
        """Return the ID of the leaf that each row reaches."""
        return self._at_leaf("node_id")

    def accepts(self, n_features: Column | int) -> Column | bool:
        return n_features > max(
            (node.feature for node in self.nodes if node.feature is not None),
            default=-1,
        )

    def to_entry(self) -> dict:
        return {"nodes": [asdict(node) for node in self.nodes]}

    @classmethod
    def from_table(cls, model_df: DataFrame, header: Row) -> Self:
        return cls([Node(**node.asDict()) for node in header.nodes])

    def _at_leaf(self, attribute: str) -> Column:
        nodes_by_id = {node.node_id: node for node in self.nodes}

        def build_sql(node_id: int) -> str:
            node = nodes_by_id[node_id]
            if node.feature is None:
                return str(int(getattr(node, attribute)))
            split_condition = (
                f"get(features, {node.feature}) <= {double_sql(node.threshold)}"
            )
            return f"if({split_condition}, {build_sql(2 * node_id)}, {build_sql(2 * node_id + 1)})"

        return F.expr(build_sql(1))


def train_tree(
    rows: DataFrame,
    n_classes: int,
    max_depth: int = MAX_DEPTH,
    max_bins: int = 32,
    seed: int = DEFAULT_SEED,
) -> TreeModel:
    """Train a decision tree on the ``label`` and ``features`` columns.

    Every node, including internal nodes, records its row count and majority label. Ties go to the lowest label.
    """
    estimator = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    with cached(rows):
        validate_feature_count(rows, n_classes)
        tree = TreeModel(
            _parse_debug_string(
                estimator.fit(to_ml_dataset(rows, n_classes)).toDebugString
            )
        )
        leaf_counts = (
            rows.groupBy(tree.leaf().alias("leaf"), F.col("label").cast("int"))
            .count()
            .collect()
        )

    label_counts = defaultdict(Counter)
    for node_id, label, n_rows in leaf_counts:
        while node_id:
            label_counts[node_id][label] += n_rows
            node_id //= 2

    def add_node_stats(node: Node) -> Node:
        counts = label_counts[node.node_id]
        return replace(
            node, n_rows=counts.total(), prediction=max(sorted(counts), key=counts.get)
        )

    return TreeModel([add_node_stats(node) for node in tree.nodes])


def fit_tree_group(
    points: np.ndarray, labels: np.ndarray, node_id: int = 1
) -> TreeModel:
    """Fit like :func:`train_tree`, but in memory within one task, evaluating every threshold instead of binning."""
    counts = np.bincount(labels)
    leaf = Node(node_id, prediction=int(counts.argmax()), n_rows=len(labels))
    if node_id >= 2 ** MAX_DEPTH or counts.max() == len(labels):
        return TreeModel([leaf])
    node = leaf
    best_purity = np.square(counts).sum() / len(labels) * (1 + 1e-12)
    n_left = np.arange(1, len(labels))
    for feature, order in enumerate(points.argsort(axis=0).T):
        values = points[order, feature]
        left = (labels[order[:-1], np.newaxis] == np.arange(len(counts))).cumsum(axis=0)
        purity = (
            np.square(left).sum(axis=1) / n_left
            + np.square(counts - left).sum(axis=1) / n_left[::-1]
        )
        purity *= values[:-1] < values[1:]
        if purity[split_idx := purity.argmax()] > best_purity:
            midpoint = values[split_idx] / 2 + values[split_idx + 1] / 2
            threshold = float(
                midpoint
                if values[split_idx] <= midpoint < values[split_idx + 1]
                else values[split_idx]
            )
            node = replace(leaf, feature=feature, threshold=threshold)
            best_purity = purity[split_idx]
    if node is leaf:
        return TreeModel([leaf])
    left_mask = points[:, node.feature] <= node.threshold
    children = enumerate([left_mask, ~left_mask], 2 * node_id)
    descendants = [
        n
        for child_id, mask in children
        for n in fit_tree_group(points[mask], labels[mask], child_id).nodes
    ]
    return TreeModel(
        [node, *descendants]
        if any(n.prediction != leaf.prediction for n in descendants)
        else [leaf]
    )


def _parse_debug_string(debug_string: str) -> list[Node]:
    """Parse tree nodes from Spark ML's ``toDebugString``, the only place PySpark exposes them."""
    nodes, stack = [], [1]
    for feature, threshold in re.findall(
        r"If \(feature (\d+) <= (\S+)\)|Predict:", debug_string
    ):
        node_id = stack.pop()
        if feature:
            nodes.append(Node(node_id, int(feature), float(threshold)))
            stack += [2 * node_id + 1, 2 * node_id]
        else:
            nodes.append(Node(node_id))
    return nodes
