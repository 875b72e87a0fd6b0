"""Simple, unoptimized reference implementations of the library's algorithms in Python and NumPy."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np

from rowmill.sources.tables import SEPARATORS
from tests.support.tables import read_rows

_FLOAT_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*",
    re.ASCII | re.IGNORECASE,
)


def whole(text):
    return (
        int(text) if text.isascii() and text.isdigit() and int(text) < 2**63 else None
    )


def floating(text):
    return float(text) if _FLOAT_PATTERN.fullmatch(text) else None


def split_table(data_dir, table):
    return {
        row["line_id"]: row["line"].split(SEPARATORS[table])
        for row in read_rows(data_dir, table)
    }


def load_finite_rows(data_dir, table, n_columns):
    """Return the ids and value matrix of rows made up of ``n_columns`` finite numbers, sorted by id."""
    rows = {
        line_id: list(map(floating, fields))
        for line_id, fields in sorted(split_table(data_dir, table).items())
    }
    valid_rows = {
        i: row
        for i, row in rows.items()
        if len(row) == n_columns and None not in row and np.isfinite(row).all()
    }
    return np.array(list(valid_rows)), np.array(list(valid_rows.values()))


def load_examples(data_dir, table, label_index, n_classes):
    ids, rows = load_finite_rows(data_dir, table, 9)
    is_valid = np.isin(rows[:, label_index], range(n_classes))
    return (
        ids[is_valid],
        np.delete(rows[is_valid], label_index, axis=1),
        rows[is_valid, label_index].astype(int),
    )


def squared_distances(points, centroids):
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def cluster_means(points, clusters):
    return np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )


def within_cluster_sse(points, clusters):
    means = cluster_means(points, clusters)
    return np.square(points - means[np.unique(clusters, return_inverse=True)[1]]).sum()


def best_kmeans_cost(points, k, n_runs=10):
    """Return the lowest cost across ``n_runs`` runs of k-means++."""
    costs = []
    for rng in map(np.random.default_rng, range(n_runs)):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(30):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def log_loss(features, labels, weights):
    logits = features @ np.transpose(weights)
    return (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    ).mean()


def best_logistic_weights(features, labels, n_classes):
    """Fit logistic regression with Newton's method, fixing the weights of class 0 at zero."""
    weights = np.zeros((n_classes, features.shape[1]))
    classes = range(1, n_classes)
    for _ in range(25):
        logits = features @ weights.T
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        gradient = (probs - np.eye(n_classes)[labels]).T[1:] @ features
        hessian = [
            [
                (features.T * probs[:, a] * ((a == b) - probs[:, b])) @ features
                for b in classes
            ]
            for a in classes
        ]
        weights[1:] -= np.linalg.solve(np.block(hessian), gradient.ravel()).reshape(
            gradient.shape
        )
    return weights


def svm_objective(features, labels, weights):
    return (
        np.maximum(0, 1 - (2 * labels - 1) * (features @ weights)).mean()
        + 0.005 * np.square(weights).sum()
    )


def best_svm_weights(features, labels):
    """Fit a linear SVM with iteratively reweighted least squares, which never increases the objective."""
    signed_features = features * (2 * labels - 1)[:, np.newaxis]
    weights = np.zeros(features.shape[1])
    for _ in range(500):
        residuals = np.maximum(np.abs(1 - signed_features @ weights), 1e-9)
        hessian = (signed_features.T / residuals) @ signed_features + 0.02 * len(
            labels
        ) * np.eye(len(weights))
        weights = np.linalg.solve(hessian, signed_features.T @ (1 + 1 / residuals))
    return weights


def weighted_gini(labels):
    """Return the Gini impurity multiplied by the row count."""
    return len(labels) - np.square(np.bincount(labels)).sum() / len(labels)


def count_greedy_tree_correct(features, labels, max_depth=5):
    """Count the rows correctly classified by a greedy Gini decision tree that evaluates every threshold."""
    best_split = (weighted_gini(labels) - 1e-9, None)
    for column in features.T if max_depth and len(labels) > 1 else ():
        order = np.argsort(column)
        left_counts = np.cumsum(np.eye(labels.max() + 1)[labels[order]], axis=0)
        child_counts = left_counts[:-1], left_counts[-1] - left_counts[:-1]
        impurity = sum(
            counts.sum(axis=1) - np.square(counts).sum(axis=1) / counts.sum(axis=1)
            for counts in child_counts
        )
        impurity[np.diff(column[order]) == 0] = np.inf
        if impurity.min() < best_split[0]:
            best_split = (impurity.min(), column <= column[order][impurity.argmin()])
    if best_split[1] is None:
        return np.bincount(labels).max()
    return sum(
        count_greedy_tree_correct(features[mask], labels[mask], max_depth - 1)
        for mask in (best_split[1], ~best_split[1])
    )


def fit_naive_bayes(features, labels, smoothing):
    """Fit multinomial naive Bayes and return a function that predicts the class of one row."""
    features, labels = np.array(features, float), np.array(labels)
    classes = sorted(set(labels.tolist()))
    priors = np.log(
        [
            ((labels == c).sum() + smoothing) / (len(labels) + smoothing * len(classes))
            for c in classes
        ]
    )
    sums = np.array([features[labels == c].sum(axis=0) + smoothing for c in classes])
    weights = np.log(sums / sums.sum(axis=1, keepdims=True))
    return lambda row: classes[np.argmax(priors + weights @ np.array(row, float))]


def frequent_itemsets(baskets, min_support):
    """Find frequent itemsets by counting every subset of every basket. Only feasible for small baskets."""
    subsets = (
        s
        for basket in baskets
        for n in range(len(basket))
        for s in combinations(sorted(set(basket)), n + 1)
    )
    return {
        itemset: n
        for itemset, n in Counter(subsets).items()
        if n >= math.ceil(min_support * len(baskets))
    }


def nearest_words(vectors, n):
    unit_vectors = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in vectors.items()
        if any(vector)
    }
    words = list(unit_vectors)
    matrix = np.array(list(unit_vectors.values()))
    for word, vector in unit_vectors.items():
        cosines = (matrix * vector).sum(axis=1).tolist()
        neighbours = sorted(
            (-round(cosine, 12), other, cosine)
            for other, cosine in zip(words, cosines)
            if other != word
        )
        yield from (
            (word, rank, other, cosine)
            for rank, (_, other, cosine) in enumerate(neighbours[:n], 1)
        )


def decode_files(files):
    """Yield ``(file_id, text, sep)`` for each file with a supported charset and a non-empty separator."""
    for file in files:
        charset = (file["charset"] or "utf-8").lower()
        if file["sep"] and charset in ("utf-8", "gbk", "iso-8859-1", "utf-16"):
            yield file["file_id"], file["content"].decode(charset, "replace"), file[
                "sep"
            ]


def file_records(files):
    return [
        (file_id, text.replace("\n", "").split(sep))
        for file_id, text, sep in decode_files(files)
    ]


def file_rows(files):
    return [
        (file_id, line_no, line.rstrip("\r\n").split(sep))
        for file_id, text, sep in decode_files(files)
        for line_no, line in enumerate(
            re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", text), 1
        )
    ]
