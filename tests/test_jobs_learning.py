"""Compare jobs that have no single correct result with exact brute-force baselines on the same rows."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowmill.jobs import (
    baskets,
    classifiers,
    clustering,
    records,
    sentences,
    sentences_sql,
)
from tests.support import brute_force
from tests.support.compare import run_duckdb_query
from tests.support.tables import read_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_two_class_examples(folder):
    return brute_force.load_examples(folder, "twoclass_lines", 0, 2)


def load_four_class_examples(folder):
    return brute_force.load_examples(folder, "labelled_lines", 3, 4)


def collect_columns_by_line(df, expected_ids, *columns):
    table = df.orderBy("line_id").toArrow()
    assert table["line_id"].to_pylist() == list(expected_ids)
    return [table[column].to_numpy() for column in columns]


def collect_weights(df):
    return np.array([row.weight for row in df.orderBy(df.columns).collect()])


def assert_good_centres(rows, points, k, max_cost_ratio):
    rows = sorted(rows, key=lambda row: row.cluster)
    assert [row.cluster for row in rows] == list(range(k))
    distances = brute_force.squared_distances(points, [row.centre for row in rows])
    clusters = distances.argmin(axis=1)
    costs = distances.min(axis=1)
    assert [row.n_points for row in rows] == np.bincount(clusters, minlength=k).tolist()
    assert [row.cost for row in rows] == pytest.approx(np.bincount(clusters, costs, k))
    assert brute_force.within_cluster_sse(points, clusters) > 0.97 * costs.sum()
    assert costs.sum() <= max_cost_ratio * brute_force.best_kmeans_cost(points, k)


def assert_good_clusters(clusters, points, max_cost_ratio):
    assert set(clusters) == set(range(10))
    nearest_mean = brute_force.squared_distances(
        points, brute_force.cluster_means(points, clusters)
    ).argmin(axis=1)
    assert (nearest_mean == clusters).mean() >= 0.9
    assert brute_force.within_cluster_sse(
        points, clusters
    ) <= max_cost_ratio * brute_force.best_kmeans_cost(points, 10)


def test_train_kmeans(spark, folder):
    _, points = brute_force.load_finite_rows(folder, "point_lines", 8)
    assert_good_centres(
        clustering.train_kmeans_job(spark, folder).collect(), points, 10, 1.5
    )


def test_kmeans_cost_by_k(spark, folder):
    _, points = brute_force.load_finite_rows(folder, "point_lines", 8)
    rows = clustering.kmeans_cost_by_k(spark, folder).collect()
    assert len(rows) == 28
    for k in (4, 8, 16):
        assert_good_centres([row for row in rows if row.k == k], points, k, 2)


def test_cluster_points(spark, folder):
    ids, points = brute_force.load_finite_rows(folder, "point_lines", 8)
    assert_good_clusters(
        *collect_columns_by_line(
            clustering.cluster_points(spark, folder), ids, "cluster"
        ),
        points,
        1.5,
    )


def test_cluster_sentences(spark, folder):
    embeddings = run_duckdb_query(
        folder,
        f"FROM ({sentences_sql.SENTENCE_VECTORS_SQL}) WHERE n_known > 0 ORDER BY line_id",
    )
    (clusters,) = collect_columns_by_line(
        sentences.cluster_sentences(spark, folder),
        embeddings["line_id"].to_pylist(),
        "cluster",
    )
    assert_good_clusters(clusters, np.array(embeddings["vector"].to_pylist()), 1.25)


def test_train_logistic(spark, folder):
    _, features, labels = load_two_class_examples(folder)
    weights = [
        np.zeros(8),
        collect_weights(classifiers.train_logistic_job(spark, folder)),
    ]
    min_loss = brute_force.log_loss(
        features, labels, brute_force.best_logistic_weights(features, labels, 2)
    )
    assert brute_force.log_loss(features, labels, weights) == pytest.approx(
        min_loss, abs=1e-4
    )


def test_train_multiclass_logistic(spark, folder):
    _, features, labels = load_four_class_examples(folder)
    weights = collect_weights(
        classifiers.train_multiclass_logistic_job(spark, folder)
    ).reshape(4, 8)
    min_loss = brute_force.log_loss(
        features, labels, brute_force.best_logistic_weights(features, labels, 4)
    )
    assert brute_force.log_loss(features, labels, weights) == pytest.approx(
        min_loss, abs=1e-3
    )


def test_train_svm(spark, folder):
    _, features, labels = load_two_class_examples(folder)
    min_objective = brute_force.svm_objective(
        features, labels, brute_force.best_svm_weights(features, labels)
    )
    objective = brute_force.svm_objective(
        features, labels, collect_weights(classifiers.train_svm_job(spark, folder))
    )
    assert objective == pytest.approx(min_objective, rel=0.02)


def test_classify_points_logistic(spark, folder):
    ids, points = brute_force.load_finite_rows(folder, "point_lines", 8)
    best_weights = brute_force.best_logistic_weights(
        *load_four_class_examples(folder)[1:], 4
    )
    (predicted,) = collect_columns_by_line(
        classifiers.classify_points_logistic(spark, folder), ids, "prediction"
    )
    assert (predicted == (points @ best_weights.T).argmax(axis=1)).mean() >= 0.98


def test_classify_points_svm(spark, folder):
    ids, points = brute_force.load_finite_rows(folder, "point_lines", 8)
    best_weights = brute_force.best_svm_weights(*load_two_class_examples(folder)[1:])
    (predicted,) = collect_columns_by_line(
        classifiers.classify_points_svm(spark, folder), ids, "prediction"
    )
    assert (predicted == (points @ best_weights > 0)).mean() >= 0.97


def test_train_on_sample_score_all(spark, folder):
    ids, features, labels = load_two_class_examples(folder)
    sample_mask = np.array(
        [hashlib.md5(f"{line_id}|666".encode()).hexdigest() < "8" for line_id in ids]
    )
    result_df = classifiers.train_on_sample_score_all(spark, folder)
    in_sample, output_labels, predicted = collect_columns_by_line(
        result_df, ids, "in_sample", "label", "prediction"
    )
    assert (in_sample == sample_mask).all() and (output_labels == labels).all()
    best_weights = brute_force.best_logistic_weights(
        features[sample_mask], labels[sample_mask], 2
    )
    assert (predicted == (features @ best_weights[1] > 0)).mean() >= 0.98


def test_train_tree(spark, folder):
    _, features, labels = load_four_class_examples(folder)
    nodes = {
        row.node_id: row for row in classifiers.train_tree_job(spark, folder).collect()
    }
    assert max(nodes) < 64

    def validate_and_count_correct(node_id, row_mask):
        node = nodes.pop(node_id)
        counts = np.bincount(labels[row_mask])
        assert (node.n_rows, node.prediction) == (counts.sum(), counts.argmax())
        if node.feature is None:
            return counts.max()
        left_mask = features[:, node.feature] <= node.threshold
        child_masks = row_mask & left_mask, row_mask & ~left_mask
        assert sum(
            brute_force.weighted_gini(labels[mask]) for mask in child_masks
        ) < brute_force.weighted_gini(labels[row_mask])
        return validate_and_count_correct(
            2 * node_id, child_masks[0]
        ) + validate_and_count_correct(2 * node_id + 1, child_masks[1])

    assert validate_and_count_correct(
        1, labels >= 0
    ) >= brute_force.count_greedy_tree_correct(features, labels) - 0.06 * len(labels)
    assert not nodes


def test_classify_rows_tree(spark, folder):
    ids, features, labels = load_two_class_examples(folder)
    result_df = classifiers.classify_rows_tree(spark, folder)
    output_labels, leaves, predicted = collect_columns_by_line(
        result_df, ids, "label", "leaf", "prediction"
    )
    assert (output_labels == labels).all() and len(set(leaves)) <= 32
    for leaf in set(leaves):
        assert set(predicted[leaves == leaf]) == {
            np.bincount(labels[leaves == leaf]).argmax()
        }
    assert (predicted == labels).sum() >= brute_force.count_greedy_tree_correct(
        features, labels
    ) - 0.06 * len(labels)


def test_compare_classifiers(spark, folder):
    _, features, labels = load_two_class_examples(folder)
    rows = classifiers.compare_classifiers(spark, folder).collect()
    logistic_weights = brute_force.best_logistic_weights(features, labels, 2)[1]
    svm_weights = brute_force.best_svm_weights(features, labels)
    assert {row.n_rows for row in rows} == {len(labels)}
    assert {row.model: row.n_correct / row.n_rows for row in rows} == {
        "logistic-regression": pytest.approx(
            ((features @ logistic_weights > 0) == labels).mean(), abs=0.01
        ),
        "svm": pytest.approx(((features @ svm_weights > 0) == labels).mean(), abs=0.01),
        "decision-tree": pytest.approx(
            brute_force.count_greedy_tree_correct(features, labels) / len(labels),
            abs=0.06,
        ),
    }


def word_counts(folder):
    return Counter(
        word
        for line in brute_force.split_table(folder, "sentence_lines").values()
        for word in line
        if word
    )


def test_train_word_vectors(spark, folder):
    rows = sentences.train_word_vectors_job(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (word, n) for word, n in word_counts(folder).items() if n >= 5
    )
    vectors = np.array([row.vector for row in rows])
    assert (
        vectors.shape[1] == 32
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )


def test_learned_synonyms_cooccur_above_chance(spark, data_root, no_broadcasts):
    folder = f"{data_root}/sf0.1"
    lines = brute_force.split_table(folder, "sentence_lines")
    counts = word_counts(folder)
    line_ids_by_word = defaultdict(set)
    for line_id, words in lines.items():
        for word in words:
            line_ids_by_word[word].add(line_id)

    rows = sentences.learned_word_synonyms(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (word, rank) for word, n in counts.items() if n >= 5 for rank in range(1, 6)
    )
    similarities = {(row.word, row.synonym): row.similarity for row in rows}
    assert all(
        similarities.get(pair[::-1], similarity) == similarity
        for pair, similarity in similarities.items()
    )
    top_synonym_line_ids = {
        row.word: line_ids_by_word[row.synonym] for row in rows if row.place == 1
    }
    lifts = [
        len(line_ids_by_word[word] & top_synonym_line_ids[word])
        * len(lines)
        / len(line_ids_by_word[word])
        / len(top_synonym_line_ids[word])
        for word, _ in counts.most_common(200)
    ]
    assert sum(lift >= 2 for lift in lifts) >= 100


def test_sampled_itemsets(spark, folder):
    lines = brute_force.split_table(folder, "basket_lines").values()
    all_baskets = [items for line in lines if (items := set(line) - {""})]
    rows = baskets.sampled_itemsets(spark, folder).collect()
    n_baskets, (n_sampled,) = len(all_baskets), {row.n_sampled for row in rows}
    assert abs(n_sampled - n_baskets / 4) <= 2.5 * math.sqrt(n_baskets)

    def error_bound(support):
        return 5 * math.sqrt(support / n_sampled) + 5 / n_sampled

    for row in rows:
        true_support = (
            sum(basket >= set(row.itemset.split(",")) for basket in all_baskets)
            / n_baskets
        )
        assert row.support >= 1 / 32 and abs(row.support - true_support) <= error_bound(
            true_support
        )
    support_by_item = {
        item: count / n_baskets
        for item, count in Counter(
            item for basket in all_baskets for item in basket
        ).items()
    }
    assert {
        item
        for item, support in support_by_item.items()
        if support - error_bound(support) >= 1 / 32
    } <= {row.itemset for row in rows}


def test_sample_rows(spark, folder):
    lines = sorted(
        (row["line_id"], row["owner_id"], row["line"])
        for row in read_rows(folder, "record_lines")
    )
    sampled_rows = set(records.sample_rows(spark, folder).collect())
    assert sampled_rows <= set(lines) and sampled_rows == set(
        records.sample_rows(spark, folder).collect()
    )
    owners = [
        owner for owner, n in Counter(line[1] for line in lines).items() if n >= 1000
    ]
    midpoint = len(lines) // 2
    for subset in (
        lines,
        lines[:midpoint],
        lines[midpoint:],
        *([x for x in lines if x[1] == owner] for owner in owners),
    ):
        assert abs(
            len(sampled_rows.intersection(subset)) - len(subset) / 10
        ) <= 1.5 * math.sqrt(len(subset))


def test_estimate_distinct_values(spark, folder):
    values_by_position = defaultdict(list)
    for fields in brute_force.split_table(folder, "record_lines").values():
        for position, value in enumerate(fields):
            values_by_position[position].append(value)
    expected = {
        pos: (len(values), pytest.approx(len(set(values)), rel=0.05, abs=2))
        for pos, values in values_by_position.items()
    }
    assert {
        row.pos: row[1:]
        for row in records.estimate_distinct_values(spark, folder).collect()
    } == expected
