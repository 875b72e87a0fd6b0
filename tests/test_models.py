import math
import random

import numpy as np
import pytest

from rowmill.functions.vectors import (
    predict_class,
    dot,
    nearest_centre,
    min_squared_distance,
)
from rowmill.models.base import predict
from rowmill.models.bayes import NaiveBayesModel, train_naive_bayes
from rowmill.models.itemsets import train_itemsets
from rowmill.models.kmeans import (
    KMeansModel,
    compute_cluster_costs,
    refine_centres,
    train_kmeans,
)
from rowmill.models.linear import LogisticModel, SvmModel, train_logistic, train_svm
from rowmill.models.store import load_catalogued_model, load_model, save_model
from rowmill.models.synonyms import find_nearest_words
from rowmill.models.tree import Node, TreeModel, train_tree
from rowmill.models.words import WordVectorModel, train_word_vectors
from rowmill.sources.tables import load_table
from tests.support import brute_force
from tests.support.compare import as_tuples, assert_same_rows, get_physical_plan

POINT_MODELS = [
    KMeansModel([[0.1, 1e-300], [-2.0, 1e17]]),
    LogisticModel([[1.0, -1.0], [0.5, 1 / 3]]),
    SvmModel([1.0, -2.0]),
    TreeModel(
        [
            Node(1, 1, -0.5, 0, 3),
            Node(2, prediction=1, n_rows=1),
            Node(3, prediction=0, n_rows=2),
        ]
    ),
    NaiveBayesModel([3, 2**63 - 1], [-0.5, -1.0], [[-1.0, -math.inf], [-2.0, -0.1]]),
    NaiveBayesModel([-1.0, 1.5], [-0.5, -1.0], [[-1.0, -3.0], [-2.0, -0.1]]),
]


def make_points_df(spark, rows):
    return spark.createDataFrame(
        list(enumerate(np.array(rows, float).tolist())),
        "id INT, features ARRAY<DOUBLE>",
    )


def make_labelled_df(spark, rows):
    examples = [
        (float(label), [float(x) for x in features]) for label, features in rows
    ]
    return spark.createDataFrame(
        examples, "label DOUBLE, features ARRAY<DOUBLE>"
    ).coalesce(2)


def make_string_array_df(spark, column, rows):
    return spark.createDataFrame(
        list(enumerate(rows)), f"id INT, {column} ARRAY<STRING>"
    )


def collect_predictions(model, df):
    return [
        row.prediction for row in predict(model, df, ["id"]).orderBy("id").collect()
    ]


@pytest.mark.parametrize(
    ("n_vectors", "width", "in_python"),
    [(1, 3, False), (7, 20, False), (90, 2, True), (3, 200, True)],
)
def test_unrolled_and_batched_scores_match_numpy(spark, n_vectors, width, in_python):
    # Small integers produce many exact ties.
    rng = np.random.default_rng(0)
    points = rng.integers(-2, 3, (300, width)) * 1.0
    vectors = rng.integers(-2, 3, (n_vectors, width)) * 1.0
    offsets = rng.integers(0, 2, n_vectors)
    distances = brute_force.squared_distances(points, vectors)
    scored_df = make_points_df(spark, points).select(
        dot("features", vectors[0]),
        predict_class("features", vectors, offsets),
        nearest_centre("features", vectors),
        min_squared_distance("features", vectors),
    )
    expected = (
        points @ vectors[0],
        (points @ vectors.T + offsets).argmax(1),
        distances.argmin(1),
        distances.min(1),
    )
    assert as_tuples(scored_df) == list(zip(*expected))
    assert ("Python" in get_physical_plan(scored_df)) == in_python


@pytest.mark.parametrize("model", POINT_MODELS, ids=lambda model: model.kind)
def test_point_models_round_trip_exactly(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model"))
    assert repr(load_model(spark, str(tmp_path / "model"), model.kind)) == repr(model)
    with pytest.raises(FileExistsError):
        save_model(spark, model, str(tmp_path / "model"))


@pytest.mark.parametrize("model", POINT_MODELS, ids=lambda model: model.kind)
def test_predict_accepts_either_argument_order_and_rejects_too_few_features(
    spark, model
):
    points_df = make_points_df(spark, [[0, 0], [1, -1], [math.nan, math.nan]])
    assert predict(model, points_df).collect() == predict(points_df, model).collect()
    assert collect_predictions(model, points_df)[2] == getattr(model, "labels", [0])[0]
    with pytest.raises(Exception, match="cannot score a row of 1 features"):
        collect_predictions(model, make_points_df(spark, [[1]]))


def test_predict_requires_one_model_and_one_dataframe(spark):
    for args in (POINT_MODELS[:2], [spark.range(1)] * 2):
        with pytest.raises(TypeError):
            predict(*args)


@pytest.mark.parametrize(
    ("path", "kind", "error"),
    [
        ("nowhere", "kmeans", FileNotFoundError),
        ("nowhere", "word2vec", FileNotFoundError),
        ("risk", "svm", ValueError),
        ("zones", "fpgrowth", ValueError),
        ("lexicon", "kmeans", ValueError),
        ("zones", "KMeans", ValueError),
    ],
)
def test_rejects_missing_model_or_wrong_kind(spark, small_dir, path, kind, error):
    with pytest.raises(error):
        load_catalogued_model(load_table(spark, small_dir, "saved_models"), path, kind)


@pytest.mark.parametrize(
    "train",
    [train_logistic, train_svm, lambda df: train_tree(df, 2), train_naive_bayes],
)
@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([], "no features"),
        ([(0, [1, 2]), (1, [1])], "equally wide"),
        ([(0, [1, 2]), (0, [1])], "equally wide"),
        ([(0, [1]), (1, [math.nan])], "finite"),
        ([(0, [1]), (math.nan, [1])], "label"),
    ],
)
def test_rejects_invalid_training_rows(spark, train, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        train(make_labelled_df(spark, rows))


@pytest.mark.parametrize("label", [-1, 0.5, 2])
def test_rejects_invalid_class_labels(spark, label):
    with pytest.raises(
        ValueError, match="1 rows have a label that is no class from 0 to 1"
    ):
        train_svm(make_labelled_df(spark, [(0, [1]), (label, [2])]))


@pytest.mark.parametrize("train", [train_logistic, train_svm])
def test_constant_feature_acts_as_intercept(spark, train):
    rows = [(x > 2, [x, 1]) for x in (0.5, 1, 1.5, 2.5, 3, 3.5) for _ in range(5)]
    model = train(make_labelled_df(spark, rows))
    assert collect_predictions(model, make_points_df(spark, [[1, 1], [3, 1]])) == [0, 1]


@pytest.mark.parametrize("scale", [1e-3, 1, 1e3])
def test_svm_converges_regardless_of_feature_scale(spark, scale):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(500, 3))
    labels = (features @ [1, -2, 0.5] + rng.normal(size=500) > 0).astype(int)
    features *= scale
    weights = train_svm(make_labelled_df(spark, zip(labels, features))).weights
    min_objective = brute_force.svm_objective(
        features, labels, brute_force.best_svm_weights(features, labels)
    )
    assert brute_force.svm_objective(features, labels, weights) == pytest.approx(
        min_objective, rel=2e-3
    )


def test_svm_weights_are_unchanged_with_shuffle_aggregation(spark, request):
    features = np.random.default_rng(6).normal(size=(200, 3))
    train_df = make_labelled_df(
        spark, zip((features.sum(axis=1) > features[::-1, 0]).astype(int), features)
    )
    baseline_weights = train_svm(train_df).weights
    request.getfixturevalue("no_broadcasts")
    assert train_svm(train_df).weights == pytest.approx(baseline_weights)


def test_naive_bayes_with_more_than_a_million_parameters(spark):
    features_expr = (
        "transform(sequence(0, 59999), place -> double(place % 20 = id)) AS features"
    )
    train_df = spark.range(20).selectExpr("id", "id AS label", features_expr)
    model = train_naive_bayes(train_df)
    assert np.shape(model.log_likelihoods) == (20, 60_000)
    assert model.log_likelihoods[3][2:4] == pytest.approx(
        [math.log(1 / 63_000), math.log(2 / 63_000)]
    )
    assert collect_predictions(model, train_df) == list(range(20))


def test_logistic_preserves_class_indices_with_empty_classes(spark):
    model = train_logistic(
        make_labelled_df(spark, [(0, [1, 0]), (2, [0, 1])] * 3),
        n_classes=4,
        max_iterations=10,
    )
    assert len(model.class_weights) == 4
    assert collect_predictions(model, make_points_df(spark, [[1, 0], [0, 1]])) == [0, 2]


def test_unsplittable_tree_breaks_ties_by_lowest_label(spark):
    assert train_tree(make_labelled_df(spark, [(2, [1]), (1, [1])]), 3).nodes == [
        Node(1, prediction=1, n_rows=2)
    ]


def test_naive_bayes_without_smoothing_excludes_zero_likelihood_classes(spark):
    model = train_naive_bayes(
        make_labelled_df(spark, [(9, [3, 0]), (9, [1, 0]), (4, [1, 1])]), smoothing=0
    )
    assert collect_predictions(
        model, make_points_df(spark, [[2, 0], [50, 1], [0, 0]])
    ) == [9, 4, 9]


def test_kmeans_with_one_cluster_or_too_few_points(spark):
    points_df = make_points_df(spark, [[0, 0], [0, 0], [3, 6]])
    assert train_kmeans(points_df, 1).centres == [[1.0, 2.0]]
    assert sorted(train_kmeans(points_df, 10).centres) == [[0.0, 0.0], [3.0, 6.0]]
    assert train_kmeans(make_points_df(spark, [range(1, 9)] * 7), 10).centres == [
        list(range(1, 9))
    ]


def test_empty_cluster_keeps_its_centre_and_appears_in_costs(spark):
    points_df = make_points_df(spark, [[0], [1], [2], [5]])
    refined_model = refine_centres(KMeansModel([[0.0], [2.0], [99.0]]), points_df, 1)
    expected = [(0, 0, [0.5], 3, 2.75), (0, 1, [3.5], 1, 2.25), (0, 2, [99.0], 0, 0.0)]
    assert_same_rows(compute_cluster_costs([refined_model], points_df), expected)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(1)
    items = ["a", "A", " a", "é", "📍", "\uffff", *"bcdefgh"]
    random_baskets = [
        list(set(rng.choices(items, range(13, 0, -1), k=rng.randint(1, 7))))
        for _ in range(200)
    ]
    return random_baskets + [["h", "a", "📍", "\uffff"]] * 100


@pytest.mark.parametrize("broadcast", [True, False])
def test_suggestions_match_brute_force_rule_evaluation(
    spark, baskets, monkeypatch, request, broadcast
):
    monkeypatch.setattr("rowmill.models.rule_index.TRIALS_AT_ONCE", 50)
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    model = train_itemsets(make_string_array_df(spark, "items", baskets), 0.02)
    rules = model.rules(0.4).collect()
    max_confidences = {}
    input_baskets = list(enumerate([*baskets, None, [], [None, "h", "h"], ["unknown"]]))
    for basket_id, items in input_baskets:
        for rule in rules:
            if (
                set(rule.antecedent) <= set(items or ())
                and rule.consequent not in items
            ):
                max_confidences[basket_id, rule.consequent] = max(
                    rule.confidence,
                    max_confidences.get((basket_id, rule.consequent), 0),
                )
    baskets_df = spark.createDataFrame(input_baskets, "id INT, items ARRAY<STRING>")
    assert {len(rule.antecedent) for rule in rules} >= {1, 2, 3}
    assert_same_rows(
        model.suggestions(baskets_df, ["id"], 0.4),
        [(*key, confidence) for key, confidence in max_confidences.items()],
    )
    high_confidence_pairs = sorted(
        key for key, confidence in max_confidences.items() if confidence >= 0.8
    )
    assert_same_rows(
        predict(model, baskets_df, ["id"]),
        [
            (
                input_id,
                [
                    item
                    for basket_id, item in high_confidence_pairs
                    if basket_id == input_id
                ],
            )
            for input_id, _ in input_baskets
        ],
    )


def test_saved_itemset_model_predicts_without_chaining_rules(spark, tmp_path):
    rows = [["a", "b", "b"]] * 4 + [["a"], []] + [["b", "c"]] * 16
    save_model(
        spark,
        train_itemsets(make_string_array_df(spark, "items", rows), 0.1),
        str(tmp_path / "model"),
    )
    model = load_model(spark, str(tmp_path / "model"), "fpgrowth")
    assert model.n_baskets == 21
    assert collect_predictions(
        model, make_string_array_df(spark, "items", [["x", "a"], ["b"], ["b", "c"], []])
    ) == [["b"], ["c"], [], []]
    with pytest.raises(ValueError, match="identify a row"):
        predict(model, make_string_array_df(spark, "items", [["a"]]))


@pytest.mark.parametrize("rows", [[], [["a"], ["b"]]])
def test_empty_itemset_model_round_trips_and_predicts(spark, tmp_path, rows):
    save_model(
        spark,
        train_itemsets(make_string_array_df(spark, "items", rows), 0.9),
        str(tmp_path / "model"),
    )
    assert collect_predictions(
        load_model(spark, str(tmp_path / "model"), "fpgrowth"),
        make_string_array_df(spark, "items", [["a"]]),
    ) == [[]]


@pytest.mark.parametrize("block_words", [2_000_000, 1200])
def test_word_vectors_cluster_by_topic_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, no_broadcasts, block_words
):
    monkeypatch.setattr("rowmill.models.words.MAX_BLOCK_WORDS", block_words)
    rng = random.Random(2)
    weights = [20] * 5 + [1] * 5
    sentences = [
        rng.choices([f"{topic}{i}" for i in range(10)], weights, k=8)
        for topic in "ab" * 800
    ]
    sentences += [[], *[["alone"]] * 5, ["once"]]
    trained_model = train_word_vectors(
        make_string_array_df(spark, "words", sentences), 8
    )
    assert_same_rows(
        train_word_vectors(
            make_string_array_df(spark, "words", sentences).repartition(5), 8
        ).vectors,
        trained_model.vectors,
    )
    save_model(spark, trained_model, str(tmp_path / "model"))
    loaded_model = load_model(spark, str(tmp_path / "model"), "word2vec")
    assert loaded_model.size == 8
    assert_same_rows(loaded_model.vectors, trained_model.vectors)
    synonym_by_word = {
        row.word: row.synonym for row in find_nearest_words(loaded_model, 1).collect()
    }
    assert len(synonym_by_word) == 21
    assert all(
        word[0] == synonym[0]
        for word, synonym in synonym_by_word.items()
        if word != "alone"
    )


@pytest.mark.parametrize("n_words", [0, 1, 2])
def test_tiny_vocabularies(spark, n_words):
    model = train_word_vectors(
        make_string_array_df(spark, "words", [["rare"], ["x", "y"][:n_words] * 5]), 4
    )
    assert model.vectors.count() == n_words
    assert find_nearest_words(model, 5).count() == n_words * (n_words - 1)
    assert (
        collect_predictions(model, make_string_array_df(spark, "words", [[], ["rare"]]))
        == [[0.0] * 4] * 2
    )


@pytest.mark.parametrize("by_cell", [False, True])
def test_nearest_words_are_exact_with_many_duplicate_vectors(spark, request, by_cell):
    if by_cell:
        request.getfixturevalue("no_broadcasts")
    rng = np.random.default_rng(3)
    clustered_vectors = rng.normal(size=(12, 6))[
        rng.integers(0, 12, 400)
    ] + 0.3 * rng.normal(size=(400, 6))
    all_vectors = [*clustered_vectors, *[clustered_vectors[0]] * 200, np.zeros(6)]
    vectors_by_word = {
        f"{'é📍Z'[i % 3]}{i}": vector.tolist() for i, vector in enumerate(all_vectors)
    }
    model = WordVectorModel(
        spark.createDataFrame(
            vectors_by_word.items(), "word STRING, vector ARRAY<DOUBLE>"
        ),
        6,
    )
    assert_same_rows(
        find_nearest_words(model, 5, shard_words=60),
        brute_force.nearest_words(vectors_by_word, 5),
    )
