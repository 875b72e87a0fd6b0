"""Test that models saved by MLlib produce the same predictions when loaded by rowmill."""

import numpy as np
import pytest
from pyspark.mllib.classification import (
    LogisticRegressionWithLBFGS,
    NaiveBayes,
    SVMWithSGD,
)
from pyspark.mllib.clustering import KMeans
from pyspark.mllib.feature import Word2Vec
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import DecisionTree, RandomForest

from rowmill.models.base import predict
from rowmill.models.store import load_model
from tests.support.compare import assert_same_rows

POINTS = np.random.default_rng(5).uniform(0.1, 3, (90, 3))

TRAINERS = {
    "centres": (
        "kmeans",
        lambda make_rdd: KMeans.train(
            make_rdd(float).map(lambda row: row.features), 4, 3, seed=1
        ),
    ),
    "two classes": (
        "logistic-regression",
        lambda make_rdd: LogisticRegressionWithLBFGS.train(make_rdd(bool), 5),
    ),
    "multiclass": (
        "logistic-regression",
        lambda make_rdd: LogisticRegressionWithLBFGS.train(
            make_rdd(int), 5, numClasses=3
        ),
    ),
    "margins": ("svm", lambda make_rdd: SVMWithSGD.train(make_rdd(bool), 10)),
    "splits": (
        "decision-tree",
        lambda make_rdd: DecisionTree.trainClassifier(make_rdd(int), 3, {}),
    ),
    "labels with gaps": (
        "naive-bayes",
        lambda make_rdd: NaiveBayes.train(make_rdd(lambda max_index: 10**max_index)),
    ),
}
UNSUPPORTED_TRAINERS = {
    "intercept": (
        "svm",
        lambda make_rdd: SVMWithSGD.train(make_rdd(bool), 2, intercept=True),
    ),
    "intercepts": (
        "logistic-regression",
        lambda make_rdd: LogisticRegressionWithLBFGS.train(
            make_rdd(int), 2, intercept=True, numClasses=3
        ),
    ),
    "regression": (
        "decision-tree",
        lambda make_rdd: DecisionTree.trainRegressor(make_rdd(int), {}, maxDepth=1),
    ),
    "forest": (
        "decision-tree",
        lambda make_rdd: RandomForest.trainClassifier(
            make_rdd(int), 3, {}, 2, maxDepth=1
        ),
    ),
}


@pytest.fixture
def rows(spark):
    """Return an RDD factory that labels each point by applying `label_fn` to the index of its largest feature."""
    return lambda label_fn: spark.sparkContext.parallelize(
        [LabeledPoint(label_fn(p.argmax()), p) for p in POINTS], 1
    )


def save_and_reload(spark, mllib_model, folder, kind):
    mllib_model.save(spark.sparkContext, str(folder / "model"))
    return load_model(spark, str(folder / "model"), kind)


@pytest.mark.parametrize(("kind", "train"), TRAINERS.values(), ids=TRAINERS)
def test_point_model_predictions_match_mllib(spark, tmp_path, rows, kind, train):
    mllib_model = train(rows)
    expected = [int(mllib_model.predict(point)) for point in POINTS]
    points_df = spark.createDataFrame(
        enumerate(POINTS.tolist()), "id INT, features ARRAY<DOUBLE>"
    )
    assert len(set(expected)) > 1
    assert_same_rows(
        predict(save_and_reload(spark, mllib_model, tmp_path, kind), points_df, ["id"]),
        enumerate(expected),
    )


@pytest.mark.parametrize(
    ("kind", "train"), UNSUPPORTED_TRAINERS.values(), ids=UNSUPPORTED_TRAINERS
)
def test_rejects_unsupported_mllib_models(spark, tmp_path, rows, kind, train):
    with pytest.raises(Exception, match="not supported|no known kind"):
        save_and_reload(spark, train(rows), tmp_path, kind)


def test_word_vectors_match_mllib(spark, tmp_path):
    mllib_model = (
        Word2Vec()
        .setVectorSize(3)
        .fit(spark.sparkContext.parallelize([["a", "é"] * 5], 1))
    )
    model = save_and_reload(spark, mllib_model, tmp_path, "word2vec")
    assert model.size == 3
    assert_same_rows(
        model.vectors,
        [(word, mllib_model.transform(word).toArray().tolist(), None) for word in "aé"],
    )
