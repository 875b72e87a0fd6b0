"""Test jobs on small tables against hand-computed results."""

import math

import pytest

from rowmill.jobs import baskets, chained, classifiers, clustering, scoring, sentences
from rowmill.sources.tables import SEPARATORS
from tests.support.compare import assert_same_rows
from tests.support.tables import copy_tables_with_overrides

# Ten non-empty baskets: a is in five, b in eight, and both are in four. c is only in one, with b.
BASKETS = ["a,b", "b,a,a", "a,b", "a,,b", "a", "b", "b", "b", "b,c", "d", "", ","]


def lines(texts):
    return [
        {"line_id": line_id, "owner_id": 1, "path": "p", "line": text}
        for line_id, text in enumerate(texts)
    ]


def model(path, kind, **overrides):
    defaults = dict.fromkeys(["vectors", "priors", "words", "nodes", "itemsets"], [])
    return [{"path": path, "owner_id": 1, "kind": kind, **defaults, **overrides}]


def test_association_rules_and_suggestions(spark, small_dir, tmp_path):
    folder = copy_tables_with_overrides(
        small_dir, tmp_path, basket_lines=lines(BASKETS)
    )
    assert_same_rows(
        baskets.association_rules(spark, folder),
        [("a", "b", 0.8, 1.0, 0.4), ("c", "b", 1.0, 1.25, 0.1)],
    )
    assert_same_rows(baskets.suggest_basket_items(spark, folder), [(4, "b", 0.8)])


def test_logistic_probabilities(spark, small_dir, tmp_path):
    points = lines(f"{prefix},0,0,0,0,0,0" for prefix in ("0,0", "1,0", "0,1", "2,1"))
    risk_model = model(
        "risk", "logistic-regression", vectors=[[math.log(3), -math.log(4), *[0.0] * 6]]
    )
    scored_df = scoring.score_logistic_job(
        spark,
        copy_tables_with_overrides(
            small_dir, tmp_path, point_lines=points, saved_models=risk_model
        ),
    )
    assert_same_rows(
        scored_df, [(0, 0.5, 0), (1, 3 / 4, 1), (2, 1 / 5, 0), (3, 9 / 13, 1)]
    )


def test_sentence_vectors(spark, small_dir, tmp_path):
    lexicon_model = model(
        "lexicon", "word2vec", words=["sun", "sea"], vectors=[[4.0] * 16, [-2.0] * 16]
    )
    sentence_lines = lines(["sun  sea sun Sun", "", "sun\tsea", "sea"])
    folder = copy_tables_with_overrides(
        small_dir, tmp_path, sentence_lines=sentence_lines, saved_models=lexicon_model
    )
    expected = [
        (0, 4, 3, [1.5] * 16),
        (1, 0, 0, [0.0] * 16),
        (2, 1, 0, [0.0] * 16),
        (3, 1, 1, [-2.0] * 16),
    ]
    assert_same_rows(sentences.score_sentences_job(spark, folder), expected)


@pytest.mark.parametrize(
    "job",
    [
        clustering.train_kmeans_job,
        clustering.cluster_points,
        clustering.kmeans_cost_by_k,
        sentences.cluster_sentences,
        classifiers.train_naive_bayes_job,
        classifiers.naive_bayes_confusion,
        classifiers.classify_rows_tree,
        classifiers.train_on_sample_score_all,
        chained.chained_tasks_job,
    ],
)
def test_job_without_valid_rows_returns_empty_result_with_same_schema(
    spark, small_dir, tmp_path, job
):
    result_df = job(
        spark,
        copy_tables_with_overrides(
            small_dir, tmp_path, **dict.fromkeys(SEPARATORS, lines(["", "?"]))
        ),
    )
    assert result_df.collect() == []
    assert result_df.dtypes == job(spark, small_dir).dtypes
