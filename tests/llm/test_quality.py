import random

import pytest
from pyspark.sql import functions as F

from rowmill.llm import jobs
from rowmill.llm.quality import co_train, score_documents
from rowmill.llm.quality_views import content_features
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def page(doc_id, topic, source):
    """Build a page whose topic affects only its vocabulary; length and character classes are constant."""
    words = [f"{topic}{a}{b}x" for a in "abcd" for b in "efgh"]
    return doc_id, " ".join(random.Random(doc_id // 2).sample(words, 12)), source, "xx"


def test_co_training_propagates_labels_between_views(spark):
    # Only the first 400 pages are labelled. The next 400 have new words, and the last 400 come from new sources.
    cohorts = [
        ("ab", ("farm", "press")),
        ("cd", ("farm", "press")),
        ("ab", ("mill", "library")),
    ]
    rows = [
        page(n, cohorts[n // 400][0][n % 2], cohorts[n // 400][1][n % 2])
        for n in range(1200)
    ]
    docs = make_df(spark, rows, PAGE_SCHEMA)
    labels = make_df(spark, [(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    holdout_df = make_df(
        spark, [page(5000, "c", "mill"), page(5001, "d", "library")], PAGE_SCHEMA
    )

    baseline = score_documents(holdout_df, co_train(docs, labels, rounds=0)).collect()
    assert baseline[0].p_quality == pytest.approx(baseline[1].p_quality)
    model = co_train(docs, labels, rounds=1, confidence=0.9, per_round=500)
    assert all(0 < n <= 500 for n in model.classifiers["quality"].n_pseudo_labels)
    bad, good = (
        score_documents(holdout_df, model)
        .select("p_quality", "p_quality_content", "p_quality_metadata")
        .collect()
    )
    assert max(bad) < 0.2 and min(good) > 0.8


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    classified_df = jobs.classify_documents(
        docs.repartition(4, "doc_id"), labels.where("doc_id % 4 != 0")
    )
    rows = (
        classified_df.drop("text")
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    assert rows[(rows.quality == 1) & (rows.toxic == 0)].keep.mean() >= 0.99
    assert rows[rows.quality == 0].keep.mean() <= 0.03
    assert rows[rows.toxic == 1].keep.mean() <= 0.05
    assert ((rows.p_quality - rows.quality) ** 2).mean() <= 0.01


@pytest.mark.parametrize("mark", "\u00a0\u2003\u200b\u3000、。—«")
def test_content_features_split_on_unicode_whitespace_and_punctuation(mark):
    words = ["several", "ordinary", "wörter", "слова", "文字"]
    assert set(content_features(mark.join(words).encode())) == set(
        content_features(" ".join(words).encode())
    )


@pytest.mark.parametrize("letters", ["ab", "жя", "山川", "𠀀𠀁", "a川"])
def test_content_features_cover_every_character_of_long_words(letters):
    base_char, replacement = letters
    baseline = set(content_features((base_char * 30).encode()))
    for position in range(30):
        assert (
            set(
                content_features(
                    (
                        base_char * position + replacement + base_char * (29 - position)
                    ).encode()
                )
            )
            - baseline
        )


def test_learns_term_at_any_position_in_unsegmented_text(spark):
    # Synthetic texts of random characters. Every other text contains a term that marks it as low quality.
    def make_unsegmented_page(doc_id):
        rng = random.Random(doc_id)
        characters = rng.choices("山川日月木水火土金石田林花草风云", k=60)
        if doc_id % 2 == 0:
            position = rng.randint(10, 58)
            characters[position : position + 2] = "垃圾"
        return doc_id, "".join(characters), "web", "zh"

    docs = make_df(spark, map(make_unsegmented_page, range(500)), PAGE_SCHEMA)
    labels = [(n, n % 2) for n in range(400)]
    model = co_train(docs, make_df(spark, labels, LABEL_SCHEMA), rounds=0)
    scored = score_documents(docs.where("doc_id >= 400"), model).collect()
    assert [row.p_quality_content for row in scored] == pytest.approx(
        [row.doc_id % 2 for row in scored], abs=0.2
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [page(n, "ab"[n % 2], ["farm", "press"][n % 2]) for n in range(100)]
    edge_cases = [
        (None, "no id", "farm", "xx"),
        (200, None, None, None),
        (201, "", None, None),
    ]
    edge_cases += [(202, generate_text(0, 100_000), "", "")]
    labels = [(n, n % 2) for n in range(80)] + [
        (0, 0),
        (1, 0),
        (90, None),
        (91, 7),
        (None, 1),
        (999, 1),
        (200, 0),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, *edge_cases, rows[3]], PAGE_SCHEMA)
    ).withColumn("p_quality", F.lit("old"))
    model = co_train(
        docs,
        with_conflicting_columns(make_df(spark, labels, LABEL_SCHEMA)),
        rounds=1,
        max_labelled=70,
    )
    scored = score_documents(docs, model).collect()
    assert_conflicting_columns_preserved(scored)
    assert [row.p_quality > 0.5 for row in scored[:100]] == [
        n % 2 == 1 for n in range(100)
    ]
    assert all(0 <= row.p_quality <= 1 for row in scored)
    assert scored[101].p_quality == scored[102].p_quality and scored[-1] == scored[3]


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    docs = make_df(spark, [page(1, "a", "farm")], PAGE_SCHEMA)
    empty_labels = make_df(spark, [], f"{LABEL_SCHEMA}, toxic INT")
    assert jobs.classify_documents(docs, empty_labels).select(
        "p_quality", "p_toxic", "keep"
    ).first() == (0.5, 0.5, True)
    assert (
        jobs.classify_documents(
            docs.limit(0), make_df(spark, [(1, 1, 0)], f"{LABEL_SCHEMA}, toxic INT")
        ).collect()
        == []
    )


def test_single_class_labels_give_constant_probability(spark):
    docs = make_df(
        spark, [page(n, "ab"[n % 2], "farm") for n in range(30)], PAGE_SCHEMA
    )
    model = co_train(
        docs, make_df(spark, [(n, 1) for n in range(20)], LABEL_SCHEMA), rounds=1
    )
    ((probability,),) = (
        score_documents(docs, model).select("p_quality").distinct().collect()
    )
    assert probability > 0.5
