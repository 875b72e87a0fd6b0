"""Compare each SQL-expressible job with its reference query, on both the standard and edge-case tables."""

import pytest

from rowmill.jobs import (
    baskets,
    baskets_sql,
    chained,
    classifiers,
    classifiers_sql,
    cleaning,
    cleaning_sql,
    clustering,
    clustering_sql,
    records,
    records_sql,
    scoring,
    scoring_sql,
    sentences,
    sentences_sql,
    text_files,
    text_files_sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_JOB = {
    text_files.branching_records_job: text_files_sql.RECORD_BRANCHES_SQL,
    text_files.delimited_roundtrip: text_files_sql.TAB_SEPARATED_RECORDS_SQL,
    cleaning.clean_points_job: cleaning_sql.CLEAN_POINTS_SQL,
    cleaning.clean_counts_job: cleaning_sql.CLEAN_COUNTS_SQL,
    cleaning.dropped_row_report: cleaning_sql.DROPPED_ROWS_SQL,
    cleaning.label_and_features: cleaning_sql.LABEL_AND_FEATURES_SQL,
    records.split_delimited_lines: records_sql.SPLIT_RECORDS_SQL,
    records.write_typed_table: records_sql.TYPED_RECORDS_SQL,
    records.map_by_expression: records_sql.RECORD_TOTALS_SQL,
    records.map_by_function: records_sql.TIDY_WORDS_SQL,
    records.map_by_batch_function: records_sql.UNIT_RATES_SQL,
    records.filter_by_expression: records_sql.SLOW_FAILURES_SQL,
    records.filter_by_function: records_sql.NON_ZERO_AMOUNTS_SQL,
    records.slice_fields: records_sql.FIELD_RANGES_SQL,
    records.distinct_within_row: records_sql.BASKET_MEMBERS_SQL,
    records.distinct_column_values: records_sql.DISTINCT_DEVICES_SQL,
    records.distinct_numeric_values: records_sql.DISTINCT_MILLIS_SQL,
    records.sort_as_text: records_sql.DEVICE_ORDER_SQL,
    records.sort_as_number: records_sql.AMOUNT_ORDER_SQL,
    records.top_rows_preview: records_sql.MOST_UNITS_SQL,
    records.sample_by_key: records_sql.SAMPLED_DEVICES_SQL,
    clustering.refine_saved_centres: clustering_sql.REFINED_ZONES_SQL,
    classifiers.train_naive_bayes_job: classifiers_sql.NAIVE_BAYES_PARAMETERS_SQL,
    classifiers.naive_bayes_confusion: classifiers_sql.NAIVE_BAYES_CONFUSION_SQL,
    chained.chained_tasks_job: classifiers_sql.NAIVE_BAYES_PREDICTIONS_SQL,
    scoring.score_kmeans_job: scoring_sql.NEAREST_ZONE_SQL,
    scoring.score_logistic_job: scoring_sql.RISK_SQL,
    scoring.score_multiclass_logistic_job: scoring_sql.GRADE_SQL,
    scoring.score_tree_job: scoring_sql.TRIAGE_SQL,
    scoring.score_naive_bayes_job: scoring_sql.TOPIC_SQL,
    scoring.score_svm_job: scoring_sql.SCREEN_SQL,
    scoring.score_with_many_models: scoring_sql.SIDE_BY_SIDE_SQL,
    baskets.train_itemsets_job: baskets_sql.FREQUENT_ITEMSETS_SQL,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES_SQL,
    baskets.suggest_basket_items: baskets_sql.MINED_SUGGESTIONS_SQL,
    baskets.score_baskets_job: baskets_sql.SAVED_SUGGESTIONS_SQL,
    baskets.record_value_itemsets: baskets_sql.FREQUENT_RECORD_VALUES_SQL,
    sentences.saved_word_synonyms: sentences_sql.SAVED_SYNONYMS_SQL,
    sentences.score_sentences_job: sentences_sql.SENTENCE_VECTORS_SQL,
}

JOBS_WITH_LOOKUPS = [
    baskets.association_rules,
    baskets.suggest_basket_items,
    baskets.score_baskets_job,
    sentences.saved_word_synonyms,
    sentences.score_sentences_job,
]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_with_broadcasts_disabled(
    spark, odd_dir, no_broadcasts, job
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])
