"""Test that multi-stage operators do not depend on executor-local state."""

from rowmill.llm import jobs
from rowmill.llm.jobs_sql import REPEATED_PASSAGES_SQL, VECTOR_GROUPS_SQL
from tests.support.compare import assert_matches_sql


def test_repeated_passages_job_recovers_from_executor_loss(
    spark, small_dir, executors_get_lost
):
    assert_matches_sql(
        jobs.report_repeated_passages(spark, small_dir),
        small_dir,
        REPEATED_PASSAGES_SQL,
    )


def test_near_duplicate_vectors_job_recovers_from_executor_loss(
    spark, small_dir, executors_get_lost
):
    assert_matches_sql(
        jobs.find_near_duplicate_vectors(spark, small_dir), small_dir, VECTOR_GROUPS_SQL
    )
