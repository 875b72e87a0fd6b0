import threading
import time

import pyarrow.parquet as pq
import pytest

from rowmill.jobs.records_sql import DISTINCT_DEVICES_SQL
from rowmill.jobs.scoring_sql import NEAREST_ZONE_SQL
from rowmill.streaming import jobs
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows


def write_landing_files(data_dir, table_name, landing_dir, part_ids, n_parts=4):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table, rows_per_part = table.sort_by(table.column_names[0]), -(
        -len(table) // n_parts
    )
    landing_dir.mkdir(exist_ok=True)
    for part_id in part_ids:
        pq.write_table(
            table.slice(part_id * rows_per_part, rows_per_part),
            landing_dir / f"_{part_id}",
        )
        (landing_dir / f"_{part_id}").rename(landing_dir / f"{part_id}.parquet")
    return str(landing_dir)


def run_with_restarts(spark, job, data_dir, table_name, work_dir):
    row_counts = []
    for part_ids in ([0, 1], [2, 3], []):
        landing_dir = write_landing_files(
            data_dir, table_name, work_dir / "landing", part_ids
        )
        result_df = job(
            spark,
            data_dir,
            source=landing_dir,
            output=str(work_dir / "out"),
            files_per_batch=1,
        )
        row_counts.append(result_df.count())
    assert 0 < row_counts[0] < row_counts[1] == row_counts[2]
    assert len(list((work_dir / "out/_checkpoint/commits").glob("[0-9]"))) == 4
    return result_df


def read_valid_loads(data_dir):
    complete_rows = {
        line_id: row
        for line_id, row in brute_force.split_table(data_dir, "record_lines").items()
        if len(row) == 10
    }
    loads = [
        (line_id, row[2], *map(brute_force.whole, row[6:8]))
        for line_id, row in complete_rows.items()
    ]
    return [load for load in loads if None not in load]


def test_clean_records(spark, odd_dir, tmp_path):
    result_df = run_with_restarts(
        spark, jobs.stream_clean_records, odd_dir, "record_lines", tmp_path
    )
    assert_same_rows(result_df, read_valid_loads(odd_dir))


def test_score_points(spark, odd_dir, tmp_path):
    result_df = run_with_restarts(
        spark, jobs.stream_score_points, odd_dir, "point_lines", tmp_path
    )
    assert_matches_sql(result_df, odd_dir, NEAREST_ZONE_SQL)


def test_distinct_values(spark, odd_dir, tmp_path):
    result_df = run_with_restarts(
        spark, jobs.stream_distinct_values, odd_dir, "record_lines", tmp_path
    )
    assert_matches_sql(result_df, odd_dir, DISTINCT_DEVICES_SQL)


def test_reprocesses_failed_batch_without_duplicates(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    options = {
        "source": write_landing_files(odd_dir, "record_lines", landing_dir, [0, 1, 2]),
        "output": str(tmp_path / "out"),
    }
    write_landing_files(odd_dir, "record_lines", landing_dir, [3])
    original_bytes = (landing_dir / "3.parquet").read_bytes()
    # Simulate a transient read failure by temporarily corrupting a file.
    (landing_dir / "3.parquet").write_bytes(bytes(len(original_bytes)))
    with pytest.raises(Exception, match="3.parquet"):
        jobs.stream_distinct_values(spark, odd_dir, files_per_batch=2, **options)
    (landing_dir / "3.parquet").write_bytes(original_bytes)
    assert_matches_sql(
        jobs.stream_distinct_values(spark, odd_dir, **options),
        odd_dir,
        DISTINCT_DEVICES_SQL,
    )


def test_streams_single_file_table(spark, small_dir):
    assert_same_rows(
        jobs.stream_clean_records(spark, small_dir), read_valid_loads(small_dir)
    )


def test_rejects_existing_output_folder_not_written_by_stream(
    spark, small_dir, tmp_path
):
    with pytest.raises(FileExistsError):
        jobs.stream_clean_records(spark, small_dir, output=str(tmp_path))


def test_follow_mode_processes_files_as_they_arrive(spark, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    commits_dir = tmp_path / "out/_checkpoint/commits"
    write_landing_files(small_dir, "record_lines", landing_dir, [0], n_parts=2)

    def write_next_file_and_stop_queries():
        for batch_id, part_ids in enumerate([[1], []]):
            deadline = time.monotonic() + 60
            while (
                not (commits_dir / str(batch_id)).exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            write_landing_files(
                small_dir, "record_lines", landing_dir, part_ids, n_parts=2
            )
        for query in spark.streams.active:
            query.stop()

    threading.Thread(target=write_next_file_and_stop_queries).start()
    result_df = jobs.stream_clean_records(
        spark,
        small_dir,
        source=str(landing_dir),
        output=str(tmp_path / "out"),
        follow=True,
    )
    assert_same_rows(result_df, read_valid_loads(small_dir))
