"""Tests for job file I/O: text file input, missing sources, existing outputs, and resuming interrupted runs."""

import inspect
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowmill.cli import JOBS, main
from rowmill.jobs import (
    chained,
    classifiers,
    classifiers_sql,
    cleaning,
    inputs,
    records,
    scoring,
    text_files,
)
from tests.support import brute_force
from tests.support.compare import as_tuples, assert_matches_sql, assert_same_rows
from tests.support.tables import read_rows


def find_jobs_with_option(option):
    matching_jobs = [
        job for job in JOBS.values() if option in inspect.signature(job).parameters
    ]
    return [job for job in matching_jobs if job is not text_files.prepare_records_job]


def write_table_as_text_files(data_dir, table, folder):
    """Write a table's lines across two text files in line_id order and return the folder path."""
    lines = [
        row["line"]
        for row in sorted(read_rows(data_dir, table), key=lambda row: row["line_id"])
    ]
    folder.mkdir(parents=True)
    for name, chunk in (("a.txt", lines[:100]), ("b.txt", lines[100:])):
        (folder / name).write_bytes("".join(f"{line}\n" for line in chunk).encode())
    return str(folder)


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("job", find_jobs_with_option("source"))
def test_rejects_missing_source(spark, small_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, small_dir, source=str(tmp_path / "nothing"))


@pytest.mark.parametrize("job", find_jobs_with_option("output"))
def test_rejects_existing_output(spark, small_dir, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, small_dir, output=str(tmp_path))
    assert not read_folder_contents(tmp_path)


@pytest.mark.parametrize("job", find_jobs_with_option("model"))
def test_rejects_missing_model_or_wrong_kind(spark, small_dir, job):
    wrong_kind_model = "topics" if job is scoring.score_tree_job else "triage"
    for model, error in (
        ("nothing", FileNotFoundError),
        ("/nothing", FileNotFoundError),
        (wrong_kind_model, ValueError),
    ):
        with pytest.raises(error):
            job(spark, small_dir, model=model)


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (records.split_delimited_lines, {"separator": ""}),
        (records.sample_rows, {"fraction": 1.5}),
        (cleaning.clean_points_job, {"method": "minmax"}),
        (cleaning.dropped_row_report, {"methods": ["int", "Float"]}),
        (cleaning.label_and_features, {"label": -1}),
    ],
)
def test_rejects_invalid_option(spark, small_dir, job, options):
    with pytest.raises(ValueError):
        job(spark, small_dir, **options)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cleaning.clean_counts_job, "count_lines"),
        (scoring.score_tree_job, "point_lines"),
        (classifiers.train_naive_bayes_job, "count_lines"),
        (text_files.branching_records_job, "record_lines"),
        (records.sort_as_text, "record_lines"),
    ],
)
def test_text_file_input_matches_table_input(spark, small_dir, tmp_path, job, table):
    source = write_table_as_text_files(small_dir, table, tmp_path / "in")
    assert_same_rows(job(spark, small_dir, source=source), job(spark, small_dir))


def test_scoring_job_accepts_trained_model(spark, small_dir, tmp_path):
    weights = [
        row.weight
        for row in classifiers.train_svm_job(
            spark, small_dir, output=str(tmp_path / "m")
        ).collect()
    ]
    ids, points = brute_force.load_finite_rows(small_dir, "point_lines", 8)
    margins_df = scoring.score_svm_job(
        spark, small_dir, model=str(tmp_path / "m")
    ).select("line_id", "margin")
    assert_same_rows(margins_df, zip(ids.tolist(), (points @ weights).tolist()))


def test_prepare_records(spark, odd_dir, tmp_path):
    write_table_as_text_files(odd_dir, "record_lines", tmp_path / "7/data/records")
    rows = [
        row
        for _, row in sorted(brute_force.split_table(odd_dir, "record_lines").items())
    ]
    successful_rows = [row for row in rows if len(row) == 10 and row[5] == "ok"]
    lines = [
        line
        for _, line in sorted((row[1], "|".join(row[1:5])) for row in successful_rows)
    ]

    assert_same_rows(
        text_files.prepare_records_job(spark, str(tmp_path), owner_id=7),
        enumerate(lines, 1),
    )
    previews = dict(
        as_tuples(spark.read.parquet(str(tmp_path / "7/data/prepared.previews")))
    )
    assert previews == {
        "read": rows[0],
        "successful": successful_rows[0],
        "cut": successful_rows[0][1:5],
        "by_time": lines[0].split("|"),
    }
    with pytest.raises(FileExistsError):
        text_files.prepare_records_job(spark, str(tmp_path), owner_id=7)
    with pytest.raises(FileNotFoundError):
        text_files.prepare_records_job(spark, str(tmp_path), owner_id=8)


@pytest.mark.parametrize("from_folder", [False, True])
@pytest.mark.parametrize(
    ("job", "expect"),
    [
        (text_files.merge_folder_job, brute_force.file_records),
        (text_files.transcode_files_job, brute_force.file_rows),
    ],
)
def test_small_files_are_parsed_as_declared_or_reported_as_rejected(
    spark, odd_dir, tmp_path, job, expect, from_folder
):
    files = read_rows(odd_dir, "stored_files")
    source = tmp_path / "in"
    for file in files:
        file["name"] = f"{file['folder']}/{file['file_id']} {file['file_name']}"
        (source / file["folder"]).mkdir(parents=True, exist_ok=True)
        (source / file["name"]).write_bytes(file["content"])
    (source / text_files.MANIFEST).mkdir()
    pq.write_table(
        pa.Table.from_pylist(files).drop_columns("content"),
        source / text_files.MANIFEST / "all.parquet",
    )

    result_df = job(
        spark,
        odd_dir,
        source=str(source) if from_folder else None,
        output=str(tmp_path / "out"),
    )
    assert_same_rows(result_df, expect(files))
    rejected_ids = {file["file_id"] for file in files} - {
        file_id for file_id, _ in brute_force.file_records(files)
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/refused")).select("file_id"),
        zip(rejected_ids),
    )


def test_chained_tasks_resume_from_saved_outputs_without_rerunning(
    spark, small_dir, tmp_path
):
    clean_path = str(tmp_path / "clean")
    model_path = str(tmp_path / "model")
    chained.clean_task(inputs.load_counts(spark, small_dir), clean_path)
    result_df = chained.chained_tasks_job(
        spark, "/no/tables/here", output=str(tmp_path)
    )
    assert_matches_sql(
        result_df, small_dir, classifiers_sql.NAIVE_BAYES_PREDICTIONS_SQL
    )

    contents_before = read_folder_contents(tmp_path)
    with pytest.raises(FileExistsError):
        chained.clean_task(inputs.load_counts(spark, small_dir), clean_path)
    with pytest.raises(FileExistsError):
        chained.train_task(spark, clean_path, model_path)
    with pytest.raises(FileExistsError):
        chained.chained_tasks_job(spark, small_dir, output=str(tmp_path))
    assert read_folder_contents(tmp_path) == contents_before


def test_chained_tasks_recover_after_first_task_fails(spark, small_dir, tmp_path):
    failing_df = inputs.load_counts(spark, small_dir).filter(
        "raise_error('stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        chained.clean_task(failing_df, str(tmp_path / "clean"))
    result_df = chained.chained_tasks_job(spark, small_dir, output=str(tmp_path))
    assert_matches_sql(
        result_df, small_dir, classifiers_sql.NAIVE_BAYES_PREDICTIONS_SQL
    )


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    main(["top_rows_preview", small_dir, "--n", "3", "--save", str(tmp_path / "top")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "top")),
        records.top_rows_preview(spark, small_dir, n=3),
    )


def test_cli_exits_with_error_message_on_invalid_option(spark, small_dir):
    with pytest.raises(SystemExit, match="Invalid columns"):
        main(["sort_as_text", small_dir, "--position", "two"])
