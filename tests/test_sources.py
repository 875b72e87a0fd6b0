from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from rowmill.session import session_settings
from rowmill.sources import paths
from rowmill.sources.delimited import (
    read_delimited,
    read_numbered_lines,
    write_delimited,
)
from rowmill.sources.scratch import Workspace, cached, materialize, get_shared_folder
from rowmill.sources.tables import load_table, read_table, write_table
from rowmill.sources.whole_files import (
    read_declared_files,
    read_whole_files,
    find_rejected_files,
)
from tests.support.compare import as_tuples, assert_same_rows, get_physical_plan


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def collect_ordered_fields(df):
    return [row.fields for row in df.orderBy("position").collect()]


@pytest.mark.parametrize(
    ("charset", "word"),
    [
        ("utf-8", "中"),
        ("GBK", "億"),
        ("latin-1", "é"),
        ("utf-16", "਍"),
        ("UTF-32BE", "📍"),
        ("shift_jis", "ポ"),
    ],
)
def test_read_delimited_decodes_given_charset(spark, tmp_path, charset, word):
    folder = write_files(
        tmp_path, {"a.txt": f"{word}|b\r\n\n|{word}|\rlast".encode(charset)}
    )
    assert collect_ordered_fields(read_delimited(spark, folder, "|", charset)) == [
        [word, "b"],
        [""],
        ["", word, ""],
        ["last"],
    ]


def test_replaces_malformed_characters_without_changing_session_config(spark, tmp_path):
    # Synthetic input: a truncated UTF-8 byte sequence.
    folder = write_files(tmp_path, {"a.txt": "a,中".encode()[:-1]})
    assert collect_ordered_fields(read_delimited(spark, folder, ",")) == [["a", "�"]]
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_folder_source_returns_one_row_per_file(spark, tmp_path):
    contents = {
        "a (copy).txt": b"1,\n2\n",
        "b/empty 100%+é": b"",
        "b/c/d 100%+é": b"3\r\n4",
    }
    folder = write_files(tmp_path / "forms [new]", contents)
    assert collect_ordered_fields(
        read_delimited(spark, folder, ",", source_type="folder")
    ) == [["1", "2"], ["3\r4"], [""]]
    content_by_uri = {
        row.file: bytes(row.content)
        for row in read_whole_files(spark, folder).collect()
    }
    assert content_by_uri == {
        f"file:{folder}/{name}": content for name, content in contents.items()
    }


def test_read_declared_files_only_reads_inside_base_folder(spark, tmp_path):
    write_files(tmp_path, {"in/a b/100%é": b"x", "in/empty": b"", "outside": b"y"})
    expected = {"a b/100%é": b"x", "empty": b""} | dict.fromkeys(
        ["a b", "../outside", f"{tmp_path}/outside", None]
    )
    manifest_df = spark.createDataFrame(zip(expected), "name STRING")
    files_df = read_declared_files(manifest_df, str(tmp_path / "in"))
    assert_same_rows(
        files_df,
        [(name, content is not None, content) for name, content in expected.items()],
    )
    assert "Python" not in get_physical_plan(files_df)


def test_reports_missing_declared_files(spark, tmp_path):
    folder = write_files(tmp_path, {"a/here": b"x", "empty": b"", "undeclared": b"y"})
    manifest_rows = [
        ("a/here", "utf-8", ","),
        ("empty", None, ","),
        ("gone", "gbk", ","),
    ]
    files_df = read_declared_files(
        spark.createDataFrame(manifest_rows, "name STRING, charset STRING, sep STRING"),
        folder,
    )
    assert files_df.count() == 3
    assert as_tuples(find_rejected_files(files_df).select("name", "reason")) == [
        ("gone", "missing")
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [str(i) * (i % 4) for i in range(3000)]
    parts = {"a": lines[:10], "b/1": lines[10:2500], "b/2": [], "c": lines[2500:]}
    folder = write_files(
        tmp_path,
        {
            name: "".join(f"{x}\n" for x in part).encode()
            for name, part in parts.items()
        },
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_same_rows(
            read_numbered_lines(spark, folder).select("line_id", "line"),
            enumerate(lines, 1),
        )


@pytest.mark.parametrize("later", [{}, {"spark.sql.files.maxPartitionBytes": "700"}])
def test_line_numbers_are_stable_when_splits_change_before_action(
    spark, tmp_path, later
):
    folder = write_files(
        tmp_path, {"a": "".join(f"{i}\n" for i in range(1, 3001)).encode()}
    )
    with session_settings(
        spark,
        {
            "spark.sql.leafNodeDefaultParallelism": "4",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_df = read_numbered_lines(spark, folder)
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": "3", **later}
        ):
            assert_same_rows(
                numbered_df.select("line_id", "line"),
                [(i, str(i)) for i in range(1, 3001)],
            )


@pytest.mark.parametrize(
    ("charset", "mark"),
    [("utf-16", ""), ("UTF-16LE", ""), ("UTF-32BE", ""), ("utf-16", "-be")],
)
def test_reads_large_files_with_multibyte_line_endings_in_byte_ranges(
    spark, tmp_path, monkeypatch, charset, mark
):
    monkeypatch.setattr("rowmill.sources.line_ranges.RANGE_BYTES", 20)
    # Once encoded, this text contains the bytes of a line feed across a character boundary.
    lines = [f"{i}\u4e00\u0a0d\u4e00📍" * (i % 5) or "-" for i in range(60)]
    text = (
        "".join(line + ["\n", "\r\n", "\r"][i % 3] for i, line in enumerate(lines))
        + "\rlast"
    )
    folder = write_files(
        tmp_path,
        {"a b%": ("\ufeff" * bool(mark) + text).encode(charset + mark), "empty": b""},
    )
    df = read_delimited(spark, folder, "|", charset)
    assert collect_ordered_fields(df) == [[line] for line in (*lines, "", "last")]
    assert df.select("position.block").distinct().count() > 30


def test_delimited_text_round_trips(spark, tmp_path):
    rows = [["\ufeffa", ""], [""], ["\ufeff"], ['"', "\\", " "], ["", ""], [""]]
    df = spark.createDataFrame(
        [(row,) for row in rows], "fields ARRAY<STRING>"
    ).coalesce(1)
    write_delimited(df, str(tmp_path / "out*"), "\t")
    assert (
        collect_ordered_fields(read_delimited(spark, str(tmp_path / "out*"), "\t"))
        == rows
    )


def test_writes_nulls_in_typed_rows_as_empty_fields(spark, tmp_path):
    write_delimited(
        spark.createDataFrame([(1, None, 2.5)], "a INT, b STRING, c DOUBLE"),
        str(tmp_path / "out"),
        ";",
    )
    assert collect_ordered_fields(
        read_delimited(spark, str(tmp_path / "out"), ";")
    ) == [["1", "", "2.5"]]


def test_write_delimited_rejects_line_break_in_field(spark, tmp_path):
    with pytest.raises(Exception, match="line break"):
        write_delimited(
            spark.createDataFrame([("a\rb",)], "text STRING"),
            str(tmp_path / "out"),
            ",",
        )


@pytest.mark.parametrize(
    "write", [write_table, lambda df, path: write_delimited(df, path, ",")]
)
def test_sinks_reject_existing_path_without_modifying_it(spark, tmp_path, write):
    write(spark.range(3), str(tmp_path / "out"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "out").iterdir()
    }
    with pytest.raises(FileExistsError):
        write(spark.range(5), str(tmp_path / "out"))
    assert {
        path: path.read_bytes() for path in (tmp_path / "out").iterdir()
    } == original_contents


@pytest.mark.parametrize(
    "read",
    [
        read_table,
        read_whole_files,
        read_numbered_lines,
        lambda spark, path: load_table(spark, path, "tasks"),
    ],
)
def test_sources_reject_missing_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize(
    "options", [{"charset": "unheard of"}, {"charset": ""}, {"source_type": "File"}]
)
def test_rejects_unknown_charsets_and_source_types(spark, tmp_path, options):
    with pytest.raises(ValueError):
        read_delimited(spark, str(tmp_path), ",", **options)


def test_publish_does_not_overwrite_existing_destination(spark, tmp_path):
    for name in ("first", "second"):
        paths.write_small_file(spark, str(tmp_path / name), name)
    paths.publish(spark, str(tmp_path / "first"), str(tmp_path / "a/b"))
    with pytest.raises(FileExistsError):
        paths.publish(spark, str(tmp_path / "second"), str(tmp_path / "a/b"))
    assert paths.read_small_file(spark, str(tmp_path / "a/b")) == "first"


def test_materializes_intermediate_tables_in_shared_folder(spark):
    folder = Path(
        paths.qualify_path(spark, get_shared_folder(spark)).removeprefix("file:")
    )
    assert all(
        str(folder) in file for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_workspace_deletes_only_its_own_tables(spark):
    def exists(df):
        return paths.exists(spark, df.inputFiles()[0])

    external_df = materialize(spark.range(3), "test")
    with Workspace(spark, "test") as workspace:
        first_df = workspace.replace(external_df, spark.range(4))
        second_df = workspace.replace(first_df, first_df.filter("id > 0"))
        assert workspace.store_with(second_df, F.count("*"), F.sum("id"))[1:] == (3, 6)
        assert list(map(exists, (external_df, first_df, second_df))) == [
            True,
            False,
            True,
        ]
    assert exists(external_df) and not exists(second_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session({}))


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(7)) as df:
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE
