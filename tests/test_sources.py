"""Tests for CSV I/O, raw file ingestion, stored tables and the shared workspace."""

import csv
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelens.operators.merge import (
    sum_by_key,
    keep_max_by_key,
    upsert_by_key,
    merge_into,
)
from farelens.plans.raw_files import read_raw_files
from farelens.session import session_setting
from farelens.sources import workspace
from farelens.sources.csv_files import (
    MalformedLineError,
    MissingColumnsError,
    cast_columns,
    read_csv,
    write_csv,
)
from farelens.sources.folders import Folder
from farelens.sources.published import PublishedCsv
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import read_table
from tests.awkward_data import DST_GAP_TIMESTAMP, to_line_rows
from tests.support import NAN, assert_rows, frame, stop_at_write

# Synthetic values that CSV readers and writers often fail to preserve.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "\\",
    "\\N",
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    " x ",
]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@example(EDGE_CASE_STRINGS + ["null", "text", "﻿a", "\x00", "\t", "第七" * 20_000])
@given(st.lists(st.none() | st.text() | st.text(' ,"\\\n\r#a'), min_size=40))
def test_csv_round_trip_preserves_strings(spark, texts):
    schema = "text string, again string"
    output_dir = workspace.new_temp_path(spark, "texts")
    rows = [(text, text) for text in texts] + [("text", "again")]
    write_csv(frame(spark, schema, rows), output_dir)
    assert_rows(read_csv(spark, output_dir, schema, multiline=True), rows)


def test_numbers_and_timestamps_round_trip_with_explicit_or_inferred_schema(
    spark, tmp_path
):
    schema = "id bigint, x double, at timestamp_ntz"
    rows = [
        (2**63 - 1, 0.1 + 0.2, DST_GAP_TIMESTAMP),
        (-1, NAN, datetime(1, 1, 1, 0, 0, 0, 1)),
        (3, 1e10, datetime(9999, 12, 31, 23, 59, 59, 999999)),
        (None, None, None),
    ]
    write_csv(frame(spark, schema, rows), f"{tmp_path}/out")
    for read_schema in (schema, None):
        assert_rows(read_csv(spark, f"{tmp_path}/out", read_schema), rows, tolerance=0)


def test_write_csv_produces_evenly_sized_files_with_headers(spark, tmp_path):
    write_csv(spark.range(0, 1000, numPartitions=2), f"{tmp_path}/out", files=100)
    lines_per_file = [
        path.read_text().splitlines() for path in tmp_path.glob("out/*.csv")
    ]
    assert len(lines_per_file) == 100
    assert all(lines[0] == "id" and len(lines) == 11 for lines in lines_per_file)
    assert read_csv(spark, f"{tmp_path}/out", partitions=7).rdd.getNumPartitions() == 7


@pytest.mark.parametrize("multiline", [True, False])
def test_read_csv_handles_crlf_line_endings(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_bytes(b'a,b\r\n1,x\r\n2,""\r\n')
    assert_rows(
        read_csv(spark, str(tmp_path), multiline=multiline), [(1, "x"), (2, "")]
    )


@pytest.mark.parametrize(
    ("value", "multiline"), [('a 5" nail,', False), ('a\n \n"b",\n', True)]
)
def test_csv_file_is_splittable_unless_multiline(spark, tmp_path, value, multiline):
    rows = [(number, value) for number in range(2000)]
    write_csv(frame(spark, "n int, text string", rows), f"{tmp_path}/out", files=1)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        actual_df = read_csv(spark, f"{tmp_path}/out", multiline=multiline)
        assert (actual_df.rdd.getNumPartitions() == 1) == multiline
        assert_rows(actual_df, rows)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "damage", ['HV0003,"1', 'HV0003,"1"2', 'HV0003,"1\nHV0003,"1', "  "]
)
def test_read_csv_raises_on_malformed_line_instead_of_dropping_rows(
    spark, tmp_path, damage, multiline
):
    # The malformed lines are synthetic.
    lines = ["licence,flag", *["HV0005,1"] * 10, damage, *["HV0005,1"] * 989]
    (tmp_path / "rides.csv").write_text("\n".join(lines))
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096),
        pytest.raises(MalformedLineError, match="rides.csv"),
    ):
        read_csv(spark, str(tmp_path), multiline=multiline)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a\n1\n", "a,b,c\n1,2,3\n", "a,b\n1,x\n"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text(content)
    with pytest.raises(Exception, match="other.csv"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_cast_columns_returns_null_for_invalid_integers(spark):
    df = frame(
        spark,
        "a string, b double",
        [("1.0", 2.0), ("NA", 2.5), (None, NAN), ("7", 1e12)],
    )
    typed_df = cast_columns(df, {"a": "int", "b": "int", "absent": "int"})
    assert_rows(typed_df, [(1, 2), (None, None), (None, None), (7, None)])


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/green_scoring.parquet")
    with pytest.raises(MissingColumnsError, match="trip_distance, vintage"):
        read_table(spark, str(tmp_path), "green_scoring")


def test_read_raw_files_numbers_lines_across_input_splits(spark, tmp_path):
    files = {
        "yellow_2009_train_1.csv": [
            "a,b",
            *(f"{i},é" if i % 50 else "" for i in range(3000)),
        ],
        "green_2015_score_a b+ü%.csv": ["id", "1"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), newline="")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4096):
        lines = read_raw_files(spark, str(tmp_path))
    assert_rows(
        lines,
        [tuple(row[name] for name in lines.columns) for row in to_line_rows(files)],
    )


def test_read_raw_files_rejects_unrecognized_file_name(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("hello\n")
    with pytest.raises(Exception, match="notes.txt"):
        read_raw_files(spark, str(tmp_path)).collect()


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/my table", partition_by=["part"])


def parts(spark, *rows):
    return frame(spark, "part string, k int, n bigint", rows)


def test_replace_append_and_replace_partitions(spark, table):
    assert not table.exists()
    table.replace(parts(spark, ("old", 1, 1)))
    snapshot_df = table.read()
    table.replace(parts(spark, ("a/*", 1, 1), ("007", 1, 1), (None, 1, 1)))
    table.append(parts(spark, ("007", 2, 2)))
    table.replace_partitions(parts(spark, ("a/*", 3, 3)))
    assert_rows(
        table.read(), [("a/*", 3, 3), ("007", 1, 1), ("007", 2, 2), (None, 1, 1)]
    )
    assert_rows(snapshot_df, [("old", 1, 1)])
    assert len(table.superseded_folders()) == 2


@pytest.mark.parametrize(
    "stored_as",
    [StoredTable, partial(StoredTable, partition_by=["part"]), PublishedCsv],
)
def test_empty_table_preserves_schema(spark, tmp_path, stored_as):
    stored_as(spark, str(tmp_path)).replace(parts(spark))
    stored_df = stored_as(spark, str(tmp_path)).read()
    assert stored_df.dtypes == parts(spark).dtypes and stored_df.isEmpty()


def test_subsequent_batches_skip_manifest_listing_and_empty_directories(
    spark, table, monkeypatch
):
    table.append(parts(spark, ("a", 0, 0)), batch_id=0)
    assert table.has_batch(0)
    StoredTable(spark, table.path, ["part"]).append(
        parts(spark, ("a", 1, 1)), batch_id=1
    )
    monkeypatch.delattr(Folder, "last")
    table.append(parts(spark), batch_id=2)
    table.append(parts(spark, ("a", 3, 3)), batch_id=3)
    assert table.read().count() == len(list(Path(table.path).glob("version=*"))) == 3


def test_interrupted_write_leaves_table_unchanged(spark, table):
    with stop_at_write("my table"):
        table.replace(parts(spark, ("a", 0, 0)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(parts(spark, ("a", 1, 1)), batch_id=0)
    with stop_at_write("my table"):
        table.append(parts(spark, ("a", 2, 2)), batch_id=1)
    assert table.has_batch(0) and not table.has_batch(1)
    assert_rows(table.read(), [("a", 1, 1)])


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(parts(spark, ("a", 1, 1)))
    with pytest.raises(ValueError, match="laid out"):
        table.append(parts(spark, ("b", 1, 1)).drop("n"))


def test_external_reader_sees_only_latest_published_csv(spark, tmp_path):
    def read_published_rows():
        [file] = tmp_path.rglob("*.csv")
        return list(csv.reader(file.read_text().splitlines()))

    published = PublishedCsv(spark, f"{tmp_path}/out")
    published.replace(spark.range(9), files=3)
    with stop_at_write("out"):
        published.replace(spark.range(9), files=2)
    assert not published.exists()
    published.replace(parts(spark, ("a,b", 1, None)), files=1)
    with pytest.raises(Exception, match="no result"):
        published.replace(
            spark.range(1).selectExpr("int(raise_error('no result')) AS id")
        )
    assert published.exists() and read_published_rows() == [
        ["part", "k", "n"],
        ["a,b", "1", ""],
    ]


def test_published_csv_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text("mine")
    with pytest.raises(FileExistsError, match="part-1.csv"):
        PublishedCsv(spark, str(tmp_path)).replace(parts(spark))
    assert [path.name for path in tmp_path.iterdir()] == ["part-1.csv"]


@pytest.mark.parametrize(
    ("combine", "merged"),
    [
        (sum_by_key(["part", "k"], ["n"]), 8),
        (keep_max_by_key(["part", "k"], ["n"]), 5),
        (upsert_by_key(["part", "k"]), 3),
    ],
)
def test_merge_rewrites_only_affected_partitions(spark, table, combine, merged):
    merge_into(table, parts(spark, (None, 1, 5), (None, 2, 5), ("idle", 1, 5)), combine)
    [unaffected_dir] = [path for path in table.folders() if path.endswith("idle")]
    merge_into(table, parts(spark, (None, 1, 3), ("new", 1, 3)), combine)
    merge_into(table, parts(spark), combine)
    assert_rows(
        table.read(), [(None, 1, merged), (None, 2, 5), ("idle", 1, 5), ("new", 1, 3)]
    )
    assert unaffected_dir in table.folders()


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    def create_table_dir():
        [file] = workspace.materialize_to_parquet(
            spark.range(1, numPartitions=1), "numbers"
        ).inputFiles()
        return Path(urlparse(file).path).parent

    existing_dir = create_table_dir()
    with workspace.temporary_tables(spark):
        temp_dir = create_table_dir()
        assert temp_dir.exists()
    assert (
        existing_dir.exists() and not temp_dir.exists() and create_table_dir().exists()
    )


def test_cluster_requires_shared_folder_setting():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {workspace.SHARED_FOLDER_SETTING: "hdfs:///work/"}
    )
    assert workspace.new_temp_path(configured_session, "job").startswith(
        "hdfs:///work/job-"
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(make_cluster_session({}))
