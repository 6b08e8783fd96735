"""Tests for table storage and scratch space."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swimshed.filesystem import Folder
from swimshed.sources.commits import CommitLog
from swimshed.sources.tables import Table, check_table, read_table, write_table
from swimshed.workspace import materialize, scratch_path, scratch_scope
from tests.support import collect_tuples

COLUMNS = {"k": "string", "v": "int"}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "k string, v int"
    ).coalesce(1)


def test_commit_replaces_all_rows_with_matching_keys(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS, key=["k"])
    assert table.read().count() == 0
    table.commit(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)))
    table.commit(rows(("a", 5), (None, 6)))
    assert collect_tuples(table.read(before=1)) == [
        (None, 3),
        ("a", 1),
        ("a", 2),
        ("b", 4),
    ]
    assert collect_tuples(table.read()) == [(None, 6), ("a", 5), ("b", 4)]
    table.compact()
    assert len(table.commits.current()) == 1
    table.commit(rows(("b", 7)), number=2)
    assert collect_tuples(table.read()) == [(None, 6), ("a", 5), ("b", 7)]


def test_numbered_commit_is_idempotent(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS, partition_by=["k"])
    for number in (0, 0, 1):
        table.commit(rows(("007", number), ("ñ /=%", number)), number)
    assert collect_tuples(table.read()) == [
        ("007", 0),
        ("007", 1),
        ("ñ /=%", 0),
        ("ñ /=%", 1),
    ]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), COLUMNS)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(rows(("b", 2)).withColumn("v", F.raise_error("stopped")))
    with pytest.raises(KeyboardInterrupt), table.commits.writing() as path:
        rows(("c", 3)).write.parquet(path)
        raise KeyboardInterrupt
    assert collect_tuples(read_table(spark, str(tmp_path), COLUMNS)) == [("a", 1)]
    assert collect_tuples(write_table(rows(("d", 4)), str(tmp_path))) == [("d", 4)]


def test_current_commit_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, str(tmp_path))
    original_glob = Folder.glob
    listed_paths = []
    for number in range(100):
        with commit_log.writing(full=number % 4 == 0):
            pass
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listed_paths.extend(original_glob(*args)) or original_glob(*args),
    )
    assert [commit.number for commit in commit_log.current()] == [
        96,
        97,
        98,
        99,
    ] and len(listed_paths) < 20
    assert [commit.number for commit in commit_log.current(before=95)] == [92, 93, 94]


def test_missing_columns_and_type_mismatches_are_reported(spark, rows, tmp_path):
    write_table(rows(("1", 1)), str(tmp_path), ["k"])
    check_table(spark, str(tmp_path), COLUMNS)
    with pytest.raises(
        ValueError,
        match="v should be string but is int; w should be int but is missing",
    ):
        check_table(spark, str(tmp_path), {"v": "string", "w": "int"})


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark, rows):
    outer_df = materialize(rows(("a", 1)), "lasting")
    with scratch_scope(spark):
        path = Path(scratch_path(spark, "brief").removeprefix("file:"))
        rows(("b", 2)).write.parquet(str(path))
        assert path.exists()
    assert not path.exists()
    assert collect_tuples(outer_df) == [("a", 1)]
