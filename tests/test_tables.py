"""Tests that table writes commit atomically and never delete data files."""

from __future__ import annotations

from pathlib import Path

import pytest

from stationwise.sources.folders import Folder, NewFolder
from stationwise.sources.outputs import save
from stationwise.sources.tables import Table
from tests.builders import stopped_before_commit
from tests.compare import collect_sorted_rows


@pytest.fixture
def numbers(spark, folder):
    table = Table(spark, f"{folder}/with space/numbers", partition_by="part")
    table.overwrite(spark.range(3).selectExpr("id", "id AS part"))
    return table


def test_replace_overwrites_only_specified_partitions(spark, numbers):
    original_files = numbers.read([0]).inputFiles()
    numbers.replace([1, 2], spark.range(7, 8).selectExpr("id", "1L AS part"))
    assert collect_sorted_rows(numbers.read()) == [(0, 0), (7, 1)]
    assert numbers.read([0]).inputFiles() == original_files


def test_read_snapshot_is_isolated_from_overwrite(numbers):
    snapshot_df = numbers.read()
    numbers.overwrite(snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), numbers.read().count()) == (3, 1)


def test_failure_before_commit_leaves_table_unchanged(numbers):
    with stopped_before_commit("numbers"):
        numbers.overwrite(numbers.read().filter("id = 1"))
    assert numbers.read().count() == 3
    assert len(numbers.unused_folders()) == 1


def test_dropped_partitions_are_listed_as_unused_but_not_deleted(spark, numbers):
    numbers.drop([0, 5])
    [unused_folder] = Table(spark, numbers.path).unused_folders()
    assert unused_folder.endswith("part=0") and Path(unused_folder).exists()
    assert unused_folder not in numbers.folders()


def test_dropping_all_partitions_preserves_schema(numbers):
    numbers.drop([0, 1, 2])
    assert numbers.read().dtypes == [("id", "bigint"), ("part", "bigint")]
    assert numbers.read().isEmpty()


def test_reads_latest_table_version(spark, folder):
    table = Table(spark, folder, partition_by="part")
    table.overwrite(spark.range(10).selectExpr("id", "id AS part"))
    for partition in range(10):
        table.drop([partition])
        assert len(Table(spark, folder).parts()) == 9 - partition


def test_append_allows_new_columns_but_rejects_missing_columns(spark, numbers):
    numbers.append(spark.range(9, 10).selectExpr("id", "0L AS part", "'x' AS note"))
    assert collect_sorted_rows(numbers.read([0])) == [(0, 0, None), (9, 0, "x")]
    with pytest.raises(ValueError, match="note"):
        numbers.append(spark.range(1).selectExpr("id", "0L AS part"))


def test_append_rejects_mismatched_partitioning(spark, numbers):
    with pytest.raises(ValueError, match="partitioned by part"):
        Table(spark, numbers.path).append(numbers.read())


def test_rewrite_fails_on_concurrent_append_without_losing_rows(numbers):
    def append_during_rewrite(df):
        numbers.append(df)
        return df

    with pytest.raises(FileExistsError):
        numbers.rewrite([0], append_during_rewrite)
    assert numbers.read([0]).count() == 2


@pytest.mark.parametrize("use", [Table.read, Table.parts, Table.unused_folders])
def test_missing_table_raises_file_not_found(spark, folder, use):
    with pytest.raises(FileNotFoundError):
        use(Table(spark, folder))


def test_create_fails_if_file_or_folder_exists(spark, folder):
    Folder(spark, folder).create_text("version", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, folder).create_text("version", "second")
    with pytest.raises(FileExistsError):
        NewFolder(spark, folder)
    assert Folder(spark, folder).read_text("version") == "first"


def test_save_replaces_parquet_output_and_retains_previous_version(spark, tmp_path):
    path = f"{tmp_path}/result"
    save(spark.range(3), path)
    with stopped_before_commit("result"):
        save(spark.range(9), path)
    save(spark.read.parquet(path).filter("id > 0"), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1,), (2,)]
    [backup_path] = set(tmp_path.iterdir()) - {Path(path)}
    assert spark.read.parquet(*map(str, backup_path.glob("part-*"))).count() == 3


def test_save_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        save(spark.range(3), str(tmp_path))
