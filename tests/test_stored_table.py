"""Tests that StoredTable writes are atomic and modify only the affected partitions."""

import pytest
from pyspark.sql import functions as F

from kerbline.sources import stored_table
from kerbline.sources.stored_table import StoredTable
from tests.comparing import assert_same_rows

ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4)]


def rows(spark, values):
    return spark.createDataFrame(values, "shelf string, n int")


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.col("shelf"))
    table.overwrite(rows(spark, ROWS))
    return table


def test_reading_uninitialized_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_modifies_only_affected_partitions(spark, table):
    unchanged_files = table.read(["none"]).inputFiles()
    table.replace(["a"], rows(spark, [("b", 5), ("c", 6)]), batch=7)

    reopened = StoredTable(spark, table.folder)
    assert_same_rows(reopened.read(), [("b", 3), ("b", 5), ("c", 6), (None, 4)])
    assert reopened.read(["none"]).inputFiles() == unchanged_files
    assert reopened.read(["a"]).count() == 0
    assert reopened.snapshot.last_batch == 7


def test_single_task_writes_prepartitioned_rows_to_correct_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), F.col("shelf"))
    values = [(f"s{n % 100}", n) for n in range(300)]
    table.replace([], rows(spark, values).coalesce(1), arranged=True)
    partition_col = F.regexp_extract(F.input_file_name(), "/part=([^/]+)/", 1)
    assert_same_rows(
        table.read().select("*", partition_col), [(key, n, key) for key, n in values]
    )


def test_defragment_compacts_only_partitions_over_folder_limit(spark, table):
    table.append(rows(spark, [("a", 5), ("b", 6)]), batch=0)
    table.append(rows(spark, [("a", 7)]), batch=1)
    table.defragment(most_folders=2)
    folder_counts = {
        key: len(folders) for key, folders in table.snapshot.partitions.items()
    }
    assert folder_counts == {"a": 1, "b": 2, "none": 1}
    assert table.snapshot.last_batch == 1
    assert_same_rows(table.read(), [*ROWS, ("a", 5), ("b", 6), ("a", 7)])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "n", F.expr("IF(n = 3, raise_error('staged failure'), 0)")
    )
    with pytest.raises(Exception, match="staged failure"):
        table.overwrite(failing_df)
    assert_same_rows(StoredTable(spark, table.folder).read(), ROWS)


def test_write_from_stale_snapshot_is_rejected(spark, table):
    stale_writer = StoredTable(spark, table.folder, F.col("shelf"))
    table.overwrite(rows(spark, [("a", 8)]))
    with pytest.raises(FileExistsError):
        stale_writer.overwrite(rows(spark, [("a", 9)]))
    assert_same_rows(StoredTable(spark, table.folder).read(), [("a", 8)])


def test_writer_deletes_only_its_own_superseded_folders(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "SNAPSHOTS_KEPT_READABLE", 2)
    second_writer = StoredTable(spark, table.folder, F.col("shelf"))
    for n in range(4):
        second_writer.overwrite(rows(spark, [("a", n)]))
    assert sorted(
        int(folder.name.split("-")[1]) for folder in tmp_path.glob("data-*")
    ) == [1, 4, 5]
    assert_same_rows(second_writer.read(), [("a", 3)])
