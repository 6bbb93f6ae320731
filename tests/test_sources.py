"""Tests for CSV files, the raw zone, Parquet tables, the catalog and scratch storage.

The CSV data in these tests is synthetic and intentionally malformed.
"""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.definitions import load_query_sql
from kerbline.session import settings
from kerbline.sources.catalog import safe_identifier, register_tables
from kerbline.sources.csv_files import read_csv, read_csv_inferred, write_csv
from kerbline.sources.parquet import replace_partitioned_table, replace_table
from kerbline.sources.raw_zone import land_csv_tree, read_csv_tree
from kerbline.sources.scratch import Workspace, materialized, get_shared_folder
from kerbline.sources.tables import Tables
from kerbline.sources.text_tree import list_tree, read_lines
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import (
    EDGE_CASE_CSV_FILES,
    EDGE_CASE_CSV_ROWS,
    make_landing_files,
    write_files,
)


@pytest.fixture
def tree(tmp_path):
    return write_files(tmp_path / "in box", make_landing_files())


@pytest.mark.parametrize("name", schemas.EXTRACTS)
def test_csv_round_trip_only_nulls_empty_strings_and_non_finite_values(
    spark, awkward_dir, tmp_path, name
):
    df = Tables.parquet(spark, awkward_dir).read(name)
    write_csv(df, f"{tmp_path}/{name}.csv")
    null_values = {"", "nan", "inf", "-inf"}
    expected = [
        tuple(None if str(v) in null_values else v for v in row)
        for row in to_tuples(df)
    ]
    assert_same_rows(
        Tables.csv(spark, str(tmp_path), multiline=True).read(name), expected, 0
    )


def test_csv_columns_map_by_position_unless_header_is_validated(spark, tmp_path):
    header = ",".join(reversed(schemas.RENTALS.names))
    path = f"{write_files(tmp_path, {'r.csv': [header, 'a,b,c,d,e,1,2,3']})}/r.csv"
    assert to_tuples(read_csv(spark, path, schemas.RENTALS)) == [(*"abcde", 1, 2, 3.0)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, path, schemas.RENTALS, check_header=True).collect()


def test_schema_inference_falls_back_to_string_on_one_malformed_value(spark, tmp_path):
    lines = [
        "zip,clean,dirty",
        "02134,2024-03-09 10:00:00,2024-03-09 10:00:00",
        "7,,n/a",
    ]
    inferred_df = read_csv_inferred(spark, write_files(tmp_path, {"r.csv": lines}))
    assert inferred_df.dtypes == [
        ("zip", "int"),
        ("clean", "timestamp"),
        ("dirty", "string"),
    ]


def test_read_csv_tree_matches_landed_rentals_query(spark, tree, awkward_dir):
    df = read_csv_tree(spark, tree, "rental_transactions")
    assert_matches_sql(df, awkward_dir, load_query_sql("quality", "landed_rentals"))
    assert read_csv_tree(spark, tree, "vehicles").count() == 0


def test_read_csv_tree_includes_hidden_folders(spark, tmp_path):
    folder = write_files(tmp_path, {"_late/users.csv": ["user_id", "u1"]})
    assert [row[:2] for row in to_tuples(read_csv_tree(spark, folder, "users"))] == [
        ("_late/users.csv", "u1")
    ]


def test_read_csv_tree_skips_only_headers_and_blank_lines(spark, tmp_path):
    df = read_csv_tree(
        spark, write_files(tmp_path, EDGE_CASE_CSV_FILES), "rental_transactions"
    )
    assert_same_rows(
        df.select("file_path", "rental_id", "total_amount"), EDGE_CASE_CSV_ROWS
    )


def test_landing_upserts_files_without_rewriting_others(spark, tmp_path):
    raw_zone = str(tmp_path / "raw")
    first = {
        "mon.csv": ["h", "1"],
        "_a/b.csv": ["h", "old", "old"],
        "gone.csv": ["h", "old"],
    }
    second = {"tue.csv": ["h", "2", " "], "_a/b.csv": ["h", "new"], "gone.csv": []}
    land_csv_tree(spark, write_files(tmp_path / "first", first), raw_zone)
    files_before = set(Tables.raw_zone(spark, raw_zone).landing_lines.inputFiles())
    manifest_df = land_csv_tree(
        spark, write_files(tmp_path / "second", second), raw_zone
    )

    statuses = [("mon.csv", 1, "kept"), ("tue.csv", 1, "added")]
    statuses += [("_a/b.csv", 1, "replaced"), ("gone.csv", 0, "replaced")]
    assert_same_rows(manifest_df.drop("file_name"), statuses)
    df = Tables.raw_zone(spark, raw_zone).landing_lines
    files = (first | second).items()
    assert_same_rows(
        df, [(path, *line) for path, lines in files for line in enumerate(lines, 1)]
    )
    assert len(files_before & set(df.inputFiles())) == 1


def test_missing_input_paths_raise(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError):
        read_csv_tree(spark, missing_path, "users")
    with pytest.raises(FileNotFoundError):
        land_csv_tree(spark, missing_path, str(tmp_path / "raw"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Tables.csv(spark, missing_path).read("users")


def test_landing_preserves_all_lines_and_is_idempotent(spark, tree, tmp_path, caplog):
    files = {**make_landing_files(), "empty.csv": []}
    write_files(Path(tree), files)
    files = {path: lines for path, lines in files.items() if path.endswith(".csv")}
    raw_zone = str(tmp_path / "raw")
    with caplog.at_level(logging.INFO, "kerbline"):
        land_csv_tree(spark, tree, raw_zone)
        manifest_df = land_csv_tree(spark, tree, raw_zone)

    assert f"Landed {len(files)} files" in caplog.text
    row_counts = {
        path: sum(bool(line.strip()) for line in files[path][1:]) for path in files
    }
    expected = [
        (path, Path(path).name, n, "replaced") for path, n in row_counts.items()
    ]
    assert_same_rows(manifest_df, expected)
    raw_tables = Tables.raw_zone(spark, raw_zone)
    assert_same_rows(
        raw_tables.landing_lines,
        [
            (path, *line)
            for path, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )
    source_df = read_csv_tree(spark, tree, "rental_transactions").drop("file_path")
    assert_same_rows(raw_tables.rentals, source_df)


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 10_000])
def test_read_lines_preserves_lines_across_byte_range_splits(
    spark, tmp_path, range_bytes
):
    lines = [
        b"",
        b"first",
        b"",
        b"",
        "Ørla 🚗".encode(),
        b"\xe9 latin",
        b"x" * 300,
        b"a\rb",
        b"end",
    ]
    line_endings = {"unix": b"\n", "windows": b"\r\n"}
    for name, ending in line_endings.items():
        (tmp_path / name).write_bytes(ending.join(lines))
        (tmp_path / f"{name} closed").write_bytes(ending.join([*lines, b""]))
    files_df = list_tree(spark, str(tmp_path))
    lines_df = read_lines(str(tmp_path), files_df, range_bytes)
    assert_same_rows(
        lines_df.withColumn("line_text", F.col("line_text").cast("binary")),
        [
            (path, *line)
            for path, _ in files_df.collect()
            for line in enumerate(lines, 1)
        ],
    )


def test_partitioned_table_is_fully_overwritten_and_supports_pruning(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "table")
    old_df = spark.createDataFrame([(1, "old")], "n int, state string")
    replace_partitioned_table(old_df, path, "state")
    rows = [(2, "007"), (3, "aa "), (4, None)]
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        new_df = spark.createDataFrame(rows, "n int, state string")
        written_df = replace_partitioned_table(new_df, path, "state")
    assert_same_rows(written_df, rows)
    written_df.filter("state = '007'").explain("formatted")
    assert "PartitionFilters: [isnotnull(state" in capsys.readouterr().out


def test_catalog_discovers_tables_partitions_and_schema_changes(spark, tmp_path):
    replace_table(spark.range(3), f"{tmp_path}/plain")
    df = spark.range(4).selectExpr("id", "id DIV 2 AS p")
    replace_partitioned_table(df, f"{tmp_path}/cut", "p")
    (tmp_path / "_scratch").mkdir()
    assert register_tables(spark, str(tmp_path), "found") == ["cut", "plain"]
    assert spark.table("found.cut").filter("p = 1").count() == 2
    assert spark.table("found.plain").count() == 3

    replace_table(spark.range(1).selectExpr("'new' AS name"), f"{tmp_path}/plain")
    register_tables(spark, str(tmp_path), "found")
    assert to_tuples(spark.sql("SELECT name FROM found.plain")) == [("new",)]


def test_catalog_preserves_managed_tables_and_rejects_unsafe_identifiers(
    spark, tmp_path
):
    spark.sql("CREATE DATABASE owned")
    spark.range(2).write.saveAsTable("owned.precious")
    replace_table(spark.range(9), f"{tmp_path}/precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(spark, str(tmp_path), "owned")
    assert spark.table("owned.precious").count() == 2
    with pytest.raises(ValueError, match="cannot be the name"):
        safe_identifier("a`.`b")


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(1, numPartitions=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_workspace_deletes_superseded_table_immediately(spark):
    with Workspace() as workspace:
        first_df = workspace.store(spark.range(1, numPartitions=1))
        file = Path(first_df.inputFiles()[0].removeprefix("file:"))
        second_df = workspace.store(first_df.selectExpr("id + 1 AS id"), first_df)
        assert not file.exists()
        assert to_tuples(second_df) == [(1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
