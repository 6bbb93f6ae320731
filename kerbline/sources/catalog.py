"""Catalog helpers for registering Parquet directories as tables and saving query results."""

import json
import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kerbline.session import run_concurrently
from kerbline.sources.csv_files import read_csv, write_csv
from kerbline.sources.files import HadoopFiles
from kerbline.sources.parquet import replace_table

DEFAULT_DATABASE = "kpi_db"
RESULT_FORMATS = ("parquet", "csv")
IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


def safe_identifier(*parts: str) -> str:
    """Validate and quote a database or table identifier for safe use in SQL."""
    for part in parts:
        if not IDENTIFIER_PATTERN.fullmatch(part):
            raise ValueError(f"{part!r} cannot be the name of a database or table")
    return ".".join(f"`{part}`" for part in parts)


def register_tables(
    spark: SparkSession,
    base_dir: str,
    database: str = DEFAULT_DATABASE,
    table_names: Sequence[str] | None = None,
) -> list[str]:
    """Register each subdirectory as an external table of the same name, and return the names.

    Schemas and partitions are discovered from the files, so re-registering picks up any changes.
    If ``table_names`` is omitted, every subdirectory whose name is a valid identifier is
    registered, and tables whose subdirectory no longer exists are unregistered.
    """
    fs = HadoopFiles(spark)
    root = fs.qualified(base_dir)
    # Create the database next to its tables, since Spark's default location is a local directory.
    sql_params = {"home": f"{root}/_{database}.db"}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {safe_identifier(database)} LOCATION :home",
        sql_params,
    )
    if table_names is None:
        table_names = [
            name for name in fs.folder_names(root) if IDENTIFIER_PATTERN.fullmatch(name)
        ]
        unregister_tables(
            spark, database, _find_stale_tables(spark, database, root, table_names)
        )
    table_paths = {
        safe_identifier(database, name): f"{root}/{name}" for name in table_names
    }
    run_concurrently(
        spark, [partial(_register, spark, *entry) for entry in table_paths.items()]
    )
    return list(table_names)


def unregister_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> None:
    """Drop external tables from the catalog if they exist, leaving their files in place."""
    for name in table_names:
        _unregister(spark, safe_identifier(database, name))


def _unregister(spark: SparkSession, table: str) -> None:
    if spark.catalog.tableExists(table):
        # Dropping an external table keeps its files. We don't own other types, so never drop them.
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {table}")


def _find_stale_tables(
    spark: SparkSession, database: str, root: str, existing_dirs: Sequence[str]
) -> list[str]:
    """Return the tables registered from a subdirectory of ``root`` that no longer exists."""

    def get_table_location(name: str) -> str:
        metadata = spark.sql(
            f"DESCRIBE EXTENDED {safe_identifier(database, name)} AS JSON"
        )
        uri = json.loads(metadata.first()[0]).get("location", root)
        return HadoopFiles(spark).qualified(unquote(uri))

    catalog_tables = spark.sql(f"SHOW TABLES IN {safe_identifier(database)}").filter(
        "NOT isTemporary"
    )
    candidates = {row.tableName for row in catalog_tables.collect()} - set(
        existing_dirs
    )
    candidates = filter(IDENTIFIER_PATTERN.fullmatch, candidates)
    return [name for name in candidates if get_table_location(name) == f"{root}/{name}"]


def _register(spark: SparkSession, table: str, path: str) -> None:
    _unregister(spark, table)
    spark.catalog.createTable(table, path=path, source="parquet")
    if any("=" in name for name in HadoopFiles(spark).folder_names(path)):
        spark.catalog.recoverPartitions(table)


def save_result(
    spark: SparkSession, sql: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Run a SQL statement, overwrite ``path`` with its result, and return the saved data."""
    if file_format not in RESULT_FORMATS:
        raise ValueError(
            f"Results are saved as one of {RESULT_FORMATS}, not {file_format!r}"
        )
    result = spark.sql(sql)
    if file_format == "parquet":
        return replace_table(result, path)
    write_csv(result, path)
    return read_csv(spark, path, result.schema, multiline=True)


def query_folder(
    spark: SparkSession,
    base_dir: str,
    sql: str,
    path: str,
    database: str = DEFAULT_DATABASE,
    file_format: str = "parquet",
) -> DataFrame:
    """Register all tables in ``base_dir``, run a SQL statement on them, and save its result.

    Nothing is recomputed, so this works long after the run that wrote the tables has ended. The
    statement may use qualified or unqualified table names.
    """
    register_tables(spark, base_dir, database)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return save_result(spark, sql, path, file_format)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
