"""Raw zone ingestion: source CSV files stored line by line, before any parsing.

The raw zone is a single Parquet table, ``landing_lines`` (``file_path``, ``line_no``,
``line_text``), partitioned by file. Files with the same name in different folders do not collide,
each file can be overwritten independently, and malformed lines are retained for auditing. The
``landings`` table records the files ingested by each load.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import is_blank, named
from kerbline.operators.skew import skew_join, materialize_if_large
from kerbline.sources.csv_files import CSV_OPTIONS, cast_to_schema, parser_schema
from kerbline.sources.files import HadoopFiles, escape_glob
from kerbline.sources.text_tree import list_tree, read_lines

LANDINGS_SCHEMA = "file_path string, row_count bigint, landing int"

log = logging.getLogger(__name__)


def land_csv_tree(spark: SparkSession, source: str, raw_zone: str) -> DataFrame:
    """Ingest every ``*.csv`` under ``source`` into ``raw_zone`` and return the zone's manifest.

    A file overwrites any existing file with the same path; other files are unchanged. The manifest
    lists each file's ``file_path``, ``file_name``, ``row_count`` (non-blank lines after the header,
    counted in the raw zone) and ``status`` for this load: ``added``, ``replaced`` or ``kept``.
    """
    files = list_tree(spark, source).filter("endswith(file_path, '.csv')")
    landed_lines = _store_lines(source, files, f"{raw_zone}/landing_lines.parquet")
    is_data = F.expr("line_no > 1") & ~is_blank("line_text")
    row_counts = landed_lines.groupBy("file_path").agg(
        F.count_if(is_data).alias("row_count")
    )

    history_path = f"{raw_zone}/landings.parquet"
    fs = HadoopFiles(spark)
    landing_id = 1 + len(
        fs.folder_names(history_path) if fs.exists(history_path) else []
    )
    row_counts.write.parquet(f"{history_path}/landing={landing_id}")
    log.info("Landed %d files from %s in %s", files.count(), source, raw_zone)

    status_expr = f"IF(max(landing) < {landing_id}, 'kept', IF(count(*) > 1, 'replaced', 'added'))"
    return (
        spark.read.schema(LANDINGS_SCHEMA)
        .parquet(escape_glob(history_path))
        .groupBy("file_path", file_name())
        .agg(*named(row_count="max_by(row_count, landing)", status=status_expr))
    )


def _store_lines(source: str, files: DataFrame, path: str) -> DataFrame:
    """Overwrite the partitions for ``files`` and return their new contents."""
    # An empty file needs a null placeholder row, or it would not overwrite an earlier version.
    placeholders = files.filter("size = 0").selectExpr(
        "file_path", "0L", "string(NULL)"
    )
    file_id = F.sha1("file_path").alias("file_id")
    lines = read_lines(source, files).union(placeholders).select("*", file_id)
    writer = lines.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="file_id")
    stored_lines = files.sparkSession.read.schema(lines.schema).parquet(
        escape_glob(path)
    )
    # Join on the partition column so that Spark prunes the partitions of other files.
    return stored_lines.join(files.select(file_id), "file_id", "left_semi")


def read_csv_tree(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Recursively read every ``<table>.csv``, adding its ``file_path`` relative to ``folder``."""
    return read_csv_files(
        folder, filter_by_table_names(list_tree(spark, folder), table), table
    )


def read_csv_files(folder: str, files: DataFrame, table: str) -> DataFrame:
    """Read the listed files into typed rows, using the same parsing rules as the raw zone."""
    return _parse(read_lines(folder, files).filter("line_no > 1"), table)


def file_name() -> Column:
    """Return the base name of ``file_path``, aliased as ``file_name``."""
    return F.expr("substring_index(file_path, '/', -1) AS file_name")


def filter_by_table_names(df: DataFrame, *tables: str) -> DataFrame:
    """Filter lines or a file listing to ``<table>.csv`` in any folder, adding ``file_name``."""
    file_names = [f"{table}.csv" for table in tables]
    return df.select("*", file_name()).filter(F.col("file_name").isin(file_names))


def with_header_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, which is true for the first line of each file."""
    first_lines = lines.groupBy("file_path").agg(F.expr("min(line_no) AS first_line"))
    return (
        skew_join(lines, materialize_if_large(first_lines), ["file_path"])
        .withColumn("is_header", F.expr("line_no = first_line"))
        .drop("first_line")
    )


def parse_landed_table(lines: DataFrame, table: str) -> DataFrame:
    """Parse all landed ``<table>.csv`` files into typed rows, each with its ``file_path``."""
    return _parse(
        with_header_flag(filter_by_table_names(lines, table)).filter("NOT is_header"),
        table,
    )


def _parse(data_lines: DataFrame, table: str) -> DataFrame:
    """Parse each line into a typed row, skipping lines that are empty or contain only spaces."""
    schema = schemas.TABLES[table]
    record = F.from_csv("line_text", parser_schema(schema).simpleString(), CSV_OPTIONS)
    return (
        data_lines.filter(~is_blank("line_text"))
        .select("file_path", F.inline(F.array(record)))
        .select("file_path", *cast_to_schema(schema))
    )
