"""Helpers for writing full Parquet tables."""

from pyspark.sql import DataFrame

from kerbline.session import estimate_size_bytes, settings
from kerbline.sources.files import escape_glob

SMALL_TABLE_BYTES = 4 * 2**20
SMALL_TABLE_WRITERS = 8
OPEN_FILES_PER_TASK = 32
BUFFERED_BYTES_PER_TASK = 128 * 2**20


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, preserving row order, and return the written data."""
    df.write.parquet(path, mode="overwrite")
    return _read_back(df, path)


def replace_partitioned_table(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by ``partition_col``, and return it.

    Partitions absent from ``df`` are deleted, regardless of the session's partition overwrite mode.
    """
    writer = rebalance_by(df, partition_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return _read_back(df, path)


def write_unsorted(df: DataFrame, path: str, partition_col: str) -> None:
    """Append ``df`` to ``path``, partitioned by ``partition_col``, using concurrent file writers.

    By default, Spark first sorts each task's rows by partition value, and spills if they come from
    a large, unsplittable row group. Here a task sorts only the rows that remain once it has
    ``OPEN_FILES_PER_TASK`` files open. Small row groups limit the total memory those files buffer.
    """
    writer = df.write.option(
        "parquet.block.size", BUFFERED_BYTES_PER_TASK // OPEN_FILES_PER_TASK
    )
    concurrent_writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES_PER_TASK
    }
    with settings(df.sparkSession, concurrent_writer_conf):
        writer.parquet(path, mode="append", partitionBy=partition_col)


def rebalance_by(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` to minimize output files, splitting skewed partitions."""
    if estimate_size_bytes(df) > SMALL_TABLE_BYTES:
        return df.hint("rebalance", partition_col)
    # Rebalancing would coalesce a small table into one task that writes every partition serially.
    return df.repartition(SMALL_TABLE_WRITERS, partition_col)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
