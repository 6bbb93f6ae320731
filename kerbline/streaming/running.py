"""Helpers for starting streaming queries that write to a stored table."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline import schemas
from kerbline.session import settings
from kerbline.sources.files import HadoopFiles
from kerbline.sources.stored_table import StoredTable


def stream_parquet(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from ``folder`` and all of its subfolders."""
    # By default, Spark ignores files with old modification times.
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


def create_checkpointed_writer(
    stream: DataFrame, folder: str, every: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer with trigger interval ``every``, such as ``"1 minute"``.

    Without an interval, the query processes all available data and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def write_exactly_once(
    table: StoredTable,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Pass each batch to ``write_batch``, which must commit its rows and batch ID atomically.

    Spark may replay the last batch after a restart; the committed batch ID is used to skip it.
    If the checkpoint was replaced or is ahead of the table, the query fails to prevent data loss.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.claim(_read_query_id(table))
        if batch_id > table.snapshot.last_batch + 1:
            raise RuntimeError(
                f"{table.folder} lacks batches that its checkpoint has passed"
            )
        if batch_id > table.snapshot.last_batch:
            write_batch(batch_df, batch_id)

    return (
        create_checkpointed_writer(stream, table.folder, every)
        .foreachBatch(process_batch)
        .start()
    )


def aggregate_into(
    table: StoredTable,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Transform each batch to the table's schema and write it exactly once with ``write_batch``."""
    table.create_if_missing(
        transform(table.spark.createDataFrame([], stream.schema)).schema
    )
    return write_exactly_once(
        table, stream, lambda df, batch_id: write_batch(transform(df), batch_id), every
    )


def upsert_into(
    table: StoredTable,
    aggregate_df: DataFrame,
    key: str,
    state_partitions: int,
    every: str | None,
) -> StreamingQuery:
    """Upsert each batch's updated rows from a streaming aggregate into ``table`` by ``key``.

    The rows hold absolute values rather than increments, so replaying a batch is idempotent.
    """
    table.create_if_missing(aggregate_df.schema)
    latest_row = F.max_by(F.struct(*aggregate_df.columns), "is_new").alias("row")

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table.claim(_read_query_id(table))
        existing_df = table.read().withColumn("is_new", F.lit(False))
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        table.overwrite(combined_df.groupBy(key).agg(latest_row).select("row.*"))

    writer = create_checkpointed_writer(aggregate_df, table.folder, every).outputMode(
        "update"
    )
    # A query captures the session config at startup and has one state store per shuffle partition.
    with settings(table.spark, {"spark.sql.shuffle.partitions": state_partitions}):
        return writer.foreachBatch(upsert_batch).start()


def _read_query_id(table: StoredTable) -> str:
    """Read the streaming query ID from the table's checkpoint metadata."""
    return json.loads(
        HadoopFiles(table.spark).read_text(f"{table.folder}/_checkpoint/metadata")
    )["id"]
