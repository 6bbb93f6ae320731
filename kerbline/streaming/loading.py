"""Streaming ingestion of rentals: CSV loading, deduplication and merging of updates."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from kerbline import schemas
from kerbline.changes.rentals import RentalStore
from kerbline.functions import epoch_seconds, finite, named, utc_day
from kerbline.operators.membership import BloomFilter
from kerbline.operators.skew import ROWS_PER_TASK, HotKeys, num_sort_partitions
from kerbline.sources.raw_zone import filter_by_table_names, read_csv_files
from kerbline.sources.scratch import Workspace, materialized
from kerbline.sources.stored_table import NO_PARTITION, StoredTable
from kerbline.sources.text_tree import list_tree
from kerbline.streaming.running import create_checkpointed_writer, write_exactly_once

LOADED_ROWS, RECEIPTS = "rentals", "receipts"
HIDDEN_FOLDER_PATTERN = r"(^|/)[_.][^/]*/"


def load_csv_rentals(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    skip_hidden: bool = False,
) -> StreamingQuery:
    """Ingest each rental CSV file under ``inbox`` exactly once, as typed rows with ``file_path``.

    Spark's streaming file source skips some folder names and lines, so each trigger runs a
    distributed listing and loads the files not yet recorded in the ``RECEIPTS`` partition. Rows
    and receipts are committed atomically. Files must be complete when they appear: if producers
    stage uploads in folders starting with ``_`` or ``.`` and then rename them, set ``skip_hidden``
    to ignore those folders.
    """
    table = StoredTable(spark, folder, F.col("kind"))
    metadata_fields = [
        StructField(name, StringType()) for name in ("kind", "file_path")
    ]
    table.create_if_missing(StructType([*metadata_fields, *schemas.RENTALS]))
    path_filter = (
        ~F.col("file_path").rlike(HIDDEN_FOLDER_PATTERN) if skip_hidden else F.lit(True)
    )

    def load_next_batch(listing: DataFrame) -> bool:
        """Load one batch of unprocessed files and return whether more may remain."""
        new_files = listing.join(table.read([RECEIPTS]), "file_path", "left_anti")
        if files_per_batch:
            new_files = new_files.orderBy("file_path").limit(files_per_batch)
        with materialized(new_files) as files:
            if num_files := files.count():
                rentals = read_csv_files(inbox, files, "rental_transactions")
                rentals = rentals.select(F.lit(LOADED_ROWS).alias("kind"), "*")
                receipts = files.select(F.lit(RECEIPTS).alias("kind"), "file_path")
                table.append(rentals.unionByName(receipts, allowMissingColumns=True))
                table.defragment(only=[RECEIPTS])
        return 0 < num_files == files_per_batch

    def on_trigger(*_: object) -> None:
        with Workspace() as workspace:
            listing = filter_by_table_names(
                list_tree(spark, inbox, workspace), "rental_transactions"
            )
            while load_next_batch(listing.filter(path_filter)):
                pass

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return (
        create_checkpointed_writer(trigger_stream, folder, every)
        .foreachBatch(on_trigger)
        .start()
    )


def read_loaded_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows that :func:`load_csv_rentals` has committed so far."""
    return StoredTable(spark, folder).read([LOADED_ROWS]).drop("kind")


def start_day() -> Column:
    """Return the UTC start date that partitions deduplicated rentals, or null if unparseable."""
    return utc_day(epoch_seconds("rental_start_time"))


def store_distinct_rentals(
    rentals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row exactly once, no matter how late its duplicates arrive.

    Duplicates share a start time, so a batch is only compared with the matching date partitions.
    A Bloom filter built from the batch narrows those to candidate duplicates, so the partitions are
    scanned but not fully shuffled. One shuffle by date then serves both deduplication and writing.
    """
    table = StoredTable(rentals.sparkSession, folder, start_day())
    table.create_if_missing(rentals.schema)
    columns = [f"`{name}`" for name in rentals.columns]
    day = F.coalesce(start_day().cast("string"), F.lit(NO_PARTITION))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: there is one row per date, regardless of batch size.
        day_counts = dict(batch_df.groupBy(day).count().collect())
        existing_df = table.read(day_counts)
        count = sum(day_counts.values())
        if hot_keys := HotKeys.of(batch_df, rentals.columns):
            is_hot = hot_keys.contain_row()
            batch_df = batch_df.filter(~is_hot).union(
                batch_df.filter(is_hot).distinct()
            )
        if day_counts.keys() & table.snapshot.partitions.keys():
            existing_df = existing_df.filter(
                BloomFilter(batch_df, *columns, count=count).may_contain(*columns)
            )
        distinct_df = (
            existing_df.selectExpr("*", "true AS seen")
            .union(batch_df.selectExpr("*", "false"))
            .withColumn(
                "_piece", _salted_day_key(day, day_counts, F.xxhash64(*columns))
            )
            .repartition(num_sort_partitions(table.spark, count), "_piece")
            .groupBy("_piece", *columns)
            .agg(F.expr("bool_or(seen) AS seen"))
        )
        table.replace(
            [], distinct_df.filter("NOT seen").select(*columns), batch_id, arranged=True
        )
        table.defragment()

    return write_exactly_once(table, rentals, write_batch, every)


def _salted_day_key(
    day: Column, day_counts: dict[str, int], row_hash: Column
) -> Column:
    """Return a shuffle key per day, salted for days too large for one task.

    Identical rows always get the same key.
    """
    salt_buckets = {
        date: math.ceil(count / ROWS_PER_TASK) for date, count in day_counts.items()
    }
    map_entries = "".join(
        f", '{date}', {n}" for date, n in salt_buckets.items() if n > 1
    )
    return F.hash(
        day,
        F.pmod(row_hash, F.coalesce(F.expr(f"map('', 1{map_entries})")[day], F.lit(1))),
    )


def merge_rental_updates(
    updates: DataFrame,
    store: RentalStore,
    every: str | None = None,
    compact_after: int = 20,
) -> StreamingQuery:
    """Merge each batch of change events into a rental store, regardless of arrival order.

    Each batch is visible immediately, but monthly partitions are only rewritten after
    ``compact_after`` batches.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_df, batch_id)
        if store.pending_batches >= compact_after:
            store.compact()

    return write_exactly_once(store.table, updates, merge_batch, every)


def compute_load_totals(rentals: DataFrame, key: str) -> DataFrame:
    """Compute row count, transaction count and revenue per ``key`` for load reconciliation."""
    return rentals.groupBy(key).agg(
        *named(
            row_count="count(*)",
            total_transactions="count(rental_id)",
            total_revenue=F.sum(finite("total_amount")),
        )
    )
