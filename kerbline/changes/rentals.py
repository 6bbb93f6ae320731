"""The stored rental table and its change data capture (CDC) merge logic.

For each rental id, the change with the latest ``received_at`` wins, with ties broken by the highest
``update_id``. A ``cancel`` deletes all rows for the id; any other change replaces them with one
row. The latest change is retained in the table (as a tombstone for cancellations), so merges are
idempotent and independent of ordering and batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import epoch_seconds, month_text, utc_day
from kerbline.operators.membership import BloomFilter
from kerbline.operators.skew import skew_join
from kerbline.session import limit_split_size
from kerbline.sources.parquet import rebalance_by
from kerbline.sources.stored_table import StoredTable

COLUMNS = schemas.RENTALS.names
PENDING = "pending"
MIN_ROWS_PER_FILE = 5_000


def start_month() -> Column:
    """Return the partition key: the rental's start month, or null if the start is unparseable."""
    return month_text(utc_day(epoch_seconds("rental_start_time")))


def to_stored_records(rentals: DataFrame) -> DataFrame:
    """Convert base rentals to the storage schema, with empty change metadata."""
    return rentals.selectExpr(
        "timestamp(NULL) AS received_at",
        "bigint(NULL) AS update_id",
        "false AS cancelled",
        *COLUMNS,
    )


def to_change_records(updates: DataFrame) -> DataFrame:
    """Convert updates to the storage schema, dropping those with a null rental id."""
    return updates.filter("rental_id IS NOT NULL").selectExpr(
        "received_at",
        "update_id",
        "lower(change_type) <=> 'cancel' AS cancelled",
        *COLUMNS,
    )


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes``, shuffling only the records that match a Bloom filter of changed ids."""
    may_change = _build_changed_key_filter(changes)
    return _merge_changes(records.filter(may_change), changes).unionByName(
        records.filter(~may_change)
    )


def _merge_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes by exact rental id. Rentals that were never updated skip the aggregation."""
    base_records = records.filter("update_id IS NULL")
    versions = records.filter("update_id IS NOT NULL").unionByName(changes)
    # The struct's leading fields are received_at and update_id, so max selects the latest version.
    latest = versions.groupBy("rental_id").agg(
        F.max(F.struct(*versions.columns)).alias("winner")
    )
    unchanged = skew_join(base_records, _ids(changes), ["rental_id"], "left_anti")
    return latest.select("winner.*").unionByName(unchanged)


def get_live_rentals(records: DataFrame) -> DataFrame:
    """Return the rentals in ``records``, dropping tombstones and change metadata."""
    return records.filter("NOT cancelled").select(*COLUMNS)


def _ids(changes: DataFrame) -> DataFrame:
    return changes.select("rental_id").distinct()


def _build_changed_key_filter(changes: DataFrame) -> Column:
    return BloomFilter(changes, "rental_id").may_contain("rental_id")


def _has_enough_rows_per_file(rentals: DataFrame) -> bool:
    """Check whether writing without a shuffle would average at least ``MIN_ROWS_PER_FILE``."""
    file_keys = rentals.select(
        F.spark_partition_id().alias("task"), start_month().alias("month")
    )
    rows_per_file = (
        file_keys.groupBy("task", "month").count().agg(F.avg("count")).first()[0]
    )
    return (rows_per_file or 0) >= MIN_ROWS_PER_FILE


class RentalStore:
    """A merge-on-read rental table partitioned by start month, plus a pending-changes partition.

    Appending changes costs time proportional to their size, and they are visible immediately.
    Compaction rewrites only the affected month partitions and removes the join from later reads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, folder, start_month())

    def load_if_missing(
        self, rentals: DataFrame, updates: DataFrame | None = None
    ) -> None:
        """Perform the initial load, applying any ``updates``. Do nothing if the table exists."""
        if self.table.exists:
            return
        records = to_stored_records(rentals)
        if updates is not None:
            records = apply_changes(records, to_change_records(updates))
        with limit_split_size(rentals.sparkSession):
            self.table.replace([], records, arranged=_has_enough_rows_per_file(rentals))

    def read(self) -> DataFrame:
        """Return the current rentals, with pending changes applied."""
        if self.pending_batches:
            return get_live_rentals(
                apply_changes(self._settled(), self.table.read([PENDING]))
            )
        return get_live_rentals(self._settled())

    @property
    def pending_batches(self) -> int:
        """The number of change batches appended since the last compaction."""
        return len(self.table.snapshot.partitions.get(PENDING, ()))

    def merge(self, updates: DataFrame) -> None:
        """Append updates and compact the table. An interrupted merge is safe to retry."""
        self.add(updates)
        self.compact()

    def add(self, updates: DataFrame, batch_id: int = -1) -> None:
        """Append updates as pending changes, visible without rewriting any month partition."""
        self.table.append(to_change_records(updates), batch_id, into=PENDING)

    def compact(self) -> None:
        """Atomically merge the pending changes into their month partitions.

        Unaffected records are already partitioned by month and are copied without a shuffle.
        """
        if not self.pending_batches:
            return
        changes = self.table.read([PENDING])
        months = self.table.partitions_of(self.named_in(changes).unionByName(changes))
        records = self.table.read(months)
        may_change = _build_changed_key_filter(changes)
        merged = _merge_changes(records.filter(may_change), changes).withColumn(
            "month", start_month()
        )
        compacted = (
            rebalance_by(merged, "month")
            .drop("month")
            .unionByName(records.filter(~may_change))
        )
        with limit_split_size(self.table.spark):
            self.table.replace({*months, PENDING}, compacted, arranged=True)

    def named_in(self, changes: DataFrame) -> DataFrame:
        """Return the records from all month partitions whose rental id appears in ``changes``."""
        candidates = self._settled().filter(_build_changed_key_filter(changes))
        return skew_join(candidates, _ids(changes), ["rental_id"], "left_semi")

    def _settled(self) -> DataFrame:
        return self.table.read(self.table.snapshot.partitions.keys() - {PENDING})
