"""Streaming jobs that maintain metrics from rentals, including late and out-of-order data.

Each job takes a stream of rentals and its output table's folder. The daily and vehicle type tables
are each a small :class:`StoredTable`. The others grow with data volume, so they use merge-on-read;
open them with :func:`vehicle_positions`, :func:`pickup_windows` and :func:`user_sessions`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbline.facts import (
    filter_valid_start,
    rental_facts,
    filter_positive_duration,
    filter_without_pushdown,
)
from kerbline.functions import named, utc_day
from kerbline.functions.times import SECONDS_PER_DAY
from kerbline.kpis.published import compute_daily_metrics, vehicle_type_performance
from kerbline.kpis.totals import Totals, merge_totals
from kerbline.operators.intervals import merge_close_intervals
from kerbline.sources.stored_table import StoredTable
from kerbline.streaming.folded import MergeOnReadTable
from kerbline.streaming.running import aggregate_into, upsert_into

# Rentals are pre-aggregated by day before reaching the state store, so state is tiny at any scale.
DAILY_STATE_PARTITIONS = 4


def keep_daily_metrics(
    rentals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily metrics table by upserting the days changed in each batch."""
    table = StoredTable(rentals.sparkSession, folder)
    daily_metrics = compute_daily_metrics(Totals(rental_facts(rentals)))
    return upsert_into(
        table, daily_metrics, "rental_date", DAILY_STATE_PARTITIONS, every
    )


def maintain_vehicle_type_performance(
    rentals: DataFrame, vehicles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the vehicle type performance table using a static vehicle inventory.

    Each batch is aggregated per vehicle before the inventory join. In addition to the published
    columns, the table stores ``totals``, the running sums and counts that the next batch updates.
    """
    table = StoredTable(rentals.sparkSession, folder)

    def with_metrics(totals: DataFrame) -> DataFrame:
        return vehicle_type_performance(
            totals, F.struct(*totals.columns).alias("totals")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        totals = Totals(rental_facts(batch_df))
        return with_metrics(totals.per_vehicle_detail(vehicles, "vehicle_type"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = merge_totals(
            table.read().unionByName(batch_df).select("totals.*"), "vehicle_type"
        )
        table.replace(table.snapshot.partitions, with_metrics(totals), batch_id)

    return aggregate_into(table, rentals, aggregate_batch, write_batch, every)


def vehicle_positions(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the table of each vehicle's latest drop-off location and time, and its return count.

    Rows are ordered by event time, so a late row with an earlier end never changes the position.
    """

    def combine(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("vehicle_id")
            .agg(
                *named(
                    latest="max(struct(returned_at, location_id))",
                    returns="sum(returns)",
                )
            )
            .select("vehicle_id", "latest.location_id", "latest.returned_at", "returns")
        )

    return MergeOnReadTable(StoredTable(spark, folder), ["vehicle_id"], combine)


def keep_vehicle_positions(
    rentals: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`vehicle_positions` table."""
    positions = vehicle_positions(rentals.sparkSession, folder)

    def extract_returns(batch_df: DataFrame) -> DataFrame:
        facts = rental_facts(
            batch_df.filter("vehicle_id IS NOT NULL AND dropoff_location IS NOT NULL")
        )
        return filter_without_pushdown(facts, "ended IS NOT NULL").selectExpr(
            "vehicle_id",
            "dropoff_location AS location_id",
            "timestamp_seconds(ended) AS returned_at",
            "1L AS returns",
        )

    return aggregate_into(
        positions.table, rentals, extract_returns, positions.add, every
    )


def pickup_windows(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the date-partitioned table of pickups and revenue per location and start-time window."""
    keys = ["pickup_location", "window_start", "window_end"]

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *named(pickups="sum(pickups)", revenue="sum(revenue)")
        )

    partition_date = utc_day(F.unix_seconds("window_start"))
    return MergeOnReadTable(StoredTable(spark, folder, partition_date), keys, combine)


def keep_pickup_windows(
    rentals: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "60 minutes",
    slide: str = "30 minutes",
) -> StreamingQuery:
    """Maintain :func:`pickup_windows` using sliding windows of ``length``, ``slide`` apart."""
    windows = pickup_windows(rentals.sparkSession, folder)

    def extract_pickups(batch_df: DataFrame) -> DataFrame:
        return (
            filter_valid_start(
                rental_facts(batch_df.filter("pickup_location IS NOT NULL"))
            )
            .withColumn(
                "window", F.window(F.timestamp_seconds("started"), length, slide)
            )
            .selectExpr(
                "pickup_location",
                "window.start AS window_start",
                "window.end AS window_end",
                "1L AS pickups",
                "amount AS revenue",
            )
        )

    return aggregate_into(windows.table, rentals, extract_pickups, windows.add, every)


def user_sessions(
    spark: SparkSession, folder: str, gap_seconds: int = SECONDS_PER_DAY
) -> MergeOnReadTable:
    """Open the table of user sessions: consecutive rentals within ``gap_seconds`` of each other.

    Each new rental starts as its own session and is merged with existing ones, so a late rental can
    bridge two sessions. The table is partitioned by session end date. Readers must use the same
    ``gap_seconds`` as the writer.
    """
    sum_cols = ("rentals", "revenue")
    epoch_cols = named(
        started="unix_seconds(session_start)", ended="unix_seconds(session_end)"
    )

    def combine(df: DataFrame) -> DataFrame:
        intervals = df.select("user_id", *epoch_cols, *sum_cols)
        return _format_sessions(
            merge_close_intervals(intervals, ["user_id"], gap_seconds, sum_cols),
            *sum_cols,
        )

    partition_date = utc_day(F.unix_seconds("session_end"))
    return MergeOnReadTable(
        StoredTable(spark, folder, partition_date), ["user_id"], combine
    )


def keep_user_sessions(
    rentals: DataFrame,
    folder: str,
    every: str | None = None,
    gap_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Maintain the :func:`user_sessions` table."""
    sessions = user_sessions(rentals.sparkSession, folder, gap_seconds)

    def extract_sessions(batch_df: DataFrame) -> DataFrame:
        facts = filter_positive_duration(
            rental_facts(batch_df.filter("user_id IS NOT NULL"))
        )
        return _format_sessions(facts, "1L AS rentals", "amount AS revenue")

    return aggregate_into(
        sessions.table, rentals, extract_sessions, sessions.add, every
    )


def _format_sessions(intervals: DataFrame, *metric_exprs: str) -> DataFrame:
    return intervals.selectExpr(
        "user_id",
        "timestamp_seconds(started) AS session_start",
        "timestamp_seconds(ended) AS session_end",
        *metric_exprs,
    )
