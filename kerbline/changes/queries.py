"""Upsert and history queries over a folder of Parquet input tables.

Tables are stored under ``output_dir``. The first run performs the initial load from the inputs;
later runs merge into the existing tables, so an interrupted run is recovered by rerunning it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.changes import inventory
from kerbline.changes.daily import DailyMetricsStore
from kerbline.changes.rentals import RentalStore
from kerbline.functions import utc_day
from kerbline.sources.parquet import replace_table
from kerbline.sources.scratch import resolve_output_folder
from kerbline.sources.tables import Tables


def rental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late, amended and cancelled rentals into the stored rental table."""
    tables = Tables.parquet(spark, data_dir)
    store = RentalStore(spark, f"{resolve_output_folder(spark, output_dir)}/rentals")
    store.load_if_missing(tables.rentals)
    store.merge(tables.rental_updates)
    return store.read()


def daily_metrics_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2024, 12, 1),
) -> DataFrame:
    """Publish daily metrics as of a cut-off date, then refresh days affected by late updates."""
    tables = Tables.parquet(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/daily_refresh"
    rental_store = RentalStore(spark, f"{folder}/rentals")
    metrics_store = DailyMetricsStore(spark, f"{folder}/figures", rental_store)
    is_late = utc_day(F.unix_seconds("received_at")) >= as_of

    rental_store.load_if_missing(tables.rentals, tables.rental_updates.filter(~is_late))
    if not metrics_store.table.exists:
        metrics_store.publish()
    metrics_store.refresh(tables.rental_updates.filter(is_late))
    return metrics_store.table.read()


def vehicle_inventory_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert vehicle updates into the stored inventory, keeping the latest record per vehicle."""
    tables = Tables.parquet(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/vehicle_inventory"
    return inventory.merge_inventory(
        spark, folder, tables.vehicles, tables.vehicle_updates
    )


def vehicle_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each vehicle's active status."""
    tables = Tables.parquet(spark, data_dir)
    history = inventory.status_history(tables.vehicles, tables.vehicle_updates)
    return replace_table(
        history, f"{resolve_output_folder(spark, output_dir)}/vehicle_status_history"
    )


def rentals_by_vehicle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly rentals and revenue by vehicle status at pickup."""
    tables = Tables.parquet(spark, data_dir)
    return inventory.rentals_by_vehicle_status(
        tables.facts, tables.vehicles, tables.vehicle_updates
    )
