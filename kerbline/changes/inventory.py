"""Vehicle inventory upserts and active-status history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.facts import filter_valid_start, filter_without_pushdown
from kerbline.functions import epoch_seconds, month_text, named, utc_day
from kerbline.operators.ordered import TimelineScanner
from kerbline.sources.stored_table import StoredTable

COLUMNS = schemas.VEHICLES.names


def get_latest_records(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest full record for each vehicle across the inventory and its updates.

    ``outcome`` is relative to the initial load: ``kept``, ``updated`` or ``inserted``.
    Unparseable update timestamps sort as oldest. Ties go to the record from the initial load,
    then to the greatest record by column values, so the result is independent of update order.
    """
    candidates = inventory.unionByName(
        updates.select(*COLUMNS), allowMissingColumns=True
    )
    precedence = named(
        updated=epoch_seconds("last_update_timestamp"), kept="outcome <=> 'kept'"
    )
    return (
        candidates.filter("vehicle_id IS NOT NULL")
        .select(
            "vehicle_id", "outcome", F.struct(*precedence, *COLUMNS).alias("record")
        )
        .groupBy("vehicle_id")
        .agg(*named(newest="max(record)", listed="bool_or(outcome <> 'inserted')"))
        .selectExpr(
            *[f"newest.{name}" for name in COLUMNS],
            "CASE WHEN newest.kept THEN 'kept' WHEN listed THEN 'updated' ELSE 'inserted' END"
            " AS outcome",
        )
    )


def merge_inventory(
    spark: SparkSession, folder: str, vehicles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into the inventory table in ``folder`` and return the merged table.

    ``vehicles`` provides the initial load if the table does not exist yet.
    """
    table = StoredTable(spark, folder)
    inventory = (
        table.read() if table.exists else vehicles.withColumn("outcome", F.lit("kept"))
    )
    table.overwrite(get_latest_records(inventory, updates))
    return table.read()


def _extract_status_events(records: DataFrame) -> DataFrame:
    """Return a status event (``vehicle_id``, ``active``, ``second``) for each valid record."""
    events = records.filter("vehicle_id IS NOT NULL AND active IS NOT NULL").select(
        "vehicle_id", "active", epoch_seconds("last_update_timestamp").alias("second")
    )
    return filter_without_pushdown(events, "second IS NOT NULL")


def status_history(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's ``active`` flag, without gaps or overlaps.

    Timestamp ties resolve to the highest ``active`` value. The current interval is open-ended.
    """
    records = vehicles.unionByName(updates)
    scanner = TimelineScanner(records, ["vehicle_id"])
    states = (
        scanner.gather(_extract_status_events(records))
        .groupBy("vehicle_id", "second")
        .agg(F.expr("max(active) AS active"))
    )
    transitions = (
        scanner.with_preceding(
            states, "second", previous=(F.max, "struct(second, active)")
        )
        .filter("active IS DISTINCT FROM previous.active")
        .drop("previous")
    )
    return scanner.with_preceding(
        transitions, "-second", until=(F.min, "second")
    ).selectExpr(
        "vehicle_id",
        "timestamp_seconds(second) AS valid_from",
        "timestamp_seconds(until) AS valid_to",
        "active",
        "until IS NULL AS is_current",
    )


def rentals_by_vehicle_status(
    facts: DataFrame, vehicles: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly rentals, vehicles and revenue by vehicle status as of pickup (inclusive).

    Status events and pickups are unioned into one timeline per vehicle and the status is
    forward-filled, which avoids joining each rental to every version of its vehicle.
    """
    records = vehicles.unionByName(updates)
    vehicle_ids = facts.select("vehicle_id").union(records.select("vehicle_id"))
    scanner = TimelineScanner(vehicle_ids, ["vehicle_id"])
    pickups = filter_valid_start(facts).selectExpr(
        "vehicle_id", "started AS second", "1 AS rentals", "amount"
    )
    events = (
        scanner.gather(
            pickups.unionByName(
                _extract_status_events(records), allowMissingColumns=True
            )
        )
        .groupBy("vehicle_id", "second")
        .agg(*named(active="max(active)", rentals="sum(rentals)", amount="sum(amount)"))
    )
    status_event = "IF(active IS NULL, NULL, struct(second, active))"
    status = """CASE coalesce(active, previous.active) = 0
        WHEN true THEN 'inactive' WHEN false THEN 'active' ELSE 'unknown'
    END"""
    return (
        scanner.with_preceding(events, "second", previous=(F.max, status_event))
        .filter("rentals > 0")
        .groupBy(*named(rental_month=month_text(utc_day("second")), status=status))
        .agg(
            *named(
                rentals="sum(rentals)",
                vehicles="count(DISTINCT vehicle_id)",
                revenue="sum(amount)",
            )
        )
    )
