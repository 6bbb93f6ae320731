"""Rental-level base tables for downstream analysis."""

from pyspark.sql import DataFrame

from kerbline.functions import as_text
from kerbline.operators.skew import skew_join
from kerbline.session import estimate_size_bytes


def prepare_rentals(facts: DataFrame) -> DataFrame:
    """Return all rentals with typed timestamps, duration, start date and string location keys."""
    return facts.selectExpr(
        "rental_id",
        "user_id",
        "vehicle_id",
        "timestamp_seconds(started) AS rental_start_time",
        "timestamp_seconds(ended) AS rental_end_time",
        "CAST(pickup_location AS STRING) AS pickup_location",
        "CAST(dropoff_location AS STRING) AS dropoff_location",
        "total_amount",
        "seconds AS rental_duration_seconds",
        "hours AS rental_duration_hours",
        "CAST(day AS STRING) AS rental_date",
    )


def with_pickup_location(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join rentals to locations on the pickup location. Duplicate location IDs fan out."""
    joined_df = skew_join(
        rentals.select("*", as_text("pickup_location", "_location")),
        locations.selectExpr("*", "location_id AS _location"),
        ["_location"],
    )
    return joined_df.drop("_location")


def with_vehicle(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Left join rentals to vehicles on ``vehicle_id``. Duplicate vehicle IDs fan out."""
    vehicle_cols = [name for name in vehicles.columns if name != "vehicle_id"]
    return skew_join(rentals, vehicles, ["vehicle_id"]).select(
        *rentals.columns, *vehicle_cols
    )


def enriched_rentals(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Enrich rentals with all pickup location and vehicle columns, leaving values unchanged.

    The larger dimension is joined first so that its shuffle excludes the smaller one's columns.
    """
    if estimate_size_bytes(locations) > estimate_size_bytes(vehicles):
        return with_vehicle(with_pickup_location(rentals, locations), vehicles)
    output_cols = [
        *rentals.columns,
        *locations.columns,
        *vehicles.drop("vehicle_id").columns,
    ]
    return with_pickup_location(with_vehicle(rentals, vehicles), locations).select(
        *output_cols
    )
