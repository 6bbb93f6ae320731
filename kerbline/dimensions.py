"""Shared views of the location, vehicle and user dimension tables.

None of these tables has a guaranteed unique key. The published KPIs count a rental once per
matching dimension row; analyses that must avoid join fan-out use the deduplicated views here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import as_text
from kerbline.operators.skew import label, skew_join, materialize_if_large

USER_PROFILE_COLUMNS = ("first_name", "last_name", "email", "is_active")


def user_profiles(users: DataFrame) -> DataFrame:
    """Select the publishable user columns, excluding phone number and licence details."""
    return users.select("user_id", *USER_PROFILE_COLUMNS)


def with_location_labels(
    totals: DataFrame, locations: DataFrame, *label_cols: str
) -> DataFrame:
    """Join ``label_cols`` onto per-location totals, after ``pickup_location`` (cast to string)."""
    measures = [name for name in totals.columns if name != "pickup_location"]
    lookup = locations.selectExpr("location_id AS pickup_location", *label_cols)
    labelled = label(
        totals.select(as_text("pickup_location"), *measures), lookup, "pickup_location"
    )
    return labelled.select("pickup_location", *label_cols, *measures)


def with_location_join_key(locations: DataFrame, key_col: str) -> DataFrame:
    """Replace ``location_id`` with ``key_col``, the integer join key used by rentals.

    Ids that do not round-trip through an integer, such as ``007``, match no rental and are
    dropped. Casting the dimension side lets the join to rentals use integer keys.
    """
    return (
        locations.withColumn(key_col, F.expr("try_cast(location_id AS INT)"))
        .filter(f"CAST({key_col} AS STRING) = location_id")
        .drop("location_id")
    )


def location_positions(locations: DataFrame) -> DataFrame:
    """Return one ``position`` per ``location_id``: the minimum valid (latitude, longitude) pair."""
    position = "struct(double(latitude) AS latitude, double(longitude) AS longitude)"
    return (
        locations.filter(
            "location_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        )
        .groupBy("location_id")
        .agg(F.expr(f"min({position}) AS position"))
    )


def with_vehicle_details(
    df: DataFrame, vehicles: DataFrame, *columns: str
) -> DataFrame:
    """Join vehicle columns without fan-out, resolving conflicts to each column's minimum value."""
    deduped = vehicles.groupBy("vehicle_id").agg(
        *[F.min(name).alias(name) for name in columns]
    )
    return skew_join(df, materialize_if_large(deduped), ["vehicle_id"])
