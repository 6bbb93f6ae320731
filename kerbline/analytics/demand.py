"""Location demand analytics: hourly profiles, daily fleet balance and nearby demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.dimensions import location_positions
from kerbline.functions import as_text, named, utc_day
from kerbline.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from kerbline.operators.skew import skew_join
from kerbline.operators.spatial import find_nearest_neighbors, sum_within_radius
from kerbline.sources.scratch import materialize


def _count_events(facts: DataFrame, **time_buckets: Column | str) -> DataFrame:
    """Count pickups and returns by location and ``time_buckets`` derived from ``second``.

    Pickups and returns are counted independently: each needs only its own location and time.
    """
    events = facts.selectExpr(
        "stack(2, pickup_location, started, true, dropoff_location, ended, false)"
        " AS (location_id, second, is_pickup)"
    )
    return (
        events.filter("location_id IS NOT NULL AND second IS NOT NULL")
        .groupBy("location_id", *named(**time_buckets))
        .agg(*named(pickups="count_if(is_pickup)", returns="count_if(NOT is_pickup)"))
    )


def hourly_demand_profile(facts: DataFrame) -> DataFrame:
    """Count pickups and returns by location, weekday (1 = Monday) and UTC hour, for staffing."""
    hourly_counts = _count_events(
        facts,
        weekday=F.weekday(utc_day("second")) + 1,
        hour_of_day=f"int(pmod(second, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})",
    )
    total_pickups = F.sum("pickups").over(Window.partitionBy("location_id"))
    return hourly_counts.withColumn(
        "pickup_share", F.try_divide("pickups", total_pickups)
    )


def location_fleet_balance(facts: DataFrame) -> DataFrame:
    """Compute daily and cumulative net vehicle flow (returns minus pickups) per location."""
    cumulative_window = Window.partitionBy("location_id").orderBy("calendar_date")
    return (
        _count_events(facts, calendar_date=utc_day("second"))
        .withColumn("net_flow", F.expr("returns - pickups"))
        .withColumn("balance", F.sum("net_flow").over(cumulative_window))
    )


def nearby_location_demand(
    facts: DataFrame, locations: DataFrame, radius_km: float = 10
) -> DataFrame:
    """Return each location's pickups, neighbour pickups within ``radius_km`` and nearest neighbour.

    Locations with identical coordinates, such as a default for unknown addresses, are treated as
    a single point in the spatial search.
    """
    pickups = facts.groupBy("pickup_location").agg(F.expr("count(*) AS pickups"))
    pickups = pickups.select(as_text("pickup_location", "location_id"), "pickups")
    sites = materialize(
        location_positions(locations)
        .join(pickups, "location_id", "left")
        .selectExpr("location_id AS id", "position", "coalesce(pickups, 0) AS pickups")
    )
    points = sites.groupBy("position").agg(
        *named(id="min(id)", area_sites="count(*)", area_pickups="sum(pickups)")
    )
    area_totals = sum_within_radius(
        points, points, radius_km, ["area_sites", "area_pickups"]
    )
    # The first site by id at a point is the nearest neighbour of every other site there. Its own
    # nearest neighbour is the second site at that point, or else the first site at another point.
    rank_at_point = F.row_number().over(Window.partitionBy("position").orderBy("id"))
    candidates = sites.withColumn("place", rank_at_point).filter("place <= 2")
    neighbour_stats = (
        points.select("id", "position")
        .join(area_totals, "id")
        .join(find_nearest_neighbors(points, candidates), "id", "left")
        .withColumnRenamed("id", "first_id")
    )
    return skew_join(sites, neighbour_stats, ["position"]).selectExpr(
        "id AS location_id",
        "pickups",
        "area_sites - 1 AS neighbours",
        "area_pickups - pickups AS neighbour_pickups",
        "IF(id = first_id, nearest_id, first_id) AS nearest_location_id",
        "IF(id = first_id, nearest_km, 0) AS nearest_km",
    )
