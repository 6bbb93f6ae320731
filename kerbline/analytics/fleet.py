"""Fleet analytics: utilization, idle time, peak usage, double bookings and expired licences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.dimensions import with_vehicle_details
from kerbline.facts import filter_positive_duration
from kerbline.functions import named, strict_date
from kerbline.functions.times import SECONDS_PER_HOUR
from kerbline.operators.intervals import (
    compute_covered_time,
    find_overlapping_pairs,
    peak_overlap,
)
from kerbline.operators.ordered import TimelineScanner, exact_percentiles
from kerbline.operators.skew import skew_join, materialize_if_large
from kerbline.operators.stacking import union_all

# Replaces a null location when ordering trips; sorts after every signed 32-bit integer.
NO_LOCATION_SENTINEL = 2**31


def vehicle_utilization(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the share of fleet time spent on hire, per vehicle type.

    Fleet size counts every inventory row, rented or not. Overlapping rentals of a vehicle count
    once. The period spans all rentals with a vehicle id, including ids missing from the inventory.
    """
    rentals = facts.filter("vehicle_id IS NOT NULL")
    rented_time = materialize_if_large(
        compute_covered_time(
            filter_positive_duration(rentals), TimelineScanner(rentals, ["vehicle_id"])
        )
    )
    period_seconds = rented_time.selectExpr("max(last_end) - min(first_start)").scalar()
    return (
        vehicles.groupBy("vehicle_id", "vehicle_type")
        .agg(F.expr("count(*) AS listings"))
        .join(rented_time, "vehicle_id", "left")
        .groupBy("vehicle_type")
        .agg(
            *named(
                fleet_size="sum(listings)",
                covered="coalesce(sum(listings * covered), 0)",
            )
        )
        .select(
            "vehicle_type",
            "fleet_size",
            *named(
                rented_hours=f"covered / {SECONDS_PER_HOUR}",
                utilization_rate=F.expr("covered / fleet_size") / period_seconds,
            ),
        )
    )


def vehicle_turnaround(facts: DataFrame) -> DataFrame:
    """Compute distinct trips, idle hours between trips and unrecorded relocations per vehicle.

    Idle time is measured from the latest end time of all preceding trips. A relocation is a trip
    whose pickup location differs from the previous trip's drop-off location.
    """
    rentals = facts.filter("vehicle_id IS NOT NULL")
    scanner = TimelineScanner(rentals, ["vehicle_id"])
    trips = filter_positive_duration(rentals).selectExpr(
        "vehicle_id",
        "started",
        "ended",
        f"coalesce(pickup_location, {NO_LOCATION_SENTINEL}) AS pickup",
        f"coalesce(dropoff_location, {NO_LOCATION_SENTINEL}) AS dropoff",
    )
    sort_keys = ("started", "ended", "pickup", "dropoff")
    trips_with_previous = scanner.with_preceding(
        scanner.gather(trips).distinct(),
        *sort_keys,
        reach=(F.max, "ended"),
        previous=(F.max, F.struct(*sort_keys)),
    )
    idle_hours = f"(greatest(started, reach) - reach) / {SECONDS_PER_HOUR}"
    is_relocation = f"pickup <> previous.dropoff AND greatest(pickup, previous.dropoff) < {NO_LOCATION_SENTINEL}"
    return trips_with_previous.groupBy("vehicle_id").agg(
        *named(
            trips="count(*)",
            avg_idle_hours=f"avg({idle_hours})",
            max_idle_hours=f"max({idle_hours})",
            relocations=f"count_if({is_relocation})",
        )
    )


def double_bookings(facts: DataFrame) -> DataFrame:
    """Find pairs of rental ids that overlap on the same vehicle, with their longest overlap."""
    rentals = facts.filter("rental_id IS NOT NULL AND vehicle_id IS NOT NULL")
    pairs = find_overlapping_pairs(
        filter_positive_duration(rentals),
        TimelineScanner(rentals, ["vehicle_id"]),
        "rental_id",
    )
    return pairs.toDF(
        "vehicle_id", "first_rental_id", "second_rental_id", "overlap_seconds"
    )


def peak_concurrent_rentals(facts: DataFrame) -> DataFrame:
    """Return peak concurrent rentals and when the peak first occurred, per location and overall."""
    scoped_rentals = filter_positive_duration(facts).selectExpr(
        "stack(2, 'location', pickup_location, 'all', NULL) AS (scope, pickup_location)",
        "started",
        "ended",
    )
    scoped_rentals = scoped_rentals.filter(
        "scope = 'all' OR pickup_location IS NOT NULL"
    )
    return peak_overlap(scoped_rentals, ["scope", "pickup_location"]).selectExpr(
        "scope",
        "pickup_location",
        "peak AS peak_rentals",
        "timestamp_seconds(peak_at) AS peak_time",
    )


def duration_percentiles(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 rental durations in hours per vehicle type."""
    percentiles = (50, 90, 99)
    rentals = filter_positive_duration(
        with_vehicle_details(facts, vehicles, "vehicle_type")
    )
    return exact_percentiles(
        rentals, ["vehicle_type"], "seconds", percentiles
    ).selectExpr(
        "vehicle_type",
        "count AS rentals",
        *[f"p{pct} / {SECONDS_PER_HOUR} AS p{pct}_hours" for pct in percentiles],
    )


def dormant_assets(
    facts: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    users: DataFrame,
    idle_days: int = 90,
) -> DataFrame:
    """Find vehicles, users and locations with no rental in the last ``idle_days`` of the data.

    Assets with no rental history, which appear in no KPI table, are included with null dates.
    """
    assets = union_all(
        table.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS asset_id")
        for kind, table in {
            "vehicle": vehicles,
            "user": users,
            "location": locations,
        }.items()
    )
    unpivot_sql = "stack(3, 'vehicle', vehicle_id, 'user', user_id, 'location', string(pickup_location))"
    last_used = materialize_if_large(
        facts.selectExpr(f"{unpivot_sql} AS (kind, asset_id)", "day")
        .groupBy("kind", "asset_id")
        .agg(F.expr("max(day) AS last_rental_date"))
    )
    as_of_date = last_used.selectExpr("max(last_rental_date)").scalar()
    return (
        assets.filter("asset_id IS NOT NULL")
        .distinct()
        .join(last_used, ["kind", "asset_id"], "left")
        .withColumn("idle_days", F.datediff(as_of_date, "last_rental_date"))
        .filter(f"coalesce(idle_days >= {idle_days}, true)")
    )


def licence_compliance(
    facts: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find rentals that started after the driver's or the vehicle's licence had expired.

    Uses the latest expiry date if there are several. A licence with no parseable expiry date is
    treated as not expired.
    """
    driver_expiries = users.groupBy("user_id").agg(
        F.expr("max(driver_license_expiry) AS driver_expiry")
    )
    vehicle_expiries = vehicles.groupBy("vehicle_id").agg(
        F.max(strict_date("expiration_date")).alias("vehicle_expiry")
    )
    rentals = skew_join(facts, materialize_if_large(driver_expiries), ["user_id"])
    rentals = skew_join(
        rentals, materialize_if_large(vehicle_expiries), ["vehicle_id"], like=facts
    )
    return rentals.selectExpr(
        "rental_id",
        "user_id",
        "vehicle_id",
        "day AS rental_date",
        "driver_expiry",
        "vehicle_expiry",
        "coalesce(day > driver_expiry, false) AS driver_expired",
        "coalesce(day > vehicle_expiry, false) AS vehicle_expired",
    ).filter("driver_expired OR vehicle_expired")
