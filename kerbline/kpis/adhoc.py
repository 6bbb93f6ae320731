"""Small ad hoc queries over a folder of Parquet input tables, built from the KPI functions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import dimensions
from kerbline.functions import named
from kerbline.kpis import exploratory, published, rentals
from kerbline.kpis.queries import prepare_rentals
from kerbline.kpis.totals import PER_DAY, PER_USER, SharedTotals
from kerbline.operators.stacking import count_table_rows
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import Tables


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user profiles, excluding phone numbers and licence details."""
    return dimensions.user_profiles(Tables.parquet(spark, data_dir).users)


def rental_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's start and end timestamps, null where unparseable."""
    prepared = prepare_rentals(spark, data_dir)
    return prepared.select("rental_id", "rental_start_time", "rental_end_time")


def rental_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's duration in seconds."""
    return prepare_rentals(spark, data_dir).select(
        "rental_id", "rental_duration_seconds"
    )


def rental_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's duration in fractional hours."""
    return prepare_rentals(spark, data_dir).select("rental_id", "rental_duration_hours")


def rental_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's pickup and drop-off keys, cast to string to match location ids."""
    prepared = prepare_rentals(spark, data_dir)
    return prepared.select("rental_id", "pickup_location", "dropoff_location")


def rental_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's reporting date."""
    return prepare_rentals(spark, data_dir).select("rental_id", "rental_date")


def rental_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rental with its vehicle's brand and type."""
    tables = Tables.parquet(spark, data_dir)
    enriched = rentals.with_vehicle(tables.rentals, tables.vehicles)
    return enriched.select("rental_id", "vehicle_id", "brand", "vehicle_type")


def rental_pickup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rental with its pickup location name; ``location_id`` is null if unmatched."""
    tables = Tables.parquet(spark, data_dir)
    enriched = rentals.with_pickup_location(tables.rentals, tables.locations)
    return enriched.select(
        "rental_id", "pickup_location", "location_id", "location_name"
    )


def location_revenue_and_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join revenue to transaction counts by location and name; a null name gets a null count."""
    tables = Tables.parquet(spark, data_dir)
    location_names = tables.locations.select("location_id", "location_name").distinct()
    return exploratory.revenue_per_location(tables.totals, location_names).join(
        exploratory.transactions_per_location(tables.totals, location_names),
        ["pickup_location", "location_name"],
        "left",
    )


def dated_volume_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join daily transaction counts to daily revenue, which drops the null date."""
    totals = Tables.parquet(spark, data_dir).totals
    daily_counts = exploratory.transactions_per_day(totals)
    return daily_counts.join(exploratory.revenue_per_day(totals), "rental_date")


def daily_revenue_with_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with the all-time maximum and minimum amounts."""
    totals = Tables.parquet(spark, data_dir).totals
    return exploratory.with_amount_extremes(exploratory.revenue_per_day(totals), totals)


def amounts_per_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, maximum and minimum amount per drop-off location."""
    measures = named(
        total_revenue="sum(amount)",
        avg_amount="avg(amount)",
        max_amount="max(amount)",
        min_amount="min(amount)",
    )
    return (
        Tables.parquet(spark, data_dir).facts.groupBy("dropoff_location").agg(*measures)
    )


def returns_per_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null rental ids and total rows per drop-off location."""
    measures = named(total_transactions="count(rental_id)", row_count="count(*)")
    return (
        Tables.parquet(spark, data_dir)
        .rentals.groupBy("dropoff_location")
        .agg(*measures)
    )


def vehicles_per_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct vehicle count per drop-off location."""
    measures = named(unique_vehicles="count(DISTINCT vehicle_id)")
    return (
        Tables.parquet(spark, data_dir)
        .rentals.groupBy("dropoff_location")
        .agg(*measures)
    )


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions and revenue per pickup and drop-off pair, including null locations."""
    routes = Tables.parquet(spark, data_dir).facts.groupBy(
        "pickup_location", "dropoff_location"
    )
    return routes.agg(
        *named(total_transactions="count(rental_id)", total_revenue="sum(amount)")
    )


def overall_rental_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total, mean, maximum and minimum rental duration in hours."""
    measures = named(
        total_hours="sum(hours)",
        avg_hours="avg(hours)",
        max_hours="max(hours)",
        min_hours="min(hours)",
    )
    return Tables.parquet(spark, data_dir).facts.agg(*measures)


def exploratory_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the daily and per-user exploratory tables."""
    totals = SharedTotals(
        Tables.parquet(spark, data_dir).facts, [PER_USER, PER_DAY], materialize
    )
    return count_table_rows(exploratory.daily_and_user_tables(totals))


def days_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days sorted by revenue in descending order."""
    daily_revenue = exploratory.revenue_per_day(Tables.parquet(spark, data_dir).totals)
    return daily_revenue.orderBy(
        F.round("total_revenue", 2).desc(), F.asc_nulls_last("rental_date")
    )


def leading_locations(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` rows of the location performance table by revenue."""
    tables = Tables.parquet(spark, data_dir)
    tie_breakers = map(
        F.asc_nulls_last, ("pickup_location", "location_name", "city", "state")
    )
    return (
        published.location_performance(tables.totals, tables.locations)
        .orderBy(F.round("total_revenue", 2).desc(), *tie_breakers)
        .limit(limit)
    )
