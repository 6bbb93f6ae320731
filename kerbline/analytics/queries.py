"""Entry points that run each analysis on a directory of Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import customers, demand, estimates, fleet, network, revenue
from kerbline.sources.tables import Tables


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, volume and distinct customers to location, city, state and company level."""
    tables = Tables.parquet(spark, data_dir)
    return revenue.revenue_rollup(tables.facts, tables.locations)


def location_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per location with rolling 7-day, 28-day and year-to-date totals."""
    return revenue.location_revenue_trend(Tables.parquet(spark, data_dir).facts)


def vehicle_type_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per vehicle type, with its share and MoM and YoY ratios."""
    tables = Tables.parquet(spark, data_dir)
    return revenue.vehicle_type_monthly_growth(tables.facts, tables.vehicles)


def daily_prorated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate hours and revenue across the days each rental covers."""
    return revenue.daily_prorated_revenue(Tables.parquet(spark, data_dir).facts)


def top_vehicles_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vehicles by revenue at each pickup location."""
    return revenue.top_vehicles_per_location(Tables.parquet(spark, data_dir).facts)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far from the median for the same vehicle type and number of rental days."""
    tables = Tables.parquet(spark, data_dir)
    return revenue.price_outliers(tables.facts, tables.vehicles)


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fleet time spent on hire, per vehicle type."""
    tables = Tables.parquet(spark, data_dir)
    return fleet.vehicle_utilization(tables.facts, tables.vehicles)


def vehicle_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute idle time between rentals and count unrecorded relocations per vehicle."""
    return fleet.vehicle_turnaround(Tables.parquet(spark, data_dir).facts)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping rentals of the same vehicle."""
    return fleet.double_bookings(Tables.parquet(spark, data_dir).facts)


def peak_concurrent_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent rentals per pickup location and company-wide."""
    return fleet.peak_concurrent_rentals(Tables.parquet(spark, data_dir).facts)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 rental durations per vehicle type."""
    tables = Tables.parquet(spark, data_dir)
    return fleet.duration_percentiles(tables.facts, tables.vehicles)


def dormant_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles, locations and users with no rental in the last 90 days of the data."""
    tables = Tables.parquet(spark, data_dir)
    return fleet.dormant_assets(
        tables.facts, tables.vehicles, tables.locations, tables.users
    )


def licence_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that started after the driver's or the vehicle's licence had expired."""
    tables = Tables.parquet(spark, data_dir)
    return fleet.licence_compliance(tables.facts, tables.users, tables.vehicles)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and returns by location, weekday and hour."""
    return demand.hourly_demand_profile(Tables.parquet(spark, data_dir).facts)


def location_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative net vehicle flow per location."""
    return demand.location_fleet_balance(Tables.parquet(spark, data_dir).facts)


def nearby_location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's demand with that of other locations within 10 km."""
    tables = Tables.parquet(spark, data_dir)
    return demand.nearby_location_demand(tables.facts, tables.locations)


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, distance and reverse flow for each pickup and drop-off pair."""
    tables = Tables.parquet(spark, data_dir)
    return network.route_flows(tables.facts, tables.locations)


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's PageRank score in the graph of one-way rentals."""
    return network.location_flow_rank(Tables.parquet(spark, data_dir).facts)


def location_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into service areas that mostly exchange vehicles internally."""
    return network.location_service_areas(Tables.parquet(spark, data_dir).facts)


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short-distance transfers from locations with a surplus to those with a deficit."""
    tables = Tables.parquet(spark, data_dir)
    return network.fleet_rebalancing_plan(tables.facts, tables.locations)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by monthly sign-up cohort and months since sign-up."""
    tables = Tables.parquet(spark, data_dir)
    return customers.user_cohort_retention(tables.facts, tables.users)


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and monetary value."""
    return customers.user_rfm_scores(Tables.parquet(spark, data_dir).facts)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top N percent of paying users, for N from 1 to 100."""
    return customers.revenue_concentration(Tables.parquet(spark, data_dir).facts)


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to customers by shared emails, phones and licences."""
    tables = Tables.parquet(spark, data_dir)
    return customers.linked_user_accounts(tables.users, tables.facts)


def approx_location_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and users per pickup location."""
    return estimates.approx_location_uniques(Tables.parquet(spark, data_dir).facts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per pickup location."""
    return estimates.approx_amount_quantiles(Tables.parquet(spark, data_dir).facts)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day with rentals."""
    return estimates.approx_rolling_active_users(Tables.parquet(spark, data_dir).facts)


def approx_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with a large share of all rentals (heavy hitters), with estimated counts."""
    return estimates.approx_frequent_users(Tables.parquet(spark, data_dir).facts)
