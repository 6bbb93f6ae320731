"""Entry points that train and apply each model on a directory of Parquet input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import (
    anomalies,
    audits,
    customers,
    demand,
    recommendations,
    rentals,
)
from kerbline.sources.tables import Tables


def rental_price_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Train a price model and predict amounts for rentals that start on or after ``as_of``."""
    tables = Tables.parquet(spark, data_dir)
    return rentals.rental_price_model(tables.facts, tables.vehicles, as_of)


def rental_duration_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict durations from pickup-time features for rentals that start on or after ``as_of``."""
    tables = Tables.parquet(spark, data_dir)
    return rentals.rental_duration_model(tables.facts, tables.vehicles, as_of)


def location_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast four weeks of daily pickups per location, alongside the actual counts."""
    return demand.location_demand_forecast(Tables.parquet(spark, data_dir).facts, as_of)


def user_churn_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 10, 1)
) -> DataFrame:
    """Estimate each customer's probability of not renting within 90 days of ``as_of``."""
    return customers.user_churn_model(Tables.parquet(spark, data_dir).facts, as_of)


def user_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by rental count, average amount and average duration."""
    return customers.user_spending_segments(Tables.parquet(spark, data_dir).facts)


def vehicle_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend five (vehicle type, brand) pairs each customer had not rented before ``as_of``."""
    tables = Tables.parquet(spark, data_dir)
    return recommendations.vehicle_recommendations(tables.facts, tables.vehicles, as_of)


def suspicious_rental_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rental for anomalies in price, duration, route and account history."""
    tables = Tables.parquet(spark, data_dir)
    return anomalies.suspicious_rental_scores(
        tables.facts, tables.users, tables.vehicles
    )


def audit_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each audit's finding from closed audits, to prioritize likely faults for review."""
    tables = Tables.parquet(spark, data_dir)
    return audits.audit_triage(
        tables.rental_audits, tables.rentals, tables.users, tables.vehicles
    )
