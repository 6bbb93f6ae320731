"""Entry points that compute the KPI tables from a directory of Parquet input tables.

Published tables and query results are also written under ``output_dir`` and read back from there.
If ``output_dir`` is omitted, they go to scratch storage that lasts only as long as the application.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.kpis import exploratory, published, questions, rentals, summaries
from kerbline.plans.publisher import publish_table
from kerbline.sources.catalog import DEFAULT_DATABASE, register_tables
from kerbline.sources.scratch import resolve_output_folder
from kerbline.sources.tables import Tables


def _publish(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return publish_table(df, resolve_output_folder(df.sparkSession, output_dir), name)


def _run_top_n_query(
    spark: SparkSession, question: questions.TopNQuery, output_dir: str
) -> DataFrame:
    register_tables(spark, output_dir, DEFAULT_DATABASE, [question.table])
    return question.answer(spark, DEFAULT_DATABASE, f"{output_dir}/query-results")


def location_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue, volume, amount statistics and distinct vehicles per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    metrics_df = published.location_performance(tables.totals, tables.locations)
    return _publish(metrics_df, "location_performance", output_dir)


def top_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all pickup locations by descending revenue, and return them with their rank."""
    sorted_df = published.by_revenue(location_performance(spark, data_dir, output_dir))
    return published.with_revenue_rank(_publish(sorted_df, "top_locations", output_dir))


def vehicle_type_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rental hours, revenue and volume per vehicle type."""
    tables = Tables.parquet(spark, data_dir)
    type_totals = tables.totals.per_vehicle_detail(tables.vehicles, "vehicle_type")
    metrics_df = published.vehicle_type_performance(type_totals)
    return _publish(metrics_df, "vehicle_type_performance", output_dir)


def top_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish vehicle types and brands by descending rental count."""
    tables = Tables.parquet(spark, data_dir)
    type_brand_totals = tables.totals.per_vehicle_detail(
        tables.vehicles, *published.TYPE_AND_BRAND_COLUMNS
    )
    metrics_df = published.top_vehicles(type_brand_totals)
    return _publish(metrics_df, "top_vehicles", output_dir).orderBy(
        "total_rentals", ascending=False
    )


def daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish volume, revenue, amount statistics and rental hours per start date."""
    metrics_df = published.daily_metrics(Tables.parquet(spark, data_dir).totals)
    return _publish(metrics_df, "daily_metrics", output_dir)


def avg_transaction_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the global average, minimum and maximum amount, volume and revenue."""
    metrics_df = published.avg_transaction_value(Tables.parquet(spark, data_dir).totals)
    return _publish(metrics_df, "avg_transaction_value", output_dir)


def user_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish spend and rental hours per user, with profile attributes."""
    tables = Tables.parquet(spark, data_dir)
    return _publish(
        published.user_metrics(tables.totals, tables.users), "user_metrics", output_dir
    )


def top_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all users with rentals by descending spend, and return them with their rank."""
    sorted_df = published.by_revenue(user_metrics(spark, data_dir, output_dir))
    return published.with_revenue_rank(_publish(sorted_df, "top_users", output_dir))


def sql_top_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the catalog for the top location by revenue, and save the result."""
    output_dir = resolve_output_folder(spark, output_dir)
    location_performance(spark, data_dir, output_dir)
    return _run_top_n_query(spark, questions.TOP_LOCATION, output_dir)


def sql_top_vehicle_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the catalog for the top vehicle type by rental count, and save the result."""
    output_dir = resolve_output_folder(spark, output_dir)
    vehicle_type_performance(spark, data_dir, output_dir)
    return _run_top_n_query(spark, questions.TOP_VEHICLE_TYPE, output_dir)


def sql_top_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Query the catalog for the top ten users by spend, and save the result."""
    output_dir = resolve_output_folder(spark, output_dir)
    user_metrics(spark, data_dir, output_dir)
    return _run_top_n_query(spark, questions.TOP_USERS, output_dir)


def top_users_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top ten users by spend as CSV with a header for spreadsheets, and read it back."""
    output_dir = resolve_output_folder(spark, output_dir)
    user_metrics(spark, data_dir, output_dir)
    register_tables(spark, output_dir, DEFAULT_DATABASE, ["user_metrics"])
    return questions.TOP_USERS.answer(
        spark, DEFAULT_DATABASE, f"{output_dir}/csv-results", "csv"
    )


def catalogued_vehicle_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the vehicle type table, register all output tables, and read it from the catalog."""
    output_dir = resolve_output_folder(spark, output_dir)
    vehicle_type_performance(spark, data_dir, output_dir)
    register_tables(spark, output_dir)
    return spark.table(f"{DEFAULT_DATABASE}.vehicle_type_performance")


def prepare_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals with parsed timestamps, duration, start date and string location keys."""
    return rentals.prepare_rentals(Tables.parquet(spark, data_dir).facts)


def enriched_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rentals enriched with pickup location and vehicle attributes."""
    tables = Tables.parquet(spark, data_dir)
    return rentals.enriched_rentals(tables.rentals, tables.locations, tables.vehicles)


def geographic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and volume per pickup state and city."""
    tables = Tables.parquet(spark, data_dir)
    return summaries.geographic_performance(tables.facts, tables.locations)


def location_kpis_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, row count and average amount per pickup location, without labels."""
    return summaries.location_kpis_compact(Tables.parquet(spark, data_dir).facts)


def user_kpis_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, row count and average rental hours per user, without profile attributes."""
    return summaries.user_kpis_compact(Tables.parquet(spark, data_dir).facts)


def location_performance_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact decimal revenue metrics and the utilization rate per pickup location."""
    return summaries.location_performance_typed(Tables.parquet(spark, data_dir).facts)


def user_metrics_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact decimal spend per user."""
    return summaries.user_metrics_typed(Tables.parquet(spark, data_dir).facts)


def revenue_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.revenue_per_location(tables.totals, tables.locations)


def transactions_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.transactions_per_location(tables.totals, tables.locations)


def amounts_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, maximum and minimum transaction amount per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.amounts_per_location(tables.totals, tables.locations)


def unique_vehicles_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vehicle count per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.unique_vehicles_per_location(tables.totals, tables.locations)


def duration_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and rental hours per pickup location."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.duration_revenue_by_location(tables.totals, tables.locations)


def location_kpi_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exploratory per-location KPIs as one wide table."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.location_kpi_wide(tables.totals, tables.locations)


def duration_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental count and average and total rental hours per vehicle type."""
    tables = Tables.parquet(spark, data_dir)
    return exploratory.duration_by_vehicle_type(tables.totals, tables.vehicles)


def transactions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count per start date."""
    return exploratory.transactions_per_day(Tables.parquet(spark, data_dir).totals)


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per start date."""
    return exploratory.revenue_per_day(Tables.parquet(spark, data_dir).totals)


def daily_transactions_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and revenue per start date."""
    return exploratory.daily_transactions_revenue(
        Tables.parquet(spark, data_dir).totals
    )


def daily_kpi_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily transaction count and revenue with the global maximum and minimum amount."""
    return exploratory.daily_kpi_wide(Tables.parquet(spark, data_dir).totals)


def global_amount_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global maximum and minimum transaction amount."""
    return exploratory.global_amount_extremes(Tables.parquet(spark, data_dir).totals)


def user_spend_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and average rental duration in seconds per user."""
    return exploratory.user_spend_duration(Tables.parquet(spark, data_dir).totals)


def user_spending_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum transaction amount per user."""
    return exploratory.user_spending_extremes(Tables.parquet(spark, data_dir).totals)
