"""Exploratory KPI tables: narrow single-purpose aggregates and wide tables that combine them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.dimensions import with_location_labels
from kerbline.facts import filter_without_pushdown
from kerbline.functions import as_text, named
from kerbline.kpis.totals import MEAN_AMOUNT, MEAN_HOURS, Totals

LOCATION_MEASURES = {
    "total_revenue": "revenue",
    "total_transactions": "transactions",
    "avg_transaction": MEAN_AMOUNT,
    "max_transaction": "max_amount",
    "min_transaction": "min_amount",
    "unique_vehicles": "vehicles",
    "total_revenue_by_location": "revenue",
    "total_rental_duration_by_location": "hours",
}


def _aggregate_by_location(
    totals: Totals, locations: DataFrame, *measures: str
) -> DataFrame:
    totals_df = (
        totals.per_location()
        if "unique_vehicles" in measures
        else totals.per("pickup_location")
    )
    measure_cols = named(**{name: LOCATION_MEASURES[name] for name in measures})
    return with_location_labels(
        totals_df.select("pickup_location", *measure_cols), locations, "location_name"
    )


def revenue_per_location(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return total revenue per pickup location."""
    return _aggregate_by_location(totals, locations, "total_revenue")


def transactions_per_location(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return the transaction count per pickup location."""
    return _aggregate_by_location(totals, locations, "total_transactions")


def amounts_per_location(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return the average, maximum and minimum transaction amount per pickup location."""
    return _aggregate_by_location(
        totals, locations, "avg_transaction", "max_transaction", "min_transaction"
    )


def unique_vehicles_per_location(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return the exact distinct vehicle count per pickup location."""
    return _aggregate_by_location(totals, locations, "unique_vehicles")


def duration_revenue_by_location(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return total revenue and rental hours per pickup location."""
    return _aggregate_by_location(
        totals,
        locations,
        "total_revenue_by_location",
        "total_rental_duration_by_location",
    )


def location_kpi_wide(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return all per-location KPIs as one wide table, computed from a single aggregation.

    The result matches joining the narrow tables on location and name, so a location with a null
    name has only its revenue populated. The published location table has all of its measures.
    """
    location_names = locations.select("location_id", "location_name").distinct()
    masked_measures = {
        measure: F.expr(f"IF(location_name IS NULL, NULL, {measure})")
        for measure in LOCATION_MEASURES
        if measure != "total_revenue"
    }
    return _aggregate_by_location(
        totals, location_names, *LOCATION_MEASURES
    ).withColumns(masked_measures)


def duration_by_vehicle_type(totals: Totals, vehicles: DataFrame) -> DataFrame:
    """Return the rental count (including null IDs) and average and total hours per vehicle type."""
    return totals.per_vehicle_detail(vehicles, "vehicle_type").selectExpr(
        "vehicle_type",
        "rentals AS total_rentals_by_vehicle",
        f"{MEAN_HOURS} AS avg_rental_duration_by_vehicle",
        "hours AS total_rental_duration_by_vehicle",
    )


def daily_transactions_revenue(totals: Totals) -> DataFrame:
    """Return the transaction count and revenue per start date, including the null date."""
    measure_cols = named(total_transactions="transactions", total_revenue="revenue")
    return totals.per("day").select(as_text("day", "rental_date"), *measure_cols)


def transactions_per_day(totals: Totals) -> DataFrame:
    """Return the transaction count per start date."""
    return daily_transactions_revenue(totals).drop("total_revenue")


def revenue_per_day(totals: Totals) -> DataFrame:
    """Return total revenue per start date."""
    return daily_transactions_revenue(totals).drop("total_transactions")


def global_amount_extremes(totals: Totals) -> DataFrame:
    """Return a single row with the global maximum and minimum transaction amount."""
    min_max_cols = named(
        max_transaction_amount="max_amount", min_transaction_amount="min_amount"
    )
    return totals.per().select(*min_max_cols)


def with_amount_extremes(df: DataFrame, totals: Totals) -> DataFrame:
    """Add the global max and min amount to each row via a scalar subquery over amounts only."""
    min_max_subquery = global_amount_extremes(totals).select(F.struct("*")).scalar()
    return df.withColumn("extremes", min_max_subquery).select(*df.columns, "extremes.*")


def daily_kpi_wide(totals: Totals) -> DataFrame:
    """Return KPIs per non-null start date, with the global maximum and minimum amount.

    The maximum and minimum include rentals with a null start time.
    """
    daily_df = filter_without_pushdown(
        daily_transactions_revenue(totals), "rental_date IS NOT NULL"
    )
    return with_amount_extremes(daily_df, totals)


def user_spend_duration(totals: Totals) -> DataFrame:
    """Return total spend and average rental duration in seconds per user."""
    avg_seconds_expr = "try_divide(seconds, durations)"
    measure_cols = named(
        total_amount_spent="revenue", avg_rental_duration=avg_seconds_expr
    )
    return totals.per("user_id").select("user_id", *measure_cols)


def user_spending_extremes(totals: Totals) -> DataFrame:
    """Return the maximum and minimum transaction amount per user."""
    min_max_cols = named(max_spending="max_amount", min_spending="min_amount")
    return totals.per("user_id").select("user_id", *min_max_cols)


def daily_and_user_tables(totals: Totals) -> dict[str, DataFrame]:
    """Return the daily and user tables by name; their row counts show date and user coverage."""
    builders = (
        daily_transactions_revenue,
        daily_kpi_wide,
        user_spend_duration,
        user_spending_extremes,
    )
    return {builder.__name__: builder(totals) for builder in builders}
