"""The eight published KPI tables.

No filtering or rounding is applied: duplicate rows, inactive users and vehicles, negative amounts
and negative durations are all included. A transaction is a row with a non-null rental ID. Rentals
with a null or unmatched join key are kept with null dimension attributes, and a key that appears
twice in a dimension table produces two rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.dimensions import (
    USER_PROFILE_COLUMNS,
    user_profiles,
    with_location_labels,
)
from kerbline.functions import as_text, named
from kerbline.kpis.totals import MEAN_AMOUNT, MEAN_HOURS, Totals
from kerbline.operators.ordered import with_descending_rank
from kerbline.operators.skew import label

TYPE_AND_BRAND_COLUMNS = ("vehicle_type", "brand")
AMOUNT_STATISTICS = {
    "avg_transaction_amount": MEAN_AMOUNT,
    "max_transaction_amount": "max_amount",
    "min_transaction_amount": "min_amount",
}


def location_performance(totals: Totals, locations: DataFrame) -> DataFrame:
    """Return revenue, volume, amount statistics and distinct vehicles per pickup location."""
    measure_cols = named(
        total_revenue="revenue",
        total_transactions="transactions",
        **AMOUNT_STATISTICS,
        unique_vehicles="vehicles",
    )
    metrics_df = totals.per_location().select("pickup_location", *measure_cols)
    return with_location_labels(metrics_df, locations, "location_name", "city", "state")


def vehicle_type_performance(per_type: DataFrame, *extra: Column) -> DataFrame:
    """Select rental hours, revenue, volume and any ``extra`` columns from vehicle type totals."""
    measure_cols = named(
        avg_rental_duration=MEAN_HOURS,
        max_rental_duration="max_hours",
        min_rental_duration="min_hours",
        total_revenue="revenue",
        total_rentals="transactions",
        avg_revenue_per_rental=MEAN_AMOUNT,
    )
    return per_type.select("vehicle_type", *measure_cols, *extra)


def top_vehicles(per_offer: DataFrame) -> DataFrame:
    """Return rental count and revenue per vehicle type and brand, sorted by count descending."""
    measure_cols = named(total_rentals="transactions", total_revenue="revenue")
    sort_cols = (
        F.desc("total_rentals"),
        *map(F.asc_nulls_last, TYPE_AND_BRAND_COLUMNS),
    )
    return per_offer.select(*TYPE_AND_BRAND_COLUMNS, *measure_cols).orderBy(*sort_cols)


def compute_daily_metrics(totals: Totals) -> DataFrame:
    """Return unsorted volume, amount and duration metrics per start date. Supports streaming.

    Each rental is attributed entirely to its start date. Rentals with a null start time are
    grouped under a null date.
    """
    measure_cols = named(
        total_transactions="transactions",
        total_revenue="revenue",
        **AMOUNT_STATISTICS,
        total_rental_hours="hours",
    )
    return totals.per("day").select(as_text("day", "rental_date"), *measure_cols)


def daily_metrics(totals: Totals) -> DataFrame:
    """Return the daily metrics sorted by date ascending, nulls first."""
    return compute_daily_metrics(totals).orderBy("rental_date")


def avg_transaction_value(totals: Totals) -> DataFrame:
    """Return a single row with the global average, min and max amount, volume and revenue."""
    return totals.per().select(
        *named(
            avg_transaction_value=MEAN_AMOUNT,
            min_transaction_value="min_amount",
            max_transaction_value="max_amount",
            total_transactions="coalesce(transactions, 0)",
            total_revenue="revenue",
        )
    )


def user_metrics(totals: Totals, users: DataFrame) -> DataFrame:
    """Return spend, rental hours and profile attributes for each user with at least one rental."""
    measures = {
        "total_transactions": "transactions",
        "total_revenue": "revenue",
        "avg_spending": MEAN_AMOUNT,
        "max_spending": "max_amount",
        "min_spending": "min_amount",
        "total_rental_hours": "hours",
        "avg_rental_hours": MEAN_HOURS,
    }
    metrics_df = totals.per("user_id").select("user_id", *named(**measures))
    return label(metrics_df, user_profiles(users), "user_id").select(
        "user_id", *USER_PROFILE_COLUMNS, *measures
    )


def by_revenue(table: DataFrame) -> DataFrame:
    """Sort the full table by ``total_revenue`` descending, nulls last.

    The first column breaks ties, which also lets Spark spread equal revenues across partitions.
    """
    return table.orderBy(F.desc("total_revenue"), F.asc_nulls_last(table.columns[0]))


def with_revenue_rank(table: DataFrame) -> DataFrame:
    """Add ``revenue_rank``, the SQL ``RANK`` by descending revenue rounded to cents.

    The input is scanned twice, so pass a materialized table whose sums cannot vary between scans.
    """
    return with_descending_rank(table, "round(total_revenue, 2)", "revenue_rank")
