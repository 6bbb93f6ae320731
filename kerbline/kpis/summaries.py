"""Compact summaries per location, city and user, some with exact decimal amounts for accounting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.dimensions import with_location_labels
from kerbline.facts import filter_positive_duration
from kerbline.functions import as_text, exact_cent_sums, named
from kerbline.kpis.totals import Totals
from kerbline.operators.intervals import compute_covered_time
from kerbline.operators.ordered import TimelineScanner
from kerbline.operators.skew import materialize_if_large

INT_COUNT = (
    "coalesce(try_cast(rentals AS INT), raise_error('a count does not fit in 32 bits'))"
)
EXACT_TOTAL = "IF(oversize_sum IS NULL, try_cast(exact_sum AS DECIMAL(18, 2)), NULL)"
# These precisions give the quotient enough scale to round to cents exactly.
EXACT_MEAN = """IF(
    oversize_sum IS NULL,
    try_cast(
        try_divide(try_cast(exact_sum AS DECIMAL(22, 2)), CAST(amounts AS DECIMAL(14, 0)))
        AS DECIMAL(10, 2)
    ),
    NULL
)"""


def location_kpis_compact(facts: DataFrame) -> DataFrame:
    """Return revenue, row count and average amount per pickup location, without labels."""
    measures = {
        "total_revenue": "sum(amount)",
        "total_transactions": "count(*)",
        "avg_transaction_amount": "avg(amount)",
    }
    totals_df = facts.groupBy("pickup_location").agg(*named(**measures))
    return totals_df.select(as_text("pickup_location"), *measures)


def user_kpis_compact(facts: DataFrame) -> DataFrame:
    """Return spend, row count and average rental hours per user, without profile attributes."""
    return facts.groupBy("user_id").agg(
        *named(
            total_spent="sum(amount)",
            total_rentals="count(*)",
            avg_rental_duration="avg(hours)",
        )
    )


def geographic_performance(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return revenue and volume per state and city, counting a rental once per location match."""
    totals_df = Totals(facts).per("pickup_location")
    return (
        with_location_labels(totals_df, locations, "state", "city")
        .groupBy("state", "city")
        .agg(
            *named(
                total_revenue="sum(revenue)",
                total_transactions="sum(transactions)",
                avg_transaction_amount="try_divide(sum(revenue), sum(amounts))",
                location_count="count(DISTINCT pickup_location)",
            )
        )
    )


def location_performance_typed(facts: DataFrame) -> DataFrame:
    """Return exact revenue, row count, average amount and utilization per pickup location.

    Amounts are rounded to cents before summing. Decimal overflow yields null, while count
    overflow raises an error.
    """
    revenue_df = facts.groupBy("pickup_location").agg(
        *exact_cent_sums("amount"), *named(rentals="count(*)", amounts="count(amount)")
    )
    join_condition = F.expr("pickup_location <=> location_id")
    return revenue_df.join(location_utilization(facts), join_condition, "left").select(
        *named(
            location_id="pickup_location",
            total_revenue=EXACT_TOTAL,
            transaction_count=INT_COUNT,
            avg_transaction_amount=EXACT_MEAN,
            utilization_rate="float(utilization_rate)",
        )
    )


def location_utilization(facts: DataFrame) -> DataFrame:
    """Return each pickup location's average rented time per vehicle as a fraction of the period.

    Overlapping rental time for the same vehicle is counted once. The period spans the earliest
    start to the latest end of all rentals with a non-null vehicle ID and a positive duration.
    """
    rentals = facts.filter("vehicle_id IS NOT NULL")
    vehicle_coverage = compute_covered_time(
        filter_positive_duration(rentals),
        TimelineScanner(rentals, ["pickup_location", "vehicle_id"]),
    )
    location_coverage = materialize_if_large(
        vehicle_coverage.groupBy("pickup_location").agg(
            *named(
                covered="avg(covered)",
                first_start="min(first_start)",
                last_end="max(last_end)",
            )
        )
    )
    period_seconds = location_coverage.selectExpr(
        "max(last_end) - min(first_start)"
    ).scalar()
    return location_coverage.select(
        *named(
            location_id="pickup_location",
            utilization_rate=F.col("covered") / period_seconds,
        )
    )


def user_metrics_typed(facts: DataFrame) -> DataFrame:
    """Return exact spend, row count and average hours per user, typed like the location table."""
    totals_df = facts.groupBy("user_id").agg(
        *exact_cent_sums("amount"), *named(rentals="count(*)", hours="avg(hours)")
    )
    return totals_df.select(
        "user_id",
        *named(
            total_spent=EXACT_TOTAL,
            rental_count=INT_COUNT,
            avg_rental_duration="float(hours)",
        ),
    )
