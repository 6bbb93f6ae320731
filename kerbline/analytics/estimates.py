"""Estimates from mergeable sketches, for when exact distinct counts and quantiles cost too much.

Only fixed-size sketches are shuffled, so a hot key costs no more than any other key. Distinct
counts use theta sketches, which retain the smallest hashes seen: they are exact for small groups
and unaffected by duplicates or row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.facts import filter_valid_start
from kerbline.functions import named
from kerbline.operators.skew import find_frequent_values

# 4,096 hashes per sketch give a relative standard error of 1.6%.
SKETCH_BITS = 12
QUANTILE_ACCURACY = 1_000


def _distinct_sketch_sql(column: str) -> str:
    # Hash first so that an empty id is counted; the sketch would otherwise skip it.
    return f"theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"


def approx_location_uniques(facts: DataFrame) -> DataFrame:
    """Count rentals exactly and estimate distinct vehicles and users per pickup location."""
    return facts.groupBy("pickup_location").agg(
        *named(
            rentals="count(*)",
            approx_vehicles=f"theta_sketch_estimate({_distinct_sketch_sql('vehicle_id')})",
            approx_users=f"theta_sketch_estimate({_distinct_sketch_sql('user_id')})",
        )
    )


def approx_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per pickup location.

    Each estimate is an observed amount with a rank error of at most 0.1%.
    """
    quantiles = f"percentile_approx(amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        facts.filter("amount IS NOT NULL")
        .groupBy("pickup_location")
        .agg(*named(amounts="count(*)", at=quantiles))
        .select(
            "pickup_location",
            "amounts",
            *named(p50_amount="at[0]", p90_amount="at[1]", p99_amount="at[2]"),
        )
    )


def approx_rolling_active_users(facts: DataFrame) -> DataFrame:
    """Estimate distinct users over the last 1, 7 and 30 calendar days for each day with rentals.

    Rentals are pre-aggregated into daily sketches, so only sketches are replicated to later days.
    """
    window_lengths = (1, 7, 30)
    daily_sketches = (
        filter_valid_start(facts.filter("user_id IS NOT NULL"))
        .groupBy("day")
        .agg(*named(rentals="count(*)", users=_distinct_sketch_sql("user_id")))
    )
    union_sql = f"theta_union_agg(users, {SKETCH_BITS})"
    estimates = {
        f"users_{length}d": f"theta_sketch_estimate({union_sql} FILTER (WHERE age < {length}))"
        for length in window_lengths
    }
    return (
        daily_sketches.withColumn(
            "age", F.expr(f"explode(sequence(0, {max(window_lengths) - 1}))")
        )
        .groupBy(F.expr("date_add(day, age) AS rental_date"))
        .agg(*named(rentals="sum(rentals) FILTER (WHERE age = 0)", **estimates))
        .filter("rentals IS NOT NULL")
    )


def approx_frequent_users(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every user with at least ``min_share`` of all rentals, and none below half of that."""
    heavy_hitters = find_frequent_values(
        facts.filter("user_id IS NOT NULL"), "user_id", 0.75 * min_share
    )
    return heavy_hitters.toDF("user_id", "approx_rentals", "all_rentals")
