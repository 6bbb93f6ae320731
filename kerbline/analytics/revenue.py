"""Revenue analytics: rollups, trends, daily proration, top vehicles and price outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.dimensions import with_location_join_key, with_vehicle_details
from kerbline.facts import filter_valid_start, filter_positive_duration
from kerbline.functions import month_text, named, utc_day
from kerbline.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from kerbline.kpis.totals import Totals
from kerbline.operators.ordered import exact_percentiles
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import materialize

DAYS_PER_BUCKET = 512


def revenue_rollup(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up volume, revenue and distinct users by ``level``: location, city, state and total.

    Each rental counts once per level: a location listed under several (state, city) pairs is
    assigned to the one that sorts first.
    """
    nulls_last_key = "struct(state IS NULL, state, city IS NULL, city)"
    location_hierarchy = (
        with_location_join_key(locations, "pickup_location")
        .groupBy("pickup_location")
        .agg(F.expr(f"min({nulls_last_key}) AS place"))
        .select("pickup_location", "place.state", "place.city")
    )
    totals = Totals(facts).per("pickup_location", "user_id")
    level = "elt(1 + bit_count(grouping_id()), 'location', 'city', 'state', 'total')"
    measures = {
        "total_transactions": "sum(transactions)",
        "total_revenue": "sum(revenue)",
        "unique_users": "count(DISTINCT user_id)",
    }
    return (
        skew_join(totals, location_hierarchy, ["pickup_location"], like=facts)
        .rollup("state", "city", "pickup_location")
        .agg(*named(level=level, **measures))
        .select("level", "state", "city", "pickup_location", *measures)
    )


def location_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute daily revenue per location, with 7- and 28-calendar-day and year-to-date totals."""
    daily_totals = (
        filter_valid_start(facts.filter("pickup_location IS NOT NULL"))
        .groupBy("pickup_location", F.expr("day AS rental_date"))
        .agg(*named(rentals="count(*)", revenue="coalesce(sum(amount), 0)"))
    )
    # Each window partition has one row per day, regardless of the location's rental volume.
    daily_window = Window.partitionBy("pickup_location").orderBy(
        F.unix_date("rental_date")
    )
    ytd_window = Window.partitionBy("pickup_location", F.year("rental_date")).orderBy(
        "rental_date"
    )
    windows = {
        "revenue_7d": daily_window.rangeBetween(-6, 0),
        "revenue_28d": daily_window.rangeBetween(-27, 0),
        "revenue_ytd": ytd_window,
    }
    return daily_totals.withColumns(
        {name: F.sum("revenue").over(window) for name, window in windows.items()}
    )


def vehicle_type_monthly_growth(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute monthly revenue per vehicle type, with its share of the month and MoM and YoY ratios.

    A ratio is null if its denominator is missing or not positive when rounded to cents.
    """
    monthly_totals = (
        filter_valid_start(with_vehicle_details(facts, vehicles, "vehicle_type"))
        .groupBy("vehicle_type", F.expr("trunc(day, 'month') AS month"))
        .agg(*named(rentals="count(*)", revenue="coalesce(sum(amount), 0)"))
    )
    monthly_window = Window.partitionBy("vehicle_type").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    windows = {
        "revenue_share": Window.partitionBy("month"),
        "month_ratio": monthly_window.rangeBetween(-1, -1),
        "year_ratio": monthly_window.rangeBetween(-12, -12),
    }
    ratios = {
        name: _revenue_ratio(F.sum("revenue").over(window))
        for name, window in windows.items()
    }
    return monthly_totals.select(
        "vehicle_type",
        month_text("month").alias("rental_month"),
        "rentals",
        "revenue",
        *named(**ratios),
    )


def _revenue_ratio(denominator: Column) -> Column:
    return F.when(F.round(denominator, 2) > 0, F.col("revenue") / denominator)


def daily_prorated_revenue(facts: DataFrame) -> DataFrame:
    """Compute open rentals, hours and revenue per UTC day, prorating each rental over its duration.

    Rentals are pre-aggregated by first and last day before being exploded into days, so the
    exploded row count depends on the date range rather than the number of rentals.
    """
    day_seconds = SECONDS_PER_DAY
    rentals = (
        filter_positive_duration(facts)
        .withColumns(
            {"first": F.unix_date("day"), "last": F.unix_date(utc_day("ended - 1"))}
        )
        .selectExpr(
            "first",
            "last",
            f"least(ended, (first + 1L) * {day_seconds}) - started AS head",
            f"ended - bigint(last) * {day_seconds} AS tail",
            "coalesce(amount, 0) / seconds AS rate",
        )
    )
    date_range_totals = rentals.groupBy("first", "last").agg(
        *named(rentals="count(*)", rate="sum(rate)"),
        *named(head="sum(head)", head_revenue="sum(head * rate)"),
        *named(tail="sum(tail)", tail_revenue="sum(tail * rate)"),
    )
    # Split each range into its first day, full days in between and last day; measures are per day.
    intervals = date_range_totals.selectExpr(
        "rentals",
        f"""stack(3,
            first, first, head, head_revenue,
            first + 1, last - 1, rentals * {day_seconds}, rate * {day_seconds},
            greatest(last, first + 1), last, tail, tail_revenue
        ) AS (first, last, seconds, revenue)""",
    ).filter("first <= last")
    return _sum_intervals_by_day(intervals, "rentals", "seconds", "revenue").selectExpr(
        "date_from_unix_date(day) AS calendar_date",
        "rentals AS open_rentals",
        f"seconds / {SECONDS_PER_HOUR} AS rented_hours",
        "revenue AS earned_revenue",
    )


def _sum_intervals_by_day(intervals: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` by day, applying each interval to every day from ``first`` to ``last``.

    Intervals are split at fixed bucket boundaries and identical segments are aggregated first, so
    placeholder end dates thousands of years away are not exploded once per start day.
    """
    sums = named(**{name: f"sum({name})" for name in measures})
    bucket_starts = (
        f"sequence(first - pmod(first, {DAYS_PER_BUCKET}), last, {DAYS_PER_BUCKET})"
    )
    bucket_end = f"stretch + {DAYS_PER_BUCKET - 1}"
    clipped_bounds = named(
        first="greatest(first, stretch)", last=f"least(last, {bucket_end})"
    )
    return (
        intervals.withColumn("stretch", F.expr(f"explode({bucket_starts})"))
        .groupBy(*clipped_bounds)
        .agg(*sums)
        .withColumn("day", F.expr("explode(sequence(first, last))"))
        .groupBy("day")
        .agg(*sums)
    )


def top_vehicles_per_location(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` vehicles by revenue per pickup location, breaking ties by smallest id.

    Spark keeps only each task's top rows per location before the shuffle.
    """
    rank_window = Window.partitionBy("pickup_location").orderBy(
        F.round("revenue", 2).desc(), "vehicle_id"
    )
    return (
        facts.filter("pickup_location IS NOT NULL AND vehicle_id IS NOT NULL")
        .groupBy("pickup_location", "vehicle_id")
        .agg(*named(rentals="count(*)", revenue="coalesce(sum(amount), 0)"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select("pickup_location", "position", "vehicle_id", "rentals", "revenue")
    )


def price_outliers(facts: DataFrame, vehicles: DataFrame, factor: int = 4) -> DataFrame:
    """Find likely billing errors: amounts over ``factor`` times above or below the peer median.

    Peers have the same vehicle type and the same duration, rounded up to whole days.
    """
    priced_rentals = filter_positive_duration(
        with_vehicle_details(facts.filter("amount > 0"), vehicles, "vehicle_type")
    )
    priced_rentals = priced_rentals.selectExpr(
        "rental_id",
        "vehicle_id",
        "total_amount",
        f"struct(vehicle_type, int(ceil(seconds / {SECONDS_PER_DAY})) AS rental_days) AS peers",
    )
    medians = exact_percentiles(priced_rentals, ["peers"], "total_amount", [50])
    return (
        skew_join(
            priced_rentals,
            materialize(medians.selectExpr("peers", "p50 AS median_amount")),
            ["peers"],
        )
        .filter(
            f"total_amount NOT BETWEEN median_amount / {factor} AND median_amount * {factor}"
        )
        .select("rental_id", "vehicle_id", "peers.*", "total_amount", "median_amount")
    )
