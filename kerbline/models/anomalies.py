"""Anomaly scores for rentals, so that staff can review the most suspicious first.

Every score component is a surprisal on a common scale, roughly the negative log probability of a
value that extreme. The components can therefore be summed, and the largest is the main reason.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.dimensions import with_vehicle_details
from kerbline.functions import finite, named, utc_day
from kerbline.functions.times import SECONDS_PER_HOUR
from kerbline.models.effects import EffectsModel
from kerbline.models.rentals import VEHICLE_ATTRIBUTES, fit_price_model
from kerbline.operators.membership import BloomFilter
from kerbline.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    skew_join,
    materialize_if_large,
    num_sort_partitions,
)
from kerbline.sources.scratch import materialize

IQR_PER_STDDEV = 1.349
MIN_STDDEV = 0.05

# Log-scale deviations; the last two are relative to the mean of the account's other rentals.
DEVIATIONS = {
    "price": "ln(amount) - prediction",
    "length": "ln(hours)",
    "own_length": "ln(hours) - try_divide(log_hours - ln(hours), timed_rentals - 1)",
    "own_amount": "ln(amount) - try_divide(log_spending - ln(amount), paid_rentals - 1)",
}
# Rule violations, grouped by score component.
FLAGS = {
    "price": {"no_real_amount": "total_amount IS NOT NULL AND nvl(amount, 0) <= 0"},
    "length": {"no_real_length": "seconds <= 0"},
    "route": {"no_real_dropoff": "rare_route IS NOT NULL AND has_pickups IS NULL"},
    "account": {
        "unknown_account": "listed IS NULL",
        "before_sign_up": "day < signed_up",
        "licence_expired": "day > licence_expiry",
    },
}
SURPRISAL_COLUMNS = ("rare_route", "new_pickup_location", "new_vehicle_type")
SCORE_COMPONENTS = ("price", "length", "route", "account")
OUTPUT_COLUMNS = {
    "rental_id": "rental_id",
    "user_id": "user_id",
    "vehicle_id": "vehicle_id",
    "start_time": "timestamp_seconds(started)",
    "rental_hours": "hours",
    "total_amount": "total_amount",
    "expected_amount": "exp(prediction)",
}
ROUTE_KEYS = ("pickup_location", "dropoff_location")
# Rental columns carried through the shuffle; the other fact columns are derived from them afterwards.
PASSTHROUGH_COLUMNS = (
    "rental_id",
    "user_id",
    "vehicle_id",
    "started",
    "seconds",
    "total_amount",
    *ROUTE_KEYS,
)
ACCOUNT_AGGREGATES = {
    "listed": "true",
    "signed_up": "min(creation_date)",
    "licence_expiry": "max(driver_license_expiry)",
}
HISTORY_AGGREGATES = {
    "paid_rentals": "count(ln(amount))",
    "log_spending": "sum(ln(amount))",
    "timed_rentals": "count(ln(hours))",
    "log_hours": "sum(ln(hours))",
}
NOVELTY_COLUMNS = ("pickup_location", "vehicle_type")


def suspicious_rental_scores(
    facts: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return every rental with its anomaly ``score``, the four components, and the ``main_reason``.

    ``price_score``
        How far the amount deviates from the price model's prediction.
    ``length_score``
        How far the duration deviates from the median.
    ``route_score``
        How rare the drop-off location is given the pickup location, or a drop-off location that
        never appears as a pickup location.
    ``account_score``
        An unknown account, a rental before sign-up or on an expired licence, or one that differs
        from the account's other rentals both in duration and in pickup location or vehicle type.
        Either difference alone is common, so only the smaller of the two surprisals counts.
    """
    rentals = materialize(build_anomaly_features(facts, users, vehicles))

    quartiles = {
        name: f"percentile_approx({name}, array(.25, .5, .75))" for name in DEVIATIONS
    }
    flag_counts = {
        name: f"count_if({name})" for group in FLAGS.values() for name in group
    }
    # Each merge of quantile sketches loses precision, so coalesce small files into fewer partitions.
    coalesced = rentals.coalesce(1 + rentals.count() // ROWS_PER_TASK)
    stats = coalesced.agg(
        *named(rentals="count(*)", **quartiles, **flag_counts)
    ).first()

    scores = {
        f"{name}_score": _component_score_sql(name, stats) for name in SCORE_COMPONENTS
    }
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS part)" for name in SCORE_COMPONENTS
    )
    summary_columns = named(
        score=" + ".join(scores), main_reason=f"greatest({score_structs}).part"
    )
    return rentals.select(*OUTPUT_COLUMNS, *named(**scores)).select(
        "*", *summary_columns
    )


def build_anomaly_features(
    facts: DataFrame,
    users: DataFrame,
    vehicles: DataFrame,
    *extra_cols: str,
    only: str | None = None,
) -> DataFrame:
    """Return each rental's output columns, ``extra_cols``, deviations, flags and surprisals.

    ``only`` is a SQL predicate on ``extra_cols`` that selects the rentals to return. Their features
    are still computed relative to all rentals.
    """
    with_vehicles = with_vehicle_details(facts, vehicles, *VEHICLE_ATTRIBUTES)
    price_model = fit_price_model(with_vehicles.filter("amount > 0 AND hours > 0"))
    rentals = facts.select(*dict.fromkeys([*PASSTHROUGH_COLUMNS, *extra_cols]))
    if only:
        rentals = rentals.filter(
            BloomFilter(facts.filter(only), "user_id").may_contain("user_id")
        )
    rentals = _enrich_rentals(rentals, users, vehicles).filter(only or "true")
    rentals = (price_model or EffectsModel("double(NULL)")).predict(rentals)
    rentals = skew_join(
        rentals,
        materialize_if_large(_compute_route_surprisal(facts)),
        ROUTE_KEYS,
        like=facts,
    )

    flags = {
        name: condition for group in FLAGS.values() for name, condition in group.items()
    }
    surprisals = {name: f"nvl({name}, 0)" for name in SURPRISAL_COLUMNS}
    return rentals.select(
        *extra_cols, *named(**OUTPUT_COLUMNS, **DEVIATIONS, **flags, **surprisals)
    )


def _enrich_rentals(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Enrich each rental with vehicle details, account details and the account's rental history."""

    def join_vehicles(df: DataFrame) -> DataFrame:
        return with_vehicle_details(df, vehicles, *VEHICLE_ATTRIBUTES)

    hot_keys = HotKeys.of(rentals, ["user_id"])
    is_hot = hot_keys.contain_row()
    num_partitions = num_sort_partitions(rentals.sparkSession, rentals.count())
    regular_rentals = _with_account_history(
        join_vehicles(rentals.filter(~is_hot)), users, num_partitions
    )
    if not hot_keys:
        return regular_rentals
    hot_rentals = _with_hot_account_history(
        join_vehicles(rentals.filter(is_hot)), users.filter(is_hot)
    )
    return regular_rentals.unionByName(hot_rentals)


def _with_account_history(
    rentals: DataFrame, users: DataFrame, num_partitions: int
) -> DataFrame:
    """Add account details, history aggregates and novelty scores with one shuffle on ``user_id``."""
    window = "OVER (PARTITION BY user_id)"
    history = {
        name: f"{aggregate} {window}" for name, aggregate in HISTORY_AGGREGATES.items()
    }
    singleton_flags = {}
    for name in NOVELTY_COLUMNS:
        singleton_flags[f"only_{name}"] = (
            f"count({name}) OVER (PARTITION BY user_id, {name}) = 1"
        )
        surprisal = (
            f"ln(try_divide(count({name}) {window}, count_if(only_{name}) {window}))"
        )
        history[f"new_{name}"] = f"IF(only_{name}, {surprisal}, NULL)"
    masked_history = {
        name: f"IF(user_id IS NULL, NULL, {expr})" for name, expr in history.items()
    }
    return (
        _with_derived_columns(rentals.repartition(num_partitions, "user_id"))
        .select("*", *named(**singleton_flags))
        .select("*", *named(**masked_history))
        .drop(*singleton_flags)
        .join(
            _aggregate_accounts(users).repartition(num_partitions, "user_id"),
            "user_id",
            "left",
        )
    )


def _with_hot_account_history(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Add the :func:`_with_account_history` columns for hot accounts too large for one task."""
    rentals = enriched = _with_derived_columns(materialize(rentals))
    history = rentals.groupBy("user_id").agg(*named(**HISTORY_AGGREGATES))
    lookups = {
        ("user_id",): history.join(_aggregate_accounts(users), "user_id", "left")
    }
    lookups |= {
        ("user_id", name): _compute_novelty(rentals, name) for name in NOVELTY_COLUMNS
    }
    for join_keys, lookup in lookups.items():
        enriched = skew_join(
            enriched, materialize_if_large(lookup), join_keys, like=rentals
        )
    return enriched


def _aggregate_accounts(users: DataFrame) -> DataFrame:
    return users.groupBy("user_id").agg(*named(**ACCOUNT_AGGREGATES))


def _with_derived_columns(rentals: DataFrame) -> DataFrame:
    hours = F.col("seconds") / SECONDS_PER_HOUR
    return rentals.withColumns(
        {"amount": finite("total_amount"), "hours": hours, "day": utc_day("started")}
    )


def _compute_novelty(rentals: DataFrame, column: str) -> DataFrame:
    """Score each value seen once in an account as the negative log of that account's singleton rate."""
    window = "OVER (PARTITION BY user_id)"
    surprisal = f"ln(try_divide(sum(count) {window}, count_if(count = 1) {window}))"
    return (
        rentals.dropna(subset=["user_id", column])
        .groupBy("user_id", column)
        .count()
        .withColumn(f"new_{column}", F.expr(surprisal))
        .filter("count = 1")
        .drop("count")
    )


def _compute_route_surprisal(facts: DataFrame) -> DataFrame:
    """Score each route as the negative log share of its pickup's rentals on routes at least as rare."""
    tail_count = "sum(rentals) OVER (PARTITION BY pickup_location ORDER BY rentals)"
    pickup_total = "sum(rentals) OVER (PARTITION BY pickup_location)"
    pickup_locations = facts.selectExpr(
        "pickup_location AS dropoff_location", "true AS has_pickups"
    )
    return (
        facts.filter("pickup_location IS NOT NULL AND dropoff_location IS NOT NULL")
        .groupBy("pickup_location", "dropoff_location")
        .agg(F.expr("count(*) AS rentals"))
        .withColumn("rare_route", F.expr(f"ln({pickup_total} / {tail_count})"))
        .drop("rentals")
        .join(pickup_locations.distinct(), "dropoff_location", "left")
    )


def _component_score_sql(component: str, stats: Row) -> str:
    """Build SQL that sums a component's base surprisal and the surprisal of each triggered flag."""
    surprisals = {name: _surprisal_sql(name, stats[name]) for name in DEVIATIONS}
    account_surprisal = (
        f"2 * least({surprisals['own_length']}, new_pickup_location + new_vehicle_type)"
    )
    terms = [
        {**surprisals, "route": "rare_route", "account": account_surprisal}[component]
    ]
    for flag in FLAGS.get(component, ()):
        terms.append(f"IF({flag}, ln({stats.rentals + 1} / {stats[flag] + 1}), 0)")
    return " + ".join(terms)


def _surprisal_sql(value: str, quartiles: list[float] | None) -> str:
    """Build SQL for a value's surprisal under a Student's t-distribution fitted from quartiles.

    Quartiles are used because they are robust to the outliers being detected.
    """
    if not quartiles:
        return "0D"
    q1, median, q3 = quartiles
    stddev = max((q3 - q1) / IQR_PER_STDDEV, MIN_STDDEV)
    return f"nvl(5 * ln(1 + pow(({value} - {median!r}D) / {stddev!r}D, 2) / 9), 0)"
