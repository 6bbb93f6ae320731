"""Recommendations of offers (vehicle type and brand pairs) that a user has not rented yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.facts import filter_without_pushdown
from kerbline.functions import named
from kerbline.functions.times import midnight_seconds
from kerbline.operators.ordered import magnitude_block, with_preceding
from kerbline.operators.skew import skew_join, materialize_if_large
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import materialize

OFFER_KEYS = ("vehicle_type", "brand")
# Smoothing prior: pseudo-rentals added to each user's history, following the overall distribution.
PRIOR_RENTALS = 4
# Every offer belongs to two categories: its vehicle type and the global category (null type).
CATEGORIES_SQL = (
    "explode(array(struct(vehicle_type AS type), struct(string(NULL) AS type)))"
)


def vehicle_recommendations(
    facts: DataFrame, vehicles: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Return each user's ``top_k`` new offers, based on rentals that started before ``cutoff``.

    An offer's score is its user count, boosted by this user's relative affinity for its vehicle
    type. Within a category this is just popularity order, so the exact top k are among the first
    few offers of the categories the user has rented from. This avoids a user-offer cross join.
    """
    user_offers = materialize(_count_user_offer_rentals(facts, vehicles, cutoff))
    # A user has at most one row per offer by now, and all later steps reuse this partitioning.
    by_user = user_offers.repartition(
        get_shuffle_partitions(user_offers.sparkSession), "user_id"
    )
    candidate_ranks = (
        by_user.withColumn("shelf", F.expr(CATEGORIES_SQL))
        .groupBy("user_id", "shelf")
        .agg(*named(own_rentals="sum(rentals)", tried="count(*)"))
        .withColumn("ahead", F.expr(f"explode(sequence(0, tried + {top_k - 1}))"))
    )
    affinity = (
        f"IF(shelf.type IS NULL, 1, 1 + own_rentals / ({PRIOR_RENTALS} * shelf_share))"
    )
    candidates = skew_join(
        candidate_ranks,
        materialize(_rank_offers_by_category(user_offers)),
        ["shelf", "ahead"],
        "inner",
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), *OFFER_KEYS)
    return (
        candidates.select("user_id", *OFFER_KEYS, *named(score=f"users * {affinity}"))
        .unionByName(by_user, allowMissingColumns=True)
        .groupBy("user_id", *OFFER_KEYS)
        .agg(*named(score="max(score)", tried="count(rentals) > 0"))
        .filter("NOT tried")
        .select(
            "user_id", F.row_number().over(rank_window).alias("position"), *OFFER_KEYS
        )
        .filter(F.col("position") <= top_k)
    )


def _count_user_offer_rentals(
    facts: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    offers = materialize_if_large(
        vehicles.select("vehicle_id", *OFFER_KEYS).dropna().distinct()
    )
    rentals = skew_join(
        facts.filter("user_id IS NOT NULL"), offers, ["vehicle_id"], "inner"
    )
    return (
        filter_without_pushdown(rentals, f"started < {midnight_seconds(cutoff)}")
        .groupBy("user_id", *OFFER_KEYS)
        .agg(F.expr("count(*) AS rentals"))
    )


def _rank_offers_by_category(user_offers: DataFrame) -> DataFrame:
    """Rank offers by user count (``users``) within each category (``shelf``).

    ``ahead`` is the zero-based rank, and ``shelf_share`` is the category's share of all rentals.
    """
    offers = user_offers.groupBy(*OFFER_KEYS).agg(
        *named(users="count(*)", rentals="sum(rentals)")
    )
    offers = materialize(offers.withColumn("shelf", F.expr(CATEGORIES_SQL)))
    category_totals = offers.groupBy("shelf").agg(F.expr("sum(rentals) AS rentals"))
    share = F.col("rentals") / category_totals.agg(F.max("rentals")).scalar()
    ranked = with_preceding(
        offers,
        ["shelf"],
        [F.desc("users"), *OFFER_KEYS],
        magnitude_block("-users"),
        ahead=(F.sum, "1L"),
    )
    category_shares = category_totals.select("shelf", share.alias("shelf_share"))
    return ranked.fillna({"ahead": 0}).join(category_shares, "shelf")
