"""Customer analytics: cohort retention, RFM scores, revenue concentration and account linking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.facts import filter_valid_start
from kerbline.functions import exact_cent_sums, month_text, named
from kerbline.operators.components import connected_components
from kerbline.operators.ordered import (
    exact_percentiles,
    magnitude_block,
    with_preceding,
)
from kerbline.operators.skew import skew_join, materialize_if_large
from kerbline.sources.scratch import materialize

ASCII_LOWER = (
    "translate(trim({}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
# Per contact field: a normalization expression and a validity predicate that rejects placeholders.
CONTACT_MATCH_RULES = {
    "email": (ASCII_LOWER.format("email"), "contains(email, '@')"),
    "phone": (
        "regexp_replace(phone_number, '[^0-9]', '')",
        "phone_number RLIKE '[1-9]'",
    ),
    "licence": (
        ASCII_LOWER.format("driver_license_number"),
        "trim(driver_license_number) <> ''",
    ),
}


def user_cohort_retention(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention and revenue by monthly sign-up cohort and months since sign-up."""
    cohorts = (
        users.filter("user_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("trunc(min(creation_date), 'month') AS cohort"))
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.expr("count(*) AS cohort_size"))
    months_since_signup = (
        "(year(month) - year(cohort)) * 12 + month(month) - month(cohort)"
    )
    activity = (
        filter_valid_start(facts)
        .groupBy("user_id", F.expr("trunc(day, 'month') AS month"))
        .agg(F.expr("sum(amount) AS revenue"))
        .join(cohorts, "user_id")
        .filter("month >= cohort")
        .groupBy("cohort", F.expr(f"{months_since_signup} AS month_index"))
        .agg(*named(active_users="count(*)", revenue="coalesce(sum(revenue), 0)"))
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_text("cohort").alias("cohort_month"),
        "month_index",
        "cohort_size",
        "active_users",
        F.expr("active_users / cohort_size AS retention"),
        "revenue",
    )


def user_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each user's recency, frequency and monetary value (RFM) from 1 to 5 against all users.

    A score is 1 plus the number of full quintiles of users with strictly worse values, so ties
    get the same score. This equals the number of quintile boundaries below the user's value, so
    scoring needs only twelve exact boundaries and no global ranking of users.
    """
    spending_aggs = exact_cent_sums("amount")
    user_metrics = materialize(
        filter_valid_start(facts.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            *named(recency="max(unix_date(day))", frequency="count(*)"), *spending_aggs
        )
        .withColumn(
            "monetary", F.expr("nvl(double(exact_sum), 0) + nvl(oversize_sum, 0)")
        )
    )
    measures = ("recency", "frequency", "monetary")
    unpivoted = user_metrics.unpivot([], measures, "measure", "value")
    boundaries = exact_percentiles(
        unpivoted, ["measure"], "value", (20, 40, 60, 80, 100)
    )
    boundaries = boundaries.selectExpr(
        "map_from_entries(collect_list(struct(measure, array(p20, p40, p60, p80, p100))))"
    )
    return user_metrics.withColumn("boundaries", boundaries.scalar()).selectExpr(
        "user_id",
        "int(array_max(boundaries.recency) - recency) AS recency_days",
        "frequency",
        "monetary",
        *[
            f"1 + size(filter(boundaries.{name}, boundary -> boundary < {name})) AS {name}_score"
            for name in measures
        ],
    )


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Compute revenue and cumulative share per percentile of paying users, top spenders first."""
    user_spending = materialize(
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("sum(amount) AS spending"))
        .filter("round(spending, 2) > 0")
        .select("spending")
    )
    num_users = max(user_spending.count(), 1)
    spending_counts = user_spending.groupBy("spending").agg(F.expr("count(*) AS tied"))
    spending_counts = with_preceding(
        spending_counts,
        [],
        [F.desc("spending")],
        magnitude_block("-spending"),
        ahead=(F.sum, "tied"),
    ).fillna({"ahead": 0})

    # Users tied on spending occupy consecutive ranks, which may span several percentile buckets.
    first_bucket, last_bucket = (
        f"(100 * (ahead + {n}) + {num_users - 1}) DIV {num_users}"
        for n in ("1", "tied")
    )
    buckets = (
        spending_counts.withColumn(
            "percent", F.expr(f"explode(sequence({first_bucket}, {last_bucket}))")
        )
        .selectExpr(
            "int(percent) AS top_percent",
            "spending",
            f"least(ahead + tied, percent * {num_users} DIV 100)"
            f" - greatest(ahead, (percent - 1) * {num_users} DIV 100) AS users",
        )
        .filter("users > 0")
        .groupBy("top_percent")
        .agg(
            *named(
                users="sum(users)",
                revenue="sum(users * spending)",
                min_spending="min(spending)",
            )
        )
    )
    # These unpartitioned windows process at most 100 rows.
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("top_percent"))
    return buckets.withColumn(
        "cumulative_share", cumulative_revenue / F.expr("sum(revenue) OVER ()")
    )


def linked_user_accounts(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Resolve each account to a customer, with that customer's account count and revenue.

    Accounts are linked transitively by a shared email, phone or licence. The customer id is the
    smallest user id in the connected component.
    """
    users = users.filter("user_id IS NOT NULL")
    components = connected_components(_build_account_edges(users)).withColumnRenamed(
        "node", "user_id"
    )
    revenue = facts.groupBy("user_id").agg(F.expr("sum(amount) AS revenue"))
    accounts = materialize(
        users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .join(revenue, "user_id", "left")
        .selectExpr("user_id", "coalesce(label, user_id) AS customer", "revenue")
    )
    measures = {
        "customer_id": "min(user_id)",
        "accounts": "count(*)",
        "customer_revenue": "coalesce(sum(revenue), 0)",
    }
    customers = accounts.groupBy("customer").agg(*named(**measures))
    return skew_join(accounts, customers, ["customer"], "inner").select(
        "user_id", *measures
    )


def _build_account_edges(users: DataFrame) -> DataFrame:
    """Link each account to the smallest user id per shared contact, avoiding all-pairs edges."""
    match_keys_sql = ", ".join(
        f"IF({is_valid}, '{kind}:' || {normalized}, NULL)"
        for kind, (normalized, is_valid) in CONTACT_MATCH_RULES.items()
    )
    contacts = users.selectExpr(
        "user_id AS src", f"explode(array({match_keys_sql})) AS contact"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(*named(dst="min(src)", holders="count(*)"))
        .filter("holders > 1")
    )
    return skew_join(
        contacts, materialize_if_large(shared_contacts), ["contact"], "inner"
    ).select("src", "dst")
