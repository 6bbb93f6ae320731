"""Customer churn prediction and segmentation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.facts import filter_valid_start, filter_positive_duration
from kerbline.functions import named
from kerbline.models.effects import assemble_features, linear_model_sql
from kerbline.sources.scratch import materialize

CHURN_FEATURES = (
    "ln(idle_days)",
    "ln(known_days)",
    "idle_days / known_days",
    "ln(past_rentals)",
    "ln(1 + last_month)",
    "ln(1 + last_quarter)",
    "ln(1 + last_half_year)",
    # Expected number of rentals during the current idle period, at the user's historical rate.
    "ln(1 + idle_days * past_rentals / (known_days - idle_days + 30))",
)

SEGMENT_FEATURES = ("rentals", "avg_amount", "avg_hours")
SEGMENT_SEED = 7
SPREAD_EPSILON = 1e-12


def user_churn_model(
    facts: DataFrame, cutoff: date, horizon_days: int = 90, training_periods: int = 2
) -> DataFrame:
    """Return each user's churn probability and actual outcome.

    Churn means no rental within ``horizon_days`` of ``cutoff``. A logistic regression is trained
    on snapshots from 1 to ``training_periods`` horizons earlier, whose labels were known at the
    cutoff.
    """
    snapshots = materialize(
        _build_user_snapshots(facts, cutoff, horizon_days, training_periods)
    )
    training_df = snapshots.filter("periods_back > 0").withColumn(
        "label", F.expr("double(churned)")
    )
    num_churned, num_examples = training_df.selectExpr(
        "count_if(churned)", "count(*)"
    ).first()
    if 0 < num_churned < num_examples:
        regression = LogisticRegression(regParam=1e-3, tol=1e-4)
        model = regression.fit(assemble_features(training_df, CHURN_FEATURES, "label"))
        log_odds = linear_model_sql(model.intercept, model.coefficients, CHURN_FEATURES)
    else:
        log_odds = f"ln({num_churned + 1} / {num_examples - num_churned + 1})"
    return snapshots.filter("periods_back = 0").selectExpr(
        "user_id",
        "past_rentals",
        "churned",
        f"1 / (1 + exp(-({log_odds}))) AS churn_probability",
    )


def _build_user_snapshots(
    facts: DataFrame, cutoff: date, horizon_days: int, periods: int
) -> DataFrame:
    """Build per-user features and churn labels as of the cutoff and each earlier training date."""
    age_sql = f"datediff(DATE '{cutoff}', day) - periods_back * {horizon_days}"
    return (
        filter_valid_start(facts.filter("user_id IS NOT NULL"))
        .withColumn("periods_back", F.expr(f"explode(sequence(0, {periods}))"))
        .withColumn("age", F.expr(age_sql))
        .groupBy("user_id", "periods_back")
        .agg(
            *named(
                past_rentals="count_if(age > 0)",
                idle_days="min(age) FILTER (WHERE age > 0)",
                known_days="max(age)",
                last_month="count_if(age BETWEEN 1 AND 30)",
                last_quarter="count_if(age BETWEEN 1 AND 90)",
                last_half_year="count_if(age BETWEEN 1 AND 180)",
                churned=f"NOT bool_or(age BETWEEN {1 - horizon_days} AND 0)",
            )
        )
        .filter("past_rentals > 0")
    )


def user_spending_segments(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users with k-means on rental count, average amount and average duration.

    The features are log-transformed and standardized, so that neither their units nor a few very
    large accounts dominate the clustering.
    """
    user_stats = materialize(
        filter_positive_duration(facts.filter("user_id IS NOT NULL AND amount > 0"))
        .groupBy("user_id")
        .agg(
            *named(rentals="count(*)", avg_amount="avg(amount)", avg_hours="avg(hours)")
        )
    )
    moments = [
        f"struct(avg(ln({name})), stddev_pop(ln({name})))" for name in SEGMENT_FEATURES
    ]
    features = [
        f"(ln({name}) - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(
            SEGMENT_FEATURES, user_stats.selectExpr(*moments).first(), strict=True
        )
        if (stddev or 0) > SPREAD_EPSILON
    ]
    if not features:
        return user_stats.withColumn("segment", F.lit(0))
    features_df = assemble_features(user_stats, features, *user_stats.columns)
    kmeans = KMeans(
        k=num_segments, seed=SEGMENT_SEED, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
