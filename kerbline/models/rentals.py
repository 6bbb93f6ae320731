"""Rental price and duration models.

Effects on both targets are multiplicative rather than additive, so both use a log scale.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.dimensions import with_vehicle_details
from kerbline.facts import filter_positive_duration, filter_without_pushdown
from kerbline.functions.times import midnight_seconds
from kerbline.models.effects import EffectsModel

SEASON_ANGLE_SQL = "2 * pi() * dayofyear(day) / 365.25"
PRICE_FEATURES = (
    "ln(hours)",
    "ln(hours + 2)",
    "ln(hours + 24)",
    "nvl(pickup_location <> dropoff_location, false)",
    "weekday(day) IN (4, 5)",
    f"sin({SEASON_ANGLE_SQL})",
    f"cos({SEASON_ANGLE_SQL})",
    # Vehicle age is taken modulo 100 to also handle two-digit model years.
    "least(nvl(pmod(year(day) + 1L - vehicle_year, 100), 0), 30)",
    "vehicle_year IS NULL",
)
PRICE_GROUPINGS = {
    ("vehicle_type",): 2,
    ("pickup_location",): 1,
    ("vehicle_type", "brand"): 10,
}
PRICE_INPUTS = ("hours", "day", "pickup_location", "dropoff_location")
VEHICLE_ATTRIBUTES = ("vehicle_type", "brand", "vehicle_year")

DURATION_FEATURES = tuple(f"weekday(day) = {weekday}" for weekday in range(1, 7))
DURATION_GROUPINGS = {("vehicle_type",): 10, ("user_id",): 1.5}

# Clip the exponent so that predictions stay finite and positive for any training data.
INVERSE_LOG_SQL = "exp(greatest(-700, least(prediction, 700)))"


def get_priced_rentals(facts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return rentals with a positive amount and duration, enriched with vehicle attributes."""
    return filter_positive_duration(
        with_vehicle_details(facts.filter("amount > 0"), vehicles, *VEHICLE_ATTRIBUTES)
    )


def fit_price_model(rentals: DataFrame) -> EffectsModel | None:
    """Fit a model of the log amount, or return ``None`` if there is no training data."""
    examples = rentals.select(
        *PRICE_INPUTS, *VEHICLE_ATTRIBUTES, F.expr("ln(amount) AS label")
    )
    return EffectsModel.fit(
        examples, PRICE_FEATURES, PRICE_GROUPINGS, largest_residual=1.5
    )


def rental_price_model(
    facts: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Predict amounts for rentals that start on or after ``cutoff``, training on earlier ones."""
    rentals = get_priced_rentals(facts, vehicles)
    cutoff_seconds = midnight_seconds(cutoff)
    model = fit_price_model(
        filter_without_pushdown(rentals, f"started < {cutoff_seconds}")
    )
    return _with_predictions(
        model, filter_without_pushdown(rentals, f"started >= {cutoff_seconds}")
    ).selectExpr(
        "rental_id",
        "timestamp_seconds(started) AS start_time",
        "total_amount",
        f"{INVERSE_LOG_SQL} AS predicted_amount",
    )


def rental_duration_model(
    facts: DataFrame, vehicles: DataFrame, cutoff: date
) -> DataFrame:
    """Predict hours from pickup-time features for rentals that start on or after ``cutoff``.

    The model is trained only on rentals that ended before the cutoff.
    """
    rentals = with_vehicle_details(facts, vehicles, "vehicle_type")
    cutoff_seconds = midnight_seconds(cutoff)
    examples = filter_without_pushdown(
        rentals, f"started < ended AND ended < {cutoff_seconds}"
    ).selectExpr(
        "day", "vehicle_type", "user_id", "pickup_location", "ln(hours) AS label"
    )
    model = EffectsModel.fit(
        examples, DURATION_FEATURES, DURATION_GROUPINGS, largest_residual=3
    )
    scoring_df = filter_without_pushdown(
        rentals, f"started < ended AND started >= {cutoff_seconds}"
    )
    return _with_predictions(model, scoring_df).selectExpr(
        "rental_id",
        "timestamp_seconds(started) AS start_time",
        "hours AS actual_hours",
        f"{INVERSE_LOG_SQL} AS predicted_hours",
    )


def _with_predictions(model: EffectsModel | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column; the result is empty if ``model`` is ``None``."""
    if model is None:
        return df.filter("false").withColumn("prediction", F.lit(0.0))
    return model.predict(df)
