"""Forecasting daily pickups per location.

Most locations have too few daily rentals to estimate their own seasonality. The forecast is
therefore top-down: total demand is modelled from trend, weekday and annual seasonality, then
allocated by each location's recent share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.facts import filter_valid_start
from kerbline.sources.scratch import materialize

YEAR_DAYS = 365.25
LEVEL_DAYS = 28
SHARE_HALF_LIFE_DAYS = 120
# Ridge penalties for the seven weekday indicators, then the trend and the two seasonal terms.
RIDGE_PENALTIES = (1e-9,) * 7 + (2.0,) * 3


def location_demand_forecast(
    facts: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return predicted and actual pickups per location for ``days`` days from ``cutoff``.

    Only locations with a pickup before the cutoff are included.
    """
    daily_pickups = materialize(
        filter_valid_start(facts.filter("pickup_location IS NOT NULL"))
        .groupBy("pickup_location", F.datediff("day", F.lit(cutoff)).alias("offset"))
        .agg(F.expr("count(*) AS pickups"))
    )
    history = daily_pickups.filter("offset < 0")
    # Safe to collect: one row per calendar day, regardless of the number of locations and rentals.
    totals = dict(history.groupBy("offset").sum("pickups").collect())
    total_weight = sum(
        n * 2 ** (offset / SHARE_HALF_LIFE_DAYS) for offset, n in totals.items()
    )
    demand_per_weight = forecast_total_demand(totals, days) / (total_weight or 1)

    weight = F.expr(f"sum(pickups * pow(2, offset / {SHARE_HALF_LIFE_DAYS})) AS weight")
    return (
        history.groupBy("pickup_location")
        .agg(weight)
        .select(
            "*",
            F.posexplode(F.lit(demand_per_weight.tolist())).alias(
                "offset", "per_weight"
            ),
        )
        .join(
            daily_pickups.filter("offset >= 0"), ["pickup_location", "offset"], "left"
        )
        .selectExpr(
            "pickup_location",
            f"date_add(DATE '{cutoff}', offset) AS forecast_date",
            "coalesce(pickups, 0) AS actual_pickups",
            "weight * per_weight AS predicted_pickups",
        )
    )


def forecast_total_demand(totals: dict[int, int], days: int) -> np.ndarray:
    """Forecast totals for days 0 to ``days - 1`` from past totals keyed by negative day offset.

    The model is fitted on the full history. A ridge penalty shrinks trend and seasonality towards
    zero until there is enough history to estimate them. The level is calibrated to the last four
    weeks.
    """
    if not totals:
        return np.zeros(days)
    # Days without rentals are treated as missing data rather than zero demand.
    offsets, counts = np.array(sorted(totals.items())).T
    design = _build_design_matrix(offsets)
    log_counts = np.log(counts)
    normal_matrix = design.T @ design + np.diag(RIDGE_PENALTIES)
    weights = np.linalg.solve(
        normal_matrix, design.T @ (log_counts - log_counts.mean())
    )

    recent = np.arange(max(offsets[0], -LEVEL_DAYS), 0)
    level = (
        counts[offsets >= recent[0]].sum()
        / np.exp(_build_design_matrix(recent) @ weights).sum()
    )
    return level * np.exp(_build_design_matrix(np.arange(days)) @ weights)


def _build_design_matrix(offsets: np.ndarray) -> np.ndarray:
    years = offsets / YEAR_DAYS
    weekdays = [offsets % 7 == weekday for weekday in range(7)]
    return np.column_stack(
        [*weekdays, years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )
