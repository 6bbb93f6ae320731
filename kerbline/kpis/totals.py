"""Mergeable partial aggregates over rentals.

Averages are stored as a sum and a count, so partial aggregates can be merged into overall totals.
This allows pre-aggregating rentals before a join, deriving all of a job's tables from one scan,
and incrementally merging each streaming micro-batch into stored totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.skew import label

# Measure name -> (merge function, aggregate expression over rental facts).
MEASURES = {
    "rentals": ("sum", "count(*)"),
    "transactions": ("sum", "count(rental_id)"),
    "amounts": ("sum", "count(amount)"),
    "revenue": ("sum", "sum(amount)"),
    "max_amount": ("max", "max(amount)"),
    "min_amount": ("min", "min(amount)"),
    "durations": ("sum", "count(hours)"),
    "seconds": ("sum", "sum(double(seconds))"),
    "hours": ("sum", "sum(hours)"),
    "max_hours": ("max", "max(hours)"),
    "min_hours": ("min", "min(hours)"),
}
BASE_AGGREGATES = {name: agg_expr for name, (_, agg_expr) in MEASURES.items()}
MERGE_AGGREGATES = {
    name: f"{merge_func}({name})" for name, (merge_func, _) in MEASURES.items()
}
MEAN_AMOUNT = "try_divide(revenue, amounts)"
MEAN_HOURS = "try_divide(hours, durations)"

Grain = tuple[str, ...]
PER_PICKUP_AND_VEHICLE = ("pickup_location", "vehicle_id")
PER_USER = ("user_id",)
PER_DAY = ("day",)


class Totals:
    """Aggregates rental facts by arbitrary grouping keys."""

    def __init__(self, facts: DataFrame) -> None:
        self._facts = facts

    def per(self, *keys: str) -> DataFrame:
        """Compute counts, sums and min/max grouped by ``keys``. Spark prunes unused aggregates."""
        return self._facts.groupBy(*keys).agg(*named(**BASE_AGGREGATES))

    def per_location(self) -> DataFrame:
        """Return totals per pickup location, with the distinct vehicle count as ``vehicles``."""
        agg_cols = named(**MERGE_AGGREGATES, vehicles="count(vehicle_id)")
        return (
            self.per(*PER_PICKUP_AND_VEHICLE).groupBy("pickup_location").agg(*agg_cols)
        )

    def per_vehicle_detail(
        self, vehicles: DataFrame, *attribute_cols: str
    ) -> DataFrame:
        """Return totals grouped by the vehicle columns in ``attribute_cols``.

        A rental is counted once per matching row in ``vehicles``, or once under null if unmatched.
        Rentals are pre-aggregated to one row per vehicle before the join.
        """
        vehicle_attributes = vehicles.select("vehicle_id", *attribute_cols)
        return merge_totals(
            label(self.per("vehicle_id"), vehicle_attributes, "vehicle_id"),
            *attribute_cols,
        )


class SharedTotals(Totals):
    """Totals at several grains, computed in one scan and shuffle and materialized by ``store``."""

    def __init__(
        self,
        facts: DataFrame,
        grains: Sequence[Grain],
        store: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(facts)
        self._grains = grains
        self._keys = sorted({key for grain in grains for key in grain})
        grouped = facts.groupingSets(grains, *self._keys)
        self._stored = store(
            grouped.agg(*named(**BASE_AGGREGATES, grain="grouping_id()"))
        )

    def per(self, *keys: str) -> DataFrame:
        """Return totals from the last grain containing all ``keys``, rolling up any extra keys."""
        grain = [grain for grain in self._grains if set(keys) <= set(grain)][-1]
        grouping_id_bits = "".join("0" if key in grain else "1" for key in self._keys)
        totals_df = self._stored.filter(
            F.col("grain") == int(grouping_id_bits, 2)
        ).select(*keys, *MEASURES)
        return totals_df if len(keys) == len(grain) else merge_totals(totals_df, *keys)


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates, grouping by ``keys``."""
    return totals.groupBy(*keys).agg(*named(**MERGE_AGGREGATES))
