"""Reconciliation of published KPI totals against the raw rentals."""

from pyspark.sql import DataFrame

from kerbline.functions import named
from kerbline.operators.stacking import stack_keys, union_all

RENTAL_JOIN_KEYS = {
    "location_performance": "pickup_location",
    "vehicle_type_performance": "vehicle_id",
    "user_metrics": "user_id",
}


def kpi_reconciliation(
    facts: DataFrame, locations: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return source and published totals for the three KPI tables that join a dimension.

    A rental is published once per matching dimension row, so any discrepancy comes from join
    fan-out (``multiplied_rows``). The ``unmatched_rows`` are published once, without dimension
    attributes. The rentals are scanned once for all three tables.
    """
    dimension_keys = [
        stack_keys(locations, {"location_performance": "location_id"}),
        stack_keys(vehicles, {"vehicle_type_performance": "vehicle_id"}),
        stack_keys(users, {"user_metrics": "user_id"}),
        # A null key matches nothing, but guarantees a row per table even if all inputs are empty.
        stack_keys(
            facts.sparkSession.range(1), dict.fromkeys(RENTAL_JOIN_KEYS, "NULL")
        ),
    ]
    key_aggs = named(
        rentals="count(is_rental)",
        transactions="count(rental_id)",
        revenue="sum(amount)",
        matches="count_if(is_rental IS NULL AND key IS NOT NULL)",
    )
    table_aggs = named(
        source_transactions="sum(transactions)",
        published_transactions="sum(transactions * greatest(matches, 1))",
        source_revenue="sum(revenue)",
        published_revenue="sum(revenue * greatest(matches, 1))",
        unmatched_rows="sum(IF(matches = 0, rentals, 0))",
        multiplied_rows="sum(IF(matches > 1, rentals, 0))",
    )
    return (
        stack_keys(facts, RENTAL_JOIN_KEYS, "true AS is_rental", "rental_id", "amount")
        .unionByName(union_all(dimension_keys), allowMissingColumns=True)
        .groupBy("kind", "key")
        .agg(*key_aggs)
        .groupBy(*named(table_name="kind"))
        .agg(*table_aggs)
    )
