"""Data quality rules that count violations in the inputs without modifying or dropping rows."""

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import finite, named
from kerbline.operators.skew import skew_join, materialize_if_large
from kerbline.operators.stacking import stack_keys, union_all
from kerbline.sources.parquet import replace_table
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import Tables

RENTALS_TABLE = "rental_transactions"
# Row-level rental rules, mapped to their violation conditions.
ROW_RULES = {
    "null_key": "rental_id IS NULL",
    "bad_start": "started IS NULL",
    "bad_end": "ended IS NULL",
    "negative_duration": "ended < started",
    "null_amount": "total_amount IS NULL",
    "bad_amount": "amount < 0 OR (amount IS NULL AND total_amount IS NOT NULL)",
    "null_pickup": "pickup_location IS NULL",
}
RENTAL_KEYS = {
    "rental": "rental_id",
    "user": "user_id",
    "vehicle": "vehicle_id",
    "pickup": "pickup_location",
    "dropoff": "dropoff_location",
    # Encode row-level violations as a bitmask, which acts as an extra low-cardinality key.
    "row": " + ".join(
        f"IF({condition}, {2**bit}, 0)"
        for bit, condition in enumerate(ROW_RULES.values())
    ),
}


def data_quality_report(
    facts: DataFrame, locations: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the ``violations`` count for each ``rule``, with the ``total_rows`` of its table.

    Rules are independent, so a row may violate several. The rentals are scanned once: their keys
    are unpivoted, unioned with the dimension keys, and counted in a single aggregation.
    """
    dimension_keys = [
        stack_keys(locations, {"pickup": "location_id", "dropoff": "location_id"}),
        stack_keys(vehicles, {"vehicle": "vehicle_id"}),
        stack_keys(users, {"user": "user_id"}),
    ]
    return (
        stack_keys(facts, RENTAL_KEYS, "1L AS uses")
        .union(union_all(dimension_keys).selectExpr("*", "0L"))
        .groupBy("kind", "key")
        .agg(*named(uses="sum(uses)", listings="count(*) - sum(uses)"))
        .agg(F.array(*(_report_row(*rule) for rule in _iter_rules())).alias("report"))
        .select(F.inline("report"))
    )


def log_data_quality(tables: Tables, log_dir: str) -> DataFrame:
    """Append the report for ``tables`` to the log in ``log_dir``, partitioned by check time."""
    report = data_quality_report(
        tables.facts, tables.locations, tables.vehicles, tables.users
    )
    now = datetime.now(timezone.utc)
    return replace_table(report, f"{log_dir}/checked_at={now:%Y%m%dT%H%M%S.%fZ}")


def _iter_rules() -> Iterator[tuple[str, str, str, str]]:
    """Yield each rule's table, name, key kind and SQL expression for violations per key."""
    for bit, rule in enumerate(ROW_RULES):
        yield RENTALS_TABLE, rule, "row", f"uses * getbit(int(key), {bit})"
    yield RENTALS_TABLE, "duplicate_key", "rental", "IF(key IS NULL, 0, uses - 1)"
    for kind in ("user", "vehicle", "pickup", "dropoff"):
        yield RENTALS_TABLE, f"unknown_{kind}", kind, "IF(key IS NULL OR listings > 0, 0, uses)"
    for table, kind in (
        ("locations", "pickup"),
        ("vehicles", "vehicle"),
        ("users", "user"),
    ):
        yield table, "null_key", kind, "IF(key IS NULL, listings, 0)"
        yield table, "duplicate_key", kind, "IF(key IS NULL, 0, greatest(listings - 1, 0))"


def _report_row(table: str, rule: str, kind: str, violations_sql: str) -> Column:
    build_sum_sql = f"coalesce(sum(IF(kind = '{kind}', {{}}, 0)), 0)".format
    total_rows_sql = build_sum_sql("uses" if table == RENTALS_TABLE else "listings")
    labels = named(table_name=F.lit(table), rule=F.lit(rule))
    return F.struct(
        *labels,
        *named(violations=build_sum_sql(violations_sql), total_rows=total_rows_sql),
    )


def repeated_rental_ids(rentals: DataFrame) -> DataFrame:
    """Return the rental IDs that occur more than once.

    ``copies`` counts an ID's rows and ``versions`` its distinct rows, so more than one version
    indicates conflicting deliveries. ``excess_revenue`` is the revenue the ID adds beyond its
    largest amount. IDs are counted first, so only the few rows with a duplicate ID are compared
    on all columns.
    """
    duplicate_ids = (
        rentals.groupBy("rental_id").count().filter("count > 1").select("rental_id")
    )
    amount_counts = materialize(
        skew_join(
            rentals, materialize_if_large(duplicate_ids), ["rental_id"], "left_semi"
        )
        .groupBy(*schemas.RENTALS.names)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("rental_id", finite("total_amount").alias("amount"))
        .agg(*named(copies="sum(copies)", versions="count(*)"))
    )
    # Exclude the maximum before summing; subtracting it later risks floating-point cancellation.
    max_amounts = amount_counts.groupBy("rental_id").agg(
        F.expr("max(amount) AS largest")
    )
    excess_sql = "coalesce(sum(amount * (copies - int(amount = largest))), 0)"
    return (
        skew_join(amount_counts, max_amounts, ["rental_id"])
        .groupBy("rental_id")
        .agg(
            *named(
                copies="sum(copies)",
                versions="sum(versions)",
                excess_revenue=excess_sql,
            )
        )
    )
