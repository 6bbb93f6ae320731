"""Rental validation ahead of processing: valid rows are loaded and the rest are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.dimensions import with_location_join_key
from kerbline.facts import rental_facts
from kerbline.functions import finite, named
from kerbline.operators.membership import BloomFilter
from kerbline.operators.skew import skew_join, materialize_if_large, repeat_rows
from kerbline.operators.stacking import union_all
from kerbline.session import run_concurrently
from kerbline.sources.files import escape_glob
from kerbline.sources.parquet import replace_table
from kerbline.sources.scratch import Workspace

# The first matching condition determines a row's outcome.
OUTCOME_SQL = """CASE
    WHEN rental_id IS NULL THEN 'null_rental_id'
    WHEN started IS NULL OR ended IS NULL THEN 'bad_time'
    WHEN ended < started THEN 'negative_duration'
    WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
    WHEN known_user_id IS NULL THEN 'unknown_user'
    WHEN known_vehicle_id IS NULL THEN 'unknown_vehicle'
    WHEN known_pickup_location IS NULL THEN 'unknown_pickup'
    ELSE 'accepted'
END"""


def validate_rentals(
    rentals: DataFrame, locations: DataFrame, vehicles: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each distinct rental row with its validation ``outcome`` and number of ``copies``."""
    columns = schemas.RENTALS.names
    deduplicated = rentals.groupBy(*columns).agg(F.expr("count(*) AS copies"))
    for key, dimension in _dimensions_by_foreign_key(
        locations, vehicles, users
    ).items():
        known_keys = dimension.selectExpr(key, f"true AS known_{key}").distinct()
        deduplicated = skew_join(
            deduplicated, materialize_if_large(known_keys), [key], like=rentals
        )
    return rental_facts(deduplicated).select(
        *columns, "copies", *named(outcome=OUTCOME_SQL)
    )


def _dimensions_by_foreign_key(
    locations: DataFrame, vehicles: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Map each validated rental foreign key to the dimension table it references."""
    return {
        "user_id": users,
        "vehicle_id": vehicles,
        "pickup_location": with_location_join_key(locations, "pickup_location"),
    }


def _split_valid_and_suspect(
    rentals: DataFrame, dimensions: dict[str, DataFrame], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split rentals into valid, unique rows and suspect rows that need full validation.

    Only row hashes and distinct keys are shuffled. Identical rows end up in the same output, and a
    hash collision only causes a valid row to be treated as suspect.
    """
    columns = schemas.RENTALS.names
    row_hash = f"xxhash64({', '.join(columns)})"
    duplicate_hashes = (
        rentals.groupBy(*named(sign=row_hash)).count().filter("count > 1")
    )
    suspect_hashes = {row_hash: duplicate_hashes.drop("count")}
    for key, dimension in dimensions.items():
        rental_keys = rentals.selectExpr(key, "false AS listed")
        grouped_keys = rental_keys.union(
            dimension.selectExpr(key, f"{key} IS NOT NULL")
        ).groupBy(key)
        unmatched_keys = grouped_keys.agg(*named(listed="bool_or(listed)")).filter(
            "NOT listed"
        )
        suspect_hashes[f"xxhash64({key})"] = unmatched_keys.select(
            F.xxhash64(key).alias("sign")
        )
    bloom_filter = BloomFilter(
        workspace.store(union_all(suspect_hashes.values())), "sign"
    )

    is_suspect = F.expr(f"{OUTCOME_SQL} <> 'accepted'")
    for hash_expr in suspect_hashes:
        is_suspect |= bloom_filter.may_contain(hash_expr)
    facts = rental_facts(rentals).withColumns(
        {f"known_{key}": F.lit(True) for key in dimensions}
    )
    return facts.filter(~is_suspect).select(*columns), workspace.store(
        facts.filter(is_suspect).select(*columns)
    )


def load_validated_rentals(
    rentals: DataFrame,
    locations: DataFrame,
    vehicles: DataFrame,
    users: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Validate rentals, overwrite three tables in ``output_dir``, and return the validation log.

    ``accepted_rentals`` holds the valid rows, deduplicated but otherwise unchanged. ``quarantine``
    holds all other rows with their ``outcome``; duplicates of a valid row are ``repeated_row``.
    ``validation_log`` holds the row count and total amount per outcome, computed from the two
    written tables.
    """
    with Workspace() as workspace:
        valid, suspect = _split_valid_and_suspect(
            rentals, _dimensions_by_foreign_key(locations, vehicles, users), workspace
        )
        outcomes = workspace.store(
            validate_rentals(suspect, locations, vehicles, users)
        )
        confirmed_valid = outcomes.filter("outcome = 'accepted'")
        duplicates = confirmed_valid.filter("copies > 1").withColumns(
            {"copies": F.expr("copies - 1"), "outcome": F.lit("repeated_row")}
        )
        rejected = repeat_rows(
            outcomes.filter("outcome <> 'accepted'").union(duplicates), "copies"
        )
        all_valid = valid.union(confirmed_valid.drop("copies", "outcome"))
        accepted, quarantine = run_concurrently(
            rentals.sparkSession,
            [
                lambda: replace_table(all_valid, f"{output_dir}/accepted_rentals"),
                lambda: replace_table(rejected, f"{output_dir}/quarantine"),
            ],
        )
    validation_log = (
        accepted.withColumn("outcome", F.lit("accepted"))
        .unionByName(quarantine)
        .groupBy("outcome")
        .agg(*named(row_count="count(*)", total_amount=F.sum(finite("total_amount"))))
    )
    return replace_table(validation_log, f"{output_dir}/validation_log")


def read_accepted_rentals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted rentals that :func:`load_validated_rentals` wrote to ``output_dir``."""
    return spark.read.schema(schemas.RENTALS).parquet(
        escape_glob(f"{output_dir}/accepted_rentals")
    )
