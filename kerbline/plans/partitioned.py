"""Partition the inputs by day, state and registration year, and publish KPIs for a date range."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions import as_text, named
from kerbline.operators.stacking import union_table_reports
from kerbline.plans.jobs import ALL_JOBS, PublishedTables, run_jobs
from kerbline.plans.publisher import Publisher
from kerbline.session import limit_listing_parallelism, run_concurrently
from kerbline.sources.files import escape_glob
from kerbline.sources.parquet import replace_partitioned_table
from kerbline.sources.tables import Tables


def write_partitioned_tables(inputs: Tables, base_path: str) -> DataFrame:
    """Overwrite rentals partitioned by day, locations by state and users by registration year.

    All rows and columns are kept; rows with a missing partition value share one partition. Returns
    row counts per table and partition, computed from the written files.
    """
    rentals = inputs.facts.select(
        *inputs.rentals.columns, as_text("day", "rental_date")
    )
    users = inputs.users.withColumn("registration_year", F.year("creation_date"))
    partition_specs = {
        "rental_transactions": (rentals, "rental_date"),
        "locations": (inputs.locations, "state"),
        "users": (users, "registration_year"),
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        df, partition_col = partition_specs[name]
        written = replace_partitioned_table(df, f"{base_path}/{name}", partition_col)
        return name, written.select(as_text(partition_col, "partition_value"))

    spark = rentals.sparkSession
    with limit_listing_parallelism(spark):
        partition_values = dict(
            run_concurrently(
                spark, [partial(write_table, name) for name in partition_specs]
            )
        )
    return union_table_reports(
        partition_values,
        lambda df: df.groupBy("partition_value").agg(*named(row_count="count(*)")),
    )


def read_period(
    base_path: str, vehicles: DataFrame, first_day: date, last_day: date
) -> Tables:
    """Read the partitioned tables, keeping rentals that start from ``first_day`` to ``last_day``.

    Partition pruning ensures that no files outside the date range are opened.
    """
    spark = vehicles.sparkSession
    with limit_listing_parallelism(spark):
        reader = spark.read.schema(f"{schemas.RENTALS.toDDL()}, rental_date string")
        rentals = reader.parquet(escape_glob(f"{base_path}/rental_transactions"))
    in_period = F.col("rental_date").between(
        first_day.isoformat(), last_day.isoformat()
    )

    def read_table(name: str) -> DataFrame:
        if name == "vehicles":
            return vehicles
        schema = schemas.TABLES[name]
        path = escape_glob(f"{base_path}/{name}")
        return spark.read.schema(schema).parquet(path).select(schema.names)

    return Tables(read_table).with_rentals(
        rentals.filter(in_period).drop("rental_date")
    )


def publish_period(
    base_path: str,
    vehicles: DataFrame,
    publisher: Publisher,
    first_day: date,
    last_day: date,
) -> PublishedTables:
    """Publish the eight KPI tables for rentals that start within an inclusive date range."""
    return run_jobs(
        ALL_JOBS, read_period(base_path, vehicles, first_day, last_day), publisher
    )
