"""Exploratory analysis of new CSV inputs: schema inference, profiling and exploratory tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline import schemas
from kerbline.kpis import exploratory
from kerbline.kpis.rentals import enriched_rentals
from kerbline.kpis.totals import (
    PER_DAY,
    PER_PICKUP_AND_VEHICLE,
    PER_USER,
    SharedTotals,
    Totals,
)
from kerbline.operators.stacking import count_table_rows
from kerbline.plans.publisher import PREVIEW_ROWS, log_preview
from kerbline.quality.profile import describe
from kerbline.session import run_concurrently
from kerbline.sources.csv_files import read_csv_inferred
from kerbline.sources.parquet import replace_table
from kerbline.sources.scratch import Workspace
from kerbline.sources.tables import Tables

GRAINS = (PER_PICKUP_AND_VEHICLE, PER_USER, PER_DAY)
PREVIEW_ROW_OVERRIDES = {"location_kpi_wide": 10}

log = logging.getLogger(__name__)


def explore(
    spark: SparkSession, csv_folder: str, output_folder: str, multiline: bool = False
) -> DataFrame:
    """Profile the four inputs, then write and preview the exploratory tables in ``output_folder``.

    Returns the row counts of the daily and per-user tables. Inferred types are only logged: the
    tables use the declared schemas, so a malformed value cannot change their semantics. After
    schema inference, each input is parsed once and subsequently read from Parquet.
    """

    def write_and_preview(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        written = replace_table(df, f"{output_folder}/{name}")
        log_preview(name, written, PREVIEW_ROW_OVERRIDES.get(name, PREVIEW_ROWS))
        return name, written

    def load_and_profile(name: str) -> tuple[str, DataFrame]:
        inferred = read_csv_inferred(
            spark, f"{csv_folder}/{name}.csv", multiline=multiline
        )
        log.info("Inferred types of %s: %s", name, inferred.schema.simpleString())
        df = workspace.store(Tables.csv(spark, csv_folder, multiline).read(name))
        statistics = replace_table(describe(df), f"{output_folder}/{name}_profile")
        log_preview(f"{name}_profile", statistics, len(df.columns))
        log_preview(name, df)
        return name, df

    with Workspace() as workspace:
        loaded = dict(
            run_concurrently(
                spark, [partial(load_and_profile, name) for name in schemas.EXTRACTS]
            )
        )
        inputs = Tables(loaded.__getitem__)
        totals = SharedTotals(inputs.facts, GRAINS, workspace.store)
        tables_to_count = exploratory.daily_and_user_tables(totals)
        tables = {**_build_additional_tables(totals, inputs), **tables_to_count}
        written = dict(
            run_concurrently(
                spark, [partial(write_and_preview, *item) for item in tables.items()]
            )
        )
    return count_table_rows({name: written[name] for name in tables_to_count})


def _build_additional_tables(totals: Totals, inputs: Tables) -> dict[str, DataFrame]:
    location_builders = (
        exploratory.revenue_per_location,
        exploratory.transactions_per_location,
        exploratory.amounts_per_location,
        exploratory.unique_vehicles_per_location,
        exploratory.duration_revenue_by_location,
        exploratory.location_kpi_wide,
    )
    return {
        "enriched_rentals": enriched_rentals(
            inputs.rentals, inputs.locations, inputs.vehicles
        ),
        **{
            build.__name__: build(totals, inputs.locations)
            for build in location_builders
        },
        "duration_by_vehicle_type": exploratory.duration_by_vehicle_type(
            totals, inputs.vehicles
        ),
        "transactions_per_day": exploratory.transactions_per_day(totals),
        "revenue_per_day": exploratory.revenue_per_day(totals),
        "global_amount_extremes": exploratory.global_amount_extremes(totals),
    }
