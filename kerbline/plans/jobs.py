"""The two jobs that publish the eight KPI tables.

Rentals are scanned and shuffled once to pre-aggregate totals at the grains the jobs need.
Concurrent steps then derive every table from those totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from kerbline.functions import named
from kerbline.kpis import published
from kerbline.kpis.totals import (
    PER_DAY,
    PER_PICKUP_AND_VEHICLE,
    PER_USER,
    Grain,
    SharedTotals,
    Totals,
    merge_totals,
)
from kerbline.operators.stacking import union_table_reports
from kerbline.plans.publisher import Publisher
from kerbline.session import run_concurrently
from kerbline.sources.scratch import Workspace, materialized
from kerbline.sources.tables import Tables

PublishedTables = dict[str, DataFrame]


@dataclass(frozen=True)
class Step:
    """A job step that stages tables from totals at one ``grain`` and the named dimension tables."""

    draft: Callable[..., None]
    grain: Grain
    dimensions: tuple[str, ...] = ()


Job = tuple[Step, ...]


def _stage_location_tables(
    publisher: Publisher, totals: Totals, locations: DataFrame
) -> None:
    build = published.location_performance
    staged = publisher.draft("location_performance", build, totals, locations)
    publisher.draft("top_locations", published.by_revenue, staged)


def _stage_vehicle_tables(
    publisher: Publisher, totals: Totals, vehicles: DataFrame
) -> None:
    with materialized(
        totals.per_vehicle_detail(vehicles, *published.TYPE_AND_BRAND_COLUMNS)
    ) as per_type_and_brand:
        per_type = merge_totals(per_type_and_brand, "vehicle_type")
        publisher.draft(
            "vehicle_type_performance", published.vehicle_type_performance, per_type
        )
        publisher.draft("top_vehicles", published.top_vehicles, per_type_and_brand)


def _stage_user_tables(publisher: Publisher, totals: Totals, users: DataFrame) -> None:
    staged = publisher.draft("user_metrics", published.user_metrics, totals, users)
    publisher.draft("top_users", published.by_revenue, staged)


def _stage_daily_and_overall_tables(publisher: Publisher, totals: Totals) -> None:
    publisher.draft("daily_metrics", published.daily_metrics, totals)
    publisher.draft("avg_transaction_value", published.avg_transaction_value, totals)


VEHICLE_LOCATION_JOB: Job = (
    Step(_stage_location_tables, PER_PICKUP_AND_VEHICLE, ("locations",)),
    Step(_stage_vehicle_tables, PER_PICKUP_AND_VEHICLE, ("vehicles",)),
)
USER_TRANSACTIONS_JOB: Job = (
    Step(_stage_user_tables, PER_USER, ("users",)),
    Step(_stage_daily_and_overall_tables, PER_DAY),
)
ALL_JOBS = (VEHICLE_LOCATION_JOB, USER_TRANSACTIONS_JOB)
TABLE_NAMES = (
    "location_performance",
    "top_locations",
    "vehicle_type_performance",
    "top_vehicles",
    "user_metrics",
    "top_users",
    "daily_metrics",
    "avg_transaction_value",
)


def run_jobs(
    jobs: Sequence[Job], inputs: Tables, publisher: Publisher
) -> PublishedTables:
    """Run the given jobs in one pass over the rentals and return the published tables by name.

    Live tables are replaced only after all the new ones have been staged.
    """
    step_inputs = {
        step: [inputs.read(name) for name in step.dimensions]
        for job in jobs
        for step in job
    }
    grains = list(dict.fromkeys(step.grain for step in step_inputs))
    with Workspace() as workspace:
        totals = SharedTotals(inputs.facts, grains, workspace.store)
        tasks = [
            partial(step.draft, publisher, totals, *dims)
            for step, dims in step_inputs.items()
        ]
        run_concurrently(publisher.spark, tasks)
    return publisher.commit()


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count, transactions and revenue, to reconcile runs and tables."""

    def summarize_table(df: DataFrame) -> DataFrame:
        count_col = (
            "total_rentals" if "total_rentals" in df.columns else "total_transactions"
        )
        return df.agg(
            *named(
                row_count="count(*)",
                total_transactions=f"sum({count_col})",
                total_revenue="sum(total_revenue)",
            )
        )

    return union_table_reports(tables, summarize_table)
