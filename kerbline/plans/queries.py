"""Pipeline entry points that read from a folder of Parquet input tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.changes.rentals import (
    apply_changes,
    to_change_records,
    to_stored_records,
    get_live_rentals,
)
from kerbline.functions import named
from kerbline.operators.stacking import union_all
from kerbline.plans import jobs
from kerbline.plans.gate import QualityGateError, run_gated_workflow
from kerbline.plans.partitioned import publish_period, write_partitioned_tables
from kerbline.plans.publisher import Publisher
from kerbline.quality.restatements import compare_publications
from kerbline.session import run_concurrently
from kerbline.sources import catalog
from kerbline.sources.scratch import materialize, resolve_output_folder
from kerbline.sources.tables import Tables

REVENUE_BY_ACCOUNT_STATUS = """
    SELECT
        is_active,
        count(*) AS account_rows,
        sum(total_transactions) AS total_transactions,
        sum(total_revenue) AS total_revenue,
        sum(total_revenue) / (
            SELECT max(total_revenue) FROM avg_transaction_value WHERE round(total_revenue, 2) <> 0
        ) AS revenue_share
    FROM user_metrics
    GROUP BY is_active
"""


def partitioned_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rentals partitioned by day, locations by state and users by registration year."""
    return write_partitioned_tables(
        Tables.parquet(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 11, 15),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Write the partitioned inputs, then publish the eight KPI tables for a date range."""
    inputs = Tables.parquet(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    write_partitioned_tables(inputs, f"{output}/layout")
    publisher = Publisher(spark, f"{output}/tables")
    tables = publish_period(
        f"{output}/layout", inputs.vehicles, publisher, first_day, last_day
    )
    return jobs.compute_control_totals(tables)


def gated_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Sequence[int] = (1, 30),
) -> DataFrame:
    """Run the gated workflow at each rejection threshold and report catalog totals after each run.

    The eight KPI tables are unregistered before the first run.
    """
    inputs = Tables.parquet(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    folders = (f"{output}/results", f"{output}/validation")
    catalog.unregister_tables(spark, catalog.DEFAULT_DATABASE, jobs.TABLE_NAMES)
    reports = []
    for limit in limits:
        try:
            publisher = Publisher(spark, f"{output}/tables")
            inspection, passed = (
                run_gated_workflow(inputs, publisher, *folders, limit)[0],
                True,
            )
        except QualityGateError as error:
            inspection, passed = error.inspection, False
        report = _get_catalog_totals(spark).select(
            F.lit(limit).alias("max_rejected_percent"),
            "table_name",
            *named(passed=F.lit(passed), rejected_rows=f"{inspection.rejected_rows}L"),
            "row_count",
            "total_revenue",
        )
        reports.append(materialize(report))
    return union_all(reports)


def revenue_by_account_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the user tables, then query them with SQL for revenue by account status."""
    output = resolve_output_folder(spark, output_dir)
    publisher = Publisher(spark, f"{output}/tables")
    jobs.run_jobs(
        [jobs.USER_TRANSACTIONS_JOB], Tables.parquet(spark, data_dir), publisher
    )
    result_path = f"{output}/results/revenue_by_account_status"
    return catalog.query_folder(
        spark, publisher.folder, REVENUE_BY_ACCOUNT_STATUS, result_path
    )


def restated_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish KPIs with and without late-arriving corrections and return the differences."""
    original = Tables.parquet(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    merged = get_live_rentals(
        apply_changes(
            to_stored_records(original.rentals),
            to_change_records(original.rental_updates),
        )
    )
    versions = {
        f"{output}/old": original,
        f"{output}/new": original.with_rentals(merged),
    }
    runs = [
        partial(jobs.run_jobs, jobs.ALL_JOBS, inputs, Publisher(spark, folder))
        for folder, inputs in versions.items()
    ]
    run_concurrently(spark, runs)
    return compare_publications(spark, *versions)


def _get_catalog_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and revenue of each KPI table, or nulls if it is not registered."""
    null_totals = spark.range(1).selectExpr(
        "bigint(NULL) AS row_count", "double(NULL) AS total_revenue"
    )
    measures = named(row_count="count(*)", total_revenue="sum(total_revenue)")

    def summarize_table(name: str) -> DataFrame:
        table = catalog.safe_identifier(catalog.DEFAULT_DATABASE, name)
        totals = (
            spark.table(table).agg(*measures)
            if spark.catalog.tableExists(table)
            else null_totals
        )
        return totals.withColumn("table_name", F.lit(name))

    return union_all(map(summarize_table, jobs.TABLE_NAMES))
