"""End-to-end KPI workflow: publish eight tables, register them and save three query results."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from kerbline.kpis.questions import TOP_N_QUERIES
from kerbline.operators.stacking import union_all
from kerbline.plans.jobs import ALL_JOBS, run_jobs
from kerbline.plans.publisher import Publisher
from kerbline.session import run_concurrently
from kerbline.sources.catalog import DEFAULT_DATABASE, safe_identifier, register_tables
from kerbline.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowResult:
    """The published catalog tables and the union of the saved query results."""

    tables: dict[str, DataFrame]
    answers: DataFrame


def run_workflow(
    inputs: Tables,
    publisher: Publisher,
    results_folder: str,
    database: str = DEFAULT_DATABASE,
    result_format: str = "parquet",
) -> WorkflowResult:
    """Publish all KPI tables, register them in the catalog, then run the top-N queries.

    If a job fails, the run aborts and leaves existing tables and query results unchanged. Rerun
    with the same run id to reuse the tables already staged, or with a new id to rebuild them all.
    """
    spark = publisher.spark
    log.info("Starting run %s", publisher.run_id)
    table_names = list(run_jobs(ALL_JOBS, inputs, publisher))
    register_tables(spark, publisher.folder, database, table_names)
    query_args = (database, results_folder, result_format)
    tasks = [partial(query.answer, spark, *query_args) for query in TOP_N_QUERIES]
    results = run_concurrently(spark, tasks)
    log.info(
        "Run %s published %d tables and saved its answers",
        publisher.run_id,
        len(table_names),
    )
    return WorkflowResult(
        {name: spark.table(safe_identifier(database, name)) for name in table_names},
        union_all(
            query.listing(df) for query, df in zip(TOP_N_QUERIES, results, strict=True)
        ),
    )
