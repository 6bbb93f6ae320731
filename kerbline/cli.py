"""Kerbline: KPI tables, data quality and fleet analytics for a vehicle-hire business.

Folders may be on any file system that Spark can reach. Any error fails the command.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline import schemas
from kerbline.analytics import queries as analytics
from kerbline.changes import queries as changes
from kerbline.changes.rentals import RentalStore
from kerbline.kpis import adhoc
from kerbline.kpis import queries as kpis
from kerbline.models import queries as models
from kerbline.plans import jobs
from kerbline.plans import queries as plans
from kerbline.plans.exploration import explore
from kerbline.plans.gate import run_gated_workflow
from kerbline.plans.partitioned import publish_period, write_partitioned_tables
from kerbline.plans.publisher import Publisher
from kerbline.plans.workflow import run_workflow
from kerbline.quality import queries as quality
from kerbline.quality.restatements import compare_publications
from kerbline.quality.rules import log_data_quality
from kerbline.session import start_session
from kerbline.sources.catalog import DEFAULT_DATABASE, RESULT_FORMATS, query_folder
from kerbline.sources.parquet import replace_table
from kerbline.sources.raw_zone import land_csv_tree
from kerbline.sources.tables import Tables
from kerbline.streaming import loading, metrics
from kerbline.streaming.running import stream_parquet

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (kpis, adhoc, quality, changes, analytics, models, plans)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
INPUT_FORMATS = {
    "csv": Tables.csv,
    "multiline-csv": partial(Tables.csv, multiline=True),
    "checked-csv": partial(Tables.csv, check_header=True),
    "raw-zone": Tables.raw_zone,
    "parquet": Tables.parquet,
}
RENTAL_STREAMS = {
    "daily-metrics": metrics.keep_daily_metrics,
    "pickup-windows": metrics.keep_pickup_windows,
    "vehicle-positions": metrics.keep_vehicle_positions,
    "user-sessions": metrics.keep_user_sessions,
    "distinct-rentals": loading.store_distinct_rentals,
}
STREAMS_WITH_TABLES = ("vehicle-types", "rental-updates")
MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and show the first rows of its result, if any."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    if (result := arguments.command(arguments)) is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(arguments: Namespace) -> DataFrame:
    return land_csv_tree(start_session(), arguments.source, arguments.raw_zone)


def _open_input_tables(arguments: Namespace) -> Tables:
    return INPUT_FORMATS[arguments.format](start_session(), arguments.input)


def _create_publisher(arguments: Namespace) -> Publisher:
    return Publisher(start_session(), arguments.output, arguments.run_id)


def _convert(arguments: Namespace) -> None:
    inputs = _open_input_tables(arguments)
    for name in arguments.tables:
        replace_table(inputs.read(name), f"{arguments.output}/{name}.parquet")


def _job(job: jobs.Job, arguments: Namespace) -> DataFrame:
    return jobs.compute_control_totals(
        jobs.run_jobs(
            [job], _open_input_tables(arguments), _create_publisher(arguments)
        )
    )


def _workflow(arguments: Namespace) -> DataFrame:
    inputs = _open_input_tables(arguments)
    publisher = _create_publisher(arguments)
    results_dir = arguments.results
    if arguments.quality_log:
        log_data_quality(inputs, arguments.quality_log)
    options = (arguments.database, arguments.answer_format)
    if arguments.max_rejected_percent is None:
        return run_workflow(inputs, publisher, results_dir, *options).answers
    validation_dir = arguments.validation or f"{arguments.output}/_validation"
    gate_args = (validation_dir, arguments.max_rejected_percent)
    return run_gated_workflow(inputs, publisher, results_dir, *gate_args, *options)[
        1
    ].answers


def _sql(arguments: Namespace) -> DataFrame:
    output_args = (arguments.result, arguments.database, arguments.answer_format)
    return query_folder(
        start_session(), arguments.folder, arguments.statement, *output_args
    )


def _partition(arguments: Namespace) -> DataFrame:
    return write_partitioned_tables(_open_input_tables(arguments), arguments.output)


def _period(arguments: Namespace) -> DataFrame:
    date_range = (arguments.first_day, arguments.last_day)
    vehicles = _open_input_tables(arguments).vehicles
    tables = publish_period(
        arguments.layout, vehicles, _create_publisher(arguments), *date_range
    )
    return jobs.compute_control_totals(tables)


def _compare(arguments: Namespace) -> DataFrame:
    differences = compare_publications(start_session(), arguments.old, arguments.new)
    return replace_table(differences, arguments.report)


def _explore(arguments: Namespace) -> DataFrame:
    return explore(
        start_session(), arguments.input, arguments.output, arguments.multiline
    )


def _list_queries(_: Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: Namespace) -> DataFrame:
    query = QUERIES[arguments.name]
    query_params = inspect.signature(query).parameters
    if arguments.as_of:
        if "as_of" not in query_params:
            raise SystemExit(f"{arguments.name} does not take --as-of")
        query = partial(query, as_of=arguments.as_of)
    if "output_dir" in query_params:
        return query(start_session(), arguments.input, output_dir=arguments.output)
    result = query(start_session(), arguments.input)
    return replace_table(result, f"{arguments.output}/{arguments.name}")


def _stream(arguments: Namespace) -> None:
    if arguments.name in STREAMS_WITH_TABLES and not arguments.tables:
        raise SystemExit(f"{arguments.name} needs --tables")
    _start_stream(start_session(), arguments).awaitTermination()


def _start_stream(spark: SparkSession, arguments: Namespace) -> StreamingQuery:
    input_dir = arguments.inbox
    output_dir = arguments.output
    interval = arguments.every
    read_stream = partial(
        stream_parquet, spark, input_dir, files_per_batch=arguments.files_per_batch
    )
    if arguments.name == "csv-rentals":
        options = (arguments.files_per_batch, interval, arguments.skip_hidden)
        return loading.load_csv_rentals(spark, input_dir, output_dir, *options)
    if arguments.name == "rental-updates":
        store = RentalStore(spark, output_dir)
        store.load_if_missing(Tables.parquet(spark, arguments.tables).rentals)
        return loading.merge_rental_updates(
            read_stream("rental_updates"), store, interval
        )
    rentals = read_stream("rental_transactions")
    if arguments.name == "vehicle-types":
        vehicles = Tables.parquet(spark, arguments.tables).vehicles
        return metrics.maintain_vehicle_type_performance(
            rentals, vehicles, output_dir, interval
        )
    return RENTAL_STREAMS[arguments.name](rentals, output_dir, interval)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    path_args = ArgumentParser(add_help=False)
    path_args.add_argument("input", help="folder of the input tables")
    path_args.add_argument("output", help="folder in which tables are replaced")
    format_args = ArgumentParser(add_help=False, parents=[path_args])
    format_args.add_argument(
        "--format", choices=INPUT_FORMATS, default="csv", help="of the input"
    )
    run_args = ArgumentParser(add_help=False, parents=[format_args])
    run_args.add_argument(
        "--run-id", help="repeat a stopped run's id to keep the tables it finished"
    )
    result_args = ArgumentParser(add_help=False)
    result_args.add_argument("--database", default=DEFAULT_DATABASE)
    result_args.add_argument(
        "--answer-format", choices=RESULT_FORMATS, default="parquet"
    )

    ingest = add_command(
        "ingest", _ingest, "add all CSV files of a folder tree to a raw zone"
    )
    ingest.add_argument("source")
    ingest.add_argument("raw_zone")

    convert = add_command(
        "convert",
        _convert,
        "turn inputs into the Parquet tables for query",
        format_args,
    )
    convert.add_argument(
        "--tables", nargs="+", choices=schemas.TABLES, default=schemas.EXTRACTS
    )

    add_command(
        "vehicle-location",
        partial(_job, jobs.VEHICLE_LOCATION_JOB),
        "publish four KPI tables",
        run_args,
    )
    add_command(
        "user-transactions",
        partial(_job, jobs.USER_TRANSACTIONS_JOB),
        "publish the other four",
        run_args,
    )

    workflow = add_command(
        "workflow",
        _workflow,
        "publish all tables and save the answers",
        run_args,
        result_args,
    )
    workflow.add_argument("results", help="folder for the answers")
    workflow.add_argument(
        "--quality-log", help="first add a data quality report to this table"
    )
    workflow.add_argument(
        "--max-rejected-percent",
        type=float,
        help="publish valid rentals only, or stop above this",
    )
    workflow.add_argument(
        "--validation", help="folder for that check's quarantine and log"
    )

    sql = add_command(
        "sql", _sql, "run a statement on a folder of published tables", result_args
    )
    sql.add_argument("folder")
    sql.add_argument("statement")
    sql.add_argument("result", help="folder that the result replaces")

    add_command(
        "partition",
        _partition,
        "store the inputs by day, state and year of sign-up",
        format_args,
    )
    period = add_command(
        "period",
        _period,
        "publish all tables for a date range of that layout",
        run_args,
    )
    period.add_argument(
        "layout", help="output of partition; only vehicles come from the input"
    )
    period.add_argument("first_day", type=date.fromisoformat)
    period.add_argument("last_day", type=date.fromisoformat)

    compare = add_command(
        "compare", _compare, "list the figures that differ between two publications"
    )
    compare.add_argument("old")
    compare.add_argument("new")
    compare.add_argument("report", help="folder that the list replaces")

    exploration = add_command(
        "explore", _explore, "profile CSV inputs, build exploratory tables", path_args
    )
    exploration.add_argument(
        "--multiline", action="store_true", help="fields hold line breaks"
    )

    add_command("queries", _list_queries, "list the queries")
    query = add_command("query", _query, "run one query and store its result")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    query.add_argument("input", help="folder of the Parquet input tables")
    query.add_argument("output", help="folder in which the query's tables are kept")
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="cut-off day, as yyyy-MM-dd"
    )

    stream = add_command(
        "stream", _stream, "keep a stored table current from arriving files"
    )
    stream.add_argument(
        "name", choices=["csv-rentals", *RENTAL_STREAMS, *STREAMS_WITH_TABLES]
    )
    stream.add_argument("inbox", help="folder in which files arrive")
    stream.add_argument("output", help="folder of the stored table and its checkpoint")
    stream.add_argument(
        "--tables", help="folder of the Parquet vehicles or starting rentals"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--skip-hidden", action="store_true", help="no CSV from _* or .* folders"
    )
    return parser
