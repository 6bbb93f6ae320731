"""Test the publishing jobs, workflow execution and recovery, data exploration and the CLI."""

import logging
from datetime import date
from math import inf
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kerbline import cli
from kerbline.definitions import load_query_sql
from kerbline.plans import jobs
from kerbline.plans.gate import QualityGateError
from kerbline.plans.partitioned import read_period
from kerbline.plans.publisher import Publisher
from kerbline.quality.reconciliation import kpi_reconciliation
from kerbline.quality.rules import log_data_quality
from kerbline.sources.csv_files import write_csv
from kerbline.sources.stored_table import StoredTable
from kerbline.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import (
    make_arrow_table,
    make_landing_files,
    make_rental,
    write_files,
    write_tables,
)


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for name, df in Tables.parquet(spark, small_dir).extracts().items():
        write_csv(df, f"{output_dir}/{name}.csv")
    return str(output_dir)


@pytest.fixture(scope="module")
def finished_run(csv_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    options = [
        "--database",
        "daily",
        "--format",
        "checked-csv",
        "--quality-log",
        f"{run_dir}/log",
    ]
    cli.main(["workflow", csv_dir, f"{run_dir}/tables", f"{run_dir}/results", *options])
    return run_dir


def published_sql(name):
    return f"SELECT COLUMNS(lambda name: name <> 'revenue_rank') FROM ({load_query_sql('kpis', name)})"


def read_column_in_file_order(table_dir: Path, column):
    parts = [pq.read_table(part) for part in sorted(table_dir.glob("part-*"))]
    return pa.concat_tables(parts)[column].to_pylist()


def list_data_files(directory: Path):
    return sorted(directory.glob("**/part-*"))


def test_workflow_logs_input_data_quality(spark, small_dir, finished_run):
    log_df = spark.read.parquet(f"{finished_run}/log").drop("checked_at")
    assert_matches_sql(
        log_df, small_dir, load_query_sql("quality", "data_quality_report")
    )


def test_tables_are_written_in_sort_order(finished_run):
    sort_columns = {
        "top_locations": "total_revenue",
        "top_users": "total_revenue",
        "top_vehicles": "total_rentals",
    }
    for name, column in sort_columns.items():
        raw_values = read_column_in_file_order(finished_run / "tables" / name, column)
        values = [-inf if value is None else value for value in raw_values]
        assert values == sorted(values, reverse=True)
    null_day, *days = read_column_in_file_order(
        finished_run / "tables/daily_metrics", "rental_date"
    )
    assert null_day is None
    assert days == sorted(days)


def test_each_run_scans_rentals_once(spark, small_dir, tmp_path):
    tables = Tables.parquet(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = tables.with_rentals(
        tables.rentals.mapInArrow(count_rows, tables.rentals.schema)
    )
    jobs.run_jobs(jobs.ALL_JOBS, inputs, Publisher(spark, f"{tmp_path}/tables"))
    log_data_quality(inputs, f"{tmp_path}/log")
    kpi_reconciliation(
        inputs.facts, inputs.locations, inputs.vehicles, inputs.users
    ).collect()
    assert rows_read.value == 3 * tables.rentals.count()


def test_failed_quality_gate_writes_quarantine_and_preserves_existing_tables(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        rental_transactions=[
            make_rental("a"),
            make_rental("b"),
            make_rental("c"),
            make_rental("d", total_amount=-1.0),
        ],
        users=[{"user_id": "u1"}],
        vehicles=[{"vehicle_id": "v1"}],
        locations=[{"location_id": "1"}],
    )

    def run_workflow(limit):
        options = [
            "--format",
            "parquet",
            "--database",
            "gated",
            "--max-rejected-percent",
            limit,
        ]
        output_dirs = [f"{tmp_path}/tables", f"{tmp_path}/answers{limit}"]
        cli.main(
            [
                "workflow",
                data_dir,
                *output_dirs,
                *options,
                "--validation",
                f"{tmp_path}/check{limit}",
            ]
        )

    run_workflow("25")
    with pytest.raises(QualityGateError, match="1 of 4"):
        run_workflow("24")
    assert (
        len(list(tmp_path.glob("answers25/*"))) == 3
        and not (tmp_path / "answers24").exists()
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/check24/quarantine")
    assert to_tuples(quarantine_df.select("rental_id", "outcome")) == [
        ("d", "bad_amount")
    ]
    assert to_tuples(spark.table("gated.avg_transaction_value")) == [
        (10.0, 10.0, 10.0, 3, 30.0)
    ]


def test_period_prunes_partitions_outside_date_range(spark, tmp_path, capsys):
    rentals = [
        make_rental(f"day {day}", 24 * day + 23, 24 * day + 30) for day in range(5)
    ]
    data_dir = write_tables(tmp_path / "data", rental_transactions=rentals)
    partitioned_dir = tmp_path / "layout"
    cli.main(["partition", data_dir, str(partitioned_dir), "--format", "parquet"])
    # Corrupt these out-of-range partitions so that the job fails if it reads them.
    for day in ("09", "12"):
        for file in partitioned_dir.glob(
            f"rental_transactions/rental_date=2024-03-{day}/part-*"
        ):
            file.write_text("not Parquet")

    period_args = [str(partitioned_dir), "2024-03-10", "2024-03-11"]
    cli.main(
        ["period", data_dir, f"{tmp_path}/out", *period_args, "--format", "parquet"]
    )
    days_df = spark.read.parquet(f"{tmp_path}/out/daily_metrics").select("rental_date")
    assert_same_rows(days_df, [("2024-03-10",), ("2024-03-11",)])
    vehicles_df = Tables.parquet(spark, data_dir).vehicles
    read_period(
        str(partitioned_dir), vehicles_df, date(2024, 3, 10), date.max
    ).rentals.explain("formatted")
    assert "PartitionFilters: [isnotnull(rental_date" in capsys.readouterr().out


def test_sql_command_refreshes_catalog_from_directory(spark, tmp_path):
    def run_query(statement):
        cli.main(
            [
                "sql",
                f"{tmp_path}/my kpis",
                statement,
                f"{tmp_path}/out",
                "--database",
                "late",
            ]
        )
        return to_tuples(spark.read.parquet(f"{tmp_path}/out"))

    for name in ("kept", "retired"):
        spark.range(3).write.parquet(f"{tmp_path}/my kpis/{name}")
    assert run_query("SELECT count(*) AS n FROM kept JOIN late.retired USING (id)") == [
        (3,)
    ]
    spark.range(5).write.parquet(f"{tmp_path}/my kpis/kept", mode="overwrite")
    (tmp_path / "my kpis/retired").rename(tmp_path / "elsewhere")
    assert run_query("SELECT count(*) AS n FROM kept") == [(5,)]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_query("SELECT * FROM retired")
    assert spark.catalog.currentDatabase() == "default"


def test_compare_command_diffs_published_tables_against_previous_version(
    spark, tmp_path
):
    for amount in (10.0, 12.5):
        rentals = [
            make_rental("a", total_amount=amount),
            make_rental("b", 48, 49, user_id=f"u{amount}"),
        ]
        data_dir = write_tables(tmp_path / f"data{amount}", rental_transactions=rentals)
        publisher = Publisher(spark, f"{tmp_path}/k")
        jobs.run_jobs(jobs.ALL_JOBS, Tables.parquet(spark, data_dir), publisher)
    [previous_dir] = tmp_path.glob("k/_replaced/*")
    cli.main(["compare", str(previous_dir), f"{tmp_path}/k", f"{tmp_path}/report"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        [
            ("location_performance", "1", "restated", 2, 2, 20.0, 22.5),
            ("vehicle_type_performance", None, "restated", 2, 2, 20.0, 22.5),
            ("daily_metrics", "2024-03-09", "restated", 1, 1, 10.0, 12.5),
            ("user_metrics", "u1", "restated", 1, 1, 10.0, 12.5),
            ("user_metrics", "u10.0", "removed", 1, None, 10.0, None),
            ("user_metrics", "u12.5", "added", None, 1, None, 10.0),
        ],
    )


def test_missing_input_fails_job_before_writing_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "csv", {"rental_transactions.csv": ["header"]})
    with pytest.raises(AnalysisException, match="users.csv"):
        cli.main(["user-transactions", input_dir, f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_header_only_inputs_produce_empty_tables_and_one_global_aggregate_row(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "csv", {"rental_transactions.csv": ["a"], "users.csv": ["b"]}
    )
    cli.main(["user-transactions", input_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/top_users").count() == 0
    summary_df = spark.read.parquet(f"{tmp_path}/out/avg_transaction_value")
    assert to_tuples(summary_df) == [(None, None, None, 0, None)]


def test_job_logs_five_row_preview_of_each_table(csv_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "kerbline"):
        cli.main(["vehicle-location", csv_dir, str(tmp_path)])
    preview_sizes = {
        lines[0]: len(lines) - 2 for lines in map(str.splitlines, caplog.messages)
    }
    assert preview_sizes == {table_dir.name: 5 for table_dir in tmp_path.iterdir()}
    assert len(preview_sizes) == 4


def test_explore_command_profiles_inputs_and_writes_tables(
    spark, small_dir, csv_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "kerbline"):
        cli.main(["explore", csv_dir, str(tmp_path)])
    assert caplog.text.count("Inferred types of") == 4
    preview_sizes = {
        lines[0]: len(lines) - 2 for lines in map(str.splitlines, caplog.messages)
    }
    expected = {
        "location_kpi_wide": 10,
        "enriched_rentals": 5,
        "users": 5,
        "vehicles_profile": 14,
    }
    assert expected.items() <= preview_sizes.items()

    table_dirs = [
        path for path in tmp_path.iterdir() if not path.name.endswith("_profile")
    ]
    assert len(table_dirs) == 15
    for path in table_dirs:
        output_df = spark.read.parquet(str(path))
        assert_matches_sql(output_df, small_dir, load_query_sql("kpis", path.name))


def test_ingest_convert_and_query_end_to_end(spark, tmp_path):
    cli.main(
        [
            "ingest",
            write_files(tmp_path / "inbox", make_landing_files()),
            f"{tmp_path}/raw",
        ]
    )
    options = ["--format", "raw-zone", "--tables", "rental_transactions"]
    cli.main(["convert", f"{tmp_path}/raw", f"{tmp_path}/data", *options])
    cli.main(["query", "global_amount_extremes", f"{tmp_path}/data", f"{tmp_path}/out"])
    assert to_tuples(spark.read.parquet(f"{tmp_path}/out/global_amount_extremes")) == [
        (100.0, 0.5)
    ]


def test_stream_command_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("rental_transactions", [make_rental("a")] * 2),
        tmp_path / "inbox/1",
    )
    cli.main(["stream", "distinct-rentals", f"{tmp_path}/inbox", f"{tmp_path}/table"])
    assert StoredTable(spark, f"{tmp_path}/table").read().count() == 1


def test_queries_command_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    ["query route_flows in out --as-of 2024-01-01", "stream vehicle-types in out"],
)
def test_cli_rejects_invalid_option_combinations(arguments):
    with pytest.raises(SystemExit, match="--"):
        cli.main(arguments.split())
