"""Test data quality job outputs and table profiling."""

from datetime import date
from math import nan, sqrt

from kerbline.quality import queries
from kerbline.quality.profile import describe
from kerbline.quality.rules import repeated_rental_ids
from kerbline.sources.tables import Tables
from tests.comparing import assert_same_rows
from tests.samples import make_df, make_rental


def test_validation_preserves_all_rows_and_rerun_overwrites_outputs(
    spark, small_dir, awkward_dir, tmp_path
):
    queries.validated_rental_load(spark, small_dir, str(tmp_path))
    counts_df = queries.validated_rental_load(spark, awkward_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted_rentals")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")

    combined_df = accepted_df.union(quarantine_df.drop("outcome"))
    assert_same_rows(
        combined_df, Tables.parquet(spark, awkward_dir).rentals, tolerance=0
    )
    assert accepted_df.distinct().count() == accepted_df.count() > 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/validation_log"), counts_df)


def test_each_quality_report_is_appended_to_the_log(spark, awkward_dir, tmp_path):
    for _ in range(2):
        queries.data_quality_report(spark, awkward_dir, str(tmp_path))
    runs_df = (
        spark.read.parquet(f"{tmp_path}/data_quality_log").groupBy("checked_at").count()
    )
    assert_same_rows(runs_df.select("count"), [(18,), (18,)])


def test_duplicate_id_excess_keeps_precision_with_large_amounts(spark):
    amounts_by_id = {
        "a": [1e18, 45.5],
        "b": [1e15, 45.55],
        "c": [7.0, 7.0, 1.0, nan],
        "d": [None, 3.0],
    }
    rows = [
        make_rental(rental_id, total_amount=amount)
        for rental_id, amounts in amounts_by_id.items()
        for amount in amounts
    ]
    assert_same_rows(
        repeated_rental_ids(make_df(spark, "rental_transactions", rows)),
        [("a", 2, 2, 45.5), ("b", 2, 2, 45.55), ("c", 4, 3, 8.0), ("d", 2, 2, 0.0)],
    )


def test_describe_covers_columns_of_every_type(spark):
    rows = [(1.0, "b", date(2024, 1, 2)), (3.0, "a", None), (nan, None, None)]
    assert_same_rows(
        describe(spark.createDataFrame(rows, "number double, text string, day date")),
        [
            ("number", 3, 2.0, sqrt(2), "1.0", "NaN"),
            ("text", 2, None, None, "a", "b"),
            ("day", 1, None, None, "2024-01-02", "2024-01-02"),
        ],
    )


def test_all_input_columns_are_profiled(spark, awkward_dir):
    non_null_counts = [
        (name, column, table.num_rows - table[column].null_count)
        for name, df in Tables.parquet(spark, awkward_dir).extracts().items()
        for table in [df.toArrow()]
        for column in table.column_names
    ]
    profile_df = queries.describe_inputs(spark, awkward_dir)
    assert_same_rows(
        profile_df.select("table_name", "column_name", "value_count"), non_null_counts
    )
