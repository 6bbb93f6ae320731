"""Test that phase assignment follows the order in which a table's rows were written."""

from pyspark.sql import functions as F

from kerbline.llm.phases import with_phase
from kerbline.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    documents,
    with_clashing_columns,
)


def test_phases_follow_write_order_when_uneven_files_are_read_out_of_order(
    spark, like_a_cluster
):
    range_dfs = [
        spark.range(*bounds, numPartitions=1)
        for bounds in ((0, 7), (7, 4000), (4000, 5000))
    ]
    materialized_df = materialize(range_dfs[0].union(range_dfs[1]).union(range_dfs[2]))
    phased_df = with_phase(materialized_df)
    assert sorted(phased_df.collect()) == [(n, n // 500) for n in range(5000)]
    assert "Exchange" not in phased_df._jdf.queryExecution().executedPlan().toString()
    assert_no_python_or_cross_join(phased_df)


def test_accepts_sorted_unmaterialized_input(spark):
    sorted_df = spark.range(90).orderBy(F.desc("id"))
    assert sorted(with_phase(sorted_df, 3).collect()) == [
        (n, 2 - n // 30) for n in range(90)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    clashing_columns = {name: F.lit(name) for name in ("phase", "_metadata")}
    docs_df = materialize(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumns(
            clashing_columns
        )
    )
    rows = with_phase(docs_df, len(EDGE_CASE_ROWS)).orderBy("phase").collect()
    assert [(row.phase, row[:3], row["_metadata"]) for row in rows] == [
        (index, row, "_metadata") for index, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert {row.phase for row in with_phase(docs_df, 1).collect()} == {0}


def test_empty_input(spark):
    assert with_phase(documents(spark, [])).collect() == []
