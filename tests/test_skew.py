"""Test hot key detection, and that joins and row expansion reduce skew without changing results."""

import pytest
from pyspark.sql import functions as F

from kerbline.operators.ordered import TimelineScanner
from kerbline.operators.skew import (
    HotKeys,
    label,
    skew_join,
    materialize_if_large,
    repeat_rows,
)
from kerbline.session import estimate_size_bytes, fits_broadcast, settings
from kerbline.sources.scratch import materialize
from tests.comparing import assert_same_rows, to_tuples

ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are 0, a sixth are null and the rest are rare."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 500 END"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id", f"{key_expr} AS key"
    )


@pytest.fixture
def fixed_partitions(spark, like_a_cluster):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_task_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


def test_hot_keys_include_null_and_salt_buckets_scale_with_frequency(skewed):
    hot_keys = HotKeys.of(skewed, ["key"])
    buckets_df = (
        skewed.where(hot_keys.contain_row()).select("key", hot_keys.pieces()).distinct()
    )
    buckets_by_key = dict(to_tuples(buckets_df))
    assert set(buckets_by_key) == {0, None}
    assert buckets_by_key[0] > buckets_by_key[None] > 1


def test_uniform_or_empty_input_has_no_hot_keys(skewed):
    assert not HotKeys.of(skewed, ["id"])
    assert not HotKeys.of(skewed.where("id < 0"), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_matches_plain_join(spark, skewed, how):
    rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (999, "e")]
    lookup_df = spark.createDataFrame(rows, "key bigint, name string")
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_label_matches_left_join_with_duplicate_lookup_keys(spark, skewed):
    totals_df = spark.createDataFrame(
        [(0, 5), (1, 6), (2, 7), (None, 8)], "key bigint, total int"
    )
    assert_same_rows(
        label(totals_df, skewed, "key"), totals_df.join(skewed, "key", "left")
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS name")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(skew_join(skewed, lookup_df, ["key"])) < 0.3


@pytest.mark.usefixtures("fixed_partitions")
def test_timeline_scanner_distributes_hot_key_across_partitions(skewed):
    events_df = skewed.withColumn("second", F.expr("id * 60"))
    scanned_df = TimelineScanner(events_df, ["key"]).with_preceding(
        events_df, "second", before=(F.max, "id")
    )
    assert largest_task_share(scanned_df) < 0.3


@pytest.mark.usefixtures("fixed_partitions")
def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeat_counts = [(0, 0), (1, 1), (2, 65_536), (3, 65_537), (4, 2_000_000)]
    repeated_df = repeat_rows(
        spark.createDataFrame(repeat_counts, "key int, times bigint"), "times"
    )
    assert_same_rows(repeated_df.groupBy("key").count(), repeat_counts[1:])
    assert largest_task_share(repeated_df) < 0.3


def test_fits_broadcast_rejects_table_that_only_fits_compressed(spark, skewed):
    df = materialize(skewed)
    for size_factor, expected in ((2, False), (20, True)):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": size_factor
            * estimate_size_bytes(df)
        }
        with settings(spark, conf):
            assert fits_broadcast(df) is expected


def test_small_aggregate_of_large_table_fits_broadcast_after_materialization(spark):
    totals_df = spark.range(3_000_000).groupBy(F.expr("id % 3 AS key")).count()
    assert not fits_broadcast(totals_df)
    assert fits_broadcast(materialize_if_large(totals_df))
