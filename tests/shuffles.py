"""Test helpers for measuring shuffles and detecting disk spills in a job's table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Shuffle(NamedTuple):
    """The columns, row count and output partition count (``tasks``) of a shuffle."""

    columns: set[str]
    rows: int
    tasks: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute ``df`` and return the shuffles in its physical plan, excluding subqueries."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(_iter_shuffles(execution.executedPlan()))


@contextmanager
def shuffles_of_writes() -> Iterator[list[Shuffle]]:
    """Collect the shuffles of every Parquet write within the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer, *args, **kwargs):
        shuffles.extend(collect_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", instrumented_write):
        yield shuffles


@contextmanager
def no_spills(spark: SparkSession, sortable_rows: int) -> Iterator[None]:
    """Assert that no task in the block spills with in-memory sorts limited to ``sortable_rows``."""
    sc = spark.sparkContext._jsc.sc()
    spark_package = spark._jvm.org.apache.spark
    conf = spark_package.SparkEnv.get().conf()
    listener = spark_package.SpillListener()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(threshold_key, str(sortable_rows))
    sc.addSparkListener(listener)
    try:
        yield
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        conf.remove(threshold_key)
    assert (
        not listener.numSpilledStages()
    ), f"{listener.numSpilledStages()} stages spilled"


def count_shuffled_rows(shuffles: list[Shuffle], column: str) -> int:
    """Count the rows in shuffles that include ``column``, counting each row once per shuffle."""
    return sum(shuffle.rows for shuffle in shuffles if column in shuffle.columns)


def _iter_shuffles(node) -> Iterator[Shuffle]:
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    elif node_name == "Exchange":
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(set(node.schema().fieldNames()), row_count, node.numPartitions())
    children = node.children()
    for index in range(children.size()):
        yield from _iter_shuffles(children.apply(index))
