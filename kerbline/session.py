"""Spark session helpers for startup, configuration, size estimation and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_ACTIONS = 8
DECOMPRESSION_FACTOR = 10
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SORTABLE_SPLIT_BYTES = 16 * 2**20
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")


def start_session(app_name: str = "kerbline") -> SparkSession:
    """Get or create a UTC session, leaving the master and resources to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing to one task per core instead of Spark's default of one per directory."""
    return settings(
        spark, {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the input split size so that a task can sort its decompressed split in memory."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    too_large = split_bytes > SORTABLE_SPLIT_BYTES
    return settings(
        spark, {MAX_PARTITION_BYTES_KEY: SORTABLE_SPLIT_BYTES} if too_large else {}
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is safely within the session's broadcast join threshold.

    The estimate is based on compressed files. Without headroom for decompression, Spark could find
    the table too large at runtime and fall back to a shuffle join with no skew handling.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * DECOMPRESSION_FACTOR <= threshold


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks overlap with other work.

    Results are returned in input order. A failure is raised only after every action has finished,
    so no writes are in progress when the caller sees it.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
