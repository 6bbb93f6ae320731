"""Skew-aware joins and row expansion.

Adaptive query execution (AQE) splits skewed joins only if both sides come directly from a shuffle,
which is not the case once the smaller side has been aggregated. These joins therefore check sizes
themselves and salt only the hot keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.session import fits_broadcast, get_shuffle_partitions
from kerbline.sources.scratch import materialize

MIN_HOT_KEY_SHARE = 0.0002
SKETCH_MERGE_TASKS = 64
COPIES_PER_CHUNK = 65_536
ROWS_PER_TASK = 250_000


def find_frequent_values(
    rows: DataFrame, value: Column | str, min_share: float
) -> DataFrame:
    """Find values estimated to occur in at least ``min_share`` of the rows.

    Returns ``value``, its approximate count ``estimate`` (with an error below ``min_share / 4`` of
    all rows) and the exact row count ``total``. Runs in a single pass with fixed memory. Only
    sketches are shuffled, and they are merged in two stages.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        rows.select(
            *named(value=value, lane=f"spark_partition_id() % {SKETCH_MERGE_TASKS}")
        )
        .groupBy("lane")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(value, {max_tracked})",
                total="count(*)",
            )
        )
    )
    # Use a single group instead of a global aggregate so that empty input yields no sketch to read.
    merged_sketch = partial_sketches.groupBy(F.expr("total > 0")).agg(
        *named(
            sketch=f"approx_top_k_combine(sketch, {max_tracked})", total="sum(total)"
        )
    )
    counts_sql = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)"
    return merged_sketch.selectExpr(counts_sql, "total").filter(
        f"estimate >= {min_share} * total"
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each.

    Keys are identified by hash; a collision only salts a key unnecessarily. A hot key accounts for
    at least ``MIN_HOT_KEY_SHARE`` of the rows, which bounds the number of hot keys.
    """

    columns: Sequence[str]
    pieces_by_hash: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Find the keys that would fill at least half of an average shuffle partition."""
        min_share = max(
            0.5 / get_shuffle_partitions(rows.sparkSession), MIN_HOT_KEY_SHARE
        )
        buckets = 4 * get_shuffle_partitions(rows.sparkSession)
        counts = find_frequent_values(rows, F.xxhash64(*columns), min_share).collect()
        return cls(
            columns,
            {key: math.ceil(buckets * size / total) for key, size, total in counts},
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def contain_row(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        hashes = ", ".join(f"{key}L" for key in self.pieces_by_hash)
        return F.expr(f"{self._hash} IN ({hashes})" if self else "false")

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{key}L, {count}" for key, count in self.pieces_by_hash.items()
        )
        return F.when(
            self.contain_row(), F.expr(f"map({entries})[{self._hash}]")
        ).otherwise(1)

    def join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join on the keys, salting hot keys in ``rows`` and replicating them in ``table``."""
        if not self:
            return rows.join(table, list(self.columns), how)
        # Salt by input partition id. Unlike a content hash it separates identical rows, and
        # unlike a random number it is stable across task retries.
        salted = rows.withColumn("_salt", F.spark_partition_id() % self.pieces())
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self.pieces() - 1))
        )
        return salted.join(replicated, [*self.columns, "_salt"], how).drop("_salt")

    @property
    def _hash(self) -> str:
        return "xxhash64({})".format(", ".join(f"`{name}`" for name in self.columns))


def num_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count high enough to use every core and sort each partition in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize an aggregate before a join if its estimated size is too large to broadcast.

    Spark estimates an aggregate to be about as large as its input. Writing it out is cheap and
    gives an accurate size, which avoids shuffling the other side if the aggregate is in fact small.
    """
    return table if fits_broadcast(table) else materialize(table)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join that handles key skew in ``rows``.

    If ``table`` is within the broadcast threshold, Spark joins it without shuffling ``rows``.
    Otherwise hot keys are salted and their ``table`` rows replicated. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame as ``like`` for hot key detection.
    """
    hot_keys = (
        None
        if fits_broadcast(table)
        else HotKeys.of(rows if like is None else like, join_keys)
    )
    return (
        hot_keys.join(rows, table, how)
        if hot_keys
        else rows.join(table, list(join_keys), how)
    )


def label(totals: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``totals``, which has one row per key, to a possibly skewed ``table``."""
    hot_keys = (
        None if fits_broadcast(table) else HotKeys.of(table.dropna(subset=key), [key])
    )
    if not hot_keys:
        return totals.join(table, key, "left")
    unmatched = totals.join(table.select(key).distinct(), key, "left_anti")
    matched = hot_keys.join(table, totals, "inner")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row the number of times given in ``count_col``, then drop that column.

    Large counts are first split into chunks so that the explode is spread across tasks.
    """
    chunks = (
        rows.filter(f"{count_col} > {COPIES_PER_CHUNK}")
        .withColumn(
            "_done",
            F.expr(f"explode(sequence(0, {count_col} - 1, {COPIES_PER_CHUNK}))"),
        )
        .withColumn(
            count_col, F.expr(f"least({count_col} - _done, {COPIES_PER_CHUNK})")
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "_done")
        .drop("_done")
    )
    return (
        rows.filter(f"{count_col} <= {COPIES_PER_CHUNK}")
        .unionByName(chunks)
        .withColumn("_copy", F.expr(f"explode(array_repeat(true, int({count_col})))"))
        .drop("_copy", count_col)
    )
