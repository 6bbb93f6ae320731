"""Running aggregates, ranks and exact quantiles that never sort a whole group in one task.

A window function shuffles all rows of a key into one task. These operators instead split the
ordered rows into consecutive blocks: each block is sorted independently, and only one summary row
per block is sorted across the whole key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.functions.columns import to_column
from kerbline.operators.skew import HotKeys, skew_join, num_sort_partitions
from kerbline.sources.scratch import materialize

BLOCKS_PER_LOG_UNIT = 256

# An aggregate function that can merge its own partial results (sum, min, max), and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def magnitude_block(value: str) -> Column:
    """Return a log-scale block number, monotonic in a finite ``value``, in steps of about 0.4%.

    No data scan is needed, and the full range of doubles maps to fewer than 400,000 blocks.
    """
    return F.expr(
        f"floor(signum({value}) * {BLOCKS_PER_LOG_UNIT} * log1p(abs({value})))"
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    **measures: Measure,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows of the same key; null for the first row.

    ``block`` must be non-decreasing along ``order``. A key whose block is null is not split, and
    ``None`` disables splitting for all keys. The aggregate of earlier blocks is prepended to each
    block as a seed row, which avoids a join. ``df`` is read twice and must be deterministic.
    """
    values = df.withColumns(
        {name: to_column(value) for name, (_, value) in measures.items()}
    )
    aggs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}

    def aggregate_over(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )

    if block is None:
        return aggregate_over(values, _preceding_rows_window(keys, order))

    values = values.withColumn("_block", block)
    block_totals = (
        values.filter("_block IS NOT NULL").groupBy(*keys, "_block").agg(*named(**aggs))
    )
    seeds = aggregate_over(block_totals, _preceding_rows_window(keys, ["_block"]))
    seeded = values.withColumn("_real", F.lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    block_window = _preceding_rows_window(
        [*keys, "_block"], [F.asc_nulls_first("_real"), *order]
    )
    return aggregate_over(seeded, block_window).filter("_real").drop("_block", "_real")


def with_preceding_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    store: Callable[[DataFrame], DataFrame] = materialize,
    **measures: Measure,
) -> DataFrame:
    """Apply :func:`with_preceding`, using range partitions of the full sort key as blocks.

    Spark samples the boundaries, so the ranges are balanced for any distribution, and rows with
    identical sort keys are split by input partition. The ranges are materialized with ``store``,
    because resampling would produce different boundaries.
    """
    values = df.withColumns(
        {name: to_column(value) for name, (_, value) in measures.items()}
    )
    partitioned = store(
        values.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_range")
        .withColumn("_range", F.spark_partition_id())
    )
    stored_measures = {
        name: (agg_func, name) for name, (agg_func, _) in measures.items()
    }
    return with_preceding(
        partitioned, keys, order, F.col("_range"), **stored_measures
    ).drop("_range")


class TimelineScanner:
    """Computes time-ordered running aggregates per key, where a few keys may be heavily skewed.

    Hot keys are detected once, from only the key columns of ``df``, and split into balanced
    ranges. All other keys use one regular window, with a partition count based on the row count.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._hot = HotKeys.of(df, keys)
        self._tasks = num_sort_partitions(df.sparkSession, df.count())

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that all later steps share one shuffle."""
        return df if self._hot else df.repartition(self._tasks, *self.keys)

    def with_preceding(
        self,
        df: DataFrame,
        seconds: str,
        *tiebreakers: Column | str,
        **measures: Measure,
    ) -> DataFrame:
        """Add each measure over the preceding rows, ordered by ``seconds`` then ``tiebreakers``."""
        order = [F.expr(seconds), *tiebreakers]
        is_hot = self._hot.contain_row()
        if not self._hot:
            return with_preceding(df, self.keys, order, None, **measures)
        non_hot_df = df.filter(~is_hot).repartition(self._tasks, *self.keys)
        non_hot_result = with_preceding(non_hot_df, self.keys, order, None, **measures)
        hot_result = with_preceding_in_ranges(
            df.filter(is_hot), self.keys, order, **measures
        )
        return non_hot_result.unionByName(hot_result)


def with_descending_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add a rank column: 1 plus the number of rows with a higher ``value``. Nulls rank last.

    Ties are aggregated before sorting, so even a heavily skewed value adds only one row to sort.
    """
    keyed = df.withColumn("_value", F.expr(f"coalesce({value}, double('-Infinity'))"))
    value_counts = keyed.groupBy("_value").count()
    ranks = with_preceding(
        value_counts,
        [],
        [F.desc("_value")],
        magnitude_block("-_value"),
        higher=(F.sum, "count"),
    ).selectExpr("_value", f"coalesce(higher, 0) + 1 AS {name}")
    return skew_join(keyed, ranks, ["_value"]).drop("_value")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return, per key, the ``count`` of non-null values and ``p<percent>`` for each percent > 0.

    Uses the nearest-rank method, without interpolation. Block counts identify the blocks that
    contain the target ranks, and only those blocks are sorted.
    """
    histogram = (
        df.groupBy(*keys, F.expr(f"{value} AS value"))
        .agg(F.expr(f"count({value}) AS copies"))
        .filter("copies > 0")
        .withColumn("block", magnitude_block("value"))
        .select("value", "copies", F.struct(*keys, "block").alias("slot"))
    )
    group_cols = [f"slot.{key}" for key in keys]
    offsets = {
        "before": F.sum("size").over(
            _preceding_rows_window(group_cols, ["slot.block"])
        ),
        "total": F.sum("size").over(Window.partitionBy(*group_cols)),
    }
    blocks = histogram.groupBy("slot").agg(F.expr("sum(copies) AS size"))
    blocks = blocks.withColumns(offsets).fillna({"before": 0})
    ranks = {f"p{percent}": f"(total * {percent} + 99) DIV 100" for percent in percents}
    has_rank = " OR ".join(
        f"{rank} BETWEEN before + 1 AND before + size" for rank in ranks.values()
    )
    candidates = histogram.join(blocks.filter(has_rank), "slot")
    aggs = {
        name: f"min(IF(reached >= {rank}, value, NULL))" for name, rank in ranks.items()
    }
    return (
        with_preceding_in_ranges(
            candidates, ["slot"], ["value"], lower=(F.sum, "copies")
        )
        .withColumn("reached", F.expr("before + coalesce(lower, 0) + copies"))
        .groupBy(*group_cols)
        .agg(*named(count="max(total)", **aggs))
    )
