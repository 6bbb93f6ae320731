"""Operators on half-open time intervals, given as ``started`` and ``ended`` in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.functions.times import SECONDS_PER_DAY
from kerbline.operators.ordered import TimelineScanner
from kerbline.operators.skew import HotKeys, skew_join
from kerbline.sources.scratch import materialize

PEAK_BLOCK_SECONDS = 7 * SECONDS_PER_DAY
GRID_LEVEL_BITS = 4


def compute_covered_time(intervals: DataFrame, scanner: TimelineScanner) -> DataFrame:
    """Return the seconds ``covered`` by any interval, ``first_start`` and ``last_end`` per key."""
    keys = scanner.keys
    longest = scanner.gather(intervals.select(*keys, "started", "ended"))
    longest = longest.groupBy(*keys, "started").agg(F.expr("max(ended) AS ended"))
    scanned = scanner.with_preceding(longest, "started", reach=(F.max, "ended"))
    return scanned.groupBy(*keys).agg(
        *named(
            covered="double(sum(greatest(ended - greatest(started, reach), 0)))",
            first_start="min(started)",
            last_end="max(ended)",
        )
    )


def merge_close_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap_seconds`` apart, summing ``sum_cols``.

    Intervals that start in the same gap-sized time bucket are always merged, so they are
    pre-aggregated and the window processes at most one row per key and bucket. The result has the
    same structure as the input, so it can be merged again with further intervals.
    """
    aggs = named(
        started="min(started)", ended="max(ended)", **{c: f"sum({c})" for c in sum_cols}
    )
    buckets = intervals.groupBy(
        *keys, F.expr(f"floor(started / {gap_seconds + 1})")
    ).agg(*aggs)
    by_start = Window.partitionBy(*keys).orderBy("started")
    prev_max_end = F.max("ended").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_gap", F.col("started") > prev_max_end + gap_seconds)
        .withColumn("gaps_before", F.count_if("after_gap").over(by_start))
        .groupBy(*keys, "gaps_before")
        .agg(*aggs)
        .drop("gaps_before")
    )


def peak_overlap(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's ``peak`` concurrency and the first second it is reached, ``peak_at``.

    Starts and ends are netted per second, so a key has at most 604,800 rows per week. The peak is
    computed within each week, then offset by the intervals still open from earlier weeks.
    """
    deltas = (
        intervals.selectExpr(
            *keys, "stack(2, started, 1, ended, -1) AS (second, change)"
        )
        .groupBy(*keys, "second")
        .agg(F.expr("sum(change) AS change"))
        .withColumn("week", F.expr(f"floor(second / {PEAK_BLOCK_SECONDS})"))
    )
    week_window = Window.partitionBy(*keys, "week").orderBy("second")
    weekly_peaks = (
        deltas.withColumn("level", F.sum("change").over(week_window))
        .groupBy(*keys, "week")
        .agg(
            *named(change="sum(change)", top="max(struct(level, -second AS earliness))")
        )
    )
    open_at_week_end = F.sum("change").over(Window.partitionBy(*keys).orderBy("week"))
    return (
        weekly_peaks.withColumn(
            "level", open_at_week_end + F.expr("top.level - change")
        )
        .groupBy(*keys)
        .agg(F.expr("max(struct(level, top.earliness)) AS top"))
        .selectExpr(*keys, "top.level AS peak", "-top.earliness AS peak_at")
    )


def find_overlapping_pairs(
    intervals: DataFrame, scanner: TimelineScanner, id_col: str
) -> DataFrame:
    """Return the longest ``overlap_seconds`` per key and pair of distinct overlapping IDs.

    Pairs are ordered so that ``first_id`` < ``second_id``. Two intervals overlap if one starts
    within the other, so each is joined to the starts in the one or two cells it spans, in a time
    grid whose cell size roughly matches its duration. The cost therefore scales with the number of
    overlaps, not quadratically with a key's row count, even when some intervals are very long.
    """
    keys = scanner.keys
    spans = intervals.select(*keys, F.col(id_col).alias("id"), "started", "ended")
    level = f"int(ceil(log2(ended - started) / {GRID_LEVEL_BITS})) * {GRID_LEVEL_BITS}"
    candidates = materialize(
        _filter_overlapping(spans, scanner).withColumn("level", F.expr(level))
    )
    # Safe to collect: durations fit in 64 bits, so there are at most 17 levels.
    levels = [row.level for row in candidates.select("level").distinct().collect()] or [
        0
    ]
    candidates = _with_join_buckets(candidates)

    outer_intervals = candidates.selectExpr(
        *keys,
        "level",
        "explode(sequence(shiftright(started, level), shiftright(ended - 1, level))) AS cell",
        "explode(partner_lanes) AS lane",
        "struct(id, started, ended) AS outer",
    )
    starts = candidates.withColumn("level", F.explode(F.lit(levels))).selectExpr(
        *keys,
        "level",
        "shiftright(started, level) AS cell",
        "lane",
        "id",
        "started",
        "ended",
    )
    return (
        skew_join(starts, outer_intervals, [*keys, "level", "cell", "lane"], "inner")
        .filter("id <> outer.id AND started >= outer.started AND started < outer.ended")
        .groupBy(
            *keys,
            *named(first_id="least(id, outer.id)", second_id="greatest(id, outer.id)"),
        )
        .agg(F.expr("max(least(ended, outer.ended) - started) AS overlap_seconds"))
    )


def _filter_overlapping(intervals: DataFrame, scanner: TimelineScanner) -> DataFrame:
    """Return distinct intervals that overlap another with the same key; usually a small subset."""
    deduped = scanner.gather(intervals).distinct()
    forward_scan = scanner.with_preceding(
        deduped, "started", "ended", "id", reach=(F.max, "ended")
    )
    both_scans = scanner.with_preceding(
        forward_scan,
        "-started",
        F.desc("ended"),
        F.desc("id"),
        next_start=(F.min, "started"),
    )
    return both_scans.filter("reach > started OR next_start < ended").drop(
        "reach", "next_start"
    )


def _with_join_buckets(candidates: DataFrame) -> DataFrame:
    """Assign each hot ID its own join bucket (``lane``), so that it is never joined to itself."""
    hot_keys = HotKeys.of(candidates, ["id"])
    buckets = F.lit([0, *hot_keys.pieces_by_hash]).cast("array<bigint>")
    hot_bucket = F.when(hot_keys.contain_row(), F.xxhash64("id"))
    return candidates.withColumns(
        {
            "lane": F.coalesce(hot_bucket, F.lit(0)),
            "partner_lanes": F.array_except(buckets, F.array(hot_bucket)),
        }
    )
