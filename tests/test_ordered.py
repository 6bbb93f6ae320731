"""Test prefix scans, percentiles and interval operators against brute-force implementations."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kerbline.operators import ordered
from kerbline.operators.intervals import (
    compute_covered_time,
    merge_close_intervals,
    find_overlapping_pairs,
    peak_overlap,
)
from kerbline.operators.ordered import (
    TimelineScanner,
    exact_percentiles,
    magnitude_block,
    with_preceding,
)
from kerbline.session import settings
from tests.comparing import assert_same_rows

KEYS = ("hot",) * 12 + (None,) * 4 + tuple("abcdefghijklmnop")
STEP = 7_000


@pytest.fixture(scope="module")
def spans():
    """Generate intervals on a coarse grid so that many touch or tie; a third share one ID."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        start = rng.randrange(-300, 900)
        length = rng.choice((1, 1, 1, 2, 3, 9, 60))
        interval_id = rng.choice(("same", f"i{i}", f"i{i // 2}"))
        rows.append(
            (rng.choice(KEYS), interval_id, start * STEP, (start + length) * STEP)
        )
    return [*rows, *rows[:40], ("a", "endless", -400 * STEP, 2000 * STEP)]


@pytest.fixture
def intervals(spark, spans, like_a_cluster):
    return spark.createDataFrame(
        spans, "key string, name string, started bigint, ended bigint"
    )


def group_by_key(rows):
    return {
        key: [row[1:] for row in rows if row[0] == key]
        for key in {row[0] for row in rows}
    }


@pytest.mark.parametrize("blocked", [False, True])
def test_scan_aggregates_exactly_the_preceding_rows(spark, blocked):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), ts, rng.choice((None, 1, -4)))
        for ts in range(-2000, 2000, 7)
    ]
    df = spark.createDataFrame(rows, "key string, at bigint, value bigint")
    block = F.expr("floor(at / 100)") if blocked else None

    def sum_preceding(key, ts):
        values = [v for k, t, v in rows if k == key and t < ts and v is not None]
        return sum(values) if values else None

    assert_same_rows(
        with_preceding(df, ["key"], ["at"], block, total=(F.sum, "value")),
        [(key, ts, value, sum_preceding(key, ts)) for key, ts, value in rows],
    )


def test_magnitude_blocks_are_monotonic(spark):
    values = [-1e308, -5.0, -1e-9, -0.0, 0.0, 1e-300, 0.01, 99.99, 100.0, 1e308]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    blocks = [block for (block,) in df.select(magnitude_block("value")).collect()]
    assert blocks == sorted(blocks)
    assert blocks[-1] - blocks[0] < 400_000


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    samplers = (
        lambda: None,
        lambda: 7.0,
        lambda: rng.gauss(0, 50),
        lambda: 1000 + rng.random(),
    )
    rows = [(rng.choice(KEYS), rng.choice(samplers)()) for _ in range(3000)] + [
        ("void", None)
    ]
    percents = (1, 50, 90, 100)
    expected = []
    for key, group in group_by_key(rows).items():
        if values := sorted(value for (value,) in group if value is not None):
            percentiles = [
                values[-(-len(values) * percent // 100) - 1] for percent in percents
            ]
            expected.append((key, len(values), *percentiles))
    df = spark.createDataFrame(rows, "key string, amount double")
    assert_same_rows(
        exact_percentiles(df, ["key"], "amount", percents), expected, tolerance=0
    )


@pytest.fixture
def block_sizes(spark, monkeypatch):
    """Record the size of each block that scans sort, with AQE partition coalescing disabled."""
    sizes = []

    def record_block_sizes(df, keys, order, block, **measures):
        counts_df = df.groupBy(*keys, F.lit(True) if block is None else block).count()
        sizes.extend(row["count"] for row in counts_df.collect())
        return with_preceding(df, keys, order, block, **measures)

    monkeypatch.setattr(ordered, "with_preceding", record_block_sizes)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield sizes


def test_hot_key_with_identical_starts_is_split_into_balanced_blocks(
    spark, block_sizes
):
    df = spark.range(20_000).selectExpr("'hot' AS key", "0L AS started", "id AS ended")
    scanner = TimelineScanner(df, ["key"])
    scanned_df = scanner.with_preceding(df, "started", "ended", reach=(F.max, "ended"))
    assert scanned_df.filter("coalesce(reach, -1) = ended - 1").count() == 20_000
    assert max(block_sizes) < 0.3 * 20_000


def test_nearly_equal_values_are_split_into_balanced_blocks(spark, block_sizes):
    df = spark.range(20_000).selectExpr("'hot' AS key", "100 + id / 1e7 AS amount")
    medians_df = exact_percentiles(df, ["key"], "amount", [50])
    assert medians_df.collect() == [("hot", 20_000, 100 + 9_999 / 1e7)]
    assert max(block_sizes) < 0.3 * 20_000


def test_covered_time_counts_overlaps_once(intervals, spans):
    expected = []
    for key, group in group_by_key(spans).items():
        slots = {slot for _, start, end in group for slot in range(start, end, STEP)}
        expected.append((key, float(len(slots) * STEP), min(slots), max(slots) + STEP))
    assert_same_rows(
        compute_covered_time(intervals, TimelineScanner(intervals, ["key"])), expected
    )


def test_peak_overlap_returns_earliest_time_of_max_concurrency(intervals, spans):
    expected = []
    for key, group in group_by_key(spans).items():
        concurrency = {
            ts: sum(start <= ts < end for _, start, end in group) for _, ts, _ in group
        }
        peak = max(concurrency.values())
        expected.append(
            (key, peak, min(ts for ts, count in concurrency.items() if count == peak))
        )
    assert_same_rows(peak_overlap(intervals, ["key"]), expected)


def test_intervals_within_the_gap_are_merged(intervals, spans):
    expected = []
    for key, group in group_by_key(spans).items():
        merged = []
        for start, end in sorted(span[1:] for span in group):
            if merged and start <= merged[-1][2] + STEP:
                _, prev_start, prev_end, count = merged.pop()
                merged.append((key, prev_start, max(prev_end, end), count + 1))
            else:
                merged.append((key, start, end, 1))
        expected += merged
    df = intervals.withColumn("pieces", F.lit(1))
    assert_same_rows(merge_close_intervals(df, ["key"], STEP, ["pieces"]), expected)


def test_all_overlapping_pairs_are_found(intervals, spans):
    max_overlaps = {}
    for (key, a, a_start, a_end), (other_key, b, b_start, b_end) in combinations(
        spans, 2
    ):
        overlap = min(a_end, b_end) - max(a_start, b_start)
        if key == other_key and key is not None and a != b and overlap > 0:
            pair = (key, min(a, b), max(a, b))
            max_overlaps[pair] = max(overlap, max_overlaps.get(pair, 0))
    assert_same_rows(
        find_overlapping_pairs(intervals, TimelineScanner(intervals, ["key"]), "name"),
        [(*pair, overlap) for pair, overlap in max_overlaps.items()],
    )


def test_overlapping_pairs_avoids_self_join_explosion_on_hot_id(spark):
    staggered_df = spark.range(300_000).selectExpr(
        "1 AS key",
        "IF(id = 0, 'other', 'same') AS name",
        "id AS started",
        "id + 1000000 AS ended",
    )
    pairs_df = find_overlapping_pairs(
        staggered_df, TimelineScanner(staggered_df, ["key"]), "name"
    )
    assert_same_rows(pairs_df, [(1, "other", "same", 999_999)])
