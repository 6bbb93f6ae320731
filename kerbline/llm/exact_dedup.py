"""Exact deduplication that handles heavy hitters separately and needs no Python workers.

A Misra-Gries summary identifies candidate heavy-hitter digests. An exact count verifies them and
selects the ``doc_id`` to keep for each. The result is broadcast, so their duplicates are resolved
map-side. Only the remaining digests are shuffled, and none of those accounts for more than
``1 / (counters + 1)`` of the rows.

Texts are duplicates if their SHA-256 digests match after ASCII lowercasing. The row with the
largest ``doc_id`` is kept, with null treated as the smallest value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.columns import ascii_lower, null_to_empty, row_struct
from kerbline.sources.scratch import materialize, materialized

MISRA_GRIES_COUNTERS = 1024
SUMMARIES_PER_MERGE = 16


def text_digest() -> Column:
    """Return the deduplication key: the 32-byte SHA-256 digest of ASCII-lowercased ``text``."""
    return F.unhex(F.sha2(ascii_lower(null_to_empty("text")), 256)).alias("digest")


def find_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id`` with its group's ``keep_id``, ``group_size`` and ``digest``.

    Repeated rows are returned and counted once per occurrence. The text is never shuffled.
    """
    digests = materialize(docs.select("doc_id", text_digest()))
    joined = digests.join(
        F.broadcast(_find_verified_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    frequent = joined.filter("group_size IS NOT NULL")
    return frequent.unionByName(infrequent).select(
        "doc_id", "keep_id", "group_size", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all columns, even if that row is repeated."""
    with materialized(docs.select("doc_id", text_digest())) as digests:
        heavy_hitters = _find_verified_heavy_hitters(digests, counters)
    dedup_window = Window.partitionBy("digest").orderBy(F.desc_nulls_last("row.doc_id"))
    return (
        docs.select(row_struct(), text_digest())
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR row.doc_id <=> keep_id")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def misra_gries(
    df: DataFrame, key: Column, total_rows: int, counters: int
) -> DataFrame:
    """Return up to ``counters`` values of ``key``, each with a lower bound on its ``count``.

    Every value occurring more than ``total_rows / (counters + 1)`` times is included. Chunks of
    consecutive rows are summarised first, then merged in a tree (Agarwal et al., "Mergeable
    Summaries", 2012), so group sizes stay bounded as the input grows.
    """
    chunk_size = counters * SUMMARIES_PER_MERGE
    # The first pass summarises each chunk separately; later passes merge into fewer groups (lanes).
    group_counts = [2**62, max(1, -(-total_rows // chunk_size))]
    while group_counts[-1] > 1:
        group_counts.append(-(-group_counts[-1] // SUMMARIES_PER_MERGE))
    chunk_id = f"xxhash64(monotonically_increasing_id() DIV {chunk_size})"
    summary = df.select(*named(key=key, lane=chunk_id, count="1L"))
    count_window = Window.partitionBy("lane").orderBy(F.desc("count"))
    full_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Misra-Gries decrement step: subtract the (counters + 1)-th largest count from every count.
    decrement = F.coalesce(
        F.nth_value("count", counters + 1).over(full_window), F.lit(0)
    )
    for num_groups in group_counts:
        summary = (
            summary.groupBy(F.pmod("lane", num_groups).alias("lane"), "key")
            .agg(F.sum("count").alias("count"))
            .withColumn("count", F.col("count") - decrement)
            .filter("count > 0")
        )
    return summary.drop("lane")


def _find_verified_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and exact ``group_size`` for up to ``counters`` heavy-hitter digests."""
    total_rows = digests.count()
    key = F.xxhash64("digest")
    candidates = misra_gries(digests, key, total_rows, counters).select("key")
    return materialize(
        digests.withColumn("key", key)
        .join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(*named(keep_id="max(doc_id)", group_size="count(*)"))
        .filter(F.col("group_size") > total_rows // (counters + 1))
    )
