"""Test exact deduplication against a reference group-by, and the Misra-Gries error bound."""

import hashlib
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    documents,
    with_clashing_columns,
)

ROWS = [
    *(row[:2] for row in EDGE_CASE_ROWS),
    *((100 + n, random.Random(n).choice(["Hot text", "HOT TEXT"])) for n in range(120)),
    *[(999, "hot text")] * 3,
    (None, "hot TEXT"),
    *((300 + n, f"light {n % 70}") for n in range(150)),
    (20, "É A"),
    (21, "é a"),
    (22, "É a"),
]


def group_duplicates(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(
            hashlib.sha256((text or "").encode().lower()).digest(), []
        ).append(doc_id)
    return groups


def expected_retained_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_misra_gries_keeps_heavy_hitters_within_size_and_error_bounds(spark):
    values = [1] * 700 + [2] * 450 + [3] * 100 + list(range(10, 760))
    random.Random(0).shuffle(values)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    summary = dict(misra_gries(df, F.col("value"), len(values), 4).collect())
    assert {1, 2} <= summary.keys() and len(summary) <= 4
    assert all(
        0 <= values.count(key) - count <= len(values) / 5
        for key, count in summary.items()
    )


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_duplicate_groups_are_independent_of_detected_heavy_hitters(
    spark, like_a_cluster, counters
):
    actual_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), counters
    )
    groups = group_duplicates(ROWS).items()
    expected = [
        (doc_id, expected_retained_id(ids), len(ids), digest)
        for digest, ids in groups
        for doc_id in ids
    ]
    assert_same_rows(actual_df, expected)
    assert_no_python_or_cross_join(actual_df)


def test_keeps_one_row_per_text_and_preserves_columns(spark, like_a_cluster):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df, counters=4)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = Counter(
        (expected_retained_id(ids), "digest") for ids in group_duplicates(ROWS).values()
    )
    assert Counter((row.doc_id, row.digest) for row in deduped_df.collect()) == expected
    assert_no_python_or_cross_join(deduped_df)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(queries.exact_copies(spark, small_dir), expected)
