"""Test that Bloom filters have no false negatives, and few false positives unless saturated."""

import pytest

from kerbline.operators import membership
from kerbline.operators.membership import BloomFilter


@pytest.mark.parametrize(("most_words", "most_strangers"), [(2**22, 0.02), (16, 1)])
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_strangers
):
    monkeypatch.setattr(membership, "MOST_WORDS", most_words)
    df = spark.range(80_000).selectExpr(
        "nullif(string(id), '0') AS key", "id % 2 = 0 AS listed"
    )
    may_contain_key = BloomFilter(df.filter("listed"), "key").may_contain("key")
    counts = dict(df.filter(may_contain_key).groupBy("listed").count().collect())
    assert counts[True] == 40_000
    assert counts[False] <= most_strangers * 40_000


def test_empty_filter_rejects_all_rows(spark):
    df = spark.range(10).selectExpr("nullif(id, 0) AS key")
    assert (
        df.filter(~BloomFilter(df.filter("false"), "key").may_contain("key")).count()
        == 10
    )
