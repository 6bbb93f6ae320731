"""Test that the Bloom filter has no false negatives, whether adequately sized or saturated."""

import pytest

from kerbline.llm import bloom


@pytest.mark.parametrize(
    ("most_words", "most_passing"), [(bloom.MOST_WORDS, 1300), (8, 20_000)]
)
def test_no_false_negatives(spark, monkeypatch, most_words, most_passing):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    filtered_df = bloom.apply_bloom_filter(spark.range(20_000), spark.range(1000), "id")
    assert (
        filtered_df.filter("id < 1000").count()
        == 1000
        <= filtered_df.count()
        <= most_passing
    )
