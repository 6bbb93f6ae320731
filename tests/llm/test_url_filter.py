"""Tests for URL rules and language models, with a reference model. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from kerbline.llm.queries import URL_RULES
from kerbline.llm.url_filter import CharacterModels, Rule, classify_urls
from tests.llm.corpora import assert_no_python_or_cross_join, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "host string, path string, verdict string"


def generate_url(rng, is_spam):
    words = (
        ("win", "casino", "bets", "pills", "xxx")
        if is_spam
        else ("news", "wiki", "books", "uni")
    )
    host = "-".join(rng.sample(words, 2))
    return f"https://{host}{rng.randrange(99)}.example/{rng.randrange(10**4)}"


def reference_log_ratio(labelled_urls, address, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        ends = range(order + 1, len(padded) + 1)
        return [
            [padded[end - size - 1 : end] for size in range(order + 1)] for end in ends
        ]

    counts = {"allow": Counter(), "block": Counter()}
    for host, path, verdict in labelled_urls:
        counts[verdict].update(
            ngram for ngrams in extract_ngrams(host + path) for ngram in ngrams
        )

    def interpolate(class_counts, ngrams_by_length):
        prob = 1 / 256
        for ngram in ngrams_by_length:
            continuations = {
                other: n
                for other, n in class_counts.items()
                if other[:-1] == ngram[:-1]
            }
            denominator = sum(continuations.values()) + len(continuations)
            discounted_probs = {
                other: n / denominator for other, n in continuations.items()
            }
            prob = (
                discounted_probs.get(ngram, 0)
                + (1 - sum(discounted_probs.values())) * prob
            )
        return prob

    ngrams_by_position = extract_ngrams(address)
    ratios = (
        interpolate(counts["block"], ngrams) / interpolate(counts["allow"], ngrams)
        for ngrams in ngrams_by_position
    )
    return sum(map(math.log, ratios)) / len(ngrams_by_position)


@pytest.mark.parametrize("most_broadcast", [1, 150, 10**6])
def test_log_ratio_matches_reference_interpolation(
    spark, like_a_cluster, most_broadcast
):
    rng = random.Random(0)
    labelled_urls = [
        (generate_url(rng, n % 2), "/", ("allow", "block")[n % 2]) for n in range(12)
    ]
    models = CharacterModels.fit(
        spark.createDataFrame(labelled_urls, LABELLED_URLS_SCHEMA), 2
    )
    hosts = ["", "win-bets.example", "wiki/😀\n", *(host for host, *_ in labelled_urls)]
    unlabelled_df = spark.createDataFrame(
        [(host, "", None) for host in hosts], LABELLED_URLS_SCHEMA
    )
    rows = models.with_log_ratio(unlabelled_df, most_broadcast).collect()
    assert sorted(row.host for row in rows) == sorted(hosts)
    for row in rows:
        assert row.log_ratio == pytest.approx(
            reference_log_ratio(labelled_urls, row.host, 2)
        )


def test_rare_hosts_are_scored_correctly_with_skewed_training_data(spark):
    hot_host_df = spark.range(20_000).selectExpr(
        "concat('http://hot.example/', id DIV 2) AS url",
        "IF(id % 2 = 0, 'allow', 'block') AS verdict",
    )
    rare_urls = [("http://qzjv.example/", "block"), ("http://wkyb.example/", "allow")]
    rare_examples = [
        (f"{url}{page}", verdict) for url, verdict in rare_urls for page in range(3)
    ]
    pages = spark.createDataFrame(
        [(n, url) for n, (url, _) in enumerate(rare_urls)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages,
        [],
        hot_host_df.union(spark.createDataFrame(rare_examples, hot_host_df.schema)),
    )
    blocked_score, allowed_score = (
        row.log_ratio for row in classified_df.orderBy("page_id").collect()
    )
    assert blocked_score > 1 and allowed_score < -1


def test_rule_matching_handles_edge_case_urls(spark, like_a_cluster):
    long_path = "/" + "x" * 100_000
    cases = [
        (
            "http://A.Example.NET/en/1?q=/de#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("x://É.org/fr/?u=http://b.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://example.net?x=/", "example.net", "", None, "allow"),
        (f"http://internet{long_path}", "internet", long_path, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame(
        [(n or None, case[0]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        with_clashing_columns(pages).withColumn("host", pages.url), URL_RULES
    )
    actual_df = classified_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict", "row"
    )
    assert actual_df.collect() == [(*case, "row") for case in cases]
    assert_no_python_or_cross_join(classified_df)


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    pages = spark.createDataFrame([(1, "http://a.org/ab")], PAGES_SCHEMA)
    assert classify_urls(pages, rules).first().verdict == "block"


def test_classifier_generalizes_to_unseen_urls(spark):
    rng = random.Random(1)
    examples = [
        (generate_url(rng, n % 2), ("allow", "block")[n % 2]) for n in range(400)
    ]
    pages = spark.createDataFrame(
        [(n, generate_url(rng, n % 2)) for n in range(100)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        pages, [], spark.createDataFrame(examples, "url string, verdict string")
    )
    assert all(
        row.verdict == ("allow", "block")[row.page_id % 2]
        for row in classified_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(spark.createDataFrame([], PAGES_SCHEMA), URL_RULES).collect()
        == []
    )
