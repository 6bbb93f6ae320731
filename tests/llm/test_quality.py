"""Test the quality ranker on held-out documents. Low-quality texts are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.logistic import fit_logistic_regression
from kerbline.llm.quality import (
    set_threshold_at_quantile,
    document_features,
    fit_ranker,
    preferences_from_labels,
    fit_ranker_from_labels,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_noisy_text(seed, num_corrupted):
    words = generate_text(seed, 100).split()
    return " ".join(
        f"{word}###" if n < num_corrupted else word for n, word in enumerate(words)
    )


def test_fit_recovers_true_weights_from_simulated_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    is_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    rows = np.where(is_preferred[:, None], differences, -differences)
    assert fit_logistic_regression(rows, np.ones(len(rows)), 0.1) == pytest.approx(
        true_weights, abs=0.1
    )


def test_held_out_accuracy(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_df = scores_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).filter("held_out")
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_pairwise_ranker_filters_at_quantile_threshold(spark):
    features_df = document_features(
        documents(spark, [(n, make_noisy_text(0, n)) for n in range(40)])
    )
    pairs = [(n, n + 6) for n in range(0, 34, 2)] + [(None, 1), (1, 999), (0, 6)]
    ranker = fit_ranker(
        features_df, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    score = set_threshold_at_quantile(ranker, features_df, 0.25).score(
        F.col("features")
    )
    assert sorted(row.doc_id for row in features_df.filter(score >= 0.5).collect()) == [
        *range(30)
    ]


def test_preference_pairs_are_capped_and_skip_null_or_conflicting_labels(spark):
    rows = [(n, int(n >= 5)) for n in range(100)] + [(0, 1), (None, 0), (200, None)]
    pairs = preferences_from_labels(
        spark.createDataFrame(rows, LABELS_SCHEMA), max_pairs=40
    ).collect()
    assert len(set(pairs)) == len(pairs) == 40
    assert all(winner >= 5 and 1 <= loser < 5 for winner, loser in pairs)


def test_scores_edge_case_rows_and_preserves_schema_when_filtering(spark):
    sample_rows = [
        (100 + n, make_noisy_text(n, 0 if n % 4 else 60), "web") for n in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(100 + n, int(n % 4 > 0)) for n in range(20)], LABELS_SCHEMA
    )
    docs_df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *sample_rows]))
    features_df = document_features(docs_df)
    ranker = fit_ranker_from_labels(features_df, labels_df)
    scores = dict(
        features_df.select("doc_id", ranker.score(F.col("features"))).collect()
    )
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    accepted_df = ranker.keep_accepted(docs_df)
    ids = [row.doc_id for row in accepted_df.collect()]
    assert accepted_df.dtypes == docs_df.dtypes and ids.count(6) == 2 and None in ids
    assert [n for n in range(40) if 100 + n in ids] == [n for n in range(40) if n % 4]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_keeps_all_rows_with_single_class_labels(spark, rows):
    docs_df = documents(spark, rows)
    ranker = fit_ranker_from_labels(
        document_features(docs_df), spark.createDataFrame([(4, 1)], LABELS_SCHEMA)
    )
    assert ranker.keep_accepted(docs_df).count() == len(rows)
