"""Test the Chosen Path similarity join against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from kerbline.llm.chosen_path import ChosenPath
from kerbline.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    jaccard,
    generate_text,
    shingles,
    with_clashing_columns,
)


def brute_force_clusters(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        if jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8:
            degrees.update((i, j))
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    ids = [
        [rows[n][0] for n in cluster if rows[n][0] is not None] for cluster in clusters
    ]
    return Counter(
        (row[0], min(ids[n], default=None), len(clusters[n]), degrees[n])
        for n, row in enumerate(rows)
    )


def make_adversarial_corpus():
    """Build copies of varying similarity, a transitive chain, a shared prefix and borderline pairs."""
    base = generate_text(1, 300)
    prefix = generate_text(2, 60)
    chain = generate_text(3, 500).split()
    texts = [base] * 5 + [replace_words(base, seed, 1 + seed % 9) for seed in range(90)]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 300, 15)]
    texts += [f"{prefix} {generate_text(1000 + seed, 3 * seed)}" for seed in range(70)]
    for seed in range(20):
        words = generate_text(2000 + seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    return list(enumerate(texts))


def test_bucket_splitting_and_tiling_find_all_similar_pairs(spark, like_a_cluster):
    rows = make_adversarial_corpus()
    search = ChosenPath(bucket_limit=12)
    clusters_df = near_duplicate_classes(
        documents(spark, rows), search, block_volume=12_000
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)


def test_clusters_edge_case_rows_with_default_settings(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, replace_words(EDGE_CASE_ROWS[4][1], 1, 500)),
        (11, "  ONE "),
        (12, "One two"),
    ]
    rows += [(100 + n, text) for n, text in make_adversarial_corpus()]
    clusters_df = near_duplicate_classes(with_clashing_columns(documents(spark, rows)))
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)


def test_handles_empty_blocks_when_texts_exceed_block_size(spark):
    rows = [(seed, replace_words(generate_text(1, 400), seed, 2)) for seed in range(3)]
    clusters_df = near_duplicate_classes(documents(spark, rows), block_volume=100)
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    near_duplicates = [
        (None, replace_words(generate_text(6, 40), 0, 0) + " more"),
        (20, generate_text(8, 40).upper()),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *near_duplicates])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = sorted((row.doc_id, row.node) for row in deduped_df.collect())
    assert actual == [(doc_id, "node") for doc_id in (1, 4, 5, 6, 7, 7, 9, 20)]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_adds_runs_until_target_recall_is_met():
    search = ChosenPath(recall=0.999)
    assert search.expected_recall([1]) == pytest.approx(1 - 0.2 * 0.8, abs=0.01)
    initial_runs = search.runs_needed([])
    assert (
        search.runs_needed([4] * initial_runs)
        == 0
        < search.runs_needed([9] * initial_runs)
    )
    depths = [9] * (initial_runs + search.runs_needed([9] * initial_runs))
    assert search.expected_recall(depths[1:]) < 0.999 <= search.expected_recall(depths)
