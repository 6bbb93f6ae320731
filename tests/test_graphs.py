"""Tests for graph operators against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest

from kerbline.analytics import queries
from kerbline.operators.communities import detect_communities
from kerbline.operators.components import connected_components
from kerbline.operators.contraction import EDGES_PER_TASK
from kerbline.operators.pagerank import pagerank
from kerbline.session import settings
from tests.comparing import assert_same_rows, to_tuples, run_sql

EDGES_SCHEMA = "src int, dst int, weight bigint"
ONE_WAY_ROUTES = """
    SELECT pickup_location, dropoff_location, count(*)
    FROM rental_transactions WHERE pickup_location <> dropoff_location GROUP BY ALL
"""


def group_nodes_by_label(labels):
    return {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }


def compute_exact_pagerank(edges, damping):
    """Compute the random walk's stationary distribution from its full transition matrix."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    transitions = np.zeros((size, size))
    for src, dst, weight in edges:
        transitions[node_index[src], node_index[dst]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    degrees = Counter()
    for src, dst, weight in edges:
        degrees[labels[src]] += weight
        degrees[labels[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 60])
def test_connected_components_finds_long_chain_star_and_pair(spark, edges_per_task):
    chain = [f"c{i:03d}" for i in range(300)]
    leaves = [f"s{i}" for i in range(150)]
    edges = [*zip(chain, chain[1:], strict=False), *((leaf, "hub") for leaf in leaves)]
    edges += [("a", ""), ("", "a"), ("loop", "loop"), ("x", None)]
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    labels = dict(to_tuples(connected_components(edges_df, edges_per_task)))
    assert group_nodes_by_label(labels) == set(
        map(frozenset, [chain, [*leaves, "hub"], ["a", ""]])
    )


def test_pagerank_matches_exact_solution_with_hub_self_loops_and_dangling_nodes(
    spark, like_a_cluster
):
    rng = random.Random(5)
    edges = [
        (rng.randrange(15), rng.randrange(25), rng.randint(1, 9)) for _ in range(70)
    ]
    edges += [(0, leaf, 1) for leaf in range(40)]
    scores = pagerank(spark.createDataFrame(edges, EDGES_SCHEMA))
    assert_same_rows(scores, compute_exact_pagerank(edges, 0.85).items())


def test_detect_communities_recovers_planted_cliques(spark):
    cliques = [range(start, start + 7) for start in range(0, 60, 10)]
    edges = [(a, b, 5) for clique in cliques for a in clique for b in clique if a < b]
    edges += [(start, start + 11, 1) for start in range(0, 40, 10)]
    labels = detect_communities(spark.createDataFrame(edges, EDGES_SCHEMA))
    assert_same_rows(
        labels, [(node, clique[0]) for clique in cliques for node in clique]
    )


def test_detect_communities_groups_low_weight_nodes_despite_dominant_edge(spark):
    edges = [(0, 1, 6000), (10, 11, 1), (11, 12, 1), (12, 13, 1)]
    labels = dict(
        to_tuples(detect_communities(spark.createDataFrame(edges, EDGES_SCHEMA)))
    )
    assert group_nodes_by_label(labels) == {
        frozenset({0, 1}),
        frozenset({10, 11, 12, 13}),
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_flow_rank_matches_exact_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = to_tuples(run_sql(data_dir, ONE_WAY_ROUTES))
    outflow, inflow = Counter(), Counter()
    for src, dst, weight in edges:
        outflow[src] += weight
        inflow[dst] += weight
    expected = [
        (n, outflow[n], inflow[n], score)
        for n, score in compute_exact_pagerank(edges, 0.85).items()
    ]
    assert_same_rows(queries.location_flow_rank(spark, data_dir), expected)


def test_service_areas_are_modular_deterministic_and_labelled_by_min_location_id(
    spark, medium_dir
):
    edges = to_tuples(run_sql(medium_dir, ONE_WAY_ROUTES))
    areas = to_tuples(queries.location_service_areas(spark, medium_dir))
    labels = {location: area for location, area, _ in areas}
    assert modularity(edges, labels) >= 0.6
    assert {min(group) for group in group_nodes_by_label(labels)} == set(
        labels.values()
    )
    assert sum(rental_count for *_, rental_count in areas) == 2 * sum(
        weight for *_, weight in edges
    )
    three_partition_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, three_partition_conf):
        assert_same_rows(queries.location_service_areas(spark, medium_dir), areas)


def test_detect_communities_reaches_planted_modularity_on_noisy_graph(spark):
    rng = random.Random(8)
    src_nodes = [rng.randrange(3000) for _ in range(20_000)]
    edges = [
        (src, rng.randrange(3000) if rng.random() < 0.1 else src // 20 * 20 + i % 20, 1)
        for i, src in enumerate(src_nodes)
    ]
    detected_labels = dict(
        to_tuples(detect_communities(spark.createDataFrame(edges, EDGES_SCHEMA)))
    )
    planted_labels = {node: node // 20 for node in range(3000)}
    assert modularity(edges, detected_labels) >= 0.99 * modularity(
        edges, planted_labels
    )


def test_graph_queries_return_no_rows_without_one_way_rentals(spark, empty_dir):
    assert queries.location_flow_rank(spark, empty_dir).count() == 0
    assert queries.location_service_areas(spark, empty_dir).count() == 0
