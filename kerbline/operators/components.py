"""Connected components by randomised contraction.

Each step hash-partitions the edges into tasks of bounded size and computes components locally.
A node is then labelled with the lowest-priority node that any task connected it to. Priorities are
hashes reseeded at each step, so the graph shrinks by a constant factor regardless of its shape, and
long chains take logarithmically many steps (Bögeholz, Brand and Todor, ICDE 2020). The input graph
is always partitioned, however small; only an already contracted graph is finished in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.contraction import (
    EDGES_PER_TASK,
    compose_labels,
    relabel,
    num_graph_partitions,
)
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import Workspace


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` linked to another, with its component's representative as ``label``."""
    with Workspace() as workspace:
        graph = workspace.store(_deduplicate_edges(edges))
        mappings: list[DataFrame] = []
        while True:
            min_partitions = (
                1 if mappings else max(get_shuffle_partitions(edges.sparkSession), 2)
            )
            num_partitions = max(
                num_graph_partitions(graph, edges_per_task), min_partitions
            )
            mappings.append(
                workspace.store(
                    _contraction_step(graph, num_partitions, seed=len(mappings))
                )
            )
            if num_partitions == 1:
                return compose_labels(mappings)
            graph = workspace.store(
                _deduplicate_edges(relabel(graph, mappings[-1])), graph
            )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node in their component, in memory."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.where("src <> dst").selectExpr(
        "least(src, dst)", "greatest(src, dst)"
    )
    return normalized.toDF("src", "dst").distinct()


def _contraction_step(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    priorities = [
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_priority"
        for endpoint in ("src", "dst")
    ]
    return (
        edges.selectExpr("*", *priorities)
        .groupBy(F.expr(f"pmod(xxhash64(src, dst), {num_partitions})"))
        .applyInPandas(_label_partition, f"node {node_type}, label {node_type}")
        .groupBy("node")
        .agg(F.expr(f"min_by(label, xxhash64(label, {seed})) AS label"))
    )


def _label_partition(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node in an edge partition with the lowest-priority node in its local component."""
    endpoints = np.concatenate([edges.src, edges.dst])
    by_priority = np.argsort(np.concatenate([edges.src_priority, edges.dst_priority]))
    nodes = pd.Index(pd.unique(endpoints[by_priority]))
    root = local_connected_components(
        len(nodes), nodes.get_indexer(edges.src), nodes.get_indexer(edges.dst)
    )
    return pd.DataFrame({"node": nodes, "label": nodes[root]})
