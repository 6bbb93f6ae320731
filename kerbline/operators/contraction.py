"""Graph contraction helpers shared by connected components and community detection.

Edges have ``src`` and ``dst`` columns. Each contraction step produces a mapping from ``node`` to
``label``, the node's representative in the contracted graph.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import Workspace, materialize

EDGES_PER_TASK = 500_000


def num_graph_partitions(edges: DataFrame, edges_per_task: int) -> int:
    """Return the number of edge partitions needed for each to fit in one task."""
    return max(1, math.ceil(edges.count() / edges_per_task))


def relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from ``mapping``."""
    relabelled = edges
    for endpoint in ("src", "dst"):
        labels = mapping.selectExpr(f"node AS {endpoint}", "label")
        relabelled = skew_join(relabelled, labels, [endpoint], "inner", like=edges)
        relabelled = relabelled.withColumn(endpoint, F.col("label")).drop("label")
    return relabelled


def compose_labels(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return each original ``node`` with its final ``label``, composing mappings last to first.

    The result is materialized separately, so the mappings can be released afterwards.
    """
    with Workspace() as workspace:
        labels = mappings[-1]
        for mapping in reversed(mappings[:-1]):
            joined = skew_join(
                mapping, labels.selectExpr("node AS label", "label AS last"), ["label"]
            )
            labels = workspace.store(
                joined.selectExpr("node", "coalesce(last, label) AS label"), labels
            )
        return materialize(labels)
