"""Louvain community detection (Blondel et al., 2008) on a weighted graph, implemented with joins.

Each iteration finds every node's best neighbouring community and moves a hash-sampled fraction of
the nodes in parallel. If modularity does not increase, the iteration is retried with a smaller
fraction, down to the single best move, which always increases it. On convergence, each community
is contracted into one node. All sums are exact, so the result does not depend on partitioning.
"""

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.contraction import compose_labels, relabel
from kerbline.operators.skew import HotKeys, skew_join
from kerbline.sources.scratch import Workspace

# Local moving stops when the combined modularity gain of all candidate moves is at most this.
MIN_MODULARITY_GAIN = 1e-4
# Moves to a smaller community are this many times less likely, so two nodes rarely just swap.
DOWNWARD_MOVE_DAMPING = 4


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node ID in its community as ``label``.

    ``edges`` has ``src``, ``dst`` and an integer ``weight``, and is treated as undirected. The
    result is deterministic.
    """
    with Workspace() as workspace:
        symmetric_edges = edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
        )
        graph = workspace.store(_sum_edge_weights(symmetric_edges))
        total_weight = graph.agg(F.sum("weight")).first()[0] or 0
        mappings: list[DataFrame] = []
        while True:
            mappings.append(_run_local_moving(graph, total_weight, workspace))
            if mappings[-1].filter("node <> label").isEmpty():
                return compose_labels(mappings)
            graph = workspace.store(
                _sum_edge_weights(relabel(graph, mappings[-1])), graph
            )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))


def _run_local_moving(
    graph: DataFrame, total_weight: int, workspace: Workspace
) -> DataFrame:
    """Start from singleton communities and move nodes between them until modularity converges."""
    edges = graph.filter("src <> dst")
    hot_keys = HotKeys.of(edges, ["dst"])

    def evaluate(membership: DataFrame) -> tuple[DataFrame, Row]:
        stored = workspace.store(
            _with_best_moves(membership, edges, hot_keys, total_weight)
        )
        return stored, _summarize_modularity(stored, total_weight)

    degrees = graph.groupBy(F.expr("src AS node")).agg(F.expr("sum(weight) AS degree"))
    membership, stats = evaluate(degrees.withColumn("label", F.col("node")))
    move_fraction = 1.0
    for attempt in count():
        if (
            not stats.promised
            or stats.promised <= MIN_MODULARITY_GAIN * total_weight**2
        ):
            break
        hash_sql = f"pmod(xxhash64(node, {attempt}), {2**30}) * IF(upward, 1, {DOWNWARD_MOVE_DAMPING})"
        is_sampled = F.expr(hash_sql) < int(move_fraction * 2**30)
        should_move = (F.col("gain") > 0) & (
            is_sampled | (F.col("node") == stats.keenest)
        )
        label = F.when(should_move, F.col("best")).otherwise(F.col("label"))
        trial, trial_stats = evaluate(
            membership.select("node", "degree", label.alias("label"))
        )
        if trial_stats.modularity > stats.modularity:
            workspace.release(membership)
            membership, stats, move_fraction = (
                trial,
                trial_stats,
                min(2 * move_fraction, 1.0),
            )
        else:
            workspace.release(trial)
            move_fraction /= 2
    min_nodes = membership.groupBy("label").agg(F.expr("min(node) AS smallest"))
    labels = skew_join(membership, min_nodes, ["label"]).selectExpr(
        "node", "smallest AS label"
    )
    return workspace.store(labels, membership)


def _with_best_moves(
    membership: DataFrame, edges: DataFrame, hot_keys: HotKeys, total_weight: int
) -> DataFrame:
    """Add each node's intra-community weight (``inside``), ``best`` community and move ``gain``.

    The gain is half the modularity increase, scaled by the squared total weight. A move is
    ``upward`` if it leads to a larger community.
    """
    sizes = membership.groupBy("label").agg(F.expr("sum(degree) AS size"))
    with_sizes = skew_join(membership, sizes, ["label"], "inner")
    neighbours = hot_keys.join(
        edges, with_sizes.selectExpr("node AS dst", "label", "size"), "inner"
    )
    candidates = (
        neighbours.selectExpr("src AS node", "label", "size", "weight")
        .union(with_sizes.selectExpr("node", "label", "size", "0L"))
        .groupBy("node", F.expr("label AS option"), "size")
        .agg(F.expr("sum(weight) AS weight"))
    )
    size_without_node = "size - IF(option = label, degree, 0)"
    score_sql = f"{_cast_to_decimal('weight')} * {total_weight} - {_cast_to_decimal('degree')} * ({size_without_node})"
    current_filter = "FILTER (WHERE option = label)"
    target_sql = "struct(size, option)"
    best_sql = f"max(struct(fit, {target_sql} AS target))"
    return (
        HotKeys(["node"], hot_keys.pieces_by_hash)
        .join(candidates, membership, "inner")
        .withColumn("fit", F.expr(score_sql))
        .groupBy("node", "degree", "label")
        .agg(
            *named(
                inside=f"max(weight) {current_filter}",
                size=f"max(size) {current_filter}",
                best=f"{best_sql}.target.option",
                upward=f"{best_sql}.target > max({target_sql}) {current_filter}",
                gain=f"max(fit) - max(fit) {current_filter}",
            )
        )
    )


def _summarize_modularity(membership: DataFrame, total_weight: int) -> Row:
    """Return the modularity (up to a constant), total potential gain and highest-gain node.

    Modularity and gain are both scaled by the squared total weight.
    """
    return membership.agg(
        *named(
            modularity=f"sum({_cast_to_decimal('inside')} * {total_weight} - {_cast_to_decimal('degree')} * size)",
            promised="2 * sum(gain)",
            keenest="max(struct(gain, node)).node",
        )
    ).first()


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(18, 0))"
