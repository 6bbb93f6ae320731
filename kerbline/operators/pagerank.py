"""Weighted PageRank using iterative joins and aggregations.

With uniform teleportation from dangling nodes, the stationary distribution is proportional to the
solution of ``score = 1 + damping * inflow``. Each iteration propagates scores along the edges and
sums them per node. Iterations are batched into Spark jobs, and each job's result is checkpointed to
shared storage to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.operators.skew import HotKeys, skew_join
from kerbline.sources.scratch import Workspace, materialize

ITERATIONS_PER_JOB = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, normalized to sum to 1.

    ``edges`` must have ``src``, ``dst`` and ``weight`` columns. Iteration stops once no score's
    relative change exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    with Workspace() as workspace:
        nodes = workspace.store(
            edges.selectExpr("explode(array(src, dst)) AS src").distinct()
        )
        out_weights = edges.groupBy("src").agg(F.expr("sum(weight) AS outgoing"))
        normalized_edges = skew_join(edges, out_weights, ["src"], "inner").selectExpr(
            "src", "dst", f"{damping}D * weight / outgoing AS share"
        )
        # Zero-weight self-loops retain nodes with no incoming edges and carry the previous score.
        transitions = workspace.store(
            normalized_edges.union(nodes.selectExpr("src", "src", "0D"))
        )
        hot_keys = HotKeys.of(transitions, ["src"])
        agg_exprs = named(
            score="1 + sum(share * score)", last="max(IF(src = dst, score, NULL))"
        )

        scores, converged = nodes.withColumn("score", F.lit(1 / (1 - damping))), False
        while not converged:
            next_scores = scores
            for _ in range(ITERATIONS_PER_JOB):
                contributions = hot_keys.join(
                    transitions, next_scores, "inner"
                ).groupBy("dst")
                next_scores = contributions.agg(*agg_exprs).withColumnRenamed(
                    "dst", "src"
                )
            scores = workspace.store(next_scores, scores)
            converged = scores.filter(
                f"abs(score - last) > {tolerance} * score"
            ).isEmpty()
        total = scores.agg(F.sum("score")).scalar()
        return materialize(
            scores.select(*named(node="src", score=F.col("score") / total))
        )
