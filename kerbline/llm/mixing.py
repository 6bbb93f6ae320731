"""Curriculum-based data mixing with time-varying source weights, without Python workers.

Each source has a piecewise-linear schedule of weights at evenly spaced points in training. Its
integral determines the source's share of the budget, and its running integral is the source's
cumulative demand in words. A source's documents are concatenated across epochs, and each is
positioned at the time when cumulative demand reaches its midpoint. Sorting by position gives the
training order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.columns import row_struct, word_count
from kerbline.operators.ordered import with_preceding_in_ranges
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class Curriculum:
    """Controls how much of each source is sampled and when it appears in training.

    ``schedules`` has one row per ``source`` (which may be null), with at least two non-negative
    ``weights``. Sources without a schedule are excluded. The total word budget is ``budget`` times
    the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and the
    excess is redistributed to the other sources by weight.

    Documents are never split, so a source misses its target by at most half a document. Documents
    without words are never sampled. Rows with identical ``doc_id``, ``source`` and ``text`` are all
    counted and sampled together. Rows are ordered by a hash of those columns and ``seed``, so the
    result is deterministic.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each input row, along with its ``doc_id`` and ``source``.

        ``size``, ``source_size`` and ``target`` are in words. ``positions`` holds one training time
        from 0 to 1 for each epoch in which the row is sampled, and ``draw`` is the hash that orders
        rows within a source.
        """
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                _source_key(),
                self._draw(),
                word_count("text").alias("size"),
            )
        )
        columns = (
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "positions",
            "draw",
        )
        return skew_join(doc_sizes, self._placed(doc_sizes), ["key", "draw"]).select(
            *columns
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows in training order, with all columns, once per sampled epoch.

        The result is range-partitioned by position, so output files follow the training order.
        """
        return self._mixed(
            docs, materialize(self.plan(docs).select("draw", "positions"))
        )

    def usage(self, docs: DataFrame) -> DataFrame:
        """Return :meth:`plan` plus ``taken``, each row's total words measured in the mix output."""
        plan = materialize(self.plan(docs))
        mixed = self._mixed(docs, plan.select("draw", "positions"))
        # Materialize in training order first: Spark removes a sort that only feeds an aggregate.
        emitted = materialize(
            mixed.select(self._draw(), word_count("text").alias("words"))
        )
        word_totals = (
            emitted.selectExpr("draw", "words", "0 AS equal_rows")
            .union(plan.selectExpr("draw", "0", "1"))
            .groupBy("draw")
            .agg(F.expr("sum(words) DIV sum(equal_rows) AS taken"))
        )
        return skew_join(plan, word_totals, ["draw"]).select(*plan.columns, "taken")

    def _mixed(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        sampled = plan.filter("size(positions) > 0").dropDuplicates(["draw"])
        return (
            skew_join(
                docs.select(row_struct(), self._draw()),
                sampled,
                ["draw"],
                "inner",
                like=plan,
            )
            .select("row", "draw", F.explode("positions").alias("position"))
            .orderBy("position", "draw")
            .select("row.*")
        )

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", _source_key(), "text").alias(
            "draw"
        )

    def _placed(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute ``source_size``, ``target`` and ``positions`` per source ``key`` and ``draw``."""
        with Workspace() as workspace:
            targets = materialize(self._targets(doc_sizes, workspace))
        word_counts = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("words"))
        offsets = with_preceding_in_ranges(
            word_counts, ["key"], ["draw"], before=(F.sum, "words")
        )
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(math.ceil(self.max_epochs) - 1)),
            lambda epoch: epoch * F.col("source_size")
            + F.expr("coalesce(before, 0) + words / 2"),
        )
        within_target = F.filter(
            midpoints, lambda mid: (mid < F.col("target")) & (F.col("words") > 0)
        )
        positions = F.transform(
            within_target, lambda mid: _inverse_cumulative_demand(mid / F.col("target"))
        )
        return skew_join(offsets, targets, ["key"], like=doc_sizes).select(
            "key", "draw", "source_size", "target", positions.alias("positions")
        )

    def _targets(self, doc_sizes: DataFrame, workspace: Workspace) -> DataFrame:
        """Compute each source's ``target``: its weight times a shared scale, limited to its cap."""
        is_valid = "size(weights) > 1 AND forall(weights, w -> w BETWEEN 0 AND 1e300)"
        weights = f"IF({is_valid}, CAST(weights AS ARRAY<DOUBLE>), raise_error('bad weight schedule'))"
        schedules = self.schedules.groupBy(_source_key()).agg(
            F.expr(f"max({weights}) AS weights")
        )
        add_trapezoid = "(total, at) -> total + (weights[at - 1] + weights[at]) / 2"
        cumulative_area = f"stop -> reduce(sequence(1, stop), 0D, {add_trapezoid})"
        sources = workspace.store(
            doc_sizes.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(schedules, "key", "left")
            .withColumn("weights", F.expr("coalesce(weights, array(0D, 0D))"))
            .withColumn(
                "areas",
                F.expr(f"transform(sequence(1, size(weights) - 1), {cumulative_area})"),
            )
            .withColumn("weight", F.expr("element_at(areas, -1) / size(areas)"))
            .withColumn("cap", F.col("source_size") * float(self.max_epochs))
        )
        scale = self._level(sources, workspace)
        return sources.withColumn("target", F.least("cap", F.col("weight") * scale))

    def _level(self, sources: DataFrame, workspace: Workspace) -> float:
        """Compute the scale (words per unit of weight) for uncapped sources by water-filling.

        Sources reach their caps in order of ``cap / weight``. Capping too few or too many
        underestimates the scale, so the correct value is the maximum over all cutoffs.
        """
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        if not total_weight:
            return 0.0
        weighted = sources.filter("weight > 0").selectExpr(
            "cap", "weight", "cap / weight AS full"
        )
        prefix_aggs = {"capped": (F.sum, "cap"), "spent": (F.sum, "weight")}
        prefix_sums = with_preceding_in_ranges(
            weighted, [], ["full"], workspace.store, **prefix_aggs
        )
        remaining_weight = F.greatest(total_weight - F.col("spent"), "weight")
        scale = (self.budget * total_words - F.col("capped")) / remaining_weight
        return prefix_sums.fillna(0).agg(F.max(scale)).first()[0]


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to sources sorted by code point, with null last."""
    sources = docs.select("source").distinct()
    order_by = [F.asc_nulls_last("source")]
    ranked = with_preceding_in_ranges(sources, [], order_by, rank=(F.sum, F.lit(1)))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = F.expr(f"int(coalesce(rank, 0) % {len(schedules)})")
    return ranked.select("source", *named(weights=schedule_array[schedule_index]))


def _source_key() -> Column:
    """Build a null-safe join key that distinguishes a null source from every non-null one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which a row's schedule reaches ``fraction`` of its total demand.

    Requires ``0 < fraction < 1``. Cumulative demand is quadratic within a segment; this form of the
    quadratic formula also holds when the weight is constant.
    """
    demand = fraction * F.element_at("areas", -1)
    segment = F.size(F.filter("areas", lambda area: area < demand))
    remaining = demand - F.coalesce(F.get("areas", segment - 1), F.lit(0.0))
    w_start = F.get("weights", segment)
    w_end = F.get("weights", segment + 1)
    w_at_root = F.sqrt(
        F.greatest(w_start * w_start + 2 * (w_end - w_start) * remaining, F.lit(0.0))
    )
    return (segment + 2 * remaining / (w_start + w_at_root)) / F.size("areas")
