"""Set similarity search using the Chosen Path join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as a fixed number of MinHash tokens. The fraction of tokens that two sets share
approximates their Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples
``1 / threshold`` token positions on average and assigns its sets to one child bucket per sampled
token, so a similar pair is expected to collide in at least one. Splitting stops when a bucket is
small enough to search by brute force, or when its average similarity is so high that splitting
would not shrink it. Runs are repeated until the target recall is met for the depths they reached.

Each bucket emits spanning edges rather than all of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.arrays import (
    matrix_to_binary_array,
    deterministic_random,
    flatten_bytes,
    splitmix64,
)
from kerbline.operators.components import local_connected_components
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import Workspace, materialize

SIGNATURE_LENGTH = 128
SHINGLE_BATCH_SIZE = 1024
BUCKET_BATCH_SIZE = 256
INITIAL_DEPTH_ESTIMATE = 4
DENSE_THRESHOLD_RATIO = 0.65
SKETCH_FALSE_NEGATIVE_SHARE = 0.05
PERMUTATIONS = (deterministic_random(SIGNATURE_LENGTH).astype(np.uint32) | 1)[:, None]
EMBEDDING_SCHEMA = "signature binary, bits bigint"


def embed(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    """Compute the MinHash ``signature`` and ``bits`` columns for each set.

    ``signature`` holds 32-bit tokens, with the lowest byte of every token stored first so that its
    prefix is a compact sketch of the set. ``bits`` packs the lowest bit of the first 64 tokens.
    """
    tokens = np.array([_min_hashes(hashes) for hashes in sets], "<u4")
    planes = (
        tokens.view(np.uint8).reshape(len(sets), SIGNATURE_LENGTH, 4).transpose(0, 2, 1)
    )
    bits = np.packbits(tokens[:, :64] & 1, axis=1).view(np.int64).ravel()
    return {
        "signature": matrix_to_binary_array(planes.reshape(len(sets), -1)),
        "bits": pa.array(bits),
    }


@dataclass(frozen=True)
class ChosenPath:
    """Candidate search that finds pairs at Jaccard ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_limit`` sets are searched by
    brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 500

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "need 0.2 <= threshold <= 1, 0 < recall < 1 and bucket_limit > 1"
            )

    def candidate_edges(self, embeddings: DataFrame) -> DataFrame:
        """Return ``src``, ``dst`` edges whose connected components contain the similar pairs.

        ``embeddings`` must have a unique ``node`` and the columns from :func:`embed`. It is scanned
        multiple times.
        """
        with Workspace() as workspace:
            depths: list[int] = []
            levels: list[DataFrame] = []
            while num_runs := self.runs_needed(depths):
                new_levels = self._descend(
                    embeddings, range(len(depths), len(depths) + num_runs), workspace
                )
                depths += [len(new_levels)] * num_runs
                levels += new_levels
            members = reduce(DataFrame.union, levels)
            star_edges = members.filter("fate = 'dense'").selectExpr(
                "node AS src", "hub AS dst"
            )
            sketches = embeddings.selectExpr(
                "node", f"substr(signature, 1, {SIGNATURE_LENGTH}) AS sketch"
            )
            buckets = (
                members.filter("fate = 'small'")
                .join(sketches, "node")
                .groupBy("path")
                .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
                .select("members")
            )
            forest_edges = buckets.mapInArrow(
                self._brute_force, "src bigint, dst bigint"
            )
            return materialize(star_edges.union(forest_edges))

    def expected_recall(self, depths: list[int]) -> float:
        """Return the probability that runs of these depths find a pair exactly at the threshold."""
        match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        min_branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_miss = [np.zeros(SIGNATURE_LENGTH + 1)]
        for _ in range(max(depths, default=0)):
            p_survive = match_rate * (1 - p_miss[-1])
            p_miss.append(
                (1 - p_survive) ** min_branches * (1 - p_extra_branch * p_survive)
            )
        p_found = 1 - np.prod([p_miss[depth] for depth in depths], axis=0)
        return float((self._sharing * p_found)[self._least_shared :].sum())

    def runs_needed(self, depths: list[int]) -> int:
        """Return the number of additional runs needed to reach the target recall.

        Assumes that each new run is as deep as the deepest completed run in ``depths``.
        """
        max_depth = max(depths, default=INITIAL_DEPTH_ESTIMATE)
        num_runs = 0
        while self.expected_recall(depths + [max_depth] * num_runs) < self.recall:
            num_runs += 1
        return num_runs

    @cached_property
    def _sharing(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        coefficients = np.array(
            [
                math.comb(SIGNATURE_LENGTH, matches)
                for matches in range(SIGNATURE_LENGTH + 1)
            ],
            float,
        )
        matches = np.arange(SIGNATURE_LENGTH + 1)
        return (
            coefficients
            * self.threshold**matches
            * (1.0 - self.threshold) ** (SIGNATURE_LENGTH - matches)
        )

    @cached_property
    def _least_shared(self) -> int:
        """Minimum number of matching tokens for the brute-force search to accept a candidate."""
        max_false_negative_rate = SKETCH_FALSE_NEGATIVE_SHARE * (1 - self.recall)
        return int(np.searchsorted(np.cumsum(self._sharing), max_false_negative_rate))

    def _descend(
        self, embeddings: DataFrame, runs: range, workspace: Workspace
    ) -> list[DataFrame]:
        """Split buckets for the given runs, returning each level's members and bucket ``fate``."""
        root_paths = F.array(*(F.xxhash64(F.lit(run)) for run in runs))
        active = embeddings.select(
            "node", "signature", "bits", root_paths.alias("paths")
        )
        levels = []
        while True:
            assignments = active.mapInArrow(
                self._split, "node bigint, bits bigint, path bigint"
            )
            assignments = workspace.store(assignments)
            levels.append(
                workspace.store(self._with_fates(assignments, workspace), assignments)
            )
            to_split = levels[-1].filter("fate = 'split'")
            if to_split.isEmpty():
                workspace.release(active)
                return levels
            paths = to_split.groupBy("node").agg(F.collect_list("path").alias("paths"))
            active = workspace.store(active.drop("paths").join(paths, "node"), active)

    def _with_fates(self, assignments: DataFrame, workspace: Workspace) -> DataFrame:
        """Drop singleton buckets and classify the rest as ``small``, ``dense`` or ``split``."""
        bucket_sizes = workspace.store(
            assignments.groupBy("path").count().filter("count > 1")
        )
        members = workspace.store(
            skew_join(assignments, bucket_sizes, ["path"], "inner"), bucket_sizes
        )
        large = members.filter(F.col("count") > self.bucket_limit)
        # Two sets match on a bit with probability (1 + J) / 2, so the mean squared bit bias
        # estimates the bucket's mean Jaccard similarity J.
        squared_biases = " + ".join(
            f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(64)
        )
        is_dense = (
            f"({squared_biases}) / 64 >= {DENSE_THRESHOLD_RATIO * self.threshold}"
        )
        status_aggs = named(fate=f"IF({is_dense}, 'dense', 'split')", hub="min(node)")
        statuses = workspace.store(large.groupBy("path").agg(*status_aggs))
        small = members.filter(F.col("count") <= self.bucket_limit)
        return small.selectExpr(
            "node", "path", "'small' AS fate", "bigint(NULL) AS hub"
        ).union(
            skew_join(large, statuses, ["path"], "inner").select(
                "node", "path", "fate", "hub"
            )
        )

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign the sets in each bucket to one child bucket per sampled token."""
        for batch in batches:
            planes = flatten_bytes(batch["signature"])[0].reshape(
                len(batch), 4, SIGNATURE_LENGTH
            )
            tokens = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[
                :, :, 0
            ]
            parent_indices = batch["paths"].value_parent_indices().to_numpy()
            paths = batch["paths"].flatten().to_numpy().view(np.uint64)
            for branch in range(math.ceil(1 / self.threshold)):
                hashes = splitmix64(paths + np.uint64(branch))
                is_sampled = hashes / 2.0**64 <= 1 / self.threshold - branch
                rows = parent_indices[is_sampled]
                hashes = hashes[is_sampled]
                child_paths = splitmix64(
                    hashes ^ tokens[rows, hashes % SIGNATURE_LENGTH]
                ).view(np.int64)
                yield batch.select(["node", "bits"]).take(rows).append_column(
                    "path", child_paths
                )

    def _brute_force(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all sketches in each small bucket and emit a spanning forest of the matches."""
        for batch in batches:
            for offset in range(0, len(batch), BUCKET_BATCH_SIZE):
                buckets = batch["members"].slice(offset, BUCKET_BATCH_SIZE)
                nodes, sketches = buckets.flatten().flatten()
                sketches = flatten_bytes(sketches)[0].reshape(-1, SIGNATURE_LENGTH)
                starts = buckets.offsets.to_numpy()[:-1] - buckets.offsets[0].as_py()
                groups = zip(starts, np.split(sketches, starts[1:]), strict=True)
                roots = np.concatenate(
                    [start + self._roots(group) for start, group in groups]
                )
                edges = pa.record_batch({"src": nodes, "dst": nodes.take(roots)})
                yield edges.filter(roots != np.arange(len(roots)))

    def _roots(self, sketches: np.ndarray) -> np.ndarray:
        matches = (sketches[:, None] == sketches[None]).view(np.uint64)
        match_counts = np.bitwise_count(matches).sum(axis=2, dtype=np.uint8)
        return local_connected_components(
            len(sketches), *np.nonzero(match_counts >= self._least_shared)
        )


def _min_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return, per permutation, the high 32 bits of the hash with the smallest permuted low 32."""
    minima = hashes[:0]
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        candidates = np.concatenate(
            [minima, hashes[start : start + SHINGLE_BATCH_SIZE]]
        )
        minima = candidates[
            (PERMUTATIONS * candidates.astype(np.uint32)).argmin(axis=1)
        ]
    return minima >> 32 if len(hashes) else np.zeros(SIGNATURE_LENGTH, np.uint64)
