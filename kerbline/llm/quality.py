"""Rank documents by quality with a Bradley-Terry model and filter them at a score quantile.

A document's strength is linear in its text features. The probability that it is preferred to
another is the logistic function of their strength difference. The weights minimise logistic loss
over preference pairs. Pairs provide no absolute quality threshold, so the threshold is set at a
quantile of the strengths of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.arrays import matrix_to_list_array
from kerbline.llm.columns import sanitize_utf8
from kerbline.llm.logistic import fit_logistic_regression, softplus
from kerbline.llm.text_features import FEATURE_COUNT, text_features
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import materialize

MAX_PAIRS = 40_000
PAIRS_PER_DOCUMENT = 4
RIDGE = 0.1
BINS_PER_LOGIT = 64


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and a minimum accepted strength, ``cut``."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return the Bradley-Terry strength on the log-odds scale."""
        return sum(
            features[index] * weight for index, weight in enumerate(self.weights)
        )

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a document at the threshold.

        Scores of at least 0.5 are accepted.
        """
        return (1 + F.tanh((self.strength(features) - self.cut) / 2)) / 2

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` is accepted, preserving all columns, without a shuffle.

        Identical texts get the same score, so duplicates and ties at the threshold are either all
        kept or all dropped.
        """
        return docs.filter(self.score(extract_features("text")) >= 0.5)


def extract_features(text: Column | str) -> Column:
    """Compute a document-level feature vector, including for null and empty text."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(text_features(texts))

    return features(sanitize_utf8(text))


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for every row, materialized once to shared storage."""
    return materialize(
        docs.select("doc_id", extract_features("text").alias("features"))
    )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (quality 0).

    Each class is sampled in hash order, and the smaller sample is reused round-robin. Null labels
    and documents with conflicting labels are excluded.
    """
    labels, sample_hash = _filter_consistent_labels(labels), F.xxhash64("doc_id")
    winners_df, losers_df = (
        materialize(
            labels.filter(F.col("quality") == quality)
            .orderBy(sample_hash, "doc_id")
            .limit(max_pairs // PAIRS_PER_DOCUMENT)
            .select(
                F.col("doc_id").alias(side),
                (F.row_number().over(Window.orderBy(sample_hash, "doc_id")) - 1).alias(
                    f"{side}_place"
                ),
            )
        )
        for side, quality in (("winner", 1), ("loser", 0))
    )
    num_winners = winners_df.count()
    num_losers = losers_df.count()
    max_count = max(num_winners, num_losers)
    pair_indices_df = labels.sparkSession.range(
        max_count * min(PAIRS_PER_DOCUMENT, num_winners, num_losers)
    )
    pair_indices_df = pair_indices_df.selectExpr(
        f"id % {max_count} % {num_winners} AS winner_place",
        f"(id % {max_count} + id DIV {max_count}) % {num_losers} AS loser_place",
    )
    return (
        pair_indices_df.join(winners_df, "winner_place")
        .join(losers_df, "loser_place")
        .select("winner", "loser")
    )


def fit_ranker(
    features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit the weights from ``winner`` and ``loser`` ids, leaving the threshold at 0.

    At most ``max_pairs`` pairs are sampled in hash order. Pairs with a null or unknown id are
    ignored, duplicate pairs count each time, and only one row is used for a duplicate ``doc_id``.
    With no pairs, all documents get the same strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    pairs = pairs.toArrow()
    ids = pa.chunked_array(
        [*pairs["winner"].chunks, *pairs["loser"].chunks], pairs["loser"].type
    )
    doc_ids_df = features.sparkSession.createDataFrame(
        pa.table({"doc_id": ids.unique()})
    )
    sampled_df = (
        features.join(F.broadcast(doc_ids_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    vectors = {doc_id: np.array(vector) for doc_id, vector in sampled_df.collect()}
    differences = [
        vectors[winner] - vectors[loser]
        for winner, loser in zip(*pairs.to_pydict().values(), strict=True)
        if winner in vectors and loser in vectors
    ]
    design_matrix = np.reshape(differences, (-1, FEATURE_COUNT))
    return QualityRanker(
        tuple(
            fit_logistic_regression(
                design_matrix, np.ones(len(design_matrix)), RIDGE
            ).tolist()
        )
    )


def set_threshold_at_quantile(
    ranker: QualityRanker, features: DataFrame, quantile: float
) -> QualityRanker:
    """Return a ranker that rejects the bottom ``quantile`` of documents, or fewer if ties occur."""
    return _Strengths.of(ranker, features.withColumn("quality", F.lit(None))).cut_at(
        quantile
    )


def fit_ranker_from_labels(
    features: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on binary ``quality`` labels, with its threshold at the best-fitting quantile.

    If either class is missing from the labels, all documents are accepted.
    """
    ranker = fit_ranker(features, preferences_from_labels(labels, max_pairs), max_pairs)
    histogram = _Strengths.of(ranker, features, _filter_consistent_labels(labels))
    return histogram.cut_at(histogram.best_share())


@dataclass(frozen=True)
class _Strengths:
    """A histogram of document strengths. Its size is bounded because features are in [0, 1]."""

    ranker: QualityRanker
    levels: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, ranker: QualityRanker, features: DataFrame, labels: DataFrame | None = None
    ) -> "_Strengths":
        bin_index = F.floor(ranker.strength(F.col("features")) * BINS_PER_LOGIT)
        binned_df = features.withColumn("level", bin_index).drop("features")
        binned_df = (
            binned_df if labels is None else skew_join(binned_df, labels, ["doc_id"])
        )
        counts = named(
            all="count(*)", good="count_if(quality = 1)", bad="count_if(quality = 0)"
        )
        histogram = sorted(binned_df.groupBy("level").agg(*counts).collect())
        bin_indices, *totals = np.reshape(histogram, (-1, 4)).T
        return cls(ranker, (bin_indices + 0.5) / BINS_PER_LOGIT, *totals)

    @property
    def cuts(self) -> np.ndarray:
        """Candidate thresholds: below all bins, midway between adjacent bins, and above all."""
        midpoints = (self.levels[1:] + self.levels[:-1]) / 2
        return np.concatenate([self.levels[:1] - 1, midpoints, self.levels[-1:] + 1])

    @property
    def shares(self) -> np.ndarray:
        """The fraction of documents below each candidate threshold."""
        return np.cumsum([0, *self.documents]) / self.documents.sum()

    def best_share(self) -> float:
        """Return the threshold quantile that minimises logistic loss on the labels."""
        if not (self.good.any() and self.bad.any()):
            return 0.0
        losses = [
            self.good @ softplus(threshold - self.levels)
            + self.bad @ softplus(self.levels - threshold)
            for threshold in self.cuts
        ]
        return self.shares[np.argmin(losses)]

    def cut_at(self, quantile: float) -> QualityRanker:
        """Return a ranker with the highest threshold whose rejection rate is <= ``quantile``."""
        if not len(self.levels):
            return self.ranker
        return QualityRanker(
            self.ranker.weights, float(self.cuts[self.shares <= quantile][-1])
        )


def _filter_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, dropping documents with conflicting labels."""
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    return labels_by_doc.agg(F.avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
