"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level models.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. A URL's score
is its per-character log-likelihood ratio, which is calibrated on held-out URLs into the
probability that it should be blocked. Counting and scoring use no Python tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.columns import ascii_lower, null_to_empty, row_struct
from kerbline.llm.logistic import fit_logistic_regression
from kerbline.operators.skew import skew_join
from kerbline.sources.scratch import materialize, materialized

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
BEFORE_START, AFTER_END = "\x02", "\x03"
UNSEEN_CHARACTER_PROBABILITY = 1 / 256
CALIBRATION_FOLDS = 5
CALIBRATION_RIDGE = 0.01
# Affects only the join strategy used to look up a window's score, never the score itself.
MAX_BROADCAST_WINDOWS = 250_000
ADDED_COLUMNS = ("host", "path", "rule", "verdict", "log_ratio", "block_probability")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate for whether the rule matches a row's ``host`` and ``path``."""
        dotted_host = F.concat(F.lit("."), "host")
        return dotted_host.endswith(f".{self.host}") & F.col("path").startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    examples: DataFrame | None = None,
    block_threshold: float = 0.9,
    order: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    The longest rule matching a row's ``url`` applies, and block rules win ties. If no rule matches,
    a URL is blocked when its probability is at least ``block_threshold``. The models are trained on
    every distinct address that matches a rule, and on ``examples`` (``url`` and ``verdict``).

    A null URL, or one without ``://``, is scored with an empty host and path. Duplicate URLs count
    once in training and get the same verdict. Without held-out examples of both verdicts, every
    probability is 0.5. Input columns with the same names as the added columns are replaced.
    """
    parsed = pages.drop(*ADDED_COLUMNS).select(row_struct(), *_parse_host_and_path())
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    no_rule = F.lit(None).cast("string")
    rule_columns = {
        "rule": F.coalesce(
            *(F.when(rule.fits(), rule.name) for rule in ranked_rules), no_rule
        ),
        "verdict": F.coalesce(
            *(F.when(rule.fits(), rule.verdict) for rule in ranked_rules), no_rule
        ),
    }
    addresses = materialize(
        parsed.select("host", "path").distinct().withColumns(rule_columns)
    )
    labelled = addresses.select("host", "path", "verdict")
    if examples is not None:
        labelled = labelled.union(examples.select(*_parse_host_and_path(), "verdict"))
    labelled = labelled.filter(F.col("verdict").isin(*VERDICTS))

    is_held_out = F.pmod(F.xxhash64("host", "path"), CALIBRATION_FOLDS) == 0
    models = CharacterModels.fit(labelled.filter(~is_held_out), order)
    slope, intercept = _fit_platt_scaling(
        models.with_log_ratio(labelled.filter(is_held_out))
    )
    probability = (1 + F.tanh((slope * F.col("log_ratio") + intercept) / 2)) / 2
    predicted_verdict = F.when(
        F.col("block_probability") >= block_threshold, BLOCK
    ).otherwise(ALLOW)
    classified = materialize(
        models.with_log_ratio(addresses)
        .withColumn("block_probability", probability)
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )
    return skew_join(parsed, classified, ["host", "path"]).select(
        "row.*", *ADDED_COLUMNS
    )


@dataclass(frozen=True)
class CharacterModels:
    """Both Markov models, smoothed by Witten-Bell interpolation, with one column per verdict.

    The probability of a character is the weight of its n-gram in ``grams``, plus the backoff weight
    of its context in ``contexts`` times its probability given a context one character shorter.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, order: int) -> "CharacterModels":
        """Fit on the character n-grams of ``host`` and ``path``, with context lengths 0 to ``order``.

        Rare n-grams are not pruned, so both tables grow with the corpus. The order is variable
        because a model backs off entirely to the shorter context when a context is unseen.
        """
        by_window = labelled.select(
            "verdict", _explode_character_windows(order)
        ).groupBy("window")
        counts = (
            by_window.agg(
                *named(**{name: f"count_if(verdict = '{name}')" for name in VERDICTS})
            )
            .select(
                *VERDICTS,
                F.explode(F.array(*map(_ngram, range(order + 1)))).alias("gram"),
            )
            .groupBy("gram")
            .agg(*named(**{name: f"sum({name})" for name in VERDICTS}))
            .withColumn("context", _ngram_context())
        )
        with materialized(counts) as counts:
            # Witten-Bell counts each distinct character following a context as one unseen event.
            events = {
                f"{name}_events": f"sum({name}) + count_if({name} > 0)"
                for name in VERDICTS
            }
            gram_weights = {
                name: f"{name} / greatest({name}_events, 1)" for name in VERDICTS
            }
            totals = counts.groupBy("context").agg(*named(**events))
            grams = materialize(
                counts.join(totals, "context").select(
                    "gram", "context", *named(**gram_weights)
                )
            )
        backoff_weights = named(**{name: f"1 - sum({name})" for name in VERDICTS})
        contexts = materialize(grams.groupBy("context").agg(*backoff_weights))
        return cls(order, grams.drop("context"), contexts)

    def with_log_ratio(
        self, addresses: DataFrame, max_broadcast_windows: int = MAX_BROADCAST_WINDOWS
    ) -> DataFrame:
        """Return the distinct rows with ``log_ratio``, the mean block/allow log-likelihood ratio.

        Each distinct window is scored once. Frequent windows, at most ``max_broadcast_windows``,
        use a broadcast join, and the rest use a shuffle join.
        """
        # Key by a hash of the address to avoid shuffling a long address once per character.
        digest = F.unhex(F.sha2(F.concat("host", "path"), 256)).alias("address")
        keyed = addresses.select(row_struct(), digest, "host", "path")
        windows = keyed.select("address", _explode_character_windows(self.order))
        with materialized(windows.groupBy("window").count()) as window_counts:
            total = window_counts.agg(F.sum("count")).first()[0] or 0
            scores = materialize(self._with_evidence(window_counts))
        is_frequent = F.col("count") >= total / max_broadcast_windows
        frequent = F.broadcast(scores.filter(is_frequent).drop("count"))
        rare = scores.filter(~is_frequent).drop("count")
        scored = windows.join(frequent, "window").unionByName(
            skew_join(
                windows.join(frequent, "window", "left_anti"), rare, ["window"], "inner"
            )
        )
        ratios = scored.groupBy("address").agg(
            F.expr("round(avg(evidence), 9) AS log_ratio")
        )
        distinct_rows = keyed.select("row", "address").distinct()
        return distinct_rows.join(ratios, "address").select("row.*", "log_ratio")

    def _with_evidence(self, windows: DataFrame) -> DataFrame:
        """Add ``evidence``, the block/allow log-likelihood ratio of each window's last character."""
        lengths = range(self.order + 1)
        ngrams = windows.withColumn("gram", F.explode(F.array(*map(_ngram, lengths))))
        ngrams = ngrams.withColumn("context", _ngram_context())
        backoffs = self.contexts.select("context", F.struct(*VERDICTS).alias("weight"))
        gram_weights = self.grams.select("gram", F.struct(*VERDICTS).alias("share"))
        joined = skew_join(
            skew_join(ngrams, backoffs, ["context"]),
            gram_weights,
            ["gram"],
            like=ngrams,
        )

        def interpolate_probability(verdict: str) -> Column:
            probability = F.lit(UNSEEN_CHARACTER_PROBABILITY)
            for length in lengths:
                length_filter = f"FILTER (WHERE length(context) = {length})"
                probability *= F.expr(
                    f"coalesce(max(weight.{verdict}) {length_filter}, 1)"
                )
                probability += F.expr(
                    f"coalesce(max(share.{verdict}) {length_filter}, 0)"
                )
            return probability

        log_ratio = F.ln(
            interpolate_probability(BLOCK) / interpolate_probability(ALLOW)
        )
        return joined.groupBy(*windows.columns).agg(log_ratio.alias("evidence"))


def _parse_host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return named(host=ascii_lower(host), path=path)


def _explode_character_windows(order: int) -> Column:
    """Emit one row per address character and end marker, with its ``order`` preceding characters."""
    padded = F.concat(F.lit(BEFORE_START * order), "host", "path", F.lit(AFTER_END))
    window_pattern = F.lit(f"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, window_pattern, 1)).alias("window")


def _ngram(context_length: int) -> Column:
    return F.right("window", F.lit(context_length + 1))


def _ngram_context() -> Column:
    return F.expr("left(gram, length(gram) - 1)")


def _fit_platt_scaling(held_out: DataFrame) -> tuple[float, float]:
    """Fit the Platt slope and intercept on a histogram whose size is bounded by the ratio's range."""
    histogram = held_out.groupBy(F.round("log_ratio", 2), "verdict").count().collect()
    if {verdict for _, verdict, _ in histogram} != set(VERDICTS):
        return 0.0, 0.0
    ratios, verdicts, counts = map(np.array, zip(*sorted(histogram), strict=True))
    signs = np.where(verdicts == BLOCK, 1.0, -1.0)
    signed_features = np.column_stack([signs * ratios, signs])
    slope, intercept = fit_logistic_regression(
        signed_features, counts, CALIBRATION_RIDGE
    ).tolist()
    return slope, intercept
