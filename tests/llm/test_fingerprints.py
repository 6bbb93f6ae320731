"""Test MinHash similarity estimates against the exact Jaccard similarity."""

import numpy as np
import pytest

from kerbline.llm.fingerprints import OnePermutationMinHash, as_hex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    jaccard,
    generate_text,
    shingles,
    with_clashing_columns,
)


def estimate_similarities(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.array(
        fingerprints_df.select(minhash.likeness("one", "other")).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [30, 2000])
def test_estimates_are_unbiased_with_few_bits_and_mostly_empty_bins(spark, bits, words):
    texts = [generate_text(seed, words) for seed in range(150)]
    pairs = [
        (text, replace_words(text, n, (1 + n % 3) * words // 30))
        for n, text in enumerate(texts)
    ]
    expected = [jaccard(shingles(left), shingles(right)) for left, right in pairs]
    errors = (
        estimate_similarities(spark, OnePermutationMinHash(bits=bits), pairs) - expected
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < (0.07 if bits == 1 else 0.045)


def test_similarity_is_one_for_equivalent_texts_and_low_for_distinct_short_texts(spark):
    equivalent = [
        (None, ""),
        ("", " \n"),
        ("É one", "é  ONE"),
        (generate_text(1, 60_000),) * 2,
    ]
    distinct = [
        ("", "one"),
        ("one two", "two one"),
        *((f"a{n}", f"b{n}") for n in range(100)),
    ]
    estimates = estimate_similarities(
        spark, OnePermutationMinHash(), equivalent + distinct
    )
    assert (estimates[: len(equivalent)] == 1).all() and (
        estimates[len(equivalent) :] < 0.1
    ).all()


def test_fingerprints_are_independent_of_partitioning(spark):
    def collect_fingerprints(df):
        hex_col = as_hex(OnePermutationMinHash().fingerprint("text"))
        return sorted(row[0] for row in df.select(hex_col).collect())

    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    baseline = collect_fingerprints(docs_df.coalesce(1))
    assert baseline == collect_fingerprints(docs_df.repartition(11)) and {
        *map(len, baseline)
    } == {256}
    assert collect_fingerprints(documents(spark, [])) == []


def test_bins_must_align_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit words"):
        OnePermutationMinHash(bins=10)
