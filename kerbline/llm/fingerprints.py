"""Document fingerprinting with one-permutation MinHash.

Each word shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each
probes the others in its own random order and copies the first non-empty one. Only a few low-order
bits per bin are stored, and the similarity estimate is corrected for random collisions (Li and
König, 2010). A fingerprint depends only on its own text, so no shuffle is needed.
"""

from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    deterministic_random,
    matrix_to_list_array,
    offsets_to_parent_indices,
    splitmix64,
    iter_text_slices,
)
from kerbline.llm.columns import sanitize_utf8
from kerbline.llm.shingles import SHINGLE_WORDS, hash_shingles, word_hashes

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash over ``width``-word shingles, using ``bins`` bins of ``bits`` bits each."""

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit words.

        Fingerprints ignore case and spacing. A text shorter than the shingle width is treated as a
        single shingle. All texts without words, including null, share one fingerprint that is
        dissimilar to all others.
        """

        @F.arrow_udf("array<bigint>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            probes = (
                deterministic_random(self.bins**2)
                .astype(np.uint32)
                .reshape(self.bins, self.bins)
            )
            packed = [np.empty((0, self.bins * self.bits // 64), np.uint64)]
            for row_slice in iter_text_slices(texts):
                packed.append(
                    self._pack(_densify(self._minima(texts[row_slice]), probes))
                )
            return matrix_to_list_array(np.concatenate(packed).view(np.int64))

        return fingerprint(sanitize_utf8(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = int(np.uint64(low_bit_mask).view(np.int64))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 2**step)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask).cast("bigint")))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins), F.lit(0), add
        )
        return F.greatest(
            F.lit(0.0), 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        )

    def _minima(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = hash_shingles(*word_hashes(texts), self.width)
        minima = np.full(len(texts) * self.bins, EMPTY_BIN)
        bin_indices = offsets_to_parent_indices(offsets) * self.bins + (
            hashes % self.bins
        ).astype(np.int64)
        np.minimum.at(minima, bin_indices, hashes)
        return minima.reshape(-1, self.bins)

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        # Salt the hash per bin so collisions stay independent across bins copied from one source.
        low_bits = splitmix64(minima ^ deterministic_random(self.bins)) & np.uint64(
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(minima), -1, len(shifts)) << shifts, 2
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def _densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin ``i`` in place from the non-empty bin with lowest ``probes[i, j]``."""
    for bins in minima:
        is_empty = bins == EMPTY_BIN
        if is_empty.any() and not is_empty.all():
            filled_indices = np.flatnonzero(~is_empty)
            bins[is_empty] = bins[
                filled_indices[probes[is_empty][:, filled_indices].argmin(axis=1)]
            ]
    return minima
