"""Hash the words and word shingles in a batch of texts.

Texts are lowercased and split into words on ASCII whitespace. Results are returned as a flat array
of 64-bit hashes, with offsets that delimit the texts.
"""

from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import (
    lengths_to_offsets,
    deterministic_random,
    flatten_bytes,
    offsets_to_parent_indices,
    splitmix64,
)

SHINGLE_WORDS = 5
HASH_BASE = 0x2545F4914F6CDD1D
BYTE_VALUES = np.where(
    np.isin(np.arange(256), list(whitespace.encode())), 0, deterministic_random(256)
)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, along with per-text offsets."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", lowercased, " "))
    values = BYTE_VALUES[data]
    in_word = values != 0
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1]) + 1
    # Compute one polynomial hash over the whole batch, then shift each word's terms to position 0.
    powers = np.cumprod(np.full(len(data), HASH_BASE, np.uint64))
    shift = powers[len(data) - word_starts] * np.uint64(
        pow(HASH_BASE, -len(data), 2**64)
    )
    hashes = splitmix64(np.add.reduceat(values * powers, word_starts) * shift)
    return hashes, np.searchsorted(word_starts, offsets)


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` consecutive words.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    text_indices = offsets_to_parent_indices(offsets)
    positions = np.arange(len(words))
    remaining_words = offsets[1:][text_indices] - positions
    hashes = words.copy()
    for step in range(1, shingle_size):
        hashes = hashes * np.uint64(HASH_BASE) + np.roll(words, -step) * (
            remaining_words > step
        )
    is_shingle_start = (remaining_words >= shingle_size) | (
        positions == offsets[:-1][text_indices]
    )
    counts = np.bincount(text_indices[is_shingle_start], minlength=len(offsets) - 1)
    return splitmix64(hashes[is_shingle_start]), lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashes, offsets = hash_shingles(*word_hashes(texts), shingle_size)
    return [distinct(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order.

    Sorting is much faster here than the hash table used by ``np.unique``.
    """
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
