"""Language-agnostic document features that distinguish prose from boilerplate, spam and noise."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import (
    flatten_bytes,
    offsets_to_parent_indices,
    iter_text_slices,
)
from kerbline.llm.shingles import hash_shingles, word_hashes

# Later classes take precedence when a character appears in more than one.
CHARACTER_CLASSES = {
    "symbols": punctuation,
    "upper_case": ascii_uppercase,
    "digits": digits,
    "line_feeds": "\n",
    "full_stops": ".",
    "clause_marks": ",;:'\"()-",
    "exclamations": "!?",
    "separators": "|\t",
}
MEASURES = (
    *CHARACTER_CLASSES,
    "words_per_byte",
    "shortness",
    "stutter",
    "commonest_word",
    "repeated_words",
    "commonest_triple",
    "repeated_triples",
)
FEATURE_COUNT = 2 * len(MEASURES)
SHORT_TEXT_WORDS = 10


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the measures as ratios in [0, 1], followed by their square roots.

    The square roots let a linear model respond strongly to small ratios and then level off.
    """
    ratios = [
        _compute_measures(texts[row_slice]) for row_slice in iter_text_slices(texts)
    ]
    ratios = np.concatenate([np.empty((0, len(MEASURES))), *ratios])
    return np.hstack([ratios, np.sqrt(ratios)])


def _compute_measures(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(CHARACTER_CLASSES) + 1
    characters = np.bincount(
        offsets_to_parent_indices(offsets) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    )

    words, word_offsets = word_hashes(texts)
    text_indices = offsets_to_parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    repeats_previous = (words[1:] == words[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    safe_word_counts = np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.minimum(
                characters.reshape(-1, num_classes)[:, 1:] / safe_word_counts[:, None],
                1,
            ),
            word_counts / np.maximum(np.diff(offsets), 1),
            SHORT_TEXT_WORDS / (SHORT_TEXT_WORDS + word_counts),
            np.bincount(text_indices[1:][repeats_previous], minlength=len(texts))
            / safe_word_counts,
            *_compute_repetition_ratios(words, word_offsets),
            *_compute_repetition_ratios(*hash_shingles(words, word_offsets, 3)),
        ]
    )


def _compute_repetition_ratios(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text fractions of items that duplicate the most frequent item, and any item."""
    ratios = np.zeros((len(offsets) - 1, 2))
    for text_index, items in enumerate(np.split(hashes, offsets[1:-1])):
        if len(items):
            counts = np.unique(items, return_counts=True)[1]
            ratios[text_index] = (counts.max() - 1) / len(items), 1 - len(counts) / len(
                items
            )
    return ratios.T
