"""Tokenization with the ``tokenizers`` library, cached so a task encodes each distinct word once.

A byte-level BPE tokenizer pre-tokenizes text into words with a fixed regex and never merges across
word boundaries. Texts are therefore split where that regex is guaranteed to split, and the token
ids of each fragment are cached. Uncached fragments that are plain words need no further
pre-tokenization and are passed directly to the tokenizer's model in batches. The ids are identical
to those from encoding the whole text. Any other kind of tokenizer receives whole texts.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from kerbline.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 2 * 2**20
REMEMBERED_IDS = 2_000_000
FRAGMENTS_PER_CALL = 128
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+$"

# Byte-level vocabularies map printable bytes to themselves, and the rest in order from U+0100 up.
PRINTABLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
BYTE_TO_UNICODE = np.where(
    PRINTABLE, np.arange(256), 0xFF + np.cumsum(~PRINTABLE)
).astype("<u2")
SEPARATOR = chr(BYTE_TO_UNICODE[0])

# Byte classes. A DOUBTFUL byte may be whitespace or the lead byte of a whitespace character.
DOUBTFUL, SPACE, LINE_FEED, ALPHANUMERIC, PUNCTUATION, OTHER = range(6)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = DOUBTFUL
BYTE_CLASSES[ord(" ")] = SPACE
BYTE_CLASSES[ord("\n")] = LINE_FEED
BYTE_CLASSES[list((ascii_letters + digits).encode())] = ALPHANUMERIC
BYTE_CLASSES[list(punctuation.encode())] = PUNCTUATION


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file accessible to every executor, and the end-of-document id."""

    path: str
    end_id: int

    @classmethod
    def default(cls, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Return the 50,257-token byte-level vocabulary in ``folder`` (default ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(
                folder or os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
            ),
            end_id,
        )


class Encoder:
    """Per-task text encoder. Special tokens that appear in the input are treated as plain text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A task has one core, so the library's threads would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._splits_into_words = _splits_into_words(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        splits = (
            _find_word_boundaries(data, text_offsets)
            if self._splits_into_words
            else np.unique(text_offsets)
        )
        cache_indices = self._entries(to_binary_array(data, splits))
        starts, lengths = self._spans.take(cache_indices, axis=0).T
        id_offsets = lengths_to_offsets(lengths)
        ids = self._ids[
            np.repeat(starts - id_offsets[:-1], lengths) + np.arange(id_offsets[-1])
        ]
        doc_offsets = id_offsets[np.searchsorted(splits, text_offsets)]
        return np.insert(ids, doc_offsets[1:], self._end_id), doc_offsets + np.arange(
            len(doc_offsets)
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = np.empty(0, "<u4")
        self._spans = np.empty((0, 2), np.int64)

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding any cache misses first."""
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._learn(self._known[num_cached:].cast(pa.string()))
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _learn(self, new: pa.Array) -> None:
        """Encode new fragments and cache their token ids and ``(start, length)`` spans."""
        is_word = (
            np.asarray(pc.match_substring_regex(new, PLAIN_WORD_PATTERN))
            & self._splits_into_words
        )
        ids = [self._ids]
        spans = np.empty((len(new), 2), np.int64)
        num_ids = len(self._ids)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_texts),
        ):
            indices = np.flatnonzero(mask)
            fragments = new.filter(mask)
            for start in range(0, len(indices), FRAGMENTS_PER_CALL):
                batch = slice(start, start + FRAGMENTS_PER_CALL)
                batch_ids, lengths = encode(np.asarray(fragments[batch]).tolist())
                spans[indices[batch]] = np.column_stack(
                    [num_ids + lengths_to_offsets(lengths)[:-1], lengths]
                )
                ids.append(batch_ids)
                num_ids += len(batch_ids)
        self._ids, self._spans = np.concatenate(ids), np.concatenate(
            [self._spans, spans]
        )

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        encoded = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.array(
            [*map(len, encoded)]
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, terminating each with a NUL byte that the model never merges."""
        joined = np.frombuffer("\0".join([*words, ""]).encode(), np.uint8)
        byte_level_text = BYTE_TO_UNICODE[joined].tobytes().decode("utf-16-le")
        ids = np.array(
            self._model_alone.encode_batch_fast([byte_level_text])[0].ids, "<u4"
        )
        is_separator = ids == self._tokenizer.token_to_id(SEPARATOR)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _splits_into_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies only the byte-level regex followed by plain BPE merges."""
    model = tokenizer.model
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    settings = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        expected.items() <= settings.items()
        and isinstance(model, BPE)
        and not any(getattr(model, option) for option in options)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and [token for token in tokenizer.get_vocab(False) if SEPARATOR in token]
        == [SEPARATOR]
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer regex splits regardless of context.

    It splits before the last whitespace character preceding a word, also after that character if
    it is a line feed, and between a letter or digit and punctuation.
    """
    byte_classes = BYTE_CLASSES[data]
    current = byte_classes[:-1]
    following = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    word_follows = (following >= ALPHANUMERIC) & ~is_boundary[1:-1]
    line_starts = (current == LINE_FEED) & word_follows
    is_boundary[:-2] |= line_starts | ((current == SPACE) & word_follows)
    is_boundary[1:-1] |= line_starts | (
        (current == ALPHANUMERIC) & (following == PUNCTUATION)
    )
    return np.flatnonzero(is_boundary)
