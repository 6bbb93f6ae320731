"""Tests that encoding with cached fragments gives the same token IDs as encoding the full text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import tokens
from kerbline.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import generate_text, token_ids

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "s",
    "ll",
    "'t",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "a", "Z", "é", "7", ".", "_", "😀", "—", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def both():
    vocabulary = Vocabulary.default(0)
    reference_tokenizer = Tokenizer.from_file(vocabulary.path)
    reference_tokenizer.encode_special_tokens = True
    return Encoder(vocabulary), reference_tokenizer


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_encoding_matches_full_text_encoding(both, texts):
    encoder, reference_tokenizer = both
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert encode_to_lists(encoder, texts) == expected


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 50)
    encoder = Encoder(Vocabulary.default(2))
    texts = [generate_text(seed, 100) for seed in range(3)]
    assert [encode_to_lists(encoder, [text])[0] for text in texts] == token_ids(
        texts, 2
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's A text, with\nlines.", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(Encoder(Vocabulary(path, 9)), texts) == [
        [*encoding.ids, 9] for encoding in expected
    ]
