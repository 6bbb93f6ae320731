"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbline.llm.tokens import Vocabulary

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "draw",
    "digest",
    "place",
    "row_key",
    "node",
    "size",
    "position",
    "rank",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an be co dü el fi go hé in ka lo mu or ti".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Nulls in every column, empty and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, "One", "books"),
    (5, generate_text(5, 60_000), "books"),
    (6, generate_text(6, 40), "web"),
    (6, generate_text(6, 40), "web"),
    (7, generate_text(7, 40), "web"),
    (7, generate_text(70, 40), None),
    (None, generate_text(8, 40), "web"),
    (9, "naïve 😀 中文\u00a0text\r\n\n  it's <|endoftext|> 1,234.5", ""),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame([(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def token_ids(texts: Iterable[str | None], eos_id: int) -> list[list[int]]:
    """Tokenize each text without chunking and append the end-of-sequence token ID."""
    tokenizer = Tokenizer.from_file(Vocabulary.default(eos_id).path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def shingles(text: str | None, width: int = 5) -> frozenset:
    """Return the set of unhashed word shingles in ``text``."""
    words = (text or "").lower().encode().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard(left: frozenset, right: frozenset) -> float:
    """Return the Jaccard similarity, defined as 1 for two empty sets."""
    return len(left & right) / len(left | right) if left or right else 1.0


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan has no Python operators or Cartesian products."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Pandas", "InArrow", "Cartesian") if node in plan
    ]
