"""A size-bounded Bloom filter that drops non-matching rows before a join to reduce shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.columns import row_struct

KEYS_PER_WORD = 4
MOST_WORDS = 2**23


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose ``key_col`` value is in ``keys_df``, with a false positive rate of about 1%.

    The filter is a broadcast table of at most ``MOST_WORDS`` 64-bit words, where each key sets
    three bits in one word. Exceeding its capacity increases the false positive rate but never
    causes false negatives.
    """
    num_words = min(1 + keys_df.count() // KEYS_PER_WORD, MOST_WORDS)
    word_index = F.expr(f"pmod(xxhash64({key_col}), {num_words}) AS word")
    bitmask_expr = " | ".join(
        f"shiftleft(1L, hash({key_col}, {probe}) & 63)" for probe in range(3)
    )
    bloom_df = keys_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask_expr}) AS present")
    )
    return (
        df.select(row_struct(), word_index, F.expr(f"{bitmask_expr} AS needed"))
        .join(F.broadcast(bloom_df), "word")
        .filter("(present & needed) = needed")
        .select("row.*")
    )
