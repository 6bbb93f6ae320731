"""A Bloom filter for pruning rows before a join or aggregation, without shuffling them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named

KEYS_PER_WORD = 4
MOST_WORDS = 2**22
WORDS_PER_BLOCK = 4096


class BloomFilter:
    """A Bloom filter over the ``key`` expressions of ``df``, using at most ``MOST_WORDS`` longs.

    There are no false negatives, even for null keys. The false positive rate is about 1%, and rises
    if the number of keys exceeds the filter's capacity. Pass ``count`` to skip counting ``df``.
    ``df`` must be deterministic, because each action that uses the filter rebuilds it.
    """

    def __init__(self, df: DataFrame, *key: str, count: int | None = None) -> None:
        count = df.count() if count is None else count
        self._size = min(1 + count // KEYS_PER_WORD, MOST_WORDS)
        zero_words = df.sparkSession.range(self._size).selectExpr("int(id)", "0L")
        sorted_bits_sql = "sort_array(collect_list(struct(word, bits))).bits"
        self._words = (
            df.select(*named(**self._place(key)))
            .union(zero_words)
            .groupBy("word")
            .agg(*named(bits="bit_or(bits)"))
            .groupBy(F.expr(f"word DIV {WORDS_PER_BLOCK}"))
            .agg(*named(bits=sorted_bits_sql, word="min(word)"))
            .agg(F.expr(f"flatten({sorted_bits_sql})"))
        )

    def may_contain(self, *key: str) -> Column:
        """Return a non-null boolean column indicating whether ``key`` may be in the filter.

        The key must have the same data types as the one the filter was built with.
        """
        word_index, mask = map(F.expr, self._place(key).values())
        return (
            F.bitwise_not(F.get(self._words.scalar(), word_index)).bitwiseAND(mask) == 0
        )

    def _place(self, key: tuple[str, ...]) -> dict[str, str]:
        """Return SQL expressions for a key's word index and the three bits it sets in that word."""
        hash_sql = f"xxhash64({', '.join(key)})"
        bits = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        return {
            "word": f"int(pmod({hash_sql}, {self._size}))",
            "bits": " | ".join(bits),
        }
