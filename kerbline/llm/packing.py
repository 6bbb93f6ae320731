"""Pack documents into token sequences using best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced with the best-fitting pair of unpacked pieces, if that leaves less unused space.

These decisions depend only on piece lengths, of which at most ``capacity`` are distinct. The
packing plan for the whole corpus is therefore computed from a length histogram as repeating
patterns, and each piece is assigned a slot by its rank among pieces of the same length. The result
matches a single sequential run over all pieces, regardless of partitioning.

A corpus in training order is planned phase by phase, so that its sequences preserve that order.
"""

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
)
from kerbline.llm.columns import sanitize_utf8, row_struct
from kerbline.llm.tokens import BATCH_BYTES, Encoder, Vocabulary
from kerbline.operators.ordered import with_preceding
from kerbline.session import get_shuffle_partitions
from kerbline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
MAX_PHASES = 100
PLACEMENT_COLUMNS = ("sequence_id", "offset")
SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "repeats",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    id_bytes: int = 4,
    phase: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append the end token, and split documents longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length``, ``ids_crc32`` (over the ids
    as little-endian 32-bit integers) and ``ids`` (little-endian, ``id_bytes`` each). Only a
    document's first piece can be shorter than ``capacity``. Empty text yields just the end token.
    Every row is treated as a document, even with a null or duplicate ``doc_id``, so a data mix may
    repeat a document. If ``phase`` names a column, its value is copied to each piece as ``phase``.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    columns = [F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")]
    if phase:
        schema += ", phase int"
        columns.append(F.col(phase).cast("int").alias("phase"))
    return docs.select(*columns).mapInArrow(
        partial(_tokenize_and_split_batches, vocabulary, capacity, id_bytes), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, phase: str | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    an error. Sequences are numbered from 0 and filled contiguously. Ties on length are broken by a
    hash of ``doc_id`` and ``piece``. ``pieces`` is evaluated once and shuffled once.

    If ``phase`` names a column, sequences are numbered in phase order, and each piece is packed in
    its own phase or the next. A null phase, or one outside ``range(MAX_PHASES)``, raises an error.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop(*PLACEMENT_COLUMNS))
    sort_columns = named(
        phase=F.col(phase) if phase else F.lit(0), draw=F.xxhash64("doc_id", "piece")
    )
    keyed_df = pieces.select(row_struct(), "length", *sort_columns)
    slots_df = spark.createDataFrame(
        _build_slot_table(
            best_two_fit_by_phase(
                _compute_length_histograms(keyed_df, capacity), capacity
            )
        )
    )

    num_buckets = get_shuffle_partitions(spark)
    bucket = F.expr(
        f"phase * {num_buckets + 1}L + floor(draw / {2.0**64 / num_buckets})"
    )
    ranked_df = with_preceding(
        keyed_df, ["length"], ["phase", "draw"], bucket, rank=(F.sum, F.lit(1))
    )
    return (
        ranked_df.fillna({"rank": 0})
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) % repeats AS sequence_id",
            "first_offset + (rank - first_rank) DIV repeats * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern of piece lengths with the number of consecutive sequences that use it.

    A pattern repeats until too few pieces of one of its lengths remain, which at least halves that
    length's count. Any corpus thus yields at most about ``capacity * log2(capacity)`` patterns.
    """
    remaining = _RemainingPieces(histogram)
    while remaining.lengths:
        pattern, free_space = Counter(), capacity
        while length := remaining.longest_within(free_space):
            pattern[length] = min(remaining.counts[length], free_space // length)
            remaining.add(length, -pattern[length])
            free_space -= length * pattern[length]
        shortest = min(pattern)
        pair = (
            remaining.best_pair_within(free_space + shortest)
            if free_space and pattern.total() > 1
            else ()
        )
        swapped_out = Counter()
        if sum(pair) > shortest:
            swapped_out[shortest] = 1
            for length, delta in ((shortest, 1), (pair[0], -1), (pair[1], -1)):
                remaining.add(length, delta)
            pattern = pattern - swapped_out + Counter(pair)
        extra_repeats = min(
            (remaining.counts[size] - swapped_out[size]) // n
            for size, n in pattern.items()
        )
        for length, count in pattern.items():
            remaining.add(length, -extra_repeats * count)
        yield pattern, 1 + extra_repeats


def best_two_fit_by_phase(
    histograms: Sequence[Counter], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Run :func:`best_two_fit` on consecutive phases of a corpus.

    Underfilled sequences are unpacked, least full first, and their pieces are carried over to the
    next phase. A piece is carried over at most once.
    """
    carryover = Counter()
    for histogram in histograms[:-1]:
        patterns = best_two_fit(carryover + histogram, capacity)
        carryover = Counter()
        for pattern, repeats in sorted(
            patterns, key=lambda entry: _count_tokens(entry[0])
        ):
            max_deferred = min(
                (histogram[size] - carryover[size]) // n for size, n in pattern.items()
            )
            num_deferred = (
                min(repeats, max_deferred) if _count_tokens(pattern) < capacity else 0
            )
            carryover.update({size: n * num_deferred for size, n in pattern.items()})
            if num_deferred < repeats:
                yield pattern, repeats - num_deferred
    yield from best_two_fit(sum(histograms[-1:], carryover), capacity)


def _count_tokens(pattern: Counter) -> int:
    return sum(length * count for length, count in pattern.items())


def _compute_length_histograms(pieces: DataFrame, capacity: int) -> list[Counter]:
    """Return a histogram of piece lengths for each non-empty phase, in phase order."""
    validated_columns = named(
        phase=f"IF(phase BETWEEN 0 AND {MAX_PHASES - 1}, phase, NULL)",
        length=f"IF(length BETWEEN 1 AND {capacity}, length, NULL)",
    )
    histograms: dict[int, Counter] = {}
    for phase, length, count in pieces.groupBy(*validated_columns).count().collect():
        if length is None:
            raise ValueError(f"Some pieces have no length between 1 and {capacity}")
        if phase is None:
            raise ValueError(
                f"Some pieces have no phase between 0 and {MAX_PHASES - 1}"
            )
        histograms.setdefault(phase, Counter())[length] = count
    return [histograms[phase] for phase in sorted(histograms)]


class _RemainingPieces:
    """Counts of unpacked pieces by length."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(histogram)
        self.lengths = sorted(histogram)

    def add(self, length: int, delta: int) -> None:
        previous_count = self.counts[length]
        self.counts[length] += delta
        if previous_count and not self.counts[length]:
            self.lengths.remove(length)
        elif delta and not previous_count:
            insort(self.lengths, length)

    def longest_within(self, limit: int) -> int:
        index = bisect_right(self.lengths, limit)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, limit: int) -> tuple[int, ...]:
        """Return the two piece lengths with the largest sum up to ``limit``.

        Ties are broken in favour of the most balanced pair.
        """
        best: tuple[int, ...] = ()
        for shorter in reversed(self.lengths[: bisect_right(self.lengths, limit // 2)]):
            longer = self.longest_within(limit - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best = (shorter, longer)
            if sum(best) == limit:
                break
        return best


def _build_slot_table(patterns: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Map rank ranges to sequences and offsets, with one row per pattern and piece length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            stop_rank = next_rank[length] + count * repeats
            rows.append(
                (length, next_rank[length], stop_rank, first_sequence, repeats, offset)
            )
            next_rank[length] = stop_rank
            offset += length * count
        first_sequence += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(list(columns), names=SLOT_COLUMNS)


def _tokenize_and_split_batches(
    vocabulary: Vocabulary,
    capacity: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in split_batches(batches, BATCH_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        if ids.max() >= 256**id_bytes:
            raise ValueError(f"token id {ids.max()} does not fit in {id_bytes} bytes")
        piece_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        pieces_after = piece_offsets[1:][doc_indices] - np.arange(len(doc_indices)) - 1
        split_offsets = np.concatenate(
            [[0], doc_offsets[1:][doc_indices] - pieces_after * capacity]
        )
        pieces = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (
                    np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                ).astype(np.int32),
                "start": split_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(split_offsets),
                "ids_crc32": pa.array(
                    map(zlib.crc32, np.split(ids, split_offsets[1:-1])), pa.int64()
                ),
                "ids": to_binary_array(ids.astype(f"<u{id_bytes}"), split_offsets),
            }
        )
        has_phase = "phase" in batch.column_names
        yield (
            pieces.append_column("phase", batch["phase"].take(doc_indices))
            if has_phase
            else pieces
        )
