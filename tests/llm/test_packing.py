"""Test best-two-fit packing against a naive reference, and packed token IDs against the tokenizer."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
    best_two_fit_by_phase,
)
from kerbline.llm.tokens import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    token_ids,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_packing(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(sequence) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence += best_pair
        sequences.append(sorted(sequence))
    return sequences


def planned_packing(lengths, capacity):
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert planned_packing([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_histogram_packing_matches_reference():
    for seed in range(300):
        rng = random.Random(seed)
        lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 9)), k=60)
        assert planned_packing(lengths, 40) == reference_packing(lengths, 40)


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 257)}
    patterns = list(best_two_fit(histogram, 256))
    assert len(patterns) < 256 * 8
    assert sum(pattern.total() * repeats for pattern, repeats in patterns) == sum(
        histogram.values()
    )


def test_packing_matches_reference_with_skewed_lengths(spark, like_a_cluster):
    lengths = [7] * 200 + random.Random(1).choices(range(1, 51), k=150)
    pieces_df = spark.createDataFrame(
        [(n % 300, 0, size) for n, size in enumerate(lengths)], PIECES_SCHEMA
    )
    pieces_df = with_clashing_columns(pieces_df).withColumn("offset", pieces_df.length)
    sequences = {}
    for row in pack_pieces(pieces_df, 50).orderBy("sequence_id", "offset").collect():
        assert (row.offset, row["rank"]) == (
            sum(sequences.setdefault(row.sequence_id, [])),
            "rank",
        )
        sequences[row.sequence_id].append(row.length)
    assert [sorted(sequences[n]) for n in range(len(sequences))] == reference_packing(
        lengths, 50
    )


def test_partial_sequence_carries_over_at_most_one_phase():
    def pack_phases(*phases):
        patterns = best_two_fit_by_phase([Counter(lengths) for lengths in phases], 10)
        return [
            sorted(pattern.elements())
            for pattern, repeats in patterns
            for _ in range(repeats)
        ]

    assert pack_phases([7, 5, 5], [3, 10]) == [[5, 5], [10], [3, 7]]
    assert pack_phases([7], [10], [3]) == [[7], [10], [3]]
    assert pack_phases() == []


def test_sequences_follow_phase_order(spark, like_a_cluster):
    lengths = random.Random(2).choices([7] * 25 + [*range(1, 51)], k=600)
    rows = [(n % 500, 0, size, n // 100) for n, size in enumerate(lengths)]
    pieces_df = spark.createDataFrame(rows, f"{PIECES_SCHEMA}, step int")
    packed_rows = (
        pack_pieces(pieces_df, 50, phase="step")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sorted(row[:4] for row in packed_rows) == sorted(rows)
    sequence_lengths, max_phase = Counter(), 0
    for row in packed_rows:
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.step >= max_phase - 1
        )
        sequence_lengths[row.sequence_id] += row.length
        max_phase = max(max_phase, row.step)
    assert (
        sorted(sequence_lengths) == [*range(len(sequence_lengths))]
        and max(sequence_lengths.values()) <= 50
    )
    assert len(sequence_lengths) <= 1.02 * len(planned_packing(lengths, 50))


@pytest.mark.parametrize("phase", [None, -1, 100])
def test_rejects_null_or_out_of_range_phase(spark, phase):
    pieces_df = spark.createDataFrame([(1, 0, 1, phase)], f"{PIECES_SCHEMA}, phase int")
    with pytest.raises(ValueError, match="no phase between"):
        pack_pieces(pieces_df, 10, phase="phase")


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_edge_case_documents_round_trip_through_packing(spark, id_bytes):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, Vocabulary.default(0), id_bytes=id_bytes)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= 2048 * id_bytes
    actual = Counter()
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], f"<u{id_bytes}")[row.offset :][
            : row.length
        ]
        assert row.ids_crc32 == zlib.crc32(ids.astype("<u4"))
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1

    expected = Counter()
    for row, ids in zip(
        EDGE_CASE_ROWS, token_ids([row[1] for row in EDGE_CASE_ROWS], 0), strict=True
    ):
        for piece, stop in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected[row[0], piece, start, tuple(ids[start:stop])] += 1
    assert actual == expected


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), Vocabulary.default(0))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 10)
